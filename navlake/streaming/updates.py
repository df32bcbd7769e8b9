"""Streaming jobs that log, count and summarise the price update feed.

Each job stores its state in its own tables. A redelivered update keeps its original `sent_at`, so
it can be deduplicated against that day's partition however late it arrives, without keeping every
ID in a state store indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
)

from navlake.operators.feed import (
    annotate_updates,
    filter_valid_updates,
    get_latest_updates,
    with_categories,
)
from navlake.sources.folders import cached
from navlake.sources.inputs import SCHEMAS
from navlake.sources.tables import Layout
from navlake.sources.warehouse import PRICES_SCHEMA
from navlake.streaming.job import StreamJob

_BY_DAY_SENT = Layout(["sent_on"], ["update_id"])
_SENT_ON = "CAST(sent_at AS DATE) AS sent_on"


class UpdateLog(StreamJob):
    """Logs each valid update exactly once per fund category and quarantines invalid updates."""

    def __init__(self, spark: SparkSession, location: str, listed: DataFrame):
        super().__init__(spark, location)
        self.listed = listed
        self.log = self._table(
            "log",
            f"update_id bigint, {PRICES_SCHEMA}, lag_days int, sent_on date",
            _BY_DAY_SENT,
        )
        self.quarantine = self._table(
            "quarantine",
            f"{SCHEMAS['nav_updates']}, fault string, sent_on date",
            _BY_DAY_SENT,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return annotate_updates(stream_df).selectExpr("*", _SENT_ON)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_categories(batch_df.distinct(), self.listed)) as updates:
            valid = updates.filter("fault IS NULL").withColumn(
                "category", explode("categories")
            )
            self.log.append_missing(valid, ["update_id", "category"])
            self.quarantine.append_missing(
                updates.filter("fault IS NOT NULL"), ["update_id"]
            )

    def result(self) -> DataFrame:
        return self.log.read().drop("sent_on")


class HourlyArrivals(StreamJob):
    """Counts updates, distinct funds, invalid updates and late updates per UTC hour.

    Hours affected by a batch are recomputed from the deduplicated `arrivals` table, which keeps the
    distinct fund count exact and avoids double counting.
    """

    def __init__(self, spark: SparkSession, location: str, late_after_days: int = 1):
        super().__init__(spark, location)
        self.late_after_days = late_after_days
        self.arrivals = self._table(
            "arrivals",
            "update_id bigint, sent_on date, sent_hour int, valid_fund string, is_late boolean",
            _BY_DAY_SENT,
        )
        self.hours = self._table(
            "hours",
            "sent_on date, sent_hour int,"
            " n_updates bigint, n_invalid bigint, n_funds bigint, n_late bigint",
            Layout(
                ["sent_year"], ["sent_on", "sent_hour"], {"sent_year": "year(sent_on)"}
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return annotate_updates(stream_df).selectExpr(
            "update_id",
            _SENT_ON,
            "hour(sent_at) AS sent_hour",
            "IF(fault IS NULL, fund, NULL) AS valid_fund",
            f"fault IS NULL AND lag_days > {self.late_after_days} AS is_late",
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_key = ["sent_on", "sent_hour"]
        self.hours.recover()
        with cached(batch_df.distinct()) as updates:
            self.arrivals.append_missing(updates, ["update_id"])
            # Small enough to broadcast: at most one row per clock hour.
            affected_hours = broadcast(updates.select(*hour_key).distinct())
            counts = (
                self.arrivals.read_partitions(
                    self.arrivals.partitions_of(affected_hours)
                )
                .join(affected_hours, hour_key, "left_semi")
                .groupBy(*hour_key)
                .agg(
                    count("*").alias("n_updates"),
                    expr("count_if(valid_fund IS NULL) AS n_invalid"),
                    count_distinct("valid_fund").alias("n_funds"),
                    count_if("is_late").alias("n_late"),
                )
            )
            self.hours.upsert(counts, hour_key, replaced=affected_hours)

    def result(self) -> DataFrame:
        return self.hours.read()


class LatestNav(StreamJob):
    """Maintains each fund's latest price and growth, and exposes the funds changed by each batch.

    A fund's state holds the latest update for each of its two most recent dates; older dates cannot
    affect the result. Each batch is deduplicated by fund and date before it is merged with the
    state, so a hot fund does not cause a straggler task.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.state = self._versioned(
            "state",
            "fund string, nav_date date, update_id bigint, net_worth double, acc_worth double,"
            " previous_date date, previous_id bigint, previous_net double, previous_acc double",
            ["fund"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid = filter_valid_updates(stream_df)
        return valid.select("fund", "nav_date", "update_id", "net_worth", "acc_worth")

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_updates(batch_df)) as updates:
            stored_states = self.state.before(batch_id, updates)
            self.state.write(batch_id, self._changed_states(updates, stored_states))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the funds changed by a batch, as of that batch. Compaction merges batches."""
        return self._with_growth(self.state.written_by(batch_id))

    def result(self) -> DataFrame:
        return self._with_growth(self.state.read())

    def _changed_states(
        self, updates: DataFrame, stored_states: DataFrame
    ) -> DataFrame:
        stored_updates = stored_states.selectExpr(
            "fund",
            """stack(2, nav_date, update_id, net_worth, acc_worth,
                previous_date, previous_id, previous_net, previous_acc)
                AS (nav_date, update_id, net_worth, acc_worth)""",
        ).filter("nav_date IS NOT NULL")
        daily_prices_expr = (
            "collect_list(struct(nav_date, update_id, net_worth, acc_worth))"
        )
        new_states = (
            get_latest_updates(updates.unionByName(stored_updates))
            .groupBy("fund")
            .agg(expr(f"sort_array({daily_prices_expr}, false) AS days"))
            .selectExpr("fund", "days[0] AS latest", "get(days, 1) AS previous")
            .select("fund", "latest.*", "previous.*")
            .toDF(*self.state.columns)
        )
        return new_states.subtract(stored_states)

    @staticmethod
    def _with_growth(states: DataFrame) -> DataFrame:
        return states.selectExpr(
            "* EXCEPT (previous_id, previous_net, previous_acc)",
            "(acc_worth - previous_acc) / previous_net AS growth",
        )
