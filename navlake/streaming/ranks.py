"""Peer ranks maintained incrementally from the price update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.streaming import StreamingQuery

from navlake.domain import CROSS_SECTION_KEY, SERIES_KEY, SERIES_DATE_KEY
from navlake.operators.feed import filter_valid_updates, get_latest_updates
from navlake.operators.metrics import trailing_return, with_metrics
from navlake.operators.ranking import rank_among_peers
from navlake.operators.series import current_prices, latest_dates
from navlake.operators.watermarks import trim_to_lookback, filter_by_keys, recent_prices
from navlake.sources.folders import Folder, cached, materialize
from navlake.sources.tables import BY_DATE, APPEND_OPTIMIZED, Layout
from navlake.sources.warehouse import KEY_SCHEMA, PRICES_SCHEMA
from navlake.streaming.job import StreamJob

_RETURN_DAYS = 30
_SEEDED_MARKER = "_SEEDED"
_MIN_UPDATE_ID = -(2**63)


class ReturnRanks(StreamJob):
    """Maintains 30-day returns and their peer ranks for dates after the stored `history`.

    `prices` is seeded once from the history. Batches are appended to it and deduplicated on read by
    the highest update ID per series and date, so replays are idempotent. Returns are recomputed
    only for affected series, and only the dates on which those series have a row are rewritten.
    """

    def __init__(
        self, spark: SparkSession, location: str, listed: DataFrame, history: DataFrame
    ):
        super().__init__(spark, location)
        self.listed = listed
        self.history = history
        self.prices = self._table(
            "prices", f"{PRICES_SCHEMA}, row_id bigint", APPEND_OPTIMIZED
        )
        self.history_ends = self._table(
            "history_ends",
            "category string, category_latest date",
            Layout(["category"], []),
        )
        self.ranks = self._table(
            "ranks",
            f"{KEY_SCHEMA}, ret_30d double, ret_rank bigint, ret_pct double",
            BY_DATE,
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        job_folder = Folder(self.spark, self.location)
        if not job_folder.has(_SEEDED_MARKER):
            seed_prices = current_prices(self.history)
            self.prices.overwrite(seed_prices.withColumn("row_id", lit(_MIN_UPDATE_ID)))
            self.history_ends.overwrite(latest_dates(self.history))
            job_folder.mark(_SEEDED_MARKER)
        return super().start(stream_df, interval)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_updates(stream_df).filter("acc_worth IS NOT NULL")

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.recover()
        self.ranks.recover()
        with cached(get_latest_updates(batch_df).join(self.listed, "fund")) as updates:
            self.prices.add_files(updates.withColumnRenamed("update_id", "row_id"))
            returns = materialize(self._returns_since(updates))
        # Small enough to broadcast: at most one row per category and calendar day.
        affected_dates = broadcast(returns.select(*CROSS_SECTION_KEY).distinct())
        peers = (
            self.ranks.read_partitions(self.ranks.partitions_of(affected_dates))
            .join(affected_dates, CROSS_SECTION_KEY, "left_semi")
            .join(returns, SERIES_DATE_KEY, "left_anti")
            .select(*returns.columns)
            .unionByName(returns.filter("ret_30d IS NOT NULL"))
        )
        ranked = rank_among_peers(peers, CROSS_SECTION_KEY, {"ret": "ret_30d"})
        self.ranks.upsert(ranked, CROSS_SECTION_KEY, replaced=affected_dates)

    def result(self) -> DataFrame:
        return self.ranks.read()

    def compact(self) -> None:
        self.prices.recover()
        self.prices.rewrite(current_prices(self.prices.read(), also=["row_id"]))

    def _returns_since(self, updates: DataFrame) -> DataFrame:
        """Recompute each updated series' returns from its earliest updated date, keeping nulls."""
        watermarks = materialize(
            updates.groupBy(*SERIES_KEY)
            .agg(expr("date_sub(min(nav_date), 1) AS untouched_until"))
            .join(broadcast(self.history_ends.read()), "category", "left")
            .selectExpr(
                *SERIES_KEY, "greatest(untouched_until, category_latest) AS watermark"
            )
        )
        prices = current_prices(
            filter_by_keys(self.prices.read(), watermarks, SERIES_KEY)
        ).drop("net_worth")
        recent = trim_to_lookback(
            recent_prices(prices, watermarks, _RETURN_DAYS), watermarks, _RETURN_DAYS
        )
        return (
            with_metrics(recent, [trailing_return(_RETURN_DAYS)])
            .filter("nav_date > watermark")
            .select(*SERIES_DATE_KEY, "ret_30d")
        )
