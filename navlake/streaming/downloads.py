"""Streaming jobs over price downloads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from navlake.domain import START_DATE
from navlake.operators.payloads import decode_payloads, get_latest_files
from navlake.operators.skew import ensure_min_parallelism
from navlake.plans.nav import nav_rows
from navlake.sources.folders import cached, materialize
from navlake.sources.tables import Layout
from navlake.sources.warehouse import KEY_SCHEMA
from navlake.streaming.job import StreamJob


class PayloadIngest(StreamJob):
    """Replaces each listed series with the data points from its latest valid download.

    `loaded` tracks each fund's source file, so a stale file that arrives out of order is ignored.
    Invalid files are recorded in `errors`. A batch writes only the funds it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        listed: DataFrame,
        start_date: date = START_DATE,
    ):
        super().__init__(spark, location)
        self.listed = listed
        self.start_date = start_date
        file_schema = "fund string, file_id bigint, fetched_at timestamp_ntz"
        self.nav = self._versioned(
            "nav",
            f"{KEY_SCHEMA}, file_id bigint, net_worth double, acc_worth double, growth double",
            ["fund"],
        )
        self.loaded = self._versioned("loaded", file_schema, ["fund"])
        self.errors = self._table(
            "errors",
            f"{file_schema}, fetched_on date, reason string",
            Layout(["fetched_on"], ["fund"]),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            decode_payloads(ensure_min_parallelism(batch_df)).drop("times")
        ) as decoded:
            invalid_files = decoded.filter("defect IS NOT NULL").selectExpr(
                *self.loaded.columns,
                "CAST(fetched_at AS DATE) AS fetched_on",
                "defect AS reason",
            )
            self.errors.append_missing(invalid_files, ["file_id"])
            newer_files = materialize(
                self._newer_than_loaded(decoded.filter("defect IS NULL"), batch_id)
            )
            payloads = (
                decoded.join(newer_files, "file_id", "left_semi")
                .join(self.listed, "fund")
                .withColumn("watermark", lit(self.start_date))
            )
            self.nav.write(
                batch_id, nav_rows(payloads, also=["file_id"]), replaced=newer_files
            )
        self.loaded.write(batch_id, newer_files)

    def result(self) -> DataFrame:
        return self.nav.read()

    def _newer_than_loaded(self, valid_files: DataFrame, batch_id: int) -> DataFrame:
        loaded = self.loaded.before(batch_id, valid_files)
        return (
            get_latest_files(valid_files.select(*self.loaded.columns))
            .join(self.listed, "fund", "left_semi")
            .join(
                loaded.selectExpr("fund", "struct(fetched_at, file_id) loaded"),
                "fund",
                "left",
            )
            .filter("loaded IS NULL OR loaded < struct(fetched_at, file_id)")
            .drop("loaded")
        )


class DownloadBursts(StreamJob):
    """Sessionizes each fund's downloads into bursts, with at most `gap` between consecutive files.

    Bursts are never finalized, because a late file can still extend one or merge it with the next.
    They are therefore stored in a table rather than in memory. Each batch is merged with the stored
    bursts for its funds and time range, and writes only those it creates, extends or merges.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=15)
    ):
        super().__init__(spark, location)
        self.gap = gap
        self.bursts = self._versioned(
            "bursts",
            "first_file_id bigint, fund string, last_file_id bigint, n_files bigint,"
            " n_failed bigint, first_at timestamp_ntz, last_at timestamp_ntz, gave_up boolean",
            ["fund", "first_file_id", "first_at", "last_at"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Map each file to a single-file burst."""
        return stream_df.selectExpr(
            "file_id AS first_file_id",
            "fund",
            "file_id AS last_file_id",
            "1L AS n_files",
            "bigint(payload IS NULL) AS n_failed",
            "fetched_at AS first_at",
            "fetched_at AS last_at",
            "payload IS NULL AS gave_up",
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A fund's files in the same gap-sized time bucket always belong to the same burst.
        # Pre-aggregating them before the shuffle reduces a retry storm to one row per task.
        seconds = "bigint(first_at - TIMESTAMP_NTZ'0001-01-01 00:00:00')"
        bucket = f"{seconds} DIV {int(self.gap.total_seconds())}"
        new_bursts = materialize(
            _merge_bursts(
                batch_df.selectExpr("*", "true AS is_new", f"{bucket} AS burst")
            )
        )
        bounds = F.min("first_at") - self.gap, F.max("last_at") + self.gap
        start_ts, end_ts = new_bursts.agg(
            *(bound.cast("string") for bound in bounds)
        ).first()
        if start_ts is None:
            return
        stored_bursts = self.bursts.before(batch_id, new_bursts).filter(
            f"last_at >= TIMESTAMP_NTZ'{start_ts}' AND first_at <= TIMESTAMP_NTZ'{end_ts}'"
        )
        partial_bursts = new_bursts.unionByName(
            stored_bursts.withColumn("is_new", lit(False))
        )
        with cached(self._touched_pieces(partial_bursts)) as affected:
            self.bursts.write(
                batch_id,
                _merge_bursts(affected),
                replaced=affected.filter("NOT is_new"),
            )

    def result(self) -> DataFrame:
        return self.bursts.read().selectExpr(
            "* EXCEPT (first_at, last_at, gave_up)",
            "bigint(last_at - first_at) AS span_seconds",
            "gave_up",
        )

    def _touched_pieces(self, partial_bursts: DataFrame) -> DataFrame:
        """Assign each row a per-fund `burst` number and keep the bursts that contain a new row."""
        window = "PARTITION BY fund ORDER BY first_at, first_file_id"
        prev_end = f"max(last_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            partial_bursts.withColumn(
                "opens", col("first_at") > expr(prev_end) + self.gap
            )
            .selectExpr("*", f"count_if(opens) OVER ({window}) AS burst")
            .selectExpr(
                "*", "bool_or(is_new) OVER (PARTITION BY fund, burst) AS is_touched"
            )
            .filter("is_touched")
        )


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Aggregate partial bursts into one row per fund and `burst`."""
    return (
        partial_bursts.groupBy("fund", "burst")
        .agg(
            expr("min(struct(first_at, first_file_id)) AS first"),
            expr("max(struct(last_at, last_file_id, gave_up)) AS last"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_failed").alias("n_failed"),
            bool_or("is_new").alias("is_new"),
        )
        .select("fund", "first.*", "last.*", "n_files", "n_failed", "is_new")
    )
