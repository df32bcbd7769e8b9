"""Merge-on-read tables for streaming upserts, with write cost proportional to batch size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from navlake.operators.watermarks import filter_by_keys
from navlake.sources.tables import Layout, Table


class VersionedTable:
    """A table partitioned by batch ID, where each key resolves to the rows of its latest batch.

    Existing data is not rewritten until `compact` is called. Replays are idempotent: a replayed
    batch reads the state left by earlier batches and overwrites its own partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        self.path = path
        self.key = key
        layout = Layout(["batch_id"], key)
        self._versions = Table(
            spark, path, f"{schema}, is_row boolean, batch_id bigint", layout
        )
        self.columns = self._versions.columns[:-2]

    def read(self) -> DataFrame:
        return self._current(self._versions.read())

    def before(self, batch_id: int, funds: DataFrame) -> DataFrame:
        """Return a snapshot of the given funds' rows from just before `batch_id`."""
        self._versions.recover()
        prior_versions = self._versions.read().filter(col("batch_id") < batch_id)
        return self._current(filter_by_keys(prior_versions, funds, ["fund"]))

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch. Only valid until that batch is compacted."""
        batch_df = self._versions.read().filter(col("batch_id") == batch_id)
        return batch_df.filter("is_row").select(*self.columns)

    def write(
        self, batch_id: int, df: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Replace the rows of each key in `df`. Keys in `replaced` with no new rows are deleted."""
        version = df.selectExpr(*self.columns, "true AS is_row")
        if replaced is not None:
            tombstones = replaced.selectExpr(*self.key, "false AS is_row")
            version = version.unionByName(tombstones, allowMissingColumns=True)
        self._versions.overwrite_partitions(
            version.selectExpr("*", f"{batch_id}L AS batch_id")
        )

    def compact(self) -> None:
        """Merge all batches into one, except the latest, which Spark may still replay."""
        self._versions.recover()
        batch_ids = sorted(
            int(name.partition("=")[2]) for name in self._versions.files()
        )
        if len(batch_ids) > 2:
            versions = self._versions.read()
            cutoff_id = batch_ids[-2]
            compacted = self._current(versions.filter(f"batch_id <= {cutoff_id}"))
            compacted = compacted.selectExpr(
                "*", "true AS is_row", f"{cutoff_id}L AS batch_id"
            )
            self._versions.rewrite(
                compacted.unionByName(versions.filter(f"batch_id > {cutoff_id}"))
            )

    def _current(self, versions: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(desc("batch_id")))
        return (
            versions.withColumn("age", rank)
            .filter("age = 1 AND is_row")
            .select(*self.columns)
        )
