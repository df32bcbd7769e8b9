"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from navlake.sources.folders import scratch_scope
from navlake.sources.tables import Layout, Table
from navlake.streaming.versioned import VersionedTable


class StreamJob(ABC):
    """A job that applies a stream's micro-batches to tables under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._versioned_tables: list[VersionedTable] = []

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. `1 minute`), or else `availableNow`."""
        writer = (
            self.transform(stream_df)
            .writeStream.option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(scratch_scope()(self.handle_batch))
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Remove rows superseded by later batches. Call periodically, between runs."""
        for table in self._versioned_tables:
            table.compact()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its batches reach `handle_batch`."""
        return stream_df

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark replays an uncommitted batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _table(self, name: str, schema: str, layout: Layout) -> Table:
        return Table(self.spark, f"{self.location}/{name}", schema, layout)

    def _versioned(self, name: str, schema: str, key: list[str]) -> VersionedTable:
        table = VersionedTable(self.spark, f"{self.location}/{name}", schema, key)
        self._versioned_tables.append(table)
        return table
