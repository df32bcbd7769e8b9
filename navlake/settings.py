"""Size limits read from the Spark config. They control partitioning and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer limit, configurable per session under `key`."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum rows per peer group or join key in a single task. Larger groups are split.
GROUP_ROWS = Limit("spark.navlake.maxGroupRows", 2_000_000)

# Rows that one task computes and writes to a table, counted as calendar days across its series.
WRITE_ROWS = Limit("spark.navlake.rowsPerWriteTask", 2_000_000)

# Maximum number of complete series that one task holds as a dense matrix.
MATRIX_ROWS = Limit("spark.navlake.maxMatrixRows", 4096)

# On-disk bytes of an input table per initial shuffle partition.
INPUT_BYTES = Limit("spark.navlake.inputBytesPerPartition", 32 << 20)

# On-disk or shuffle bytes of price history read per task. Prices are highly compressible and can
# expand up to 20x in a sort or hash table.
TASK_BYTES = Limit("spark.navlake.historyBytesPerTask", 16 << 20)

# Maximum number of series watermarks to broadcast, at about 100 bytes each.
BROADCAST_ROWS = Limit("spark.navlake.maxBroadcastRows", 500_000)
