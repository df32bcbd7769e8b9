"""Directory utilities for Hadoop-compatible file systems, and shared scratch storage."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from navlake.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A Hadoop path that supports reads and writes, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._file_system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._handle.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._file_system.createNewFile(self._handle.suffix(f"/{name}"))

    def write_text(self, name: str, chunks: Iterable[str]) -> None:
        """Stream text chunks to a UTF-8 file in the directory."""
        with closing(
            self._file_system.create(self._handle.suffix(f"/{name}"), True)
        ) as stream:
            for chunk in chunks:
                stream.write(chunk.encode())

    def write_note(self, name: str, value: Any) -> None:
        """Write a small value to a JSON metadata file in the directory."""
        self.write_text(name, [json.dumps(value)])

    def read_note(self, name: str) -> Any:
        """Return the value saved by `write_note`, or None if the file is missing or truncated."""
        if not self.has(name):
            return None
        with closing(self._file_system.open(self._handle.suffix(f"/{name}"))) as stream:
            try:
                return json.loads(stream.readAllBytes())
            except json.JSONDecodeError:
                return None


class ManagedFolder(Folder):
    """A newly created, uniquely named directory that is therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._handle)

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._handle)


class ManagedFiles(Folder):
    """The output of a single Parquet write. Only files from that write can be moved or deleted."""

    def __init__(self, spark: SparkSession, writer: DataFrameWriter, path: str):
        super().__init__(spark, path)
        writer.save(
            path, format="parquet", mode="overwrite", partitionOverwriteMode="static"
        )
        self._written = list(self._entries())

    def move_into(self, target: Folder) -> None:
        """Move the data files into `target` one at a time, preserving their relative paths."""
        for rel_path in self._written:
            if rel_path.endswith(".parquet") and rel_path.rpartition("/")[2].startswith(
                "part-"
            ):
                destination = target._handle.suffix(rel_path)
                self._file_system.mkdirs(destination.getParent())
                if not self._file_system.rename(
                    self._handle.suffix(rel_path), destination
                ):
                    raise OSError(
                        f"could not move {self.path}{rel_path} into {target.path}"
                    )
        self.spark.catalog.refreshByPath(target.path)

    def remove(self) -> None:
        for rel_path in self._written:
            self._file_system.delete(self._handle.suffix(rel_path), False)

    def _entries(self, subdir: str = "") -> Iterator[str]:
        """Recursively yield relative file and directory paths, children before their parent."""
        for status in self._file_system.listStatus(self._handle.suffix(subdir)):
            rel_path = f"{subdir}/{status.getPath().getName()}"
            if status.isDirectory():
                yield from self._entries(rel_path)
            yield rel_path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the cluster's shared checkpoint directory.

    It is deleted when the enclosing `scratch_scope` ends, or when Spark exits if there is no scope.
    """
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), f"navlake-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within this context when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    The result survives executor loss, and its lineage no longer includes the source tables.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/data"
    # Scratch files are read only a few times, so write speed matters more than file size.
    rows.write.option("parquet.enable.dictionary", False).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    fallback_dir = ManagedFolder(spark, tempfile.gettempdir(), "navlake")
    fallback_dir.remove_at_exit()
    sc.setCheckpointDir(fallback_dir.path)
    return sc.getCheckpointDir()
