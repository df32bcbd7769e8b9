"""Run the stages of a corpus pipeline, writing each stage's output to a Parquet table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from navlake.llm.frames import read_table
from navlake.sources.folders import scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, input_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on the `documents` table in `input_dir` and return the final output.

    Outputs are written to the shared checkpoint directory, so losing an executor recomputes at most
    part of one stage. A stage's intermediate data is deleted once its output is written.
    """
    output_dir = scratch_folder(spark, "pipeline")
    docs = read_table(spark, input_dir, "documents", "doc_id")
    for name, stage in stages:
        with scratch_scope():
            stage(spark, docs, input_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name, "doc_id")
    return docs
