"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the input table directory.
All but the last return the `documents` schema. The first stage filters out null texts and the
others tolerate them. Extra columns are dropped, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from navlake.llm.frames import hint_shuffle_hash
from navlake.llm.line_dedup import remove_repeated_lines
from navlake.llm.minhash import find_near_duplicates
from navlake.llm.mixing import plan_mix
from navlake.llm.pieces import encode_pieces
from navlake.llm.queries import (
    MIN_QUALITY,
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    fit_on_training_labels,
)
from navlake.llm.stages import run_stages
from navlake.llm.word_cache import resolve_tokenizer_path
from navlake.session import get_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose compression classifier score is at least `MIN_QUALITY`."""
    scored = fit_on_training_labels(docs, sf_dir).score(docs.select(*COLUMNS))
    return scored.filter(col("score") >= MIN_QUALITY).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop any documents that become blank as a result."""
    return (
        remove_repeated_lines(docs.select(*COLUMNS))
        .filter((size("removed_runs") == 0) | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", expr("IF(size(removed_runs) = 0, n_chars, length(text))")
        )
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster and drop duplicate rows."""
    duplicates = find_near_duplicates(docs, shingle_words=5, threshold=0.8).filter(
        "NOT kept"
    )
    return (
        docs.select(*COLUMNS)
        .join(hint_shuffle_hash(duplicates), "doc_id", "left_anti")
        .distinct()
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target. Copies keep their id."""
    return plan_mix(docs, SOURCE_WEIGHTS).whole_documents(docs.select(*COLUMNS))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece `ids` and add a SHA-256 digest of the decoded text."""
    encoded = encode_pieces(
        docs,
        resolve_tokenizer_path(PIECE_MODEL),
        keep=["doc_id", "lang", "source"],
        decoded=True,
    )
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    return run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session("corpus_pipeline"), args.input).write.parquet(args.output)
