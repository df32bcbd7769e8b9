"""Corpus operators with production settings. Each takes a SparkSession and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from navlake.llm.frames import read_table, save
from navlake.llm.line_dedup import remove_repeated_lines
from navlake.llm.minhash import find_near_duplicates
from navlake.llm.mixing import plan_mix
from navlake.llm.personal_data import BASE_KINDS, find_personal_data
from navlake.llm.pieces import encode_pieces
from navlake.llm.quality import QualityClassifier, fit_quality_classifier
from navlake.llm.range_join import find_cosine_near_duplicates
from navlake.llm.repeats import remove_repeated_substrings
from navlake.llm.simhash import compute_fingerprints, find_hamming_neighbours
from navlake.llm.token_store import TokenStore
from navlake.llm.word_cache import resolve_tokenizer_path
from navlake.sources.folders import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)

# Hold out a quarter of the documents to evaluate the classifier.
_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report removals per document."""
    return remove_repeated_substrings(
        _read_documents(spark, folder), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fingerprint_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and find neighbours within Hamming distance 3."""
    return find_hamming_neighbours(
        save(compute_fingerprints(_read_documents(spark, folder))), radius=3
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a compression classifier fitted without the held-out labels."""
    classifier = fit_on_training_labels(read_table(spark, folder, "documents"), folder)
    return classifier.score(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {MIN_QUALITY}D AS INT) AS predicted",
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources with round-robin weights 1, 2 and 3, and report words sampled per document."""
    sampled_counts = plan_mix(_read_documents(spark, folder), SOURCE_WEIGHTS).taken()
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that are connected by a cosine similarity of at least 0.95."""
    return find_cosine_near_duplicates(
        read_table(spark, folder, "embeddings"), min_cosine=0.95
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines, and return each document's text and removed runs."""
    return remove_repeated_lines(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_runs, 0L, (total, run) -> total + run.end - run.start) n_removed_lines",
        "removed_runs",
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that are connected by a 3-word shingle similarity of at least 0.85."""
    return find_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, threshold=0.85
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the ids and text."""
    docs = _read_documents(spark, folder)
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), packed=True, decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phones, and list all of its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as wavelet shards, then read back each document's position and checksum."""
    store = TokenStore(spark, f"{scratch_folder(spark, 'tokens')}/shards")
    docs = read_table(spark, folder, "documents")
    store.write(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, by_words=True)
    return store.documents(with_ids=False)


def fit_on_training_labels(docs: DataFrame, folder: str) -> QualityClassifier:
    """Fit the quality classifier on the folder's `labels` table, excluding the held-out set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_classifier(docs, labels.filter(f"NOT ({_IS_HELD_OUT})"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", "doc_id")
