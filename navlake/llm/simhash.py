"""SimHash fingerprints (Charikar, 2002) and Hamming distance search using permuted block tables
(Manku, Jain and Das Sarma, 2007). Implemented entirely in Spark SQL.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    explode_outer,
    expr,
    lower,
)

from navlake.llm.frames import save, words

FINGERPRINT_BITS = 64

_MAX_WEIGHT = 16
# Each sum accumulates the weights of two bits, one in each half of a long.
_LANES = FINGERPRINT_BITS // 2
_LANE_MASK = f"{1 << _LANES | 1}L"
_BUCKET_KEY = ["table_no", "key"]


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with its 64-bit SimHash `fingerprint`.

    Each bit is a weighted majority vote over the hashes of the text's distinct lowercased words.
    A word's weight is its length, capped at 16: long words are rarer and more informative, and
    weights that need no corpus statistics keep fingerprints comparable across runs. Ties give 0, so
    a null or empty text has fingerprint 0. Rows with the same id, including null, are aggregated
    together, so duplicate rows have no effect. Weights are partially aggregated before the shuffle.
    """
    terms = explode_outer(array_distinct(words(lower("text"))))
    lane_sums = (
        f"sum((shiftright(hash, {i}) & {_LANE_MASK}) * weight) v{i}"
        for i in range(_LANES)
    )
    bit_weights = [f"(v{i} & {(1 << _LANES) - 1}L)" for i in range(_LANES)]
    bit_weights += [f"shiftright(v{i}, {_LANES})" for i in range(_LANES)]
    bits = (
        f"shiftleft(bigint(2 * {weight} > total), {i})"
        for i, weight in enumerate(bit_weights)
    )
    return (
        docs.select("doc_id", terms.alias("term"))
        .selectExpr(
            "doc_id",
            "xxhash64(term) AS hash",
            f"least(coalesce(length(term), 0), {_MAX_WEIGHT}) AS weight",
        )
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("total"), *map(expr, lane_sums))
        .selectExpr("doc_id", f"{' | '.join(bits)} AS fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_hamming_neighbours(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Find all fingerprints within Hamming distance `radius`. The input should be materialized.

    Each row gets a `representative_id`, the lowest `doc_id` with the same fingerprint. For a
    representative, `near_ids` lists the other representatives within the radius; for other rows it
    is empty. A row with a null id is never a representative, and a null fingerprint has no
    neighbours. Duplicate input rows produce duplicate output rows.
    """
    if not 0 <= radius < 16:
        raise ValueError(f"radius must be from 0 to 15, not {radius}")
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    representatives = save(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("representative_id"))
    )
    is_near = f"bit_count(other.fingerprint ^ one.fingerprint) BETWEEN 1 AND {radius}"
    neighbours = (
        _build_bounded_buckets(representatives, radius, max_bucket)
        .groupBy(*_BUCKET_KEY)
        .agg(expr("collect_list(struct(fingerprint, representative_id)) AS members"))
        .filter("size(members) > 1")
        .selectExpr(f"""inline(transform(members, one -> struct(
                one.fingerprint AS fingerprint,
                filter(members, other -> {is_near}).representative_id AS found)))""")
        .filter("size(found) > 0")
        .groupBy("fingerprint")
        .agg(expr("sort_array(array_distinct(flatten(collect_list(found)))) AS found"))
    )
    neighbours_by_doc = representatives.join(
        neighbours, "fingerprint"
    ).withColumnRenamed("representative_id", "doc_id")
    return (
        fingerprints.join(representatives, "fingerprint", "left")
        .join(neighbours_by_doc, ["doc_id", "fingerprint"], "left")
        .selectExpr(
            "doc_id", "fingerprint", "representative_id", "nvl(found, array()) near_ids"
        )
    )


def _build_bounded_buckets(
    representatives: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign fingerprints to bounded-size buckets so that any two within `radius` share a bucket.

    When split into `radius` + 1 blocks, two such fingerprints match on at least one whole block, so
    each table uses a different block as its key. Oversized buckets are split recursively on their
    remaining bits. This always terminates: a bucket with n bits left holds at most 2^n distinct
    fingerprints.
    """
    entries = representatives.selectExpr(
        "*", "0L AS table_no", "0L AS key", "fingerprint AS rest"
    )
    bounded_dfs, free_bits = [], FINGERPRINT_BITS
    while 2**free_bits > max_bucket and (
        width := min(free_bits // (radius + 1), FINGERPRINT_BITS // 2)
    ):
        entries = _permute_blocks(entries, radius + 1, width)
        free_bits = free_bits - width
        oversized_buckets = save(
            entries.groupBy(*_BUCKET_KEY).count().filter(col("count") > max_bucket)
        )
        if oversized_buckets.isEmpty():
            break
        flagged_entries = save(entries.join(oversized_buckets, _BUCKET_KEY, "left"))
        bounded_dfs.append(flagged_entries.filter("count IS NULL").drop("count"))
        entries = flagged_entries.filter("count IS NOT NULL").drop("count")
    return reduce(DataFrame.unionByName, bounded_dfs, entries)


def _permute_blocks(entries: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Explode rows into `n_blocks` tables, each moving a different block from `rest` to `key`."""

    def build_table_expr(block: int) -> str:
        bit_offset = block * width
        upper_bits = f"shiftrightunsigned(rest, {bit_offset})"
        return f"""struct(
            table_no * {n_blocks} + {block + 1} AS table_no,
            key << {width} | {upper_bits} & {(1 << width) - 1}L AS key,
            shiftrightunsigned({upper_bits}, {width}) << {bit_offset} | rest & {(1 << bit_offset) - 1}L AS rest)"""

    table_exprs = ", ".join(map(build_table_expr, range(n_blocks)))
    return entries.selectExpr(
        "fingerprint", "representative_id", f"inline(array({table_exprs}))"
    )
