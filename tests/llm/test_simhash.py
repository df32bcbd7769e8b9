import random
import re

import pytest
from xxhash import xxh64_intdigest

from navlake.llm.__main__ import main
from navlake.llm.simhash import compute_fingerprints, find_hamming_neighbours
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    executed_plan,
    random_text,
    with_colliding_columns,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    terms = set(split_words((text or "").lower()))
    weighted_hashes = [
        (xxh64_intdigest(term.encode(), 42), min(len(term), 16)) for term in terms
    ]
    bit_sums = [
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_weighted_simhash(spark):
    base = random_text(0, 600)
    texts = [
        base,
        apply_random_edits(base, 1, 2),
        random_text(1, 600),
        "ab cd",
        random_text(2, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, base), (None, "no id")]
    fingerprints_df = compute_fingerprints(documents(spark, rows))
    actual = dict(fingerprints_df.collect())
    assert actual == {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    assert (
        hamming_distance(actual[0], actual[1])
        < 8
        < 20
        < hamming_distance(actual[0], actual[2])
    )
    assert not re.search("Python|Pandas|InArrow", executed_plan(fingerprints_df))


@pytest.mark.parametrize("radius, max_bucket", [(3, 512), (3, 40), (0, 512)])
def test_block_tables_find_all_neighbours_within_radius(spark, radius, max_bucket):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(20)] + [2**64 - 1] * 10
    fingerprints = {}
    for doc_id in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(0, 4))
        fingerprints[doc_id] = to_signed_int64(
            rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits)
        )
    min_id_by_fingerprint = {
        bits: doc_id for doc_id, bits in reversed(fingerprints.items())
    }
    rows = [
        *fingerprints.items(),
        (5, fingerprints[5]),
        (None, fingerprints[0]),
        (400, None),
    ]
    input_df = with_colliding_columns(
        spark.createDataFrame(rows, "doc_id bigint, bits bigint")
    )
    actual = find_hamming_neighbours(
        input_df.withColumn("fingerprint", input_df.bits), radius, max_bucket
    )
    actual = actual.collect()
    assert len(actual) == len(rows)
    for doc_id, bits, representative_id, near_ids in actual:
        assert representative_id == min_id_by_fingerprint.get(bits)
        candidates = (
            min_id_by_fingerprint.items() if doc_id == representative_id else ()
        )
        assert near_ids == sorted(
            i
            for other_bits, i in candidates
            if 0 < hamming_distance(bits, other_bits) <= radius
        )


def test_cli_assigns_same_representative_to_duplicates(spark, sample_dir, tmp_path):
    main(
        [
            "fingerprint_neighbours",
            "--input",
            sample_dir,
            "--output",
            f"{tmp_path}/found",
        ]
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    actual = spark.read.parquet(f"{tmp_path}/found").join(docs, "doc_id").toPandas()
    assert len(actual) == docs.count()
    assert actual.groupby("text").representative_id.nunique().max() == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        find_hamming_neighbours(compute_fingerprints(documents(spark, []))).collect()
        == []
    )
