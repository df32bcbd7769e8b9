import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from navlake.llm.queries import repeated_bytes_report
from navlake.llm.repeats import remove_repeated_substrings
from navlake.llm.run_length_index import RunLengthIndex, build_suffix_array
from navlake.llm.stretches import gram_lengths, find_candidate_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    sample_rows,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"ab\0\xff"), max_size=60).map(bytes)


def brute_force(rows, length):
    """Return a Counter of the expected (id, size, removed spans, remaining bytes) per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        raw = (text or "").encode()
        removal_mask = bytearray(len(raw))
        for offset in range(len(raw) - length + 1 if doc_id is not None else 0):
            if raw[offset : offset + length] in seen:
                removal_mask[offset : offset + length] = b"\1" * length
            seen.add(raw[offset : offset + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        remaining = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(raw), spans, remaining)
    return Counter(results[row] for row in rows)


def collect_results(df):
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@given(SMALL_ALPHABET_BYTES.filter(len))
def test_suffixes_are_sorted(text):
    expected = sorted(range(len(text)), key=lambda offset: text[offset:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5), st.integers(1, 40))
def test_index_finds_exactly_the_repeated_substrings(texts, length):
    texts = [*texts, texts[0][3:] + texts[-1]]
    index = RunLengthIndex(texts)
    seen = set()
    expected = []
    for start, text in zip(index.starts, texts):
        for offset in range(len(text) - length + 1):
            if text[offset : offset + length] in seen:
                expected.append(start + offset)
            seen.add(text[offset : offset + length])
    assert index.repeated_starts(length).tolist() == expected


def test_matching_statistics_return_lcp_with_preceding_suffix():
    text = b"abracadabra abracadabra cadabra"
    sorted_suffixes = sorted(text[offset:] for offset in range(len(text) + 1))
    expected = {
        len(text) - len(suffix): len(os.path.commonprefix([previous, suffix]))
        for previous, suffix in zip(sorted_suffixes, sorted_suffixes[1:])
    }
    steps = RunLengthIndex([text]).matching_statistics(100)
    assert {positions[0]: lengths[0] for positions, _, lengths in steps} == expected


def test_duplicate_texts_add_at_most_two_runs():
    text = random_text(1, 100).encode()
    assert RunLengthIndex([text] * 50).n_runs <= RunLengthIndex([text]).n_runs + 2


@pytest.mark.parametrize("length, shard_bytes", [(100, 1 << 21), (100, 1500), (9, 400)])
def test_removal_matches_brute_force_on_edge_cases(spark, length, shard_bytes):
    base = random_text(0, 400)
    header = random_text(1, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(apply_random_edits(base, seed, 6) for seed in range(6)),
        *(
            f"{random_text(seed % 25 + 10, 20)} {header} {random_text(seed + 50, 20)}"
            for seed in range(40)
        ),
        *(
            f"<{n}{'0123456789' * 3}{random_text(2, 40)[:n].encode().hex()[:n]}{n}>"
            for n in (69, 70, 71)
        ),
        "x" * 100,
        "y" * 101,
        "字" * 70_000,
        random_text(3, 12_000) + random_text(3, 12_000)[60_000:70_000],
        base[:60],
        base[60:120],
    ]
    rows = [(7 * (50 - i), text) for i, text in enumerate(texts)]
    rows += [
        rows[8],
        rows[20],
        (None, base),
        (None, None),
        (2**62, "z" * 300),
        (2**62, "z" * 300),
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), length, shard_bytes)
    assert collect_results(result_df) == brute_force(rows, length)


def test_longer_ngrams_reduce_anchor_skew_from_boilerplate(spark):
    boilerplate = random_text(0, 40).encode()[:80]
    contexts = [random_text(seed, 40).encode() for seed in range(1, 201)]
    rows = [
        (i, 0, context[:60] + boilerplate + context[-60:])
        for i, context in enumerate(contexts)
    ]
    passages_df = spark.createDataFrame(
        rows, "doc_id bigint, start int, content binary"
    )

    def max_contexts_per_anchor(gram_length):
        segments_df = find_candidate_segments(
            passages_df, 100, gram_length, bucket_bytes=1000
        )
        anchor_digests = set(segments_df.select("anchor", "digest").collect())
        return max(Counter(anchor for anchor, _ in anchor_digests).values(), default=0)

    first, *_, last = map(max_contexts_per_anchor, gram_lengths(100))
    assert first > 100 and last == 0


def test_bucket_spanning_multiple_batches_keeps_all_segments(spark):
    texts = [np.random.default_rng(seed).bytes(100_000) for seed in (0, 1, 2, 3, 0)]
    rows = [(doc_id, 0, text) for doc_id, text in enumerate(texts)]
    passages_df = spark.createDataFrame(
        rows, "doc_id bigint, start int, content binary"
    )
    segments_df = find_candidate_segments(
        passages_df, 100, gram=100, bucket_bytes=1 << 30
    )
    assert dict(segments_df.groupBy("doc_id").count().collect()) == {
        0: 99_901,
        4: 99_901,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = {
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(sample_rows(sample_dir), 100)
    }
    assert (
        set(map(tuple, repeated_bytes_report(spark, sample_dir).collect())) == expected
    )
