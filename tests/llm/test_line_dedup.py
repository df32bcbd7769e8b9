import random
from collections import Counter

import pytest

from navlake.llm.line_dedup import remove_repeated_lines, winnow_lines
from navlake.llm.queries import deduplicated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_rows


def brute_force(rows, min_lines=3, min_chars=50):
    """Deduplicate by checking every run of up to eight lines, which also covers longer runs."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + 8, len(lines)) + 1):
                run = tuple(line.strip() for line in lines[start:end])
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    if run in seen:
                        removed.update(range(start, end))
                    seen.add(run)
        deduplicated[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return deduplicated


@pytest.mark.parametrize("min_lines, min_chars", [(3, 50), (5, 10_000), (1, 1)])
def test_removes_only_repeated_runs(spark, min_lines, min_chars):
    rng = random.Random(0)
    lines = ["a", "b", "c" * 20, "d" * 30, "é" * 49, "f" * 50]
    sizes = [20_000, *(rng.randint(1, 25) for _ in range(150))]
    rows = [(-i, "\n".join(rng.choices(lines, k=size))) for i, size in enumerate(sizes)]
    result = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    assert dict(result.select("doc_id", "text").collect()) == brute_force(
        rows, min_lines, min_chars
    )


def test_handles_edge_case_documents(spark):
    long_line = random_text(0, 50_000)
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\n\ny", "x\n\ny"),
        (3, "a\nb\nc\nd", ""),
        (4, "c\nd\nc\nd", "c\nd\nc\nd"),
        (5, "z\nz\nz\nz\nz", "z"),
        (6, f"{long_line}\nmid\n{long_line}\n", f"{long_line}\nmid\n"),
        (None, "a\nb\nc\nd", "a\nb\nc\nd"),
        *((10 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = remove_repeated_lines(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    rows = result.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(
        (i, expected) for i, _, expected in cases
    )
    assert [tuple(run) for r in rows if r.doc_id == 2 for run in r.removed_runs] == [
        (1, 5)
    ]


def test_winnowing_has_expected_fingerprint_density():
    fingerprints = list(winnow_lines("\n".join(map(str, range(4000))), 7, 10_000))
    assert len(fingerprints) == pytest.approx(4000 * 2 / 8, rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir).select("doc_id", "text")
    assert dict(result.collect()) == brute_force(sample_rows(sample_dir))
