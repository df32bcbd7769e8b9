from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from navlake.llm import minhash
from navlake.llm.minhash import find_near_duplicates
from navlake.llm.queries import text_duplicates
from navlake.llm.signatures import SimilarityTest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    connected_component_roots,
    random_text,
    sample_rows,
    split_words,
)


def shingle_set(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force(rows, width, percent):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    valid_docs = sorted(
        (len(s), i, s) for i, s in shingles.items() if s and i is not None
    )
    edges = [
        (i, j)
        for (m, i, left), (n, j, right) in combinations(valid_docs, 2)
        if 100 * m >= percent * n
        and (100 + percent) * len(left & right) >= percent * (m + n)
    ]
    roots = connected_component_roots(shingles, edges)
    return Counter((i, len(shingles[i]), roots[i], i == roots[i]) for i, _ in rows)


@pytest.mark.parametrize(
    "width, percent, block_weight", [(5, 80, 1 << 19), (3, 85, 4000)]
)
def test_clusters_match_brute_force_near_threshold(spark, width, percent, block_weight):
    base = random_text(0, 100)
    long_text = random_text(1, 40_000)
    numbered_words = [f"w{i}" for i in range(22)]
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 3) for seed in range(90)),
        *(" ".join(random_text(2, 300).split()[i : i + 100]) for i in range(0, 200, 7)),
        *(" ".join(numbered_words[:n]) for n in (22, 19, 16)),
        *[random_text(3, 50)] * 20,
        *EDGE_CASE_TEXTS * 2,
        *("Two  WORDS", "two\twords", "words two", "É", "é"),
        *(
            long_text,
            apply_random_edits(long_text, 0, 50),
            long_text[: len(long_text) // 2],
        ),
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    rows += [rows[0], rows[100], (None, base)]
    result_df = find_near_duplicates(
        documents(spark, rows), width, percent / 100, block_weight=block_weight
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force(rows, width, percent)


@pytest.mark.parametrize("template_id", [None, 1, 301])
def test_skips_pairwise_comparison_of_template_variants_below_threshold(
    spark, monkeypatch, template_id
):
    # Jaccard similarity is 0.83 between variants and 0.91 between a variant and the template.
    template = random_text(0, 102)
    rows = [(2 * seed, f"{template} {random_text(seed, 10)}") for seed in range(1, 301)]
    rows += [(template_id, template), (999, f"{rows[0][1]} more"), rows[5]]
    verify_inputs = []
    original_verify = minhash._verify

    def spy_verify(tiles, *args):
        verify_inputs.append(tiles)
        return original_verify(tiles, *args)

    monkeypatch.setattr(minhash, "_verify", spy_verify)
    result_df = find_near_duplicates(documents(spark, rows), 3, 0.85, block_weight=4500)
    assert Counter(map(tuple, result_df.collect())) == brute_force(rows, 3, 85)
    candidates_df = verify_inputs[1].filter(
        f"is_outside AND role = {minhash._FOUND_FROM_ABOVE}"
    )
    assert {row.id for row in candidates_df.collect()} <= {2, 999, template_id}


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    similarity_test = SimilarityTest(3, 0.85, 0.01)
    rng = np.random.default_rng(0)
    signature = np.zeros(max(similarity_test.least_matches), np.uint8)

    def estimate_pass_rate(similarity):
        candidates = (rng.random((20_000, len(signature))) > similarity).astype(
            np.uint8
        )
        return len(similarity_test.survivors(signature, candidates)) / len(candidates)

    assert estimate_pass_rate(0.85) > 0.99
    assert estimate_pass_rate(0.5) < 0.01


def test_signature_match_rate_has_theoretical_mean_and_variance():
    similarity_test = SimilarityTest(1, 0.85, 1e-6)
    match_rates = []
    for seed in range(300):
        words = [b"%d-%d" % (seed, i) for i in range(100)]
        left, right = (
            similarity_test.signature(similarity_test.shingles(b" ".join(w)))
            for w in (words[:90], words[10:])
        )
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.var(match_rates) == pytest.approx(0.8 * 0.2 / len(left), rel=0.3)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    actual = Counter(map(tuple, text_duplicates(spark, sample_dir).collect()))
    assert actual == brute_force(sample_rows(sample_dir), 3, 85)
