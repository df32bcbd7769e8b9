import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from navlake.llm.mixing import (
    with_capped_targets,
    permute_index,
    plan_mix,
    count_shard_slots,
)
from navlake.llm.queries import source_mix_report
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, executed_plan, split_words


def capped_allocation(sizes, weights, cap=3):
    """Allocate by weight, redistributing the excess until no source exceeds its cap."""
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            s: cap * sizes[s] for s, share in shares.items() if share > cap * sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped


def numbered_text(doc_id: int, size: int) -> str:
    return " ".join(f"{doc_id}:{i}" for i in range(size))


@pytest.fixture(scope="module")
def rows():
    sources = ["big"] * 60 + ["Z"] * 9 + ["é"] * 12 + [None] * 8 + ["tiny"]
    base_rows = [
        (i, numbered_text(i, 5 + 37 * i % 90), source)
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [(100 + i, text, "big") for i, text in enumerate(EDGE_CASE_TEXTS)]
    extra_rows = [
        (200, numbered_text(200, 5000), "big"),
        (201, None, "void"),
        (None, "no id", "Z"),
        base_rows[62],
    ]
    return base_rows + edge_case_rows + extra_rows


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(documents(spark, rows), (1, 2, 3), block_words=16, shard_blocks=50)


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken().collect()


def test_each_source_meets_its_capped_target(rows, mix, taken):
    sizes, sampled_totals = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    source_order = ["Z", "big", "tiny", "void", "é", None]
    targets = capped_allocation(sizes, dict(zip(source_order, [1, 2, 3] * 2)))
    for row in taken:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        sampled_totals[row.source] += row.taken
    assert len(taken) == len(rows) - 1
    assert all(
        abs(sampled_totals[source] - targets[source]) <= 0.5 for source in source_order
    )
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", executed_plan(mix.taken())
    )


def test_blocks_are_full_and_contain_sampled_words(spark, rows, mix, taken):
    blocks = mix.blocks(documents(spark, rows)).collect()
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert max(Counter(b.source for b in blocks if len(b.words) != 16).values()) <= 3
    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = Counter(word.partition(":")[0] for word in word_counts.elements())
    for row in taken:
        if row.doc_id is not None and not 100 <= row.doc_id < 200:
            assert words_per_doc[str(row.doc_id)] == row.taken
    assert (
        max(count for word, count in word_counts.items() if word.startswith("200:"))
        == 1
    )


def test_whole_document_sampling_is_within_half_a_document_of_target(
    spark, rows, mix, taken
):
    docs = documents(spark, rows)
    sampled_df = mix.whole_documents(docs)
    assert sampled_df.columns == docs.columns
    sampled_totals = Counter()
    for row in sampled_df.collect():
        assert (row.doc_id, row.text, row.source) in rows
        sampled_totals[row.source] += len(split_words(row.text))
    for row in taken:
        max_doc_size = max(other.size for other in taken if other.source == row.source)
        assert abs(sampled_totals[row.source] - row.target) <= max_doc_size / 2 + 1


def test_mix_is_independent_of_input_partitioning(spark, rows, taken):
    docs = documents(spark, rows[::-1]).repartition(5)
    weights = {"Z": 1, "big": 2, "tiny": 3, "void": 1, "é": 2, None: 3}
    result_df = plan_mix(docs, weights, block_words=16, shard_blocks=50).taken()
    assert set(result_df.collect()) == set(taken)


def test_targets_respect_zero_weights_and_caps(spark):
    sources = [("a", 100, 0.0), ("b", 10, 1.0), ("c", 20, 5.0)]
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    targets_df = with_capped_targets(sources_df, 1.0, 2).select("source", "target")
    assert dict(targets_df.collect()) == {"a": 0, "b": 20, "c": 40}


def test_index_permutations_are_bijective_and_differ_by_key(spark):
    sizes_df = spark.sql("SELECT explode(array(1L, 2L, 3L, 97L, 256L)) AS n")
    indexes_df = sizes_df.selectExpr(
        "n", "explode(sequence(0, n - 1)) i", "explode(array(1, 2)) key"
    )
    permutations = defaultdict(list)
    permuted_df = indexes_df.withColumn(
        "to", permute_index(col("i"), col("n"), col("key"))
    )
    for row in sorted(permuted_df.collect()):
        permutations[row.n, row.key].append(row.to)
    assert all(sorted(perm) == list(range(n)) for (n, _), perm in permutations.items())
    assert (
        abs(
            np.corrcoef([permutations[256, 1], permutations[256, 2], range(256)])
            - np.eye(3)
        ).max()
        < 0.2
    )


def test_shard_counts_have_multinomial_variance(spark):
    quotas = [("a", 5000, 0), ("b", 15_000, 5000)]
    quotas_df = spark.createDataFrame(
        quotas, "source string, n_draws long, first_ticket long"
    )
    counts = count_shard_slots(quotas_df, 100, seed=0).toPandas()
    assert set(counts.groupby("shard").n_slots.sum()) == {100}
    minority_slots = counts[counts.source == "a"].n_slots
    assert minority_slots.sum() == 5000 and minority_slots.var() == pytest.approx(
        100 * 0.25 * 0.75, rel=0.3
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), (1, 2, 3)).taken().collect() == []


def test_report_preserves_total_word_count(spark, sample_dir):
    report = source_mix_report(spark, sample_dir).toPandas()
    source_totals = report.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert source_totals.target.sum() == pytest.approx(report["size"].sum())
