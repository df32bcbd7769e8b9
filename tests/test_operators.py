"""Skew-aware operators match brute-force results with and without splitting large groups."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, spark_partition_id

from navlake.functions.dates import month_ends
from navlake.operators import similarity
from navlake.operators.components import connected_components
from navlake.operators.frontiers import with_frontier_layer
from navlake.operators.matrices import to_bytes
from navlake.operators.payloads import with_previous_file
from navlake.operators.ranking import peer_quantiles, rank_among_peers
from navlake.operators.skew import salted_join
from navlake.session import setting
from tests.support import make_df, to_pandas, sorted_tuples

VALUES_SCHEMA = "category string, fund string, value double"


@pytest.fixture(params=["whole", "split"])
def either_way(request, limits):
    if request.param == "split":
        limits(group_rows=40, matrix_rows=25)


def scattered_values() -> list[tuple]:
    rng = np.random.default_rng(0)
    edge_cases = [None, 0.0, -0.0, 5e-324, -1e300, 1e300, 1.0, np.nextafter(1, 2)]
    values = [*rng.normal(0, 1, 200).round(2).tolist(), *[0.25] * 100, *edge_cases * 3]
    rows = [("hybrid", f"{i:06}", value) for i, value in enumerate(values)]
    return [*rows, ("bond", "000001", 3.0), ("qdii", "000001", None)]


def test_ties_get_max_rank_and_nulls_are_unranked(spark):
    df = make_df(
        spark, zip(["bond"] * 5, "abcde", [0.1, 0.2, 0.2, 0.3, None]), VALUES_SCHEMA
    )
    ranked = rank_among_peers(df, ["category"], {"up": "value", "down": "-value"})
    assert sorted_tuples(
        ranked.select("fund", "up_rank", "up_pct", "down_rank", "up_peers")
    ) == [
        ("a", 1, 0.25, 4, 4),
        ("b", 3, 0.75, 3, 4),
        ("c", 3, 0.75, 3, 4),
        ("d", 4, 1.0, 1, 4),
        ("e", None, None, None, 4),
    ]


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_keys_only_ranks_match_default_ranks(spark, either_way, batch_rows):
    non_finite_sql = "SELECT NULL, col1, double(col2) FROM VALUES ('a', 'nan'), ('b', 'nan'), ('c', 'inf')"
    df = make_df(spark, scattered_values(), VALUES_SCHEMA).union(
        spark.sql(non_finite_sql)
    )
    measures = {"up": "value", "down": "-value"}
    expected = rank_among_peers(df, ["category"], measures).drop("value").collect()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        actual = rank_among_peers(df, ["category"], measures, keys_only=True).collect()
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_ranks_match_pandas(spark, either_way):
    df = make_df(spark, scattered_values(), VALUES_SCHEMA)
    ranked = to_pandas(rank_among_peers(df, ["category"], {"value": "value"}))
    values = ranked.groupby("category").value
    assert len(ranked) == len(scattered_values())
    np.testing.assert_array_equal(ranked.value_rank, values.rank(method="max"))
    np.testing.assert_array_equal(ranked.value_peers, values.transform("count"))


def test_quantiles_match_pandas(spark, either_way):
    df = make_df(spark, scattered_values(), VALUES_SCHEMA)
    quantiles = {"least": 0, "lower": 0.3, "middle": 0.5, "greatest": 1}
    result = to_pandas(
        peer_quantiles(df, ["category"], ["value"], quantiles).orderBy("category")
    )
    expected = (
        to_pandas(df)
        .dropna()
        .groupby("category")
        .value.quantile(list(quantiles.values()))
    )
    np.testing.assert_allclose(result[list(quantiles)], expected.unstack())


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, limits):
    limits(group_rows=50)
    facts = spark.range(3000).selectExpr("id", "IF(id < 2000, 0, id % 100) AS code")
    lookup = spark.range(90).selectExpr("id % 80 AS code", "id AS found")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined = salted_join(facts, lookup, ["code"], ["id"], "left")
        assert sorted_tuples(joined) == sorted_tuples(
            facts.join(lookup, "code", "left")
        )
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_previous_file_matches_window_lag(spark):
    rng = np.random.default_rng(1)
    midnight = datetime(2019, 12, 1)
    minutes = rng.choice([0, 0, 1, 59, 60, 61, 600, 5000], 400).tolist()
    rows = [
        (i * 9_001 - 500_000, f"{i % 3 // 2:06}", midnight + timedelta(minutes=m), "")
        for i, m in enumerate(minutes)
    ]
    window = Window.partitionBy("fund").orderBy("fetched_at", "file_id")
    result = with_previous_file(make_df(spark, rows, "nav_files"), ["file_id"])
    pairs = result.select("predecessor.file_id", lag("file_id").over(window)).collect()
    assert len(pairs) == 400 and all(actual == expected for actual, expected in pairs)


def test_connected_components_of_shuffled_path_and_star_graphs(spark, limits):
    limits(group_rows=20)
    path_nodes = np.random.default_rng(2).permutation(200).tolist()
    edges = [("a", *pair) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [("a", 900, leaf) for leaf in range(500, 600)] + [("b", 7, 5), ("b", 9, 9)]
    actual = connected_components(
        make_df(spark, edges, "part string, id int, other_id int"), ["part"]
    )
    assert sorted_tuples(actual) == [
        *(("a", node, 0) for node in range(1, 200)),
        *(("a", node, 500) for node in [*range(501, 600), 900]),
        ("b", 7, 5),
    ]


def test_frontier_layers_match_non_dominated_sorting(spark, either_way):
    rng = np.random.default_rng(3)
    points = [("grid", *pair) for pair in rng.integers(0, 14, (150, 2)).tolist()]
    points += [("chain", -i, i) for i in range(90)] + [
        ("front", i, i) for i in range(90)
    ]
    rows = [
        (category, f"{i:06}", gain, cost)
        for i, (category, gain, cost) in enumerate(points)
    ]
    df = make_df(spark, rows, "category string, fund string, gain double, cost double")
    result = to_pandas(with_frontier_layer(df, ["category"], "gain", "cost"))
    assert len(result) == len(rows)
    for _, remaining in result.groupby("category"):
        for layer in range(1, remaining.layer.max() + 1):
            objectives = np.column_stack([remaining.gain, -remaining.cost])
            weakly_dominates = (objectives[:, None] >= objectives).all(axis=2)
            dominated = (weakly_dominates & ~weakly_dominates.T).any(axis=0)
            assert ((remaining.layer == layer) == ~dominated).all()
            remaining = remaining[dominated]


@pytest.fixture
def clustered(spark):
    """Return a DataFrame of unit vectors in six noisy clusters and their correlation matrix."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6, 12))[rng.integers(0, 6, 240)]
    vectors += rng.normal(0, 0.15, vectors.shape)
    vectors[200:] = vectors[:40]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [("a", f"{i:06}", to_bytes(vector)) for i, vector in enumerate(vectors)]
    return (
        make_df(spark, rows, "part string, id string, vector binary"),
        vectors @ vectors.T,
    )


def test_similar_pairs_match_brute_force(clustered, either_way):
    vectors, correlations = clustered
    actual = similarity.find_similar_pairs(vectors, ["part"], 0.98).collect()
    expected = np.argwhere(np.triu(correlations >= 0.98, 1)).tolist()
    assert (
        sorted(sorted([int(row.id), int(row.other_id)]) for row in actual) == expected
    )


def test_nearest_neighbors_match_brute_force(clustered, either_way):
    vectors, correlations = clustered
    actual = to_pandas(similarity.find_nearest_neighbors(vectors, ["part"], 4))
    expected = np.argsort(-correlations.round(9), axis=1, kind="stable")[:, :4]
    neighbors_by_rank = actual.pivot(
        index="id", columns="place", values="other_id"
    ).astype(int)
    np.testing.assert_array_equal(neighbors_by_rank, expected)


def test_spanning_edges_preserve_connected_components(clustered, either_way):
    vectors, correlations = clustered
    edges = similarity.find_spanning_edges(vectors, ["part"], 0.97)
    roots = np.linalg.matrix_power(correlations >= 0.97, 256).argmax(axis=1)
    expected = [
        ("a", f"{node:06}", f"{root:06}")
        for node, root in enumerate(roots)
        if node != root
    ]
    assert sorted_tuples(connected_components(edges, ["part"])) == expected
    assert edges.count() < np.triu(correlations >= 0.97, 1).sum() / 2


def test_month_ends_include_both_bounds(spark):
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 2, 28), date(2020, 2, 29)]
    date_ranges = make_df(
        spark, [(start, end) for start in days for end in days], "a date, b date"
    )
    for start, end, actual in date_ranges.selectExpr(
        "*", month_ends("a", "b")
    ).collect():
        assert actual == list(pd.date_range(start, end, freq="ME").date)
