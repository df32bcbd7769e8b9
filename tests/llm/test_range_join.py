import math
from collections import Counter

import numpy as np
import pytest

from navlake.llm.components import components
from navlake.llm.range_join import (
    find_cosine_near_duplicates,
    fit_pivots,
    assign_cells,
    sweep_candidates,
)
from tests.llm.corpus import connected_component_roots, with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows):
    valid_vectors = {
        vec_id: np.array(vector) / 2.0 ** math.frexp(max(map(abs, vector)))[1]
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    }
    norms = {vec_id: np.linalg.norm(vector) for vec_id, vector in valid_vectors.items()}
    edges = [
        (i, j)
        for i, a in valid_vectors.items()
        for j, b in valid_vectors.items()
        if i != j and len(a) == len(b) and a @ b / (norms[i] * norms[j]) >= 0.95
    ]
    degrees = Counter(i for i, _ in edges)
    roots = connected_component_roots([i for i, _ in rows], edges)
    return Counter((i, degrees[i], roots[i], i == roots[i]) for i, _ in rows)


@pytest.mark.parametrize("cell_rows", [2048, 12])
def test_degrees_and_clusters_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(250, 5)).tolist()
    clustered = (np.ones(5) + 0.05 * rng.normal(size=(120, 5))).tolist()
    at_threshold = [[20.0, 0.0, 0.0, 0.0, 0.0, 0.0], [19.0, 5.0, 3.0, 2.0, 1.0, 0.0]]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [math.nan] * 5,
    ]
    edge_cases += [
        [math.inf] * 5,
        [1e300] * 5,
        [1e-300] * 5,
        [1.0, 1.0],
        [2.0, 2.0],
        [1.0] * 3000,
    ]
    vectors = [*scattered, *clustered, *[scattered[0]] * 30, *at_threshold, *edge_cases]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], rows[260], (None, scattered[1])]
    input_df = with_colliding_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    result_df = find_cosine_near_duplicates(input_df, cell_rows=cell_rows)
    assert Counter(map(tuple, result_df.collect())) == brute_force(rows)


def test_clustered_vectors_probe_few_cells(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(20, 32)), 40, axis=0)
    points += 0.2 * rng.normal(size=points.shape)
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, embedding array<double>"
    )
    assignments = assign_cells(
        vectors_df, fit_pivots(vectors_df, 20), math.sqrt(0.1), width=3
    ).collect()
    assert np.mean([sum(map(int.bit_count, row.visits)) for row in assignments]) < 1.5


def swept_pairs(n_dimensions, n_pivots):
    """Sweep two cells of uniform random vectors; return comparison counts and true-match mask."""
    points = np.random.default_rng(3).normal(size=(1000 * n_pivots, n_dimensions))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cell_ids = (points @ points[:n_pivots].T).argmax(axis=1)
    probes = points[cell_ids == 0]
    members = points[cell_ids == 1]
    comparison_counts = np.zeros((len(probes), len(members)), int)
    for probe_idx, member_idx in sweep_candidates(
        probes, members, points[1] - points[0], math.sqrt(0.1)
    ):
        comparison_counts[np.ix_(probe_idx, member_idx)] += 1
    return comparison_counts, probes @ members.T >= 0.95


def test_sweep_compares_each_cross_cell_match_exactly_once():
    comparison_counts, is_match = swept_pairs(n_dimensions=3, n_pivots=2)
    assert is_match.sum() > 1000 and (comparison_counts[is_match] == 1).all()


def test_more_pivots_prune_more_pairs_of_uniform_vectors():
    coarse_rate, fine_rate = (
        swept_pairs(64, n_pivots)[0].mean() for n_pivots in (16, 128)
    )
    assert fine_rate < 0.25 and fine_rate < coarse_rate


def test_empty_input_returns_no_rows(spark):
    assert (
        find_cosine_near_duplicates(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_components_are_merged_across_partitions(spark):
    path = np.random.default_rng(2).permutation(40).tolist()
    edges = [*zip(path, path[1:]), (100, 101), (102, 102)]
    result_df = components(
        spark.createDataFrame(edges, "id long, other_id long"), links_per_task=15
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(1, 40), 0) | {101: 100}
