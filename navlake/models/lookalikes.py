"""Fund similarity search: nearest peers, near-identical pairs and their connected groups.

Share classes often have identical prices, and one such set can be a large part of a category. Each
search therefore deduplicates by `shape`, the hash of a growth vector, and then joins the results
back to the funds.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    first,
    posexplode,
    row_number,
    xxhash64,
)

from navlake.domain import SERIES_KEY
from navlake.operators.components import connected_components
from navlake.operators.matrices import to_matrix
from navlake.operators.similarity import (
    find_similar_pairs,
    find_nearest_neighbors,
    find_spanning_edges,
)
from navlake.operators.skew import salted_join
from navlake.settings import MATRIX_ROWS
from navlake.sources.folders import materialize

LOOKALIKE_CORRELATION = 0.99

_SHAPE_KEY = ["category", "shape"]
# Typical correlation of unrelated funds in a category, which LSH must separate from lookalikes.
_BACKGROUND_CORRELATION = 0.75
_SIGNATURE_BITS = range(16, 57)
_POOLED_BUCKET_SIZE = 256


def find_closest_peers(vectors: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each series' `top_k` most correlated other funds in its category by exact search."""
    # Ties are broken by lowest fund code, so only the first `top_k + 1` funds per shape can qualify.
    shape_window = Window.partitionBy(*_SHAPE_KEY).orderBy("fund")
    candidates = (
        vectors.withColumn("copy_no", row_number().over(shape_window))
        .filter(f"copy_no <= {top_k + 1}")
        .withColumnRenamed("fund", "id")
    )
    peers_by_shape = (
        find_nearest_neighbors(
            candidates.select("category", "id", "vector"), ["category"], top_k + 1
        )
        .groupBy("category", "id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, other_id, correlation))) AS best"
            )
        )
        .join(candidates.filter("copy_no = 1"), ["category", "id"])
        .select(*_SHAPE_KEY, "best")
    )
    top_peers_expr = f"slice(filter(best, peer -> peer.other_id != fund), 1, {top_k})"
    return (
        salted_join(
            vectors.drop("vector"), peers_by_shape, _SHAPE_KEY, spread_by=["fund"]
        )
        .selectExpr(*SERIES_KEY, f"posexplode({top_peers_expr}) AS (at, peer)")
        .selectExpr(
            *SERIES_KEY,
            "at + 1 AS place",
            "peer.other_id AS peer_fund",
            "peer.correlation",
        )
    )


def find_portfolio_groups(
    vectors: DataFrame, min_correlation: float = LOOKALIKE_CORRELATION
) -> DataFrame:
    """Group each category's series into exact connected components at `min_correlation`."""
    shapes = vectors.groupBy(*_SHAPE_KEY).agg(
        F.min("fund").alias("id"), first("vector").alias("vector")
    )
    edges = find_spanning_edges(shapes.drop("shape"), ["category"], min_correlation)
    roots = (
        shapes.drop("vector")
        .join(connected_components(edges, ["category"]), ["category", "id"], "left")
        .selectExpr(*_SHAPE_KEY, "coalesce(root, id) AS group_fund")
    )
    members = materialize(
        salted_join(vectors.drop("vector"), roots, _SHAPE_KEY, spread_by=["fund"])
    )
    group_cols = ["category", "group_fund"]
    group_sizes = members.groupBy(*group_cols).agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, group_cols, spread_by=["fund"]).select(
        *SERIES_KEY, "group_fund", "group_size"
    )


def find_near_identical_pairs(
    vectors: DataFrame,
    min_correlation: float = LOOKALIKE_CORRELATION,
    miss_rate: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Find pairs of different funds, across all categories, with at least `min_correlation`.

    Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) buckets candidate pairs,
    which are then verified exactly. The false negative rate is `miss_rate` at the threshold, much
    lower for more similar pairs, and zero for identical vectors.
    """
    shapes = materialize(
        vectors.groupBy(F.col("shape").alias("id")).agg(
            first("vector").alias("vector"), count("*").alias("copies")
        )
    )
    bucketed = _find_lsh_collisions(
        shapes.drop("copies"), min_correlation, miss_rate, seed
    )
    similar_pairs = (
        find_similar_pairs(bucketed, ["bucket"], min_correlation)
        .groupBy(
            expr("least(id, other_id) shape"),
            expr("greatest(id, other_id) other_shape"),
        )
        .agg(F.max("correlation").alias("correlation"))
    )
    identical_pairs = shapes.filter("copies > 1").selectExpr(
        "id AS shape", "id AS other_shape", "1D AS correlation"
    )
    funds = vectors.drop("vector")
    other_funds = funds.toDF(*(f"other_{name}" for name in funds.columns))
    # Each row fans out to every fund of a shape, so use far fewer rows per task than in a lookup.
    rows_per_task = MATRIX_ROWS.get(vectors.sparkSession)
    shape_pairs = materialize(similar_pairs.unionByName(identical_pairs))
    fund_matches = salted_join(
        funds, shape_pairs, ["shape"], SERIES_KEY, rows_per_task=rows_per_task
    )
    col_pairs = [(name, f"other_{name}") for name in SERIES_KEY]
    col_pairs += [pair[::-1] for pair in col_pairs]
    ordered_key_exprs = (
        f"IF(fund < other_fund, {col}, {other}) AS {col}" for col, other in col_pairs
    )
    return (
        salted_join(
            fund_matches,
            other_funds,
            ["other_shape"],
            SERIES_KEY,
            rows_per_task=rows_per_task,
        )
        .filter("IF(shape = other_shape, fund < other_fund, fund != other_fund)")
        .selectExpr(*ordered_key_exprs, "correlation")
    )


def _find_lsh_collisions(
    shapes: DataFrame, min_correlation: float, miss_rate: float, seed: int
) -> DataFrame:
    """Return one row per shape and `bucket` in which it collides with another shape.

    Signature length grows logarithmically with the number of shapes to limit false positives, and
    the number of hash tables is then chosen to meet `miss_rate`. Vectors are joined back last.
    """
    required_bits = math.log(max(shapes.count(), 1)) / -math.log(
        _collision_probability(_BACKGROUND_CORRELATION)
    )
    n_bits = min(max(math.ceil(required_bits), _SIGNATURE_BITS[0]), _SIGNATURE_BITS[-1])
    n_tables = math.ceil(
        -math.log(miss_rate) / _collision_probability(min_correlation) ** n_bits
    )

    @arrow_udf("array<bigint>")
    def compute_signatures(vector: pa.Array) -> pa.Array:
        matrix = to_matrix(vector)
        rng = np.random.default_rng(seed)
        sign_bits = (
            matrix @ rng.standard_normal((matrix.shape[1], n_bits)) > 0
            for _ in range(n_tables)
        )
        return pa.array(
            list(
                np.column_stack([bits @ (1 << np.arange(n_bits)) for bits in sign_bits])
            )
        )

    memberships = materialize(
        shapes.select(
            "id", posexplode(compute_signatures("vector")).alias("table", "signature")
        ).select("id", xxhash64("table", "signature").alias("bucket"))
    )
    # Similar shapes collide in many tables, so deduplicate buckets that have the same members.
    candidate_buckets = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("size"), expr("bit_xor(xxhash64(id)) AS members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    # Most buckets are tiny, so pool them to amortize the overhead of each matrix multiplication.
    n_pools = (
        candidate_buckets.agg(F.sum("size")).first()[0] or 0
    ) // _POOLED_BUCKET_SIZE + 1
    collisions = salted_join(
        memberships, candidate_buckets, ["bucket"], spread_by=["id"]
    )
    pooled = materialize(
        collisions.selectExpr("id", f"pmod(bucket, {n_pools}) AS bucket").distinct()
    )
    return pooled.join(shapes, "id")


def _collision_probability(correlation: float) -> float:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - math.acos(correlation) / math.pi
