"""Exact similarity search among unit vectors, whose dot product is their correlation.

Input rows have the `group` columns, a text `id` that is unique in the group, and a `vector`. Pairs
of rows are never formed. A group is cut into blocks, vectors are compared with a block by one
matrix product in a task, and only what is asked for comes out of it.

Two exact bounds keep vectors from travelling. Blocks follow the angle to the main axis of all
vectors, and blocks whose angles lie too far apart never meet. The others meet once, as codes of two
bytes per number whose rounding error is known (Weber, Schek and Blott, 1998). A vector itself is
then sent only to the blocks where its codes show that it may find something. The products of codes
are quadratic in the vectors at one angle, which is the price of an exact answer.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
)

from navlake.functions.numbers import double_literal
from navlake.operators.matrices import compute_principal_axes, to_matrix
from navlake.operators.ranking import rank_among_peers
from navlake.operators.skew import max_group_size
from navlake.settings import MATRIX_ROWS
from navlake.sources.folders import materialize

# Correlations that agree to this many decimals are equal, and the lower id comes first.
TIE_DECIMALS = 9

_QUANTIZATION_LEVELS = 2**15 - 1
# Added to every bound, to cover rounding in the products and ties at the edge.
_BOUND_TOLERANCE = 1e-4
# The slice number of a block that is compared with itself.
_SAME_BLOCK = -1
# Rows of a tile that are worked on at once where each can be judged alone.
_CHUNK_ROWS = 128


class Tile(NamedTuple):
    """The correlations of some vectors (rows) with those of a block (columns), both in id order."""

    correlations: np.ndarray
    same_block: bool


# Chooses the row and column positions to report from a tile.
MatchSelector = Callable[[Tile], tuple[np.ndarray, np.ndarray]]


def find_similar_pairs(
    vectors: DataFrame, group: Sequence[str], min_correlation: float
) -> DataFrame:
    """Every pair of a group at or above `min_correlation`, once, as `id` and `other_id`."""

    def pick(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        close = tile.correlations >= min_correlation
        return np.nonzero(np.triu(close, 1) if tile.same_block else close)

    return _threshold_search(vectors, group, min_correlation, pick)


def find_spanning_edges(
    vectors: DataFrame, group: Sequence[str], min_correlation: float
) -> DataFrame:
    """Links (`id`, `other_id`) that connect exactly what the close pairs connect.

    A tile gives one link per row and column, so a crowd of near copies does not give all its pairs.
    """

    def pick(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        return _star_edges(tile.correlations >= min_correlation)

    links = _threshold_search(vectors, group, min_correlation, pick)
    return links.filter("id != other_id").drop("correlation")


def find_nearest_neighbors(
    vectors: DataFrame, group: Sequence[str], count: int
) -> DataFrame:
    """Each vector's `count` most correlated of its group, itself included, numbered by `place`.

    Every block is first searched on its own. Each vector then visits the blocks that may hold a
    match as good as the `count` that it is already sure of.
    """

    def pick(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        scores = np.rint(tile.correlations * 10**TIE_DECIMALS)
        kept = min(count, scores.shape[1])
        bar = np.partition(scores, -kept, axis=1)[:, -kept, None]
        better, tied = scores > bar, scores == bar
        room = kept - better.sum(axis=1, keepdims=True)
        return np.nonzero(
            better | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= room))
        )

    blocks = assign_blocks(vectors, group)
    matches = _compare_within_blocks(blocks, group, pick, _CHUNK_ROWS)
    if "code" in blocks.columns:
        matches = materialize(matches)
        visits = probes_for_nearest(blocks, group, matches, count)
        matches = matches.unionByName(
            _compare_probes(blocks, visits, group, pick, _CHUNK_ROWS)
        )
    best_first = Window.partitionBy(*group, "id").orderBy(
        expr(f"rint(correlation * {10**TIE_DECIMALS})").desc(), "other_id"
    )
    return matches.withColumn("place", row_number().over(best_first)).filter(
        f"place <= {count}"
    )


def assign_blocks(vectors: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add `block`. If some group needs more than one, add what the bounds need too.

    That is the `angle`, and the `code`, which times `step` is close to the vector. Using the codes
    of two vectors changes their correlation by no more than the sum of their `margin`s.
    """
    size = MATRIX_ROWS.get(vectors.sparkSession)
    largest = max_group_size(vectors, group)
    if largest <= size:
        return vectors.withColumn("block", lit(0))
    vectors = materialize(vectors)
    axis = compute_principal_axes(vectors, 1)[:, 0]

    @arrow_udf("angle double, code binary, step double, margin double")
    def describe(vector: pa.Array) -> pa.Array:
        rows = to_matrix(vector)
        steps = np.abs(rows).max(axis=1) / _QUANTIZATION_LEVELS
        codes = np.rint(rows / steps[:, None]).astype(np.int16)
        errors = np.linalg.norm(rows - codes * steps[:, None], axis=1)
        figures = {
            "angle": np.arccos(np.clip(rows @ axis, -1, 1)),
            "code": [code.tobytes() for code in codes],
            "step": steps,
            "margin": errors + errors**2 / 2 + _BOUND_TOLERANCE,
        }
        return pa.record_batch(figures).to_struct_array()

    coded = materialize(vectors.select("*", inline(array(describe("vector")))))
    # Equal angles are told apart by a hash, far below the slack.
    position = {"place": f"angle + pmod(xxhash64(id), {2**30}) / {2**50}"}
    placed = rank_among_peers(
        coded.select(*group, "id", "angle"), group, position, ["id"], largest
    )
    blocks = placed.selectExpr(
        *group, "id", f"int((place_rank - 1) DIV {size}) AS block"
    )
    return materialize(coded.join(blocks, [*group, "id"]))


def build_quantized_tiles(
    blocks: DataFrame, group: Sequence[str], min_correlation: float
) -> DataFrame:
    """Each code once per pair of blocks (`lower`, `upper`) whose angles allow that correlation."""
    reach = double_literal(math.acos(min_correlation) + _BOUND_TOLERANCE)
    by_angle = f"PARTITION BY {', '.join(group)} ORDER BY angle RANGE BETWEEN"
    with_next = Window.partitionBy(*group).orderBy("block").rowsBetween(0, 1)
    # A block ends where the next begins, so the first angles of all blocks are enough.
    ranges = (
        blocks.groupBy(*group, "block")
        .agg(F.min("angle").alias("angle"))
        .selectExpr(
            "*",
            f"min(block) OVER ({by_angle} {reach} PRECEDING AND CURRENT ROW) - 1 AS first",
            f"max(block) OVER ({by_angle} CURRENT ROW AND {reach} FOLLOWING) AS last",
        )
        .withColumn("last", F.max("last").over(with_next))
        .drop("angle")
    )
    return (
        blocks.drop("vector", "angle")
        .join(ranges, [*group, "block"])
        .repartition(*group, "id")
        .selectExpr("* EXCEPT (first, last)", "explode(sequence(first, last)) AS host")
        .filter("host != block AND host >= 0")
        .selectExpr(
            "*", "least(block, host) AS lower", "greatest(block, host) AS upper"
        )
    )


def probes_above_threshold(
    blocks: DataFrame, group: Sequence[str], min_correlation: float
) -> DataFrame:
    """Each `id` with the later blocks, as `host`, in which it may reach `min_correlation`."""
    bounds = _correlation_bounds(
        build_quantized_tiles(blocks, group, min_correlation), group, min_correlation, 1
    )
    return bounds.filter("block < host").select(*group, "id", "host")


def probes_for_nearest(
    blocks: DataFrame, group: Sequence[str], own_matches: DataFrame, count: int
) -> DataFrame:
    """Each `id` with the other blocks, as `host`, that may hold one of its `count` nearest."""
    bounds = materialize(
        _correlation_bounds(build_quantized_tiles(blocks, group, -1), group, -1, count)
    )
    sure = bounds.select(*group, "id", explode("at_least").alias("correlation"))
    best_first = Window.partitionBy(*group, "id").orderBy(desc("correlation"))
    bars = (
        sure.unionByName(own_matches.select(*sure.columns))
        .withColumn("place", row_number().over(best_first))
        .filter(f"place = {count}")
    )
    hopeful = bounds.join(bars, [*group, "id"], "left").filter(
        "(at_most < correlation) IS NOT TRUE"
    )
    return hopeful.select(*group, "id", "host")


def select_matches(
    rows: np.ndarray,
    columns: np.ndarray,
    same_block: bool,
    pick: MatchSelector,
    strip_rows: int | None,
) -> tuple[np.ndarray, ...]:
    """The row positions, column positions and correlations that `pick` chooses.

    A picker that judges each row alone can be shown `strip_rows` rows at a time. The whole product
    is then never held.
    """
    found = []
    for strip in _chunk_slices(len(rows), strip_rows or len(rows)):
        correlations = rows[strip] @ columns.T
        row, column = pick(Tile(correlations, same_block))
        found.append((row + strip.start, column, correlations[row, column]))
    return tuple(map(np.concatenate, zip(*found)))


def _chunk_slices(n_rows: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, n_rows, size)]


def _threshold_search(
    vectors: DataFrame,
    group: Sequence[str],
    min_correlation: float,
    pick: MatchSelector,
) -> DataFrame:
    blocks = assign_blocks(vectors, group)
    found = _compare_within_blocks(blocks, group, pick)
    if "code" not in blocks.columns:
        return found
    visits = probes_above_threshold(blocks, group, min_correlation)
    return found.unionByName(_compare_probes(blocks, visits, group, pick))


def _correlation_bounds(
    tiles: DataFrame, group: Sequence[str], floor: float, count: int
) -> DataFrame:
    """Bound each vector's matches in each `host` block. One product serves both of its sides.

    The best is `at_most` so good, and the best `count` are `at_least` so good. Vectors that cannot
    reach `floor` get no row.
    """
    named = [*group, "id", "block", "host"]

    def one_side(own: pa.Table, other: pa.Table, products: np.ndarray) -> pa.Table:
        margins = own["margin"].to_numpy()
        others = other["margin"].to_numpy().astype(np.float32)
        kept = min(count, len(other))
        at_most = np.empty(len(own))
        at_least = np.empty((len(own), kept))
        for strip in _chunk_slices(len(own), _CHUNK_ROWS):
            at_most[strip] = (products[strip] + others).max(axis=1) + margins[strip]
            best = np.partition(products[strip] - others, -kept, axis=1)[:, -kept:]
            at_least[strip] = best - margins[strip, None]
        bounded = own.select(named).append_column("at_most", [at_most])
        return bounded.append_column("at_least", [list(at_least)]).filter(
            at_most >= floor
        )

    def decode(side: pa.Table) -> np.ndarray:
        codes = np.frombuffer(b"".join(side["code"].to_pylist()), np.int16).reshape(
            len(side), -1
        )
        return codes * side["step"].to_numpy().astype(np.float32)[:, None]

    def bound_tile(tile: pa.Table) -> pa.Table:
        is_lower = tile["block"].to_numpy() < tile["host"].to_numpy()
        lower = tile.filter(is_lower)
        upper = tile.filter(~is_lower)
        if not (len(lower) and len(upper)):
            return pa.table({})
        products = decode(lower) @ decode(upper).T
        sides = one_side(lower, upper, products), one_side(upper, lower, products.T)
        return pa.concat_tables(sides)

    shape = tiles.selectExpr(
        *named, "double(NULL) AS at_most", "array(double(NULL)) AS at_least"
    )
    return tiles.groupBy(*group, "lower", "upper").applyInArrow(
        bound_tile, shape.schema
    )


def _compare_within_blocks(
    blocks: DataFrame,
    group: Sequence[str],
    pick: MatchSelector,
    strip_rows: int | None = None,
) -> DataFrame:
    members = blocks.selectExpr(
        *group,
        "id",
        "vector",
        "block AS host",
        f"{_SAME_BLOCK}L AS slice",
        "true AS is_row",
    )
    return _compare_tiles(members, group, pick, strip_rows)


def _compare_probes(
    blocks: DataFrame,
    visits: DataFrame,
    group: Sequence[str],
    pick: MatchSelector,
    strip_rows: int | None = None,
) -> DataFrame:
    """Compare each block with its visitors, a slice of about a block's size at a time."""
    visits = materialize(visits)
    host = [*group, "host"]
    size = MATRIX_ROWS.get(blocks.sparkSession)
    slices = materialize(
        visits.groupBy(*host).agg(ceil(F.count("*") / size).alias("n"))
    )
    vectors = blocks.select(*group, "id", "vector", "block")
    rows = (
        visits.join(slices, host)
        .join(vectors, [*group, "id"])
        .selectExpr(
            *host, "id", "vector", "pmod(xxhash64(id), n) AS slice", "true AS is_row"
        )
    )
    columns = (
        vectors.withColumnRenamed("block", "host")
        .join(slices, host)
        .selectExpr(
            *host,
            "id",
            "vector",
            "explode(sequence(0, n - 1)) AS slice",
            "false is_row",
        )
    )
    return _compare_tiles(rows.unionByName(columns), group, pick, strip_rows)


def _compare_tiles(
    members: DataFrame,
    group: Sequence[str],
    pick: MatchSelector,
    strip_rows: int | None,
) -> DataFrame:
    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        same_block = key[-1].as_py() == _SAME_BLOCK
        is_row = tile["is_row"].to_numpy()
        rows, columns = (
            (tile, tile) if same_block else (tile.filter(is_row), tile.filter(~is_row))
        )
        if not len(rows):
            return pa.table({})
        matrices = to_matrix(rows["vector"]), to_matrix(columns["vector"])
        row, column, correlations = select_matches(
            *matrices, same_block, pick, strip_rows
        )
        return (
            rows.select([*group, "id"])
            .take(row)
            .append_column("other_id", columns["id"].take(column))
            .append_column("correlation", [np.clip(correlations, -1, 1)])
        )

    found = members.selectExpr(
        *group, "id", "id AS other_id", "double(NULL) AS correlation"
    )
    return members.groupBy(*group, "host", "slice").applyInArrow(
        compare_tile, found.schema
    )


def _star_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In each connected set of rows and columns, pair the first of either with all of the other."""
    open_rows = linked.any(axis=1)
    open_columns = linked.any(axis=0)
    pairs = []
    for first_row in np.flatnonzero(open_rows):
        first_column = linked[first_row].argmax()
        rows = [first_row] if open_rows[first_row] else []
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & open_columns)
            open_rows[rows], open_columns[columns] = False, False
            pairs += [(row, first_column) for row in rows]
            pairs += [(first_row, column) for column in columns]
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & open_rows)
    return tuple(np.array(pairs, dtype=int).reshape(-1, 2).T)
