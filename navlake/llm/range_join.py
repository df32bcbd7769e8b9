"""Exact near-duplicate search over embeddings, as a range join with pivot-based partitioning.

For unit vectors, a cosine of at least c means a distance of at most sqrt(2 - 2c). Each vector is
assigned to the Voronoi cell of its nearest pivot. By the triangle inequality, a match in another
cell is at least as far away as the boundary between the two cells, so a vector only has to probe
cells whose boundary is within that radius. Each cell then independently joins its own vectors (the
build side) with the vectors that probe it (the probe side). Cells are shuffled in groups (the
`district` column), so one copy of a vector serves every cell in the group.

Within a cell the bound is applied to both sides: two vectors can match only if their distances to
the boundary between them sum to at most the radius. This prunes most pairs even for uniformly
distributed high-dimensional vectors, and prunes more as pivots are added. Such vectors still probe
about half of the cell groups, while clustered vectors probe few.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr, size, xxhash64
from pyspark.sql.types import StructType

from navlake.llm.components import components, union_edges
from navlake.llm.frames import save

_IS_VALID_EMBEDDING = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND vec_id IS NOT NULL"""

_SAMPLE_PER_PIVOT = 8
_PIVOT_ITERATIONS = 4
_MATMUL_BATCH_ROWS = 512
_SWEEP_PROBE_ROWS = 64
_SWEEP_BUILD_ROWS = 1 << 14
# Target number of embedding values per cell group. Each cell takes one bit of the group's bitmask.
_VALUES_PER_CELL_GROUP = 1 << 21
_MAX_CELLS_PER_GROUP = 32
_MIN_CELL_GROUPS = 8
# Well above the rounding error of a dot product of unit vectors.
_TOLERANCE = 1e-9


def find_cosine_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    cell_rows: int = 2048,
    max_pivots: int = 2048,
) -> DataFrame:
    """Link all `vectors` (`vec_id`, `embedding`) with a cosine similarity of at least `min_cosine`.

    Each row gets `n_links` (the number of other vectors linked to it), `component_id` (the lowest
    id in its connected component) and `kept` (whether that id is its own). Cosines are computed in
    double precision. There is one pivot per `cell_rows` vectors, up to `max_pivots`, fitted on a
    sample of 8 vectors per pivot; pivots affect only performance. Identical vectors are
    deduplicated before the join, and skewed cell groups are split into tiles.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has a null id. Vectors of different dimensions are never linked. Duplicate input rows count once
    and produce duplicate output rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be from -1 to 1, not {min_cosine}")
    vectors = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"IF({_IS_VALID_EMBEDDING}, embedding, NULL) AS embedding",
    )
    distinct_vectors = save(
        vectors.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), count_distinct("vec_id").alias("n_copies"))
    )
    pivots = fit_pivots(
        distinct_vectors, min(max_pivots, distinct_vectors.count() // cell_rows + 1)
    )
    group_capacity = _VALUES_PER_CELL_GROUP // (cell_rows * pivots.shape[1])
    width = max(
        1, min(group_capacity, len(pivots) // _MIN_CELL_GROUPS, _MAX_CELLS_PER_GROUP)
    )
    radius = math.sqrt(2 - 2 * min_cosine + _TOLERANCE)
    assigned = save(assign_cells(distinct_vectors, pivots, radius, width))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, pivots, radius, width, min_cosine)

    edges = save(
        _build_tiles(assigned, width, cell_rows)
        .groupBy(
            "district",
            "resident_part",
            "visitor_part",
            size("embedding").alias("length"),
        )
        .applyInArrow(join_tile, "id bigint, other_id bigint, n_links bigint")
    )
    duplicate_stats = save(
        distinct_vectors.join(
            edges.groupBy("id").agg(F.sum("n_links").alias("n_apart")), "id", "left"
        )
        .join(components(edges), "id", "left")
        .filter("n_copies > 1 OR n_apart > 0")
    )
    return (
        vectors.join(duplicate_stats, "embedding", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_copies - 1, 0) + coalesce(n_apart, 0) AS n_links",
            "coalesce(root, id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def fit_pivots(distinct_vectors: DataFrame, n_pivots: int) -> np.ndarray:
    """Fit unit-length pivots on a sample, using farthest-first seeding and k-means refinement."""
    sample_df = distinct_vectors.orderBy(xxhash64("id")).limit(
        n_pivots * _SAMPLE_PER_PIVOT
    )
    embeddings = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(embeddings):
        return np.ones((1, 1))
    sample = _normalize_rows(_to_scaled_matrix(embeddings))
    seed_rows, max_cosines = [0], sample @ sample[0]
    while len(seed_rows) < n_pivots and max_cosines.min() < 1 - _TOLERANCE:
        seed_rows.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, sample @ sample[seed_rows[-1]])
    pivots = sample[seed_rows]
    for _ in range(_PIVOT_ITERATIONS):
        sums = pivots / 2
        np.add.at(sums, (sample @ pivots.T).argmax(axis=1), sample)
        pivots = _normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, pivots)
        )
    return pivots


def assign_cells(
    distinct_vectors: DataFrame, pivots: np.ndarray, radius: float, width: int
) -> DataFrame:
    """Add each vector's own cell (`home`) and the cells it probes (`visits`).

    `visits` holds one bitmask per group of `width` cells. A vector also probes its own cell. Any
    two cells probe in one direction only, so each pair is compared exactly once, and the direction
    is the same for all cells of two groups.
    """
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    schema = StructType(
        [
            *distinct_vectors.schema,
            *StructType.fromDDL("home bigint, visits array<bigint>"),
        ]
    )

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = broadcast_pivots.value
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0) + _TOLERANCE)
        cells = np.arange(len(pivots))
        groups, bits = cells // width, 1 << cells % width
        can_probe = np.where(
            groups[:, None] == groups,
            _build_probe_mask(cells),
            _build_probe_mask(groups),
        )
        max_gaps = np.where(can_probe, radius * pivot_distances + _TOLERANCE, -1)
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                unit_vectors = _normalize_rows(_to_scaled_matrix(chunk["embedding"]))[
                    :, : pivots.shape[1]
                ]
                cosines = unit_vectors @ pivots[:, : unit_vectors.shape[1]].T
                home_cells = cosines.argmax(axis=1)
                # Distance to a cell boundary = cosine gap between the two pivots / pivot distance.
                is_probed = (
                    cosines.max(axis=1, keepdims=True) - cosines <= max_gaps[home_cells]
                )
                probe_masks = list(
                    np.add.reduceat(is_probed * bits, cells[::width], axis=1)
                )
                yield pa.record_batch(
                    [*chunk.columns, home_cells, probe_masks], names=schema.names
                )

    return distinct_vectors.mapInArrow(assign_partition, schema)


def sweep_candidates(
    probe_vectors: np.ndarray,
    build_vectors: np.ndarray,
    normal: np.ndarray,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe and build row indices that cover every pair within `radius`.

    `normal` is the normal of the cell boundary, pointing towards the build side. The further a
    probe vector is from the boundary, the fewer build vectors it has to be compared with.
    """
    projections = build_vectors @ normal
    upper_bounds = probe_vectors @ normal
    upper_bounds += radius * np.linalg.norm(normal) + _TOLERANCE
    build_order = np.argsort(projections)
    probe_order = np.argsort(-upper_bounds)
    probe_starts = range(0, len(probe_vectors), _SWEEP_PROBE_ROWS)
    build_ends = np.searchsorted(
        projections, upper_bounds[probe_order[::_SWEEP_PROBE_ROWS]], sorter=build_order
    )
    for probe_start, build_end in zip(probe_starts, build_ends):
        for build_start in range(0, build_end, _SWEEP_BUILD_ROWS):
            yield probe_order[probe_start:][:_SWEEP_PROBE_ROWS], build_order[
                build_start:build_end
            ][:_SWEEP_BUILD_ROWS]


def _build_probe_mask(ids: np.ndarray) -> np.ndarray:
    """Return a matrix of whether id i probes id j. Each probes itself and about half the rest."""
    return (ids[:, None] < ids) == (ids[:, None] % 2 != ids % 2)


def _build_tiles(assigned: DataFrame, width: int, cell_rows: int) -> DataFrame:
    """Split each cell group's build and probe sides into bounded blocks and pair up all blocks.

    Vectors in a cell share the same boundaries, so they share a salt (`party`) unless the cell is
    oversized.
    """
    group_rows = width * cell_rows
    salt_counts = assigned.groupBy("home").agg(
        expr(f"ceil(count(*) / {2 * cell_rows}) AS n_parties")
    )
    # Both broadcasts here have at most one row per pivot.
    assigned = assigned.join(broadcast(salt_counts), "home")
    assigned = assigned.selectExpr("*", "home + pmod(xxhash64(id), n_parties) AS party")
    vector_cols = "id", "n_copies", "embedding", "home", "party"
    build_df = assigned.selectExpr(
        *vector_cols, f"home DIV {width} AS district", "0L AS mask"
    )
    probe_df = assigned.selectExpr(
        *vector_cols, "posexplode(visits) AS (district, mask)"
    )
    probe_df = probe_df.filter("mask != 0")
    block_counts = probe_df.groupBy("district").agg(
        expr(
            f"ceil(count_if(district = home DIV {width}) / {2 * group_rows}) resident_parts"
        ),
        expr(f"ceil(count(*) / {3 * group_rows}) visitor_parts"),
    )
    block_counts = broadcast(block_counts.filter("resident_parts > 0"))

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(block_counts, "district").selectExpr(
            *df.columns,
            f"party % {side}_parts AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )

    tiled_build_df = replicate_to_tiles(build_df, "resident", "visitor")
    return tiled_build_df.unionByName(
        replicate_to_tiles(probe_df, "visitor", "resident")
    )


def _iter_candidate_batches(
    unit_vectors: np.ndarray,
    tile: pa.Table,
    pivots: np.ndarray,
    radius: float,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's probe row indices in batches, with their candidate build row indices."""
    home_cells = tile["home"].to_numpy()
    masks = tile["mask"].to_numpy()
    unit_vectors, pivots = (
        unit_vectors[:, : pivots.shape[1]],
        pivots[:, : unit_vectors.shape[1]],
    )
    cell_order = np.argsort(home_cells)
    for cell in np.unique(home_cells[masks == 0]):
        build_rows = np.flatnonzero((masks == 0) & (home_cells == cell))
        build_vectors = unit_vectors[build_rows]
        probe_rows = cell_order[masks[cell_order] >> cell % width & 1 == 1]
        source_cells, starts = np.unique(home_cells[probe_rows], return_index=True)
        for source_cell, source_rows in zip(
            source_cells, np.split(probe_rows, starts[1:])
        ):
            for probe_idx, build_idx in sweep_candidates(
                unit_vectors[source_rows],
                build_vectors,
                pivots[cell] - pivots[source_cell],
                radius,
            ):
                yield source_rows[probe_idx], build_rows[build_idx]


def _join_tile(
    tile: pa.Table, pivots: np.ndarray, radius: float, width: int, min_cosine: float
) -> pa.Table:
    """Return each linked vector in a tile with its link count and its component's lowest id."""
    ids, nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
    n_copies = tile["n_copies"].to_numpy()
    home_cells = tile["home"].to_numpy()
    scaled = _to_scaled_matrix(tile["embedding"].combine_chunks())
    unit_vectors = _normalize_rows(scaled)
    norms = np.linalg.norm(scaled, axis=1)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for probe_rows, build_rows in _iter_candidate_batches(
        unit_vectors, tile, pivots, radius, width
    ):
        cosines = (unit_vectors[probe_rows] @ unit_vectors[build_rows].T).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - _TOLERANCE)
        if not len(candidates):
            continue
        left = probe_rows[candidates // len(build_rows)]
        right = build_rows[candidates % len(build_rows)]
        is_link = (home_cells[left] != home_cells[right]) | (nodes[left] < nodes[right])
        # Recheck borderline pairs on the unnormalized values, as unit vectors carry rounding error.
        for i in np.flatnonzero(
            is_link & (cosines[candidates] < min_cosine + _TOLERANCE)
        ):
            a, b = left[i], right[i]
            is_link[i] = scaled[a] @ scaled[b] / (norms[a] * norms[b]) >= min_cosine
        left, right = left[is_link], right[is_link]
        np.add.at(n_links, nodes[left], n_copies[right])
        np.add.at(n_links, nodes[right], n_copies[left])
        union_edges(roots, nodes[left], nodes[right])
    return pa.table({"id": ids, "other_id": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return a zero-padded float64 matrix, with rows scaled by powers of two to square safely."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
