"""Near-duplicate clustering with MinHash LSH, sequential Bayesian pruning and exact verification.

Two documents are candidates if their signatures match on a band. Each LSH bucket is identified by
its minimum id (`hub`), and a document is shuffled once per hub, however many bands map to it. Tasks
verify candidates in memory, skip pairs that are already connected, and emit only edges that merge
two components, so candidate pairs are never materialized as rows.

An oversized bucket is split into blocks. The first pass compares only within blocks, which is
enough to connect highly similar documents. The second compares documents still outside the bucket's
largest component against all of its blocks, so splitting loses no edges. Documents with too many
unique shingles to match each other (`is_loner`) are needed only on the probe side of that pass.
This keeps it linear for large sets of documents that share a template, or that are similar only
to a common original.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, collect_list, count, expr
from xxhash import xxh3_128_digest

from navlake.llm.components import EDGE_SCHEMA, components
from navlake.llm.frames import hint_shuffle_hash, save, select_text_bytes
from navlake.llm.signatures import BAND_HASHES, SimilarityTest
from navlake.llm.tasks import map_rows

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
_TILE_KEY = ["hub", "tile_row", "tile_column"]

# Bit flags for a document's role in a tile: probe (_LOOKS*) or match target (_FOUND_*). A target
# that also probes is matched only by higher ids, so no pair is tested twice. An `is_loner`
# document is never a target, so it probes higher ids too.
_LOOKS = 1
_FOUND_FROM_ABOVE = 2
_FOUND_BY_ALL = 4
_LOOKS_ABOVE = 8

# Fixed overhead added to each document's shingle count, which also bounds documents per block.
_BASE_WEIGHT = 1024


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    block_weight: int = 1 << 19,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Each row gets `n_shingles`, `component_id` (the lowest `doc_id` in its connected component) and
    `kept` (whether that is its own id). There are no false positives, and each edge is missed with
    probability at most `miss_probability`. A task holds about twice `block_weight` shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words forms a
    single shingle. Rows with a null id, null text or no words match nothing. Each id must identify
    a single text, and duplicate input rows produce duplicate output rows.
    """
    test = SimilarityTest(shingle_words, threshold, miss_probability)

    def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = test.shingles(text)
            if doc_id is None or not len(shingles):
                yield doc_id, len(shingles), None, None
            else:
                signature = test.signature(shingles).tobytes()
                yield doc_id, len(shingles), xxh3_128_digest(
                    shingles.tobytes()
                ), signature

    texts = select_text_bytes(docs)
    signatures = save(map_rows(texts, compute_signatures, _SIGNATURE_SCHEMA))
    representatives = save(
        signatures.dropna()
        .groupBy("digest", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("id"))
    )
    roots = _cluster_candidates(
        _assign_buckets(representatives, test.n_bands), texts, test, block_weight
    )
    return (
        signatures.join(representatives.select("digest", "id"), "digest", "left")
        .withColumn("id", coalesce("id", "doc_id"))
        .join(roots, "id", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(root, id) AS component_id")
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def _assign_buckets(representatives: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per bucket (`hub`) and member `id`, with its `bands` and `weight`."""
    bucket_key = (
        f"xxhash64(band, substring(signature, band * {BAND_HASHES} + 1, {BAND_HASHES}))"
    )
    bands = representatives.selectExpr(
        "*", f"explode(sequence(0, {n_bands - 1})) AS band"
    )
    bands = bands.selectExpr("id", "n_shingles", "band", f"{bucket_key} AS key")
    buckets = bands.groupBy("key").agg(
        F.min("id").alias("hub"), count("*").alias("n_members")
    )
    return save(
        bands.join(save(buckets.filter("n_members > 1").select("key", "hub")), "key")
        .groupBy("hub", "id")
        .agg(
            collect_list("band").alias("bands"),
            (F.max("n_shingles") + _BASE_WEIGHT).alias("weight"),
        )
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, test: SimilarityTest, block_weight: int
) -> DataFrame:
    """Verify candidate pairs and map each matched `id` to its component's `root`."""
    texts = save(
        texts.toDF("id", "text").join(hint_shuffle_hash(members), "id", "left_semi")
    )
    oversized_buckets = save(
        members.groupBy("hub")
        .agg(ceil(F.sum("weight") / block_weight).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    edges = _verify(
        _build_intra_block_tiles(members.join(oversized_buckets, "hub", "left")),
        texts,
        test,
    )
    roots = components(edges)
    if oversized_buckets.isEmpty():
        return roots
    unresolved = _find_multi_component_buckets(
        members.join(oversized_buckets, "hub", "left_semi"), roots
    )
    if unresolved.isEmpty():
        return roots
    probe_texts = texts.join(
        hint_shuffle_hash(unresolved.filter("is_outside")), "id", "left_semi"
    )
    unresolved = save(
        unresolved.join(
            _find_unmatchable_documents(probe_texts, test), "id", "left"
        ).fillna({"is_loner": False})
    )
    cross_block_edges = _verify(
        _build_cross_block_tiles(unresolved, block_weight), texts, test
    )
    return (
        roots
        if cross_block_edges.isEmpty()
        else components(edges.unionByName(cross_block_edges))
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small bucket, and hash oversized buckets twice so their blocks overlap."""
    return members.selectExpr(
        "*", "explode(IF(n_blocks IS NULL, array(0L), array(0L, 1L))) AS tile_row"
    ).selectExpr(
        "*",
        "pmod(xxhash64(hub, tile_row, id), coalesce(n_blocks, 1)) AS tile_column",
        "id AS label",
        f"{_LOOKS | _FOUND_FROM_ABOVE} AS role",
    )


def _find_multi_component_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component.

    `label` is the member's component, and `is_outside` flags members not in the bucket's largest.
    """
    members = save(
        members.join(roots, "id", "left").withColumn("label", coalesce("root", "id"))
    )
    buckets = save(
        members.groupBy("hub", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            expr("max_by(label, struct(weight, label)) largest"),
            expr("count(*) n_groups"),
        )
        .filter("n_groups > 1")
    )
    return members.join(buckets, "hub").selectExpr(
        *members.columns, "label != largest AS is_outside"
    )


def _find_unmatchable_documents(texts: DataFrame, test: SimilarityTest) -> DataFrame:
    """Flag each `id` whose fraction of unique shingles is too high to match another in `texts`."""

    def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, test.shingles(text).view(np.int64)) for doc_id, text in rows)

    max_unique_ratio = test.most_unshared
    return (
        map_rows(texts, compute_shingles, "id bigint, shingles array<bigint>")
        .selectExpr(
            "id", "size(shingles) AS n_shingles", "explode(shingles) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            *map(expr, ["min(id) id", "max(id) last_id", "min(n_shingles) n_shingles"])
        )
        .filter("id = last_id")
        .groupBy("id", "n_shingles")
        .count()
        .filter(
            f"count * {max_unique_ratio.denominator}BD > n_shingles * {max_unique_ratio.numerator}BD"
        )
        .selectExpr("id", "true AS is_loner")
    )


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles pairing each block of a bucket's `is_outside` probes with each target block."""
    members = members.selectExpr("*", "NOT (is_outside AND is_loner) AS waits")
    grid_sizes = save(
        members.groupBy("hub").agg(
            expr(
                f"ceil(sum(weight) FILTER (WHERE is_outside) / {block_weight}) AS n_rows"
            ),
            expr(
                f"ceil(sum(weight) FILTER (WHERE waits) / {block_weight}) AS n_columns"
            ),
        )
    )
    members = members.join(grid_sizes, "hub")
    probes = members.filter("is_outside").selectExpr(
        "*",
        "pmod(xxhash64(id), n_rows) AS tile_row",
        "explode(sequence(0, n_columns - 1)) AS tile_column",
        f"IF(is_loner, {_LOOKS | _LOOKS_ABOVE}, {_LOOKS}) AS role",
    )
    targets = members.filter("waits").selectExpr(
        "*",
        "explode(sequence(0, n_rows - 1)) AS tile_row",
        "pmod(xxhash64(id), n_columns) AS tile_column",
        f"IF(is_outside, {_FOUND_FROM_ABOVE}, {_FOUND_BY_ALL}) AS role",
    )
    return probes.unionByName(targets)


def _verify(tiles: DataFrame, texts: DataFrame, test: SimilarityTest) -> DataFrame:
    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, lambda row: row[: len(_TILE_KEY)]):
            yield from _find_tile_edges((row[len(_TILE_KEY) :] for row in tile), test)

    sorted_tiles = (
        texts.join(hint_shuffle_hash(tiles), "id")
        .select(*_TILE_KEY, "id", "label", "role", "bands", "text")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "id")
    )
    return save(map_rows(sorted_tiles, verify_partition, EDGE_SCHEMA))


def _find_tile_edges(
    rows: Iterable[tuple], test: SimilarityTest
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the tile's verified candidate pairs."""
    ids, labels, roles, bands, shingle_sets = zip(
        *((*member, test.shingles(text)) for *member, text in rows)
    )
    ids = np.array(ids)
    labels = np.array(labels)
    roles = np.array(roles)
    signatures = np.stack([test.signature(shingles) for shingles in shingle_sets])
    band_keys = signatures.reshape(len(ids), -1, BAND_HASHES) @ 256 ** np.arange(
        BAND_HASHES
    )
    target_for_all = roles & _FOUND_BY_ALL > 0
    target_for_higher = roles & _FOUND_FROM_ABOVE > 0
    for probe in np.flatnonzero(roles & _LOOKS):
        eligible = (
            target_for_higher
            if roles[probe] & _LOOKS_ABOVE
            else target_for_higher & (ids < ids[probe])
        )
        candidates = np.flatnonzero(
            (target_for_all | eligible) & (labels != labels[probe])
        )
        band_matches = band_keys[candidates] == band_keys[probe]
        # Test each pair only in the bucket of its first matching band.
        band_in_bucket = np.bincount(bands[probe], minlength=test.n_bands) > 0
        candidates = candidates[
            band_matches.any(axis=1) & band_in_bucket[band_matches.argmax(axis=1)]
        ]
        for candidate in candidates[
            test.survivors(signatures[probe], signatures[candidates])
        ].tolist():
            if labels[candidate] != labels[probe] and test.is_similar(
                shingle_sets[probe], shingle_sets[candidate]
            ):
                labels[labels == labels[candidate]] = labels[probe]
                yield int(ids[probe]), int(ids[candidate])
