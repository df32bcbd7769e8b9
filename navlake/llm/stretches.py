"""Split texts into content-defined segments so that equal substrings always get the same key.

A window is a substring of the target match length. Its anchor is its minimizer, the lowest hash
among its n-grams (substrings of a fixed shorter length), so it depends only on the window's bytes.
Adjacent windows usually share an anchor, and the bytes of such a run of windows form one segment.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from navlake.llm.tasks import (
    BATCH_BYTES,
    unflatten_bytes,
    chunk_by_weight,
    lengths_to_offsets,
)
from navlake.session import MAX_PARTITIONS

_COLUMNS = {
    "anchor": ("bigint", "<i8"),
    "digest": ("bigint", "<i8"),
    "doc_id": ("bigint", "<i8"),
    "start": ("int", "<i4"),
    "end": ("int", "<i4"),
    "passage_start": ("int", "<i4"),
    "echoes": ("boolean", "?"),
}
_SCHEMA = ", ".join(f"{name} {sql_type}" for name, (sql_type, _) in _COLUMNS.items())
_PACKED_DTYPE = np.dtype(
    [*((name, dtype) for name, (_, dtype) in _COLUMNS.items()), ("is_shared", "?")]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 8
_INITIAL_GRAM_LENGTH = 32
_SEGMENT_WINDOWS = 128
_WINDOW_BATCH_SIZE = 1 << 16
_CONCAT_BATCH_BYTES = 1 << 15
_SEGMENT_BATCH_SIZE = 1 << 17
_BUCKETS_PER_TASK = 6


def gram_lengths(length: int) -> Iterator[int]:
    """Yield increasing n-gram lengths, up to the window length.

    Short n-grams produce fewer segments. Longer ones produce more, spread over more anchors.
    """
    gram = max(_WORD_BYTES, min(_INITIAL_GRAM_LENGTH, length // 2))
    while gram < length:
        yield gram
        gram *= 2
    yield length


def find_candidate_segments(
    passages: DataFrame, length: int, gram: int, bucket_bytes: int
) -> DataFrame:
    """Return the segments that may contain a repeated window, with no false negatives.

    Each row of `passages` holds the `content` at offset `start` in a `doc_id`. Each segment has an
    `anchor`, a `digest` of its bytes, a location (`doc_id`, `start`, `end`), a `passage_start`, and
    an `echoes` flag for whether the anchor repeats nearby.

    Most segments have a unique anchor, so segments are shuffled as packed binary records and only
    the candidates are unpacked into rows. Anchors are grouped into buckets, one per `bucket_bytes`
    of text. Buckets are assigned to tasks round-robin, because hash partitioning so few keys would
    give some tasks twice the average load.
    """
    n_buckets = (
        passages.selectExpr("sum(length(content))").first()[0] or 0
    ) // bucket_bytes + 1
    n_cores = passages.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(n_cores, n_buckets // _BUCKETS_PER_TASK + 1), MAX_PARTITIONS)

    def pack_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_groups = chunk_by_weight(
            _split_passages(batches, length),
            lambda chunk: len(chunk[-1]),
            _CONCAT_BATCH_BYTES,
        )
        for segment_arrays in chunk_by_weight(
            (_extract_segments(chunks, length, gram) for chunks in chunk_groups),
            len,
            _SEGMENT_BATCH_SIZE,
        ):
            yield _pack_by_bucket(np.concatenate(segment_arrays), n_buckets)

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["pack"])
        )
        for _, bucket in groupby(rows, lambda row: row[0]):
            for candidates in filter(
                len, _find_shared_in_bucket(packed.as_py() for _, packed in bucket)
            ):
                yield pa.record_batch(
                    {name: candidates[name].copy() for name in _COLUMNS}
                )

    # Sort so that a retried task produces the same batches, and therefore the same packed records.
    return (
        passages.select("doc_id", "start", "content")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(pack_segments, "bucket bigint, pack binary")
        .repartitionById(n_tasks, (col("bucket") % n_tasks).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(filter_candidates, _SCHEMA)
    )


def _split_passages(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Split passages into bounded-size chunks of (doc id, passage start, chunk start, bytes)."""
    for batch in batches:
        locations = zip(batch["doc_id"].to_pylist(), batch["start"].to_pylist())
        for (doc_id, start), content in zip(locations, batch["content"]):
            text = content.as_py()
            for offset in range(0, len(text) - length + 1, _WINDOW_BATCH_SIZE):
                yield doc_id, start, start + offset, text[
                    offset : offset + _WINDOW_BATCH_SIZE + length - 1
                ]


def _extract_segments(
    chunks: Sequence[tuple[int, int, int, bytes]], length: int, gram: int
) -> np.ndarray:
    """Extract segments by hashing the concatenated chunks, skipping windows that span two."""
    *locations, texts = zip(*chunks)
    concatenated = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    hashes = _gram_hashes(concatenated, gram)
    width = length - gram + 1
    anchors = _sliding_extreme(np.minimum, hashes, width)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - (length - 1)] = True
    bounds = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(bounds[1:] - bounds[:-1] > _SEGMENT_WINDOWS):
        is_boundary[bounds[i] : bounds[i + 1] : _SEGMENT_WINDOWS] = True
    bounds = np.flatnonzero(is_boundary)
    starts, ends = bounds[:-1], bounds[1:] + (length - 1)
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    is_within_chunk = ends <= offsets[chunk_idx + 1]
    starts, ends, chunk_idx = (
        starts[is_within_chunk],
        ends[is_within_chunk],
        chunk_idx[is_within_chunk],
    )

    doc_ids, passage_starts, chunk_starts = np.array(locations, np.int64)[:, chunk_idx]
    digests = [
        xxh3_64_intdigest(concatenated[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    segments = np.zeros(len(starts), _PACKED_DTYPE)
    segments["anchor"] = anchors[starts].view(np.int64)
    segments["digest"] = np.array(digests, np.uint64).view(np.int64)
    segments["doc_id"], segments["passage_start"] = doc_ids, passage_starts
    segments["start"] = starts - offsets[chunk_idx] + chunk_starts
    segments["end"] = ends - offsets[chunk_idx] + chunk_starts
    if len(repeating_anchors := _find_repeating_anchors(hashes, anchors, width)):
        segments["echoes"] = np.isin(anchors[starts], repeating_anchors)
    return segments


def _pack_by_bucket(segments: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Serialize segments into one row per bucket, salting all but each anchor's first segment."""
    representatives, remaining = _split_first_per_anchor(segments)
    salts = remaining["doc_id"] * _HASH_MULTIPLIER.astype(np.int64) + remaining["start"]
    buckets = (
        np.concatenate([representatives["anchor"], remaining["anchor"] + salts])
        % n_buckets
    )
    order = np.argsort(buckets)
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    content = np.concatenate([representatives, remaining]).take(order).view(np.uint8)
    payloads = unflatten_bytes(
        content, lengths_to_offsets(counts) * _PACKED_DTYPE.itemsize
    )
    return pa.record_batch({"bucket": bucket_ids, "pack": payloads.cast(pa.binary())})


def _find_shared_in_bucket(payloads: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Stream a bucket's candidate segments, buffering one segment per anchor regardless of skew."""
    representatives = np.zeros(0, _PACKED_DTYPE)
    for batch in chunk_by_weight(payloads, len, BATCH_BYTES):
        segments = np.frombuffer(
            b"".join([representatives.tobytes(), *batch]), _PACKED_DTYPE
        )
        representatives, remaining = _split_first_per_anchor(segments)
        yield remaining
    yield representatives.compress(
        representatives["is_shared"] | representatives["echoes"]
    )


def _split_first_per_anchor(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (one segment per anchor, the rest), setting `is_shared` on duplicate anchors."""
    segments = segments.take(np.argsort(segments["anchor"]))
    is_duplicate = np.append(False, segments["anchor"][1:] == segments["anchor"][:-1])
    segments["is_shared"] |= is_duplicate | np.append(is_duplicate[1:], False)
    return segments.compress(~is_duplicate), segments.compress(is_duplicate)


def _gram_hashes(text: bytes, gram: int) -> np.ndarray:
    """Return the hash of the `gram` bytes starting at each position."""
    hashes = (
        np.ndarray(len(text) - _WORD_BYTES + 1, "<u8", text, strides=1)
        * _HASH_MULTIPLIER
    )
    covered = _WORD_BYTES
    while step := min(covered, gram - covered):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` consecutive values by doubling."""
    covered = 1
    while step := min(covered, width - covered):
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeating_anchors(
    hashes: np.ndarray, anchors: np.ndarray, width: int
) -> np.ndarray:
    """Return anchors selected at two successive positions. Only their segments can self-match."""
    padded = np.zeros(len(anchors) + 2 * (width - 1), np.uint64)
    padded[width - 1 : len(hashes)] = anchors
    selected = hashes[hashes == _sliding_extreme(np.maximum, padded, width)]
    return selected[1:][selected[1:] == selected[:-1]]
