"""Exact substring deduplication, using one run-length index per shard.

An index of the whole corpus would not fit in memory, and sharding by document would require
comparing every pair of shards. Texts are therefore sharded by content: they are split into segments
whose anchor (a minimizer hash) co-locates equal substrings, and segments with a unique anchor are
skipped. As in prefix-free parsing, each distinct segment is indexed once, at its first occurrence,
and later occurrences are duplicates in full. Each shard then builds its run-length index, streams
its matching statistics and marks the long matches.

If an anchor has too many distinct contexts for one shard (a hot key, such as boilerplate), its
segments are split again using longer n-grams. This always terminates, because an n-gram as long as
the window leaves no room for context.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from navlake.llm.frames import (
    find_first_occurrences,
    find_later_occurrences,
    hint_shuffle_hash,
    merge_spans,
    save,
    select_text_bytes,
)
from navlake.llm.run_length_index import RunLengthIndex
from navlake.llm.stretches import gram_lengths, find_candidate_segments
from navlake.llm.tasks import chunk_by_weight, map_rows

_SEGMENT_KEY = ["anchor", "digest", "echoes"]

# In both expressions, the one-element array makes Spark fetch the text once, not once per span.
_EXTRACT_SEGMENTS_SQL = """transform(array(text), whole -> transform(wanted, one -> struct(
    one.anchor AS anchor, one.is_hot AS is_hot, one.start AS start,
    substring(whole, one.start - passage_start + 1, one.end - one.start) AS content)))[0]"""
_DEDUPLICATED_TEXT_SQL = """transform(array(text), whole -> CAST(array_join(zip_with(
    array_prepend(spans.end, 0),
    array_append(spans.start, length(whole)),
    (start, end) -> CAST(substring(whole, start + 1, end - start) AS STRING)), '') AS BINARY))[0]"""


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    Earlier means a lower `doc_id`, or a lower offset in the same text, including overlaps. Matching
    runs on the original UTF-8 bytes and never crosses documents. Each row gets `n_bytes`, the
    maximal removed `spans` (`start`, `end`), and the `kept` bytes, which may split a character.
    Each index covers at most slightly more than `shard_bytes`.

    A null text is treated as empty. Rows with a null id are neither changed nor compared. Each id
    must identify a single text: duplicate input rows do not match each other and produce duplicate
    output rows.
    """
    if length < 8:
        raise ValueError(f"length must be at least 8, not {length}")
    texts = select_text_bytes(docs)
    repeated_spans = reduce(
        DataFrame.unionByName, _find_repeated_spans(texts.dropna(), length, shard_bytes)
    )
    return texts.join(
        hint_shuffle_hash(save(merge_spans(repeated_spans))), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "CAST(length(text) AS BIGINT) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"IF(spans IS NULL, text, {_DEDUPLICATED_TEXT_SQL}) AS kept",
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield spans covering all repeats. Later passes read only the segments of hot anchors."""
    passages = texts.selectExpr("doc_id", "0 AS start", "text AS content")
    for gram in gram_lengths(length):
        segments = save(find_candidate_segments(passages, length, gram, shard_bytes))
        distinct_segments = save(
            find_first_occurrences(segments, _SEGMENT_KEY, also=["passage_start"])
        )
        segments_to_index = save(
            _select_segments_to_index(distinct_segments, passages, shard_bytes)
        )
        needs_split = col("is_hot") & lit(gram < length)
        yield _find_indexed_matches(
            segments_to_index.filter(~needs_split), length, shard_bytes // 4
        )
        yield find_later_occurrences(segments, distinct_segments, _SEGMENT_KEY)
        passages = segments_to_index.filter(needs_split)
        if passages.isEmpty():
            return


def _select_segments_to_index(
    distinct_segments: DataFrame, passages: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return the content of each distinct segment that could match another segment or itself."""
    locations = distinct_segments.select("anchor", "echoes", "first.*")
    anchors = save(
        locations.groupBy("anchor")
        .agg(
            expr("count(*) > 1 OR bool_or(echoes) AS can_match"),
            expr(f"sum(end - start) > {shard_bytes} AS is_hot"),
        )
        .filter("can_match")
    )
    texts = passages.selectExpr("doc_id", "start AS passage_start", "content AS text")
    spans_by_passage = (
        locations.join(anchors, "anchor")
        .repartition("doc_id")
        .groupBy("doc_id", "passage_start")
        .agg(expr("collect_list(struct(anchor, is_hot, start, end)) AS wanted"))
    )
    texts_with_spans = texts.join(
        hint_shuffle_hash(spans_by_passage), ["doc_id", "passage_start"]
    )
    return texts_with_spans.selectExpr("doc_id", f"inline({_EXTRACT_SEGMENTS_SQL})")


def _find_indexed_matches(
    segments: DataFrame, length: int, target_bytes: int
) -> DataFrame:
    """Pack whole anchor groups, each in corpus order, into shards and return the repeated spans."""

    def find_partition_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        distinct_rows = (row for row, _ in groupby(rows))
        anchor_groups = (
            list(group) for _, group in groupby(distinct_rows, lambda row: row[0])
        )
        for shard in chunk_by_weight(
            anchor_groups,
            lambda group: sum(len(row[-1]) for row in group),
            target_bytes,
        ):
            _, doc_ids, starts, texts = zip(*chain.from_iterable(shard))
            index = RunLengthIndex(texts)
            repeated = index.repeated_starts(length)
            first_starts = repeated[np.diff(repeated, prepend=-2) > 1]
            last_starts = repeated[np.diff(repeated, append=-1) != 1]
            segment_idx = np.searchsorted(index.starts, first_starts, "right") - 1
            offsets = np.array(starts)[segment_idx] - index.starts[segment_idx]
            spans = (
                np.array(doc_ids)[segment_idx],
                first_starts + offsets,
                last_starts + offsets + length,
            )
            yield from zip(*(column.tolist() for column in spans))

    sorted_segments = (
        segments.select("anchor", "doc_id", "start", "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
    )
    return map_rows(
        sorted_segments, find_partition_spans, "doc_id bigint, start int, end int"
    )
