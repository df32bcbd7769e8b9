"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a minimal run of lines long enough to remove, and its minimum line hash is its
fingerprint. Identical windows select the same line, so every duplicate run is guaranteed to share
a fingerprint with its first occurrence. The positions of shared fingerprints are joined and
extended in both directions over the windows that selected them. Each extension is compared with
its earliest match rather than pairwise, so a line found in every document costs no more than any
other.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from navlake.llm.frames import (
    find_first_occurrences,
    find_later_occurrences,
    hint_shuffle_hash,
    merge_spans,
    save,
)
from navlake.llm.tasks import map_rows

_POSITIONS_SCHEMA = (
    "doc_id bigint, fingerprint bigint,"
    " extensions array<struct<digest: bigint, start: int, end: int>>"
)
_MATCH_KEY = ["fingerprint", "digest"]

# The one-element array makes Spark split the text once, not once per run.
_DEDUPLICATED_TEXT_SQL = r"""transform(array(split(text, '\n')), lines -> array_join(flatten(zip_with(
    array_prepend(removed_runs.end, 0),
    array_append(removed_runs.start, size(lines)),
    (start, end) -> slice(lines, start + 1, greatest(end - start, 0)))), '\n'))[0]"""


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 50
) -> DataFrame:
    """Remove from `text` each run of lines that duplicates one starting earlier in the corpus.

    A run qualifies if it has at least `min_lines` lines or `min_chars` characters. Earlier means a
    lower `doc_id`, or an earlier line of the same text. Comparison ignores leading and trailing
    whitespace. Blank lines are skipped, and are removed only if they fall inside a removed window.
    `removed_runs` is set to the zero-based line ranges (`start`, `end`) that were removed.

    All rows and other columns are preserved. A fully duplicated text becomes empty. Null text stays
    null, and a row with a null id is neither changed nor compared. Each id must identify a single
    text: duplicate input rows do not count as repeats of each other and produce duplicate output.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("min_lines and min_chars must be at least 1")

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            for fingerprint, extensions in winnow_lines(text, min_lines, min_chars):
                yield doc_id, fingerprint, extensions

    positions = save(
        map_rows(
            docs.select("doc_id", "text").dropna(),
            compute_fingerprints,
            _POSITIONS_SCHEMA,
        )
    )
    shared_fingerprints = save(
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matched_positions = positions.join(shared_fingerprints, "fingerprint")
    spans = save(
        matched_positions.select("doc_id", "fingerprint", inline("extensions"))
    )
    duplicate_spans = find_later_occurrences(
        spans, find_first_occurrences(spans, _MATCH_KEY), _MATCH_KEY
    )
    removed_runs = save(merge_spans(duplicate_spans)).withColumnRenamed(
        "spans", "removed_runs"
    )
    return (
        docs.drop("removed_runs")
        .join(hint_shuffle_hash(removed_runs), "doc_id", "left")
        .withColumn(
            "text", expr(f"IF(removed_runs IS NULL, text, {_DEDUPLICATED_TEXT_SQL})")
        )
        .withColumn("removed_runs", expr("coalesce(removed_runs, array())"))
    )


def winnow_lines(
    text: str, min_lines: int, min_chars: int
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield each selected line's fingerprint with the digests and line ranges of its windows."""
    lines = {
        line_no: stripped
        for line_no, line in enumerate(text.split("\n"))
        if (stripped := line.strip())
    }
    line_numbers = list(lines)
    hashes = [xxh3_128_digest(line.encode()) for line in lines.values()]
    char_offsets = [0, *accumulate(map(len, lines.values()))]
    windows = set()
    for idx, offset in enumerate(char_offsets):
        windows.add(
            (idx, min(idx + min_lines, bisect_left(char_offsets, offset + min_chars)))
        )
        windows.add(
            (
                max(
                    idx - min_lines, bisect_right(char_offsets, offset - min_chars) - 1
                ),
                idx,
            )
        )
    extensions_by_line = defaultdict(list)
    for start, end in windows:
        if start >= 0 and end <= len(hashes):
            window = hashes[start:end]
            digest = xxh3_64_intdigest(b"".join(window)) >> 1
            min_idx = start + window.index(min(window))
            extensions_by_line[min_idx].append(
                (digest, line_numbers[start], line_numbers[end - 1] + 1)
            )
    for idx, extensions in extensions_by_line.items():
        yield int.from_bytes(hashes[idx][:8], signed=True), extensions
