"""A run-length Burrows-Wheeler index of one shard (Gagie, Navarro and Prezza, 2018).

The suffix array is needed only during construction. The index keeps one entry per run of equal
symbols in the BWT: the run's first row, its LF-mapping target, and the suffix array sample at its
end. The more repetitive the shard, the fewer runs there are.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from navlake.llm.components import find_component_roots
from navlake.llm.tasks import lengths_to_offsets

_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 7
_COMPARISON_BATCH_SIZE = 16


class RunLengthIndex:
    """An index over concatenated byte strings, each followed by a separator.

    `starts` holds the offset of each string. Matches never cross a separator.
    """

    def __init__(self, texts: Sequence[bytes]):
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.starts = offsets[:-1]
        self._ends = offsets[1:] - 1
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8) + np.uint16(1)
        symbols[self._ends] = 0
        padded = np.pad(symbols, (0, _COMPARISON_BATCH_SIZE))
        self._ahead = sliding_window_view(padded, _COMPARISON_BATCH_SIZE)

        suffix_array = build_suffix_array(symbols)
        self._separators = suffix_array[: len(texts)].copy()
        bwt = symbols[suffix_array - 1]
        self._run_rows = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        run_lengths = np.diff(self._run_rows, append=len(symbols))
        symbol_order = np.argsort(bwt[self._run_rows], kind="stable")
        self._run_targets = np.empty_like(run_lengths)
        self._run_targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        # Each run stores the text position of the last symbol of the preceding run in LF order.
        run_ends = suffix_array[self._run_rows + run_lengths - 1] - 1
        run_ends[bwt[self._run_rows] == 0] = self._separators[-1]
        self._samples = np.empty_like(run_lengths)
        self._samples[symbol_order] = np.roll(run_ends[symbol_order], 1)

    @property
    def n_runs(self) -> int:
        return len(self._run_rows)

    def matching_statistics(self, max_length: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Stream all strings backwards through the index, one symbol per string per step.

        Each step yields the current positions, the position of each one's lexicographically
        preceding suffix, and their match lengths, capped at `max_length`. Within a run, the match
        extends by one symbol. At a run head, it jumps to the sampled end of the previous run and
        its length is recomputed.
        """
        rows = np.arange(len(self._separators))
        positions, predecessors = self._separators, np.roll(self._separators, 1)
        text_starts = self.starts[np.searchsorted(self._ends, positions)]
        lengths, n_steps = np.zeros_like(rows), 0
        while (active := positions > text_starts).any():
            rows, positions, predecessors, lengths, text_starts = (
                state[active]
                for state in (rows, positions, predecessors, lengths, text_starts)
            )
            runs = np.searchsorted(self._run_rows, rows, "right") - 1
            run_offsets = rows - self._run_rows[runs]
            rows, positions, predecessors = (
                self._run_targets[runs] + run_offsets,
                positions - 1,
                predecessors - 1,
            )
            lengths, n_steps = np.minimum(lengths + 1, max_length), n_steps + 1
            heads = np.flatnonzero(run_offsets == 0)
            predecessors[heads] = self._samples[runs[heads]]
            lengths[heads] = self._agreement(
                positions[heads], predecessors[heads], min(n_steps, max_length)
            )
            yield positions, predecessors, lengths

    def repeated_starts(self, length: int) -> np.ndarray:
        """Return the sorted positions whose next `length` bytes also occur at a lower position."""
        matches = [np.zeros((2, 0), np.int64)]
        for positions, predecessors, lengths in self.matching_statistics(length):
            matches.append(np.stack([positions, predecessors])[:, lengths == length])
        # Equal substrings are adjacent in suffix order, so they form one connected component.
        positions, earliest = find_component_roots(*np.concatenate(matches, axis=1))
        return positions[positions != earliest]

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest common prefix length of each position pair, capped at `max_length`."""
        lcp = np.full(len(left), max_length)
        active = np.arange(len(left))
        for offset in range(0, max_length, _COMPARISON_BATCH_SIZE):
            mismatches = (
                self._ahead[left[active] + offset]
                != self._ahead[right[active] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
            lcp[active[has_mismatch]] = np.minimum(
                offset + first_mismatch[has_mismatch], max_length
            )
            active = active[~has_mismatch]
        return lcp


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    size = len(symbols)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, _PACKED_SYMBOLS))
    keys = np.zeros(size, np.int64)
    for offset in range(_PACKED_SYMBOLS):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    prefix_length = _PACKED_SYMBOLS
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        sorted_suffixes = suffix_array[tied][order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied] = sorted_suffixes
        ranks[sorted_suffixes] = np.maximum.accumulate((tied + 1) * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        keys = (
            ranks[sorted_suffixes].astype(np.int64) << 32
            | ranks[sorted_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
