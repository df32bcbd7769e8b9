"""A wavelet matrix over one shard of token IDs (Claude, Navarro and Ordóñez, 2015).

Tokens are assigned codes by descending frequency. Each plane holds one bit of every code, most
significant bit first, and codes are stably sorted by that bit between planes. Rank queries (count
bits) map a position to the next plane, and select queries (find the n-th bit) map it back.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A vector of `size` bits with a lazily built rank directory of one count per 512 bits."""

    def __init__(self, packed: bytes, size: int):
        self.packed = packed
        self.size = size
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        raw = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(raw, count=self.size, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self._blocks[blocks] & ((np.uint64(1) << mask_widths) - np.uint64(1))
        return self._ones_before[blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        unpacked = np.unpackbits(self._blocks[blocks].view(np.uint8), bitorder="little")
        counts = block_ranks[blocks + 1] - block_ranks[blocks]
        rank_offsets = np.cumsum(counts) - counts - block_ranks[blocks]
        unpacked_positions = np.flatnonzero(unpacked == bit)[
            ranks + rank_offsets[inverse]
        ]
        return blocks[inverse] * _BLOCK_BITS + unpacked_positions % _BLOCK_BITS

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self._zeros + ones, positions - ones)

    def ascend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions in the next plane back to this one; the inverse of `descend`."""
        return self.select(bit, positions - bit * self._zeros)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(
            0, np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()
        )

    @property
    def _zeros(self) -> int:
        return self.size - int(self._ones_before[-1])


class WaveletMatrix:
    """A token sequence that supports access, count and locate queries without full decoding."""

    def __init__(self, alphabet: Sequence[int], planes: Sequence[BitPlane]):
        self.alphabet = np.asarray(alphabet, np.int32)
        self.planes = planes
        self.size = planes[0].size

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            zero_positions = np.flatnonzero(~bits)
            sorted_codes, codes = codes, np.empty_like(codes)
            codes[zero_positions] = sorted_codes[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = sorted_codes[len(zero_positions) :] | (
                1 << shift
            )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Count a token's occurrences, in time independent of its frequency."""
        start, end = self._range(self._path(token))
        return int(end - start)

    def locate(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        path = self._path(token)
        positions = np.arange(*self._range(path))
        for plane, bit in reversed(path):
            positions = plane.ascend(positions, bit)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs of a token's code, or an empty list if it is absent."""
        shifts = range(len(self.planes) - 1, -1, -1)
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            (plane, code >> shift & 1)
            for code in codes
            for plane, shift in zip(self.planes, shifts)
        ]

    def _range(self, path: list[tuple[BitPlane, int]]) -> np.ndarray:
        bounds = np.array([0, self.size if path else 0])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return bounds
