"""Shingling, MinHash signatures and Jaccard similarity checks for document pairs."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

BAND_HASHES = 6
BATCH_HASHES = 24

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


class SimilarityTest:
    """Checks whether the Jaccard similarity of two shingle sets is at least `threshold`.

    A signature stores one byte of each MinHash value. The number of bands is chosen so that the
    false negative rate at the threshold is half of `miss_probability`. The other half is the error
    budget for sequential pruning (Satuluri and Parthasarathy, 2012).
    """

    def __init__(self, shingle_words: int, threshold: float, miss_probability: float):
        if (
            shingle_words < 1
            or not 0.5 <= threshold <= 1
            or not 0 < miss_probability < 1
        ):
            raise ValueError(
                "needs a word a shingle, a threshold of 0.5 to 1 and a probability"
            )
        self.shingle_words = shingle_words
        self._threshold = Fraction(str(threshold))
        match_probability = min(threshold + (1 - threshold) / 256, 0.999)
        log_band_miss = math.log1p(-(match_probability**BAND_HASHES))
        self.n_bands = math.ceil(math.log(miss_probability / 2) / log_band_miss)
        n_hashes = self.n_bands * BAND_HASHES
        seeds = [xxh3_64_intdigest(b"", seed) for seed in range(n_hashes)]
        self._multipliers = np.array(seeds, np.uint64).astype(np.uint32) | np.uint32(1)
        batch_ends = [*range(BATCH_HASHES, n_hashes, BATCH_HASHES), n_hashes]
        error_budget = miss_probability / 2 / len(batch_ends)
        self.least_matches = {
            end: _min_required_matches(end, match_probability, error_budget)
            for end in batch_ends
        }

    @property
    def most_unshared(self) -> Fraction:
        """The maximum symmetric difference of two similar sets, relative to their summed sizes."""
        return (1 - self._threshold) / (1 + self._threshold)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles after ASCII lowercasing."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for i in range(1, width):
            hashes = (
                hashes ^ hashes >> np.uint64(29)
            ) * _HASH_MULTIPLIER + word_hashes[i : i + len(hashes)]
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full_like(self._multipliers, 0xFFFFFFFF)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint32(1)).astype(np.uint8)

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the row indices of `candidates` that pass pruning, by descending match count.

        Hashes are compared in batches. A candidate is pruned as soon as its posterior probability
        of reaching the threshold falls below the per-batch error budget.
        """
        active = np.arange(len(candidates))
        matches = np.zeros(len(candidates), int)
        start = 0
        for end, min_matches in self.least_matches.items():
            if not len(active):
                break
            matches += (candidates[active, start:end] == signature[start:end]).sum(
                axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return active[np.argsort(-matches, kind="stable")]

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two full, non-empty sets against the threshold."""
        intersection = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        union = len(left) + len(right) - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )


def _min_required_matches(
    n_hashes: int, match_probability: float, error_budget: float
) -> int:
    """Return the fewest matches for which P(match rate >= `match_probability`) >= `error_budget`.

    Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass
    above `match_probability` equals the probability of at most m successes in n + 1 trials.
    """
    trials = n_hashes + 1
    log_hit = math.log(match_probability)
    log_miss = math.log1p(-match_probability)
    log_pmf = (
        math.log(math.comb(trials, m)) + m * log_hit + (trials - m) * log_miss
        for m in range(trials)
    )
    return sum(cdf < error_budget for cdf in accumulate(map(math.exp, log_pmf)))
