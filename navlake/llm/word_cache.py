"""A word-level tokenization cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from navlake.llm.tasks import unflatten_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 512


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Cache the token IDs of up to `capacity` words, calling `encode_words` only on cache misses.

    A word is any span of text whose token IDs do not depend on its context. Words are compared
    byte for byte, so caching affects performance but never the result.
    """

    def __init__(
        self,
        encode_words: Callable[[Sequence[str]], pa.Array],
        capacity: int = 1_200_000,
    ):
        self._encode_new = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return the token IDs of each text in `data`, given a mask of bytes that start a word."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(unflatten_bytes(data, word_offsets))
        token_ids = self._look_up(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, offsets)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(first_word_indices), token_ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            self._forget_rare_words()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        is_miss = cache_indices < 0
        new_words = distinct_words.filter(pa.array(is_miss))
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        texts = new_words.cast(pa.large_string()).to_pylist()
        encoded = [self._encode_new(batch) for batch in batched(texts, _WORDS_PER_CALL)]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses[hit_indices] += 1
        self._uses = np.append(self._uses, np.ones(len(new_words), np.int32))
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _forget_rare_words(self) -> None:
        top_indices = np.argsort(-self._uses)[: self._capacity * 3 // 4]
        self._words, self._ids = self._words.take(top_indices), self._ids.take(
            top_indices
        )
        self._uses = self._uses[top_indices] // 2
