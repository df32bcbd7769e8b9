"""SentencePiece encoding and decoding, using a backtracking BPE encoder.

A BPE model encodes text by repeatedly merging the highest-scoring adjacent pair. A token sequence
is the BPE encoding if and only if re-merging the characters of every adjacent pair gives the same
two tokens. The encoder therefore takes the longest matching token, checks it against the previous
one, and tries a shorter token or backtracks if the check fails. A bitset of failed positions
prevents any from being retried, which keeps the running time linear in the text length.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from navlake.llm.tasks import (
    WorkerCache,
    split_batches_by_bytes,
    unflatten_bytes,
    flatten_bytes,
)
from navlake.llm.word_cache import TOKEN_IDS_TYPE, WordCache

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 600_000


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    *,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return the `keep` columns, `n_tokens` and `ids`, including BOS and EOS.

    `packed` returns the ids as binary little-endian 32-bit integers instead of an array. `decoded`
    adds a `decoded` column with the ids converted back to text. Rows are encoded independently with
    no shuffle, so duplicate rows and null document ids pass through. A null or empty text gives only
    the BOS and EOS ids. Only BPE models with byte fallback are accepted.
    """
    model = Path(model_file).read_bytes()
    PieceEncoder(model).check_against_library()
    encoder_cache = WorkerCache(docs.sparkSession, model, PieceEncoder)
    new_fields = ["n_tokens bigint", "ids binary" if packed else "ids array<int>"]
    new_fields += ["decoded string"] * decoded
    schema = StructType(
        [*docs.select(*keep).schema, *StructType.fromDDL(", ".join(new_fields))]
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_cache.get()
        for batch in split_batches_by_bytes(batches, "_text"):
            ids = encoder.encode(batch["_text"].to_pylist())
            new_columns = [
                ids.value_lengths().cast(pa.int64()),
                _pack_ids(ids) if packed else ids,
            ]
            if decoded:
                new_columns.append(_decode_ids(encoder.processor, ids))
            yield pa.record_batch(
                [*batch.columns[:-1], *new_columns], names=schema.names
            )

    return docs.select(*keep, expr("coalesce(text, '') AS _text")).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode the `ids` array into a `decoded` text column. Null ids decode to an empty string."""
    processor_cache = WorkerCache(
        encoded.sparkSession, Path(model_file).read_bytes(), _load_processor
    )

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_ids(processor_cache.get(), ids)

    non_null_ids = expr("CAST(coalesce(array_compact(ids), array()) AS ARRAY<INT>)")
    return encoded.withColumn("decoded", decode_batch(non_null_ids))


class PieceEncoder:
    """A per-task BPE encoder that uses SentencePiece for the vocabulary and text normalisation."""

    def __init__(self, model: bytes):
        self.processor = processor = _load_processor(model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._pieces = [processor.id_to_piece(token) for token in range(len(processor))]
        self._tokens = {
            piece: token
            for token, piece in enumerate(self._pieces)
            if not any(check(token) for check in special_token_checks)
        }
        self._scores = {
            piece: processor.get_score(token) for piece, token in self._tokens.items()
        }
        self._characters = {piece for piece in self._tokens if len(piece) == 1}
        self._bytes = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._lengths = [len(piece) for piece in self._pieces]
        self._shorter = [self._longest_proper_prefix(piece) for piece in self._pieces]
        # Run over the reversed text, the automaton reports the tokens that start at each position.
        self._automaton = ahocorasick.Automaton()
        # Text can be split at a character boundary if no token contains the byte pair across it.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for piece, token in self._tokens.items():
            self._automaton.add_word(piece[::-1], token)
            piece_bytes = piece.encode()
            for pair in zip(piece_bytes, piece_bytes[1:]):
                self._can_cut[pair] = False
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}
        self._cache = WordCache(
            lambda words: pa.array(map(self._encode_word, words), TOKEN_IDS_TYPE)
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, wrapped in the BOS and EOS ids."""
        normalised = [self.processor.normalize(text) for text in texts]
        content, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        is_word_start = np.ones(len(content), bool)
        is_word_start[1:] = self._can_cut[content[:-1], content[1:]]
        content_ids = self._cache.encode(content, offsets, is_word_start)
        id_offsets = content_ids.offsets.to_numpy()
        special_ids = np.tile(
            [self.processor.bos_id(), self.processor.eos_id()], len(texts)
        )
        ids = np.insert(
            content_ids.values.to_numpy(), np.repeat(id_offsets, 2)[1:-1], special_ids
        )
        return pa.ListArray.from_arrays(
            id_offsets + 2 * np.arange(len(id_offsets), dtype=np.int32), ids
        )

    def check_against_library(self) -> None:
        """Raise if a sample text built from the vocabulary encodes differently in SentencePiece."""
        sample_text = "".join(list(self._tokens)[::29]) + " \U0010fffd"
        if self.encode([sample_text])[0].as_py()[1:-1] != self.processor.encode(
            sample_text
        ):
            raise ValueError(
                "only merge-type (BPE) models with byte fallback are supported"
            )

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Out-of-vocabulary characters never merge and fall back to byte tokens."""
        if self._characters.issuperset(word):
            return self._backtrack(word)
        tokens = []
        for in_vocab, characters in groupby(word, self._characters.__contains__):
            run = "".join(characters)
            tokens += (
                self._backtrack(run)
                if in_vocab
                else [self._bytes[b] for b in run.encode()]
            )
        return tokens

    def _backtrack(self, word: str) -> list[int]:
        n_chars = len(word)
        # Keyed by the number of characters after a position. The longest match is reported first.
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        lengths = self._lengths
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        vocab_size = len(lengths)
        failed_positions = bytearray(n_chars // 8 + 1)
        tokens: list[int] = []
        position, token = 0, longest_match[n_chars - 1]
        while True:
            if token == _NO_TOKEN:
                failed_positions[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= lengths[token]
                token = prefix_tokens[token]
                continue
            end = position + lengths[token]
            is_valid = not failed_positions[end >> 3] >> (end & 7) & 1
            if is_valid:
                prev_token = tokens[-1] if tokens else _NO_TOKEN
                is_valid = pair_cache.get(pair_key := prev_token * vocab_size + token)
                if is_valid is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._survives_merging(
                        prev_token, token
                    )
            if not is_valid:
                token = prefix_tokens[token]
                continue
            tokens.append(token)
            if end == n_chars:
                return tokens
            position = end
            token = longest_match[n_chars - 1 - end]

    def _survives_merging(self, prev_token: int, token: int) -> bool:
        """Return whether BPE reproduces the token pair (or a lone first token) from its characters."""
        expected = [
            self._pieces[token_id]
            for token_id in (prev_token, token)
            if token_id != _NO_TOKEN
        ]
        symbols = list("".join(expected))
        get_score = self._scores.get
        merge_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols == expected

    def _longest_proper_prefix(self, piece: str) -> int:
        prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
        return next((self._tokens[p] for p in prefixes if p in self._tokens), _NO_TOKEN)


def _load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return unflatten_bytes(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    ).cast("binary")


def _decode_ids(
    processor: sentencepiece.SentencePieceProcessor, ids: pa.Array
) -> pa.Array:
    rows = (row.values.to_numpy() for row in ids)
    return pa.array(
        [processor.decode(row) if len(row) else "" for row in rows], pa.string()
    )
