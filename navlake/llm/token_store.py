"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

Each shard is a single-row, zstd-compressed Parquet file holding document IDs, document lengths and
the bit planes of the token IDs. Spark's writer commits the files, so any file system is supported
and task retries leave no duplicate output. Shards are numbered in `doc_id` order, with gaps.
"""

import string
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright
from tokenizers import Tokenizer
from tokenizers.models import BPE

from navlake.llm.frames import save, select_text_bytes, with_offsets
from navlake.llm.tasks import (
    WorkerCache,
    arrow_schema,
    split_batches_by_bytes,
    chunk_by_weight,
    flatten_bytes,
    map_rows,
    lengths_to_offsets,
)
from navlake.llm.wavelet import BitPlane, WaveletMatrix
from navlake.llm.word_cache import TOKEN_IDS_TYPE, WordCache

SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,"
    " alphabet array<int>, planes array<binary>"
)

# A shard ID is the writer's partition ID followed by a sequence number of this many bits.
_SHARD_BITS = 24
# Position lookups are joined to shards on a segment key: the position shifted right by this much.
_SEGMENT_BITS = 20
_WORD_SEPARATOR = " \x01 "
_PUNCTUATION = ".,;:!?"
# Basic Latin to Latin Extended-A. Unicode normalisation never combines two of these.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))


@dataclass(frozen=True)
class _Shard:
    number: int
    doc_ids: list[int | None]
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """A sharded token store at `path`. Positions are zero-based token offsets into the corpus."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str | Path,
        eos_token_id: int,
        *,
        by_words: bool = False,
        shard_tokens: int = 1 << 21,
    ) -> None:
        """Tokenize `docs_df` into a new directory, appending `eos_token_id` to each document.

        Encoding uses the tokenizers library. `by_words` encodes each distinct word once, which is
        several times faster but requires a tokenizer that drops whitespace. A shard ends after the
        document that brings it to `shard_tokens`, so documents never span shards. Null or empty
        text encodes to just `eos_token_id`. Every row is stored, ordered by `doc_id` (nulls first)
        and then by text.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        if by_words and not _TextEncoder(tokenizer_json).drops_white_space():
            raise ValueError("by_words needs a tokenizer that drops white space")
        encoder_cache = WorkerCache(self.spark, tokenizer_json, _TextEncoder)
        output_schema = arrow_schema(SHARD_SCHEMA)

        def encode_docs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int | None, np.ndarray]]:
            encoder = encoder_cache.get()
            for batch in split_batches_by_bytes(batches, "text"):
                token_ids = (encoder.by_words if by_words else encoder.whole)(
                    batch["text"]
                )
                for doc_id, row in zip(batch["doc_id"].to_pylist(), token_ids):
                    yield doc_id, np.append(
                        row.values.to_numpy(), np.int32(eos_token_id)
                    )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << _SHARD_BITS
            doc_chunks = chunk_by_weight(
                encode_docs(batches), lambda doc: len(doc[1]), shard_tokens
            )
            for shard_id, shard_docs in enumerate(doc_chunks, first_shard_id):
                doc_ids, token_ids = zip(*shard_docs)
                matrix = WaveletMatrix.of(np.concatenate(token_ids))
                planes = [plane.packed for plane in matrix.planes]
                row = (
                    shard_id,
                    matrix.size,
                    doc_ids,
                    [*map(len, token_ids)],
                    matrix.alphabet,
                    planes,
                )
                yield pa.record_batch([[value] for value in row], schema=output_schema)

        (
            select_text_bytes(docs_df)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(build_shards, SHARD_SCHEMA)
            .write.options(maxRecordsPerFile=1, compression="zstd")
            .option("parquet.enable.dictionary", False)
            .parquet(self.path)
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens`, `ids_crc32` and `ids`.

        The checksum covers the token IDs as little-endian 32-bit integers. With `with_ids=False`
        the IDs are decoded only to compute the checksum, which is a cheap way to verify a store.
        """

        def decode_docs(shard: _Shard) -> Iterator[tuple]:
            tokens = shard.matrix.tokens().astype("<i4", copy=False)
            doc_offsets = shard.bounds.tolist()
            for doc_id, start, end in zip(shard.doc_ids, doc_offsets, doc_offsets[1:]):
                token_ids = tokens[start:end]
                yield doc_id, start, end - start, zlib.crc32(token_ids), (
                    token_ids if with_ids else None
                )

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
        docs_df = self._placed(
            _map_shards(self._shards(), decode_docs, schema), "start"
        )
        return docs_df if with_ids else docs_df.drop("ids")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `token` and `n_occurrences` for the given tokens, using only rank queries."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[tuple]:
            return ((token, shard.matrix.count(token)) for token in distinct_tokens)

        shard_counts_df = _map_shards(
            self._shards(), count_tokens, "token int, n bigint"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `index` in that document."""

        def locate_token(shard: _Shard) -> Iterator[tuple]:
            positions = shard.matrix.locate(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            token_indices = positions - shard.bounds[doc_indices]
            return zip(
                positions.tolist(),
                (shard.doc_ids[i] for i in doc_indices),
                token_indices.tolist(),
            )

        schema = "position bigint, doc_id bigint, index bigint"
        return self._placed(
            _map_shards(self._shards(), locate_token, schema), "position"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return the `token` at each distinct `position`, dropping out-of-range positions."""

        def read_tokens(shard: _Shard, positions: list[int]) -> Iterator[tuple]:
            return zip(positions, shard.matrix.access(np.array(positions)).tolist())

        segments_sql = f"sequence(offset >> {_SEGMENT_BITS}, (offset + n_tokens) >> {_SEGMENT_BITS})"
        segments_df = self._offsets().selectExpr(
            "*", f"explode({segments_sql}) AS stretch"
        )
        lookups_df = save(
            positions_df.selectExpr(
                "position", f"position >> {_SEGMENT_BITS} AS stretch"
            )
            .join(segments_df, "stretch")
            .filter("position - offset BETWEEN 0 AND n_tokens - 1")
            .groupBy("shard")
            .agg(expr("collect_set(position - offset) AS asked"))
        )
        shards_df = self._shards().join(lookups_df, "shard")
        return self._placed(
            _map_shards(shards_df, read_tokens, "position bigint, token int"),
            "position",
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)

    def _offsets(self) -> DataFrame:
        sizes_df = self._shards().select("shard", "n_tokens")
        return with_offsets(
            sizes_df, "n_tokens", ["shard"], shiftright("shard", _SHARD_BITS)
        )

    def _placed(self, df: DataFrame, column: str) -> DataFrame:
        """Convert the shard-local positions in `column` to corpus-wide positions."""
        offsets_df = save(self._offsets().select("shard", "offset"))
        shifted_df = df.join(offsets_df, "shard").withColumn(
            column, col(column) + col("offset")
        )
        return shifted_df.drop("shard", "offset")


def _map_shards(
    shards_df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each shard and any extra columns, prepending the shard ID to output rows."""

    def map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, size, doc_ids, lengths, alphabet, planes, *extra_args in rows:
            matrix = WaveletMatrix(
                alphabet, [BitPlane(plane, size) for plane in planes]
            )
            for row in func(
                _Shard(shard_id, doc_ids, lengths_to_offsets(lengths), matrix),
                *extra_args,
            ):
                yield shard_id, *row

    return map_rows(shards_df, map_partition, f"shard bigint, {schema}")


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._cache = WordCache(self._encode_words)
        letter_map = self._letter_spellings()
        self._letters = set(letter_map)
        self._spellings = str.maketrans(letter_map)
        self._cuts_punctuation = bool(letter_map) and self._splits_off_punctuation()

    def whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text.decode()) for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    def by_words(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_space = (data == ord(" ")) | (data == ord("\n"))
        normalised = np.where(is_space, np.uint8(ord(" ")), data)
        is_word_start = (
            is_space | _is_punctuation_after_letter(data)
            if self._cuts_punctuation
            else is_space
        )
        return self._cache.encode(normalised, offsets, is_word_start)

    def drops_white_space(self) -> bool:
        probe = " One  word,\nthen it's 12 more .\n"
        return self._encode(probe) == [
            token for word in probe.split() for token in self._encode(word)
        ]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _letter_spellings(self) -> dict[str, str]:
        """Map each Latin letter that does not split a word to its pre-tokenized form."""
        if not isinstance(self._model, BPE) or any(
            map(str.isalpha, self._added_tokens())
        ):
            return {}
        probes = {letter: self._pre_tokens(f" a{letter}a") for letter in _LATIN_LETTERS}
        return {
            letter: parts[0][1:-1]
            for letter, parts in probes.items()
            if len(parts) == 1 and parts[0][0] == parts[0][-1] == "a"
        }

    def _splits_off_punctuation(self) -> bool:
        added_token_chars = "".join(self._added_tokens())
        return all(
            char not in added_token_chars
            and self._pre_tokens(f"a{char}b") == ["a", char, "b"]
            for char in _PUNCTUATION
        )

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """Encode words, bypassing the expensive pre-tokenizer for those of only Latin letters."""
        stripped = [word.lstrip(" ") for word in words]
        is_alpha = [*map(self._letters.issuperset, stripped)]
        normalised = (
            word.translate(self._spellings) for word in compress(stripped, is_alpha)
        )
        token_ids = pa.array(
            [[token.id for token in self._model.tokenize(word)] for word in normalised],
            TOKEN_IDS_TYPE,
        )
        non_alpha_words = [word for word, alpha in zip(words, is_alpha) if not alpha]
        original_order = np.argsort(np.argsort(is_alpha, kind="stable"))
        return pa.concat_arrays([self._encode_marked(non_alpha_words), token_ids]).take(
            original_order
        )

    def _encode_marked(self, words: Sequence[str]) -> pa.Array:
        """Encode words in one call using separators, or individually if these are ambiguous."""
        separator_ids = self._encode(_WORD_SEPARATOR)
        token_ids = np.array(self._encode(_WORD_SEPARATOR.join([*words, ""])), np.int32)
        separator_positions = np.flatnonzero(np.isin(token_ids, separator_ids))
        if len(separator_ids) != 1 or len(separator_positions) != len(words):
            return pa.array(map(self._encode, words), TOKEN_IDS_TYPE)
        offsets = np.append(0, separator_positions - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.delete(token_ids, separator_positions)
        )


def _is_punctuation_after_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the punctuation bytes that directly follow an ASCII letter."""
    mask = np.zeros(len(data), bool)
    for byte in _PUNCTUATION.encode():
        mask[1:] |= data[1:] == byte
    mask[1:] &= (data[:-1] | 0x20) - np.uint8(ord("a")) < len(string.ascii_lowercase)
    return mask
