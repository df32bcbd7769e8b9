import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from navlake.llm.queries import WORD_TOKENIZER, token_store_round_trip
from navlake.llm.tasks import flatten_bytes
from navlake.llm.token_store import TokenStore, _TextEncoder
from navlake.llm.wavelet import WaveletMatrix
from navlake.llm.word_cache import TOKEN_IDS_TYPE, WordCache, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_rows

MORE_TEXTS = ["a<|endoftext|>b It's ΟΔΟΣ é ́", "x \x01 y", random_text(0, 20_000)]
ROWS = [
    (None, "no id"),
    *((3 * i - 20, text) for i, text in enumerate([*EDGE_CASE_TEXTS, *MORE_TEXTS])),
    *[(50, "twice")] * 2,
    *((2**40 + i, random_text(i, 60)) for i in range(40)),
]


def reference_rows(rows, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def stored_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "shards"))
    docs = documents(spark, ROWS[::-1])
    store.write(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), 2, by_words=True, shard_tokens=500
    )
    return store


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([1, 2, 63, 64, 511, 512, 513, 3000]),
    st.sampled_from([1, 2, 256, 257, 900]),
)
def test_wavelet_matrix_queries_match_uncompressed_array(size, vocab_size):
    tokens = 300 * np.random.default_rng(size).permutation(np.arange(size) % vocab_size)
    matrix = WaveletMatrix.of(tokens)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(size)), tokens)
    for token in (tokens[0], tokens[-1], 0, 7):
        assert matrix.count(token) == np.sum(tokens == token)
        assert np.array_equal(matrix.locate(token), np.flatnonzero(tokens == token))


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([[*word.encode()] for word in words], TOKEN_IDS_TYPE), 20
    )
    for seed in (0, 1, 0, 2, 1):
        texts = [random_text(seed, 30), "", random_text(9, 5)]
        content, offsets = flatten_bytes(pa.array(texts))
        ids = cache.encode(content, offsets, content == ord(" "))
        assert ids.to_pylist() == [[*text.encode()] for text in texts]


def test_per_word_encoding_matches_full_text_encoding():
    encoder = _TextEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    fragments = [
        *" \n.,;:!?'aAstzZ1" * 12,
        *map(chr, range(1, 0x180)),
        *"Σς字😀\u0301\u0308\u0338" * 6,
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "'re", "word"] * 6
    rng = np.random.default_rng(0)
    texts = [
        "".join(fragments[i] for i in row)
        for row in rng.choice(len(fragments), (5000, 12))
    ]
    texts = pa.array([*texts, "", "a", ".", "a"], pa.binary())
    assert encoder.by_words(texts).equals(encoder.whole(texts))


def test_documents_round_trip_through_compressed_files(store):
    expected = reference_rows(ROWS)
    assert stored_rows(store.documents()) == expected
    file_sizes = [file.stat().st_size for file in Path(store.path).glob("*.parquet")]
    assert len(file_sizes) > 10 and max(file_sizes) < 2 * max(
        row[2] for row in expected
    )


def test_counts_locates_and_fetches_tokens(spark, store):
    entries = [
        (row[0], offset, token)
        for row in reference_rows(ROWS)
        for offset, token in enumerate(row[-1])
    ]
    tokens = [token for _, _, token in entries]
    query_tokens = [2, tokens[500], 49_000]
    assert dict(store.counts(query_tokens).collect()) == {
        token: tokens.count(token) for token in query_tokens
    }
    eos_occurrences = {
        (position, *entry[:2])
        for position, entry in enumerate(entries)
        if entry[2] == 2
    }
    assert set(map(tuple, store.occurrences(2).collect())) == eos_occurrences
    positions_df = spark.range(-7, len(tokens) + 20, 7).toDF("position")
    assert dict(store.tokens_at(positions_df).collect()) == dict(
        list(enumerate(tokens))[::7]
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    docs = documents(spark, ROWS[:9])
    store = TokenStore(spark, str(tmp_path / "shards"))
    with pytest.raises(ValueError, match="white space"):
        store.write(docs, resolve_tokenizer_path(tokenizer_name), 2, by_words=True)
    store.write(docs, resolve_tokenizer_path(tokenizer_name), 2)
    assert stored_rows(store.documents()) == reference_rows(ROWS[:9], tokenizer_name)


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "shards"))
    store.write(documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 2)
    assert store.documents().collect() == []


def test_round_trip_matches_reference_tokenizer(spark, sample_dir):
    expected = [row[:4] for row in reference_rows(sorted(sample_rows(sample_dir)))]
    assert stored_rows(token_store_round_trip(spark, sample_dir)) == expected
