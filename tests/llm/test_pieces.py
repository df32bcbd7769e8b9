import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from navlake.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from navlake.llm.queries import PIECE_MODEL, piece_round_trip
from navlake.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_rows

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\r",
    "\n",
    "the",
    "ing",
    "a",
    "=",
    "--",
    "1",
    "é",
    "字",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(resolve_tokenizer_path(PIECE_MODEL).read_bytes())


def reference_token_ids(encoder, text):
    return encoder.processor.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_sentencepiece(encoder, texts):
    assert encoder.encode(texts).to_pylist() == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_tie_breaking_on_repeated_characters_matches_sentencepiece(encoder):
    texts = [
        f"{char * n}{suffix}"
        for char in " =-a.*"
        for n in range(70)
        for suffix in ("", "x")
    ]
    assert encoder.encode(texts).to_pylist() == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_edge_case_round_trip_matches_sentencepiece(spark, encoder):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    long_word = random_text(1, 20_000).replace(" ", "")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 20_000), long_word]),
        (3, "one"),
        (None, "no id"),
    ]
    actual = decode_pieces(
        encode_pieces(documents(spark, rows), model_path), model_path
    ).collect()
    expected = [(doc_id, reference_token_ids(encoder, text)) for doc_id, text in rows]
    assert Counter(
        (r.doc_id, r.n_tokens, tuple(r.ids), r.decoded) for r in actual
    ) == Counter(
        (doc_id, len(ids), tuple(ids), encoder.processor.decode(ids))
        for doc_id, ids in expected
    )


def test_null_ids_decode_to_empty_string_and_empty_input_returns_no_rows(spark):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 1],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_pieces(ids_df, model_path).collect()] == [
        "",
        "",
        "",
    ]
    assert encode_pieces(documents(spark, []), model_path).collect() == []


def test_digests_match_sentencepiece(spark, encoder, sample_dir):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(encoder, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            encoder.processor.decode(ids).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = set(map(tuple, piece_round_trip(spark, sample_dir).collect()))
    assert actual == {build_expected_row(*row) for row in sample_rows(sample_dir)}
