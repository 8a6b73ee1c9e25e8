"""Test encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from postweir.llm.sentence_pieces import PieceCodec, decode, encode
from postweir.llm.vocabulary import default_model_path
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_file=default_model_path())


def test_encoding_edge_case_texts_matches_sentencepiece(vocabulary, library):
    rng = random.Random(0)
    pieces = [piece.decode() for piece in vocabulary.ids]
    texts = [*pieces, *("".join(rng.choices(pieces, k=6)) for _ in range(5000))]
    runs = [character * length for character in " -=.a▁" for length in range(70)]
    texts += [*runs, *(f"x{run}x" for run in runs)]
    texts += ["".join(rng.choices("ab e\n\r▁é𝒳.", k=40)) for _ in range(3000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(9)) for _ in range(2000)
    ]
    codec = PieceCodec(vocabulary)
    expected = library.encode(texts, add_eos=True)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == library.decode(expected)
    for index in rng.sample(range(len(texts)), 300):
        assert codec.encode(pa.array([texts[index]])).to_pylist() == [expected[index]]


def test_decoding_random_ids_matches_sentencepiece(vocabulary, library):
    rng = random.Random(1)
    token_ids = [0, *range(3, 300), vocabulary.ids[b" "]]
    sequences = [
        [1] * (n % 2) + rng.choices(token_ids, k=n % 7) + [2] for n in range(5000)
    ]
    decoded = PieceCodec(vocabulary).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode(sequences)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = library.encode(
        [text or "" for _, text, *_ in make_edge_case_rows()], add_eos=True
    )
    single_pass_df = encode(docs, vocabulary, round_trip=True)
    for result_df in (single_pass_df, decode(encode(docs, vocabulary), vocabulary)):
        actual = result_df.collect()
        assert [row.ids for row in actual] == expected
        assert [row.decoded for row in actual] == library.decode(expected)


def test_decodes_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, 264],), ([-1, 10**6],)], "ids array<int>"
    )
    assert [row.decoded for row in decode(df, vocabulary).collect()] == [
        "",
        "",
        "a",
        " ⁇  ⁇ ",
    ]
