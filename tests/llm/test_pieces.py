import os
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import make_edge_case_documents, collect_by_id, make_df
from tickerflow.llm import queries
from tickerflow.llm.pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    Vocabulary,
    decode_ids,
    encode_documents,
)

# Repeated characters produce many tied merge scores; the other fragments need byte fallback or resemble special tokens.
FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "=",
    "--",
    "*",
    ".",
    "a",
    "in",
    "the",
    "\r",
    "\n",
    "<s>",
    "<0x41>",
    "\U0001f9ff",
    "é",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return Decoder(vocabulary)


def test_digests_match_sentencepiece(spark, corpus, library):
    rows, input_dir = corpus("x" * 50_000, " " * 1000)
    digests = collect_by_id(queries.piece_digests(spark, input_dir))
    for row in rows:
        ids = library.encode(row["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected = (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )
        assert tuple(digests[row["doc_id"]].values()) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_encoder_matches_sentencepiece_on_concatenated_pieces(
    encoder, library, vocabulary
):
    pieces = list(vocabulary.pieces)
    texts = [outer + inner + outer for outer, inner in zip(pieces, pieces[7::3] * 3)]
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 270)
        | st.sampled_from([0, 1, 2, 35, 28705])
        | st.integers(0, 31_999),
        max_size=8,
    )
)
def test_decoder_matches_sentencepiece_on_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids) if ids else ""
    ]


def test_edge_case_documents_round_trip(spark, vocabulary):
    rows = make_edge_case_documents()
    decoded_df = encode_documents(make_df(spark, rows), vocabulary).select(
        "doc_id", decode_ids(F.col("ids"), vocabulary)
    )
    assert list(map(tuple, decoded_df.collect())) == [
        (row["doc_id"], row["text"] or "") for row in rows
    ]
    assert encode_documents(make_df(spark, []), vocabulary).isEmpty()


def test_invalid_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert [
        text
        for (text,) in ids_df.select(decode_ids(F.col("ids"), vocabulary)).collect()
    ] == [None] * 4 + [""]
