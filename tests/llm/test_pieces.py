"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from routelake.llm import recipes
from routelake.llm.piece_model import SPACE_MARKER, PieceModel
from routelake.llm.pieces import decode_pieces, encode_pieces
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assign_ids,
    generate_text,
    table,
)
from tests.support import assert_rows, make_df

WHITESPACE_CASES = [
    " ",
    "a ",
    " a",
    "a  b",
    " " * 41 + "the" + " " * 17,
    SPACE_MARKER,
    f"a{SPACE_MARKER} b{SPACE_MARKER}",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(recipes.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return brute_force.load_sentencepiece_processor(recipes.PIECE_MODEL_FILE)


def assert_round_trip(spark, rows, model, library):
    encoded_df = encode_pieces(table(spark, TEXT_SCHEMA, rows), model, round_trip=True)
    decode_matches = decode_pieces("token_ids", model) == F.col("decoded")
    actual_df = encoded_df.select(
        "doc_id", "block", "token_ids", "decoded", decode_matches
    )
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_rows(
        actual_df,
        [
            (doc_id, "extra", ids, library.decode(ids), True)
            for doc_id, ids in expected_ids
        ],
    )


def test_round_trips_edge_case_and_duplicate_texts(spark, small_blocks, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_CASES,
        "<s> <0x41> <unk></s>",
        "3.14 � 漢字かな交じり文",
    ]
    rows = assign_ids([*texts, *(generate_text(seed, 400) for seed in range(20))])
    assert_round_trip(spark, [*rows, *rows[:12], (None, "no id")], model, library)


def test_round_trips_long_texts_across_unicode_range(spark, model, library):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        " ".join(characters[::7]),
        "".join(characters[:70_000]),
        generate_text(1, 600_000),
    ]
    assert_round_trip(spark, assign_ids([*texts, "ab" * 100_000]), model, library)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_texts(spark, model, library, rows):
    assert_round_trip(spark, rows, model, library)


def test_encodes_text_only_schema_with_invalid_utf8(spark, model, library):
    # The invalid UTF-8 is synthetic test data.
    texts_df = make_df(spark, "raw binary", [(b"a\xffb",)]).selectExpr(
        "string(raw) AS text"
    )
    assert_rows(encode_pieces(texts_df, model), [(library.encode("a�b"),)])


def test_each_distinct_chunk_is_segmented_once(spark, small_blocks, model):
    call_count = spark.sparkContext.accumulator(0)

    class CountingPieceModel(PieceModel):
        def segment(self, chunk):
            call_count.add(1)
            return super().segment(chunk)

    texts = [generate_text(seed, 500) for seed in range(30)]
    encode_pieces(
        table(spark, TEXT_SCHEMA, assign_ids(texts)), CountingPieceModel(**vars(model))
    ).collect()
    assert call_count.value == len({word for text in texts for word in text.split()})


@settings(max_examples=500, deadline=None)
@given(
    st.text(
        st.sampled_from("aeinst -=\né漢😀") | st.characters(codec="utf-8"), min_size=1
    )
)
def test_segment_matches_sentencepiece(model, library, text):
    assert model.segment(" " + text.replace(SPACE_MARKER, " ")) == library.encode(text)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 35, 28705])
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(np.array(ids, int)) == library.decode(ids)


def test_decodes_null_as_empty_string_and_rejects_out_of_range_ids(spark, model):
    def decode(ids_sql):
        return spark.range(1).select(
            decode_pieces(F.expr(f"CAST({ids_sql} AS array<int>)"), model)
        )

    assert_rows(decode("NULL"), [("",)])
    with pytest.raises(PythonException, match="token ids must be"):
        decode("array(-1)").collect()


def test_rejects_model_with_pieces_crossing_space_markers(tmp_path):
    # Modify one piece so that it spans a word boundary.
    model_bytes = Path(
        os.environ["TOKENIZER_DIR"], recipes.PIECE_MODEL_FILE
    ).read_bytes()
    modified_bytes = model_bytes.replace(
        f"{SPACE_MARKER}the".encode(), f"t{SPACE_MARKER}he".encode(), 1
    )
    (tmp_path / "crossing.model").write_bytes(modified_bytes)
    with pytest.raises(ValueError, match="cross a marker"):
        PieceModel.load("crossing.model", str(tmp_path))
