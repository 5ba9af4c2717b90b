"""Tests for importance resampling against a brute-force enumeration of all features."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routelake.llm.features import TextFeatures
from routelake.llm.resampling import resample
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assign_ids,
    generate_text,
    table,
)
from tests.support import assert_rows

TARGET_TEXTS = [generate_text(1000, 400, 20), "Line\nby line", None, ""]


def from_common_lines(seed: int) -> str:
    """Build a text from mostly shared lines, some short enough for an n-gram to span three."""
    lines = [
        *(generate_text(n, 12) for n in range(6)),
        generate_text(seed, 15),
        "",
        "--",
        "W1",
        "w2, w3\r",
    ]
    return "\n".join(random.Random(seed).choices(lines, k=seed % 14))


def run_resample(spark, rows, target_texts, **options):
    documents_df = table(spark, TEXT_SCHEMA, rows)
    target_df = table(spark, TEXT_SCHEMA, assign_ids(target_texts))
    return resample(documents_df, target_df, **options).drop("n_words")


@pytest.mark.parametrize(
    "settings", [{}, {"percent": 60, "min_words": 0, "max_words": 4, "buckets": 70_000}]
)
def test_weights_and_ranks_match_brute_force(spark, small_blocks, settings):
    rows = assign_ids(
        [*map(from_common_lines, range(150)), *EDGE_CASE_TEXTS, "a_b-c{d}É\x7fé9"]
    )
    rows += [*rows[5:15], (None, generate_text(3, 50))]
    expected = brute_force.importance_resample(rows, TARGET_TEXTS, **settings)
    assert any(row[4] for row in expected)
    assert_rows(run_resample(spark, rows, TARGET_TEXTS, **settings), expected)


def test_long_texts_with_empty_target(spark):
    rows = assign_ids(
        [
            generate_text(0, 600_000),
            "same line\n" * 100_000,
            "a " + "x" * 3_000_000 + "\nb",
        ]
    )
    assert_rows(
        run_resample(spark, rows, [], percent=50),
        brute_force.importance_resample(rows, [], percent=50),
    )


def test_empty_corpus(spark):
    assert run_resample(spark, [], TARGET_TEXTS).isEmpty()


def test_samples_documents_similar_to_target(spark):
    def generate_target_topic_text(seed):
        return generate_text(seed, 60, 30).replace("w", "v")

    rows = [
        (n, generate_target_topic_text(n) if n % 10 == 0 else generate_text(n, 60, 30))
        for n in range(200)
    ]
    sample_df = run_resample(
        spark,
        rows,
        [generate_target_topic_text(n) for n in range(1000, 1100)],
        percent=10,
    )
    assert_rows(
        sample_df.filter("rank > 0").select("doc_id"), [(n,) for n in range(0, 200, 10)]
    )


@settings(deadline=None)
@given(st.lists(st.text("abé \n", max_size=30), max_size=4))
def test_within_line_and_cross_line_features_cover_all_ngrams(texts):
    def split_by_offsets(offsets, buckets):
        return [buckets[start:end].tolist() for start, end in zip(offsets, offsets[1:])]

    def extract_features(strings):
        return TextFeatures(pa.array(strings, pa.string()), 3, 2**31)

    for text, cross_line in zip(
        texts, split_by_offsets(*extract_features(texts).across_lines()), strict=True
    ):
        words = text.split()
        ngrams = [
            words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)
        ]
        expected = [zlib.crc32(" ".join(ngram).encode()) % 2**31 for ngram in ngrams]
        within_line = extract_features(text.split("\n")).all()[1].tolist()
        assert sorted(within_line + cross_line) == sorted(expected)
