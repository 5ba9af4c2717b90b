"""Tests for collocation mining against brute-force phrase counts."""

import random

import pytest
from pyspark.sql import functions as F

from routelake.llm import collocations
from routelake.llm.collocations import find_frequent_phrases, mine_collocations
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows

LABELLED_SCHEMA = "lang string, text string"


def punctuated(seed: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ", ",
        ".",
        "\n",
        "\r\n",
        "?!",
        " New York City ",
    ]
    return "".join(
        word + rng.choice(separators) for word in generate_text(seed, 300, 12).split()
    )


@pytest.fixture(scope="module")
def rows():
    languages = ["en", "en", "de", None, "und", "", "x y"]
    texts = [
        *map(punctuated, range(21)),
        *EDGE_CASE_TEXTS,
        "é z. é Z; 😀 z: ｚ z! " * 4,
    ]
    fixed_phrase_rows = [("en", "one two three four five six seven")] * 5
    return [
        *((languages[n % 7], text) for n, text in enumerate(texts)),
        *fixed_phrase_rows,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"min_count": 4},
        {"min_count": 2, "max_words": 3, "absorbed_percent": 60, "top": 25},
    ],
)
def test_ranking_matches_brute_force(spark, small_blocks, rows, settings):
    expected = brute_force.find_collocations(rows, **settings)
    assert len({phrase.count(" ") for _, _, phrase, *_ in expected}) > 1
    assert_rows(
        mine_collocations(table(spark, LABELLED_SCHEMA, rows), **settings), expected
    )


def test_counts_overlapping_phrases_within_document_boundaries(spark):
    rows = [("en", "la " * 1_000_000), ("en", "la"), ("en", "La"), ("fr", "la la")]
    phrases_df = find_frequent_phrases(
        table(spark, LABELLED_SCHEMA, rows), min_count=2, max_words=3
    )
    expected_en = [
        ("en", "la", 1_000_002),
        ("en", "la la", 999_999),
        ("en", "la la la", 999_998),
    ]
    assert_rows(
        phrases_df.select("lang", "phrase", "a"), [*expected_en, ("fr", "la", 2)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_returns_empty_when_no_phrase_is_frequent(spark, rows):
    assert mine_collocations(table(spark, LABELLED_SCHEMA, rows)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**12 + 1
    n_words = 3 * 10**13 + 7
    left = 4 * 10**12 + 3
    right = 5 * 10**12 + 9
    counts = {
        "a": freq,
        "n": n_words,
        "words": 2,
        "firsts": [left, freq],
        "lasts": [right, freq],
    }
    phrase_df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in counts.items()}
    )
    expected_score = 1000 * freq * n_words // (left * right)
    assert_rows(
        phrase_df.select(collocations._split_score(F.lit(1)).score), [(expected_score,)]
    )
