"""Tests for anchor-based substring deduplication against a brute-force count of all windows."""

import pytest
from pyspark.sql import functions as F

from routelake.llm.substrings import remove_duplicate_substrings
from routelake.llm.words import normalise_whitespace
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_near_duplicate,
    assign_ids,
    generate_text,
    table,
)
from tests.support import assert_rows


@pytest.mark.parametrize("window", [1, 4, 35])
def test_anchors_find_all_duplicate_windows(spark, small_blocks, window):
    shared_passage = generate_text(1, window, 10_000)
    short_passage = generate_text(2, window - 1, 10_000)
    # Vary the prefix length so the passages start at every possible offset from an anchor.
    overlapping_texts = [
        f"{generate_text(n, n, 5000)} {shared_passage} {generate_text(-n, 9)} u{n} {short_passage} v{n}"
        for n in range(40)
    ]
    self_repeating_text = f"{generate_text(70, 60)} and {generate_text(70, 60)}"
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *overlapping_texts,
            self_repeating_text,
            generate_text(80, 8000),
            make_near_duplicate(generate_text(80, 8000), 0, 90),
        ]
    )
    rows += [rows[20], (None, generate_text(90, 50))]
    deduplicated_df = remove_duplicate_substrings(
        table(spark, TEXT_SCHEMA, rows), window
    )
    actual_df = deduplicated_df.select(
        "doc_id", "n_words", "n_removed", normalise_whitespace(F.col("text"))
    )
    assert_rows(actual_df, brute_force.remove_duplicate_spans(rows, window))


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a\tb p q r s\nc  d p q r"),
        (2, "p q r s"),
        (3, None),
        (4, " P q r s "),
    ]
    assert_rows(
        remove_duplicate_substrings(table(spark, TEXT_SCHEMA, rows), window=3).select(
            "doc_id", "text", "spans"
        ),
        [
            (1, "a\tb c  d ", [{"start": 2, "end": 6}, {"start": 8, "end": 11}]),
            (2, "", [{"start": 0, "end": 4}]),
            (3, None, []),
            (4, " P ", [{"start": 1, "end": 4}]),
        ],
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(table(spark, TEXT_SCHEMA, [])).isEmpty()
