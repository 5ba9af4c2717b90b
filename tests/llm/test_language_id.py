"""Tests for language identification: cross-parsing against brute force, and edge cases."""

import random
import string

import pyarrow as pa
import pytest

from routelake.llm import language_id
from routelake.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.brute_force import count_greedy_phrases
from tests.llm.corpus import TEXT_SCHEMA, table
from tests.support import assert_rows

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"
MODEL = LanguageModel(
    {
        "en": "the quick brown fox jumps over the lazy dog and then the dog sleeps in the house",
        "de": "der schnelle braune fuchs springt über den faulen hund und der hund schläft im haus",
        "ru": "быстрая бурая лиса прыгает через ленивую собаку и собака спит в доме",
    }
)


def test_automaton_phrase_counts_match_greedy_parse():
    rng = random.Random(0)
    reference = "".join(rng.choices("aab", k=1500)) + "d" * 7
    lengths = [*range(1, 500, 7), 510, 511, 1022, 5000, 40_000]
    texts = ["".join(rng.choices("aaabbc", k=length)) for length in lengths]
    # Cover phrases that span several lanes, and parses from later offsets that never resynchronise.
    texts += [reference * 3, "d" * 20_000]
    lanes = language_id._split_into_lanes(
        *language_id._normalise_texts(pa.array(texts))
    )
    counts = language_id._count_phrases(
        *lanes, *language_id._compile_automaton(reference)[:2]
    )
    assert counts.tolist() == [
        count_greedy_phrases(f" {text} ", f" {reference} ") for text in texts
    ]


def test_predicts_language_of_edge_case_texts(spark):
    expected = [
        ("THE DOG, the FOX!! 123", "en"),
        ("ÜBER den Hund", "de"),
        ("Собака спит", "ru"),
        ("the lazy fox " * 30 + "der hund schläft " * 5000, "de"),
        (None, "und"),
        ("", "und"),
        ("12 + 3 … 😀", "und"),
    ] * 2
    rows = [(None, text, "wrong") for text, _ in expected]
    predictions_df = identify_languages(table(spark, LABELLED_SCHEMA, rows), MODEL)
    assert_rows(predictions_df.select("text", "lang_pred"), expected)
    assert all(
        (row.score > 0.9) == (row.lang_pred != "und")
        for row in predictions_df.collect()
    )


def test_filter_drops_texts_in_unknown_languages(spark):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase, k=300))
    rows = [(1, "the dog jumps"), (2, noise), (3, "完全不同的语言"), (4, None)]
    docs_df = table(spark, TEXT_SCHEMA, rows)
    filtered_df = filter_by_language_score(docs_df, MODEL)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id"), [(1,)])


def test_breaks_ties_alphabetically(spark):
    model = LanguageModel({"b": "same old text", "a": "same old text"})
    (row,) = identify_languages(
        table(spark, TEXT_SCHEMA, [(1, "same old text")]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_fit_limits_sample_and_ignores_unlabelled_and_duplicate_rows(spark):
    rows = [(n, f"text {n} " * 50, "en") for n in range(30)] + [
        (0, "word", None),
        (0, "1", "xx"),
    ]
    model = LanguageModel.fit(
        table(spark, LABELLED_SCHEMA, rows), excerpts=5, excerpt_chars=20
    )
    assert {name: len(text) for name, text in model.references.items()} == {
        "en": 5 * 21 - 1
    }
    assert (
        LanguageModel.fit(table(spark, LABELLED_SCHEMA, rows[::-1] * 2), 5, 20) == model
    )
    with pytest.raises(ValueError, match="more than 0 languages"):
        LanguageModel.fit(table(spark, LABELLED_SCHEMA, rows), max_languages=0)


def test_handles_empty_input(spark):
    model = LanguageModel.fit(table(spark, LABELLED_SCHEMA, []))
    predictions_df = identify_languages(table(spark, TEXT_SCHEMA, [(1, "word")]), model)
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(table(spark, TEXT_SCHEMA, []), MODEL).isEmpty()


def test_filter_on_unlabelled_data_drops_only_texts_without_letters(spark, caplog):
    docs_df = table(
        spark, LABELLED_SCHEMA, [(1, "word", None), (2, "12", None), (3, None, None)]
    )
    assert_rows(
        filter_by_language_score(docs_df, LanguageModel.fit(docs_df)).select("doc_id"),
        [(1,)],
    )
    assert "no language was learned" in caplog.text


def test_rejects_automata_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_AUTOMATA_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        identify_languages(table(spark, TEXT_SCHEMA, []), MODEL)
