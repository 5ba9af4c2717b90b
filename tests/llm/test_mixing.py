"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter

from pyspark.sql import functions as F

from routelake.llm.mixing import Level, MixtureConfig, mix_sources
from tests.llm.corpus import table
from tests.support import assert_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, domain string, source string"


def make_corpus(spark, **doc_counts):
    """Build a corpus of one-word documents, using each source's first letter as its domain."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return table(
        spark, DOCUMENT_SCHEMA, [(n, "word", s[0], s) for n, s in enumerate(sources)]
    )


def levels(**domain_weights):
    return [
        Level.weighted(F.col("domain"), domain_weights),
        Level(F.col("source"), F.lit(1)),
    ]


def count_tokens_by_source(mixed_df):
    return Counter(row.source for row in mixed_df.select("source").collect())


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    docs_df = make_corpus(spark, a1=10, a2=500, b1=20, b2=30, c1=500, d1=500, x1=9)
    mixed_df = mix_sources(
        docs_df, MixtureConfig(levels(a=1, b=1, c=1, d=2), tokens=450)
    )
    # b's 40-token shortfall raises tokens per unit weight from 90 to 100; a2 alone covers a1's.
    assert count_tokens_by_source(mixed_df) == {
        "a1": 10,
        "a2": 90,
        "b1": 20,
        "b2": 30,
        "c1": 100,
        "d1": 200,
    }


def test_upsamples_small_sources_by_epoch_up_to_max_epochs(spark):
    config = MixtureConfig(levels(a=1, b=1, c=1), tokens=330, max_epochs=3)
    mixed_df = mix_sources(make_corpus(spark, a1=10, b1=60, c1=400), config)
    epoch_sizes = {"a1": [10, 10, 10], "b1": [60, 60, 30], "c1": [150]}
    assert_rows(
        mixed_df.groupBy("source", "epoch").agg(
            F.count("*"), F.count_distinct("doc_id")
        ),
        [
            (name, epoch, n, n)
            for name, sizes in epoch_sizes.items()
            for epoch, n in enumerate(sizes)
        ],
    )


def test_selects_documents_in_seeded_order_until_budget_is_met(spark):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(n, "w " * (n % 17), "a", "a1") for n in range(400)]
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(7), F.lit(0), "doc_id"), 1)
    expected, selected_tokens = [], 0
    for _, doc_id in collect_sorted_rows(docs_df.select(sort_key, "doc_id")):
        if selected_tokens < 1000:
            expected.append((doc_id,))
            selected_tokens += doc_id % 17
    mixed_df = mix_sources(docs_df, MixtureConfig(levels(a=1), tokens=1000, seed=7))
    assert_rows(mixed_df.select("doc_id"), expected)


def test_handles_edge_case_rows_and_budget_larger_than_corpus(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "a", None),
        (2, None, "a", None),
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, [*rows, (3, "", "a", "no tokens")])
    uniform_levels = [Level(F.col(name), F.lit(1)) for name in ("domain", "source")]
    mixed_df = mix_sources(
        docs_df, MixtureConfig(uniform_levels, share=5.0), epoch_column=None
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(mixed_df.select("doc_id", "text", "domain", "source"), rows)


def test_handles_empty_input(spark):
    assert mix_sources(make_corpus(spark), MixtureConfig(levels(a=1))).isEmpty()
