"""Tests for the predefined queries and the corpus pipeline on generated and edge-case data."""

import re
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routelake.llm import queries, recipes
from routelake.llm.language_id import LanguageModel
from routelake.llm.workspace import TempWorkspace, store
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_near_duplicate, table
from tests.support import (
    assert_rows,
    get_data_dir,
    collect_sorted_rows,
    read_input_rows,
)
from tests.test_execution_plans import get_query_plan

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
NON_NATIVE_PLAN_PATTERN = "Python|Arrow|Pandas|ExistingRDD"


@pytest.fixture(scope="module")
def data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(data):
    return [row[:2] for row in read_input_rows(data, "documents")]


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_lm_scores_beat_unigram_baseline_on_held_out_texts(spark, data, texts):
    scores_df = queries.lm_scores(spark, data).drop("perplexity")
    assert_rows(
        scores_df,
        brute_force.compute_lm_scores(
            [(i, text, assign_fold(i, 5) == 1) for i, text in texts]
        ),
    )
    assert (
        scores_df.where("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_secret_scan(spark, data, texts):
    expected = []
    for doc_id, text in texts:
        spans = brute_force.find_secrets_by_pattern(text, whole_matches=True)
        counts = [
            sum(span[2] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        expected.append(
            (doc_id, *counts, brute_force.sha256(formatted_spans), formatted_spans, 0)
        )
    assert_rows(queries.secret_scan(spark, data), expected)


def test_bpe_round_trip(spark, data, texts):
    encode = brute_force.load_tiktoken_encoding(recipes.VOCABULARY_FILE).encode_ordinary
    expected = []
    for doc_id, text in texts:
        ids = encode(text)
        digests = map(brute_force.sha256, (struct.pack(f"<{len(ids)}I", *ids), text))
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, data), expected)


def test_language_id_is_accurate_on_held_out_texts(spark, data):
    labels = {row[0]: row[2] for row in read_input_rows(data, "documents")}
    rows = collect_sorted_rows(queries.language_id(spark, data))
    assert all(
        held_out == (assign_fold(i, 4) == 2) and 0 <= score <= 1
        for i, held_out, _, score in rows
    )
    is_correct = [
        labels[i] == predicted for i, held_out, predicted, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_language_id_matches_brute_force(spark, data, texts):
    train_ids = [doc_id for doc_id, _ in texts if assign_fold(doc_id, 4) != 2]
    docs_df = queries.read(spark, data, "documents")
    references = LanguageModel.fit(
        docs_df.where(F.col("doc_id").isin(train_ids))
    ).references
    expected = [
        (i, *brute_force.detect_language(text, references)) for i, text in texts
    ]
    assert_rows(queries.language_id(spark, data).drop("held_out"), expected)


def test_url_verdicts_match_brute_force_and_use_native_plan(spark, data):
    verdicts_df = queries.url_verdicts(spark, data)
    assert not re.search(NON_NATIVE_PLAN_PATTERN, get_query_plan(verdicts_df))
    expected = brute_force.classify_urls(
        read_input_rows(data, "pages"), recipes.URL_RULES
    )
    assert_rows(verdicts_df.drop("trust", "distrust"), expected)


def test_source_mixture_fills_leaf_quotas_in_epoch_and_hash_order(spark, data, texts):
    def get_weight(depth, node):
        language_weight = recipes.LANGUAGE_WEIGHTS.get(
            node, recipes.OTHER_LANGUAGE_WEIGHT
        )
        return (recipes.DOMAIN_WEIGHTS.get(node), language_weight, 1)[depth]

    n_tokens = {i: len(brute_force.words(text)) for i, text in texts}
    docs_by_leaf = defaultdict(list)
    epochs_df = queries.read(spark, data, "documents").withColumn(
        "epoch", F.explode(F.lit([0, 1]))
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "epoch", "doc_id"), 1)
    epochs_df = epochs_df.select(
        "epoch",
        sort_key,
        "doc_id",
        recipes.source_domain(F.col("source")),
        "lang",
        "source",
    )
    for epoch, _, doc_id, *path in collect_sorted_rows(epochs_df):
        docs_by_leaf[tuple(path)].append((doc_id, epoch))
    capacities = {
        path: sum(n_tokens[i] for i, _ in docs) for path, docs in docs_by_leaf.items()
    }
    expected = []
    for path, quota in brute_force.allocate_leaf_quotas(
        capacities, get_weight, sum(n_tokens.values())
    ).items():
        for doc_id, epoch in docs_by_leaf[path]:
            if quota >= 0.5:
                expected.append((doc_id, epoch, *path, n_tokens[doc_id]))
            quota -= n_tokens[doc_id]
    assert_rows(queries.source_mixture(spark, data), expected)


def test_jaccard_join(spark, data, texts):
    assert_rows(
        queries.jaccard_join(spark, data),
        brute_force.cluster_by_jaccard(texts, 3, "0.9"),
    )


def test_substring_dedup(spark, data, texts):
    expected = [
        (*row[:3], brute_force.sha256(row[3]))
        for row in brute_force.remove_duplicate_spans(texts, 35)
    ]
    assert_rows(queries.substring_dedup(spark, data), expected)


def test_embedding_queries(spark, data):
    rows = [row[:2] for row in read_input_rows(data, "embeddings")]
    expected = brute_force.find_nearest_neighbours(rows, range(0, len(rows), 20), 20)
    assert_rows(queries.nearest_neighbours(spark, data), expected)
    assert_rows(
        queries.embedding_dedup(spark, data), brute_force.cluster_by_cosine(rows, 0.95)
    )


def test_sentencepiece_round_trip(spark, data, texts):
    processor = brute_force.load_sentencepiece_processor(recipes.PIECE_MODEL_FILE)
    expected = []
    for doc_id, text in texts:
        ids = processor.encode(text)
        digests = map(
            brute_force.sha256, (",".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.sentencepiece_round_trip(spark, data), expected)


def test_phrase_collocations(spark):
    larger_data_dir = get_data_dir("sf0.01")
    rows = [
        (lang, text)
        for _, text, lang, *_ in read_input_rows(larger_data_dir, "documents")
    ]
    expected = brute_force.find_collocations(rows)
    assert expected
    assert_rows(queries.phrase_collocations(spark, larger_data_dir), expected)


def test_importance_resampling(spark, data, texts):
    targets = [text for _, text in read_input_rows(data, "benchmark")]
    assert_rows(
        queries.importance_resampling(spark, data),
        brute_force.importance_resample(texts, targets),
    )


def test_source_mixture_matches_domain_weights(spark):
    mixed_df = queries.source_mixture(spark, get_data_dir("sf0.1"))
    token_counts = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(recipes.DOMAIN_WEIGHTS, abs=0.01)


def test_secret_scan_uses_native_plan(spark, data):
    assert not re.search(
        NON_NATIVE_PLAN_PATTERN, get_query_plan(queries.secret_scan(spark, data))
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [3, 4, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("secret_scan", [1, 2, 3, 4, 4, None]),
        ("source_mixture", [3, 4, 4, None]),
        ("bpe_encoding", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, data, texts, stage, kept
):
    long_text = " ".join(text for _, text in texts) * 6
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, long_text, "en", "a", len(long_text)),
    ]
    rows += [(4, long_text[:300], "en", "b", 300)] * 2 + [
        (None, long_text[900:1200], "en", "c", 300)
    ]
    assert len(long_text) > 2 << 20
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, table(spark, DOCUMENT_SCHEMA, rows), data
    )
    assert_rows(store(result_df).select("doc_id"), [(doc_id,) for doc_id in kept])


def test_each_stage_transforms_previous_stage_output(spark, data):
    # The token below is a dummy value, not a real credential.
    clean_rows = [
        row for row in read_input_rows(data, "documents") if 900 < len(row[1]) < 2000
    ][:40]
    secret_row = (
        1000,
        clean_rows[0][1][:400] + " token=0123456789abcdef",
        *clean_rows[0][2:],
    )
    near_duplicate = (
        1001,
        make_near_duplicate(clean_rows[1][1], 0, 1),
        *clean_rows[1][2:],
    )
    blank_rows = [
        (2000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            *clean_rows,
            secret_row,
            near_duplicate,
            *blank_rows,
            clean_rows[2],
            (None, *clean_rows[3][1:]),
        ],
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    input_ids, filtered_ids, deduped_ids, redacted_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in df.select("doc_id").collect()] for df in results
    )
    assert set(input_ids) - set(filtered_ids) == {row[0] for row in blank_rows}
    assert (
        1001 not in deduped_ids
        and 1000 in deduped_ids
        and len(deduped_ids) == len(set(deduped_ids))
    )
    assert set(redacted_ids) == set(deduped_ids) > set(mixed_ids) == set(encoded_ids)
    (row,) = results[3].where("doc_id = 1000").collect()
    assert row.text.endswith(" token=[SECRET]") and row.n_chars == len(row.text)


def test_pipeline_handles_empty_input(spark, data, tmp_path):
    empty_table = pq.read_table(f"{data}/documents.parquet").slice(0, 0)
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = store(spark.range(3))
    with TempWorkspace(spark) as workspace:
        files = workspace.store(external_df.where(F.col("id") > 0)).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert external_df.count() == 3
