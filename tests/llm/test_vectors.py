"""Tests for embedding search and deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from routelake.llm import embedding_dedup, neighbours
from routelake.llm.embedding_dedup import (
    estimate_comparisons_by_depth,
    find_near_duplicate_vectors,
)
from routelake.llm.neighbours import PermutationIndex
from tests.llm import brute_force
from tests.llm.corpus import (
    INFINITY,
    NAN,
    VECTOR_SCHEMA,
    as_floats,
    make_vector_at_cosine,
    assign_ids,
    table,
)
from tests.support import assert_rows, collect_sorted_rows

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [1.0, -INFINITY]]


def search(spark, rows, **options):
    embeddings_df = table(spark, VECTOR_SCHEMA, rows)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    return PermutationIndex.build(embeddings_df).search(queries_df, **options)


def make_clustered_vectors(count):
    """Generate random vectors in clusters of about 100."""
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((count // 100, 32))
    return rng.choice(centres, count) + 0.3 * rng.standard_normal((count, 32))


@pytest.mark.parametrize(
    ("kind", "width"),
    [
        ("uniform", 64),
        ("uniform", 384),
        ("uniform", 768),
        ("uneven lengths", 64),
        ("a third near copies", 64),
        ("clusters", 32),
    ],
)
def test_recall_and_exact_scores(spark, monkeypatch, kind, width):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 200)
    rng = np.random.default_rng(0)
    vectors = (
        make_clustered_vectors(9000)
        if kind == "clusters"
        else rng.standard_normal((9000, width))
    )
    if kind == "uneven lengths":
        vectors = (vectors + 1) * rng.lognormal(0, 0.5, (9000, 1))
    if kind == "a third near copies":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    rows = list(enumerate(map(as_floats, vectors)))
    actual = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in collect_sorted_rows(search(spark, rows))
    }
    expected = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in brute_force.find_nearest_neighbours(
            rows, range(0, 9000, 20), 20
        )
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in hits
    )


def test_full_recall_is_exact_when_duplicates_span_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 500)
    vectors = np.random.default_rng(0).standard_normal((6000, 48))
    vectors[::3] = vectors[0]
    rows = list(enumerate(map(as_floats, vectors)))
    expected = brute_force.find_nearest_neighbours(rows, range(0, 6000, 20), 5)
    assert_rows(search(spark, rows, k=5, recall=1), expected)


def test_postings_read_scale_sublinearly_on_clustered_vectors(spark):
    def estimate_postings_read(count):
        embeddings_df = table(
            spark,
            VECTOR_SCHEMA,
            list(enumerate(map(as_floats, make_clustered_vectors(count)))),
        )
        index = PermutationIndex.build(embeddings_df)
        return (
            index.reach(embeddings_df, k=20, recall=0.97).files
            * index.file_sizes.mean()
        )

    small_index_reads = estimate_postings_read(4000)
    large_index_reads = estimate_postings_read(64_000)
    assert large_index_reads < 8 * small_index_reads and large_index_reads < 64_000 / 20


def test_comparisons_scale_subquadratically_in_dense_cluster():
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(64)
    cluster = np.array(
        [make_vector_at_cosine(centre, 0.7**0.5, rng) for _ in range(200)]
    )
    small_costs, large_costs = (
        estimate_comparisons_by_depth(cluster, count, 0.95, 256, 1e-3)
        for count in (10**5, 10**8)
    )
    assert min(large_costs.values()) < 20 * min(small_costs.values())
    assert min(large_costs.values()) < large_costs[min(large_costs)] / 10


def test_search_handles_ties_invalid_vectors_and_few_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0]),
        (None, [9.0]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(INVALID_VECTORS, 1)]
    assert_rows(search(spark, rows), [(0, 1, 3, 2.0), (0, 2, 9, 2.0), (0, 3, 4, -1.0)])


def test_edges_and_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RUN_VECTORS", 500)
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 150)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((1000, 32))
    vectors = [
        *map(as_floats, centres),
        *INVALID_VECTORS,
        *[as_floats(centres[1])] * 50,
    ]
    vectors += [make_vector_at_cosine(centres[0], 0.98, rng) for _ in range(400)]
    vectors += [make_vector_at_cosine(centre, 0.951, rng) for centre in centres[1:60]]
    vectors += [make_vector_at_cosine(centre, 0.949, rng) for centre in centres[60:120]]
    for _ in range(20):
        vectors.append(make_vector_at_cosine(np.array(vectors[-1]), 0.96, rng))
    rows = assign_ids(vectors)
    components_df = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, rows), window=128
    )
    assert_rows(components_df, brute_force.cluster_by_cosine(rows, 0.95))


def test_finds_isolated_near_duplicate_pairs_in_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 300)
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(64)
    cluster = [make_vector_at_cosine(centre, 0.95, rng) for _ in range(2500)]
    near_duplicates = [
        make_vector_at_cosine(np.array(vector), 0.951, rng) for vector in cluster[:100]
    ]
    rows = assign_ids(
        [*cluster, *near_duplicates, *map(as_floats, rng.standard_normal((500, 64)))]
    )
    components_df = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, rows), window=16
    )
    assert_rows(components_df, brute_force.cluster_by_cosine(rows, 0.95))


def test_dedup_handles_duplicate_rows_null_ids_and_extreme_values(spark):
    rows = [
        (2, [3e38, 3e38]),
        (2, [3e38, 3e38]),
        (1, [1e-40, 1e-40, 0.0]),
        (None, [1.0, 1.0]),
    ]
    assert_rows(
        find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, rows)),
        [(2, 1, 1, False), (2, 1, 1, False), (1, 1, 1, True), (None, 0, None, True)],
    )


def test_empty_table(spark):
    assert search(spark, []).isEmpty()
    assert find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])).isEmpty()
