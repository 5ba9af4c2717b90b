"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by its nearest pivots in order (a permutation prefix), and is added to
the posting lists of the first few (Amato and Savino, 2008). Vectors with similar permutations are
close together, so a query probes the posting lists of its own nearest pivots, ranks each list by
Spearman's footrule, and computes exact inner products only for the top candidates.

The posting lists are concatenated and split into equal-sized shards, so small lists share a shard
and a skewed one is spread over many. A query is routed only to the shards of the lists it probes.
The number of lists to probe depends on the data and is estimated before each search: a few for
clustered vectors, and most of them for uniformly distributed high-dimensional vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    split_by_weight,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from routelake.llm.tasks import arrow_schema, to_record_batch, table
from routelake.llm.vectors import l2_normalise, matrix, shape, select_valid_vectors
from routelake.llm.workspace import store

# Approximate number of postings, and of queries probing them, that a task holds.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024

# Maximum number of elements in the pivot training sample, and in a task's largest matrix product.
SAMPLE_CELLS = 1 << 24
_MAX_PRODUCT_CELLS = 1 << 20

_SAMPLES_PER_PIVOT = 16
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBE_SCHEMA = (
    "shard bigint, pivots array<int>, vec_id bigint, nearest_pivots array<int>"
)


class SearchParams(NamedTuple):
    """The number of posting lists to probe, and the footrule distance threshold for reranking."""

    files: int
    distance: int


@dataclass(frozen=True)
class Pivots:
    """Unit pivot vectors, the permutation prefix length, and the number of postings per vector."""

    vectors: np.ndarray
    prefix: int
    postings: int

    def matrix(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the rows' embeddings as a matrix."""
        return matrix(rows["embedding"], self.vectors.shape[1])

    def orders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield batch slices with each row's full pivot permutation, nearest pivot first."""
        for rows in _slices(batches, max(self.vectors.shape)):
            similarities = l2_normalise(self.matrix(rows)) @ self.vectors.T
            yield rows, np.argsort(-similarities, axis=1).astype(np.int32)

    def footrule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return half the pairwise footrule distances between prefixes; absent pivots rank last."""
        rank_weights = np.arange(self.prefix, 0, -1, dtype=np.uint8)
        left_weights = np.zeros((len(self.vectors), len(left)), np.uint8)
        left_weights[left, np.arange(len(left))[:, None]] = rank_weights
        distances = np.full((len(right), len(left)), rank_weights.sum(), np.uint16)
        for position, weight in enumerate(rank_weights):
            distances -= np.minimum(left_weights[right[:, position]], weight)
        return distances.T


@dataclass(frozen=True)
class PermutationIndex:
    """Stored rows (``vec_id``, ``embedding``, ``nearest_pivots``) and the posting list sizes."""

    rows: DataFrame
    pivots: Pivots
    file_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int | None = None,
        prefix: int = 64,
        postings: int = 2,
    ) -> "PermutationIndex":
        """Index every row (``vec_id``, ``embedding``) by its ``prefix`` nearest pivots.

        The number of pivots defaults to twice the square root of the row count. They are fitted on
        16 rows per pivot, sampled by a hash of the id, and fewer pivots are used if that sample
        would exceed ``SAMPLE_CELLS`` elements.

        Vectors that are null, zero, or contain a null or non-finite component are skipped, as are
        rows without an id. Rows are deduplicated by id, and shorter vectors are zero-padded. Other
        columns are ignored. Searching the index of an empty table returns no rows.
        """
        if not 1 <= postings <= prefix <= 255:
            raise ValueError(
                "postings must be from 1 up to the prefix, and that at most 255"
            )
        vectors = select_valid_vectors(embeddings)
        num_rows, dim = shape(vectors)
        max_pivots = max(SAMPLE_CELLS // (_SAMPLES_PER_PIVOT * max(dim, 1)), 1)
        count = min(pivots or math.ceil(2 * math.sqrt(num_rows)), max_pivots, num_rows)
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(count * _SAMPLES_PER_PIVOT)
            .toArrow()
        )
        centroids = _fit_centroids(
            l2_normalise(matrix(sample["embedding"], dim)), count
        )
        fitted_pivots = Pivots(centroids, min(prefix, count), min(postings, count))

        def add_nearest_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, order in fitted_pivots.orders(batches):
                yield rows.append_column(
                    "nearest_pivots", _to_list_array(order[:, : fitted_pivots.prefix])
                )

        schema = f"{vectors.schema.toDDL()}, nearest_pivots array<int>"
        rows = store(vectors.mapInArrow(add_nearest_pivots, schema))
        sizes = np.zeros(count, np.int64)
        for pivot, num_postings in (
            rows.select(_explode_posting_pivots(fitted_pivots))
            .groupBy("pivot")
            .count()
            .collect()
        ):
            sizes[pivot] = num_postings
        return cls(rows, fitted_pivots, sizes)

    def search(
        self, queries: DataFrame, k: int = 20, recall: float = 0.97
    ) -> DataFrame:
        """Return the top ``k`` rows by inner product for each query, excluding its own id.

        The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product
        in double precision; ties go to the smaller id. Queries are validated like the rows in
        ``build``. Search parameters come from ``reach``, and the search is exact if ``recall`` is 1.
        """
        queries = store(select_valid_vectors(queries))
        pivots = self.pivots
        schema = arrow_schema(_RESULT_SCHEMA)
        if not len(self.file_sizes):
            return _global_top_k(
                queries.sparkSession.createDataFrame([], _RESULT_SCHEMA), k
            )
        params = self.reach(queries, k, recall)

        def search_tile(probes: pa.Table, postings: pa.Table) -> pa.Table:
            if not len(probes) or not len(postings):
                return schema.empty_table()
            return table(
                _search_posting_lists(probes, postings, pivots, params.distance, k),
                schema,
            )

        # Replicate each hot shard once per block of the queries that probe it, to limit skew.
        probes = store(self._visits(queries, params.files, k))
        num_blocks = F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
        shards = store(probes.groupBy("shard").agg(num_blocks))
        query_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        grouped_probes, grouped_postings = (
            df.join(shards, "shard")
            .withColumn("block", block)
            .withColumn("tile", F.concat_ws(" ", "shard", "block"))
            .drop(*shards.columns)
            .groupBy("tile")
            for df, block in ((probes, query_block), (self._postings(), all_blocks))
        )
        return _global_top_k(
            grouped_probes.cogroup(grouped_postings).applyInArrow(
                search_tile, _RESULT_SCHEMA
            ),
            k,
        )

    def reach(
        self, queries: DataFrame, k: int, recall: float, sample: int = 256
    ) -> SearchParams:
        """Estimate the search parameters needed to achieve the target ``recall``.

        One full scan finds the exact neighbours of ``sample`` queries, chosen by a hash of the id.
        Three quarters of the allowed recall loss is allocated to unprobed posting lists.
        """
        pivots = self.pivots
        schema = arrow_schema(_RESULT_SCHEMA)
        exhaustive_params = SearchParams(len(self.file_sizes), pivots.prefix**2)
        if not 0 < recall <= 1 or k < 1:
            raise ValueError("recall must be in (0, 1], and k at least 1")
        if recall == 1:
            return exhaustive_params
        sampled = (
            select_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id", F.lit(1)))
            .limit(sample)
        )
        sampled = sampled.toArrow().sort_by("vec_id")
        if not len(sampled):
            return exhaustive_params
        query_ids = sampled["vec_id"].to_numpy()
        query_vectors = pivots.matrix(sampled)

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _slices(batches, max(query_vectors.shape)):
                ids = rows["vec_id"].to_numpy()
                vectors = pivots.matrix(rows)
                query_idx, row_idx, scores = _rerank(
                    query_vectors, vectors, query_ids[:, None] != ids, k
                )
                yield to_record_batch(
                    _first(query_ids[query_idx], ids[row_idx], scores, k), schema
                )

        ground_truth = _global_top_k(
            self.rows.select("vec_id", "embedding").mapInArrow(
                search_exact, _RESULT_SCHEMA
            ),
            k,
        )
        ground_truth = (
            ground_truth.join(self.rows, "vec_id")
            .select("query_id", "nearest_pivots")
            .toArrow()
        )
        if not len(ground_truth):
            return exhaustive_params
        order = np.concatenate(
            [order for _, order in pivots.orders(sampled.to_batches())]
        )
        query_idx = np.searchsorted(query_ids, ground_truth["query_id"])
        prefixes = _permutation_matrix(ground_truth)
        probe_ranks = np.argsort(order, axis=1)[
            query_idx[:, None], prefixes[:, : pivots.postings]
        ]
        distances = pivots.footrule(order[:, : pivots.prefix], prefixes)[
            query_idx, np.arange(len(prefixes))
        ]
        return SearchParams(
            int(
                np.quantile(
                    probe_ranks.min(axis=1), 1 - 0.75 * (1 - recall), method="higher"
                )
            )
            + 1,
            int(np.quantile(distances, 1 - 0.25 * (1 - recall), method="higher")),
        )

    def _postings(self) -> DataFrame:
        """Return one row per posting, with the ``shard`` of a hashed position within its list."""
        sizes = self.file_sizes
        list_ranges = {
            "pivot": np.arange(len(sizes)),
            "start": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
        # Safe to broadcast: there is only one row per pivot.
        list_ranges = F.broadcast(
            self.rows.sparkSession.createDataFrame(pa.table(list_ranges))
        )
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
        shard = F.floor(position / SHARD_VECTORS)
        digest = F.xxhash64("embedding")
        postings = self.rows.select("*", _explode_posting_pivots(self.pivots)).join(
            list_ranges, "pivot"
        )
        return postings.withColumns({"shard": shard, "digest": digest}).drop(
            "start", "size"
        )

    def _visits(self, queries: DataFrame, files: int, k: int) -> DataFrame:
        """Return one row per query and probed ``shard``, with the ``pivots`` to probe there.

        Extra posting lists are probed until they cover 100 vectors per requested neighbour.
        """
        pivots = self.pivots
        sizes = self.file_sizes
        starts = lengths_to_offsets(self.file_sizes)
        first_shard = starts[:-1] // SHARD_VECTORS
        num_shards = starts[-1] // SHARD_VECTORS + 1
        spans = np.where(
            sizes > 0, (starts[1:] - 1) // SHARD_VECTORS - first_shard + 1, 0
        )
        schema = f"{_PROBE_SCHEMA}, {queries.select('embedding').schema.toDDL()}"
        batch_schema = arrow_schema(schema)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, order in pivots.orders(batches):
                needs_more = (
                    np.cumsum(sizes[order], axis=1) - sizes[order]
                    < 100 * k * pivots.postings
                )
                query_idx, rank = np.nonzero(
                    (np.arange(len(sizes)) < files) | needs_more
                )
                probed = order[query_idx, rank]
                probe_keys = np.repeat(
                    query_idx, spans[probed]
                ) * num_shards + concat_ranges(first_shard[probed], spans[probed])
                probed = np.repeat(probed, spans[probed])[np.argsort(probe_keys)]
                probe_keys, counts = np.unique(probe_keys, return_counts=True)
                probed = pa.ListArray.from_arrays(lengths_to_offsets(counts), probed)
                for part in split_by_weight(
                    np.full(len(probe_keys), pivots.vectors.shape[1]),
                    _MAX_PRODUCT_CELLS,
                ):
                    query_idx, shard = np.divmod(probe_keys[part], num_shards)
                    query_rows = rows.take(query_idx)
                    prefixes = _to_list_array(order[query_idx, : pivots.prefix])
                    columns = (
                        shard,
                        probed[part],
                        query_rows["vec_id"],
                        prefixes,
                        query_rows["embedding"],
                    )
                    yield to_record_batch(columns, batch_schema)

        return queries.mapInArrow(route_queries, schema)


def _search_posting_lists(
    probes: pa.Table, postings: pa.Table, pivots: Pivots, max_distance: int, k: int
) -> list[np.ndarray]:
    """Return each query's top ``k`` in a shard, reranking at least the best ``2 * k`` per list."""
    postings = _drop_excess_duplicates(postings, k + 1)
    ids, vectors, prefixes = postings["vec_id"].to_numpy(), *_vectors_and_permutations(
        postings, pivots
    )
    query_ids, query_vectors, query_prefixes = probes[
        "vec_id"
    ].to_numpy(), *_vectors_and_permutations(probes, pivots)
    offsets, probed = flatten_lists(probes["pivots"].combine_chunks())
    queries_by_pivot = dict(
        _group_by_key(
            probed.to_numpy(), np.repeat(np.arange(len(probes)), np.diff(offsets))
        )
    )

    results = [(query_ids[:0], ids[:0], np.empty(0))]
    for pivot, posting_list in _group_by_key(
        postings["pivot"].to_numpy(), np.arange(len(ids))
    ):
        pivot_queries = queries_by_pivot.get(pivot, posting_list[:0])
        for part in split_by_weight(
            np.full(len(pivot_queries), len(posting_list)), _MAX_PRODUCT_CELLS
        ):
            query_batch = pivot_queries[part]
            distances = pivots.footrule(
                query_prefixes[query_batch], prefixes[posting_list]
            )
            is_candidate = distances <= np.maximum(
                _kth_smallest(distances, 2 * k), max_distance
            )
            is_candidate &= query_ids[query_batch, None] != ids[posting_list]
            query_idx, row_idx, scores = _rerank(
                query_vectors[query_batch], vectors[posting_list], is_candidate, k
            )
            results.append(
                (query_ids[query_batch][query_idx], ids[posting_list][row_idx], scores)
            )
    return _first(*map(np.concatenate, zip(*results)), k)


def _rerank(
    queries: np.ndarray, vectors: np.ndarray, is_candidate: np.ndarray, k: int
) -> tuple:
    """Return (query index, vector index, score) for candidates that may be in the top ``k``."""
    candidate_idx = np.flatnonzero(is_candidate.any(axis=0))
    is_candidate = is_candidate[:, candidate_idx]
    vectors = vectors[candidate_idx]
    neg_scores = np.where(is_candidate, -queries @ vectors.T, np.inf)
    tolerance = (
        1e-12
        * np.abs(queries).sum(axis=1, keepdims=True)
        * np.abs(vectors).max(initial=0)
    )
    query_idx, row_idx = np.nonzero(
        is_candidate & (neg_scores <= _kth_smallest(neg_scores, k) + tolerance)
    )
    # Recompute each pair's score so that identical vectors score the same regardless of position.
    scores = np.empty(len(row_idx))
    for part in split_by_weight(
        np.full(len(row_idx), vectors.shape[1]), _MAX_PRODUCT_CELLS
    ):
        scores[part] = (vectors[row_idx[part]] * queries[query_idx[part]]).sum(axis=1)
    return query_idx, candidate_idx[row_idx], scores


def _first(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the top ``k`` distinct rows for each query."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[_positions_in_runs(query_ids[order], ids[order]) == 0]
    order = order[_positions_in_runs(query_ids[order]) < k]
    return [query_ids[order], ids[order], scores[order]]


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct rows across all tasks, with their ``rank``."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k).distinct()


def _drop_excess_duplicates(postings: pa.Table, keep: int) -> pa.Table:
    """Keep the first ``keep`` copies of a vector per list, since ties go to the smaller id."""
    postings = postings.sort_by(
        [(name, "ascending") for name in ("pivot", "digest", "vec_id")]
    )
    positions = _positions_in_runs(
        postings["pivot"].to_numpy(), postings["digest"].to_numpy()
    )
    return postings.filter(positions < keep)


def _fit_centroids(sample: np.ndarray, count: int, iterations: int = 4) -> np.ndarray:
    """Run spherical k-means, initialised with the first ``count`` rows of the sample."""
    centroids = sample[:count]
    for _ in range(iterations):
        sums = centroids * 1e-9
        for part in split_by_weight(np.full(len(sample), count), _MAX_PRODUCT_CELLS):
            np.add.at(sums, (sample[part] @ centroids.T).argmax(axis=1), sample[part])
        centroids = l2_normalise(sums)
    return centroids


def _explode_posting_pivots(pivots: Pivots) -> Column:
    return F.explode(F.slice("nearest_pivots", 1, pivots.postings)).alias("pivot")


def _slices(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[p]
            for p in split_by_weight(
                np.full(len(batch), cells_per_row), _MAX_PRODUCT_CELLS
            )
        )


def _vectors_and_permutations(
    rows: pa.Table, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray]:
    return pivots.matrix(rows), _permutation_matrix(rows)


def _permutation_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["nearest_pivots"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
    )


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def _kth_smallest(rows: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th smallest value as a column, or its maximum if it has fewer."""
    if not (k := min(k, rows.shape[1])):
        return rows
    return np.partition(rows, k - 1, axis=1)[:, k - 1 : k]


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's 0-based position within its run of consecutive equal rows."""
    row_idx = np.arange(len(columns[0]))
    is_first = np.ones(len(columns[0]), bool)
    is_first[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return row_idx - np.maximum.accumulate(row_idx * is_first)
