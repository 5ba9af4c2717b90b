"""Near-duplicate embedding detection using sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to a signature, the signs of 63 random projections, and sorts by it.
Near duplicates share long signature prefixes, so each vector is compared with a bounded window of
the vectors that follow it. More densely clustered data uses longer prefixes, with extra passes to
preserve recall. If a prefix bucket is larger than the window, all of its pairs are compared in
tiles. A pair that shares a prefix in any pass is therefore found, regardless of bucket skew.

Verified pairs from all passes are merged into connected components. Links within each component
are then counted exactly, also in tiles.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from routelake.llm.arrays import union_components
from routelake.llm.components import connected_components
from routelake.llm.ranking import with_rank
from routelake.llm.tasks import arrow_schema, to_record_batch, table
from routelake.llm.vectors import l2_normalise, matrix, shape, select_valid_vectors
from routelake.llm.workspace import TempWorkspace, store

# Vectors held per task: one contiguous run of the sort order, or one side of a tile.
RUN_VECTORS = 4096
TILE_VECTORS = 2048

# Run passes in batches to limit how many copies of the vectors are on disk at once.
_PASSES_PER_BATCH = 4
_SIGNATURE_BITS = 63

# Number of tile rows whose pairs are materialized at once.
_VECTORS_PER_STRIP = 128

# Sample size for estimating bucket skew, and the per-vector cost of a pass, measured in windows.
_SKEW_SAMPLE_SIZE = 1024
_PASS_WINDOWS = 3

_KEY_SCHEMA = "pass int, key bigint, node bigint"
_EDGE_SCHEMA = "a bigint, b bigint"
_LINK_COUNT_SCHEMA = "node bigint, links bigint"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    miss_rate: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Runs enough passes that an isolated pair at the threshold is missed with probability at most
    ``miss_rate``, regardless of the data distribution. Closer pairs and larger clusters are missed
    far less often, and pairs below the threshold are never linked. The prefix length is tuned on a
    sample of 1,024 vectors, which affects the cost but not the miss-rate bound.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other ids linked
    directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    ``component_id`` equals ``vec_id``). Empty input returns no rows.

    Vectors that are null, zero, or contain a null or non-finite element are never linked. Rows with
    a null id are never linked and always kept. Rows with the same id count as one vector. Shorter
    vectors are zero-padded. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < window <= RUN_VECTORS:
        raise ValueError(
            f"the threshold must be in (0, 1), and the window within {RUN_VECTORS}"
        )
    with TempWorkspace(embeddings.sparkSession) as workspace:
        vectors = workspace.store(select_valid_vectors(embeddings))
        nodes = workspace.store(
            vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        num_nodes, dim = shape(nodes)
        sample = (
            nodes.orderBy(F.xxhash64("node"))
            .limit(_SKEW_SAMPLE_SIZE)
            .toArrow()["embedding"]
        )
        costs = estimate_comparisons_by_depth(
            matrix(sample, dim), num_nodes, threshold, window, miss_rate
        )
        prefix_bits = min(costs, key=costs.get)
        num_passes = _required_passes(prefix_bits, threshold, miss_rate)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (num_passes, dim, _SIGNATURE_BITS)
        )
        forests = [
            _run_sorted_passes(
                nodes,
                hyperplanes[start : start + _PASSES_PER_BATCH],
                prefix_bits,
                threshold,
                window,
                workspace,
            )
            for start in range(0, num_passes, _PASSES_PER_BATCH)
        ]
        members = connected_components(reduce(DataFrame.union, forests), workspace)
        members = members.union(members.select("component", "component").distinct())
        members = workspace.store(nodes.join(members, "node"))
        node_links = members.select("node", "component").join(
            _count_links(members, threshold, dim, workspace), "node"
        )
        node_links = workspace.store(nodes.join(node_links, "node", "left"))
        results = store(
            vectors.join(node_links, "embedding").select(
                "vec_id",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"),
            )
        )

    input_ids = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return input_ids.join(results, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def estimate_comparisons_by_depth(
    sample: np.ndarray, count: int, threshold: float, window: int, miss_rate: float
) -> dict[int, float]:
    """Estimate the per-vector cost of each prefix length for ``count`` vectors like the sample.

    The shortest prefix splits uniformly distributed vectors into buckets of half a window. Each
    extra bit shrinks skewed buckets, depending on their pairwise angles, but requires more passes.
    """
    unit_vectors = l2_normalise(sample)
    cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
    bit_match_probs = 1 - np.arccos(cosines.clip(-1, 1)) / np.pi
    min_prefix_bits = math.ceil(math.log2(max(count / window, 1))) + 1

    def estimate_cost(prefix_bits: int) -> float:
        bucket_size = (
            count * (bit_match_probs**prefix_bits).sum() / max(len(bit_match_probs), 1)
        )
        return _required_passes(prefix_bits, threshold, miss_rate) * (
            _PASS_WINDOWS * window + bucket_size / 2
        )

    return {
        bits: estimate_cost(bits)
        for bits in range(min_prefix_bits, _SIGNATURE_BITS + 1)
    }


def _required_passes(prefix_bits: int, threshold: float, miss_rate: float) -> int:
    """Return the passes needed for ``miss_rate``. A pass finds any pair whose prefixes collide."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _run_sorted_passes(
    nodes: DataFrame,
    hyperplanes: np.ndarray,
    prefix_bits: int,
    threshold: float,
    window: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Run a batch of passes and return a spanning forest (``a``, ``b``) of the verified pairs."""
    dim = hyperplanes.shape[1]
    keys_schema = arrow_schema(_KEY_SCHEMA)
    edges_schema = arrow_schema(_EDGE_SCHEMA)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = l2_normalise(matrix(batch["embedding"], dim))
            for pass_idx, projection in enumerate(hyperplanes):
                signatures = (vectors @ projection > 0) @ (
                    1 << np.arange(_SIGNATURE_BITS)
                )
                yield to_record_batch(
                    [np.full(len(signatures), pass_idx), signatures, batch["node"]],
                    keys_schema,
                )

    def compare_windows(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        vectors = l2_normalise(matrix(run["embedding"], dim))
        ids = run["node"].to_numpy()
        roots = np.arange(len(run))
        for start in range(0, len(run), window):
            cosines = (
                vectors[start : start + window] @ vectors[start : start + 2 * window].T
            )
            a, b = np.nonzero(np.triu(np.tril(cosines >= threshold, window), 1))
            union_components(roots, start + a, start + b)
        return table(_build_star_edges(ids, roots), edges_schema)

    with TempWorkspace(nodes.sparkSession) as sort_workspace:
        signatures = sort_workspace.store(
            nodes.select("node", "embedding").mapInArrow(hash_vectors, _KEY_SCHEMA)
        )
        # Copy each run's first vectors into the previous run so windows can span the boundary.
        run_ids = F.array_distinct(
            F.array(
                *(
                    F.floor((F.col("place") - offset) / RUN_VECTORS)
                    for offset in (0, window)
                )
            )
        )
        ranked = _assign_sort_positions(signatures, sort_workspace).join(nodes, "node")
        ranked = ranked.select(
            "node", "place", "embedding", F.explode(run_ids).alias("run")
        )
        edges = ranked.groupBy("run").applyInArrow(compare_windows, _EDGE_SCHEMA)
        oversized = _find_oversized_buckets(
            signatures, prefix_bits, window, sort_workspace
        ).join(nodes, "node")
        return workspace.store(edges.union(_connect_buckets(oversized, threshold, dim)))


def _find_oversized_buckets(
    signatures: DataFrame, prefix_bits: int, window: int, workspace: TempWorkspace
) -> DataFrame:
    """Return each ``node`` whose ``bucket`` exceeds the window, with the split count ``sides``."""
    bucket_key = F.concat_ws(
        " ", "pass", F.shiftright("key", _SIGNATURE_BITS - prefix_bits)
    )
    buckets = signatures.select("node", bucket_key.alias("bucket"))
    oversized = buckets.groupBy("bucket").count().filter(F.col("count") > window + 1)
    split_counts = oversized.select("bucket", _num_tile_splits(F.col("count")))
    return buckets.join(workspace.store(split_counts), "bucket")


def _connect_buckets(members: DataFrame, threshold: float, dim: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect every near-duplicate pair within a ``bucket``."""
    schema = arrow_schema(_EDGE_SCHEMA)

    def connect_tile(tile: pa.Table) -> pa.Table:
        vectors = l2_normalise(matrix(tile["embedding"], dim))
        roots = np.arange(len(tile))
        side, first, second = (
            tile[name].to_numpy() for name in ("side", "first", "second")
        )
        left_idx = np.flatnonzero(side == first)
        right_idx = np.flatnonzero(side == second)
        right_vectors = vectors[right_idx].T
        for start in range(0, len(left_idx), _VECTORS_PER_STRIP):
            strip_idx = left_idx[start : start + _VECTORS_PER_STRIP]
            is_disconnected = roots[strip_idx, None] != roots[right_idx]
            a, b = np.nonzero(
                is_disconnected & (vectors[strip_idx] @ right_vectors >= threshold)
            )
            union_components(roots, strip_idx[a], right_idx[b])
        return table(_build_star_edges(tile["node"].to_numpy(), roots), schema)

    return _group_into_tiles(members, "bucket").applyInArrow(connect_tile, _EDGE_SCHEMA)


def _build_star_edges(ids: np.ndarray, roots: np.ndarray) -> list[np.ndarray]:
    """Link each node to its component's smallest id, so edges agree across passes and merge fast."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    is_leaf = ids != min_ids[roots]
    return [ids[is_leaf], min_ids[roots][is_leaf]]


def _assign_sort_positions(
    signatures: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Return each ``node``'s zero-based position (``place``), ordered by pass and signature."""
    ranked = with_rank(signatures, workspace, "pass", "key", "node")
    return ranked.select("node", (F.col("rank") - 1).alias("place"))


def _count_links(
    members: DataFrame, threshold: float, dim: int, workspace: TempWorkspace
) -> DataFrame:
    """Count each ``node``'s links to other nodes in its component, weighted by their ``copies``."""
    schema = arrow_schema(_LINK_COUNT_SCHEMA)

    def count_tile_links(tile: pa.Table) -> pa.Table:
        vectors = l2_normalise(matrix(tile["embedding"], dim))
        copies = tile["copies"].to_numpy()
        side, first, second = (
            tile[name].to_numpy() for name in ("side", "first", "second")
        )
        left_mask = side == first
        right_mask = side == second
        adjacency = vectors[left_mask] @ vectors[right_mask].T >= threshold
        if first[0] == second[0]:
            adjacency = np.triu(adjacency, 1)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left_mask] += adjacency @ copies[right_mask]
        link_counts[right_mask] += copies[left_mask] @ adjacency
        return table([tile["node"].to_numpy(), link_counts], schema)

    split_counts = members.groupBy("component").agg(_num_tile_splits(F.count("*")))
    members = members.join(
        workspace.store(split_counts.filter("sides > 1")), "component", "left"
    )
    partial_counts = _group_into_tiles(members, "component").applyInArrow(
        count_tile_links, _LINK_COUNT_SCHEMA
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))


def _num_tile_splits(size: Column) -> Column:
    """Return a group's split count, targeting at most 8 * sqrt(size) vectors per split so that
    medium-sized groups are parallelized too."""
    return F.ceil(size / F.least(8 * F.sqrt(size), F.lit(TILE_VECTORS))).alias("sides")


def _group_into_tiles(members: DataFrame, group_col: str) -> GroupedData:
    """Hash-partition each group into ``sides`` splits (1 if null), with a tile per pair of splits."""
    num_splits = F.coalesce("sides", F.lit(1))
    # Use a dedicated tile key so that a group's tiles don't all run in the same task.
    return (
        members.withColumn("side", F.pmod(F.xxhash64("node"), num_splits))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_splits - 1)))
        .withColumns(
            {"first": F.least("side", "other"), "second": F.greatest("side", "other")}
        )
        .withColumn("tile", F.concat_ws(" ", group_col, "first", "second"))
        .groupBy("tile")
    )
