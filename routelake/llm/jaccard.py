"""Exact Jaccard similarity self-join of documents, computed as a blocked sparse matrix product.

Documents are the rows of an incidence matrix and their word n-grams (shingles) are its columns.
Multiplying the matrix by its transpose gives all pairwise overlaps. Three filters based on set
size prune most of that product:

- Prefix filter: two matching sets must share a shingle in their prefixes, the rarest
  ``size - ceil(threshold * size) + 1`` shingles of each. A row is dropped if no other document
  contains any of its prefix shingles, and two blocks are multiplied only over the rows that have
  a prefix shingle in the other block.
- Length filter: a set can only match sets between ``threshold`` and ``1 / threshold`` times its
  size.
- Overlap filter: a match requires an overlap of at least ``threshold / (1 + threshold)`` times
  the sum of the two sizes.

Identical sets are deduplicated into one row. Each tile of the product returns link counts and a
spanning forest instead of materializing its pairs, and a large cluster of near-duplicates is
split across as many tiles as needed.

Counting the links within such a cluster requires a tile for every pair of its blocks. Finding
only the connected components is cheaper: a few representative rows are replicated to all of the
cluster's blocks to connect it, and comparisons within that dense cluster are then skipped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    split_by_weight,
    factorize_hashes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    union_components,
)
from routelake.llm.blocks import Blocks
from routelake.llm.components import connected_components
from routelake.llm.tasks import arrow_schema, table
from routelake.llm.words import WordBatch
from routelake.llm.workspace import TempWorkspace, store

# Target block size in shingles, and the fixed per-row overhead that counts toward it.
SHINGLES_PER_BLOCK = 1 << 20
_ROW_OVERHEAD_SHINGLES = 512

# A block in which this many rows share a prefix shingle may contain part of a dense cluster.
DENSE_CLUSTER_ROWS = 16

_ROWS_PER_STRIP = 512
_DENSE_COLUMNS = 512
_SPARSE_PAIRS = 1 << 18

# Cost of accumulating one sparse pair, measured in cells of a dense multiplication.
_PAIR_COST = 300

_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_id binary, locality bigint, "
    "prefix array<bigint>, shingles array<bigint>"
)
_LINK_SCHEMA = "set_id binary, node bigint, root bigint, links bigint"


def find_jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Group documents by linking those with a shingle Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words of ``text``, with A-Z lower-cased, identified
    by a 64-bit fingerprint; a shorter text is a single shingle. The threshold is compared as an
    exact fraction. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the connected component) and ``n_links`` (the number of directly linked
    rows). If ``count_links`` is false, ``n_links`` is omitted and the same groups are computed
    more cheaply.

    Rows with a null id, or whose text is null or has no words, are never linked. Duplicate rows
    are linked to each other. Other columns are ignored, and empty input returns no rows. Each text
    is processed in full by a single task, regardless of length.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be in (0, 1]"
        )
    join = _Join(
        shingle_words, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    spark = documents.sparkSession
    with TempWorkspace(spark) as workspace:
        with TempWorkspace(spark) as count_workspace:
            blocks = Blocks.of(texts, count_workspace)
            shingle_sets = workspace.store(
                blocks.map(join.describe, _SET_SCHEMA, blocks.count(join.occurrences))
            )
        rows = workspace.store(_deduplicate_sets(shingle_sets))
        links = workspace.store(
            (_find_all_links if count_links else _build_spanning_forest)(
                rows, join, workspace
            )
        )
        set_components = workspace.store(
            rows.select("set_id", "node", "copies")
            .join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id")
            .join(_components_from_links(links, workspace), "node", "left")
        )
        singletons = shingle_sets.filter("set_id IS NULL").select(
            "doc_id",
            "n_shingles",
            F.col("doc_id").alias("component_id"),
            F.lit(0).cast("bigint").alias("n_links"),
        )
        grouped = shingle_sets.join(set_components, "set_id").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
        )
        groups = singletons.unionByName(grouped)
        return store(groups if count_links else groups.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_jaccard_groups``.

    All columns are preserved. Rows that share an id are deduplicated to one, and only those rows
    go through the extra aggregation. Rows with a null id are always kept.
    """
    groups = find_jaccard_groups(documents, shingle_words, threshold, count_links=False)
    groups = groups.filter("doc_id IS NOT NULL")
    is_duplicate = F.bool_or(F.expr("doc_id <> component_id")).alias("is_copy")
    id_stats = groups.groupBy("doc_id").agg(is_duplicate, F.count("*").alias("rows"))
    flagged_ids = store(id_stats.filter("is_copy OR rows > 1"))
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(flagged_ids, "doc_id", "left_anti")
    repeated_ids = flagged_ids.filter("NOT is_copy")
    if not repeated_ids.isEmpty():
        rows_by_id = rows.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
        deduplicated = deduplicated.union(rows_by_id.agg(F.first("row")))
    return deduplicated.select("row.*")


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one matrix row per distinct candidate set, using its smallest id as ``node``."""
    set_columns = ("n_shingles", "locality", "prefix", "shingles")
    return (
        shingle_sets.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in set_columns),
        )
    )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Assign each row to a ``block`` of bounded weight, co-locating likely matches.

    Small ``locality`` groups share blocks, while skewed keys are salted across dedicated blocks.
    """
    weight = F.sum(F.col("n_shingles") + _ROW_OVERHEAD_SHINGLES).alias("weight")
    num_shared_blocks = (rows.agg(weight).first()[0] or 0) // SHINGLES_PER_BLOCK + 1
    skewed_keys = (
        rows.groupBy("locality")
        .agg(weight)
        .filter(F.col("weight") * 4 > SHINGLES_PER_BLOCK)
    )
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("weight") / SHINGLES_PER_BLOCK))
    block = F.when(
        F.col("weight").isNull(), F.pmod("locality", F.lit(num_shared_blocks))
    ).otherwise(F.xxhash64("locality", salt))
    return (
        rows.join(skewed_keys, "locality", "left")
        .withColumn("block", block)
        .drop("weight")
    )


def _find_all_links(
    rows: DataFrame, join: "_Join", workspace: TempWorkspace
) -> DataFrame:
    """Compute the full product, counting every link."""
    rows = workspace.store(_assign_blocks(rows))
    entries = _explode_prefixes(rows)
    return _join_candidate_blocks(
        rows, entries.join(_build_block_postings(entries), "shingle"), join
    )


def _build_spanning_forest(
    rows: DataFrame, join: "_Join", workspace: TempWorkspace
) -> DataFrame:
    """Build a forest with the same components as the full product. Link counts are partial.

    Rows are blocked by dense cluster (the ``crowd`` column). This co-locates the few rows that
    resemble a cluster without belonging to it, so the cluster is not replicated to every block.
    """
    clusters = _find_dense_clusters(rows, join, workspace)
    cluster_columns = {
        "crowd": F.coalesce(F.col("root").cast("string"), F.lit("")),
        "locality": F.expr("if(root IS NULL, locality, xxhash64(root))"),
    }
    rows = rows.join(clusters.select("set_id", "root"), "set_id", "left").withColumns(
        cluster_columns
    )
    rows = workspace.store(_assign_blocks(rows))
    entries = _explode_prefixes(rows, "crowd")
    join_keys = ["shingle", "other_crowd"]
    postings = workspace.store(
        _build_block_postings(entries, F.col("crowd").alias("other_crowd"))
    )
    cluster_matches = entries.join(postings.select(join_keys).distinct(), "shingle")
    candidates = cluster_matches.filter("crowd = '' OR crowd != other_crowd").join(
        postings, join_keys
    )
    return _join_candidate_blocks(rows, candidates, join).unionByName(
        clusters, allowMissingColumns=True
    )


def _find_dense_clusters(
    rows: DataFrame, join: "_Join", workspace: TempWorkspace
) -> DataFrame:
    """Return ``set_id``, ``node`` and cluster ``root`` for rows found to be linked across blocks.

    For each prefix shingle that is frequent in several blocks, one representative row (``guest``)
    is replicated to all of them. Clusters are built from verified links only, and any links missed
    here are found by the main product.
    """
    with TempWorkspace(rows.sparkSession) as scratch:
        rows = scratch.store(_assign_blocks(rows))
        by_shingle_block = _explode_prefixes(rows).groupBy("shingle", "block")
        frequent = by_shingle_block.agg(
            F.count("*").alias("rows"), F.min(F.xxhash64("set_id")).alias("own")
        )
        frequent = scratch.store(frequent.filter(F.col("rows") >= DENSE_CLUSTER_ROWS))
        representatives = frequent.groupBy("shingle").agg(
            F.min("own").alias("guest"), F.count("*").alias("n")
        )
        replica_blocks = frequent.join(
            representatives.filter("n > 1"), "shingle"
        ).select("guest", "block")
        replica_blocks = scratch.store(replica_blocks.distinct())
        replicas = rows.drop("block").join(
            replica_blocks, F.xxhash64("set_id") == F.col("guest")
        )
        tiles = rows.join(replica_blocks, "block", "left_semi").unionByName(
            replicas.drop("guest")
        )
        links = scratch.store(_multiply_tiles(tiles, F.col("block"), join))
        members = rows.join(_components_from_links(links, scratch), "node", "left")
        members = members.selectExpr(
            "set_id", "node", "block", "coalesce(component, node) root"
        )
        block_spans = members.groupBy("root").agg(
            (F.min("block") < F.max("block")).alias("is_spread")
        )
        clusters = members.join(block_spans.filter("is_spread"), "root", "left_semi")
        return workspace.store(clusters.drop("block"))


def _components_from_links(links: DataFrame, workspace: TempWorkspace) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"), workspace)


def _explode_prefixes(rows: DataFrame, *columns: str) -> DataFrame:
    shingle = F.explode("prefix").alias("shingle")
    return rows.select("set_id", "block", "n_shingles", *columns, shingle)


def _build_block_postings(entries: DataFrame, *extra_keys: Column) -> DataFrame:
    """Index each prefix shingle by block (``other``), with the min and max set size there."""
    return entries.groupBy("shingle", F.col("block").alias("other"), *extra_keys).agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
    )


def _join_candidate_blocks(
    rows: DataFrame, candidates: DataFrame, join: "_Join"
) -> DataFrame:
    """Multiply each block with itself and with the blocks that may contain matches for its rows.

    ``candidates`` contains prefix entries joined to the block postings of their shingles.
    """
    size = F.col("n_shingles")
    candidate_blocks = (
        candidates.filter(F.col("other") != F.col("block"))
        .filter(F.col("largest") * join.denominator >= size * join.numerator)
        .filter(F.col("smallest") * join.numerator <= size * join.denominator)
        .groupBy("set_id")
        .agg(F.collect_set("other").alias("others"))
    )
    target_blocks = F.array_append(
        F.coalesce("others", F.array().cast("array<bigint>")), F.col("block")
    )
    return _multiply_tiles(
        rows.join(candidate_blocks, "set_id", "left"), F.explode(target_blocks), join
    )


def _multiply_tiles(rows: DataFrame, other_block: Column, join: "_Join") -> DataFrame:
    """Group rows into tiles by their block and ``other_block``, and find the links in each tile."""
    tiles = rows.select(
        "set_id",
        "node",
        "copies",
        "n_shingles",
        "shingles",
        "block",
        other_block.alias("other"),
    )
    tiles = tiles.withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    )
    schema = arrow_schema(_LINK_SCHEMA)

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return table(
            join.link(tile.sort_by("node").combine_chunks().to_batches()[0]), schema
        )

    return tiles.groupBy("first", "second").applyInArrow(multiply_tile, _LINK_SCHEMA)


@dataclass(frozen=True)
class _Join:
    """Executor-side join logic for a Jaccard threshold of ``numerator / denominator``."""

    shingle_words: int
    numerator: int
    denominator: int

    def occurrences(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, _, columns = self._incidence(rows)
        return keys, np.bincount(columns, minlength=len(keys))

    def describe(self, rows: pa.RecordBatch, frequencies: np.ndarray) -> list:
        """Return each document's set size and, if it is a join candidate, its matrix row."""
        keys, offsets, columns = self._incidence(rows)
        keys = keys.view(np.int64)[columns]
        frequencies = frequencies[columns]
        sizes = np.diff(offsets)
        prefix_sizes = sizes - -(-sizes * self.numerator // self.denominator) + 1
        n_unshared = segment_sums(frequencies == 1, offsets)
        has_id = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)

        set_records = [(None, None, None, None)] * len(rows)
        for row in np.flatnonzero(has_id & (sizes > 0) & (n_unshared < prefix_sizes)):
            row_slice = slice(offsets[row], offsets[row + 1])
            shingles = keys[row_slice]
            counts = frequencies[row_slice]
            rarest_first = np.argsort(counts, kind="stable")
            # Use a mid-frequency shingle as the locality key: near-duplicates share those but
            # differ in their rarest shingles.
            median = counts[rarest_first[len(counts) // 2]]
            set_records[row] = (
                xxhash.xxh3_128_digest(shingles),
                shingles[(2 * counts > median) & (counts < 2 * median)][0],
                shingles[rarest_first[n_unshared[row] : prefix_sizes[row]]],
                shingles[counts > 1],
            )
        return [rows["doc_id"], sizes, *map(list, zip(*set_records))]

    def link(self, tile: pa.RecordBatch) -> list:
        """Return each row's union-find root and number of linked documents within a tile."""
        offsets, shingles = flatten_lists(tile["shingles"])
        columns = shingles.dictionary_encode().indices.to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        copies = tile["copies"].to_numpy()
        block = tile["block"].to_numpy()
        left = np.flatnonzero(block == tile["first"].to_numpy())
        right = np.flatnonzero(block == tile["second"].to_numpy())
        is_diagonal = tile["first"][0] == tile["second"][0]

        postings = _InvertedIndex(
            *_gather_entries(right, offsets, columns), len(right), columns.max() + 1
        )
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for start in range(0, len(left), _ROWS_PER_STRIP):
            strip = left[start : start + _ROWS_PER_STRIP]
            overlaps = postings.overlaps(
                *_gather_entries(strip, offsets, columns), len(strip)
            )
            adjacency = self._reaches_threshold(overlaps, sizes[strip], sizes[right])
            if is_diagonal:
                adjacency &= strip[:, None] < right
            link_counts[strip] += np.einsum("ab,b->a", adjacency, copies[right])
            link_counts[right] += np.einsum("ab,a->b", adjacency, copies[strip])
            _union_linked_rows(roots, strip, right, adjacency)
        return [tile["set_id"], tile["node"], tile["node"].take(roots), link_counts]

    def _reaches_threshold(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity is at least the threshold."""
        scaled_overlaps = np.multiply(
            overlaps, self.numerator + self.denominator, dtype=np.int64
        )
        scaled_overlaps -= right_sizes * self.numerator
        return scaled_overlaps >= left_sizes[:, None] * self.numerator

    def _incidence(
        self, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles and CSR incidence matrix (offsets, columns)."""
        words = WordBatch(rows["text"], fold_case=True)
        widths = np.minimum(words.counts, self.shingle_words)
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        shingles = words.fingerprints(
            concat_ranges(words.first[:-1], n_windows), np.repeat(widths, n_windows)
        )
        keys, columns = factorize_hashes(shingles)
        cells = np.sort(np.repeat(np.arange(len(rows)), n_windows) << 32 | columns)
        cells = cells[np.diff(cells, prepend=-1) != 0]
        return (
            keys,
            np.searchsorted(cells, np.arange(len(rows) + 1) << 32),
            cells & 0xFFFFFFFF,
        )


class _InvertedIndex:
    """The right operand of a matrix product, stored in compressed sparse column (CSC) form."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
    ):
        self.height = n_rows
        self.rows = rows[np.argsort(columns)]
        self.counts = np.bincount(columns, minlength=n_columns)
        self.starts = lengths_to_offsets(self.counts)

    def overlaps(
        self, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Count the columns that each query row shares with each indexed row.

        Most columns are sparse and are accumulated pair by pair. Columns shared by many rows, as
        is typical of near-duplicates, use dense matrix multiplication.
        """
        product = np.zeros((n_rows, self.height), np.int32)
        pair_counts = np.bincount(columns, minlength=len(self.counts)) * self.counts
        is_dense = pair_counts * _PAIR_COST > product.size

        sparse_entries = np.flatnonzero(~is_dense[columns])
        for chunk in split_by_weight(
            self.counts[columns[sparse_entries]], _SPARSE_PAIRS
        ):
            entry_indices, matched_rows = self._lookup(columns[sparse_entries[chunk]])
            np.add.at(
                product.ravel(),
                rows[sparse_entries[chunk]][entry_indices] * self.height + matched_rows,
                np.int32(1),
            )

        dense_columns = np.flatnonzero(is_dense)
        dense_entries = np.flatnonzero(is_dense[columns])
        rows = rows[dense_entries]
        positions = np.searchsorted(dense_columns, columns[dense_entries])
        for start in range(0, len(dense_columns), _DENSE_COLUMNS):
            chunk_columns = dense_columns[start : start + _DENSE_COLUMNS]
            in_chunk = (positions >= start) & (positions < start + len(chunk_columns))
            left = np.zeros((n_rows, len(chunk_columns)), np.float32)
            left[rows[in_chunk], positions[in_chunk] - start] = 1
            right = np.zeros((len(chunk_columns), self.height), np.float32)
            right[self._lookup(chunk_columns)] = 1
            product += (left @ right).astype(np.int32)
        return product

    def _lookup(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all entries of the given columns as (index into ``columns``, row)."""
        return _gather_segments(self.rows, self.starts[columns], self.counts[columns])


def _gather_entries(
    row_indices: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> tuple:
    """Return the entries of the given rows as (index into ``row_indices``, column)."""
    return _gather_segments(
        columns, offsets[row_indices], offsets[row_indices + 1] - offsets[row_indices]
    )


def _gather_segments(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple:
    """Concatenate the given segments of ``values`` and return (segment index, value) arrays."""
    gathered = values[concat_ranges(starts, counts)]
    return np.repeat(np.arange(len(starts), dtype=np.int32), counts), gathered


def _union_linked_rows(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Union the rows linked in ``adjacency``, using one link per row in each pass.

    Each pass merges every component that still has an outgoing link, so few passes are needed and
    the pairs in a cluster of near-duplicates are never enumerated.
    """
    while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
        left_idx = np.flatnonzero(unmerged.any(axis=1))
        right_idx = np.flatnonzero(unmerged.any(axis=0))
        union_components(
            roots, left[left_idx], right[unmerged.argmax(axis=1)[left_idx]]
        )
        union_components(
            roots, left[unmerged.argmax(axis=0)[right_idx]], right[right_idx]
        )
