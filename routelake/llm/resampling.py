"""Importance resampling towards a target distribution of hashed n-grams (Xie et al., 2023).

A document's weight is the log ratio of its likelihood under the target feature distribution to its
likelihood under the corpus distribution. Adding Gumbel noise and taking the top k scores samples
documents in proportion to that ratio.

Corpora contain many duplicate lines (menus, licences, copied documents). A newline is a word
separator, so a document's features split into within-line and cross-line n-grams. Within-line
features are computed once per distinct line and counted by line frequency, and their summed log
ratios are joined back to every occurrence. Cross-line features are computed per document and added.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import (
    to_binary_array,
    split_by_weight,
    flatten_binary,
    segment_sums,
)
from routelake.llm.features import TextFeatures
from routelake.llm.ranking import with_rank
from routelake.llm.tasks import arrow_schema, to_record_batch, slice_text_batches
from routelake.llm.workspace import TempWorkspace, store

SLICE_BYTES = 2 << 20

# Bucket counts are collected to the driver, and the log ratios are sent to every task.
MAX_BUCKETS = 1 << 22

# Weights and scores are natural logs in fixed point (integer thousandths), so their sums are exact.
_WEIGHT_SCALE = 1000


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    max_words: int = 3,
    buckets: int = 10_000,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, by importance weight.

    Returns every row of ``compute_importance_weights`` with two extra columns. ``score`` is the
    weight plus noise that depends only on the seed and ``doc_id``. ``rank`` is 1-based for sampled
    rows and null otherwise. Ties go to the smaller id. A row with a null id has a null score and is
    not eligible. Duplicate rows are treated as separate documents with equal scores.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2**32
    score = F.col("weight") + F.floor(-_WEIGHT_SCALE * F.ln(-F.ln(uniform)))
    weighted_df = compute_importance_weights(documents, target, max_words, buckets)
    scored_df = weighted_df.withColumn("score", score)

    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    sample_size = percent * weighted_df.filter(is_eligible).count() // 100
    with TempWorkspace(documents.sparkSession) as workspace:
        sort_keys = F.desc("score"), "doc_id", "n_words"
        ranked_df = with_rank(scored_df.filter(is_eligible), workspace, *sort_keys)
        ranked_df = ranked_df.withColumn(
            "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
        )
        return store(
            ranked_df.unionByName(
                scored_df.filter(~is_eligible), allowMissingColumns=True
            )
        )


def compute_importance_weights(
    documents: DataFrame, target: DataFrame, max_words: int = 3, buckets: int = 10_000
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each input row.

    Features are the word n-grams of ``text`` of length 1 to ``max_words``, lowercased (ASCII only)
    and hashed into buckets. The weight is the sum of their buckets' log ratios. Each log ratio
    compares the bucket's relative frequency in ``target`` to that in ``documents``, with add-one
    smoothing, and is rounded down to integer thousandths.

    Null or empty text has no features and a weight of 0. Duplicate rows are each counted and
    returned. An empty target gives a uniform distribution, and an empty corpus returns no rows.
    Other columns are ignored. Each document is processed whole in one task, regardless of length.
    """
    if max_words < 1 or not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"max_words must be at least 1, and buckets from 1 to {MAX_BUCKETS}"
        )
    hasher = _FeatureHasher(max_words, buckets, SLICE_BYTES)
    lines = _split_lines(F.col("text"))
    with TempWorkspace(documents.sparkSession) as workspace:
        lines_df = (
            documents.select(F.explode(lines).alias("text")).groupBy("text").count()
        )
        lines_df = lines_df.select(
            _hash_line(F.col("text")).alias("line"), "count", "text"
        )
        lines_df = workspace.store(hasher.featured(lines_df))

        docs_df = documents.select(
            "doc_id", F.transform(lines, _hash_line).alias("lines"), "text"
        )
        docs_df = hasher.featured(docs_df, across_lines=True)
        docs_df = workspace.store(
            docs_df.withColumn("row", F.monotonically_increasing_id())
        )

        unit_count = F.lit(1).cast("bigint").alias("count")
        corpus_df = lines_df.select("features", "count").union(
            docs_df.select("features", unit_count)
        )
        target_df = hasher.featured(target.select(unit_count, "text"))
        log_ratios = _compute_log_ratios(
            hasher.totals(target_df), hasher.totals(corpus_df)
        )

        line_weights_df = lines_df.select(
            "line", hasher.size(), hasher.weight(log_ratios)
        )
        occurrences_df = docs_df.select("row", F.explode("lines").alias("line"))
        # Pre-aggregate so that a very common line adds only one row per document to the join.
        occurrences_df = workspace.store(occurrences_df.groupBy("row", "line").count())
        within_line_df = occurrences_df.join(
            workspace.store(line_weights_df), "line"
        ).selectExpr(
            "row", "count * n_features AS n_features", "count * weight AS weight"
        )
        cross_line_df = docs_df.select(
            "row", "doc_id", "n_words", hasher.size(), hasher.weight(log_ratios)
        )
        grouped = cross_line_df.unionByName(
            within_line_df, allowMissingColumns=True
        ).groupBy("row")
        metadata_aggs = (F.max(name).alias(name) for name in ("doc_id", "n_words"))
        sum_aggs = (F.sum(name).alias(name) for name in ("n_features", "weight"))
        return store(grouped.agg(*metadata_aggs, *sum_aggs).drop("row"))


@dataclass(frozen=True)
class _FeatureHasher:
    """Builds and aggregates ``features``, a binary column of packed bucket ids, one per n-gram."""

    max_words: int
    buckets: int
    slice_bytes: int

    def featured(self, rows: DataFrame, across_lines: bool = False) -> DataFrame:
        """Replace ``text`` with the ``n_words`` and ``features`` columns."""
        schema = f"{rows.drop('text').schema.toDDL()}, n_words bigint, features binary"
        batch_schema = arrow_schema(schema)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, self.slice_bytes):
                text_features = TextFeatures(
                    batch["text"], self.max_words, self.buckets
                )
                offsets, bucket_ids = (
                    text_features.across_lines()
                    if across_lines
                    else text_features.all()
                )
                features = to_binary_array(
                    offsets * self._type.itemsize, bucket_ids.astype(self._type)
                )
                other_columns = batch.drop_columns("text").columns
                yield to_record_batch(
                    [*other_columns, text_features.counts, features], batch_schema
                )

        return rows.mapInArrow(extract_features, schema)

    def totals(self, rows: DataFrame) -> np.ndarray:
        """Count the features in each bucket, weighting each row by its ``count``."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for row_slice, offsets, bucket_ids in self._slices(batch["features"]):
                    counts = np.repeat(
                        batch["count"][row_slice].to_numpy(), np.diff(offsets)
                    )
                    np.add.at(totals, bucket_ids, counts)
            nonzero_buckets = np.flatnonzero(totals)
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "total": totals[nonzero_buckets]}
            )

        partial_df = rows.select("features", "count").mapInArrow(
            count_partition, "bucket bigint, total bigint"
        )
        totals_table = (
            partial_df.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[totals_table["bucket"].to_numpy()] = totals_table["total"].to_numpy()
        return totals

    def size(self) -> Column:
        """Return the number of features in each row as ``n_features``."""
        return F.expr(f"octet_length(features) div {self._type.itemsize} AS n_features")

    def weight(self, log_ratios: np.ndarray) -> Column:
        """Return the sum of the log ratios of each row's features as ``weight``."""

        @F.arrow_udf("bigint")
        def sum_log_ratios(features: pa.Array) -> pa.Array:
            weights = np.zeros(len(features), np.int64)
            for row_slice, offsets, bucket_ids in self._slices(features):
                weights[row_slice] = segment_sums(log_ratios[bucket_ids], offsets)
            return pa.array(weights)

        return sum_log_ratios("features").alias("weight")

    @property
    def _type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def _slices(
        self, features: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for row_slice in split_by_weight(
            np.diff(flatten_binary(features)[0]), self.slice_bytes
        ):
            offsets, data = flatten_binary(features[row_slice])
            yield row_slice, offsets // self._type.itemsize, data.view(self._type)


def _split_lines(text: Column) -> Column:
    return F.array_remove(F.split(text, "\n"), "")


def _hash_line(line: Column) -> Column:
    """Return the first 128 bits of a line's SHA-256, used as its join key."""
    return F.unhex(F.substring(F.sha2(line, 256), 1, 32))


def _compute_log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    target, corpus = target + 1, corpus + 1
    ratio = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.floor(_WEIGHT_SCALE * np.log(ratio)).astype(np.int64)
