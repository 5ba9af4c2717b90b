"""Weighted source mixing by hierarchical allocation of a token budget.

Sources form a tree with levels such as domain, language and source. Each node splits its quota
among its children by weight. A child's shortfall is redistributed to its siblings first, and
goes to the parent's siblings only when all of the children are exhausted. Each leaf then samples
its documents in a seeded order per epoch until its quota is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.llm.words import word_count
from routelake.llm.workspace import TempWorkspace, store


@dataclass(frozen=True)
class Level:
    """A tree level: the key that assigns a row to a node, and the node's weight among its siblings.

    The weight must be the same for all rows of a node, but may differ between parents. A null or
    non-positive weight excludes the node.
    """

    key: Column
    weight: Column

    @classmethod
    def weighted(
        cls, key: Column, weights: Mapping[str, float], default: float = 0.0
    ) -> "Level":
        """Create a level from a key-to-weight mapping; unlisted and null keys get ``default``."""
        weight_cases = (
            F.when(key == name, float(weight)) for name, weight in weights.items()
        )
        return cls(key, F.coalesce(*weight_cases, F.lit(float(default))))


@dataclass(frozen=True)
class MixtureConfig:
    """The tree levels, from the top down, and the token budget of a mixture.

    The budget is ``tokens`` if set, and otherwise the fraction ``share`` of the corpus. No document
    is used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig,
    tokens: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Sample the mixture, returning each document with all its columns once per epoch it is used in.

    The zero-based epoch is written to ``epoch_column``, overwriting any column of that name.
    ``tokens`` is a row's token count and defaults to the word count of ``text``. The order within
    an epoch depends only on the seed and ``doc_id``, so the result is independent of partitioning.
    A leaf's last epoch ends with the document that reaches its quota, which is not truncated.

    A null level key is treated like any other value. Rows with equal or null ids are sampled
    together. Zero-token rows use no budget and are selected by their position in the order, but a
    leaf with no tokens at all returns no rows, as does empty input. Each text is counted and
    selected in full, regardless of length.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens
    path = F.array(*(level.key.cast("string") for level in mixture.levels))
    weights = F.array(*(level.weight.cast("double") for level in mixture.levels))
    with TempWorkspace(documents.sparkSession) as workspace:
        rows = workspace.store(
            documents.select(
                path.alias("path"),
                weights.alias("weights"),
                F.col("doc_id").alias("doc_id"),
                F.greatest(tokens.cast("bigint"), F.lit(0)).alias("tokens"),
            )
        )
        leaves = workspace.store(
            rows.groupBy("path").agg(
                F.first("weights").alias("weights"),
                F.sum("tokens").alias("supply"),
                F.count("*").alias("documents"),
            )
        )
        quotas = workspace.store(_compute_quotas(leaves, mixture))
        sampling_plan = store(
            quotas.join(
                _compute_sampling_cutoffs(rows, quotas, mixture.seed), "path", "left"
            )
        )

    rows = documents.select(path.alias("path"), "doc_id", F.struct("*").alias("row"))
    in_partial_epoch = _sampling_key(
        mixture.seed, F.col("epochs"), F.col("doc_id")
    ) <= F.col("cutoff")
    n_epochs = F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    sampled = rows.join(sampling_plan, "path").filter(n_epochs > 0)
    sampled = sampled.withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
    if epoch_column is not None:
        sampled = sampled.withColumn(
            "row", F.col("row").withField(epoch_column, F.col("epoch"))
        )
    return sampled.select("row.*")


def _compute_quotas(leaves: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each leaf's quota as a number of full ``epochs`` and a token remainder (``rest``)."""
    budget = mixture.tokens
    if budget is None:
        budget = mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    has_valid_weights = F.forall(
        "weights", lambda weight: (weight > 0) & ~F.isnan(weight)
    )
    leaves = leaves.filter(has_valid_weights & (F.col("supply") > 0))

    # Weighted water-filling: each sibling saturates at level capacity / weight. In that order, each
    # node gives a candidate level by assuming that all earlier siblings are saturated. The highest
    # candidate is the level that spends the quota.
    sibling_window = Window.partitionBy("parent")
    saturation_order = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    cumulative_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    saturated_capacity = F.sum("capacity").over(cumulative_window) - F.col("capacity")
    reverse_order = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.col("path").desc()
    )
    unsaturated_weight = F.sum("weight").over(
        reverse_order.rowsBetween(Window.unboundedPreceding, 0)
    )

    parents = None
    for depth in range(1, len(mixture.levels) + 1):
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.first(F.element_at("weights", depth)).alias("weight"),
            (F.sum("supply") * mixture.max_epochs).alias("capacity"),
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth - 1))
        if parents is None:
            nodes = nodes.withColumn("quota", F.lit(float(budget)))
        else:
            nodes = nodes.join(parents.withColumnRenamed("path", "parent"), "parent")
        nodes = nodes.withColumn(
            "level", (F.col("quota") - saturated_capacity) / unsaturated_weight
        )
        quota = F.least(
            "capacity", F.max("level").over(sibling_window) * F.col("weight")
        )
        parents = nodes.select("path", quota.alias("quota"))

    quota = F.round("quota").cast("bigint")
    return leaves.join(parents, "path").select(
        "path",
        F.ceil(F.sqrt("documents")).alias("buckets"),
        ((quota - quota % F.col("supply")) / F.col("supply"))
        .cast("int")
        .alias("epochs"),
        (quota % F.col("supply")).alias("rest"),
    )


def _compute_sampling_cutoffs(
    rows: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the largest sampling key that each leaf includes in its partial epoch.

    To avoid sorting a whole leaf, its n documents are bucketed into sqrt(n) sampling key ranges.
    Tokens are summed per bucket, and only the bucket where the quota is reached is sorted.
    """
    bucketed = (
        rows.join(quotas.filter("rest > 0"), "path")
        .withColumn("draw", _sampling_key(seed, F.col("epochs"), F.col("doc_id")))
        .withColumn(
            "bucket", F.floor(F.col("draw") / float(1 << 63) * F.col("buckets"))
        )
    )
    boundary_buckets = _find_quota_boundary(bucketed, "bucket")
    boundary_rows = bucketed.drop("rest").join(boundary_buckets, ["path", "bucket"])
    return _find_quota_boundary(boundary_rows, "draw").select(
        "path", F.col("draw").alias("cutoff")
    )


def _find_quota_boundary(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` where each leaf's cumulative tokens reach ``rest``, and the quota left."""
    totals = rows.groupBy("path", "rest", key).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(key)
    ) - F.col("tokens")
    remaining_quotas = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return remaining_quotas.filter("rest > 0 AND rest <= tokens").select(
        "path", key, "rest"
    )


def _sampling_key(seed: int, epoch: Column, doc_id: Column) -> Column:
    """Return a document's deterministic sort key for an epoch, in the range [0, 2 ** 63)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_id), 1)
