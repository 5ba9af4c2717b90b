"""Deterministic stratified sampling of the fact table by origin country.

Each row gets a pseudorandom sort key, and the rows with the lowest keys are selected. Keys are
derived from hashes of the row values, so the sample is independent of row order and partitioning
and is stable across task retries. Duplicate rows each need their own key, so they must be counted.
To avoid most of that shuffle, sampling runs in two stages: first allocate a quota to each hash
bucket, then sample the rows within those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.functions.names import quoted
from routelake.scratch import materialize

# Only rows in selected buckets are shuffled: about 1/16 of a stratum at 16 buckets per sampled row.
_BUCKETS_PER_DRAW = 16


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum uniformly without replacement, or all rows if it has fewer.

    ``weight`` is the number of input rows that each sampled row represents.
    """
    columns = [quoted(name) for name in df.columns]
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    bucketed = df.withColumn("_bucket", F.pmod(row_hash, _BUCKETS_PER_DRAW * size))

    bucket_counts = (
        bucketed.groupBy(F.col(quoted(stratum_col)).alias("_stratum"), "_bucket")
        .agg(F.count("*").alias("_copies"))
        .selectExpr(
            "*",
            "sum(_copies) OVER (PARTITION BY _stratum) AS _total",
            f"{size} AS _quota",
        )
    )
    quotas = materialize(
        _sample_without_replacement(
            bucket_counts,
            ["_stratum"],
            ["_bucket"],
            F.xxhash64(F.lit(seed), "_stratum", "_bucket"),
        )
        .selectExpr("*", "_total / least(_total, _quota) AS weight")
        .groupBy(
            "_stratum",
            F.expr("_bucket AS _drawn"),
            F.expr("_copies AS _total"),
            "weight",
        )
        .agg(F.count("*").alias("_quota"))
    )

    candidates = (
        bucketed.join(
            quotas, F.expr(f"{quoted(stratum_col)} <=> _stratum AND _bucket = _drawn")
        )
        .groupBy(*columns, *quotas.columns)
        .agg(F.count("*").alias("_copies"))
    )
    return _sample_without_replacement(
        candidates, ["_stratum", "_drawn"], columns, row_hash
    ).select(*columns, "weight")


def sample_fact_by_country(
    fact: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` flights per origin country, with weights. Requires ``flight_ts``."""
    projected = fact.select(
        "origin_country",
        "origin_iata",
        "dest_iata",
        "flight",
        "stops",
        "price",
        "flight_ts",
    )
    return stratified_sample(projected, "origin_country", size, seed)


def _sample_without_replacement(
    items: DataFrame, group_keys: Sequence[str], item_keys: Sequence[str], seed: Column
) -> DataFrame:
    """Sample ``_quota`` of the ``_total`` copies in each group, returning one row per sampled copy.

    Each item is identified within its group by ``item_keys`` and represents ``_copies`` copies.
    Their sort keys (``_ticket``) are exponential order statistics, generated in ascending order as a
    running sum of random spacings, so no item is exploded into more rows than the quota.
    """

    def exponential_spacing(copy_index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, copy_index), 12) + 0.5) / 2**52
        return -F.ln(uniform) / (F.col("_copies") - copy_index + 1)

    # Expected keys per group below the cutoff; the probability of missing the quota is under 1e-30.
    expected_candidates = F.expr("_quota + 12 * sqrt(_quota) + 80")
    is_candidate = (
        -F.expm1(-exponential_spacing(F.lit(1).cast("bigint"))) * F.col("_total")
        <= expected_candidates
    )
    cumulative_window = Window.partitionBy(*group_keys, *item_keys).orderBy("_copy")
    rank_window = Window.partitionBy(*group_keys).orderBy("_ticket", *item_keys)
    ranked = (
        items.filter(is_candidate)
        .selectExpr("*", "explode(sequence(1L, least(_copies, _quota))) AS _copy")
        .withColumn(
            "_ticket",
            F.sum(exponential_spacing(F.col("_copy"))).over(cumulative_window),
        )
        .withColumn("_place", F.row_number().over(rank_window))
        .withColumn("_tickets", F.count("*").over(Window.partitionBy(*group_keys)))
    )
    is_quota_met = F.when(F.expr("_tickets >= least(_quota, _total)"), True)
    shortfall_error = F.raise_error(
        "too few low tickets were drawn; draw again with another seed"
    )
    return ranked.filter(
        is_quota_met.otherwise(shortfall_error.cast("boolean"))
        & F.expr("_place <= _quota")
    )
