"""Tests for data skew caused by a hot route and by null or blank join keys."""

import random
from statistics import median_low

from pyspark.sql import functions as F

from routelake import schemas
from routelake.operators import fares
from routelake.operators.fact import fact_flights_repaired
from tests.support import assert_rows, make_df


def test_medians_are_exact_without_fully_sorting_hot_routes(spark, monkeypatch):
    monkeypatch.setattr(fares, "MAX_ROUTE_PRICES", 40)
    rng = random.Random(1)
    prices_by_dest = {
        "WIDE": [rng.randrange(1, 10**9) for _ in range(4000)],
        "TIED": [*range(1, 500), *[7] * 600],
        "EVEN": list(range(1, 129)),
        "HUGE": [2**63 - 1 - n for n in range(301)],
        "FEW": [5, 3],
    }
    rows = [
        (None, "A", dest, 0, p, None)
        for dest, prices in prices_by_dest.items()
        for p in (*prices, 0, None)
    ]
    sort_sizes = []
    original_at_median = fares._at_median

    def spy_at_median(counts_df):
        sort_sizes.extend(
            row["count"] for row in counts_df.groupBy("dept").count().collect()
        )
        return original_at_median(counts_df)

    monkeypatch.setattr(fares, "_at_median", spy_at_median)
    medians_df = fares.route_medians(make_df(spark, schemas.FLIGHTS, rows))
    assert_rows(
        medians_df,
        [
            ("A", dest, median_low(prices), len(prices))
            for dest, prices in prices_by_dest.items()
        ],
    )
    assert max(sort_sizes) <= 40


def test_missing_join_keys_are_spread_across_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [
        ("Air", "a", code, 0, price, None)
        for price in range(300)
        for code in (None, " ")
    ]
    airports = make_df(
        session, schemas.AIRPORTS, [(code, *"abcd") for code in ("A", "", None)]
    )
    fact_df = fact_flights_repaired(make_df(session, schemas.FLIGHTS, rows), airports)
    match_counts_df = fact_df.groupBy(
        "origin_matched", "dest_iata", "dest_matched"
    ).count()
    assert_rows(match_counts_df, [(True, "unknown", False, 600)])
    partition_counts_df = (
        fact_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 250
