"""Tests comparing stratified samples and approximate quantiles with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from routelake.operators.sampling import stratified_sample
from routelake.plans import fact, fares
from routelake.plans.inputs_sql import WITH_FACT
from tests.support import (
    get_data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
    table_rows,
)


def group_by_country(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row[1:])
    return groups


def check_sample(spark, folder):
    sample_df = fact.sample_fact_by_country(spark, folder)
    columns = ", ".join(sample_df.columns[:-1])
    populations = group_by_country(
        table_rows(run_sql(folder, f"{WITH_FACT} SELECT {columns} FROM fact"))
    )
    samples = group_by_country(collect_sorted_rows(sample_df))
    assert samples.keys() == populations.keys()
    for country, rows in samples.items():
        population = populations[country]
        assert len(rows) == min(len(population), 500)
        assert Counter(row[:-1] for row in rows) <= Counter(population)
        assert {row[-1] for row in rows} == {len(population) / len(rows)}
        for predicate in (
            lambda row: row[3] == 0,
            lambda row: bool(row[5]) and row[5].year < 2023,
        ):
            population_share = sum(map(predicate, population)) / len(population)
            assert sum(map(predicate, rows)) / len(rows) == pytest.approx(
                population_share, abs=0.12
            )


def check_quantiles(spark, folder):
    sql = f"{WITH_FACT} SELECT dest_country, price FROM fact WHERE price IS NOT NULL"
    prices_by_country = group_by_country(table_rows(run_sql(folder, sql)))
    quantile_rows = fares.approx_price_quantiles(spark, folder).collect()
    assert sorted(row.dest_country for row in quantile_rows) == sorted(
        prices_by_country
    )
    for country, price_count, *estimates in quantile_rows:
        prices = [price for (price,) in prices_by_country[country]]
        assert price_count == len(prices)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.005) * price_count
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.005) * price_count
            )


@pytest.mark.parametrize("check", [check_sample, check_quantiles])
def test_estimate_on_small_input(spark, folder, check):
    check(spark, folder)


@pytest.mark.parametrize("check", [check_sample, check_quantiles])
def test_estimate_with_many_flights_per_country(spark, check):
    check(spark, get_data_dir("sf0.01"))


def test_sample_ignores_row_order_and_partitioning(spark):
    rows = [(None if n % 7 == 0 else "a", n % 900) for n in range(3000)]
    sample_df = stratified_sample(make_df(spark, "k string, v bigint", rows), "k", 50)
    reordered_sample_df = stratified_sample(
        make_df(spark, "k string, v bigint", rows[::-1]).repartition(5), "k", 50
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(reordered_sample_df)
    assert sample_df.count() == 100


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = spark.range(300_000).selectExpr("id % 20 AS k", "if(id % 3 = 0, -1, id) AS v")
    sample_stats = (
        stratified_sample(df, "k", 300)
        .selectExpr("count(*)", "avg(int(v = -1))")
        .first()
    )
    assert sample_stats[0] == 20 * 300
    assert sample_stats[1] == pytest.approx(1 / 3, abs=0.025)


def test_row_pairs_are_sampled_uniformly_with_duplicates(spark):
    """Sample two of the rows a, a, a, b and c from each of many strata."""
    num_strata = 20_000
    df = spark.range(num_strata).selectExpr(
        "id", "explode(array('a', 'a', 'a', 'b', 'c')) AS v"
    )
    pairs_df = (
        stratified_sample(df, "id", 2)
        .groupBy("id")
        .agg(F.collect_list("v").alias("pair"))
    )
    pair_counts = Counter("".join(sorted(row.pair)) for row in pairs_df.collect())
    shares = {pair: count / num_strata for pair, count in pair_counts.items()}
    assert shares == pytest.approx(
        {"aa": 0.3, "ab": 0.3, "ac": 0.3, "bc": 0.1}, abs=0.012
    )
