"""Tests for the physical plan properties that the queries need in order to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace

import pytest

from routelake import scratch
from routelake.plans import dashboard, fact, fact_sql, fares, quality
from tests.support import assert_matches_sql

LAZY_QUERIES = [
    dashboard.dashboard_by_filter,
    dashboard.departure_intensity,
    dashboard.busiest_routes,
    dashboard.monthly_visit_trend,
    dashboard.top_k,
    fares.country_connections,
    fares.price_by_country,
    fact.fact_flights_as_of,
    fact.fact_flights_repaired,
    quality.duplicate_airport_codes,
    quality.orphan_codes,
    quality.profile_columns,
]


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, folders, query):
    plan = get_query_plan(query(spark, folders["generated"]))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


def test_fact_avoids_shuffle_and_pushes_origin_filter_down_to_airports(spark, folders):
    plan = get_query_plan(fact.filter_origin(spark, folders["generated"]))
    assert plan.count("BroadcastHashJoin Inner") == 2
    assert "hashpartitioning" not in plan
    assert re.search(r"Condition : .*coalesce\(country#\d+, unknown\) = Velmora", plan)


def test_counts_prune_columns_and_aggregate_before_join(spark, folders):
    plan = get_query_plan(dashboard.departures_by_country(spark, folders["generated"]))
    assert "ReadSchema: struct<orgin:string,dept:string>" in plan
    assert re.search(r"hashpartitioning\(orgin#\d+, dept#\d+", plan)


def test_top_k_applies_partial_limit_before_shuffle(spark, folders):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(dashboard.top_k(spark, folders["generated"])),
    )


def test_fact_matches_sql_with_broadcast_disabled(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = fact.project_fact(session, folders["awkward"])
    assert "Broadcast" not in get_query_plan(result_df)
    assert_matches_sql(result_df, folders["awkward"], fact_sql.FACT_WITH_TAKE_OFF)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
