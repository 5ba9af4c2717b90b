"""Tests for airport as-of joins on skewed data, where one hub has most flights and changes."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from routelake.operators.corrections import CHANGES_PER_SLOT, SlottedHistory
from routelake.plans import fact, fact_sql
from routelake.sources.tables import read_table
from tests.support import assert_matches_sql, write_tables

# DST transition: the test time zone skips the hour after midnight on this date.
START = datetime(2017, 10, 15)
TICK = timedelta(microseconds=1)

CHANGE_TIMES = {
    "HUB": [START + timedelta(minutes=20 * n) for n in range(-300, 300)],
    "FAR": [
        datetime(1900, 1, 1),
        *(START + n * TICK for n in range(40)),
        datetime(9999, 1, 1),
    ],
    "RUSH": [
        START + n * step
        for step in (TICK, 10**6 * TICK, 10**12 * TICK)
        for n in range(60)
    ],
    "TIE": [START] * 40,
    "NEW": [START + timedelta(days=n * n) for n in range(40)],
    "FEW": [START, START + timedelta(days=1)],
    None: [START + timedelta(hours=n) for n in range(40)],
}
LISTED_CODES = ["HUB", "HUB", "FAR", "TIE", "FEW", "OLD", None]


@pytest.fixture(scope="module")
def busy_hub(tmp_path_factory) -> str:
    rng = random.Random(1)
    change_events = [
        (code, ts) for code, timestamps in CHANGE_TIMES.items() for ts in timestamps
    ]
    change_rows = [
        (
            change_id,
            ts,
            rng.random() < 0.1,
            code,
            f"version {change_id}",
            None,
            None,
            "Country",
        )
        for change_id, (code, ts) in enumerate(
            rng.sample(change_events, len(change_events))
        )
    ]
    departures = [
        (code, ts + offset * TICK)
        for code, ts in change_events
        for offset in (-1, 0, 1)
    ]
    edge_case_times = (None, datetime(1800, 1, 1), datetime(9999, 6, 1))
    departures += [
        (code, ts) for code in (*CHANGE_TIMES, "OLD", "NOT") for ts in edge_case_times
    ]
    tables = {
        "airports": [
            (code, f"listed {n}", None, None, None)
            for n, code in enumerate(LISTED_CODES)
        ],
        "airport_changes": change_rows,
        "flights": [
            ("Air", code, rng.choice([*LISTED_CODES, "NEW"]), 0, 1, ts)
            for code, ts in departures
        ],
    }
    return write_tables(tmp_path_factory.mktemp("busy_hub"), tables)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_fact_uses_airport_version_effective_at_departure(
    spark, busy_hub, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    result_df = fact.fact_flights_as_of(session, busy_hub)
    assert_matches_sql(result_df, busy_hub, fact_sql.FACT_FLIGHTS_AS_OF)


def test_versions_are_contiguous_across_days(spark, busy_hub):
    assert_matches_sql(
        fact.airport_history(spark, busy_hub), busy_hub, fact_sql.AIRPORT_HISTORY
    )


def test_versions_per_slot_stay_bounded_during_change_bursts(spark, busy_hub):
    tables = (
        read_table(spark, busy_hub, name) for name in ("airports", "airport_changes")
    )
    slot_counts_df = (
        SlottedHistory.build(*tables).versions.groupBy("iata", "slot").count()
    )
    max_versions = dict(slot_counts_df.groupBy("iata").agg(F.max("count")).collect())
    assert max_versions["HUB"] <= 2 * CHANGES_PER_SLOT
    # Each slot also includes the version in effect at its start.
    assert max(max_versions.values()) <= 2 * CHANGES_PER_SLOT + 1
