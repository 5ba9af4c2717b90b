"""Tests for streaming jobs with incremental, out-of-order input and crash recovery."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from routelake.jobs.deliveries import record_withdrawal
from routelake.plans import streams_sql
from routelake.schemas import TABLES
from routelake.sinks import appends, lines
from routelake.sources.tables import read_table, stream_table
from routelake.streaming import archives, dashboard, deliveries
from routelake.streaming.runner import StreamTarget
from tests import awkward, brute_force
from tests.support import (
    make_arrow_table,
    assert_rows,
    get_input_files,
    get_file_mtimes,
    make_df,
    reopen_warehouse,
    run_sql,
    table_rows,
)


@dataclass(frozen=True)
class CrashingTarget(StreamTarget):
    """Stream target that raises a queued error between a micro-batch's write and its commit."""

    crashes: list = field(default_factory=list)

    def start(self, df, write_batch, mode="append"):
        def write_then_crash(*args):
            write_batch(*args)
            if self.crashes:
                raise self.crashes.pop()

        return super().start(df, write_then_crash, mode)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Stream a table's edge-case rows in two files, later rows first, with a crash and restart."""

    def run(job, table, *static_dfs, duplicate_rows=()):
        target = CrashingTarget(warehouse, str(tmp_path / "checkpoint"))
        landing_dir = tmp_path / f"{table}.parquet"
        landing_dir.mkdir()
        rows = awkward.TABLES[table]

        def run_stream():
            job(
                stream_table(spark, str(tmp_path), table), *static_dfs, target
            ).awaitTermination()

        midpoint = len(rows) // 2
        pq.write_table(
            make_arrow_table(TABLES[table], rows[midpoint:]), landing_dir / "1.parquet"
        )
        run_stream()
        pq.write_table(
            make_arrow_table(TABLES[table], [*rows[:midpoint], *duplicate_rows]),
            landing_dir / "2.parquet",
        )
        target.crashes.append(OSError("crash staged by the test"))
        with pytest.raises(StreamingQueryException, match="crash staged"):
            run_stream()
        run_stream()

    return run


@pytest.fixture
def expected(folders):
    return lambda sql: run_sql(folders["awkward"], sql)


@pytest.fixture
def airports(spark, folders):
    return read_table(spark, folders["awkward"], "airports")


def assert_stored(warehouse, table, expected):
    assert_rows(
        warehouse.scan_table(table).select(expected.schema.names), table_rows(expected)
    )


def test_append_load(warehouse, feed, expected):
    feed(deliveries.stream_append_load, "flight_batches")
    base_sql = f"SELECT * EXCLUDE (accepted) FROM ({streams_sql.LINES_WITH_VERDICT})"
    assert_stored(
        warehouse, deliveries.LINES_TABLE, expected(f"{base_sql} WHERE accepted")
    )
    assert_stored(
        warehouse,
        deliveries.QUARANTINE_TABLE,
        expected(f"{base_sql} WHERE NOT accepted"),
    )


def test_fact_flights(warehouse, feed, expected, airports):
    feed(deliveries.stream_fact_flights, "flight_batches", airports)
    assert_stored(warehouse, deliveries.FACT_TABLE, expected(streams_sql.FACT_OF_LINES))


def test_daily_departures(warehouse, feed, expected):
    feed(deliveries.stream_daily_departures, "flight_batches")
    assert_stored(
        warehouse,
        deliveries.DAILY_DEPARTURES_TABLE,
        expected(streams_sql.DAILY_DEPARTURES),
    )


def test_latest_fare(warehouse, feed, expected):
    feed(deliveries.stream_latest_fare, "flight_batches")
    assert_stored(
        warehouse, deliveries.LATEST_FARES_TABLE, expected(streams_sql.LATEST_FARES)
    )


def test_country_dashboard(warehouse, feed, expected, airports):
    feed(dashboard.stream_country_dashboard, "flights", airports)
    assert_stored(
        warehouse,
        dashboard.COUNTRY_PAIRS_TABLE,
        expected(streams_sql.COUNTRY_PAIR_FARES),
    )


def test_archive_ingest(warehouse, feed, folders):
    feed(
        archives.stream_archive_ingest,
        "dataset_archives",
        duplicate_rows=awkward.DATASET_ARCHIVES[6:8],
    )
    flights_df = warehouse.scan_table(archives.FLIGHTS_TABLE).drop("load_id")
    assert_rows(flights_df, brute_force.read_archived_flights(folders["awkward"]))
    unreadable_df = warehouse.scan_table(archives.UNREADABLE_TABLE).drop("load_id")
    assert_rows(unreadable_df, [(1,), (4,), (5,)])


def test_daily_departures_is_stateless_and_idempotent_after_checkpoint_loss(
    spark, warehouse, tmp_path, folders, expected
):
    for checkpoint in ("lost", "new"):
        batches_df = stream_table(spark, folders["awkward"], "flight_batches")
        target = StreamTarget(warehouse, str(tmp_path / checkpoint))
        query = deliveries.stream_daily_departures(batches_df, target)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    expected_counts = expected(streams_sql.DAILY_DEPARTURES)
    assert_stored(warehouse, deliveries.DAILY_DEPARTURES_TABLE, expected_counts)


def test_dashboard_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, tmp_path, folders, airports
):
    flights_df = stream_table(spark, folders["awkward"], "flights")
    target = StreamTarget(warehouse, str(tmp_path))
    query = dashboard.stream_country_dashboard(flights_df, airports, target)
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_archive_ingest_is_stateless_and_uses_query_id_in_load_id(
    spark, warehouse, tmp_path, folders
):
    archives_df = stream_table(spark, folders["awkward"], "dataset_archives")
    query = archives.stream_archive_ingest(
        archives_df, StreamTarget(warehouse, str(tmp_path))
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    load_ids_df = (
        warehouse.scan_table(archives.FLIGHTS_TABLE).select("load_id").distinct()
    )
    assert_rows(load_ids_df, [(f"{query.id}-0",)])


def make_batch_row(batch_id, month, airline):
    return (
        batch_id,
        1,
        datetime(2025, month, 2),
        airline,
        "A",
        "B",
        0,
        9,
        datetime(2025, month, 1),
    )


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to the landing directory and run a streaming job to ingest them."""
    landing_dir = tmp_path / "flight_batches.parquet"
    landing_dir.mkdir()
    target = StreamTarget(warehouse, str(tmp_path / "checkpoint"))

    def run(job, rows, *static_dfs):
        file_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TABLES["flight_batches"], rows), file_path)
        batches_df = stream_table(spark, str(tmp_path), "flight_batches")
        job(batches_df, *static_dfs, target).awaitTermination()

    return run


def test_daily_departures_rewrites_only_affected_partition(warehouse, deliver):
    file_sets = []
    for rows in (
        [make_batch_row(n, n, f"Air {n}") for n in range(1, 7)],
        [make_batch_row(7, 1, "Air 1")],
    ):
        deliver(deliveries.stream_daily_departures, rows)
        file_sets.append(
            get_input_files(warehouse.scan_table(deliveries.DAILY_DEPARTURES_TABLE))
        )
    assert (
        len(file_sets[0]) > 1
        and len(file_sets[0] - file_sets[1]) == len(file_sets[1] - file_sets[0]) == 1
    )


def test_fare_writes_scale_with_batch_size_and_are_compacted_periodically(
    warehouse, deliver, monkeypatch
):
    def measure_bytes_written(num_keys, month):
        mtimes_before = get_file_mtimes(warehouse.location)
        deliver(
            deliveries.stream_latest_fare,
            [make_batch_row(n, month, f"Air {n}") for n in range(num_keys)],
        )
        mtimes_after = get_file_mtimes(warehouse.location)
        assert mtimes_before.items() <= mtimes_after.items()
        return sum(
            file.stat().st_size for file in mtimes_after.keys() - mtimes_before.keys()
        )

    monkeypatch.setattr(appends, "MERGE_APPENDS", 3)
    assert measure_bytes_written(50_000, month=2) > 20 * measure_bytes_written(
        1000, month=3
    )
    measure_bytes_written(2000, month=1)
    assert warehouse.scan_table(deliveries.FILED_FARES_TABLE).count() == 50_000
    for reader in (warehouse, reopen_warehouse(warehouse)):
        latest_df = reader.scan_table(deliveries.LATEST_FARES_TABLE)
        assert_rows(
            latest_df.groupBy(F.month("batch_ts")).count(), [(2, 49_000), (3, 1000)]
        )


def test_fact_table_has_one_file_per_month_before_and_after_compaction(
    warehouse, deliver, airports, monkeypatch
):
    monkeypatch.setattr(appends, "MERGE_APPENDS", 2)
    days = [datetime(2025, 1, 1) + timedelta(offset) for offset in range(365)]
    for load_number in (1, 2):
        rows = [
            (n, load_number, day, "Air", "VQX", "VQX", 0, 9, day)
            for n, day in enumerate(days)
        ]
        deliver(deliveries.stream_fact_flights, rows, airports)
        fact_df = warehouse.scan_table(deliveries.FACT_TABLE)
        assert (fact_df.count(), len(get_input_files(fact_df))) == (
            365 * load_number,
            12,
        )


def test_filter_new_lines_reads_only_months_in_batch(spark, warehouse):
    def make_lines_df(*rows):
        return lines.with_filed_day(
            make_df(spark, TABLES["flight_batches"], rows), ["flight"]
        )

    lines.write_lines(
        warehouse,
        make_lines_df(make_batch_row(1, 1, "A"), make_batch_row(2, 2, "A")),
        "t",
    )
    (other_month_file,) = get_input_files(
        warehouse.scan_table("t").filter("batch_id = 2")
    )
    Path(other_month_file.removeprefix("file://")).write_text(
        "deliberately spoilt for the test"
    )
    new_lines_df = lines.filter_new_lines(
        warehouse,
        make_lines_df(make_batch_row(1, 1, "A"), make_batch_row(3, 1, "A")),
        "t",
    )
    assert_rows(new_lines_df.select("batch_id"), [(3,)])


@pytest.fixture
def withdraw_between_deliveries(spark, warehouse, tmp_path):
    """Stream batches 1 and 2, withdraw 1 and 4, then stream 1, 3 and 4 with an optional crash."""

    def run(job, *static_dfs, crash=False):
        target = CrashingTarget(warehouse, str(tmp_path / "checkpoint"))
        landing_dir = tmp_path / "flight_batches.parquet"
        landing_dir.mkdir()

        def write_batches(filename, batch_ids):
            timestamps = {
                batch_id: datetime(2025, batch_id, 9) for batch_id in batch_ids
            }
            rows = [
                (batch_id, 1, ts, "Air", "A", "A", 0, 1, ts)
                for batch_id, ts in timestamps.items()
            ]
            pq.write_table(
                make_arrow_table(TABLES["flight_batches"], rows), landing_dir / filename
            )

        def run_stream():
            batches_df = stream_table(spark, str(tmp_path), "flight_batches")
            job(batches_df, *static_dfs, target).awaitTermination()

        write_batches("first.parquet", [1, 2])
        run_stream()
        record_withdrawal(warehouse, make_df(spark, "batch_id bigint", [(1,), (4,)]))
        write_batches("second.parquet", [1, 3, 4])
        if crash:
            target.crashes.append(OSError("stop staged by the test"))
            with pytest.raises(StreamingQueryException, match="staged by the test"):
                run_stream()
        run_stream()

    return run


def test_append_load_excludes_withdrawn_batches_and_keeps_required_columns(
    warehouse, withdraw_between_deliveries
):
    withdraw_between_deliveries(deliveries.stream_append_load)
    lines_df = warehouse.scan_table(deliveries.LINES_TABLE)
    assert_rows(lines_df.select("batch_id"), [(2,), (3,)])
    assert (
        appends.get_required_columns(warehouse, deliveries.LINES_TABLE)
        == lines_df.columns
    )


def test_fact_flights_excludes_withdrawn_batches(
    spark, warehouse, withdraw_between_deliveries
):
    airports_df = make_df(spark, TABLES["airports"], [("A", None, None, None, None)])
    withdraw_between_deliveries(deliveries.stream_fact_flights, airports_df)
    fact_df = warehouse.scan_table(deliveries.FACT_TABLE)
    assert_rows(fact_df.select("batch_id"), [(2,), (3,)])
    assert fact_df.columns[-3:] == list(lines.LINE_COLUMNS)


def test_daily_departures_excludes_withdrawn_batches(
    warehouse, withdraw_between_deliveries
):
    withdraw_between_deliveries(deliveries.stream_daily_departures, crash=True)
    counts_df = warehouse.scan_table(deliveries.DAILY_DEPARTURES_TABLE)
    assert_rows(counts_df.select(F.month("day"), "flights"), [(1, 0), (2, 1), (3, 1)])


def test_latest_fare_excludes_withdrawn_batches(warehouse, withdraw_between_deliveries):
    withdraw_between_deliveries(deliveries.stream_latest_fare)
    assert_rows(
        warehouse.scan_table(deliveries.LATEST_FARES_TABLE).select("batch_id"), [(3,)]
    )
