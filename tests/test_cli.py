"""Tests for CLI commands, run in-process to share the test Spark session and catalog."""

import uuid

import pytest

from routelake.cli import main
from routelake.plans import catalogue, dashboard_sql, deliveries_sql, fact_sql
from routelake.plans.inputs_sql import with_maintained_fact
from tests import awkward
from tests.support import assert_matches_sql, assert_rows, make_zip

FLIGHTS_CSV = "Flight,Orgin,Dept,Stops,Price\nAlpha,VQX,007,0,10\nBeta,VQX,007,x,20\n"
AIRPORTS_CSV = (
    "iata,airport,City,State,Country\nVQX,Hub,Vel,,Velmora\n007,Bond,Agent,,Syldavia\n"
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--database", warehouse.database, *map(str, args)])


def test_input_tables_to_dashboard_end_to_end(run, warehouse, folders, caplog):
    data_dir = folders["awkward"]
    assert run("build-fact", "--data", data_dir) == 0
    assert run("build-fact") == 1
    assert "step 'build-fact' failed" in caplog.text
    assert run("refresh-dashboard") == 0
    assert_matches_sql(
        warehouse.scan_table("dashboard_answers"),
        data_dir,
        dashboard_sql.DASHBOARD_REPORT,
    )
    assert run("correct-airports", "--data", data_dir) == 0
    assert_matches_sql(
        warehouse.scan_table("fact_flights"), data_dir, fact_sql.FACT_AFTER_CHANGES
    )
    assert run("extend-fact", "--data", data_dir) == 0
    assert run("refresh-dashboard") == 0
    expected_sql = f"{with_maintained_fact()} {dashboard_sql.FIVE_ANSWERS}"
    assert_matches_sql(
        warehouse.scan_table("dashboard_answers"), data_dir, expected_sql
    )
    assert run("maintain", "--data", data_dir) == 0
    assert_matches_sql(
        warehouse.scan_table("dashboard_answers"), data_dir, expected_sql
    )


def test_reports_by_country_and_by_year(run, spark, warehouse, folders, tmp_path):
    data_dir = folders["awkward"]
    assert run("build-fact", "--data", data_dir, "--with-take-off") == 0
    report_args = ("--country", "Velmora", "--output", tmp_path / "a")
    assert run("report", "departures_by_country", *report_args) == 0
    expected_sql = (
        f"FROM ({dashboard_sql.DEPARTURES_BY_COUNTRY}) WHERE origin_country = 'Velmora'"
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "a")), data_dir, expected_sql)
    for report in catalogue.REPORTS.values():
        assert report(warehouse.scan_table("fact_flights")).columns
    assert run("extend-fact", "--data", data_dir) == 0
    assert run("publish-years") == 0
    assert_matches_sql(
        warehouse.scan_table("yearly_answers"), data_dir, dashboard_sql.YEARLY_REPORT
    )


def test_append_csv_to_catalog_qualified_table(run, warehouse, tmp_path, capsys):
    (tmp_path / "Seats.v2.csv").write_text("row,class\n1,\n3,N\n")
    (tmp_path / "seatsv2.csv").write_text("class,row\nY,2\n")
    (tmp_path / "seats v2.csv").write_text("class,row\nY,two\n")
    for _ in range(2):
        assert (
            run("--catalog", "spark_catalog", "append-csv", "--folder", tmp_path) == 0
        )
    assert_rows(
        warehouse.scan_table("seatsv2"), [(1, "unknown"), (2, "Y"), (3, "N")] * 2
    )
    assert run("--catalog", "absent", "append-csv", "--folder", tmp_path) == 1
    assert run("preview-csv", "--folder", tmp_path, "--file", "seatsv2.csv") == 0
    assert "row: long" in capsys.readouterr().out


def test_ingest_zip_then_run_downstream_commands(
    run, spark, warehouse, folders, tmp_path
):
    archive = tmp_path / "dataset.zip"
    archive.write_bytes(
        make_zip({"Flights(2).csv": FLIGHTS_CSV, "AirPorts.csv": AIRPORTS_CSV})
    )
    assert (
        run("ingest-dataset", "--archives", archive, "--lake", tmp_path / "lake") == 0
    )
    initial_dtypes = warehouse.scan_table("fact_flights").dtypes
    assert run("publish-selection", "--selection", 7, "--country", "Velmora") == 0
    airlines_df = warehouse.scan_table("selection_answers").filter("report = 'airline'")
    assert_rows(airlines_df.select("filter_id", "key1"), [(7, "Alpha"), (7, "Beta")])
    staging_args = (
        "--staging",
        f"{warehouse.database}_next",
        "--lake",
        tmp_path / "next",
    )
    assert (
        run(
            "compare-editions",
            "--archives",
            archive,
            *staging_args,
            "--output",
            tmp_path / "a",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "a")).select("status").distinct(), [("same",)]
    )
    assert run("build-fact", "--overwrite") == 0
    assert run("correct-airports", "--data", folders["awkward"]) == 0
    assert warehouse.scan_table("fact_flights").dtypes == initial_dtypes
    assert run("extend-fact", "--data", folders["awkward"]) == 0


def test_unpack_then_ingest_directory(run, warehouse, tmp_path):
    (tmp_path / "dataset.zip").write_bytes(make_zip({"Flights(2).csv": FLIGHTS_CSV}))
    assert run("unpack", "--archives", tmp_path, "--target", tmp_path / "out") == 0
    assert (
        run("ingest-csv", "--folder", tmp_path / "out/1", "--lake", tmp_path / "lake")
        == 0
    )
    assert run("quarantine", "--folder", tmp_path / "out/1") == 0
    tables = ("Flights2", "flight_records", "flight_records_quarantine")
    assert [warehouse.scan_table(table).count() for table in tables] == [2, 1, 1]


def test_loads_deliveries_in_batch_and_streaming_modes(
    run, warehouse, folders, tmp_path
):
    data_dir = folders["awkward"]
    assert run("append-load", "--data", data_dir) == 0
    assert_matches_sql(
        warehouse.scan_table("delivered_flights"),
        data_dir,
        deliveries_sql.COMPLETE_BATCHES,
    )
    assert run("log-deliveries", "--data", data_dir) == 0
    assert run("compact-deliveries") == 0
    assert warehouse.scan_table("delivery_log").count() == len(
        set(awkward.FLIGHT_BATCHES)
    )
    assert run("stream", "fact", "--data", data_dir, "--checkpoint", tmp_path) == 0
    assert not warehouse.scan_table("streamed_fact_flights").isEmpty()


def test_ingest_single_file_from_directory(run, warehouse, tmp_path):
    for name, text in {
        "Flights(2).csv": FLIGHTS_CSV,
        "AirPorts.csv": AIRPORTS_CSV,
    }.items():
        (tmp_path / name).write_text(text)
    csv_path = tmp_path / "AirPorts.csv"
    lake_dir = tmp_path / "lake"
    assert run("ingest-csv", "--folder", csv_path, "--lake", lake_dir) == 0
    assert warehouse.table_names() == ["airports", "airports_external"]


def test_ingest_applies_declared_column_types(run, warehouse, tmp_path):
    csv_path = tmp_path / "gates.csv"
    lake_dir = tmp_path / "lake"
    csv_path.write_text("code,seats\n007,NA\n")
    declare_args = ("--declare", "gates.csv", "seats bigint")
    assert (
        run("ingest-csv", "--folder", csv_path, "--lake", lake_dir, *declare_args) == 0
    )
    assert warehouse.scan_table("gates").dtypes == [
        ("code", "string"),
        ("seats", "bigint"),
    ]


def test_fare_model_is_saved_once_and_scores_deliveries(run, spark, folders, tmp_path):
    model_args = ("--data", folders["awkward"], "--model", tmp_path / "model")
    output_dir = tmp_path / "out"
    assert run("fit-fares", *model_args) == 0
    assert run("fit-fares", *model_args) == 1
    assert run("predict-fares", *model_args, "--output", output_dir) == 0
    predictions_df = spark.read.parquet(str(output_dir)).filter("predicted_price > 0")
    assert predictions_df.count() == len(awkward.FLIGHT_BATCHES)


def test_query_by_name(run, spark, folders, tmp_path):
    data_dir = folders["awkward"]
    output_dir = tmp_path / "out"
    assert (
        run("query", "total_flights", "--data", data_dir, "--output", output_dir) == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(output_dir)), data_dir, dashboard_sql.TOTAL_FLIGHTS
    )
    assert len(catalogue.describe().splitlines()) == len(catalogue.queries())


def test_commands_share_state_through_storage_location_only(spark, folders, tmp_path):
    def run(*args):
        warehouse_args = [
            "--database",
            f"command_{uuid.uuid4().hex}",
            "--location",
            tmp_path / "live",
        ]
        return main(list(map(str, [*warehouse_args, *args])))

    def make_staging_args():
        database = f"spark_catalog.staged_{uuid.uuid4().hex}"
        return "--staging", database, "--staging-location", tmp_path / "staged"

    def count_flights():
        output_dir = tmp_path / uuid.uuid4().hex
        assert run("report", "total_flights", "--output", output_dir) == 0
        return spark.read.parquet(str(output_dir)).first()[0]

    archive = tmp_path / "dataset.zip"
    archive.write_bytes(
        make_zip({"Flights(2).csv": FLIGHTS_CSV, "AirPorts.csv": AIRPORTS_CSV})
    )
    (tmp_path / "later.csv").write_text(FLIGHTS_CSV.replace("x", "1"))
    assert (
        run("ingest-dataset", "--archives", archive, "--lake", tmp_path / "lake") == 0
    )
    assert run("append-flights", "--folder", tmp_path) == 0 and count_flights() == 4
    assert (
        run(
            "stage-edition",
            "--archives",
            archive,
            "--lake",
            tmp_path / "b",
            *make_staging_args(),
        )
        == 0
    )
    assert run("promote-edition", *make_staging_args()) == 0 and count_flights() == 2
    assert run("restore-edition") == 0 and count_flights() == 4
    assert run("restore-edition") == 1
    assert run("extend-fact", "--data", folders["awkward"]) == 0 and count_flights() > 4
    assert run("withdraw", *(arg for n in range(1, 6) for arg in ("--batch", n))) == 0
    assert run("attach") == 0 and count_flights() == 4
