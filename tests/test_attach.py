"""Tests for re-registering a warehouse's tables from its storage location alone."""

import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from routelake.sinks import appends, lake
from routelake.sinks.warehouse import Warehouse
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_df,
    reopen_warehouse,
    collect_sorted_rows,
)
from tests.test_warehouse import make_failing_df, make_numbers_df, get_table_folder


def open_warehouse(spark, location):
    return Warehouse.open(spark, f"db_{uuid.uuid4().hex}", str(location))


def snapshot_tables(warehouse):
    table_dfs = [
        (table, warehouse.scan_table(table)) for table in warehouse.table_names()
    ]
    return {
        table: (warehouse.describe(table).kind, df.dtypes, collect_sorted_rows(df))
        for table, df in table_dfs
    }


def fill(spark, warehouse, lake_root):
    """Create tables of every type, including overwritten data and orphans from a failed write."""
    for rows in (make_df(spark, "old string", [("x",)]), make_numbers_df(spark, 1)):
        warehouse.register_external("outside", lake.write_lake(rows, lake_root, "stem"))
        warehouse.materialize_table("outside", "Snapshot")
    appends.append_table(warehouse, make_numbers_df(spark, 2), "Snapshot")
    with pytest.raises(PySparkException):
        warehouse.replace_table(
            make_numbers_df(spark, 7).union(make_failing_df(spark)), "Snapshot"
        )
    appends.ensure_table(warehouse, make_numbers_df(spark), "required")
    appends.write_load(warehouse, make_numbers_df(spark, 3), "loads", "a")
    for rows in ([(1, 1), (1, 2)], [(2, 2)]):
        partitions_df = make_df(spark, "n bigint, k int", rows)
        warehouse.replace_partitions(
            partitions_df, "parts", "k", [key for _, key in rows]
        )
    warehouse.define_view("a_view", "SELECT sum(n) AS n FROM {database}.snapshot")


def test_reattached_tables_preserve_contents_and_behaviour(spark, storage_root):
    original = open_warehouse(spark, f"{storage_root}/warehouse")
    fill(spark, original, f"{storage_root}/lake")
    reopened = reopen_warehouse(original)
    assert (
        snapshot_tables(reopened) == snapshot_tables(original)
        and len(reopened.table_names()) == 6
    )

    with pytest.raises(appends.RequiredColumnError):
        appends.append_table(reopened, make_numbers_df(spark, None), "required")
    reopened.replace_table(make_numbers_df(spark, 4), "snapshot")
    appends.append_table(reopened, make_numbers_df(spark, 5), "snapshot")
    appends.write_load(reopened, make_numbers_df(spark, 6), "loads", "b")
    reopened.replace_partitions(
        make_df(spark, "n bigint, k int", [(3, 2)]), "parts", "k", [2]
    )
    assert_rows(reopened.scan_table("a_view"), [(9,)])
    assert not original.attach().refused
    assert (
        snapshot_tables(original)
        == snapshot_tables(reopened)
        == snapshot_tables(reopen_warehouse(original))
    )


def test_attach_writes_no_files_and_is_idempotent(
    spark, warehouse, tmp_path, watch_statements
):
    warehouse.register_external(
        "outside", lake.write_lake(make_numbers_df(spark, 1), str(tmp_path), "a")
    )
    warehouse.materialize_table("outside", "snapshot")
    mtimes_before = get_file_mtimes(warehouse.location, "*")
    reopened = reopen_warehouse(warehouse)
    statements = []
    watch_statements(statements.append)
    assert reopened.attach().tables == ["outside", "snapshot"]
    assert {statement.split()[0] for statement in statements} == {"DESCRIBE"}
    assert get_file_mtimes(warehouse.location, "*") == mtimes_before


def test_attach_reports_invalid_tables_and_registers_valid_ones(
    spark, warehouse, caplog
):
    for table in ("sound", "damaged", "dropped"):
        warehouse.create_table(make_numbers_df(spark, 1), table)
    (get_table_folder(warehouse, "damaged") / "_table.json").write_text(
        "spoilt for the test"
    )
    spark.sql(f"DROP TABLE {warehouse.qualified('dropped')}")
    make_numbers_df(spark, 1).write.saveAsTable(warehouse.qualified("foreign"))
    with pytest.raises(PySparkException):
        warehouse.create_table(make_failing_df(spark), "unfinished")

    reopened = reopen_warehouse(warehouse)
    rejected_tables = reopened.attach().refused
    assert reopened.table_names() == ["sound"]
    assert sorted(rejected_tables) == ["damaged", "dropped", "foreign", "unfinished"]
    assert all(f"could not attach {table}" in caplog.text for table in rejected_tables)
    reopened.replace_table(make_numbers_df(spark, 2), "damaged")
    assert_rows(reopen_warehouse(reopened).scan_table("damaged"), [(2,)])


def test_copied_warehouse_is_independent_of_original(spark, warehouse, tmp_path):
    warehouse.create_table(make_numbers_df(spark, 1), "t")
    shutil.copytree(Path(warehouse.location.removeprefix("file:")), tmp_path / "copy")
    for n in (2, 3):
        warehouse.replace_table(make_numbers_df(spark, n), "t")
    assert_rows(open_warehouse(spark, tmp_path / "copy").scan_table("t"), [(1,)])


def test_database_cannot_be_opened_at_a_second_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="exists already"):
        Warehouse.open(spark, warehouse.database, str(tmp_path))
