"""Tests for creating, replacing and appending to tables, including failure recovery."""

import shutil
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from routelake.sinks import appends, lake
from routelake.sinks.storage import Storage
from routelake.sinks.warehouse import TABLES_FOLDER, TableExistsError, Warehouse
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_input_files,
    get_file_mtimes,
    make_df,
    reopen_warehouse,
    collect_sorted_rows,
)


def make_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def make_failing_df(spark):
    return spark.range(2).select(
        F.raise_error(F.col("id").cast("string")).cast("bigint").alias("n")
    )


def get_table_folder(warehouse, table):
    return Path(warehouse.location.removeprefix("file:"), TABLES_FOLDER, table)


def get_current_folder(warehouse, table):
    return Path(warehouse.describe(table).folder.removeprefix("file:"))


def make_flaky_df(spark, marker_dir, succeed_on_attempt):
    """Return a DataFrame whose evaluation fails until attempt number `succeed_on_attempt`."""

    def fail_or_yield_batches(batches):
        previous_attempts = len(list(marker_dir.iterdir()))
        (marker_dir / str(previous_attempts)).touch()
        if previous_attempts + 1 < succeed_on_attempt:
            raise OSError("storage is down, as staged by the test")
        yield from batches

    marker_dir.mkdir()
    return spark.range(1, numPartitions=1).mapInArrow(
        fail_or_yield_batches, "id bigint"
    )


def test_lake_write_overwrites_only_target_dataset(spark, tmp_path):
    root = str(tmp_path)
    lake.write_lake(make_numbers_df(spark, 1), root, "seats [new]")
    lake.write_lake(make_numbers_df(spark, 2), root, "seats n")
    lake.write_lake(make_df(spark, "a string", [("x",)]), root, "seats [new]")
    assert_rows(lake.read_lake(spark, root, "seats [new]"), [("x",)])
    assert_rows(lake.read_lake(spark, root, "seats n"), [(2,)])
    with pytest.raises(ValueError):
        lake.write_lake(make_numbers_df(spark), root, "../outside")


def test_lake_write_is_retried_three_times(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.write_lake(make_flaky_df(spark, tmp_path / "a", 4), root, "x", pause_seconds=0)
    assert_rows(lake.read_lake(spark, root, "x"), [(0,)])
    with pytest.raises(PySparkException, match="storage is down"):
        lake.write_lake(
            make_flaky_df(spark, tmp_path / "b", 5), root, "y", pause_seconds=0
        )
    assert len(list((tmp_path / "b").iterdir())) == 4


def test_external_table_is_replaced_without_modifying_files(spark, warehouse, tmp_path):
    first_path = lake.write_lake(make_numbers_df(spark, 1), str(tmp_path), "_first {1}")
    second_path = lake.write_lake(
        make_df(spark, "a string", [("x",)]), str(tmp_path), "second"
    )
    warehouse.register_external("2025", first_path)
    assert_rows(warehouse.scan_table("2025"), [(1,)])
    warehouse.register_external("2025", second_path)
    assert warehouse.scan_table("2025").columns == ["a"]
    assert_rows(lake.read_lake(spark, str(tmp_path), "_first {1}"), [(1,)])
    assert not get_file_mtimes(warehouse.location)
    with pytest.raises(AnalysisException):
        warehouse.register_external("2025", str(tmp_path / "absent"))
    assert_rows(warehouse.scan_table("2025"), [("x",)])


def test_external_table_cannot_replace_managed_table(spark, warehouse, tmp_path):
    warehouse.create_table(make_numbers_df(spark, 1), "t")
    with pytest.raises(TableExistsError):
        warehouse.register_external(
            "t", lake.write_lake(make_numbers_df(spark, 2), str(tmp_path), "t")
        )
    assert_rows(warehouse.scan_table("t"), [(1,)])


def test_materialized_table_is_unchanged_until_refreshed(spark, warehouse, tmp_path):
    warehouse.register_external(
        "source", lake.write_lake(make_numbers_df(spark, 1), str(tmp_path), "t")
    )
    warehouse.materialize_table("source", "Copy")
    assert spark.catalog.getTable(warehouse.qualified("copy")).tableType == "MANAGED"
    lake.write_lake(make_numbers_df(spark, 2, 2), str(tmp_path), "t")
    assert_rows(warehouse.scan_table("Copy"), [(1,)])
    warehouse.materialize_table("source", "Copy")
    assert_rows(warehouse.scan_table("Copy"), [(2,), (2,)])
    assert warehouse.table_names() == ["copy", "source"]


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.create_table(make_numbers_df(spark, 1), "t")
    with pytest.raises(PySparkException):
        warehouse.replace_table(make_failing_df(spark), "t")
    with pytest.raises(TableExistsError):
        warehouse.create_table(make_numbers_df(spark, 2), "T")
    assert_rows(warehouse.scan_table("t"), [(1,)])
    assert warehouse.table_names() == ["t"]


def test_replace_table_is_atomic_for_readers(spark, warehouse, watch_statements):
    warehouse.create_table(make_numbers_df(spark, 0), "t")
    warehouse.replace_table(make_numbers_df(spark, 1), "t")
    pre_swap_df = warehouse.scan_table("t")
    snapshots = []

    def record_snapshots(_):
        snapshots.append(collect_sorted_rows(warehouse.scan_table("t")))
        snapshots.append(
            collect_sorted_rows(spark.sql(f"SELECT * FROM {warehouse.qualified('t')}"))
        )

    watch_statements(record_snapshots)
    warehouse.replace_table(make_df(spark, "other string", [("new",)]), "t")
    assert [rows for rows, _ in groupby(snapshots)] == [[(1,)], [("new",)]]
    assert_rows(pre_swap_df, [(1,)])


def test_reads_execute_no_ddl(spark, warehouse, watch_statements):
    warehouse.create_table(make_numbers_df(spark, 1), "t")
    statements = []
    watch_statements(statements.append)
    assert warehouse.exists("t") and not warehouse.exists("absent")
    assert warehouse.scan_table("t").count() == 1
    assert warehouse.table_property("t", "absent") is None
    assert warehouse.describe("t").kind == "MANAGED"
    assert warehouse.table_names() == ["t"]
    assert {statement.split()[0] for statement in statements} == {"SHOW", "DESCRIBE"}


@pytest.mark.parametrize(("error", "later"), [(OSError, 1), (SimulatedCrash, 2)])
def test_interrupted_swap_is_cleaned_up_by_next_replace(
    spark, warehouse, stop_at, error, later
):
    warehouse.create_table(make_numbers_df(spark, 0), "t")
    warehouse.replace_table(make_numbers_df(spark, 1), "t")
    stop_at("SET LOCATION", error("stop staged by the test"))
    with pytest.raises(error):
        warehouse.replace_table(make_numbers_df(spark, 2), "t")
    assert_rows(warehouse.scan_table("t"), [(1,)])
    assert_rows(reopen_warehouse(warehouse).scan_table("t"), [(later,)])
    for n in (3, 4, 5):
        warehouse.replace_table(make_numbers_df(spark, n), "t")
        assert_rows(warehouse.scan_table("t"), [(n,)])
    assert warehouse.table_names() == ["t"]
    assert (
        len({file.parent for file in get_file_mtimes(warehouse.location)}) == later + 1
    )


def test_replaced_table_accepts_library_and_sql_appends(spark, warehouse):
    warehouse.create_table(make_df(spark, "old string", [("x",)]), "t")
    warehouse.replace_table(make_numbers_df(spark, 1), "t")
    appends.append_table(warehouse, make_numbers_df(spark, 2), "t")
    spark.sql(f"INSERT INTO {warehouse.qualified('t')} VALUES (3)")
    make_numbers_df(spark, 4).write.mode("append").saveAsTable(warehouse.qualified("t"))
    assert_rows(
        spark.sql(f"SELECT * FROM {warehouse.qualified('t')}"), [(1,), (2,), (3,), (4,)]
    )
    for n in (5, 6):
        warehouse.replace_table(make_numbers_df(spark, n), "t")
        assert_rows(warehouse.scan_table("t"), [(n,)])


def test_replace_table_can_reorder_retype_and_rename_columns(spark, warehouse):
    projections = [
        "1 AS a, 'x' AS b",
        "'x' AS b, 1 AS a",
        "2.5D AS B, array(1) AS `a.1`, 1L AS Type",
    ]
    for projection in projections:
        df = spark.sql(f"SELECT {projection}")
        warehouse.replace_table(df, "t")
        assert warehouse.scan_table("t").dtypes == df.dtypes
        assert_rows(warehouse.scan_table("t"), collect_sorted_rows(df))


def test_table_created_by_another_tool_supports_append_and_replace(spark, warehouse):
    make_numbers_df(spark, 1).write.saveAsTable(warehouse.qualified("t"))
    appends.append_table(warehouse, make_numbers_df(spark, 2), "t")
    assert_rows(warehouse.scan_table("t"), [(1,), (2,)])
    warehouse.replace_table(make_numbers_df(spark, 3), "t")
    appends.append_table(warehouse, make_numbers_df(spark, 4), "t")
    assert_rows(warehouse.scan_table("t"), [(3,), (4,)])


def test_append_commits_rows_and_properties_atomically(spark, warehouse, monkeypatch):
    warehouse.replace_table(make_numbers_df(spark, 1), "t", {"up_to": 1})

    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        original_rename = Storage.rename
        patch.setattr(Storage, "remove_own", crash)
        patch.setattr(
            Storage,
            "rename",
            lambda *args: (crash if "append-" in args[2] else original_rename)(*args),
        )
        warehouse.append(make_numbers_df(spark, 2).repartition(3), "t", {"up_to": 2})
    with pytest.raises(PySparkException):
        warehouse.append(make_failing_df(spark), "t", {"up_to": 2})
    assert warehouse.table_property("t", "up_to") == 1
    warehouse.append(make_numbers_df(spark, 3), "t", {"up_to": 3})
    assert reopen_warehouse(warehouse).table_property("t", "up_to") == 3
    assert_rows(warehouse.scan_table("t"), [(1,), (3,)])


def test_compaction_runs_only_after_appends_double_table_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(appends, "MERGE_APPENDS", 2)

    def append_and_compact(num_rows):
        random_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "xxhash64(id, rand()) AS n"
        )
        appends.append_table(
            warehouse, appends.ensure_table(warehouse, random_df, "t"), "t"
        )
        return appends.compact_table_if_due(warehouse, "t", lambda df: df.coalesce(1))

    compacted = [
        append_and_compact(num_rows) for num_rows in (5000, 5000, 10, 10, 11_000)
    ]
    assert compacted == [False, True, False, False, True]
    assert warehouse.scan_table("t").count() == 21_020
    assert len(get_input_files(warehouse.scan_table("t"))) == 1
    assert appends.get_required_columns(warehouse, "t") == ["n"]


def test_each_partition_is_replaced_atomically_without_rewriting_others(
    spark, warehouse, watch_statements
):
    def replace_partitions(rows):
        keys = sorted({key for _, key in rows})
        warehouse.replace_partitions(
            make_df(spark, "n bigint, k int", rows), "t", "k", keys
        )

    replace_partitions([(1, 1), (1, 2), (1, 3)])
    untouched_files = get_input_files(warehouse.scan_table("t").filter("k = 3"))
    observed_keys = []
    watch_statements(
        lambda _: observed_keys.append(
            sorted(k for _, k in warehouse.scan_table("t").collect())
        )
    )
    for n in (2, 3, 4):
        replace_partitions([(n, 1), (n, 2)])
    assert all(keys == [1, 2, 3] for keys in observed_keys)
    assert_rows(warehouse.scan_table("t"), [(4, 1), (4, 2), (1, 3)])
    assert get_input_files(warehouse.scan_table("t").filter("k = 3")) == untouched_files
    assert (
        len(
            {
                file.parent
                for file in get_table_folder(warehouse, "t").rglob("*.parquet")
            }
        )
        == 5
    )


def test_tables_use_three_part_identifiers(spark, warehouse):
    assert warehouse.qualified("t") == f"`spark_catalog`.`{warehouse.database}`.`t`"
    with pytest.raises(AnalysisException):
        Warehouse(spark, warehouse.database, catalog="absent").create_table(
            make_numbers_df(spark, 1), "t"
        )


def test_register_view_replaces_existing_view(spark, warehouse):
    make_numbers_df(spark, 1).createOrReplaceTempView("shown")
    warehouse.create_table(make_numbers_df(spark, 2), "t")
    warehouse.register_view("t", "shown")
    assert_rows(spark.sql("SELECT * FROM shown"), [(2,)])


def test_view_reflects_current_rows_and_schema(spark, warehouse):
    warehouse.create_table(make_numbers_df(spark, 0), "t")
    warehouse.register_view("t", "current")
    for n in (1, 2, 3):
        warehouse.replace_table(make_numbers_df(spark, n), "t")
        assert_rows(spark.sql("SELECT * FROM current"), [(n,)])
    appends.append_table(warehouse, make_numbers_df(spark, 4), "t")
    assert_rows(spark.sql("SELECT * FROM current"), [(3,), (4,)])
    warehouse.replace_table(make_df(spark, "a string, b string", [("x", "y")]), "T")
    assert_rows(spark.sql("SELECT * FROM current"), [("x", "y")])


def test_initial_schema_is_preserved_and_appends_match_columns_by_name(
    spark, warehouse
):
    df = make_df(spark, "a string, b string, price double", [("x", "y", 1.5)])
    assert appends.ensure_table(warehouse, df, "t") is df
    appends.append_table(warehouse, df, "t")
    appends.ensure_table(warehouse, make_numbers_df(spark, 1), "t")
    appends.append_table(warehouse, df.select("price", "b", "a"), "t")
    assert_rows(warehouse.scan_table("t"), [("x", "y", 1.5)] * 2)
    assert appends.get_required_columns(warehouse, "t") == ["a", "b", "price"]
    with pytest.raises(ValueError, match="has the columns"):
        appends.append_table(warehouse, df.drop("b"), "t")


def test_null_in_required_column_rejects_entire_append(spark, warehouse):
    appends.append_table(
        warehouse, appends.ensure_table(warehouse, make_numbers_df(spark, 1), "t"), "t"
    )
    with pytest.raises(appends.RequiredColumnError) as exc_info:
        appends.append_table(warehouse, make_numbers_df(spark, 2, None, None), "t")
    assert exc_info.value.null_rows == {"n": 2}
    assert_rows(warehouse.scan_table("t"), [(1,)])


def test_appends_are_written_in_chunks(spark, warehouse):
    df = appends.ensure_table(warehouse, spark.range(25, numPartitions=1), "t")
    appends.append_table(warehouse, df, "t", chunk_rows=10)
    rows_per_file_df = warehouse.scan_table("t").groupBy(F.input_file_name()).count()
    assert sorted(row["count"] for row in rows_per_file_df.collect()) == [5, 10, 10]


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_append_ignores_task_output_left_by_a_killed_application(
    spark, warehouse, partition_by
):
    first_df, second_df = (make_df(spark, "n bigint, k int", [(n, 0)]) for n in (1, 2))
    appends.ensure_table(warehouse, first_df, "t", partition_by=partition_by)
    appends.append_table(warehouse, first_df, "t")
    table_dir = get_current_folder(warehouse, "t")
    data_file = max(get_file_mtimes(table_dir), key=lambda file: file.stat().st_size)
    orphaned_task_dir = table_dir / "_temporary" / "0" / "task_1_0001_m_000000" / "k=0"
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(data_file, orphaned_task_dir / "part-left-over.parquet")
    appends.append_table(warehouse, second_df, "t")
    assert_rows(warehouse.scan_table("t"), [(1, 0), (2, 0)])


def test_rewriting_load_overwrites_only_its_partition(spark, warehouse):
    for load_id, value in [("a", 1), ("b", 2), ("b", 3)]:
        appends.write_load(warehouse, make_numbers_df(spark, value), "t", load_id)
    table_dir = get_current_folder(warehouse, "t")
    shutil.copytree(table_dir / "load_id=a", table_dir / "load_id=never_published")
    assert_rows(warehouse.scan_table("t"), [(1, "a"), (3, "b")])
