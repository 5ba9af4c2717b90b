"""Tests for overwriting lake datasets and their external tables while they are being read."""

import pyarrow.parquet as pq
import pytest
from routelake.sinks import lake
from tests.support import assert_rows, get_file_mtimes, collect_sorted_rows
from tests.test_warehouse import make_numbers_df


@pytest.fixture
def both(spark, storage_root):
    """Return a function that collects rows from the lake and a warehouse's external table."""

    def read_rows(warehouse):
        dfs = lake.read_lake(spark, storage_root, "t [1]"), warehouse.scan_table(
            "t_external"
        )
        return [collect_sorted_rows(df) for df in dfs]

    return read_rows


def test_external_tables_track_dataset_overwrites_until_repointed(
    spark, warehouse, storage_root
):
    path = lake.write_lake(make_numbers_df(spark, 0), storage_root, "a")
    for table in ("first", "second", "moved"):
        warehouse.register_external(table, path)
    warehouse.register_external(
        "moved", lake.write_lake(make_numbers_df(spark, 9), storage_root, "b")
    )
    for _ in range(3):
        incremented_df = lake.read_lake(spark, storage_root, "a").selectExpr(
            "n + 1 AS n"
        )
        lake.write_lake(incremented_df, storage_root, "a")
    actual = [
        collect_sorted_rows(warehouse.scan_table(table))
        for table in ("first", "second", "moved")
    ]
    assert actual == [[(3,)], [(3,)], [(9,)]]


def test_path_is_readable_as_plain_parquet_and_old_versions_are_pruned(spark, tmp_path):
    for n in range(5):
        path = lake.write_lake(
            make_numbers_df(spark, n).coalesce(1), str(tmp_path), "Flights(2)"
        )
    assert path == f"{tmp_path}/Flights(2).parquet"
    assert_rows(spark.read.parquet(path), [(4,)])
    assert pq.read_table(path).to_pylist() == [{"n": 4}]
    assert len(get_file_mtimes(tmp_path)) == 2


def test_overwrite_preserves_files_written_by_other_tools(spark, tmp_path):
    make_numbers_df(spark, 1).write.parquet(f"{tmp_path}/t.parquet")
    existing_files = {file.name for file in get_file_mtimes(tmp_path)}
    for n in (2, 3, 4):
        lake.write_lake(make_numbers_df(spark, n), str(tmp_path), "t")
    assert_rows(lake.read_lake(spark, str(tmp_path), "t"), [(4,)])
    assert existing_files < {file.name for file in get_file_mtimes(tmp_path)}
