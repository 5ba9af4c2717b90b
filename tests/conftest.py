"""Shared fixtures for the Spark session and test data directories."""

import re
import uuid

import pytest
from pyspark.sql import SparkSession

from routelake.sinks.warehouse import Warehouse
from tests import awkward
from tests.support import get_data_dir, start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the generated, edge-case and empty data directories, keyed by name."""
    return {
        "generated": get_data_dir("sf0.001"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, folders) -> str:
    """Parametrise a test over all data directories."""
    return folders[request.param]


@pytest.fixture
def watch_statements(spark, monkeypatch):
    """Register a callback that receives each SQL statement before it is executed."""

    def register_callback(callback):
        original_sql = type(spark).sql
        reentrancy_guard = []

        def patched_sql(session, statement, *args, **kwargs):
            if not reentrancy_guard:
                reentrancy_guard.append(statement)
                try:
                    callback(statement)
                finally:
                    reentrancy_guard.clear()
            return original_sql(session, statement, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", patched_sql)

    return register_callback


@pytest.fixture
def stop_at(watch_statements):
    """Raise an error instead of executing the first SQL statement that matches a pattern."""

    def inject_failure(pattern, error):
        pending_errors = [error]

        def fail_once(statement):
            if pending_errors and re.search(pattern, statement):
                raise pending_errors.pop()

        watch_statements(fail_once)

    return inject_failure


@pytest.fixture(params=["mounted", "remote"])
def storage_root(request, spark, tmp_path) -> str:
    """Return a fresh storage location, as a local path or a ViewFs URI only Hadoop can open."""
    if request.param == "mounted":
        return f"{tmp_path}/some place"
    host = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{host}.link./data", tmp_path.as_uri())
    return f"viewfs://{host}/data/some place"
