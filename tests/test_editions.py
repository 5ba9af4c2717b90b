"""Tests for promoting and rolling back a staged edition, including crash recovery."""

from itertools import groupby

import pytest

from routelake.jobs import fact
from routelake.jobs.editions import (
    EDITION_TABLES,
    EditionRejectedError,
    promote_edition,
    restore_edition,
)
from routelake.settings import defaults
from routelake.sinks.warehouse import UnsupportedCatalogError, Warehouse
from tests.support import (
    SimulatedCrash,
    get_file_mtimes,
    make_df,
    reopen_warehouse,
    collect_sorted_rows,
)


def write_edition(warehouse, price_type, price, code="AAA"):
    flights = f"flight string, orgin string, dept string, price {price_type}"
    flights = make_df(warehouse.spark, flights, [("Alpha", "AAA", "AAA", price)])
    airports = make_df(
        warehouse.spark, "iata string, city string", [(code, str(price))]
    )
    fact.store_sources(warehouse, flights, airports)
    fact.build_fact(warehouse, "overwrite")
    return read_edition(warehouse)


def read_edition(warehouse):
    return [
        (df.dtypes, collect_sorted_rows(df))
        for df in map(warehouse.scan_table, EDITION_TABLES)
    ]


@pytest.fixture
def old(warehouse):
    return write_edition(warehouse, "bigint", 1)


@pytest.fixture
def staging(spark):
    return Warehouse.scratch(spark)


def test_promotion_copies_tables_and_rollback_survives_later_writes(
    warehouse, old, staging
):
    new_edition = write_edition(staging, "double", 2.5)
    promote_edition(warehouse, staging)
    mtimes = get_file_mtimes(warehouse.location, "*")
    promote_edition(warehouse, staging)
    assert get_file_mtimes(warehouse.location, "*") == mtimes
    for price in (3, 4):
        write_edition(staging, "int", price)
        fact.build_fact(warehouse, "overwrite")
    assert read_edition(warehouse) == new_edition

    reopened = reopen_warehouse(warehouse)
    mtimes = get_file_mtimes(warehouse.location)
    restore_edition(reopened)
    fact.update_fact(reopened)
    assert (
        read_edition(reopened) == old and get_file_mtimes(warehouse.location) == mtimes
    )
    with pytest.raises(EditionRejectedError, match="no previous edition"):
        restore_edition(reopened)


def test_live_tables_stay_readable_during_promotion_and_rollback(
    warehouse, old, staging, watch_statements
):
    write_edition(staging, "double", 2.5)
    observed_prices = []
    watch_statements(
        lambda _: observed_prices.append(
            warehouse.scan_table("fact_flights").first().price
        )
    )
    promote_edition(warehouse, staging)
    restore_edition(warehouse)
    warehouse.table_names()
    assert [price for price, _ in groupby(observed_prices)] == [1, 2.5, 1]


def test_interrupted_promotion_and_rollback_complete_on_retry(
    warehouse, old, staging, stop_at
):
    new_edition = write_edition(staging, "bigint", 2)
    stop_at(f"{warehouse.database}`.`AirPorts` SET LOCATION", SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        promote_edition(warehouse, staging)
    reopened = reopen_warehouse(warehouse)
    promote_edition(reopened, staging)
    assert read_edition(reopened) == new_edition

    stop_at(f"{reopened.database}`.`AirPorts` SET LOCATION", SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        restore_edition(reopened)
    reopened_again = reopen_warehouse(warehouse)
    restore_edition(reopened_again)
    assert read_edition(reopened_again) == old


def test_rejects_edition_with_missing_table_or_empty_fact(warehouse, old, staging):
    mtimes = get_file_mtimes(warehouse.location, "*")
    with pytest.raises(EditionRejectedError, match="lacks Flights2"):
        promote_edition(warehouse, staging)
    write_edition(staging, "bigint", 2, code="BBB")
    with pytest.raises(EditionRejectedError, match="fact is empty"):
        promote_edition(warehouse, staging)
    assert (
        read_edition(warehouse) == old
        and get_file_mtimes(warehouse.location, "*") == mtimes
    )


@pytest.mark.parametrize("catalog", ["absent", "no_catalog"])
def test_rejects_unsupported_catalog_before_writing(spark, warehouse, old, catalog):
    unsupported = Warehouse(spark, "db", catalog=catalog)
    mtimes = get_file_mtimes(warehouse.location, "*")
    with defaults(spark, {"spark.sql.catalog.no_catalog": "java.lang.Object"}):
        for live, staging in ((warehouse, unsupported), (unsupported, warehouse)):
            with pytest.raises(
                UnsupportedCatalogError, match=f"the catalog {catalog} cannot hold"
            ):
                promote_edition(live, staging)
    assert get_file_mtimes(warehouse.location, "*") == mtimes


def test_catalog_probe_leaves_databases_unchanged(spark, warehouse):
    databases = spark.sql("SHOW DATABASES").collect()
    warehouse.check_catalog(try_out=True)
    assert spark.sql("SHOW DATABASES").collect() == databases
