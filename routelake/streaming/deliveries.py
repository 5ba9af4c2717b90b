"""Streaming jobs that ingest lines from flight deliveries.

A line may be redelivered at any time and must count exactly once, so there is no watermark and
late rows are never dropped. The queries are stateless: each micro-batch is deduplicated against
its target table, as described in ``routelake.sinks.lines``. Write volume scales with the
micro-batch rather than the table: each one appends or overwrites only the affected partitions.

All streams filter out withdrawn batches. Each stream is the sole writer of its tables, so it also
deletes previously stored lines of a withdrawn batch at the end of its next micro-batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routelake.jobs.deliveries import WITHDRAWN_TABLE, exclude_withdrawn
from routelake.operators.cleaning import any_null, fill_unknown
from routelake.operators.deliveries import is_late
from routelake.operators.fact import fact_flights
from routelake.schemas import FLIGHT_COLUMNS
from routelake.sinks.appends import (
    LOAD_ID,
    append_table,
    ensure_table,
    compact_table_if_due,
)
from routelake.sinks.extents import Extent
from routelake.sinks.lines import (
    LINE_COLUMNS,
    compact_lines,
    filter_new_lines,
    replace_lines,
    read_candidate_lines,
    with_filed_day,
    write_lines,
)
from routelake.sinks.warehouse import Warehouse
from routelake.streaming.runner import StreamTarget, persisted

LINES_TABLE = "streamed_flights"
QUARANTINE_TABLE = "streamed_flights_quarantine"
FACT_TABLE = "streamed_fact_flights"
DEPARTURE_LINES_TABLE = "departure_lines"
DAILY_DEPARTURES_TABLE = "daily_departures"
FILED_FARES_TABLE = "filed_fares"
LATEST_FARES_TABLE = "latest_fares"

# Partition column of the daily departures table.
MONTH = "month"

_WITHDRAWALS_APPLIED_PROPERTY = "withdrawals_done"

# Select the most recently filed fare for each airline and route.
_LATEST_FARES_SQL = """SELECT flight, orgin, dept, latest.* FROM (
    SELECT flight, orgin, dept, max(struct(batch_ts, batch_id, line_no, price)) AS latest
    FROM {fares} GROUP BY flight, orgin, dept)"""


def stream_append_load(deliveries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each line exactly once to the required-column table, or quarantine if incomplete."""
    has_nulls = any_null(FLIGHT_COLUMNS)

    def write_batch(warehouse: Warehouse, batch: DataFrame, _: str) -> None:
        with persisted(exclude_withdrawn(warehouse, batch)) as lines:
            invalid_lines = filter_new_lines(
                warehouse, lines.filter(has_nulls), QUARANTINE_TABLE
            )
            _append_lines(warehouse, invalid_lines, QUARANTINE_TABLE)
            valid_lines = filter_new_lines(
                warehouse, lines.filter(~has_nulls), LINES_TABLE
            )
            _append_lines(warehouse, valid_lines, LINES_TABLE, required=True)
        for table in (QUARANTINE_TABLE, LINES_TABLE):
            _delete_withdrawn_lines(warehouse, table)

    return target.start(
        fill_unknown(with_filed_day(deliveries, FLIGHT_COLUMNS)), write_batch
    )


def stream_fact_flights(
    deliveries: DataFrame, airports: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append each line's fact rows exactly once, along with its batch and line number."""

    def write_batch(warehouse: Warehouse, batch: DataFrame, _: str) -> None:
        new_lines = filter_new_lines(
            warehouse, exclude_withdrawn(warehouse, batch), FACT_TABLE
        )
        _append_lines(
            warehouse, fact_flights(new_lines, airports, LINE_COLUMNS), FACT_TABLE
        )
        _delete_withdrawn_lines(warehouse, FACT_TABLE)

    return target.start(with_filed_day(deliveries, FLIGHT_COLUMNS), write_batch)


def stream_daily_departures(
    deliveries: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain total and late-reported departure counts per day and origin code.

    Late-arriving lines and withdrawals update the affected day, regardless of its age. If all
    departures for a day and code are withdrawn, its row is retained with zero counts.
    """
    departures = deliveries.filter("flight_ts IS NOT NULL").withColumns(
        {"day": F.col("flight_ts").cast("date"), "late": is_late()}
    )

    def write_batch(warehouse: Warehouse, batch: DataFrame, load_id: str) -> None:
        new_lines = filter_new_lines(
            warehouse, exclude_withdrawn(warehouse, batch), DEPARTURE_LINES_TABLE
        )
        _append_lines(
            warehouse,
            new_lines.withColumn(LOAD_ID, F.lit(load_id)),
            DEPARTURE_LINES_TABLE,
        )
        stored_lines = read_candidate_lines(warehouse, batch, DEPARTURE_LINES_TABLE)
        _add_to_daily_counts(warehouse, stored_lines, load_id)
        _delete_withdrawn_lines(
            warehouse,
            DEPARTURE_LINES_TABLE,
            partial(_recompute_daily_counts, warehouse, load_id),
        )

    return target.start(
        fill_unknown(with_filed_day(departures, ["day", "orgin", "late"])), write_batch
    )


def stream_latest_fare(deliveries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the most recently filed fare for each airline and route.

    Each micro-batch appends its latest fares to ``filed_fares``, and the ``latest_fares`` view
    selects the overall latest row per airline and route. The table is periodically compacted to
    those rows. Selecting the latest row is order-independent and idempotent, so no deduplication
    lookup is needed. Superseded fares are not retained, so a fare stored before its batch was
    withdrawn remains until a newer one is filed.
    """

    def get_latest_fares(fares: DataFrame) -> DataFrame:
        return fares.sparkSession.sql(_LATEST_FARES_SQL, fares=fares)

    def write_batch(warehouse: Warehouse, batch: DataFrame, _: str) -> None:
        latest_fares = get_latest_fares(exclude_withdrawn(warehouse, batch))
        ensure_table(warehouse, latest_fares, FILED_FARES_TABLE, required=False)
        query = _LATEST_FARES_SQL.format(fares=f"{{database}}.{FILED_FARES_TABLE}")
        if not warehouse.exists(LATEST_FARES_TABLE):
            warehouse.define_view(LATEST_FARES_TABLE, query)
        append_table(warehouse, latest_fares, FILED_FARES_TABLE)
        compact_table_if_due(warehouse, FILED_FARES_TABLE, get_latest_fares)

    return target.start(
        fill_unknown(deliveries.filter("price IS NOT NULL")), write_batch
    )


def _append_lines(
    warehouse: Warehouse, lines: DataFrame, table: str, required: bool = False
) -> None:
    write_lines(warehouse, lines, table, required)
    compact_lines(warehouse, table)


def _delete_withdrawn_lines(
    warehouse: Warehouse,
    table: str,
    before_delete: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Delete withdrawn lines from a table, unless all withdrawals have already been applied.

    ``before_delete`` receives the lines to keep and to delete, and may run again after a restart.
    """
    if not warehouse.exists(WITHDRAWN_TABLE):
        return
    withdrawals_extent = list(Extent.of(warehouse, WITHDRAWN_TABLE))
    if (
        warehouse.table_property(table, _WITHDRAWALS_APPLIED_PROPERTY)
        == withdrawals_extent
    ):
        return
    stored = warehouse.scan_table(table)
    withdrawn = warehouse.scan_table(WITHDRAWN_TABLE)
    to_keep, to_delete = (
        stored.join(withdrawn, "batch_id", how) for how in ("left_anti", "left_semi")
    )
    if not to_delete.isEmpty():
        if before_delete:
            before_delete(to_keep, to_delete)
        replace_lines(warehouse, to_keep.select(stored.columns), table)
    warehouse.set_properties(table, {_WITHDRAWALS_APPLIED_PROPERTY: withdrawals_extent})


def _add_to_daily_counts(
    warehouse: Warehouse, stored_lines: DataFrame, load_id: str
) -> None:
    """Add a load's lines to the daily counts, skipping months already tagged with its load ID."""
    is_current_load = F.col(LOAD_ID) == load_id
    counts = _to_count_rows(stored_lines.filter(is_current_load))
    months = _distinct_values(counts, MONTH)
    if warehouse.exists(DAILY_DEPARTURES_TABLE):
        stored = warehouse.scan_table(DAILY_DEPARTURES_TABLE).filter(
            F.col(MONTH).isin(months)
        )
        months = sorted(
            {*months} - {*_distinct_values(stored.filter(is_current_load), MONTH)}
        )
        counts = counts.unionByName(stored.drop(LOAD_ID)).filter(
            F.col(MONTH).isin(months)
        )
    _write_daily_counts(warehouse, counts, months, load_id)


def _recompute_daily_counts(
    warehouse: Warehouse, load_id: str, kept: DataFrame, gone: DataFrame
) -> None:
    """Recompute counts from the remaining lines for the months affected by deletions."""
    zero_counts = _to_count_rows(gone, weight=0)
    months = _distinct_values(zero_counts, MONTH)
    counts = _to_count_rows(kept).filter(F.col(MONTH).isin(months)).union(zero_counts)
    _write_daily_counts(warehouse, counts, months, load_id)


def _to_count_rows(lines: DataFrame, weight: int = 1) -> DataFrame:
    count_exprs = f"{weight}L AS flights", f"{weight} * bigint(late) AS late_flights"
    return lines.selectExpr("day", "orgin", *count_exprs).withColumn(
        MONTH, F.trunc("day", "month")
    )


def _write_daily_counts(
    warehouse: Warehouse, counts: DataFrame, months: list, load_id: str
) -> None:
    sum_exprs = (F.sum(name).alias(name) for name in ("flights", "late_flights"))
    totals = counts.groupBy("day", "orgin", MONTH).agg(
        *sum_exprs, F.lit(load_id).alias(LOAD_ID)
    )
    warehouse.replace_partitions(
        totals.hint("rebalance", MONTH), DAILY_DEPARTURES_TABLE, MONTH, months
    )


def _distinct_values(df: DataFrame, partition_column: str) -> list:
    return sorted(row[0] for row in df.select(partition_column).distinct().collect())
