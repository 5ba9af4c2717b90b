"""Apply airport corrections to derive the current state and point-in-time (SCD Type 2) history.

A change either upserts the full row for an IATA code or deletes the code. The change with the
latest effective time wins, with ties going to the last to arrive. Changes with a null code are
ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.operators.cleaning import fill_unknown
from routelake.operators.fact import (
    SIDES,
    prefix_airport_columns,
    airport_join_condition,
    project_fact,
)
from routelake.operators.traffic import count_flights, route_traffic
from routelake.schemas import AIRPORT_COLUMNS
from routelake.scratch import materialize

# Target changes per code and time slot. A slot with more than twice this many is split.
CHANGES_PER_SLOT = 16

_VALIDITY_COLUMNS = ("valid_from", "valid_to")
_GRID_COLUMNS = ("grid_code", "grid_of", "grid_start", "grid_span", "grid_slots")


@dataclass(frozen=True)
class SlottedHistory:
    """Airport history binned into time slots for as-of joins on departure time.

    For a frequently changed code, the range from its first change to its last is split into
    equal-width slots, and dense slots are split recursively; ``grids`` has one entry per level.
    ``versions`` has a row for each version and slot it overlaps. A flight at a hub is therefore
    compared only with the few versions in its slot, and a shuffle spreads the hot key across tasks.
    """

    versions: DataFrame
    grids: list[DataFrame]

    @classmethod
    def build(cls, airports: DataFrame, changes: DataFrame) -> "SlottedHistory":
        """Materialize the versions so Spark knows their size and can broadcast them if small."""
        change_times = (
            changes.selectExpr("iata", "changed_ts", "'' AS slot").dropna().distinct()
        )
        versions = materialize(
            airport_history(airports, changes).withColumn("slot", F.lit(""))
        )
        last_subslot = F.when(
            F.isnotnull("valid_to"), _subslot_index("valid_to")
        ).otherwise(F.expr("coalesce(grid_slots + 1, 0)"))
        overlapping_subslots = F.explode(
            F.sequence(_subslot_index("valid_from"), last_subslot)
        )
        grids = []
        while not _build_time_grid(change_times).isEmpty():
            grids.append(materialize(_build_time_grid(change_times)))
            change_times = materialize(
                _split_slots(
                    change_times, grids[-1], "iata", _subslot_index("changed_ts")
                )
            )
            versions = materialize(
                _split_slots(versions, grids[-1], "iata", overlapping_subslots)
            )
        return cls(versions, grids)

    def join(self, flights: DataFrame, side: str) -> DataFrame:
        """Join cleaned flights to the versions of their ``side`` airport valid at departure."""
        slotted_flights = flights.withColumn("slot", F.lit(""))
        for grid in self.grids:
            slotted_flights = _split_slots(
                slotted_flights, grid, SIDES[side], _subslot_index("flight_ts")
            )
        join_condition = airport_join_condition(side, "slot") & F.expr(
            f"({side}_valid_from IS NULL OR {side}_valid_from <= flight_ts)"
            f" AND coalesce(flight_ts < {side}_valid_to, true)"
        )
        prefixed_versions = prefix_airport_columns(
            self.versions, side, (*_VALIDITY_COLUMNS, "slot")
        )
        return slotted_flights.join(prefixed_versions, join_condition).drop(
            "slot", f"{side}_slot"
        )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each code, including deletes."""
    return _get_latest_per_key(changes, "iata")


def apply_changes(airports: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert or delete airports, replacing all rows of each changed code with its latest change."""
    latest_changes = get_latest_changes(changes)
    unchanged_df = (
        fill_unknown(airports)
        .join(latest_changes, "iata", "left_anti")
        .select(*AIRPORT_COLUMNS)
    )
    return unchanged_df.union(
        latest_changes.filter("NOT removed").select(*AIRPORT_COLUMNS)
    )


def airport_history(airports: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every airport version with its half-open interval [``valid_from``, ``valid_to``).

    Initial rows have a null ``valid_from`` and current rows a null ``valid_to``. Changes are
    sorted per code and day, and each day's last version ends at the code's first change on a later
    day, so no task sorts a code's entire history.
    """
    versions = _get_latest_per_key(changes, "iata", "changed_ts").selectExpr(
        "*", "date(changed_ts) AS day"
    )
    change_days = versions.groupBy("iata", "day").agg(
        F.min("changed_ts").alias("first_ts")
    )
    first_change = change_days.groupBy("iata").agg(F.min("first_ts").alias("valid_to"))
    initial_versions = fill_unknown(airports).join(first_change, "iata", "left")
    next_days = change_days.selectExpr(
        "iata",
        "day",
        "lead(first_ts) OVER (PARTITION BY iata ORDER BY day) AS next_day_ts",
    )
    next_ts_in_day = (
        "lead(changed_ts) OVER (PARTITION BY iata, day ORDER BY changed_ts)"
    )
    changed_versions = (
        versions.join(next_days, ["iata", "day"])
        .selectExpr(
            "*",
            "changed_ts valid_from",
            f"coalesce({next_ts_in_day}, next_day_ts) valid_to",
        )
        .filter("NOT removed")
    )
    history = changed_versions.unionByName(initial_versions, allowMissingColumns=True)
    return history.select(*AIRPORT_COLUMNS, *_VALIDITY_COLUMNS)


def fact_flights_as_of(
    flights: DataFrame, airports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the flight fact table with airport attributes as of departure time.

    Flights with a null timestamp use the initial version. The history is matched with equi-joins,
    so the flights are not sorted by time.
    """
    history = SlottedHistory.build(airports, changes)
    df = fill_unknown(flights)
    for side in SIDES:
        df = history.join(df, side)
    return project_fact(df, ["flight_ts"])


def history_with_departures(
    flights: DataFrame, airports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``airport_history`` with the number of departures in each version's interval."""
    slotted_history = SlottedHistory.build(airports, changes)
    # Deduplicate so that a code listed twice does not double-count its flights.
    periods = slotted_history.versions.dropDuplicates(["iata", "valid_from", "slot"])
    departure_counts = (
        SlottedHistory(periods, slotted_history.grids)
        .join(fill_unknown(flights), "origin")
        .groupBy("origin_iata", "origin_valid_from")
        .agg(F.count("*").alias("departures"))
    )
    history = airport_history(airports, changes)
    join_condition = F.expr("iata = origin_iata AND valid_from <=> origin_valid_from")
    return history.join(departure_counts, join_condition, "left").select(
        *history.columns, F.coalesce("departures", F.lit(0)).alias("departures")
    )


def correction_impact(
    flights: DataFrame, airports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the countries whose departure counts the changes would affect, without writing data.

    Both counts share the same aggregation of the flights, which Spark computes once.
    """

    def count_departures(airport_snapshot: DataFrame, output_col: str) -> DataFrame:
        counts = count_flights(
            route_traffic(flights, airport_snapshot), "origin_country"
        )
        return counts.withColumnRenamed("flights", output_col)

    before = count_departures(airports, "flights_before")
    after = count_departures(apply_changes(airports, changes), "flights_after")
    return (
        before.join(after, "origin_country", "full")
        .na.fill(0)
        .selectExpr("*", "flights_after - flights_before AS difference")
        .filter("difference != 0")
    )


def _build_time_grid(change_times: DataFrame) -> DataFrame:
    """Define equal-width subslots for each oversized slot, from its first change to its last."""
    num_subslots = F.expr(f"ceil(count(*) / {CHANGES_PER_SLOT})")
    first_ts = F.min("changed_ts")
    last_ts = F.max("changed_ts")
    slots = change_times.groupBy("iata", "slot").agg(
        first_ts, last_ts - first_ts, num_subslots
    )
    return slots.toDF(*_GRID_COLUMNS).filter("grid_slots > 2")


def _split_slots(
    df: DataFrame, grid: DataFrame, code_col: str, subslot: Column
) -> DataFrame:
    """Reassign rows in the slots split by ``grid`` to ``subslot``, which may explode to several."""
    joined_df = df.join(
        grid, F.expr(f"{code_col} = grid_code AND slot = grid_of"), "left"
    )
    slot = F.expr("if(grid_code IS NULL, slot, concat(slot, '/', grid_part))")
    return (
        joined_df.withColumn("grid_part", subslot)
        .withColumn("slot", slot)
        .select(df.columns)
    )


def _subslot_index(timestamp_col: str) -> Column:
    """Return a timestamp's subslot index, or 0 if it is null, precedes the grid or has no grid."""
    bucket = f"width_bucket({timestamp_col} - grid_start, INTERVAL '0' SECOND, grid_span, grid_slots)"
    return F.expr(f"coalesce({bucket}, 0)")


def _get_latest_per_key(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key, with nulls in string columns filled."""
    sort_key = F.struct("changed_ts", "change_id")
    return (
        fill_unknown(changes.filter("iata IS NOT NULL"))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*changes.columns), sort_key).alias("winner"))
        .select("winner.*")
    )
