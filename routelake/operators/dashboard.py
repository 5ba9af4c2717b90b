"""Dashboard aggregations: flight counts by airline, origin and destination.

Each function takes the fact table, optionally filtered by ``filter_origin``, or a rollup of it that
contains the required grouping columns. ``unknown`` is treated as a regular group.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.operators.traffic import (
    AVG_PRICE,
    count_flights,
    is_rolled_up,
    measure_aggregates,
    roll_up,
)

# Grouping keys per leaderboard. City names are not unique, so cities use (country, state, city).
LEADERBOARDS = {
    "airline": ("flight",),
    "origin_airport": ("origin_iata", "origin_airport"),
    "dest_airport": ("dest_iata", "dest_airport"),
    "origin_city": ("origin_country", "origin_state", "origin_city"),
    "dest_city": ("dest_country", "dest_state", "dest_city"),
    "origin_country": ("origin_country",),
    "dest_country": ("dest_country",),
}

# Grouping keys for the five dashboard questions. Questions 1-4 count flights; 5 averages prices.
QUESTIONS = {
    1: ("origin_country", "dest_country"),
    2: ("flight",),
    3: ("origin_iata", "origin_airport"),
    4: ("dest_country",),
    5: ("dest_country",),
}
PRICE_QUESTION = 5

# Question IDs, grouped so that no two groups share a grouping column.
_QUESTION_GROUPS = ((1, 4, 5), (2,), (3,))


def total_flights(fact: DataFrame) -> DataFrame:
    """Return the total flight count as a single row."""
    return count_flights(fact).selectExpr("coalesce(flights, 0L) AS flights")


def flights_between_countries(fact: DataFrame) -> DataFrame:
    """Count flights per origin and destination country, including domestic flights."""
    return count_flights(fact, "origin_country", "dest_country")


def tourism_flows(fact: DataFrame) -> DataFrame:
    """Count international flights per origin and destination country."""
    return flights_between_countries(fact.filter("origin_country != dest_country"))


def airline_popularity(fact: DataFrame) -> DataFrame:
    """Count flights per airline."""
    return count_flights(fact, *LEADERBOARDS["airline"])


def departures_by_airport(fact: DataFrame) -> DataFrame:
    """Count departures per airport."""
    return count_flights(fact, *LEADERBOARDS["origin_airport"])


def departures_by_city(fact: DataFrame) -> DataFrame:
    """Count departures per city."""
    return count_flights(fact, *LEADERBOARDS["origin_city"])


def departures_by_country(fact: DataFrame) -> DataFrame:
    """Count departures per country."""
    return count_flights(fact, *LEADERBOARDS["origin_country"])


def arrivals_by_airport(fact: DataFrame) -> DataFrame:
    """Count arrivals per airport."""
    return count_flights(fact, *LEADERBOARDS["dest_airport"])


def arrivals_by_city(fact: DataFrame) -> DataFrame:
    """Count arrivals per city."""
    return count_flights(fact, *LEADERBOARDS["dest_city"])


def most_visited_countries(fact: DataFrame) -> DataFrame:
    """Count arrivals for every country that has at least one."""
    return count_flights(fact, *LEADERBOARDS["dest_country"])


def departure_intensity(fact: DataFrame) -> DataFrame:
    """Normalize each country's departures by the busiest country's count, for map shading."""
    country_counts = departures_by_country(fact)
    max_flights = country_counts.agg(F.max("flights")).scalar()
    return country_counts.withColumn("intensity", F.col("flights") / max_flights)


def country_traffic_balance(fact: DataFrame) -> DataFrame:
    """Return domestic, outbound, inbound and net inbound flight counts per country."""
    exploded = flights_between_countries(fact).selectExpr(
        "*", "explode(array_distinct(array(origin_country, dest_country))) AS country"
    )
    return (
        exploded.groupBy("country")
        .agg(
            F.expr("sum(if(origin_country = dest_country, flights, 0L)) AS domestic"),
            F.expr("sum(if(country != dest_country, flights, 0L)) AS outbound"),
            F.expr("sum(if(country != origin_country, flights, 0L)) AS inbound"),
        )
        .selectExpr("*", "inbound - outbound AS net_inbound")
    )


def top_k(
    df: DataFrame, measure: str, keys: Sequence[str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, overall or within each ``per`` group.

    Ties are broken by ``keys`` in ascending order, and ``rank`` starts at 1. Each task keeps only
    its local top ``k`` rows per group before the shuffle.
    """
    rank_window = Window.partitionBy(*per).orderBy(F.desc(measure), *keys)
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def leader_boards(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` airlines and origin and destination airports, cities and countries."""
    keys = ("key1", "key2", "key3")
    counts = _aggregate_grouping_sets(fact, LEADERBOARDS, "board", keys)
    ranked = top_k(counts, "flights", keys, k, per=["board"])
    return ranked.select("board", "rank", *keys, "flights")


def top_airlines_per_country(fact: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` airlines per origin country, with their share of its departures."""
    counts = count_flights(fact, "origin_country", "flight").selectExpr(
        "*", "flights / sum(flights) OVER (PARTITION BY origin_country) AS share"
    )
    ranked = top_k(counts, "flights", ["flight"], k, per=["origin_country"])
    return ranked.select("origin_country", "rank", "flight", "flights", "share")


def dashboard_answers(fact: DataFrame, is_stored: bool = False) -> DataFrame:
    """Answer the five dashboard questions in one pass, as (question, label, detail, value).

    If ``is_stored`` is set, each question group gets its own scan, which still reads each column
    only once. A task then aggregates by country pair, airline or airport, avoiding the much higher
    cardinality of all three combined.
    """
    question_groups = _QUESTION_GROUPS if is_stored else [QUESTIONS]
    scan_groupings = (
        {qid: QUESTIONS[qid] for qid in question_ids}
        for question_ids in question_groups
    )
    results = (
        _aggregate_grouping_sets(fact, questions, "question", ("label", "detail"))
        for questions in scan_groupings
    )
    combined = reduce(DataFrame.union, results)
    value_expr = f"if(question = {PRICE_QUESTION}, {AVG_PRICE}, CAST(flights AS double)) AS value"
    return combined.selectExpr("question", "label", "detail", value_expr)


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of flights and fares over origin country, destination country and airline.

    A null dimension means all values. The fact table is pre-aggregated to the finest grain first,
    so its rows are not duplicated for each of the eight grouping sets.
    """
    dimensions = ("origin_country", "dest_country", "flight")
    base_rollup = roll_up(fact, *dimensions)
    return base_rollup.cube(*dimensions).agg(
        *measure_aggregates(base_rollup, "flights", "priced", "total_price")
    )


def dashboard_by_filter(fact: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute summary metrics for every saved origin country filter in one pass."""
    facets = {name: (name,) for name in ("flight", "origin_iata", "dest_country")}
    facet_totals = _aggregate_per_filter(fact, filters, facets, "facet", ("value",))

    def top_value(facet: str) -> Column:
        return F.expr(
            f"min_by(value, struct(-flights, value)) FILTER (WHERE facet = '{facet}')"
        )

    metrics = facet_totals.groupBy("filter_id").agg(
        top_value("flight").alias("top_airline"),
        top_value("origin_iata").alias("top_origin_iata"),
        top_value("dest_country").alias("top_dest_country"),
        *(
            F.expr(f"sum({name}) FILTER (WHERE facet = 'flight') AS {name}")
            for name in ("flights", "priced", "total_price")
        ),
    )
    return filters.join(metrics, "filter_id", "left").selectExpr(
        "filter_id",
        "coalesce(flights, 0L) AS flights",
        "top_airline",
        "top_origin_iata",
        "top_dest_country",
        f"{AVG_PRICE} AS avg_price",
    )


def selection_answers(fact: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the flight count and average price per origin country filter, report and group."""
    keys = ("key1", "key2", "key3")
    reports = {"country_pair": QUESTIONS[1], **LEADERBOARDS}
    return _aggregate_per_filter(fact, filters, reports, "report", keys).selectExpr(
        "filter_id", "report", *keys, "flights", f"{AVG_PRICE} AS avg_price"
    )


def _aggregate_per_filter(
    fact: DataFrame,
    filters: DataFrame,
    grouping_sets: dict,
    label_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Apply ``_aggregate_grouping_sets`` to the origin countries selected by each ``filter_id``.

    The fact table is aggregated per origin country, plus an all-countries total with a null scope.
    Each filter then selects its scopes with a null-safe equi-join.
    """
    per_country = _aggregate_grouping_sets(
        fact, grouping_sets, label_col, keys, keep=("origin_country",)
    )
    scoped = per_country.selectExpr(
        "*", "explode(array(origin_country, NULL)) AS scope"
    )
    filter_scopes = filters.selectExpr(
        "filter_id",
        "explode(coalesce(array_distinct(array_compact(origin_countries)), array(NULL))) AS choice",
    )
    matched = roll_up(scoped, "scope", label_col, *keys).join(
        filter_scopes, F.expr("scope <=> choice")
    )
    return roll_up(matched, "filter_id", label_col, *keys)


def _aggregate_grouping_sets(
    fact: DataFrame,
    grouping_sets: dict,
    label_col: str,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the fact table by multiple grouping sets in one pass.

    ``label_col`` identifies each row's grouping set, and the ``keys`` columns hold its key values,
    padded with empty strings.
    """
    group_cols = dict.fromkeys(
        (*keep, *(name for names in grouping_sets.values() for name in names))
    )
    struct_exprs = []
    for label, names in grouping_sets.items():
        padded = (*names, *["''"] * (len(keys) - len(names)))
        fields = ", ".join(f"{name} AS {key}" for name, key in zip(padded, keys))
        struct_exprs.append(f"struct({label!r} AS {label_col}, {fields})")
    pre_aggregated = fact if is_rolled_up(fact) else roll_up(fact, *group_cols)
    exploded = pre_aggregated.selectExpr(
        "*", f"inline(array({', '.join(struct_exprs)}))"
    )
    return roll_up(exploded, *keep, label_col, *keys)
