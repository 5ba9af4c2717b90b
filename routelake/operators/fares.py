"""Fare statistics by country, airline and route.

Null prices are ignored. Zero and negative prices are included unless stated otherwise. Functions
that exclude them take the raw flights and airports, since a rollup has already aggregated them in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.functions.values import UNKNOWN
from routelake.operators.cleaning import fill_unknown
from routelake.operators.fact import SIDES, join_airports
from routelake.operators.traffic import AVG_PRICE, price_stats, roll_up, route_traffic
from routelake.scratch import materialize

FARE_GROUPS = {"airline": ("flight",), "route": ("origin_iata", "dest_iata")}

# Maximum distinct prices a task sorts per route. Routes with more are split into price bands.
MAX_ROUTE_PRICES = 100_000
_PRICE_BANDS = 32

_ROUTE_KEYS = list(SIDES.values())


def price_by_country(fact: DataFrame, side: str | None = None) -> DataFrame:
    """Compute price statistics per ``origin`` or ``dest`` country, or both if ``side`` is None."""
    if side not in (None, *SIDES):
        raise ValueError(f"side must be one of {list(SIDES)} or None, not {side!r}")
    side_structs = (
        f"struct('{name}' AS side, {name}_country AS country)"
        for name in SIDES
        if side in (None, name)
    )
    country_pairs = roll_up(fact, "origin_country", "dest_country")
    per_side = country_pairs.selectExpr(
        "*", f"inline(array({', '.join(side_structs)}))"
    )
    return price_stats(per_side, "side", "country")


def fare_summary(fact: DataFrame, by: str = "airline") -> DataFrame:
    """Compute price statistics per ``airline`` or ``route``. The total is revenue; costs are unknown."""
    if by not in FARE_GROUPS:
        raise ValueError(f"by must be one of {list(FARE_GROUPS)}, not {by!r}")
    return price_stats(fact, *FARE_GROUPS[by])


def price_by_stops(fact: DataFrame) -> DataFrame:
    """Compute the average price per country pair and stop count, and its ratio to the nonstop average."""
    keys = ("origin_country", "dest_country", "stops")
    nonstop_avg = "max(if(stops = 0, avg_price, NULL)) OVER (PARTITION BY origin_country, dest_country)"
    return (
        price_stats(fact.filter("stops IS NOT NULL"), *keys)
        .filter("priced > 0")
        .selectExpr(
            *keys,
            "priced",
            "avg_price",
            f"try_divide(avg_price, {nonstop_avg}) AS vs_nonstop",
        )
    )


def approx_price_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 fares per destination country from unaggregated fact rows.

    Each result is an observed fare with a relative rank error of at most ``1 / accuracy``. Each task
    shuffles only one sketch per country.
    """
    quantiles = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.filter("price IS NOT NULL")
        .groupBy("dest_country")
        .agg(F.count("*").alias("priced"), quantiles.alias("at"))
        .selectExpr(
            "dest_country", "priced", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def cheapest_airline_per_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airline with the lowest average positive fare per route, and the route average."""
    traffic = route_traffic(flights.filter("price > 0"), airports, "flight")
    return (
        price_stats(traffic, *FARE_GROUPS["route"], "flight")
        .groupBy(*FARE_GROUPS["route"])
        .agg(
            F.count("*").alias("airlines"),
            F.min(F.struct("avg_price", "flight")).alias("cheapest"),
            F.sum("total_price").alias("total_price"),
            F.sum("priced").alias("priced"),
        )
        .selectExpr(
            *FARE_GROUPS["route"],
            "airlines",
            "cheapest.flight",
            "cheapest.avg_price",
            f"{AVG_PRICE} AS route_avg_price",
        )
    )


def airline_price_index(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compare each airline's positive fares with its competitors' average on the same routes.

    A simple average would make long-haul airlines look expensive. An index of 0.9 means the airline
    is 10% cheaper on the same routes. Routes with no competitor are excluded.
    """
    traffic = route_traffic(flights.filter("price > 0"), airports, "flight")
    route_window = "OVER (PARTITION BY origin_iata, dest_iata)"
    return (
        roll_up(traffic, *FARE_GROUPS["route"], "flight")
        .selectExpr(
            "*",
            f"sum(total_price) {route_window} - total_price AS rival_total",
            f"sum(priced) {route_window} - priced AS rival_priced",
        )
        .filter("rival_priced > 0")
        .groupBy("flight")
        .agg(
            F.expr("count(*) AS routes"),
            F.expr("sum(priced) AS priced"),
            F.expr(
                "sum(total_price) / sum(rival_total / rival_priced * priced) AS price_index"
            ),
        )
    )


def country_connections(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find the cheapest two-leg trip for each country pair, along with the cheapest direct fare.

    Only the cheapest leg between a country and a transfer airport can be part of a cheapest trip.
    Legs are pre-aggregated to those before the join, so the fan-out at a hub depends on the number
    of countries rather than the number of flights.
    """
    routes = roll_up(flights.filter("price > 0"), *SIDES.values())
    # Materialize because the three uses below have different filters and would each scan the flights.
    legs = join_airports(
        materialize(routes.select(*SIDES.values(), "min_price")), airports
    )

    def min_price_by(country_col: str, other_col: str, alias: str) -> DataFrame:
        known_legs = legs.filter(
            f"{country_col} != '{UNKNOWN}' AND {other_col} != '{UNKNOWN}'"
        )
        return known_legs.groupBy(country_col, other_col).agg(
            F.min("min_price").alias(alias)
        )

    first_legs = min_price_by("origin_country", "dest_iata", "first_price")
    second_legs = min_price_by("dest_country", "origin_iata", "second_price")
    country_keys = ["origin_country", "dest_country"]
    trip_struct = F.expr(
        "struct(first_price + second_price AS min_price, dest_iata AS via_iata)"
    )
    trips = (
        first_legs.join(
            second_legs,
            F.expr("dest_iata = origin_iata AND origin_country != dest_country"),
        )
        .groupBy(*country_keys)
        .agg(F.min(trip_struct).alias("trip"))
    )
    direct_fares = min_price_by(*country_keys, "direct_price")
    return trips.join(direct_fares, country_keys, "left").select(
        *country_keys, "trip.*", "direct_price"
    )


def route_medians(flights: DataFrame) -> DataFrame:
    """Compute the exact lower median and the count of positive prices per route.

    Flights are pre-aggregated by price, so a route's window has one row per distinct price.
    High-cardinality routes are narrowed to the price band containing the median before sorting.
    """
    priced_flights = fill_unknown(flights.filter("price > 0"))
    counts = priced_flights.groupBy(*_ROUTE_KEYS, "price").agg(
        F.count("*").alias("flights")
    )
    while True:
        counts = materialize(counts)
        skewed_routes = (
            counts.groupBy(_ROUTE_KEYS)
            .count()
            .filter(F.col("count") > MAX_ROUTE_PRICES)
        )
        if skewed_routes.isEmpty():
            return _at_median(counts).selectExpr(
                *_ROUTE_KEYS, "price AS route_median", "priced"
            )
        counts = _clamp_to_median_band(counts, materialize(skewed_routes))


def price_outliers(
    flights: DataFrame, factor: int = 10, min_priced: int = 5
) -> DataFrame:
    """Flag fares that are non-positive or exceed ``factor`` times their route's median.

    A route needs at least ``min_priced`` positive fares before any can be flagged as too high.
    """
    medians = materialize(route_medians(flights))
    is_too_high = (F.col("priced") >= min_priced) & (
        F.col("price") > F.try_multiply("route_median", F.lit(factor))
    )
    reason = F.when(F.col("price") <= 0, "not_positive").when(is_too_high, "too_high")
    return (
        fill_unknown(flights.filter("price IS NOT NULL"))
        .join(medians, ["orgin", "dept"], "left")
        .select(
            "flight", "orgin", "dept", "price", "route_median", reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def _at_median(counts: DataFrame) -> DataFrame:
    """Return the row containing each route's lower median ``price``, weighted by flight count."""
    partition_clause = "PARTITION BY orgin, dept"
    return counts.selectExpr(
        "*",
        f"sum(flights) OVER ({partition_clause} ORDER BY price ROWS UNBOUNDED PRECEDING) AS up_to_price",
        f"sum(flights) OVER ({partition_clause}) AS priced",
    ).filter("2 * up_to_price >= priced AND 2 * (up_to_price - flights) < priced")


def _clamp_to_median_band(counts: DataFrame, skewed_routes: DataFrame) -> DataFrame:
    """Clamp each skewed route's prices to the band containing its median, preserving the median.

    Band boundaries are prices sampled by hash; the flight count in each band is exact.
    """
    skewed_counts = counts.join(skewed_routes, _ROUTE_KEYS, "left_semi")
    hash_buckets = skewed_counts.groupBy(
        *_ROUTE_KEYS, F.pmod(F.xxhash64("price"), F.lit(_PRICE_BANDS))
    )
    sampled_prices = hash_buckets.agg(
        F.min_by("price", F.xxhash64("price")).alias("cut")
    )
    boundaries = materialize(
        sampled_prices.groupBy(_ROUTE_KEYS).agg(F.collect_list("cut").alias("cuts"))
    )
    bands = (
        skewed_counts.join(boundaries, _ROUTE_KEYS)
        .groupBy(*_ROUTE_KEYS, F.expr("size(filter(cuts, cut -> cut < price))"))
        .agg(
            F.expr("min(price) price"),
            F.expr("max(price) high"),
            F.expr("sum(flights) flights"),
        )
    )
    median_bands = materialize(
        _at_median(bands).selectExpr(*_ROUTE_KEYS, "price AS low", "high")
    )
    return (
        counts.join(median_bands, _ROUTE_KEYS, "left")
        .groupBy(*_ROUTE_KEYS, F.expr("least(greatest(price, low), high) AS price"))
        .agg(F.sum("flights").alias("flights"))
    )
