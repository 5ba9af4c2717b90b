"""Tests comparing each query with its reference SQL on generated, edge-case and empty input."""

import pytest

from routelake.plans import (
    dashboard,
    dashboard_sql,
    deliveries,
    deliveries_sql,
    fact,
    fact_sql,
    fares,
    fares_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

CASES = {
    dashboard.total_flights: dashboard_sql.TOTAL_FLIGHTS,
    dashboard.flights_between_countries: dashboard_sql.FLIGHTS_BETWEEN_COUNTRIES,
    dashboard.tourism_flows: dashboard_sql.TOURISM_FLOWS,
    dashboard.airline_popularity: dashboard_sql.AIRLINE_POPULARITY,
    dashboard.departures_by_airport: dashboard_sql.DEPARTURES_BY_AIRPORT,
    dashboard.departures_by_city: dashboard_sql.DEPARTURES_BY_CITY,
    dashboard.departures_by_country: dashboard_sql.DEPARTURES_BY_COUNTRY,
    dashboard.arrivals_by_airport: dashboard_sql.ARRIVALS_BY_AIRPORT,
    dashboard.arrivals_by_city: dashboard_sql.ARRIVALS_BY_CITY,
    dashboard.most_visited_countries: dashboard_sql.MOST_VISITED_COUNTRIES,
    dashboard.departure_intensity: dashboard_sql.DEPARTURE_INTENSITY,
    dashboard.country_traffic_balance: dashboard_sql.COUNTRY_TRAFFIC_BALANCE,
    dashboard.top_k: dashboard_sql.TOP_K,
    dashboard.top_airlines_per_country: dashboard_sql.TOP_AIRLINES_PER_COUNTRY,
    dashboard.dashboard_report: dashboard_sql.DASHBOARD_REPORT,
    dashboard.dashboard_by_filter: dashboard_sql.DASHBOARD_BY_FILTER,
    dashboard.publish_selections: dashboard_sql.SELECTION_ANSWERS,
    dashboard.yearly_report: dashboard_sql.YEARLY_REPORT,
    dashboard.dashboard_cube: dashboard_sql.DASHBOARD_CUBE,
    dashboard.visits_by_year: dashboard_sql.VISITS_BY_YEAR,
    dashboard.top_country_per_year: dashboard_sql.TOP_COUNTRY_PER_YEAR,
    dashboard.airline_yearly_ranking: dashboard_sql.AIRLINE_YEARLY_RANKING,
    dashboard.monthly_visit_trend: dashboard_sql.MONTHLY_VISIT_TREND,
    dashboard.routes_per_airline: dashboard_sql.ROUTES_PER_AIRLINE,
    dashboard.busiest_routes: dashboard_sql.BUSIEST_ROUTES,
    fares.price_by_country: fares_sql.PRICE_BY_COUNTRY,
    fares.fare_summary_by_airline: fares_sql.FARE_SUMMARY_BY_AIRLINE,
    fares.fare_summary_by_route: fares_sql.FARE_SUMMARY_BY_ROUTE,
    fares.price_by_stops: fares_sql.PRICE_BY_STOPS,
    fares.cheapest_airline_per_route: fares_sql.CHEAPEST_AIRLINE_PER_ROUTE,
    fares.country_connections: fares_sql.COUNTRY_CONNECTIONS,
    fares.price_outliers: fares_sql.PRICE_OUTLIERS,
    fact.fill_unknown: fact_sql.CLEANED_FLIGHTS,
    fact.scan_table: fact_sql.CLEANED_FLIGHTS,
    fact.register_view: fact_sql.FLIGHTS_PER_ORIGIN_CODE,
    fact.join_origin: fact_sql.FLIGHTS_WITH_ORIGIN,
    fact.join_destination: fact_sql.FLIGHTS_WITH_DESTINATION,
    fact.project_fact: fact_sql.FACT_WITH_TAKE_OFF,
    fact.fact_flights: fact_sql.FACT_FLIGHTS,
    fact.filter_origin: fact_sql.FACT_FROM_ONE_COUNTRY,
    fact.fact_flights_repaired: fact_sql.FACT_FLIGHTS_REPAIRED,
    fact.fact_flights_as_of: fact_sql.FACT_FLIGHTS_AS_OF,
    fact.refresh_fact_after_changes: fact_sql.FACT_AFTER_CHANGES,
    deliveries.append_load: deliveries_sql.COMPLETE_BATCHES,
    deliveries.delivery_audit: deliveries_sql.DELIVERY_AUDIT,
    deliveries.filing_delays: deliveries_sql.FILING_DELAYS,
    fact.airport_history: fact_sql.AIRPORT_HISTORY,
    fact.correction_impact: fact_sql.CORRECTION_IMPACT,
    quality.airline_name_variants: quality_sql.AIRLINE_NAME_VARIANTS,
    fares.airline_price_index: fares_sql.AIRLINE_PRICE_INDEX,
    dashboard.route_turnover: dashboard_sql.ROUTE_TURNOVER,
    quality.check_required: quality_sql.CHECK_REQUIRED,
    quality.profile_columns: quality_sql.PROFILE_COLUMNS,
    quality.fact_reconciliation: quality_sql.FACT_RECONCILIATION,
    quality.orphan_codes: quality_sql.ORPHAN_CODES,
    quality.duplicate_airport_codes: quality_sql.DUPLICATE_AIRPORT_CODES,
    streams.stream_append_load: streams_sql.LINES_WITH_VERDICT,
    streams.stream_fact_flights: streams_sql.FACT_OF_LINES,
    streams.stream_country_dashboard: streams_sql.COUNTRY_PAIR_FARES,
    streams.stream_daily_departures: streams_sql.DAILY_DEPARTURES,
    streams.stream_latest_fare: streams_sql.LATEST_FARES,
    warehouse.reattach_warehouse: warehouse_sql.REATTACHED_TOTALS,
    warehouse.withdraw_deliveries: warehouse_sql.COUNTRY_PAIRS_AROUND_WITHDRAWAL,
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, CASES[query])
