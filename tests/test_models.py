"""Tests that evaluate the models on held-out flights."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from routelake.jobs import predictions
from routelake.models.price import PriceModel
from routelake.models.segments import segment_airports
from routelake.models.visits import forecast_country_visits
from routelake.plans import models
from routelake.plans.inputs import read_flights_and_airports, build_traffic_by_period
from routelake.plans.inputs_sql import WITH_FACT
from routelake.schemas import FLIGHTS
from tests.support import (
    assert_rows,
    get_data_dir,
    make_df,
    run_sql,
    read_input_rows,
    table_rows,
)

CUTOFF = date(2024, 1, 1)
HOLDOUT_PREDICATE = "year(flight_ts) >= 2024"


def is_held_out(flight):
    return flight[5] is not None and flight[5].year >= 2024


def test_predicts_positive_price_for_every_holdout_flight(spark, folder):
    predicted_df = models.predict_price(spark, folder)
    assert_rows(
        predicted_df.drop("predicted_price"),
        filter(is_held_out, read_input_rows(folder, "flights")),
    )
    assert all(0 < row.predicted_price < math.inf for row in predicted_df.collect())


def test_price_model_beats_median_baseline_and_can_be_reloaded(
    spark, folders, tmp_path
):
    flights, airports = read_flights_and_airports(spark, folders["generated"])
    predicted_df, errors = predictions.predict_price(
        flights, airports, CUTOFF, str(tmp_path / "a")
    )
    labeled_rows = predicted_df.filter("price > 0").collect()
    assert errors.model == pytest.approx(
        np.mean([abs(math.log(r[6] / r.price)) for r in labeled_rows])
    )
    assert errors.model < 0.75 * errors.baseline

    masked_df = flights.withColumn(
        "price", F.expr(f"if({HOLDOUT_PREDICATE}, NULL, price)")
    )
    masked_predicted_df, _ = predictions.predict_price(
        masked_df, airports, CUTOFF, str(tmp_path / "b")
    )
    assert_rows(masked_predicted_df.drop("price"), predicted_df.drop("price").collect())

    edge_cases_df = make_df(
        spark, FLIGHTS, [(None,) * 6, ("New", "?", "?", 99, 1, datetime(9999, 1, 1))]
    )
    scored_rows = (
        PriceModel(spark, str(tmp_path / "a")).predict(edge_cases_df).collect()
    )
    assert [1 < row.predicted_price < 10_000 for row in scored_rows] == [True, True]


def test_predicts_only_airlines_seen_in_training(spark, folder):
    flights = read_input_rows(folder, "flights")
    predicted_df = models.infer_missing_airline(spark, folder)
    assert_rows(
        predicted_df.drop("predicted_flight"),
        [f for f in flights if f[0] is None or is_held_out(f)],
    )
    training_airlines = {
        f[0] for f in flights if f[5] is not None and not is_held_out(f)
    } - {None}
    assert {row.predicted_flight for row in predicted_df.collect()} <= training_airlines


def test_airline_model_beats_majority_class_baseline(spark, folders):
    flights, _ = read_flights_and_airports(spark, folders["generated"])
    predicted_df, accuracy = predictions.infer_missing_airline(flights, CUTOFF)
    labeled_rows = predicted_df.filter("flight IS NOT NULL").collect()
    assert accuracy.model == pytest.approx(
        np.mean([r.flight == r.predicted_flight for r in labeled_rows])
    )
    assert accuracy.model > accuracy.baseline + 0.25

    masked_df = flights.withColumn(
        "flight", F.expr(f"if({HOLDOUT_PREDICATE}, 'Hidden', flight)")
    )
    masked_predicted_df, _ = predictions.infer_missing_airline(masked_df, CUTOFF)
    assert_rows(
        masked_predicted_df.drop("flight"), predicted_df.drop("flight").collect()
    )


def test_empty_training_set_returns_no_predictions(spark, folders, tmp_path):
    flights, airports = read_flights_and_airports(spark, folders["awkward"])
    early_cutoff = date(2000, 1, 1)
    assert predictions.predict_price(flights, airports, early_cutoff, str(tmp_path))[
        0
    ].isEmpty()
    assert predictions.infer_missing_airline(flights, early_cutoff)[0].isEmpty()


def expected_actuals(folder):
    sql = f"""{WITH_FACT}
        SELECT dest_country, make_date(2024, m, 1),
               count(*) FILTER (year(flight_ts) = 2024 AND month(flight_ts) = m),
               count(*) FILTER (year(flight_ts) BETWEEN 2021 AND 2023) / 36 AS mean
        FROM fact, range(1, 13) months(m) GROUP BY ALL HAVING mean > 0"""
    return table_rows(run_sql(folder, sql))


def test_every_country_gets_twelve_forecasts(spark, folder):
    forecasts_df = models.forecast_country_visits(spark, folder)
    assert_rows(
        forecasts_df.drop("forecast"), [row[:3] for row in expected_actuals(folder)]
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())


@pytest.mark.parametrize(("scale", "bound"), [("sf0.001", 1.2), ("sf0.01", 0.8)])
def test_forecast_error_is_bounded_relative_to_mean_baseline(spark, scale, bound):
    monthly_df = build_traffic_by_period(spark, get_data_dir(scale), "month")
    forecasts_df = forecast_country_visits(monthly_df, 2024)
    error = sum(abs(row.forecast - row.actual) for row in forecasts_df.collect())
    assert error < bound * sum(
        abs(mean - actual) for *_, actual, mean in expected_actuals(get_data_dir(scale))
    )
    train_only_forecasts_df = forecast_country_visits(
        monthly_df.filter(f"NOT {HOLDOUT_PREDICATE}"), 2024
    )
    assert_rows(
        train_only_forecasts_df.drop("actual"), forecasts_df.drop("actual").collect()
    )


def check_segments(spark, folder):
    profiles_sql = f"""{WITH_FACT}
        SELECT origin_iata, count(*), count(DISTINCT dest_iata),
               avg((origin_country <> dest_country)::INT), count(*) FILTER (stops = 0) / count(*)
        FROM fact GROUP BY origin_iata"""
    result_df = models.segment_airports(spark, folder)
    assert_rows(result_df.drop("segment"), table_rows(run_sql(folder, profiles_sql)))
    rows = result_df.collect()
    if not rows:
        return
    points = np.array([(math.log(r[1]), math.log(r[2]), r[3], r[4]) for r in rows])
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0), points.std(axis=0), 1
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(min(6, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in sorted(set(segments))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.98
    assert assigned_sq_distances.sum() <= 0.35 * (points**2).sum()


def test_segments_have_low_within_cluster_variance(spark, folder):
    check_segments(spark, folder)


def test_identical_airports_share_one_segment(spark):
    schema = (
        "origin_iata string, dest_iata string, origin_country string, dest_country string,"
        " stops bigint"
    )
    fact_df = make_df(spark, schema, [(code, "Z", "A", "B", 0) for code in "PQR"])
    assert_rows(segment_airports(fact_df).select("segment"), [(0,)] * 3)


def test_six_distinct_profiles_get_six_segments_despite_duplicates(spark):
    flight_counts = {
        **{f"S{n}": 1 for n in range(300)},
        "A": 2,
        "B": 10**3,
        "C": 10**3 + 1,
    }
    flight_counts.update(D=10**6, E=10**6 + 10**4)
    schema = (
        "origin_iata string, dest_iata string, origin_country string, dest_country string,"
        " stops bigint, flights bigint"
    )
    traffic_df = make_df(
        spark,
        schema,
        [(code, "X", "P", "P", 0, n) for code, n in flight_counts.items()],
    )
    assignments = (
        segment_airports(traffic_df).select("flights", "segment").distinct().collect()
    )
    assert sorted(row.segment for row in assignments) == list(range(6))


def test_clustering_raises_when_not_converged(spark):
    schema = (
        "origin_iata string, dest_iata string, origin_country string, dest_country string,"
        " stops bigint, flights bigint"
    )
    traffic_df = make_df(
        spark, schema, [(f"A{n}", "X", "P", "P", 0, n) for n in range(1, 40)]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_airports(traffic_df, starts=1, max_iterations=1)
