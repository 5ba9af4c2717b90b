"""Prediction, forecasting and segmentation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routelake.jobs import predictions
from routelake.models import segments, visits
from routelake.plans.inputs import (
    fact_rows,
    read_flights_and_airports,
    build_route_traffic,
)
from routelake.scratch import new_scratch_path
from routelake.sources.tables import read_table

# Train/test split: models are trained on earlier years and evaluated from this year onward.
HELD_OUT_YEAR = 2024


def predict_price(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict fares for flights from ``year`` onward, using a model trained on earlier flights."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    model_path = new_scratch_path(spark, "price-model")
    predictions_df, _ = predictions.predict_price(
        flights, airports, date(year, 1, 1), model_path
    )
    return predictions_df


def infer_missing_airline(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the airline for flights that are missing one and for flights from ``year`` onward."""
    flights = read_table(spark, data_dir, "flights")
    predictions_df, _ = predictions.infer_missing_airline(flights, date(year, 1, 1))
    return predictions_df


def forecast_country_visits(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast monthly arrivals per country for ``year`` from the previous three years."""
    return visits.forecast_country_visits(fact_rows(spark, data_dir, "flight_ts"), year)


def segment_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the airports into six segments by traffic profile."""
    return segments.segment_airports(build_route_traffic(spark, data_dir, "stops"))
