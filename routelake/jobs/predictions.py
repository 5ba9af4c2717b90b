"""Train, score and evaluate flight models using a time-based train/test split."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from routelake.models.airline import AirlineModel
from routelake.models.price import PriceModel, compute_price_errors
from routelake.reporting import log
from routelake.scratch import materialize


def predict_price(
    flights: DataFrame, airports: DataFrame, cutoff: date, model_path: str
) -> tuple[DataFrame, Row]:
    """Train a fare model on flights before ``cutoff`` and predict fares from ``cutoff`` onward.

    The model is saved to ``model_path``. Returns the predictions and the held-out errors of the
    ``model`` and the ``baseline``. Flights are scored only once; the errors are computed from the
    materialized predictions.
    """
    train_df = flights.filter(_is_before_cutoff(cutoff))
    model = PriceModel.fit(train_df, airports, model_path)
    predictions = materialize(model.predict(flights.filter(~_is_before_cutoff(cutoff))))
    errors = compute_price_errors(predictions, train_df)
    log.info(
        "held-out mean absolute log error: %s, against %s for the median fare", *errors
    )
    return predictions, errors


def infer_missing_airline(flights: DataFrame, cutoff: date) -> tuple[DataFrame, Row]:
    """Predict the airline where it is missing and, for evaluation, from ``cutoff`` onward.

    Returns the predictions and the held-out accuracy of the ``model`` and the ``baseline``.
    """
    model = AirlineModel.fit(flights.filter(_is_before_cutoff(cutoff)))
    predictions = model.predict(
        flights.filter(F.isnull("flight") | ~_is_before_cutoff(cutoff))
    )
    accuracy = model.accuracy(predictions)
    log.info("held-out accuracy: %s, against %s for the biggest airline", *accuracy)
    return predictions, accuracy


def _is_before_cutoff(cutoff: date) -> Column:
    return F.expr(f"flight_ts < TIMESTAMP_NTZ '{cutoff.isoformat()} 00:00:00'")
