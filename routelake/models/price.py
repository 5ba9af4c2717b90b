"""An additive model of log price with geography, airline, stops and time effects.

Each effect is the mean residual after the preceding effects, shrunk towards zero for groups with
few flights. An unseen route therefore falls back to its country pair. The model is stored as a
directory of small Parquet tables, so it is fitted with aggregations and applied with joins.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from routelake.functions.values import UNKNOWN
from routelake.operators.cleaning import fill_unknown
from routelake.scratch import materialize
from routelake.sources.paths import escape_glob


@dataclass(frozen=True)
class _Factor:
    """An effect's input columns and prior weight: the flight count at which it shrinks by half."""

    name: str
    inputs: tuple[str, ...]
    prior_flights: int


# Listed in fitting order: distance explains the most, and stops are only comparable within a route.
_FACTORS = (
    _Factor("countries", ("_country_a", "_country_b"), 1),
    _Factor("route", ("_orgin", "_dept"), 1),
    _Factor("airline", ("_flight",), 5),
    _Factor("stops", ("_stops",), 5),
)

# Schemas of the tables that make up a saved model.
_SCHEMAS = {
    "airports": "iata string, country string",
    "countries": "_country_a string, _country_b string, _effect double",
    "route": "_orgin string, _dept string, _effect double",
    "airline": "_flight string, _effect double",
    "stops": "_stops bigint, _effect double",
    "summary": "intercept double, mean_year double, yearly_drift double",
}


@dataclass(frozen=True)
class PriceModel:
    """A fitted model, stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def fit(cls, flights: DataFrame, airports: DataFrame, path: str) -> "PriceModel":
        """Fit on flights with a positive price and a timestamp; ``path`` must not exist yet.

        The flights are scanned once and aggregated by feature values; fitting uses the aggregates.
        """
        model = cls(flights.sparkSession, path)
        model._write(
            fill_unknown(airports).groupBy("iata").agg(F.min("country")), "airports"
        )
        aggregated_df = (
            _with_features(flights.filter("price > 0 AND flight_ts IS NOT NULL"))
            .groupBy("_orgin", "_dept", "_flight", "_stops", "_year")
            .agg(F.count("*").alias("flights"), F.avg(F.ln("price")).alias("log_price"))
        )
        train_df = materialize(model._with_countries(aggregated_df))
        means = train_df.agg(
            _smoothed_mean("log_price"), _smoothed_mean("_year")
        ).first()
        intercept, mean_year = (F.lit(mean).cast("double") for mean in means)

        train_df = train_df.withColumns(
            {"_explained": intercept, "years": F.col("_year") - mean_year}
        )
        for factor in _FACTORS:
            effect = _smoothed_mean("log_price - _explained", factor.prior_flights)
            model._write(train_df.groupBy(*factor.inputs).agg(effect), factor.name)
            train_df = model._add_effect(train_df, factor)
        drift = F.try_divide(
            _smoothed_mean("years * (log_price - _explained)"),
            _smoothed_mean("years * years"),
        )
        model._write(
            train_df.agg(intercept, mean_year, F.coalesce(drift, F.lit(0.0))), "summary"
        )
        return model

    def predict(self, flights: DataFrame, drift_years: float = 5.0) -> DataFrame:
        """Add ``predicted_price``. Return no rows if the training set was empty.

        The yearly price drift is extrapolated at most ``drift_years`` from the mean training
        year, so that a mistyped date cannot produce an extreme price.
        """
        summary = self._read("summary").first()
        if summary.intercept is None:
            return flights.limit(0).withColumn(
                "predicted_price", F.lit(None).cast("double")
            )
        year_offset = F.coalesce(F.col("_year") - summary.mean_year, F.lit(0))
        clamped_offset = F.greatest(
            F.lit(-drift_years), F.least(year_offset, F.lit(drift_years))
        )
        base_log_price = summary.intercept + summary.yearly_drift * clamped_offset
        df = self._with_countries(_with_features(flights)).withColumn(
            "_explained", base_log_price
        )
        for factor in _FACTORS:
            df = self._add_effect(df, factor)
        return df.select(*flights.columns, F.exp("_explained").alias("predicted_price"))

    def _with_countries(self, df: DataFrame) -> DataFrame:
        """Add the route's two countries in sorted order, since distance is symmetric."""
        countries = self._read("airports")
        return (
            df.join(countries.toDF("_orgin", "_from"), "_orgin", "left")
            .join(countries.toDF("_dept", "_to"), "_dept", "left")
            .na.fill("", ["_from", "_to"])
            .selectExpr(
                "*", "least(_from, _to) _country_a", "greatest(_from, _to) _country_b"
            )
            .drop("_from", "_to")
        )

    def _add_effect(self, df: DataFrame, factor: _Factor) -> DataFrame:
        return (
            df.join(self._read(factor.name), list(factor.inputs), "left")
            .withColumn("_explained", F.expr("_explained + coalesce(_effect, 0D)"))
            .drop("_effect")
        )

    def _write(self, df: DataFrame, table_name: str) -> None:
        column_names = (column.split()[0] for column in _SCHEMAS[table_name].split(","))
        df.toDF(*column_names).write.parquet(f"{self.path}/{table_name}")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            escape_glob(f"{self.path}/{table_name}")
        )


def compute_price_errors(predictions: DataFrame, train_df: DataFrame) -> Row:
    """Return the mean absolute log error of the model and of a training-median baseline."""
    median = (
        train_df.filter("price > 0")
        .agg(F.percentile_approx("price", 0.5, 1000))
        .first()[0]
    )

    def mean_abs_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.ln(prediction / F.col("price"))))

    return (
        predictions.filter("price > 0")
        .agg(
            mean_abs_log_error(F.col("predicted_price")).alias("model"),
            mean_abs_log_error(F.lit(median)).alias("baseline"),
        )
        .first()
    )


def _smoothed_mean(value_expr: str, prior_flights: int = 0) -> Column:
    """Return the flight-weighted mean, smoothed with ``prior_flights`` pseudo-observations of 0."""
    return F.expr(f"sum(flights * ({value_expr})) / (sum(flights) + {prior_flights})")


def _with_features(flights: DataFrame) -> DataFrame:
    """Add the feature columns, treating a missing categorical value as its own category."""
    return flights.selectExpr(
        "*",
        *(
            f"coalesce({name}, '{UNKNOWN}') AS _{name}"
            for name in ("flight", "orgin", "dept")
        ),
        "coalesce(bigint(stops), -1) AS _stops",
        "year(flight_ts) AS _year",
    )
