"""Forecast one year of monthly arrivals per country.

Each country's series is modelled as mean level times constant yearly growth times a sinusoidal
annual seasonality. Growth and seasonality are fitted by least squares, for all countries in one
aggregation, and shrunk towards zero according to each country's residual variance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.operators.trends import visits_by_month

# Prior standard deviations of the coefficients, as fractions of the level.
_GROWTH_PRIOR_SCALE = 0.10
_SEASONAL_PRIOR_SCALE = 0.25

_MONTHS = range(1, 13)


@dataclass(frozen=True)
class _RegressionTerm:
    """A basis function of ``month``, its sum of squares over the history, and its prior scale."""

    curve: Column
    squares: float
    typical: float


def forecast_country_visits(
    fact: DataFrame, year: int, history_years: int = 3
) -> DataFrame:
    """Forecast each month of ``year`` from the preceding years, alongside the ``actual`` arrivals.

    Months without arrivals count as zero. The actuals are not used in the forecast.
    """
    if history_years < 2:
        raise ValueError("growth can only be measured over two or more years")
    training_years = range(year - history_years, year)
    mean_year = sum(training_years) / len(training_years)
    year_offsets = [training_year - mean_year for training_year in training_years]
    terms = _build_terms(mean_year, year_offsets)
    visits = visits_by_month(fact).filter(
        F.year("month").between(training_years.start, year)
    )
    coefficients_df = _shrink_coefficients(
        _fit_least_squares(visits, terms, training_years), terms, 12 * history_years
    )

    growth, cosine, sine = (F.col(name) * term.curve for name, term in terms.items())
    mean_growth = (
        sum(F.exp(F.col("growth") * offset) for offset in year_offsets) / history_years
    )
    seasonality = F.greatest(F.lit(0.0), 1 + cosine + sine)
    forecast = F.col("level") * F.exp(growth) / mean_growth * seasonality
    return (
        coefficients_df.select("*", F.posexplode("actuals").alias("index", "actual"))
        .withColumn("month", F.make_date(F.lit(year), F.col("index") + 1, F.lit(1)))
        .select("dest_country", "month", "actual", forecast.alias("forecast"))
    )


def _build_terms(
    mean_year: float, year_offsets: list[float]
) -> dict[str, _RegressionTerm]:
    """Build the regression terms. They are orthogonal over whole years, so each is fitted alone."""
    angle = F.pi() * F.month("month") / 6
    seasonal_sum_sq = 6.0 * len(year_offsets)
    growth_sum_sq = 12.0 * sum(offset**2 for offset in year_offsets)
    return {
        "growth": _RegressionTerm(
            F.year("month") - mean_year, growth_sum_sq, _GROWTH_PRIOR_SCALE
        ),
        "cosine": _RegressionTerm(F.cos(angle), seasonal_sum_sq, _SEASONAL_PRIOR_SCALE),
        "sine": _RegressionTerm(F.sin(angle), seasonal_sum_sq, _SEASONAL_PRIOR_SCALE),
    }


def _fit_least_squares(
    visits: DataFrame, terms: dict[str, _RegressionTerm], training_years: range
) -> DataFrame:
    """Return the level, coefficients and forecast-year actuals per country with training data."""
    is_training = F.year("month") < training_years.stop
    training_flights = F.when(is_training, F.col("flights"))
    actuals = (
        F.sum(
            F.when(
                ~is_training & (F.month("month") == month), F.col("flights")
            ).otherwise(0)
        )
        for month in _MONTHS
    )
    return (
        visits.groupBy("dest_country")
        .agg(
            (F.sum(training_flights) / (12 * len(training_years))).alias("level"),
            F.sum(F.pow(training_flights, 2)).alias("squares"),
            *(
                (F.sum(training_flights * t.curve) / t.squares).alias(name)
                for name, t in terms.items()
            ),
            F.array(*actuals).alias("actuals"),
        )
        .filter("level IS NOT NULL")
    )


def _shrink_coefficients(
    coefficients_df: DataFrame, terms: dict[str, _RegressionTerm], num_months: int
) -> DataFrame:
    """Normalise the coefficients by the level and shrink each based on the residual variance."""
    level = F.col("level")
    explained_sum_sq = sum(
        term.squares * F.pow(name, 2) for name, term in terms.items()
    )
    residual_sum_sq = (F.col("squares") - explained_sum_sq) / F.pow(
        level, 2
    ) - num_months
    variance = F.greatest(F.lit(0.0), residual_sum_sq) / (num_months - len(terms) - 1)
    return coefficients_df.withColumn("variance", variance).withColumns(
        {
            name: F.col(name)
            / level
            / (1 + F.col("variance") / (term.squares * term.typical**2))
            for name, term in terms.items()
        }
    )
