"""Predict a flight's airline from its route.

The prediction is the most frequent airline on the route. Unseen routes fall back to the most
frequent airline at the origin, then at the destination, then overall.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from routelake.functions.values import UNKNOWN
from routelake.operators.cleaning import fill_unknown
from routelake.operators.traffic import count_flights
from routelake.scratch import materialize

_ROUTE_COLUMNS = ("orgin", "dept")
_FALLBACK_KEYS = (("orgin", "dept"), ("orgin",), ("dept",))


@dataclass(frozen=True)
class AirlineModel:
    """``leaders`` holds the top airline per (orgin, dept); a null code marks a rollup row."""

    leaders: DataFrame
    most_frequent: str | None

    @classmethod
    def fit(cls, flights: DataFrame) -> "AirlineModel":
        """Fit the model on flights with a non-null airline."""
        counts = fill_unknown(
            count_flights(
                flights.filter("flight IS NOT NULL"), "flight", *_ROUTE_COLUMNS
            )
        )
        grouping_sets = [["flight", *keys] for keys in (*_FALLBACK_KEYS, ())]
        leaders = materialize(
            counts.groupingSets(grouping_sets, "flight", *_ROUTE_COLUMNS)
            .agg(F.sum("flights").alias("flights"))
            .groupBy(*_ROUTE_COLUMNS)
            .agg(F.expr("min_by(flight, struct(-flights, flight)) AS leader"))
        )
        overall = leaders.filter("orgin IS NULL AND dept IS NULL").first()
        return cls(leaders, overall and overall.leader)

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add ``predicted_flight``. Return no rows if the training set was empty."""
        df = flights.limit(0) if self.most_frequent is None else flights
        leader_cols = []
        for keys in _FALLBACK_KEYS:
            leader_col = "_".join(("_leader", *keys))
            level_filter = " AND ".join(
                f"{c} IS {'NOT ' if c in keys else ''}NULL" for c in _ROUTE_COLUMNS
            )
            lookup_df = self.leaders.filter(level_filter).selectExpr(
                f"leader AS {leader_col}",
                *(f"{key} AS {leader_col}_at_{key}" for key in keys),
            )
            join_condition = " AND ".join(
                f"coalesce({c}, '{UNKNOWN}') = {leader_col}_at_{c}" for c in keys
            )
            df = df.join(lookup_df, F.expr(join_condition), "left")
            leader_cols.append(leader_col)
        prediction = F.coalesce(*leader_cols, F.lit(self.most_frequent).cast("string"))
        return df.select(*flights.columns, prediction.alias("predicted_flight"))

    def accuracy(self, predictions: DataFrame) -> Row:
        """Return model and majority-class baseline accuracy on flights with a non-null airline."""
        airline = F.col("flight")
        return predictions.agg(
            F.avg((airline == F.col("predicted_flight")).cast("int")).alias("model"),
            F.avg((airline == F.lit(self.most_frequent)).cast("int")).alias("baseline"),
        ).first()
