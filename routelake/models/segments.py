"""Cluster airports into traffic segments, such as international hubs and domestic feeders."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.traffic import count_flights
from routelake.scratch import checkpoint

_FEATURES = ("ln(flights)", "ln(destinations)", "international_share", "nonstop_share")


def build_airport_profiles(fact: DataFrame) -> DataFrame:
    """Return flight and destination counts and international and nonstop shares per origin."""
    is_international = F.expr("origin_country != dest_country AS international")
    is_nonstop = F.expr("stops <=> 0 AS nonstop")
    return (
        count_flights(fact, "origin_iata", "dest_iata", is_international, is_nonstop)
        .groupBy("origin_iata")
        .agg(
            F.expr("sum(flights) AS flights"),
            F.expr("count(DISTINCT dest_iata) AS destinations"),
            F.expr(
                "sum(if(international, flights, 0L)) / sum(flights) AS international_share"
            ),
            F.expr("sum(if(nonstop, flights, 0L)) / sum(flights) AS nonstop_share"),
        )
    )


def segment_airports(
    fact: DataFrame, num_segments: int = 6, starts: int = 3, max_iterations: int = 300
) -> DataFrame:
    """Return the airport profiles with a ``segment`` from k-means on standardised features.

    Fits ``starts`` random initialisations in parallel and keeps the model with the lowest training
    cost. Raises ``RuntimeError`` if that model has not converged within ``max_iterations``.
    """
    stat_exprs = {
        f"{aggregate}_{i}": f"{aggregate}({feature})"
        for i, feature in enumerate(_FEATURES)
        for aggregate in ("avg", "stddev_pop", "min", "max")
    }
    profiles, stats = checkpoint(build_airport_profiles(fact), **stat_exprs)
    non_constant_indexes = [
        i for i in range(len(_FEATURES)) if stats[f"min_{i}"] != stats[f"max_{i}"]
    ]
    if not non_constant_indexes:
        return profiles.withColumn("segment", F.lit(0))
    standardised = (
        (F.expr(_FEATURES[i]) - stats[f"avg_{i}"]) / stats[f"stddev_pop_{i}"]
        for i in non_constant_indexes
    )
    features = array_to_vector(F.array(*standardised))
    features_df = profiles.withColumn("features", features)

    @inheritable_thread_target(fact.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # One initialisation step per segment uses all segments even with few distinct profiles.
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=max_iterations
        )
        return kmeans.setPredictionCol("segment").fit(features_df)

    with ThreadPoolExecutor(starts) as pool:
        models = list(pool.map(fit, range(starts)))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        raise RuntimeError(f"k-means did not settle within {max_iterations} iterations")
    return best_model.transform(features_df).drop("features")
