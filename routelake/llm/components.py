"""Distributed connected components for arbitrarily large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.llm.workspace import TempWorkspace


def connected_components(edges: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest id in its ``component``.

    The smallest node of each component is omitted from the output. Alternates large-star and
    small-star steps (Kiveris et al., 2014), so even long chains converge in a few iterations. A
    node's neighbours are only ever aggregated to their minimum, never collected into a list.
    """
    high, low = F.col("high"), F.col("low")
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = edges.filter(high > low)
    while True:
        edges = workspace.store(edges.distinct())
        endpoints = F.array(
            F.struct(high.alias("node"), low.alias("least"), F.lit(1).alias("above")),
            F.struct(low.alias("node"), low.alias("least"), F.lit(0).alias("above")),
        )
        node_stats = workspace.store(
            edges.select(F.inline(endpoints))
            .groupBy("node")
            .agg(
                F.min("least").alias("least"),
                F.max("above").alias("above"),
                F.count("*").alias("n"),
            )
        )
        if node_stats.filter("above = 1 AND n > 1").isEmpty():
            return edges.select(high.alias("node"), low.alias("component"))

        large_star = edges.join(node_stats, low == F.col("node")).select(
            high, F.col("least").alias("low")
        )
        large_star = workspace.store(large_star)
        min_neighbours = workspace.store(
            large_star.groupBy("high").agg(F.min("low").alias("least"))
        )
        edges = (
            large_star.join(min_neighbours, "high")
            .select(
                F.when(low == F.col("least"), high).otherwise(low).alias("high"),
                "least",
            )
            .withColumnRenamed("least", "low")
        )
