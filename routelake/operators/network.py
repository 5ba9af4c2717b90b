"""Graph algorithms on the route network: connected components, shortest paths and PageRank.

Nodes are the codes in the airports table. Flights are scanned once and aggregated to one link per
directed route. The algorithms then propagate node values along the links in Pregel-style
supersteps, checkpointing the values to shared storage every few steps.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.scratch import checkpoint, materialize

# Node values use a broadcast join up to this size and a shuffle join above it.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_NODE = 64

# Hubs with more incoming links than this are salted across multiple partitions.
LINKS_PER_PARTITION = 1_000_000
_STEPS = 6


@dataclass(frozen=True)
class RouteNetwork:
    """Route graph of ``nodes`` (iata) and directed ``links`` (orgin, dept, flights, min_price)."""

    nodes: DataFrame
    links: DataFrame
    node_bytes: int
    link_count: int

    @classmethod
    def build(cls, flights: DataFrame, airports: DataFrame) -> "RouteNetwork":
        """Build the graph, excluding self-loops and unmatched codes; ``min_price`` uses positive fares."""
        airport_codes = airports.select("iata").filter("iata IS NOT NULL")
        node_bytes_expr = (
            f"coalesce(sum(2 * octet_length(iata) + {_BYTES_PER_NODE}), 0)"
        )
        nodes, node_metrics = checkpoint(
            airport_codes.distinct(), bytes=node_bytes_expr
        )
        links, link_metrics = checkpoint(
            flights.groupBy("orgin", "dept")
            .agg(
                F.count("*").alias("flights"),
                F.expr("min(if(price > 0, price, NULL)) min_price"),
            )
            .filter("orgin != dept")
            .join(airport_codes, F.expr("orgin = iata"), "left_semi")
            .join(airport_codes, F.expr("dept = iata"), "left_semi"),
            count="count(*)",
        )
        return cls(nodes, links, node_metrics["bytes"], link_metrics["count"])

    def per_node(self, node_values: DataFrame) -> DataFrame:
        """Add a broadcast hint if the node set is small enough. Expects at most one narrow row per node."""
        return (
            F.broadcast(node_values)
            if self.node_bytes <= MAX_BROADCAST_BYTES
            else node_values
        )

    def by_destination(self, links: DataFrame) -> DataFrame:
        """Repartition links by ``dept``, salting skewed hubs with a hash of the origin."""
        num_partitions = 2 + self.link_count // LINKS_PER_PARTITION
        if self.link_count > LINKS_PER_PARTITION:
            num_salts = F.ceil(F.count("*") / LINKS_PER_PARTITION).alias("parts")
            skewed_hubs = materialize(
                links.groupBy("dept").agg(num_salts).filter("parts > 1")
            )
            if not skewed_hubs.isEmpty():
                salt = F.pmod(F.xxhash64("orgin"), "parts")
                salted = links.join(skewed_hubs, "dept", "left").repartition(
                    num_partitions, "dept", salt
                )
                return salted.select(links.columns)
        return links.repartition(num_partitions, "dept")

    @contextmanager
    def stepper(self, links: DataFrame, *aggregates: str) -> Iterator[Callable]:
        """Yield a function that runs ``_STEPS`` supersteps on node values keyed by ``iata``.

        In each superstep, a node aggregates its incoming links joined to their origins' values.
        Each node also gets a self-loop with all other columns set to 0. Links are cached and
        partitioned by destination, so a superstep with broadcast values needs no shuffle. The
        exception is a salted hub, which requires a shuffle to merge the partial aggregates.
        """
        self_loops = self.nodes.selectExpr(
            "iata", "iata", *["0"] * (len(links.columns) - 2)
        )
        cached_links = self.by_destination(links.union(self_loops)).persist()
        join_condition = F.expr("orgin = iata")
        group_key = F.expr("dept AS iata")
        agg_exprs = [F.expr(aggregate) for aggregate in aggregates]

        def run_supersteps(node_values: DataFrame) -> DataFrame:
            for _ in range(_STEPS):
                messages = cached_links.join(self.per_node(node_values), join_condition)
                node_values = messages.groupBy(group_key).agg(*agg_exprs)
            return node_values

        try:
            yield run_supersteps
        finally:
            cached_links.unpersist()


def connected_components(network: RouteNetwork) -> DataFrame:
    """Find the weakly connected components, labeling each with its smallest airport code.

    Uses randomized contraction: each node merges into the node with the lowest hash within a few
    hops, and the process repeats on the contracted graph. A long chain takes O(log n) iterations.
    """
    membership = network.nodes.selectExpr("iata", "iata AS node")
    edges = network.links.select("orgin", "dept")
    edge_count = network.link_count
    for salt in itertools.count():
        if not edge_count:
            break
        undirected_edges = edges.union(edges.select("dept", "orgin"))
        labels = network.nodes.selectExpr(
            "iata", f"struct(xxhash64({salt}, iata), iata) AS label"
        )
        with network.stepper(undirected_edges, "min(label) AS label") as run_supersteps:
            node_mapping, _ = checkpoint(
                run_supersteps(labels).selectExpr("iata", "label.iata")
            )
        node_mapping = network.per_node(node_mapping)
        edges, metrics = checkpoint(
            edges.join(node_mapping.toDF("orgin", "a"), "orgin")
            .join(node_mapping.toDF("dept", "b"), "dept")
            .filter("a != b")
            .selectExpr("least(a, b) AS orgin", "greatest(a, b) AS dept")
            .distinct(),
            edges="count(*)",
        )
        edge_count = metrics["edges"]
        membership = membership.join(node_mapping.toDF("node", "a"), "node").selectExpr(
            "iata", "a AS node"
        )
    components = membership.groupBy("node").agg(
        F.min("iata").alias("component"), F.count("*").alias("airports")
    )
    return membership.join(network.per_node(components), "node").drop("node")


def fewest_legs(network: RouteNetwork, starts: DataFrame) -> DataFrame:
    """Return the minimum number of legs from any start airport to each airport; null if unreachable."""
    paths = _shortest_paths(
        network, network.links.selectExpr("orgin", "dept", "0L cost"), starts
    )
    return network.nodes.join(
        network.per_node(paths.select("iata", "legs")), "iata", "left"
    )


def cheapest_fares(network: RouteNetwork, starts: DataFrame) -> DataFrame:
    """Return the lowest total fare from any start to each reachable airport; ties go to fewer legs."""
    priced_links = network.links.filter("min_price > 0").selectExpr(
        "orgin", "dept", "min_price AS cost"
    )
    return _shortest_paths(network, priced_links, starts).withColumnRenamed(
        "cost", "total_price"
    )


def hub_rank(
    network: RouteNetwork, damping: float = 0.85, tolerance: float = 2e-5
) -> DataFrame:
    """Compute each airport's PageRank, weighting links by flight count.

    Iterates until no score's relative change in one step exceeds ``tolerance``. Dangling nodes
    (airports without departures) redistribute their score uniformly, as teleportation does. Both
    only scale the solution, so that mass is omitted while iterating and restored by normalizing.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    departures = network.links.groupBy("orgin").agg(
        F.sum("flights").alias("departures")
    )
    weighted_links = network.links.join(
        network.per_node(departures), "orgin"
    ).selectExpr("orgin", "dept", "flights / departures AS share")
    score_expr = f"{1 - damping!r}D + {damping!r}D * sum(share * score) AS score"
    previous_score_expr = "max(if(orgin = dept, score, NULL)) AS previous"
    scores = network.nodes.selectExpr("iata", "1D AS score")
    with network.stepper(
        weighted_links, score_expr, previous_score_expr
    ) as run_supersteps:
        for iteration in itertools.count(1):
            previous_scores = scores
            scores, metrics = checkpoint(
                run_supersteps(previous_scores),
                settled=f"count_if(abs(score - previous) > {tolerance!r}D * score) = 0",
                total="sum(score)",
            )
            if metrics["settled"]:
                return scores.select(
                    "iata", (F.col("score") / metrics["total"]).alias("score")
                )
            if iteration == 2:
                scores = _extrapolate_scores(
                    network, scores, previous_scores, damping**_STEPS
                )


def _extrapolate_scores(
    network: RouteNetwork, scores: DataFrame, previous_scores: DataFrame, decay: float
) -> DataFrame:
    """Speed up convergence by removing the slowest error term, which scales by ``decay`` per iteration.

    This is the power extrapolation of Haveliwala, Kamvar, Klein, Manning and Golub (2003).
    """
    previous = network.per_node(previous_scores.selectExpr("iata", "score AS before"))
    extrapolated_expr = f"(score - {decay!r}D * before) / {1 - decay!r}D AS score"
    return scores.join(previous, "iata").selectExpr("iata", extrapolated_expr)


def _shortest_paths(
    network: RouteNetwork, links: DataFrame, starts: DataFrame
) -> DataFrame:
    """Run multi-source Bellman-Ford on (cost, legs) until no path improves."""
    # The self-loop (moved = 0) wins ties, so a path is replaced only by a strictly better one.
    best_path_expr = "min(struct(path.cost + cost AS cost, path.legs + legs AS legs, legs AS moved)) AS path"
    paths = network.nodes.join(starts, "iata", "left_semi").selectExpr(
        "iata", "struct(0L AS cost, 0 AS legs) AS path"
    )
    with network.stepper(
        links.selectExpr("*", "1 AS legs"), best_path_expr
    ) as run_supersteps:
        while True:
            paths, metrics = checkpoint(
                run_supersteps(paths), improved="count_if(path.moved = 1)"
            )
            if not metrics["improved"]:
                return paths.select("iata", "path.cost", "path.legs")
