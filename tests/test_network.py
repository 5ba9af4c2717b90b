"""Tests for the graph algorithms on worst-case topologies."""

import pytest
from pyspark.sql import functions as F

from routelake.operators import network
from routelake.plans import network as plans
from routelake.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows, write_tables


def write_network_tables(tmp_path, edges):
    codes = {code for edge in edges for code in edge[:2]}
    return write_tables(
        tmp_path,
        {
            "airports": [(code, None, None, None, None) for code in codes],
            "flights": [(None, src, dst, 0, price, None) for src, dst, price in edges],
        },
    )


def make_chain_edges(length):
    return [(f"N{n:04}", f"N{n + 1:04}", 1) for n in range(length)]


def test_connected_components_converge_quickly_on_long_sorted_chain(
    spark, tmp_path, monkeypatch
):
    folder = write_network_tables(tmp_path, [*make_chain_edges(1000), ("B", "A", 1)])
    checkpoint_calls = []
    original_checkpoint = network.checkpoint
    monkeypatch.setattr(
        network,
        "checkpoint",
        lambda *args, **kwargs: checkpoint_calls.append(1)
        or original_checkpoint(*args, **kwargs),
    )
    assert_rows(
        plans.route_network_components(spark, folder),
        brute_force.find_connected_components(folder),
    )
    assert len(checkpoint_calls) < 20


@pytest.mark.parametrize("broadcast_bytes", [network.MAX_BROADCAST_BYTES, 0])
def test_cheapest_fare_prefers_lower_cost_over_fewer_hops(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(network, "MAX_BROADCAST_BYTES", broadcast_bytes)
    shortcuts = [("N0000", "N0013", 14), ("N0000", "N0002", 2), ("N0000", "N0009", 0)]
    edges = [*make_chain_edges(14), *shortcuts, ("X", "N0000", 1)]
    fares_df = plans.cheapest_fare_from_hub(
        spark, write_network_tables(tmp_path, edges), hub="N0000"
    )
    assert_rows(fares_df, [(f"N{n:04}", n, n if n < 2 else n - 1) for n in range(15)])


def test_hub_rank_converges_on_cycles_and_stars(spark, tmp_path):
    ring = [(f"R{n}", f"R{(n + 1) % 5}", 1) for n in range(5)]
    star = [
        edge for n in range(20) for edge in (("HUB", f"S{n}", 1), (f"S{n}", "HUB", 1))
    ]
    feeders = [(f"F{n}", "R0", 1) for n in range(30)]
    folder = write_network_tables(
        tmp_path, [*ring, *star, *feeders, *make_chain_edges(20)]
    )
    scores = dict(plans.airport_hub_rank(spark, folder).collect())
    assert scores == pytest.approx(brute_force.compute_pagerank(folder), rel=5e-4)


def test_high_degree_hub_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(network, "LINKS_PER_PARTITION", 100)
    star = [
        edge
        for n in range(600)
        for edge in (("HUB", f"S{n}", n + 1), (f"S{n}", "HUB", 1))
    ]
    folder = write_network_tables(tmp_path, [*star, *make_chain_edges(3)])
    tables = (read_table(spark, folder, name) for name in ("flights", "airports"))
    graph = network.RouteNetwork.build(*tables)
    inbound_df = graph.by_destination(graph.links).withColumn(
        "part", F.spark_partition_id()
    )
    partition_counts_df = inbound_df.filter("dept = 'HUB'").groupBy("part").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 300

    assert_rows(
        network.connected_components(graph),
        brute_force.find_connected_components(folder),
    )
    expected_fares = [
        ("S0", 0, 0),
        ("HUB", 1, 1),
        *((f"S{n}", n + 2, 2) for n in range(1, 600)),
    ]
    assert_rows(plans.cheapest_fare_from_hub(spark, folder, hub="S0"), expected_fares)
