"""Tests comparing the CSV, archive and network queries with brute-force implementations."""

import pytest

from routelake.plans import network, warehouse
from tests import brute_force
from tests.support import read_input_rows


def expected_fewest_legs(folder):
    nodes, edges = brute_force.build_flight_network(folder)
    source_nodes = {
        row[0] for row in read_input_rows(folder, "airports") if row[4] == "Velmora"
    } & nodes
    shortest_paths = brute_force.find_shortest_paths(
        [(src, dst, 1) for src, dst, _ in edges], source_nodes
    )
    return [
        (node, shortest_paths[node][1] if node in shortest_paths else None)
        for node in nodes
    ]


def expected_cheapest_fares(folder):
    nodes, edges = brute_force.build_flight_network(folder)
    priced_edges = [edge for edge in edges if (edge[2] or 0) > 0]
    return [
        (node, *path)
        for node, path in brute_force.find_shortest_paths(
            priced_edges, {"VQX"} & nodes
        ).items()
    ]


def test_hub_rank_matches_reference_pagerank(spark, folder):
    scores = dict(network.airport_hub_rank(spark, folder).collect())
    assert scores == pytest.approx(brute_force.compute_pagerank(folder), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1 if scores else 0)
