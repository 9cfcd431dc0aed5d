import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.analytics.network import (
    compute_earliest_arrivals,
    compute_min_rides,
    stop_importance,
)
from kerbside.cleaning.arrivals import get_final_arrivals
from kerbside.cleaning.sql import HOPS
from kerbside.frames import create_local_df
from kerbside.operators.graphs import connected_components, pagerank
from tests.support.compare import rows_of, run_sql
from tests.support.rows import NOON, create_input_df, minutes, prediction


def exact_pagerank(weights: Counter) -> dict:
    """Compute reference PageRank scores as the stationary distribution of the dense transition matrix."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0], strict=True)
    )


def test_connected_components_finds_long_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    components = defaultdict(list)
    labels_df = connected_components(
        create_local_df(spark, "source int, target int", edges)
    )
    for node, label in rows_of(labels_df, "node", "label"):
        components[label].append(node)
    assert sorted(components.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [5000],
    ]


def test_pagerank_is_within_one_percent_with_dangling_nodes_and_cycles(spark):
    weights = Counter(
        {(n, n + 1): 1 for n in range(12)}
        | {(3, 20): 5, (20, 21): 1, (21, 20): 2, (30, 30): 1}
    )
    edges_df = create_local_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    scores = dict(pagerank(edges_df).collect())
    assert scores == pytest.approx(exact_pagerank(weights), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_stop_importance_matches_pagerank_of_hop_graph(spark, odd_dir):
    hops = Counter(
        (hop["from_station_id"], hop["to_station_id"])
        for hop in run_sql(HOPS, odd_dir).to_pylist()
    )
    stops = stop_importance(spark, odd_dir).collect()
    assert {stop.station_id: stop.score for stop in stops} == pytest.approx(
        exact_pagerank(hops), rel=0.01
    )
    out_degrees = Counter(origin for origin, _ in hops.elements())
    assert Counter({stop.station_id: stop.hops_out for stop in stops}) == out_degrees


def test_stop_importance_is_empty_without_hops(spark, empty_dir):
    assert stop_importance(spark, empty_dir).isEmpty()


def test_min_rides_counts_lines_not_stops(spark):
    station_lines = [
        (f"S{stop}", f"L{line}")
        for line in range(4)
        for stop in range(2 * line, 2 * line + 3)
    ] + [("far", None)]
    rides_df = compute_min_rides(
        create_local_df(spark, "station_id string, line_id string", station_lines), "S0"
    )
    assert [count for _, count in rows_of(rides_df)] == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        None,
    ]


def test_earliest_arrivals_use_faster_transfers_and_exclude_missed_connections(spark):
    trips = {
        "slow": {"A": 0, "B": 5, "C": 24, "D": 40},
        "fast": {"B": 5, "D": 15},
        "onward": {"D": 20, "E": 25},
        "gone": {"D": 14, "F": 16},
    }
    calls = [
        prediction(
            f"{line_id}-{stop_id}",
            minutes(arrival_minute),
            naptan_id=stop_id,
            line_id=line_id,
        )
        for line_id, stops in trips.items()
        for stop_id, arrival_minute in stops.items()
    ]
    arrivals_df = compute_earliest_arrivals(
        get_final_arrivals(create_input_df(spark, "arrival_feed", calls)), "A", NOON
    )
    assert dict(rows_of(arrivals_df, "station_id", "travel_seconds")) == {
        "A": 0,
        "B": 300,
        "C": 1440,
        "D": 900,
        "E": 1500,
    }
