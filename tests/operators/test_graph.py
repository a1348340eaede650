"""Test the graph algorithms against dense-matrix reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from starhouse.operators.components import (
    connected_components,
    strongly_connected_components,
)
from starhouse.operators.page_rank import page_rank
from tests.support.compare import to_sorted_rows
from tests.support.ranks import compute_exact_ranks


def components(edges):
    """Return each node with the minimum node ID and size of its strongly connected component."""
    nodes = np.unique(edges)
    reachability = np.eye(len(nodes), dtype=np.float32)
    reachability[tuple(np.searchsorted(nodes, edges).T)] = 1
    for _ in range(len(nodes).bit_length()):
        reachability = np.sign(reachability @ reachability)
    return [
        (node, nodes[row > 0].min(), row.sum())
        for node, row in zip(nodes, reachability * reachability.T)
    ]


@pytest.fixture(scope="module")
def links():
    """Return an edge list that covers several graph topologies.

    Includes a cycle, a path, a bidirectional path, a chain of 2-cycles, a star, a random subgraph,
    a self-loop and duplicate edges.
    """
    rng = random.Random(3)
    node_ids = iter(rng.sample(range(1, 2**40), 700))

    def new_nodes(count):
        return [next(node_ids) for _ in range(count)]

    cycle, path, pairs, (hub, self_loop_node), random_nodes = (
        new_nodes(150),
        new_nodes(80),
        [new_nodes(2) for _ in range(6)],
        new_nodes(2),
        new_nodes(60),
    )
    return [
        *pairwise(cycle + cycle[:1]),
        *pairwise(path),
        *[edge for a, b in pairwise(new_nodes(120)) for edge in ((a, b), (b, a))],
        *[edge for a, b in pairs for edge in ((a, b), (b, a), (a, b))],
        *[(first[0], second[1]) for first, second in pairwise(pairs)],
        *[(spoke, hub) for spoke in new_nodes(200)],
        *[(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(90)],
        (self_loop_node, self_loop_node),
    ]


def test_connected_components(spark, links):
    result_df = connected_components(
        spark.createDataFrame(links, "src bigint, dst bigint")
    )
    assert to_sorted_rows(result_df) == components(
        links + [edge[::-1] for edge in links]
    )


def test_strongly_connected_components(spark, links):
    result_df = strongly_connected_components(
        spark.createDataFrame(links, "src bigint, dst bigint")
    )
    assert to_sorted_rows(result_df) == [row for row in components(links) if row[2] > 1]


def test_strongly_connected_components_of_random_graph_with_low_search_step_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("starhouse.operators.components.FIRST_SEARCH_STEPS", 1)
    rng = random.Random(11)
    edges = [(node, node + rng.randint(-4, 4)) for node in range(400) for _ in range(2)]
    result_df = strongly_connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert to_sorted_rows(result_df) == [row for row in components(edges) if row[2] > 1]


def test_page_rank(spark, links):
    weighted_edges = [(src, dst, 1 + (src + dst) % 5) for src, dst in set(links)]
    result_df = page_rank(
        spark.createDataFrame(weighted_edges, "src bigint, dst bigint, weight bigint"),
        damping=0.5,
    )
    assert dict(to_sorted_rows(result_df, "node", "rank")) == pytest.approx(
        compute_exact_ranks(weighted_edges, 0.5), rel=1e-7
    )
