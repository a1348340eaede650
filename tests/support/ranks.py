"""Reference PageRank implementation that solves the linear system directly."""

import numpy as np


def compute_exact_ranks(
    edges: list[tuple[int, int, int]], damping: float
) -> dict[int, float]:
    node_index = {
        node: n
        for n, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    num_nodes = len(node_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        adjacency[node_index[dst], node_index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(num_nodes) - damping * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, ranks))
