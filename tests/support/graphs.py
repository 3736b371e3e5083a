"""Brute-force reference implementations of graph metrics."""

from collections import Counter

import numpy as np


def exact_pagerank(
    nodes: list, weights: dict[tuple, int], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving for the stationary distribution using the dense transition matrix."""
    num_nodes = len(nodes)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transitions.T,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )


def modularity(edges: list[tuple], community_by_node: dict) -> float:
    """Compute Newman's modularity for undirected ``(source, target, weight)`` edges."""
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if community_by_node[source] == community_by_node[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
