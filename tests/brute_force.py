"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import json
import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def page_rank(weights: dict, iterations: int) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


def shortest_paths(weights: dict) -> list[tuple]:
    """Return all shortest paths as ``(source, target, cost, hops)`` using Bellman-Ford."""
    paths = []
    for start in {source for source, _ in weights}:
        best, changed = {start: (0, 0)}, True
        while changed:
            changed = False
            for (source, target), weight in weights.items():
                if source in best:
                    candidate = (best[source][0] + weight, best[source][1] + 1)
                    if candidate < best.get(target, (math.inf,)):
                        best[target], changed = candidate, True
        paths += [
            (start, target, *metrics)
            for target, metrics in best.items()
            if target != start
        ]
    return paths


def modularity(weights: dict, labels: dict) -> float:
    total = sum(weights.values())
    internal_weight = 0
    degrees = Counter()
    for (a, b), weight in weights.items():
        internal_weight += weight * (labels.get(a) == labels.get(b))
        degrees[labels.get(a)] += weight
        degrees[labels.get(b)] += weight
    return internal_weight / total - sum(
        (degree / 2 / total) ** 2 for degree in degrees.values()
    )


def best_neighbor_modularity(weights: dict, labels: dict) -> float:
    """Return the highest modularity reachable by moving one node or merging two communities."""
    communities = set(labels.values())
    moves = (
        labels | {node: community} for node, community in product(labels, communities)
    )
    merges = (
        {node: target if label == source else label for node, label in labels.items()}
        for target, source in product(communities, communities)
    )
    return max(modularity(weights, candidate) for candidate in (*moves, *merges))


def assert_clusters_converged(rows: list[tuple], tolerance: float) -> None:
    """Assert that each ``(vector, cluster, distance)`` row has the correct distance to its
    centroid and that no other centroid is closer by more than ``tolerance``."""
    members = defaultdict(list)
    for vector, cluster, _ in rows:
        members[cluster].append(vector)
    centroids = {
        cluster: np.mean(vectors, axis=0) for cluster, vectors in members.items()
    }
    for vector, cluster, distance in rows:
        assert distance == pytest.approx(
            math.dist(vector, centroids[cluster]), abs=1e-9
        )
        assert (
            distance
            <= min(math.dist(vector, c) for c in centroids.values()) + tolerance
        )


def pages(responses: list[dict]) -> dict:
    """Return the first valid response per ``(load_id, url)``, with its parsed ``elements``."""
    pages_by_key = {}
    for response in sorted(
        responses, key=lambda row: (row["load_id"], row["response_id"])
    ):
        try:
            elements = json.loads(response["body"] or "")
        except ValueError:
            continue
        if response["status"] == 200 and isinstance(elements, list):
            page = response | {"elements": elements}
            pages_by_key.setdefault((response["load_id"], response["url"]), page)
    return pages_by_key


def records(responses: list[dict]) -> list[tuple[dict, int, dict]]:
    """Return ``(response, index, record)`` tuples ordered by load, response and array index."""
    return [
        (page, index, element)
        for page in pages(responses).values()
        for index, element in enumerate(page["elements"])
        if isinstance(element, dict)
    ]
