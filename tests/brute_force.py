"""Brute-force reference implementations that follow each algorithm's definition directly."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            groups[key].add(value)
    return groups


def count_overlaps(links, min_common):
    node_items = group_by_key(links)
    counts = (
        (a, b, len(node_items[a] & node_items[b]))
        for a, b in combinations(sorted(node_items), 2)
    )
    return [row for row in counts if row[2] >= min_common]


def itemsets(rows, support):
    counts = Counter(
        subset
        for items in group_by_key(rows).values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return {items: count for items, count in counts.items() if count >= support}


def build_adjacency(edges):
    return group_by_key([*edges, *[(b, a) for a, b in edges]])


def shortest_paths_from(adjacency, root):
    """Return the distance, shortest-path count and parents of each reachable vertex."""
    paths, frontier = {root: (0, 1, [])}, {root}
    while (
        frontier := {neighbour for node in frontier for neighbour in adjacency[node]}
        - paths.keys()
    ):
        visited = dict(paths)
        for node in frontier:
            parents = sorted(adjacency[node] & visited.keys())
            paths[node] = (
                visited[parents[0]][0] + 1,
                sum(visited[p][1] for p in parents),
                parents,
            )
    return paths


def credits(edges):
    """For each root and edge, sum over all targets the fraction of shortest paths using the edge."""
    adjacency = build_adjacency(edges)
    paths = {root: shortest_paths_from(adjacency, root) for root in list(adjacency)}
    result = defaultdict(float)
    for edge in edges:
        for root in paths[edge[0]]:
            near, far = sorted(edge, key=lambda endpoint: paths[root][endpoint][0])
            near_distance, n_paths_to_near, _ = paths[root][near]
            for target, (distance, n_paths, _) in paths[root].items():
                if near_distance + 1 + paths[far][target][0] == distance:
                    result[(root, *edge)] += (
                        n_paths_to_near * paths[far][target][1] / n_paths
                    )
    return result


def connected_components(edges, vertices=()):
    adjacency, labels = build_adjacency(edges), {}
    for node in sorted({*adjacency, *vertices}):
        if node not in labels:
            labels |= dict.fromkeys(shortest_paths_from(adjacency, node), node)
    return labels


def betweenness(edges):
    labels, scores = connected_components(edges), {}
    for component in group_by_key((labels[edge[0]], edge) for edge in edges).values():
        scores |= _component_betweenness(frozenset(component))
    return scores


@cache
def _component_betweenness(edges):
    scores = defaultdict(float)
    for (_, src, dst), credit in credits(edges).items():
        scores[src, dst] += credit / 2
    return scores


def modularity(edges, labels):
    m = len(edges)
    volumes = Counter(labels[endpoint] for edge in edges for endpoint in edge)
    n_internal_edges = sum(labels[a] == labels[b] for a, b in edges)
    expected = sum(Fraction(volume, 2 * m) ** 2 for volume in volumes.values())
    return round(float(Fraction(n_internal_edges, m) - expected), 13)


def biconnected_components(edges):
    """Find biconnected components (blocks) by removing each vertex and edge in turn.

    Yield each edge with its block, the number of vertex pairs its removal disconnects, and whether
    each endpoint is a cut vertex.
    """
    components = connected_components(edges)
    vertices = sorted(build_adjacency(edges))
    components_without = {
        removed: connected_components([e for e in edges if removed not in e], vertices)
        for removed in vertices
    }
    signatures = {
        (a, b): tuple(components_without[x][b if x == a else a] for x in vertices)
        for a, b in edges
    }
    blocks = group_by_key((signature, edge) for edge, signature in signatures.items())

    def count_connected_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels.values()).values())

    def is_cut_vertex(node):
        return (
            len(set(components_without[node].values()))
            > len(set(components.values())) + 1
        )

    for edge, signature in signatures.items():
        n_disconnected = count_connected_pairs(components) - count_connected_pairs(
            connected_components(set(edges) - {edge})
        )
        yield *edge, *min(blocks[signature]), len(
            blocks[signature]
        ), n_disconnected, *map(is_cut_vertex, edge)


def girvan_newman_rounds(edges, betweenness=betweenness):
    """Yield the maximum betweenness, removed edges, labels and modularity of each round."""
    remaining, vertices = set(edges), list(build_adjacency(edges))
    while remaining:
        scores = betweenness(remaining)
        max_score = max(scores.values())
        removed = {edge for edge in remaining if scores[edge] >= max_score * (1 - 1e-9)}
        remaining -= removed
        labels = connected_components(remaining, vertices)
        yield max_score, removed, labels, modularity(edges, labels)


def mahalanobis_distance(point, cluster_points):
    total = 0.0
    for x, values in zip(point, np.array(cluster_points).T):
        if values.min() < values.max():
            total += ((x - values.mean()) / values.std()) ** 2
        elif not math.isclose(x, values[0], rel_tol=1e-14):
            return math.inf
    return math.sqrt(total)


def merged_clusters(clusters, threshold):
    """Return final labels after repeatedly merging mutually nearest clusters within ``threshold``."""
    clusters, label_map = dict(clusters), {label: label for label in clusters}

    def cluster_distance(a, b):
        directions = (a, b), (b, a)
        return min(
            mahalanobis_distance(np.mean(clusters[x], 0), clusters[y])
            for x, y in directions
        )

    while len(clusters) > 1:
        nearest = {
            a: min((cluster_distance(a, b), b) for b in clusters if b != a)
            for a in clusters
        }
        candidates = {
            a: b for a, (distance, b) in nearest.items() if distance < threshold
        }
        pairs = [(a, b) for a, b in candidates.items() if a < b and candidates[b] == a]
        if not pairs:
            break
        for a, b in pairs:
            clusters[a] = clusters[a] + clusters.pop(b)
            label_map = {
                label: a if current == b else current
                for label, current in label_map.items()
            }
    return label_map


def best_kmeans_cost(points, k, restarts=3):
    """Return the lowest sum of squared distances found by greedy k-means++ and Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k:
            min_distances = squared_distances(points, centres).min(1)
            candidates = points[
                rng.choice(len(points), size=8, p=min_distances / min_distances.sum())
            ]
            candidate_costs = np.minimum(
                squared_distances(points, candidates), min_distances[:, None]
            ).sum(0)
            centres = np.vstack([centres, candidates[candidate_costs.argmin()]])
        for _ in range(20):
            labels = squared_distances(points, centres).argmin(1)
            centres = np.array(
                [points[labels == label].mean(0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centres).min(1).sum())
    return min(costs)


def squared_distances(points, centres):
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(2)
