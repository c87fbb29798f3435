"""Brute-force reference implementations used to verify the production algorithms."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def hypergeometric_tail(observed, successes, draws, population):
    counts = range(observed, min(successes, draws) + 1)
    tail_outcomes = sum(
        comb(successes, i) * comb(population - successes, draws - i) for i in counts
    )
    return float(Fraction(tail_outcomes, comb(population, draws)))


def benjamini_hochberg(p_values):
    sorted_p_values = sorted(p for p in p_values if p is not None)
    scaled = [
        (p, p * len(sorted_p_values) / rank)
        for rank, p in enumerate(sorted_p_values, 1)
    ]
    return [
        None if p is None else min(q for other_p, q in scaled if other_p >= p)
        for p in p_values
    ]


def z_scores(cells):
    """Return the z-scores of a row, or ``None`` if it is incomplete or constant."""
    values = np.array(cells, dtype=float)
    if not np.isfinite(values).all() or values.min() == values.max():
        return None
    return (values - values.mean()) / values.std()


def pairwise_distances(points):
    return np.linalg.norm(points[:, None] - points, axis=2)


def average_linkage(points, power=1):
    """Return the merges as (left, right, height, leaf count) and the left-to-right leaf order."""
    distances = (pairwise_distances(points) ** power).tolist()
    clusters = {leaf: [leaf] for leaf in range(len(points))}

    def mean_distance(pair):
        cross_distances = [
            distances[a][b] for a in clusters[pair[0]] for b in clusters[pair[1]]
        ]
        return sum(cross_distances) / len(cross_distances)

    merges = []
    for cluster_id in range(len(points), 2 * len(points) - 1):
        left, right = min(
            combinations(clusters, 2),
            key=lambda pair: (round(mean_distance(pair), 9), pair),
        )
        height = mean_distance((left, right))
        clusters[cluster_id] = clusters.pop(left) + clusters.pop(right)
        merges.append((left, right, height, len(clusters[cluster_id])))
    return merges, next(iter(clusters.values()))


def principal_components(profiles):
    """Return the sample scores and the percentage of variance explained for each component."""
    num_samples = profiles.shape[1]
    padded = np.vstack([profiles, np.zeros((num_samples, num_samples))])
    left_vectors, singular_values, _ = np.linalg.svd(padded.T, full_matrices=False)
    scores = left_vectors * singular_values
    for component in scores.T:
        component *= np.sign(max(component, key=lambda score: round(abs(score), 9)))
    return scores, 100 * singular_values**2 / (singular_values**2).sum()


def running_sum_extreme(weights, is_member):
    """Return the running sum's largest deviation from zero over a full ranking, and its first index."""
    total_weight = weights[is_member].sum()
    set_size = is_member.sum()
    steps = np.where(
        is_member,
        weights / total_weight if total_weight else 1 / set_size,
        -1 / (len(weights) - set_size),
    )
    peak_index = np.abs(steps.cumsum()).round(9).argmax()
    return steps.cumsum()[peak_index], peak_index


class Graph:
    def __init__(self, edges):
        self.edges = list(edges)
        self.neighbors = defaultdict(set)
        for a, b in self.edges:
            self.neighbors[a].add(b)
            self.neighbors[b].add(a)

    def hops_from(self, source):
        hops, queue = {source: 0}, [source]
        for node in queue:
            for neighbor in self.neighbors[node]:
                if neighbor not in hops:
                    hops[neighbor] = hops[node] + 1
                    queue.append(neighbor)
        return hops

    def components(self):
        """Return the nodes of each connected component, keyed by its smallest node."""
        components, visited = {}, set()
        for node in sorted(self.neighbors):
            if node not in visited:
                components[node] = set(self.hops_from(node))
                visited |= components[node]
        return components

    def diameter(self, nodes):
        return max(max(self.hops_from(node).values()) for node in nodes)

    def largest_component(self):
        """Return the largest component's ID, node count, edge count and diameter."""
        component_id, nodes = max(
            self.components().items(), key=lambda item: len(item[1])
        )
        return (
            component_id,
            len(nodes),
            sum(a in nodes for a, _ in self.edges),
            self.diameter(nodes),
        )
