"""Brute-force, in-memory reference implementations of the spatial operators."""

import numpy as np


def pairwise_distances(left, right):
    """Return the Euclidean distance matrix, computed directly from coordinate differences."""
    return np.array([np.sqrt(((right - row) ** 2).sum(axis=1)) for row in left])


def dbscan(distances, eps, min_samples):
    """Run DBSCAN over the points in order, and return the core point mask and cluster labels."""
    is_neighbor = distances <= eps
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(is_neighbor), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] >= 0:
            continue
        cluster_id, stack = labels.max() + 1, [seed]
        while stack:
            neighbors = np.flatnonzero(is_neighbor[stack.pop()] & (labels < 0))
            labels[neighbors] = cluster_id
            stack += list(neighbors[is_core[neighbors]])
    return is_core, labels


def neighbor_recall(distances, projection, k=10):
    """Return the fraction of each point's ``k`` nearest neighbors preserved by the projection."""
    projected_neighbors = np.argsort(
        pairwise_distances(projection, projection), axis=1
    )[:, 1 : k + 1]
    kth_distance = np.sort(distances, axis=1)[:, [k]]
    return (
        np.take_along_axis(distances, projected_neighbors, axis=1) <= kth_distance
    ).mean()
