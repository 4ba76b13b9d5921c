"""Naive single-machine reference implementations used to verify results."""

import numpy as np


def squared_distances(a, b):
    return ((np.asarray(a, float)[:, None] - np.asarray(b, float)[None]) ** 2).sum(
        axis=2
    )


def nearest_neighbors(keys, points, k):
    distances = squared_distances(points, points)
    rows = []
    for i, key in enumerate(keys):
        order = sorted(
            range(len(keys)), key=lambda j: (j != i, distances[i, j], keys[j])
        )
        rows += [
            (key, r + 1, keys[j], float(distances[i, j]) ** 0.5)
            for r, j in enumerate(order[:k])
        ]
    return rows


def dbscan(keys, points, eps, min_samples):
    is_neighbor = squared_distances(points, points) <= eps * eps
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(keys), -1)
    for start in np.argsort(keys):
        if is_core[start] and labels[start] < 0:
            cluster_id, frontier = labels.max() + 1, [start]
            while len(frontier):
                labels[frontier] = cluster_id
                frontier = np.flatnonzero(
                    is_neighbor[frontier].any(axis=0) & is_core & (labels < 0)
                )
    rows = []
    for i, key in enumerate(keys):
        neighbor_labels = labels[is_neighbor[i] & is_core]
        kind = "core" if is_core[i] else "border" if len(neighbor_labels) else "noise"
        rows.append((key, int(min(neighbor_labels, default=-1)), kind))
    return rows


def compute_best_inertia(points, k, restarts=10):
    """Return the lowest inertia across independent k-means++ fits."""
    points, rng, best = np.asarray(points, float), np.random.default_rng(k), np.inf
    for _ in range(restarts):
        centres = points[rng.choice(len(points), 1)]
        while len(centres) < k:
            cost = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=cost / cost.sum())]]
            )
        previous = None
        while not np.array_equal(previous, centres):
            previous, labels = centres, squared_distances(points, centres).argmin(
                axis=1
            )
            centres = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        best = min(best, squared_distances(points, centres).min(axis=1).sum())
    return best


def assert_good_kmeans(points, labels, centres):
    """Assert that a k-means result has converged to a near-optimal solution.

    Each point must be assigned to its nearest centre, each centre must be close to its cluster
    mean, and the inertia must be at most 10% above that of the best reference fit.
    """
    points = np.asarray(points, float)
    labels = np.asarray(labels)
    centres = np.asarray(centres, float)
    distances = squared_distances(points, centres)
    assert np.allclose(distances[np.arange(len(points)), labels], distances.min(axis=1))
    for cluster, centre in enumerate(centres):
        assert (
            abs(points[labels == cluster].mean(axis=0) - centre)
            <= 0.01 * np.ptp(points, axis=0)
        ).all()
    assert distances.min(axis=1).sum() <= 1.1 * compute_best_inertia(
        points, len(centres)
    )


def knn_impute(rows, donors, k):
    """Impute missing values with the mean of the k nearest donors, breaking ties by donor order."""
    rows = np.array(rows, float)
    donors = np.array(donors, float)
    imputed = rows.copy()
    for i, j in np.argwhere(np.isnan(rows)):
        squared_diffs = (donors - rows[i]) ** 2
        eligible = ~np.isnan(donors[:, j]) & ~np.isnan(squared_diffs).all(axis=1)
        order = np.argsort(np.nanmean(squared_diffs[eligible], axis=1), kind="stable")
        imputed[i, j] = (
            donors[eligible][order[:k], j].mean()
            if eligible.any()
            else np.nanmean(donors[:, j])
        )
    return imputed


def least_squares(x, y):
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    return np.linalg.lstsq(x / scale, y, rcond=1e-8)[0] / scale


def bayesian_ridge(x, y):
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    noise_precision = 1 / y.var()
    prior_precision = 1.0
    previous_weights = np.inf
    for _ in range(300):
        weights = vt.T @ (s / (s**2 + prior_precision / noise_precision) * (u.T @ y))
        effective_dof = (s**2 / (s**2 + prior_precision / noise_precision)).sum()
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y - x @ weights) ** 2).sum() + 2e-6
        )
        if abs(weights - previous_weights).sum() < 1e-3:
            break
        previous_weights = weights
    return vt.T @ (s / (s**2 + prior_precision / noise_precision) * (u.T @ y))


def iterative_impute(rows, estimator):
    rows = np.array(rows, float)
    missing = np.isnan(rows)
    imputed = np.where(missing, np.nanmean(rows, axis=0), rows)
    for _ in range(10):
        previous = imputed.copy()
        for j in np.argsort(missing.sum(axis=0), kind="stable"):
            if missing[:, j].any():
                features = np.delete(imputed, j, axis=1)
                observed = ~missing[:, j]
                centred = features - features[observed].mean(axis=0)
                mean = imputed[observed, j].mean()
                imputed[~observed, j] = mean + centred[~observed] @ estimator(
                    centred[observed], imputed[observed, j] - mean
                )
        if abs(imputed - previous).sum(axis=1).max() < 1e-3 * np.nanmax(abs(rows)):
            break
    return imputed
