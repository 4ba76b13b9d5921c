"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner 2020), fitted on a bounded sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict the partitions of a vector's neighbours. This generalises the
partitioning to the whole space: rows are assigned to their most likely partition, and queries probe
the top few. If one sample cannot yield enough partitions, each is subdivided by its own router.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_GRAPH_DEGREE = 32
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer and a skip connection, mapping unit vectors to partitions."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, vectors: np.ndarray, n_parts: int, seed: int = 0, steps: int = 600
    ) -> Self:
        """Partition the sample's k-NN graph, then train on the partition labels with Adam."""
        rng = np.random.default_rng(seed)
        neighbours = build_neighbour_graph(vectors)
        labels = partition_graph(vectors, neighbours, n_parts, rng)
        targets = (
            _votes(labels[neighbours], n_parts).astype(np.float32) / neighbours.shape[1]
        )

        n_inputs, n_hidden = vectors.shape[1] + 1, 128
        weights = [
            rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden)).astype(np.float32),
            np.zeros((n_inputs + n_hidden, n_parts), np.float32),
        ]
        router = cls(*weights)
        exp_avg = [0, 0]
        exp_avg_sq = [0, 0]
        for step in range(steps):
            batch = rng.integers(len(vectors), size=_ROWS_PER_BATCH)
            lr = 0.01 * (1 - step / steps)
            for layer, gradient in enumerate(
                router._gradients(vectors[batch], targets[batch])
            ):
                exp_avg[layer] = 0.9 * exp_avg[layer] + 0.1 * gradient
                exp_avg_sq[layer] = 0.99 * exp_avg_sq[layer] + 0.01 * gradient**2
                weights[layer] -= (
                    lr * exp_avg[layer] / (np.sqrt(exp_avg_sq[layer]) + 1e-8)
                )
        return router

    @property
    def n_parts(self) -> int:
        """The number of partitions."""
        return self.output.shape[1]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most likely partition for each vector."""
        return (self._features(vectors) @ self.output).argmax(axis=1).astype(np.int32)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -(self._features(vectors) @ self.output), axis=1, kind="stable"
        )

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each vector."""
        logits = self._features(vectors) @ self.output
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _features(self, vectors: np.ndarray) -> np.ndarray:
        inputs = np.pad(
            vectors * vectors.shape[1] ** 0.5, ((0, 0), (0, 1)), constant_values=1
        )
        return np.hstack([inputs, np.maximum(inputs @ self.hidden, 0)])

    def _gradients(self, vectors: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the softmax cross-entropy loss for both layers."""
        features = self._features(vectors.astype(np.float32))
        n_inputs = len(self.hidden)
        logits = features @ self.output
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
            vectors
        )
        hidden_errors = errors @ self.output[n_inputs:].T * (features[:, n_inputs:] > 0)
        return [features[:, :n_inputs].T @ hidden_errors, features.T @ errors]


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: ``outer`` selects an ``inner`` router, which selects the partition."""

    outer: Router
    inner: list[Router]

    @property
    def n_parts(self) -> int:
        """The total number of partitions across the inner routers."""
        return sum(router.n_parts for router in self.inner)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most likely partition within its most likely outer partition."""
        outer_labels = self.outer.home(vectors)
        labels = np.cumsum(
            [0, *(router.n_parts for router in self.inner)], dtype=np.int32
        )[outer_labels]
        for label in np.unique(outer_labels):
            labels[outer_labels == label] += self.inner[label].home(
                vectors[outer_labels == label]
            )
        return labels

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        log_priors = self.outer.log_probabilities(vectors).T
        joint = [
            prior[:, None] + router.log_probabilities(vectors)
            for prior, router in zip(log_priors, self.inner)
        ]
        return np.argsort(-np.hstack(joint), axis=1, kind="stable")


def build_neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Return each unit vector's k-NN indices by cosine, including itself or a duplicate."""
    vectors, degree = vectors.astype(np.float32), min(_GRAPH_DEGREE + 1, len(vectors))
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    return np.vstack(
        [np.argpartition(b @ vectors.T, -degree)[:, -degree:].copy() for b in batches]
    )


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute equal-sized partitions with a small edge cut using balanced label propagation.

    Labels are initialised by recursive bisection along principal axes. Each round reassigns about
    half the nodes among their own slots, highest affinity first, so partition sizes never change.
    """
    labels = np.empty(len(vectors), np.int64)
    for label, members in enumerate(
        _split_along_axes(vectors, np.arange(len(vectors)), n_parts)
    ):
        labels[members] = label
    src = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    src, dst = np.r_[src, neighbours.ravel()], np.r_[neighbours.ravel(), src]
    src, dst = src[src != dst], dst[src != dst]
    for _ in range(40):
        sampled = np.flatnonzero(rng.random(len(vectors)) < 0.5)
        edge_counts = np.bincount(
            src * n_parts + labels[dst], minlength=len(vectors) * n_parts
        )
        affinity = edge_counts.reshape(-1, n_parts)[sampled] + rng.random(
            (len(sampled), n_parts), np.float32
        )
        labels[sampled] = _assign_with_capacity(
            affinity, np.bincount(labels[sampled], minlength=n_parts)
        )
    return labels


def _split_along_axes(
    vectors: np.ndarray, members: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    if n_parts == 1:
        return [members]
    centred = vectors[members] - vectors[members].mean(axis=0)
    axis = centred[0]
    for _ in range(8):
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1
    ordered = members[np.argsort(centred @ axis, kind="stable")]
    half = n_parts // 2
    lower, upper = np.split(ordered, [len(members) * half // n_parts])
    return _split_along_axes(vectors, lower, half) + _split_along_axes(
        vectors, upper, n_parts - half
    )


def _assign_with_capacity(affinity: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign rows to their best partition with spare capacity, highest affinity first."""
    labels = np.empty(len(affinity), np.int64)
    unassigned = np.arange(len(affinity))
    while len(unassigned):
        scores = np.where(capacity > 0, affinity[unassigned], -1)
        order = np.lexsort((-scores.max(axis=1), scores.argmax(axis=1)))
        unassigned = unassigned[order]
        preferred = scores.argmax(axis=1)[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        capacity = capacity - np.bincount(preferred[accepted], minlength=len(capacity))
        unassigned = unassigned[~accepted]
    return labels


def _votes(labels: np.ndarray, n_parts: int) -> np.ndarray:
    """Count the occurrences of each partition label in each row."""
    flat_idx = np.arange(len(labels))[:, None] * n_parts + labels
    return np.bincount(flat_idx.ravel(), minlength=len(labels) * n_parts).reshape(
        -1, n_parts
    )
