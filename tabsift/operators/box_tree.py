"""Searching one block of a ``BoxIndex`` inside a task, for many queries at once.

A block's entries are boxes, and a point is a box without extent. Those with the same features form
a k-d tree. All queries descend it together, and each leaves a branch whose box is out of its reach.
One step handles thousands of pairs of a query and a node, wherever in the trees those lie.
Boxes and points are measured by the same sum, so rounding cannot hide a point.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF_ROWS = 12
_PAIRS_PER_STEP = 4_096

# The label of an entry whose points have different ones, or none.
MIXED_LABEL = -1
_NO_LABEL = -2


class QueryBatch:
    """Queries, from the columns ``x`` and perhaps ``limit``, ``last``, ``label`` and ``target``.

    A query reaches the entries within the squared distance ``limit``, but just at it only ids up to
    ``last``, and none with its own ``label``. With a ``target`` it reaches only entries that have
    that feature, and its distances are means over the features that both have.
    """

    def __init__(self, queries: pa.Table) -> None:
        self.x = _to_matrix(queries["x"])
        self._present = (~np.isnan(self.x)).astype(np.int32)
        self.limit = _column(queries, "limit", np.inf)
        self.last = _column(queries, "last", np.iinfo(np.int64).max)
        self.label = _column(queries, "label", _NO_LABEL)
        self._target = (
            queries["target"].to_numpy() if "target" in queries.column_names else None
        )

    def divisors(self, features: np.ndarray) -> np.ndarray:
        """For each set of features, what each query divides its sums by there; 0 to pass."""
        if self._target is None:
            return np.ones((len(features), len(self.limit)))
        return features @ self._present.T * features[:, self._target]

    def reach(self, rows: np.ndarray, distance: np.ndarray, ids, labels) -> np.ndarray:
        """Whether these queries reach entries at those distances."""
        limit = self.limit[rows]
        near = (distance < limit) | (distance == limit) & (ids <= self.last[rows])
        return near & (labels != self.label[rows])


class _Nodes(NamedTuple):
    """The nodes of all trees, roots first. Each holds the entries from ``start`` to ``end``.

    Those below ``cut`` on its ``axis`` are in the node ``left``, and the others in the next one. A
    leaf has 0 there. ``first`` is the entry with the lowest id.
    """

    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray


class _LeafCandidates(NamedTuple):
    """Pairs of a query and an entry of a leaf that it came to."""

    rows: np.ndarray
    entries: np.ndarray
    distances: np.ndarray
    reached: np.ndarray


class BoxTree:
    """The ``entries`` in order of ``id``. Each spans from ``x`` to ``high``, if it has that."""

    def __init__(self, entries: pa.Table, leaf_rows: int = LEAF_ROWS) -> None:
        self.entries = entries = entries.sort_by("id").combine_chunks()
        self._ids = entries["id"].to_numpy()
        self._label = _column(entries, "label", MIXED_LABEL)
        self._low = _to_matrix(entries["x"])
        self._high = (
            _to_matrix(entries["high"]) if "high" in entries.column_names else self._low
        )
        gaps = np.isnan(self._low)
        # Entries with few features are near to most queries, so they narrow the reach soonest.
        order = np.lexsort([*gaps.T, -gaps.sum(axis=1)])
        roots = np.r_[0, np.flatnonzero(np.diff(gaps[order], axis=0).any(axis=1)) + 1]
        self._features = ~gaps[order[roots]]
        self._order, self._nodes = _build_trees(
            self._low, self._high, order, roots, leaf_rows
        )
        self._node_label = self._shared_labels()

    def nearest(self, probes: QueryBatch, k: int) -> tuple[np.ndarray, ...]:
        """Query, rank from 0, entry and squared distance of the ``k`` nearest that each reaches."""
        none = len(self._ids)
        best = np.full((len(probes.limit), k), none)
        distances = np.full(best.shape, np.inf)
        for leaf in self._leaves(probes):
            asking, entries = _pairs(leaf)
            rows, counts = np.unique_counts(asking)
            offers = np.concatenate([best[rows].ravel(), entries])
            away = np.concatenate(
                [distances[rows].ravel(), leaf.distances[leaf.reached]]
            )
            order = np.lexsort((offers, away, np.concatenate([rows.repeat(k), asking])))
            chosen = order[(np.cumsum(counts + k) - counts - k)[:, None] + np.arange(k)]
            best[rows], distances[rows] = offers[chosen], away[chosen]
            full = rows[best[rows, -1] != none]
            probes.limit[full] = distances[full, -1]
            probes.last[full] = self._ids[best[full, -1]]
        found = np.nonzero(best != none)
        return *found, best[found], distances[found]

    def within(self, probes: QueryBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Each query with each distinct value of a column among the entries that it reaches."""
        values, codes = np.unique(self.entries[column], return_inverse=True)
        pairs = [np.empty(0, np.intp)]
        for rows, entries in map(_pairs, self._leaves(probes)):
            pairs.append(np.unique_counts(rows * len(values) + codes[entries]).values)
        rows, found = np.divmod(
            np.unique_counts(np.concatenate(pairs)).values, len(values)
        )
        return rows, values[found]

    def weigh(self, probes: QueryBatch, enough: int) -> np.ndarray:
        """The ``weight`` of the entries that each query reaches, counted only up to ``enough``."""
        weights = self.entries["weight"].to_numpy()
        totals = np.zeros(len(probes.limit), np.int64)
        for rows, entries in map(_pairs, self._leaves(probes)):
            np.add.at(totals, rows, weights[entries])
            probes.limit[rows[totals[rows] >= enough]] = -1
        return totals.clip(max=enough)

    def link(self, probes: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        """All labels in order, and for each the lowest that queries and their entries join it to.

        Labels merge as links are found, so a dense area is soon passed over as a whole.
        """
        names, codes = np.unique(np.r_[probes.label, self._label], return_inverse=True)
        probes.label, self._label = np.split(codes, [len(probes.label)])
        root, self._node_label = np.arange(len(names)), self._shared_labels()
        for rows, entries in map(_pairs, self._leaves(probes)):
            if len(rows):
                merged = find_component_roots(
                    len(names), probes.label[rows], self._label[entries]
                )
                root, codes[:] = merged[root], merged[codes]
                self._node_label = self._shared_labels()
        return names, names[root]

    def _shared_labels(self) -> np.ndarray:
        labels = self._label[self._order]
        nodes = self._nodes
        changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        return np.where(
            changes[nodes.start] == changes[nodes.end - 1],
            labels[nodes.start],
            MIXED_LABEL,
        )

    def _leaves(self, probes: QueryBatch) -> Iterator[_LeafCandidates]:
        """The leaves within reach, which the caller may narrow as it goes."""
        at_once = _PAIRS_PER_STEP // len(probes.limit) + 1
        for first in range(0, len(self._features), at_once):
            divisors = probes.divisors(self._features[first : first + at_once])
            roots, rows = np.nonzero(divisors)
            pairs = np.stack(
                [rows, roots + first, divisors[roots, rows].astype(np.intp)]
            )
            yield from self._descend(probes, pairs)

    def _descend(
        self, probes: QueryBatch, pairs: np.ndarray
    ) -> Iterator[_LeafCandidates]:
        """Follow the columns ``(query, node, divisor)`` down, the nearer branches first."""
        tree, pending = self._nodes, [pairs]
        while pending:
            pairs = pending.pop()
            while pending and pairs.shape[1] + pending[-1].shape[1] <= _PAIRS_PER_STEP:
                pairs = np.hstack([pairs, pending.pop()])
            if pairs.shape[1] > _PAIRS_PER_STEP:
                pending += reversed(np.array_split(pairs, 2, axis=1))
                continue
            rows, nodes, divisors = pairs
            gap = (
                _squared_distance_to_boxes(
                    probes.x.take(rows, axis=0), tree.low, tree.high, nodes
                )
                / divisors
            )
            near = probes.reach(
                rows, gap, self._ids[tree.first[nodes]], self._node_label[nodes]
            )
            is_leaf = tree.left[nodes] == 0
            if (arrived := near & is_leaf).any():
                yield self._compare(probes, *pairs.compress(arrived, axis=1))
            rows, nodes, divisors = pairs.compress(near & ~is_leaf, axis=1)
            if len(rows):
                left, value = tree.left[nodes], probes.x[rows, tree.axis[nodes]]
                earlier = tree.first[left + 1] < tree.first[left]
                right = np.where(np.isnan(value), earlier, value >= tree.cut[nodes])
                branches = [[rows, left + side, divisors] for side in (right, ~right)]
                pending.append(np.hstack(branches))

    def _compare(
        self,
        probes: QueryBatch,
        rows: np.ndarray,
        leaves: np.ndarray,
        divisors: np.ndarray,
    ) -> _LeafCandidates:
        starts = self._nodes.start[leaves]
        sizes = self._nodes.end[leaves] - starts
        rows = rows.repeat(sizes)
        entries = self._order[_concat_ranges(starts, sizes)]
        distances = _squared_distance_to_boxes(
            probes.x.take(rows, axis=0), self._low, self._high, entries
        )
        distances /= divisors.repeat(sizes)
        reached = probes.reach(
            rows, distances, self._ids[entries], self._label[entries]
        )
        return _LeafCandidates(rows, entries, distances, reached)


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node, the lowest one that the links ``(a[i], b[i])`` connect it to.

    A task passes on one link per node, to this root, in place of all the pairs that it found.
    """
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _build_trees(
    low: np.ndarray,
    high: np.ndarray,
    order: np.ndarray,
    start: np.ndarray,
    leaf_rows: int,
) -> tuple[np.ndarray, _Nodes]:
    """Split the stretches of ``order`` from each ``start`` on, a whole level at a time.

    A node is cut along the feature that varies most, at the change of value nearest to its middle.
    """
    ranks = np.stack(
        [np.unique(values, return_inverse=True)[1] for values in low.T], axis=1
    )
    finite = np.nan_to_num(low).clip(-1e100, 1e100)
    end = np.r_[start[1:], len(order)]
    levels = []
    n_nodes = 0
    while len(start):
        sizes = end - start
        places, offsets = _concat_ranges(start, sizes), np.cumsum(sizes) - sizes
        entries = order[places]
        node = np.arange(len(start)).repeat(sizes)
        shifted = finite.take(entries, axis=0) - finite[entries[offsets]].repeat(
            sizes, axis=0
        )
        sums, squares = (
            np.add.reduceat(it, offsets) for it in (shifted, shifted * shifted)
        )
        axis = np.argmax(squares - sums * sums / sizes[:, None], axis=1)
        keys = node * len(order) + ranks[entries, axis[node]]
        by_key = np.argsort(keys)
        keys, entries = keys[by_key], entries[by_key]
        order[places] = entries

        half = sizes // 2
        middle = keys[offsets + half]
        before, after = (
            keys.searchsorted(middle, side) - offsets for side in ("left", "right")
        )
        n_left = np.where(before >= sizes - after, before, after)
        n_left = np.where(n_left > 0, n_left, half)
        splits = sizes > leaf_rows
        n_nodes = n_nodes + len(start)
        level = _Nodes(
            start,
            end,
            np.minimum.reduceat(low.take(entries, axis=0), offsets),
            np.maximum.reduceat(high.take(entries, axis=0), offsets),
            np.minimum.reduceat(entries, offsets),
            axis,
            low[entries[offsets + n_left], axis],
            np.where(splits, n_nodes + 2 * np.cumsum(splits) - 2, 0),
        )
        levels.append(level)
        bounds = np.stack([start, start + n_left, end], axis=1)[splits]
        start = bounds[:, :2].ravel()
        end = bounds[:, 1:].ravel()
    return order, _Nodes(*map(np.concatenate, zip(*levels)))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of one stretch after another."""
    return np.arange(sizes.sum()) + (starts - np.cumsum(sizes) + sizes).repeat(sizes)


def _squared_distance_to_boxes(
    x: np.ndarray, low: np.ndarray, high: np.ndarray, boxes: np.ndarray
) -> np.ndarray:
    """Summed in the order of the features. One that either side lacks adds nothing."""
    gap = low.take(boxes, axis=0)
    gap -= x
    if high is low:
        np.abs(gap, out=gap)
    else:
        np.maximum(gap, x - high.take(boxes, axis=0), out=gap)
    total = np.zeros(len(gap))
    for squares in np.square(np.fmax(gap, 0, out=gap), out=gap).T:
        total += squares
    return total


def _pairs(leaf: _LeafCandidates) -> tuple[np.ndarray, np.ndarray]:
    return leaf.rows[leaf.reached], leaf.entries[leaf.reached]


def _to_matrix(points: pa.ChunkedArray) -> np.ndarray:
    values = points.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(points), -1)


def _column(table: pa.Table, name: str, default: float) -> np.ndarray:
    if name not in table.column_names:
        return np.full(len(table), default)
    return table[name].to_numpy().copy()
