"""Locality-sensitive hashing on the E8 lattice (Jégou, Amsaleg, Schmid and Gros 2008).

Each hash table randomly projects a unit vector to one or more 8-dimensional blocks and quantizes
each block to its nearest lattice point. Together these points identify a cell. Multi-probing also
assigns the vector to the neighbouring cells with the closest boundaries. Two vectors form a
candidate pair if they share a cell.
"""

import math
from dataclasses import dataclass
from itertools import combinations, product
from typing import Self

import numpy as np

from tabsift.llm.vectors import l2_normalize

_TRIAL_PAIRS = 1_500
_ROWS_PER_BATCH = 2_048
# Approximate cost of shuffling a vector to a cell, measured in within-cell comparisons.
_COMPARISONS_PER_PLACEMENT = 500


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8, the union of D8 and D8 + 1/2 (Conway and Sloane)."""
    int_points = _nearest_d8_points(points)
    half_points = _nearest_d8_points(points - 0.5) + 0.5
    int_sq_dist, half_sq_dist = (
        ((points - p) ** 2).sum(-1, keepdims=True) for p in (int_points, half_points)
    )
    return np.where(int_sq_dist <= half_sq_dist, int_points, half_points)


def e8_neighbours() -> np.ndarray:
    """Return the 240 offsets from a lattice point to those with adjacent Voronoi cells."""
    axes = np.eye(8)
    int_offsets = [
        s * a + t * b
        for a, b in combinations(axes, 2)
        for s, t in product((1, -1), repeat=2)
    ]
    half_offsets = [
        signs for signs in product((0.5, -0.5), repeat=8) if math.prod(signs) > 0
    ]
    return np.array(int_offsets + half_offsets)


_NEIGHBOURS = e8_neighbours()


@dataclass(frozen=True)
class LatticeHash:
    """E8 LSH with ``tables`` tables of ``blocks`` blocks; a larger ``scale`` gives finer cells."""

    tables: int
    blocks: int
    scale: float
    probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_rows: int, min_cosine: float, recall: float, seed: int = 0
    ) -> Self:
        """Return the cheapest configuration that achieves ``recall`` for pairs at ``min_cosine``.

        Under random projection, collision probability depends only on a pair's angle, so an
        estimate from random pairs holds for any data. More rows need finer cells and thus more
        tables.
        """
        rng, candidates = np.random.default_rng(seed), []
        sine = math.sqrt(max(1 - min_cosine**2, 1e-4))
        for blocks, spread in product((1, 2, 3, 4), (0.16, 0.19, 0.22, 0.25, 0.29)):
            hasher = cls(1, blocks, spread / sine, seed=seed)
            points = rng.uniform(0, 2, (_TRIAL_PAIRS, blocks, 8))
            distance = hasher.scale * math.sqrt(2 - 2 * min_cosine)
            cells_a, cells_b = (
                hasher._cells(p, 0) for p in (points, rng.normal(points, distance))
            )
            collisions = (cells_a[:, :, None] == cells_b[:, None, :]).any(axis=(1, 2))
            collision_prob = np.clip(
                collisions.mean() - 2 * collisions.std() / math.sqrt(len(collisions)),
                1e-9,
                0.99,
            )
            tables = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
            random_collision_prob = min(
                1, (4 * math.pi * hasher.scale**2) ** (-4 * blocks)
            )
            cost = tables * (
                _COMPARISONS_PER_PLACEMENT
                + n_rows * random_collision_prob * (hasher.probes + 1)
            )
            candidates.append((cost, tables, blocks, hasher.scale))
        return cls(*min(candidates)[1:], seed=seed)

    def projection(self, dimension: int) -> np.ndarray:
        """Build the random projection matrix for ``cells``, with random offsets in the last row."""
        rng = np.random.default_rng(self.seed)
        width = self.tables * self.blocks * 8
        # Normalize the axes so that no table gets finer cells than intended by chance.
        axes = (
            l2_normalize(rng.normal(size=(width, dimension)))
            * self.scale
            * math.sqrt(dimension)
        )
        return np.vstack([axes.T, rng.uniform(0, 2, width)])

    def cells(self, unit_vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
        """Return the 64-bit IDs of each unit vector's primary and probed cells, ordered by table."""
        batch_cells = []
        for batch in np.split(
            unit_vectors, range(_ROWS_PER_BATCH, len(unit_vectors), _ROWS_PER_BATCH)
        ):
            points = batch @ projection[:-1] + projection[-1]
            points = points.reshape(-1, self.tables, self.blocks, 8)
            batch_cells.append(
                np.hstack([self._cells(points[:, t], t) for t in range(self.tables)])
            )
        return np.vstack(batch_cells)

    def _cells(self, points: np.ndarray, table_idx: int) -> np.ndarray:
        # Cell IDs are linear in the coordinates, so each neighbour's ID is at a fixed offset.
        rng = np.random.default_rng([self.seed, table_idx])
        coefficients = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        id_offsets = (coefficients @ (2 * _NEIGHBOURS.T).astype(np.int64)).ravel()
        centres = nearest_e8_points(points)
        primary_ids = ((2 * centres).astype(np.int64) * coefficients).sum(
            axis=(1, 2)
        ) + rng.integers(2**63)
        probe_scores = ((points - centres).reshape(-1, 8) @ _NEIGHBOURS.T).reshape(
            -1, len(id_offsets)
        )
        cell_ids = [primary_ids]
        for _ in range(self.probes):
            neighbour_idx = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(neighbour_idx)), neighbour_idx] = -np.inf
            cell_ids.append(primary_ids + id_offsets[neighbour_idx])
        return np.stack(cell_ids, axis=1)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Round to D8; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.copysign(1, errors)
