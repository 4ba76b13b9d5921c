"""K-means clustering for one or more values of k, using only a few scans.

Spark ML's k-means fits one k from one initialisation and scans the data in every iteration, so an
elbow curve with ten restarts takes on the order of a thousand scans. Here the restarts run on a
fixed-size summary of all rows: the counts and means of at most ``SUMMARY_CELLS`` grid cells.
Lloyd's algorithm on the full data then starts close to convergence and needs only a few
iterations, each of which handles all values of k in a single aggregation.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tabsift.functions.geometry import coordinate_exprs, squared_distance
from tabsift.functions.missing import is_complete_sql, number_sql
from tabsift.functions.sqltext import array_sql, double, quote
from tabsift.operators.columns import with_sql
from tabsift.operators.describe import column_ranges
from tabsift.operators.scaling import MinMaxScaler
from tabsift.sources.models import Storable
from tabsift.workspace import is_small, create_literal_df, materialize

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
SUMMARY_CELLS = 4_096
RESTARTS = 12
MAX_ITERATIONS = 300

# A fit has converged when no centre would move by more than this many standard deviations.
TOLERANCE = 0.01

_SUMMARY_SCANS = 4
_SIGNIFICANT_DIGITS = 9


@dataclass(frozen=True)
class KMeans(Storable):
    """A fitted k-means model: cluster centres, training row count and training inertia.

    ``converged`` is false if the centres were still moving after ``MAX_ITERATIONS`` iterations.
    """

    features: list[str]
    centres: list[list[float]]
    n_points: int
    inertia: float
    converged: bool = True

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int, seed: int = DEFAULT_SEED
    ) -> Self:
        """Fit on rows with no missing features. Cluster IDs follow the centres' sort order."""
        return fit_kmeans(df, features, [k], seed)[k]

    def cluster_sql(self) -> str:
        """Return SQL for the ID of the nearest centre, or null if a feature is missing."""
        point = [number_sql(name) for name in self.features]
        distances = [
            squared_distance(point, list(map(double, centre)))
            for centre in self.centres
        ]
        candidates = array_sql(
            f"struct({d} AS distance, {i} AS cluster)" for i, d in enumerate(distances)
        )
        return f"IF({is_complete_sql(self.features)}, array_min({candidates}).cluster, NULL)"

    def centre_sql(self, cluster: str) -> str:
        """Return SQL that looks up the centre for the cluster ID in the given column."""
        return f"get({array_sql(array_sql(map(double, c)) for c in self.centres)}, {quote(cluster)})"

    def transform(
        self, df: DataFrame, cluster: str = "cluster_id", centre: str | None = None
    ) -> DataFrame:
        """Add each row's cluster ID and, if a ``centre`` column name is given, its centre."""
        labelled = with_sql(df, {cluster: self.cluster_sql()})
        return (
            with_sql(labelled, {centre: self.centre_sql(cluster)})
            if centre
            else labelled
        )


@dataclass(frozen=True)
class ScaledKMeans(Storable):
    """A k-means model bundled with its min-max scaler, so new rows are scaled consistently."""

    scaler: MinMaxScaler
    kmeans: KMeans

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaled_names: Mapping[str, str],
        k: int,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit the scaler and model on rows with no missing features (keys of ``scaled_names``)."""
        complete_df = df.dropna(subset=[quote(name) for name in scaled_names])
        scaler = MinMaxScaler.fit(complete_df, scaled_names)
        points = scaler.transform(complete_df)
        features = list(scaled_names.values())
        return cls(scaler, fit_kmeans(points, features, [k], seed, scaled=True)[k])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled features, ``cluster_id`` and ``centre``; null for incomplete rows."""
        labelled = self.kmeans.transform(self.scaler.transform(df), centre="centre")
        is_complete = is_complete_sql(self.scaler.outputs)
        return with_sql(
            labelled,
            {c: f"IF({is_complete}, {quote(c)}, NULL)" for c in self.kmeans.features},
        )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    seed: int = DEFAULT_SEED,
    scaled: bool = False,
) -> dict[int, KMeans]:
    """Fit one model per k, sharing the scans. Each model is independent of the other k values.

    Set ``scaled`` if the features are already scaled to 0..1, to skip the scan for their ranges.
    """
    k_values = sorted(set(k_values))
    if not k_values or k_values[0] < 1:
        raise ValueError(f"k must be at least 1, got {k_values}")
    points = df.selectExpr(*coordinate_exprs(features, "p")).dropna()
    ranges = (
        [[0, 1]] * len(features)
        if scaled
        else column_ranges(points, points.columns).values()
    )
    low, high = np.nan_to_num(np.array(list(ranges), float)).T
    cells, weights = _aggregate_to_grid(points, low, high - low)
    n_points = int(weights.sum())
    if not n_points:
        raise ValueError(f"no row has a value in each of {', '.join(features)}")

    stddev = np.sqrt(weights @ (cells - weights @ cells / n_points) ** 2 / n_points)
    scale = _Scale(low, high - low, TOLERANCE * stddev)
    cells = scale.steady(cells)
    centres = {
        k: _initialize_centres(
            cells, weights, k, scale, np.random.default_rng([seed, k])
        )
        for k in k_values
    }
    models = {}
    weighted_points = points.withColumn("count", lit(1))
    if len(k_values) > 1 and not is_small(points):
        # Each iteration replicates every point once per k, so deduplicating first soon pays off.
        weighted_points = materialize(points.groupBy(*points.columns).count())
    for _ in range(MAX_ITERATIONS):
        for k, (means, inertia) in _assign_and_average(
            weighted_points, centres
        ).items():
            previous = centres.pop(k)
            converged = not scale.moved(previous, scale.steady(means))
            models[k] = KMeans(
                list(features), sorted(previous.tolist()), n_points, inertia, converged
            )
            if not converged:
                centres[k] = scale.steady(means)
        if not centres:
            break
    else:
        log.warning("k-means had not converged for k in %s", list(centres))
    return models


def elbow_curve(spark: SparkSession, models: Mapping[int, KMeans]) -> DataFrame:
    """Return the models' inertia curve: ``k``, ``n_points``, ``inertia`` and ``centres``."""
    return create_literal_df(
        spark,
        [
            (k, model.n_points, model.inertia, model.centres)
            for k, model in models.items()
        ],
        "k int, n_points bigint, inertia double, centres array<array<double>>",
    )


def predict_for_each_k(df: DataFrame, models: Mapping[int, KMeans]) -> DataFrame:
    """Return each input row once per model, with ``k``, ``cluster_id`` and ``centre``."""
    labelled = with_sql(
        df, {f"_k{k}": model.cluster_sql() for k, model in models.items()}
    )
    prediction_structs = array_sql(
        f"struct({k} AS k, _k{k} AS cluster_id, {model.centre_sql(f'_k{k}')} AS centre)"
        for k, model in models.items()
    )
    return labelled.selectExpr(*map(quote, df.columns), f"inline({prediction_structs})")


@dataclass(frozen=True)
class _Scale:
    """Per-feature minimum, range and convergence tolerance."""

    low: np.ndarray
    extent: np.ndarray
    tolerance: np.ndarray

    def steady(self, means: np.ndarray) -> np.ndarray:
        """Round off floating-point noise caused by nondeterministic summation order."""
        columns = [
            (
                np.round(column, _SIGNIFICANT_DIGITS - math.ceil(math.log10(extent)))
                if extent
                else np.full_like(column, low)
            )
            for column, low, extent in zip(means.T, self.low, self.extent)
        ]
        return np.column_stack(columns)

    def moved(
        self, before: np.ndarray, after: np.ndarray, strictness: float = 1
    ) -> bool:
        return bool((np.abs(after - before) * strictness > self.tolerance).any())


def _aggregate_to_grid(
    points: DataFrame, lows: np.ndarray, extents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return means and counts of the non-empty cells of a grid as fine as ``SUMMARY_CELLS`` allows.

    Halving the cells along one feature at most doubles the non-empty ones, so the limit is
    guaranteed before each scan. If extreme outliers leave most cells empty, the next scan uses a
    much finer grid.
    """
    n_bins, cells = np.ones(len(lows)), []
    for _ in range(_SUMMARY_SCANS):
        n_splits = int(math.log2(SUMMARY_CELLS / max(len(cells), 1)))
        if cells and (n_splits < 3 or all(cell.single for cell in cells)):
            break
        for _ in range(n_splits):
            n_bins[np.argmax(extents / n_bins)] *= 2
        cell_index = array_sql(
            f"least(floor(({p} - {double(low)}) / {double(extent / n or 1)}), {int(n) - 1}L)"
            for p, low, extent, n in zip(points.columns, lows, extents, n_bins)
        )
        summary = points.groupBy(expr(f"{cell_index} AS corner")).agg(
            expr("count(1) AS weight"),
            expr(f"{array_sql(f'avg({p})' for p in points.columns)} AS mean"),
            expr(
                f"{' AND '.join(f'min({p}) = max({p})' for p in points.columns)} AS single"
            ),
        )
        cells = sorted(summary.collect())
    return np.array([c.mean for c in cells]), np.array([float(c.weight) for c in cells])


def _initialize_centres(
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    scale: _Scale,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the lowest-inertia centres from greedy k-means++ restarts on the weighted cells."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (centre[:, None] - cell) ** 2
            for centre, cell in zip(centres.T, cells.T.copy())
        )

    def fit_once() -> tuple[float, np.ndarray]:
        centres = cells[rng.choice(len(cells), 1, p=weights / weights.sum())]
        cost = squared_distances(centres)[0] * weights
        while len(centres) < k:
            probabilities = cost / cost.sum() if cost.any() else None
            candidates = cells[
                rng.choice(len(cells), 2 + int(math.log(k)), p=probabilities)
            ]
            costs = np.minimum(cost, squared_distances(candidates) * weights)
            best = costs.sum(axis=1).argmin()
            centres = np.vstack([centres, candidates[best]])
            cost = costs[best]
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=0)
            sizes = np.bincount(labels, weights, k)[:, None]
            sums = np.column_stack(
                [np.bincount(labels, weights * cell, k) for cell in cells.T]
            )
            previous = centres
            centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
            if not scale.moved(previous, centres, strictness=4):
                break
        return squared_distances(centres).min(axis=0) @ weights, centres

    return scale.steady(
        min((fit_once() for _ in range(RESTARTS)), key=lambda result: result[0])[1]
    )


def _assign_and_average(
    points: DataFrame, centres: Mapping[int, np.ndarray]
) -> dict[int, tuple[np.ndarray, float]]:
    """Run one Lloyd iteration per k, returning the cluster means and the given centres' inertia.

    Each point is weighted by ``count``. The centres are passed as an array value rather than scalar
    literals, so Spark reuses its generated code across iterations. An empty cluster keeps its centre.
    """
    feature_cols = points.drop("count").columns
    n_features = len(feature_cols)
    models = array_sql(
        f"struct({k} AS k, {array_sql(map(double, c.flat))} AS flat)"
        for k, c in centres.items()
    )
    distances = array_sql(
        squared_distance(
            feature_cols,
            [f"get(flat, {cluster * n_features + i})" for i in range(n_features)],
        )
        for cluster in range(max(centres))
    )
    assigned = (
        points.selectExpr("*", f"inline({models})")
        .selectExpr(*points.columns, "k", f"{distances} AS distances")
        .selectExpr("*", "array_min(distances) AS cost")
    )
    clusters = assigned.groupBy(
        "k", expr("array_position(distances, cost) - 1 AS cluster")
    ).agg(
        expr(
            f"{array_sql(f'sum(count * {p}) / sum(count)' for p in feature_cols)} AS mean"
        ),
        expr("sum(count * cost) AS cost"),
    )
    means = {k: c.copy() for k, c in centres.items()}
    inertia = dict.fromkeys(centres, 0.0)
    for k, cluster, mean, cost in sorted(clusters.collect()):
        means[k][cluster] = mean
        inertia[k] += cost
    return {k: (means[k], inertia[k]) for k in centres}
