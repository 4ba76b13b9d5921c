"""Exact nearest-neighbour search for data with highly variable density and duplicate points.

Queries are deduplicated, and only the top ``k`` points by tie-break order are kept per location.
A grid join then searches within a radius. A query that finds ``k`` points is resolved, since no
point outside the radius can be closer; the rest are retried with a larger radius. Each iteration
uses the largest radius that keeps the candidate pair count proportional to the row count.

The grid covers at most three features. Higher-dimensional data uses a ``BoxIndex``, which prunes
on every feature.
"""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType

from tabsift.functions.geometry import coordinate_names, coordinate_exprs
from tabsift.functions.sqltext import array_sql, double, quote
from tabsift.operators.box_index import BoxIndex
from tabsift.operators.joins import lookup_join, union_all
from tabsift.operators.ordering import number_rows
from tabsift.operators.proximity import (
    GRID_AXES,
    CellJoin,
    Space,
    closest,
    first_per_group,
)
from tabsift.workspace import run_concurrently, materialize, materialize_if_large

# Approximate pair budget for one iteration, per row, requested neighbour and probed cell, with a
# total of at least MIN_PAIRS. It determines the radius; pairs within the radius are never dropped.
PAIRS_PER_NEIGHBOR = 3
MIN_PAIRS = 500_000

# An iteration that completes the search may exceed the budget by this factor. Cells are narrowed
# when even the smallest useful radius exceeds it by more.
DENSITY_FACTOR = 4

_MAX_HALVINGS = 160
_RADII_PER_SCAN = 20


def nearest_neighbors(
    df: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return ``neighbor_rank``, ``neighbor_id`` and ``distance`` for each row's ``k`` nearest rows.

    Rank 1 is the row itself, and ties are broken by ascending key. The key must be unique. Rows
    with a missing feature are excluded.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries_df = df.selectExpr(
        f"{quote(key)} AS _key", *coordinate_exprs(features, "q")
    ).dropna()
    query_columns = coordinate_names("q", len(features))
    points_df = queries_df.toDF("neighbor_id", *coordinate_names("p", len(features)))
    if len(features) > GRID_AXES:
        neighbors_df = _nearest_in_index(points_df, len(features), k)
    else:
        neighbors_df = nearest_points(
            queries_df.drop("_key"), points_df, len(features), k, ["neighbor_id"]
        )
    self_match_sql = "array(struct(0D AS squared_distance, _key AS neighbor_id))"
    other_matches_sql = (
        f"slice(filter(neighbors, n -> n.neighbor_id != _key), 1, {k - 1})"
    )
    explode_sql = f"posexplode(concat({self_match_sql}, {other_matches_sql}))"
    ranked_df = lookup_join(queries_df, neighbors_df, query_columns).selectExpr(
        "_key", explode_sql
    )
    return ranked_df.selectExpr(
        f"_key AS {quote(key)}",
        "pos + 1 AS neighbor_rank",
        "col.neighbor_id",
        "sqrt(col.squared_distance) AS distance",
    )


def k_distance_curve(
    df: DataFrame, key: str, features: Sequence[str], k: int = 1
) -> DataFrame:
    """Return each row's ``distance`` to its ``k``-th nearest other row, ranked in ascending order.

    The elbow of this curve suggests a radius for density-based clustering.
    """
    neighbors_df = nearest_neighbors(df, key, features, k + 1)
    return sorted_distances(neighbors_df.filter(f"neighbor_rank = {k + 1}"), key)


def sorted_distances(neighbors_df: DataFrame, key: str) -> DataFrame:
    """Return each ``distance`` with its zero-based ``curve_position`` in ascending order."""
    distances_df = neighbors_df.select("distance", quote(key))
    numbered_df = number_rows(
        distances_df, ["distance", quote(key)], "curve_position", start=0
    )
    return numbered_df.select("curve_position", "distance")


def elbow_distance(curve_df: DataFrame) -> float | None:
    """Return the distance at the elbow, the point furthest below the chord between the endpoints.

    Ties are broken by the earliest position.
    """
    n_points, first, last = curve_df.selectExpr(
        "count(1)", "min(distance)", "max(distance)"
    ).first()
    if n_points < 2:
        return first
    chord_sql = f"{double(last - first)} * (curve_position / {n_points - 1})"
    deviation_sql = f"distance - {double(first)} - {chord_sql}"
    return curve_df.selectExpr(
        f"min(struct({deviation_sql}, distance)).distance"
    ).first()[0]


def _nearest_in_index(points_df: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Return each distinct location ``q0, q1, ...`` with its ``k`` nearest ``neighbors``."""
    point_columns = coordinate_names("p", dimensions)
    is_query_sql = f"row_number() OVER (PARTITION BY {', '.join(point_columns)} ORDER BY neighbor_id) = 1 AS asks"
    candidates_df = first_per_group(points_df, point_columns, ["neighbor_id"], k)
    candidates_df = candidates_df.selectExpr(
        "neighbor_id", f"{array_sql(point_columns)} AS x", is_query_sql
    )
    if isinstance(points_df.schema["neighbor_id"].dataType, IntegralType):
        numbered_df = materialize(
            candidates_df.selectExpr("*", "bigint(neighbor_id) AS id")
        )
    else:
        numbered_df = number_rows(candidates_df, ["neighbor_id"], "id")
    neighbors_df = (
        BoxIndex.build(numbered_df, dimensions)
        .neighbors(k, "neighbor_id")
        .filter("asks")
    )
    neighbors_sql = "transform(neighbors, n -> struct(n.distance AS squared_distance, n.neighbor_id))"
    query_exprs = [f"x[{i}] AS q{i}" for i in range(dimensions)]
    return materialize(
        neighbors_df.selectExpr(*query_exprs, f"{neighbors_sql} AS neighbors")
    )


def nearest_points(
    queries_df: DataFrame,
    points_df: DataFrame,
    dimensions: int,
    k: int,
    payload_columns: Sequence[str],
) -> DataFrame:
    """Return each distinct query with its ``k`` nearest points as ``neighbors``, using a grid join.

    Queries consist of ``q0, q1, ...``; points have ``p0, p1, ...`` and the ``payload_columns``,
    which are returned with each neighbour and used to break ties.
    """
    query_columns = coordinate_names("q", dimensions)
    point_columns = coordinate_names("p", dimensions)
    pending_df, points_df = run_concurrently(
        queries_df.sparkSession,
        lambda: materialize(queries_df.distinct()),
        lambda: materialize(
            first_per_group(points_df, point_columns, payload_columns, k)
        ),
    )
    combined_df = pending_df.selectExpr(*query_columns, "true AS asks").union(
        points_df.selectExpr(*point_columns, "false")
    )
    extents_sql = array_sql(
        f"coalesce(max({name}) - min({name}), 0)" for name in query_columns
    )
    n_pending, n_points, extents = combined_df.selectExpr(
        "count_if(asks)", "count_if(NOT asks)", extents_sql
    ).first()
    space = Space.spanning(extents)
    max_radius = 1.001 * math.hypot(*extents) or 1.0
    radii = [max_radius / 2**halvings for halvings in range(_MAX_HALVINGS)]
    pairs_per_row = PAIRS_PER_NEIGHBOR * (k + 1) * 2 ** len(space.grid_axes)

    resolved_dfs = []
    while True:
        pair_budget = max(MIN_PAIRS, pairs_per_row * (n_pending + n_points))
        radius, n_pairs = max_radius, n_pending * n_points
        if n_pairs > DENSITY_FACTOR * pair_budget:
            samples = _sample(pending_df, n_pending, seed=1), _sample(
                points_df, n_points, seed=2
            )
            radius, n_pairs = _choose_search_radius(*samples, space, radii, pair_budget)
        cell_join = CellJoin.on_grid(pending_df, points_df, space, radius)
        if n_pairs > DENSITY_FACTOR * pair_budget:
            cell_join = cell_join.narrowed(radius, k)
        pairs_df = cell_join.within(radius).unionByName(
            pending_df, allowMissingColumns=True
        )
        neighbors_df = materialize(
            closest(pairs_df, pending_df.columns, k, payload_columns)
        )
        if radius == max_radius:
            return union_all([*resolved_dfs, neighbors_df])
        resolved_dfs.append(neighbors_df.filter(f"size(neighbors) = {k}"))
        pending_df = materialize_if_large(
            neighbors_df.filter(f"size(neighbors) < {k}").drop("neighbors")
        )
        n_pending, radii = pending_df.count(), [r for r in radii if r > radius]
        if not n_pending:
            return union_all(resolved_dfs)


def _sample(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Sample about ``4 * sqrt(n_rows)`` rows, enough to detect expensive dense regions."""
    fraction = min(1.0, 4 / math.sqrt(n_rows))
    return df.sample(fraction, seed=seed).withColumn("_weight", lit(1 / fraction))


def _choose_search_radius(
    queries_df: DataFrame,
    points_df: DataFrame,
    space: Space,
    radii: Sequence[float],
    pair_budget: int,
) -> tuple[float, float]:
    """Return the largest radius within budget (or else the smallest) and its estimated pair count.

    Sampling affects only the cost of the search, not its results.
    """
    cell_keys = ["radius", *space.cell]
    for radius_batch in batched(radii, _RADII_PER_SCAN):
        radius_sql = f"explode({array_sql(map(double, radius_batch))}) AS radius"
        probes_df = space.probe(queries_df.selectExpr("*", radius_sql), "q", "radius")
        point_cells_df = space.place(
            points_df.selectExpr("*", radius_sql), "p", "radius"
        )
        cell_pairs_df = (
            probes_df.selectExpr(*cell_keys, "_weight AS n_probes", "0D AS n_points")
            .union(point_cells_df.selectExpr(*cell_keys, "0D", "_weight"))
            .groupBy(*cell_keys)
            .agg(expr("sum(n_probes) * sum(n_points) AS pairs"))
        )
        pairs_by_radius = dict(cell_pairs_df.groupBy("radius").sum("pairs").collect())
        for radius in radius_batch:
            if pairs_by_radius.get(radius, 0) <= pair_budget:
                return radius, pairs_by_radius.get(radius, 0)
    return radii[-1], pairs_by_radius[radii[-1]]
