"""Exact density-based clustering (DBSCAN) without enumerating neighbor pairs in dense regions.

Rows with identical coordinates are aggregated into one weighted point (a site). Sites are assigned
to grid cells small enough that any two in a cell are within ``eps`` (Gan and Tao 2015). If a cell
has enough rows, all its sites are core and share a cluster, so no distances need to be computed.
Only sites in sparse cells need neighbor counts, and clusters are the connected components of
cells rather than points.

The number of neighboring cells grows exponentially with the number of features, so ``box_dbscan``
is used for more than three.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tabsift.functions.geometry import (
    coordinate_names,
    bounding_box_exprs,
    coordinate_exprs,
    squared_distance,
    min_squared_distance_sql,
)
from tabsift.functions.sqltext import array_sql, double, quote, quote_all
from tabsift.operators import box_dbscan
from tabsift.operators.box_index import BoxIndex
from tabsift.operators.columns import with_sql
from tabsift.operators.components import connected_components
from tabsift.operators.joins import lookup_join, union_all
from tabsift.operators.ordering import number_rows
from tabsift.operators.proximity import GRID_AXES, CellJoin, Space, first_per_group
from tabsift.workspace import run_concurrently, materialize, materialize_if_large

NOISE = -1

# Maximum number of site pairs for which an unconfirmed cell pair is checked by brute force.
SITE_PAIRS_PER_CELL_PAIR = 2_048


def dbscan(
    df: DataFrame, key: str, features: Sequence[str], eps: float, min_samples: int = 4
) -> DataFrame:
    """Return the rows with no missing features, adding ``cluster_id`` and ``point_kind``.

    A row is ``core`` when at least ``min_samples`` rows, itself included, lie within ``eps``.
    Chains of core rows within ``eps`` of each other form the clusters, numbered from 0 in order
    of their lowest core key. A non-core row within ``eps`` of a core row is ``border`` and gets
    the lowest cluster ID among its core neighbors. All other rows are ``noise``, in cluster -1.
    """
    return dbscan_sweep(df, key, features, [eps], min_samples).drop("eps")


def dbscan_sweep(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    radii: Sequence[float],
    min_samples: int = 4,
) -> DataFrame:
    """Run ``dbscan`` for several radii in two scans, returning a row per input row and ``eps``."""
    if min(radii) <= 0 or min_samples < 1:
        raise ValueError(
            f"eps and min_samples must be positive, got {list(radii)} and {min_samples}"
        )
    space = Space(len(features), tuple(range(len(features)))[:GRID_AXES])
    p = space.names("p")
    coord_cols = coordinate_names("_place", len(features))
    valid_df = df.selectExpr("*", *coordinate_exprs(features, "_place")).dropna(
        subset=coord_cols
    )
    sites = valid_df.groupBy(*coord_cols).agg(
        expr("count(1)"), expr(f"min({quote(key)})")
    )
    sites = materialize(sites.toDF(*p, "weight", "first_key"))
    label_fn = partial(_label_sites, sites, space)
    if len(features) > GRID_AXES:
        points = sites.selectExpr(f"{array_sql(p)} AS x", "weight", "first_key")
        label_fn = partial(_label_indexed_sites, BoxIndex.build(points, len(features)))
    tasks = [partial(label_fn, eps, min_samples) for eps in radii]
    labels = union_all(run_concurrently(df.sparkSession, *tasks))
    labeled_df = lookup_join(
        valid_df,
        labels.toDF(*coord_cols, "cluster_id", "point_kind", "eps"),
        coord_cols,
    )
    return labeled_df.selectExpr(
        *quote_all(df.columns), "eps", "cluster_id", "point_kind"
    )


def _label_indexed_sites(index: BoxIndex, eps: float, min_samples: int) -> DataFrame:
    """Label sites like ``_label_sites``, using a box index to support any number of features."""
    labels = box_dbscan.label_sites(index, eps, min_samples).selectExpr(
        *[f"x[{i}] AS p{i}" for i in range(len(index.spanned))],
        f"coalesce(cluster_id, {NOISE}) AS cluster_id",
        "IF(is_core, 'core', nvl2(cluster_id, 'border', 'noise')) AS point_kind",
    )
    return materialize(labels.withColumn("eps", lit(eps)))


def _label_sites(
    sites: DataFrame, space: Space, eps: float, min_samples: int
) -> DataFrame:
    """Return each site's coordinates with ``cluster_id``, ``point_kind`` and ``eps``."""
    p, q = space.names("p"), space.names("q")
    cell_size = 0.999 * eps / math.sqrt(space.dimensions)
    cell_expr = {"cell": _cell_id_sql(sites, p, cell_size)}
    sites = with_sql(sites, cell_expr)

    non_core_pairs = materialize(_find_non_core_sites(sites, space, eps, min_samples))
    non_core = non_core_pairs.filter("squared_distance = 0").select(*q)
    core = materialize(sites.join(non_core.toDF(*p), p, "left_anti"))
    cells = materialize(_summarize_cells(core, space, cell_size))
    cell_pairs = materialize(_find_neighbor_cells(cells, space, eps, cell_size))
    clusters = _assign_cluster_ids(
        cells, connected_components(_build_cell_edges(cell_pairs, core, space, eps))
    )

    core_labels = lookup_join(core, clusters, ["cell"]).select(*p, "cluster_id")
    core_neighbors = with_sql(
        non_core_pairs.join(non_core.toDF(*p), p, "left_anti"), cell_expr
    )
    candidate_labels = lookup_join(core_neighbors, clusters, ["cell"]).select(
        *q, "cluster_id"
    )
    non_core_labels = (
        candidate_labels.unionByName(non_core, allowMissingColumns=True)
        .groupBy(*q)
        .agg(expr("min(cluster_id) AS lowest"))
        .selectExpr(*q, f"coalesce(lowest, {NOISE})", "nvl2(lowest, 'border', 'noise')")
    )
    labels = with_sql(core_labels, {"point_kind": "'core'"}).union(non_core_labels)
    return materialize(labels.withColumn("eps", lit(eps)))


def _cell_id_sql(sites: DataFrame, coord_cols: Sequence[str], cell_size: float) -> str:
    """Build the SQL for a grid cell ID that sorts neighboring cells close together.

    The ID is a bigint, or a string if the grid has more cells than a double can count exactly.
    """
    indices = [f"rint({x} / {double(cell_size)})" for x in coord_cols]
    bounds = sites.selectExpr(
        *[f"array(nvl(min({i}), 0), nvl(max({i}), 0))" for i in indices]
    ).first()
    if not math.prod(high - low + 1 for low, high in bounds) < 2**52:
        return (
            f"concat_ws(' ', {', '.join(f'string({index} + 0D)' for index in indices)})"
        )
    cell_id = "0L"
    for index, (low, high) in zip(indices, bounds):
        cell_id = (
            f"({cell_id} * {int(high - low) + 1}L + bigint({index} - {double(low)}))"
        )
    return cell_id


def _find_non_core_sites(
    sites: DataFrame, space: Space, eps: float, min_samples: int
) -> DataFrame:
    """Pair each non-core site ``q`` with its neighbors ``p`` within ``eps``, itself included."""
    p, q = space.names("p"), space.names("q")

    def filter_sparse_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Keep groups with total weight below ``min_samples``, summing at most that many sites."""
        group_weight = (
            f"sum(weight) OVER (PARTITION BY {', '.join(by)}) AS group_weight"
        )
        first_sites = first_per_group(df, by, p, min_samples).selectExpr(
            "*", group_weight
        )
        return first_sites.filter(f"group_weight < {min_samples}")

    sparse_sites = materialize_if_large(
        filter_sparse_groups(sites, ["cell"]).select(*p).toDF(*q)
    )
    pairs = CellJoin.on_grid(
        sparse_sites, sites.select(*p, "weight"), space, eps
    ).within(eps)
    return filter_sparse_groups(pairs, q).select(*q, *p, "squared_distance")


def _summarize_cells(core: DataFrame, space: Space, cell_size: float) -> DataFrame:
    """Compute each cell's core site count, minimum key, bounding box and most central site."""
    p = space.names("p")
    center_sq_dist = squared_distance(
        p, [f"rint({x} / {double(cell_size)}) * {double(cell_size)}" for x in p]
    )
    cells = core.groupBy("cell").agg(
        expr("count(1) AS n_sites"),
        expr("min(first_key) AS first_key"),
        *map(expr, bounding_box_exprs(p)),
        expr(f"min(struct({center_sq_dist} AS off_centre, {', '.join(p)})) AS central"),
    )
    return cells.selectExpr("* EXCEPT (central)", *[f"central.{x}" for x in p])


def _find_neighbor_cells(
    cells: DataFrame, space: Space, eps: float, cell_size: float
) -> DataFrame:
    """Find cell pairs ``(a, b)`` with bounding boxes within ``eps``, at most a few dozen per cell.

    A pair is marked ``proven`` when its two central sites are also within ``eps``.
    """

    def prepare_join_side(prefix: str, role: str) -> DataFrame:
        corner = [
            f"{low} AS {x}" for low, x in zip(space.names("low"), space.names(role))
        ]
        return cells.selectExpr(
            *[f"{name} AS {prefix}_{name}" for name in cells.columns], *corner
        )

    join = CellJoin.on_grid(
        prepare_join_side("a", "q"),
        prepare_join_side("b", "p"),
        space,
        reach=eps + cell_size,
    )
    min_sq_dist = min_squared_distance_sql(
        *map(space.names, ("a_low", "a_high", "b_low", "b_high"))
    )
    pairs = join.candidates().filter(
        f"{min_sq_dist} <= {double(eps * eps)} AND a_cell < b_cell"
    )
    central_sq_dist = squared_distance(space.names("a_p"), space.names("b_p"))
    return pairs.selectExpr(
        "a_cell AS a",
        "b_cell AS b",
        f"{central_sq_dist} <= {double(eps * eps)} AS proven",
        "double(a_n_sites) * b_n_sites AS site_pairs",
    )


def _build_cell_edges(
    cell_pairs: DataFrame, core: DataFrame, space: Space, eps: float
) -> DataFrame:
    """Build edges ``(a, b)`` connecting all cells with core sites within ``eps`` of each other.

    Unconfirmed cell pairs with few sites are checked by comparing all site pairs. Dense cells are
    usually already connected transitively; the rest are checked with a pruned neighbor search.
    """
    sites = core.selectExpr("cell AS b", *space.names("p"))

    def build_site_join(pairs: DataFrame) -> CellJoin:
        probes = lookup_join(
            sites.toDF("a", *space.names("q")), pairs.select("a", "b"), ["a"]
        )
        return CellJoin(
            probes, sites, cell=["b"], query=list(probes.columns), space=space
        )

    unconfirmed_pairs = cell_pairs.filter("NOT proven")
    brute_force_join = build_site_join(
        unconfirmed_pairs.filter(f"site_pairs <= {SITE_PAIRS_PER_CELL_PAIR}")
    )
    edges = cell_pairs.filter("proven").select("a", "b")
    edges = edges.union(brute_force_join.within(eps).select("a", "b").distinct())
    dense_pairs = unconfirmed_pairs.filter(f"site_pairs > {SITE_PAIRS_PER_CELL_PAIR}")
    if dense_pairs.isEmpty():
        return edges

    components = connected_components(edges)
    for endpoint in "ab":
        dense_pairs = lookup_join(
            dense_pairs,
            components.toDF(endpoint, f"{endpoint}_group"),
            [endpoint],
            "left",
        )
    disconnected_pairs = materialize(
        dense_pairs.filter("coalesce(a_group, a) != coalesce(b_group, b)")
    )
    matched_pairs = build_site_join(disconnected_pairs).narrowed(eps, k=1).within(eps)
    return components.toDF("a", "b").union(matched_pairs.select("a", "b").distinct())


def _assign_cluster_ids(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Assign a ``cluster_id`` to each ``cell``. A cell with no edges forms its own cluster."""
    members = cells.join(
        components.toDF("cell", "component"), "cell", "left"
    ).selectExpr("cell", "first_key", "coalesce(component, cell) AS component")
    min_keys = members.groupBy("component").agg(expr("min(first_key) AS first_key"))
    cluster_ids = number_rows(
        min_keys, ["first_key", "component"], "cluster_id", start=0
    )
    labeled_df = lookup_join(members, cluster_ids.drop("first_key"), ["component"])
    return materialize(labeled_df.select("cell", "cluster_id"))
