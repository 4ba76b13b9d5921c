"""Aggregations for box, violin, bar and scatter plots, independent of any plotting library."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabsift.functions.intervals import round_down_sql
from tabsift.functions.missing import number_sql
from tabsift.functions.moments import variance_sql
from tabsift.functions.sqltext import array_sql, double, quote, quote_all, text
from tabsift.operators.columns import select_non_null_values, with_sql
from tabsift.operators.hypothesis import group_moments
from tabsift.operators.joins import lookup_join
from tabsift.operators.missing import drop_null_rows
from tabsift.operators.outliers import INNER_FENCE
from tabsift.operators.quantiles import group_quantiles
from tabsift.workspace import materialize

MIN_DENSITY = 1e-12

# Binning changes a kernel's height at z bandwidths by a fraction <= (z**2 - 1) / (8 * knots**2).
KNOTS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 12


def box_stats(
    df: DataFrame, by: Sequence[str], column: str, k: float = INNER_FENCE
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each group.

    Each whisker extends to the furthest value within ``k`` interquartile ranges of the box.
    """
    quartiles = materialize(group_quantiles(df, by, column))
    lower = f"q1 - {double(k)} * (q3 - q1)"
    upper = f"q3 + {double(k)} * (q3 - q1)"
    values = lookup_join(select_non_null_values(df, by, column), quartiles, by)
    return values.groupBy(*quote_all(quartiles.columns)).agg(
        expr(f"least(q1, min(IF(value >= {lower}, value, NULL))) AS whisker_low"),
        expr(f"greatest(q3, max(IF(value <= {upper}, value, NULL))) AS whisker_high"),
        expr(f"count_if(value < {lower}) AS n_below"),
        expr(f"count_if(value > {upper}) AS n_above"),
    )


def density_curve(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    n_points: int = 100,
    padding: float = 2.0,
) -> DataFrame:
    """Compute each group's Gaussian kernel density estimate at ``n_points`` evenly spaced values.

    The bandwidth follows Scott's rule, and the grid extends ``padding`` bandwidths past the min
    and max. Zero-variance groups are omitted. Duplicate values are aggregated into weights; for
    high-cardinality columns, use ``binned_density_curve``.
    """
    group_cols = quote_all(by)
    values = select_non_null_values(df, by, column)
    counts = values.groupBy(*group_cols, "value").agg(expr("count(1) AS weight"))
    kernels = lookup_join(counts, _density_grids(values, by, n_points, padding), by)
    curve = _sum_kernels(
        with_sql(kernels, {"first": "0", "last": f"{n_points - 1}"}), by
    )
    density_sql = f"IF(density < {MIN_DENSITY}, 0D, density)"
    return with_sql(curve, {"density": density_sql}).drop("n_values")


def binned_density_curve(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    n_points: int = 100,
    padding: float = 2.0,
) -> DataFrame:
    """Approximate ``density_curve`` for continuous columns using linear binning (Wand 1994).

    Each value's weight is split between the two nearest knots of a fine grid, without duplicating
    input rows. Non-empty knots are then convolved with the kernel at nearby grid points. The error
    is at most 0.5% of the exact density, plus less than 1e-30 of one kernel's peak. The output
    also includes ``n_values``.
    """
    values = select_non_null_values(df, by, column)
    grids = _density_grids(values, by, n_points, padding)
    position_sql = f"(value - start) / bandwidth * {KNOTS_PER_BANDWIDTH}"
    bins = (
        with_sql(lookup_join(values, grids, by), {"at": position_sql})
        .groupBy(*quote_all(grids.columns), expr("floor(at) AS bin"))
        .agg(expr("count(1) AS n"), expr("sum(at - floor(at)) AS upper"))
    )
    knots = bins.selectExpr(
        "*", "stack(2, bin, n - upper, bin + 1, upper) AS (knot, weight)"
    )
    value_sql = f"start + knot * bandwidth / {KNOTS_PER_BANDWIDTH}"
    first, last = (
        f"(value {sign} {_KERNEL_CUTOFF} * bandwidth - start) / step" for sign in "-+"
    )
    first = f"ceil(greatest({first}, 0))"
    last = f"floor(least({last}, {n_points - 1}))"
    bounds = {"first": first, "last": last}
    kernels = with_sql(with_sql(knots, {"value": value_sql}), bounds).filter(
        "first <= last"
    )
    # Add a zero-weight kernel so that grid points with no nearby values still get an output row.
    zero_kernel = {
        "value": "start",
        "weight": "0D",
        "first": "0",
        "last": f"{n_points - 1}",
    }
    return _sum_kernels(
        kernels.unionByName(with_sql(grids, zero_kernel), allowMissingColumns=True), by
    )


def _density_grids(
    values: DataFrame, by: Sequence[str], n_points: int, padding: float
) -> DataFrame:
    """Compute the ``bandwidth`` and the grid ``start`` and ``step`` for each non-constant group."""
    stats = values.groupBy(*quote_all(by)).agg(
        expr("count(1) AS n_values"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("stddev_samp(value) * pow(count(1), -0.2D) AS bandwidth"),
    )
    margin = f"{double(padding)} * bandwidth"
    grid_exprs = (
        f"low - {margin} AS start",
        f"(high - low + 2 * {margin}) / {n_points - 1} AS step",
    )
    return materialize(
        stats.filter("low < high").selectExpr(
            *quote_all(by), "n_values", "bandwidth", *grid_exprs
        )
    )


def _sum_kernels(kernels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum weighted kernels centred on ``value`` at each grid index from ``first`` to ``last``."""
    points = kernels.selectExpr(
        "*", "explode(sequence(int(first), int(last))) AS grid_index"
    )
    pdf_sql = "exp(-pow((grid_value - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    return (
        with_sql(points, {"grid_value": "start + grid_index * step"})
        .groupBy(*quote_all(by), "grid_index", "n_values", "grid_value", "bandwidth")
        .agg(expr(f"sum(weight / n_values * {pdf_sql}) AS density"))
    )


def mean_interval(
    df: DataFrame, by: Sequence[str], column: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each group's mean and normal confidence interval; bounds are null when n is 1."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    margin = f"{double(z)} * sqrt({variance_sql('sample')} / sample.n)"
    return group_moments(df, by, column).selectExpr(
        *quote_all(by),
        "sample.n AS n_values",
        "sample.mean",
        f"sample.mean - {margin} AS ci_low",
        f"sample.mean + {margin} AS ci_high",
    )


def scatter_grid(
    df: DataFrame,
    bin_widths: Mapping[str, float],
    by: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Bin scatter plot points, returning ``n_rows`` per group and non-empty grid cell.

    ``bin_widths`` maps each axis to its cell size; ``<axis>_cell`` is the cell's lower bound.
    Columns in ``means`` are averaged into ``<column>_mean`` for use with a continuous colour scale.
    """
    cell_cols = [
        expr(f"{round_down_sql(axis, width)} AS {quote(axis + '_cell')}")
        for axis, width in bin_widths.items()
    ]
    mean_cols = [
        expr(f"avg({number_sql(name)}) AS {quote(name + '_mean')}") for name in means
    ]
    points = drop_null_rows(df, [*by, *bin_widths])
    return points.groupBy(*quote_all(by), *cell_cols).agg(
        expr("count(1) AS n_rows"), *mean_cols
    )


def pair_grid(
    df: DataFrame, bin_widths: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scatter_grid`` for all column pairs in one scan; diagonal panels are histograms."""
    panels_sql = array_sql(
        f"struct({text(x)} AS feature_x, {text(y)} AS feature_y, "
        f"{round_down_sql(x, bin_widths[x])} AS cell_x, {round_down_sql(y, bin_widths[y])} AS cell_y)"
        for x, y in combinations_with_replacement(bin_widths, 2)
    )
    points = df.selectExpr(*quote_all(by), f"inline({panels_sql})").dropna()
    grouped = points.groupBy(
        "feature_x", "feature_y", *quote_all(by), "cell_x", "cell_y"
    )
    return grouped.agg(expr("count(1) AS n_rows"))


def crosstab_labels(df: DataFrame, col1: str, col2: str) -> DataFrame:
    """Return ``n_rows`` per observed label pair and its ``share`` of the ``col1`` label's total.

    Null is treated as a separate label.
    """
    counts = materialize(
        df.groupBy(quote(col1), quote(col2)).agg(expr("count(1) AS n_rows"))
    )
    # Wrap the label in a struct to make the join key null-safe.
    counts = with_sql(counts, {"_label": f"struct({quote(col1)})"})
    totals = counts.groupBy("_label").agg(expr("sum(n_rows) AS _total"))
    joined = lookup_join(counts, totals, ["_label"])
    return joined.selectExpr(
        quote(col1), quote(col2), "n_rows", "n_rows / _total AS share"
    )
