"""Grouped regression: per-group linear fits and per-group model selection."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline, min_by, pandas_udf, struct

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import array_sql, double, quote, text
from tabsift.operators.columns import with_sql
from tabsift.operators.joins import lookup_join
from tabsift.sources import filesystem
from tabsift.workspace import materialize, ship_package

# Number of quantile bins per group. The bin edges are the regression tree's candidate splits.
TREE_BINS = 64
TREE_DEPTH = 4
MIN_LEAF_ROWS = 5

# A model is either a polynomial in the predictor scaled to [-1, 1], or one leaf value per bin,
# located by binary search on the edges. One join and one expression can score any model type.
_CURVE_SCHEMA = (
    "_rank: int, _kind: string, _terms: array<double>, _levels: array<double>"
)
_SCALED_X_SQL = "((_x - _centre) / _half_range)"
_BIN_SQL = (
    "aggregate({}, 0, (below, step) -> IF({} <= _x, below + step, below))".format(
        array_sql(
            str(TREE_BINS >> shift) for shift in range(1, TREE_BINS.bit_length())
        ),
        "_edges[below + step - 1]",
    )
)
_POLYNOMIAL_SQL = f"_terms[0] + _terms[1] * {_SCALED_X_SQL} + _terms[2] * {_SCALED_X_SQL} * {_SCALED_X_SQL}"
_PREDICTION_SQL = f"IF(_kind = 'tree', _levels[{_BIN_SQL}], {_POLYNOMIAL_SQL})"


def fit_regression_lines(
    df: DataFrame, group: str, x: str, y: str, overall_label: str = "all"
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, plus an ``overall_label`` rollup row.

    If ``x`` is constant, all fit statistics are null. If ``y`` is constant, only ``r_squared`` is.
    """
    moments_df = (
        _select_points(df, group, x, y)
        .rollup("_group")
        .agg(
            expr("count(1) AS n_rows"),
            expr("avg(_x) AS mean_x"),
            expr("avg(_y) AS mean_y"),
            expr("IF(min(_x) < max(_x), var_pop(_x), NULL) AS xx"),
            expr("IF(min(_y) < max(_y), var_pop(_y), 0) AS yy"),
            expr("IF(min(_y) < max(_y), covar_pop(_x, _y), 0) AS xy"),
        )
    )
    return moments_df.selectExpr(
        f"coalesce(string(_group), {text(overall_label)}) AS {quote(group)}",
        "n_rows",
        "xy / xx AS slope",
        "mean_y - xy / xx * mean_x AS intercept",
        "try_divide(xy * xy, xx * yy) AS r_squared",
        "nvl2(xx, sqrt(greatest(yy - xy * xy / xx, 0)), NULL) AS rmse",
    )


@dataclass(frozen=True)
class GroupRegressors:
    """Per-group regression models of ``y`` on ``x``, selected by validation error.

    ``curves`` is a DataFrame, so it scales to any number of groups. Groups with no training
    rows fall back to predicting the global training mean.
    """

    group: str
    x: str
    mean: float
    curves: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, validation_df: DataFrame, group: str, x: str, y: str
    ) -> Self:
        """Fit linear, quadratic and tree models per group, sharing two scans of ``train_df``.

        Selects the model with the lowest MSE on ``validation_df``. Ties go to the simpler model.
        """
        points_df = _select_points(train_df, group, x, y)
        quantiles_sql = array_sql(
            double(edge / TREE_BINS) for edge in range(1, TREE_BINS)
        )
        agg_exprs = (
            "(min(_x) + max(_x)) / 2 AS _centre",
            "IF(min(_x) < max(_x), (max(_x) - min(_x)) / 2, 1) AS _half_range",
            f"percentile_approx(_x, {quantiles_sql}) AS _edges",
            "sum(_y) AS total",
            "count(1) AS n",
        )
        stats_df = materialize(points_df.groupBy("_group").agg(*map(expr, agg_exprs)))
        mean = stats_df.selectExpr("sum(total) / sum(n)").first()[0]
        if mean is None:
            raise ValueError("there are no training rows")
        candidates_df = materialize(
            _fit_candidates(points_df, stats_df.drop("total", "n"))
        )

        joined_df = lookup_join(
            _select_points(validation_df, group, x, y), candidates_df, ["_group"]
        )
        mse_df = joined_df.groupBy("_group", "_rank").agg(
            expr(f"avg(pow(_y - ({_PREDICTION_SQL}), 2)) AS error")
        )
        best_model = min_by(
            struct(*candidates_df.columns), struct("error", "_rank")
        ).alias("best")
        best_df = (
            candidates_df.join(mse_df, ["_group", "_rank"], "left")
            .groupBy("_group")
            .agg(best_model)
        )
        return cls(group, x, mean, materialize(best_df.select("best.*")))

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add ``model_kind`` and the group model's prediction, which is null if ``x`` is missing."""
        keyed_df = with_sql(df, {"_group": quote(self.group), "_x": number_sql(self.x)})
        return lookup_join(keyed_df, self.curves, ["_group"], "left").selectExpr(
            *map(quote, df.columns),
            "coalesce(_kind, 'linear') AS model_kind",
            f"nvl2(_x, coalesce({_PREDICTION_SQL}, {double(self.mean)}), NULL) AS {quote(prediction_col)}",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models to a new directory."""
        self.curves.write.parquet(f"{path}/curves")
        settings = {"group": self.group, "x": self.x, "mean": self.mean}
        filesystem.write_text(spark, f"{path}/settings.json", json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load models written by ``save``."""
        settings = json.loads(filesystem.read_text(spark, f"{path}/settings.json"))
        return cls(curves=spark.read.parquet(f"{path}/curves"), **settings)


def _select_points(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    select_exprs = (
        f"{quote(group)} AS _group",
        f"{number_sql(x)} AS _x",
        f"{number_sql(y)} AS _y",
    )
    return df.selectExpr(*select_exprs).dropna()


def _fit_candidates(points_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Fit three candidate models per group, simplest first, from per-bin power sums."""

    @pandas_udf(f"array<struct<{_CURVE_SCHEMA}>>")
    def fit_curves_udf(group_bins: pd.Series) -> pd.Series:
        return group_bins.map(lambda bins: list(_fit_curves(np.stack(bins))))

    ship_package(points_df.sparkSession)
    power_sum_exprs = [f"sum(pow({_SCALED_X_SQL}, {power}))" for power in range(5)]
    power_sum_exprs += [
        f"sum(_y * pow({_SCALED_X_SQL}, {power}))" for power in range(3)
    ]
    bin_sums_df = (
        lookup_join(points_df, stats_df, ["_group"])
        .selectExpr("*", f"{_BIN_SQL} AS bin")
        .groupBy("_group", "bin")
        .agg(expr(f"{array_sql(['bin', *power_sum_exprs])} AS sums"))
        .groupBy("_group")
        .agg(collect_list("sums").alias("bins"))
    )
    return stats_df.join(bin_sums_df, "_group").select(
        *stats_df.columns, inline(fit_curves_udf("bins"))
    )


def _fit_curves(bins: np.ndarray) -> Iterator[dict]:
    sums = np.zeros((TREE_BINS, 8))
    sums[bins[:, 0].astype(int)] = bins[:, 1:]
    x_sums, xy_sums = sums[:, :5], sums[:, 5:]
    curves = [
        ("linear", _fit_polynomial(x_sums.sum(axis=0), xy_sums.sum(axis=0)[:2]), []),
        ("quadratic", _fit_polynomial(x_sums.sum(axis=0), xy_sums.sum(axis=0)), []),
        ("tree", [0.0] * 3, _fit_leaf_means(x_sums[:, 0], xy_sums[:, 0], TREE_DEPTH)),
    ]
    for rank, (kind, coefficients, leaf_means) in enumerate(curves):
        yield {
            "_rank": rank,
            "_kind": kind,
            "_terms": coefficients,
            "_levels": leaf_means,
        }


def _fit_polynomial(x_sums: np.ndarray, xy_sums: np.ndarray) -> list[float]:
    """Solve the normal equations for ``len(xy_sums)`` coefficients, zero-padded to length 3."""
    n_terms = len(xy_sums)
    gram_matrix = [x_sums[row : row + n_terms] for row in range(n_terms)]
    return np.linalg.lstsq(gram_matrix, xy_sums, rcond=1e-13)[0].tolist() + [0.0] * (
        3 - n_terms
    )


def _fit_leaf_means(counts: np.ndarray, y_sums: np.ndarray, depth: int) -> list[float]:
    """Recursively split the bins to minimize squared error and return each bin's leaf mean."""
    n_left = counts.cumsum()
    sum_left = y_sums.cumsum()
    n_right = n_left[-1] - n_left
    sum_right = sum_left[-1] - sum_left
    splits = np.flatnonzero((n_left >= MIN_LEAF_ROWS) & (n_right >= MIN_LEAF_ROWS))
    if not depth or not splits.size:
        return [float(sum_left[-1] / n_left[-1])] * len(counts)
    best = (
        splits[
            np.argmax(
                sum_left[splits] ** 2 / n_left[splits]
                + sum_right[splits] ** 2 / n_right[splits]
            )
        ]
        + 1
    )
    children = slice(best), slice(best, None)
    return [
        mean
        for child in children
        for mean in _fit_leaf_means(counts[child], y_sums[child], depth - 1)
    ]
