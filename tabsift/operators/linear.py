"""Linear regression from cross-product sums aggregated in Spark.

``products`` is the Gram matrix of the standardised features followed by a constant 1 column.
An estimator regresses feature ``target`` on the other features, and returns one weight for each
row of the matrix: 0 for the target itself, and the intercept last.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import (
    array_sql,
    as_column,
    double,
    quote,
    quote_all,
    total,
)
from tabsift.sources.models import Storable

Estimator = Callable[[np.ndarray, int, np.ndarray], np.ndarray]

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-11

# Uninformative Gamma prior for the noise and weight precisions, and the stopping criteria.
_PRIOR = 1e-6
_WEIGHT_TOLERANCE = 1e-3
_MAX_UPDATES = 300


@dataclass(frozen=True)
class LinearModel(Storable):
    """Least-squares model with one slope per feature and a global or per-cluster intercept."""

    features: list[str]
    slopes: list[float]
    intercepts: list[float]
    cluster: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        cluster: str | None = None,
    ) -> Self:
        """Fit the model on complete rows in a single scan.

        ``cluster`` names a low-cardinality column of zero-based cluster IDs.
        """
        value_exprs = [number_sql(name) for name in (*features, target)]
        cov_sql = array_sql(
            array_sql(f"covar_pop({a}, {b})" for b in value_exprs) for a in value_exprs
        )
        agg_exprs = [
            "count(1)",
            array_sql(f"avg({expr})" for expr in value_exprs),
            cov_sql,
        ]
        complete_df = df.dropna(
            subset=quote_all([*features, target, cluster or target])
        )
        grouped = complete_df.groupBy(
            as_column(cluster) if cluster else F.expr("int(0)")
        )
        cluster_stats = sorted(grouped.agg(*map(F.expr, agg_exprs)).collect())
        if not cluster_stats:
            raise ValueError("there are no complete rows")
        cluster_ids, counts, means, covariances = map(np.array, zip(*cluster_stats))

        within_scatter = np.tensordot(counts, covariances, 1)
        scales = np.sqrt(
            np.where(np.diag(within_scatter) > 0, np.diag(within_scatter), 1)
        )
        corr = within_scatter / np.outer(scales, scales)
        weights = (
            np.linalg.pinv(corr[:-1, :-1], _COLLINEARITY_TOLERANCE, hermitian=True)
            @ corr[:-1, -1]
        )
        slopes = weights * scales[-1] / scales[:-1]
        cluster_intercepts = means[:, -1] - means[:, :-1] @ slopes
        # The last entry is the global intercept, the fallback for clusters with no training rows.
        intercepts = np.full(
            cluster_ids.max() + 2, np.average(cluster_intercepts, weights=counts)
        )
        intercepts[cluster_ids] = cluster_intercepts
        return cls(list(features), slopes.tolist(), intercepts.tolist(), cluster)

    def prediction_sql(self) -> str:
        """Return a SQL expression for the prediction, which is null if any feature is missing."""
        cluster_id = quote(self.cluster) if self.cluster else "0"
        intercept_sql = f"get({array_sql(map(double, self.intercepts))}, {cluster_id})"
        terms = [
            f"{double(w)} * {number_sql(name)}"
            for name, w in zip(self.features, self.slopes)
        ]
        return total(
            [f"coalesce({intercept_sql}, {double(self.intercepts[-1])})", *terms]
        )


def least_squares(products: np.ndarray, target: int, scales: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares, using the minimum-norm solution if features are collinear."""
    xx, xy, _ = _centre_products(products, target)
    return _with_intercept(
        products,
        target,
        np.linalg.pinv(xx, _COLLINEARITY_TOLERANCE, hermitian=True) @ xy,
    )


def bayesian_ridge(products: np.ndarray, target: int, scales: np.ndarray) -> np.ndarray:
    """Fit ridge regression with the evidence-maximising penalty (MacKay 1992; Tipping 2001).

    The penalty applies to the weights in the features' original units, given by ``scales``.
    """
    xx, xy, yy = _centre_products(products, target)
    n = products[-1, -1]
    target_scale = scales[target]
    feature_scales = np.delete(scales, target)
    xy, yy = xy * target_scale, yy * target_scale**2

    def invert_penalised_gram() -> np.ndarray:
        penalised = xx + np.diag(weight_precision / noise_precision / feature_scales**2)
        scaling = np.sqrt(np.outer(np.diag(penalised), np.diag(penalised)))
        return (
            np.linalg.pinv(penalised / scaling, _COLLINEARITY_TOLERANCE, hermitian=True)
            / scaling
        )

    noise_precision, weight_precision, prev_coefs = (
        1 / (yy / n + np.finfo(float).eps),
        1.0,
        None,
    )
    for _ in range(_MAX_UPDATES):
        gram_inverse = invert_penalised_gram()
        weights = gram_inverse @ xy
        rss = max(yy - 2 * weights @ xy + weights @ xx @ weights, 0.0)
        effective_dof = np.trace(gram_inverse @ xx)
        coefs = weights / feature_scales
        weight_precision = (effective_dof + 2 * _PRIOR) / (coefs @ coefs + 2 * _PRIOR)
        noise_precision = (n - effective_dof + 2 * _PRIOR) / (rss + 2 * _PRIOR)
        if (
            prev_coefs is not None
            and np.abs(coefs - prev_coefs).sum() < _WEIGHT_TOLERANCE
        ):
            break
        prev_coefs = coefs
    return _with_intercept(
        products, target, invert_penalised_gram() @ xy / target_scale
    )


ESTIMATORS = {"bayesian_ridge": bayesian_ridge, "least_squares": least_squares}


def _centre_products(
    products: np.ndarray, target: int
) -> tuple[np.ndarray, np.ndarray, float]:
    sums, n = products[-1, :-1], products[-1, -1]
    centred = products[:-1, :-1] - np.outer(sums, sums) / n
    # Zero out features that are constant in these rows; any remaining variance is rounding error.
    has_variance = np.diag(centred) > _COLLINEARITY_TOLERANCE * np.maximum(
        np.diag(products)[:-1], _COLLINEARITY_TOLERANCE * n
    )
    centred = centred * np.outer(has_variance, has_variance)
    is_predictor = np.arange(len(sums)) != target
    return (
        centred[np.ix_(is_predictor, is_predictor)],
        centred[is_predictor, target],
        centred[target, target],
    )


def _with_intercept(
    products: np.ndarray, target: int, slopes: np.ndarray
) -> np.ndarray:
    means = products[-1, :-1] / products[-1, -1]
    weights = np.insert(slopes, target, 0.0)
    return np.append(weights, means[target] - weights @ means)
