"""Numeric imputation by chained regressions (van Buuren and Groothuis-Oudshoorn 2011).

Each incomplete feature is regressed on the others in round-robin order. A naive implementation
needs one scan per feature and iteration. However, rows with the same missingness pattern are
imputed by the same linear function of their observed values, so per-pattern cross-product sums,
computed in one scan, determine all the regressions. The same linear functions then impute the
rows inside the JVM.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, expr

from tabsift.functions.geometry import coordinate_names
from tabsift.functions.missing import is_complete_sql, number_sql
from tabsift.functions.sqltext import array_sql, double, quote_all, text
from tabsift.operators.columns import filter_rows, melt, with_sql
from tabsift.operators.linear import ESTIMATORS, Estimator
from tabsift.sources.models import Storable
from tabsift.workspace import materialize, ship_package

# Maximum number of sums held in memory at once. Larger pattern tables are processed on executors.
MAX_COLLECTED_SUMS = 1_000_000

# Maximum number of weights inlined in a query plan. Rarer patterns are imputed step by step.
MAX_INLINE_WEIGHTS = 20_000

# One regression step: the target feature's index, and the weights with the intercept last.
Step = tuple[int, list[float]]

_FEATURE_STATS = (
    "count_if(value IS NULL) AS gaps",
    "avg(value) AS mean",
    "max(abs(value)) AS largest",
    "IF(min(value) < max(value), stddev_pop(value), greatest(max(abs(value)), 1)) AS scale",
)


@dataclass(frozen=True)
class IterativeImputer(Storable):
    """Imputer that applies a chain of linear regressions to standardised features.

    Missing values are initialised to the mean. Features that were complete at fit time only get
    this mean imputation. Entirely missing columns are excluded from the features and left unchanged.
    """

    features: list[str]
    means: list[float]
    scales: list[float]
    steps: list[Step]
    common_gaps: list[list[int]] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        estimator: str = "bayesian_ridge",
        max_iterations: int = 10,
        tolerance: float = 1e-3,
    ) -> Self:
        """Regress each incomplete feature, fewest missing first, up to ``max_iterations`` times.

        Stops once every row's total absolute change in imputed values is below ``tolerance``
        times the largest absolute observed value. ``estimator`` is ``bayesian_ridge`` or
        ``least_squares``.
        """
        if estimator not in ESTIMATORS:
            raise ValueError(
                f"unknown estimator {estimator!r}; choose from {list(ESTIMATORS)}"
            )
        melted = melt(df, {name: number_sql(name) for name in features})
        stats = (
            melted.groupBy("feature").agg(*map(expr, _FEATURE_STATS)).dropna().collect()
        )
        stats.sort(key=lambda row: features.index(row.feature))
        mean_imputer = cls(
            *(
                [row[column] for row in stats]
                for column in ("feature", "mean", "scale")
            ),
            [],
        )
        imputation_order = [
            i
            for _, i in sorted((row.gaps, i) for i, row in enumerate(stats) if row.gaps)
        ]
        if not imputation_order or len(stats) < 2 or max_iterations < 1:
            return mean_imputer

        fitted = mean_imputer._learn(
            df, imputation_order * max_iterations, ESTIMATORS[estimator]
        )
        changes = fitted._largest_changes(df)
        threshold = tolerance * max(row.largest for row in stats)
        n_iterations = next(
            (i + 1 for i, change in enumerate(changes) if change < threshold),
            max_iterations,
        )
        return replace(
            fitted, steps=fitted.steps[: n_iterations * len(imputation_order)]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the features to double and impute missing values. Supports streaming DataFrames."""
        if not self.features:
            return df
        size = len(self.features) + 1
        missing_masks = np.array(
            [np.isin(range(size), indices) for indices in self.common_gaps], bool
        )
        matrices = _fillers(missing_masks.reshape(-1, size), self.steps)
        inline_weights = [
            [
                weights if is_missing else None
                for weights, is_missing in zip(matrix.tolist(), mask)
            ]
            for matrix, mask in zip(matrices, missing_masks)
        ]
        pattern_index = f"int(array_position({_array_literal_sql(self.common_gaps, 'array<array<int>>')}, _gaps)) - 1"
        matrix = f"get({_array_literal_sql(inline_weights, 'array<array<array<double>>>')}, {pattern_index})"
        direct_sql = (
            f"transform({matrix}, weights -> {_dot_product_sql('weights', '_z')})"
        )
        stepwise_sql = f"aggregate({self._iterations()}, _z, (z, steps) -> {_iteration_sql('z', 'steps')})"
        imputed_sql = f"IF({is_complete_sql(self.features)}, NULL, coalesce({direct_sql}, {stepwise_sql}))"
        feature_exprs = {
            name: f"nvl({number_sql(name)}, {double(mean)} + {double(scale)} * nvl(_filled[{i}], 0))"
            for i, (name, mean, scale) in enumerate(
                zip(self.features, self.means, self.scales)
            )
        }
        imputed_df = with_sql(
            with_sql(self._with_gaps(df), {"_filled": imputed_sql}), feature_exprs
        )
        return imputed_df.selectExpr(*quote_all(df.columns))

    def _standardised(self) -> list[str]:
        return [
            f"(({number_sql(name)} - {double(mean)}) / {double(scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def _visits(self) -> list[int]:
        return list(dict.fromkeys(target for target, _ in self.steps))

    def _with_gaps(self, df: DataFrame) -> DataFrame:
        """Add the standardised vector ``_z`` and the missing feature indices ``_gaps``.

        ``_z`` is zero-filled and ends with a 1 for the intercept. ``_gaps`` is in imputation order.
        """
        values = self._standardised()
        missing_indices = array_sql(
            f"IF({values[i]} IS NULL, {i}, NULL)" for i in self._visits()
        )
        z = array_sql([*(f"coalesce({value}, 0D)" for value in values), "1D"])
        return with_sql(
            df, {"_z": z, "_gaps": f"array_except({missing_indices}, array(int(NULL)))"}
        )

    def _iterations(self) -> str:
        """Return SQL for the weights of all steps, indexed by iteration and then target feature."""
        iterations = map(dict, batched(self.steps, len(self._visits()) or 1))
        weights = [
            list(map(steps.get, range(len(self.features)))) for steps in iterations
        ]
        return _array_literal_sql(weights, "array<array<array<double>>>")

    def _largest_changes(self, df: DataFrame) -> Sequence[float]:
        """Return each iteration's maximum per-row sum of absolute changes in imputed values."""
        incomplete_df = self._with_gaps(
            filter_rows(df, ~expr(is_complete_sql(self.features)))
        )
        next_states = (
            f"array_append(states, {_iteration_sql('element_at(states, -1)', 'steps')})"
        )
        states = f"aggregate({self._iterations()}, array(_z), (states, steps) -> {next_states})"
        abs_delta = f"abs(states[i + 1][gap] - states[i][gap]) * {array_sql(map(double, self.scales))}[gap]"
        row_change = f"aggregate(_gaps, 0D, (so_far, gap) -> so_far + {abs_delta})"
        n_iterations = len(self.steps) // len(self._visits())
        return (
            incomplete_df.selectExpr("_gaps", f"{states} AS states")
            .selectExpr(
                f"transform(sequence(0, {n_iterations - 1}), i -> {row_change}) AS changes"
            )
            .selectExpr(*[f"max(changes[{i}])" for i in range(n_iterations)])
            .first()
        )

    def _learn(
        self, df: DataFrame, targets: Sequence[int], estimator: Estimator
    ) -> Self:
        """Fit one regression step per target, in order, from a single scan of the data."""
        values = self._standardised()
        z = coordinate_names("z", len(self.features))
        standardised_df = df.selectExpr(
            f"{array_sql([*(f'{value} IS NULL' for value in values), 'false'])} AS lacks",
            *[f"coalesce({value}, 0D) AS {name}" for value, name in zip(values, z)],
        )
        patterns = materialize(
            standardised_df.groupBy("lacks").agg(_sums_of_products(z).alias("sums"))
        )
        max_patterns = MAX_COLLECTED_SUMS // (len(z) + 1) ** 2
        by_frequency = patterns.orderBy(element_at("sums", -1).desc(), "lacks")
        common = _MissingPatterns(by_frequency.limit(max_patterns + 1).toArrow())
        fits_on_driver = len(common.lacks) <= max_patterns
        compute_products = (
            common.products
            if fits_on_driver
            else _distributed_products(patterns, max_patterns)
        )

        steps = []
        for target in targets:
            weights = estimator(
                compute_products(steps, target), target, np.array(self.scales)
            )
            steps.append((target, weights.tolist()))
        inline_masks = common.lacks[
            common.lacks.sum(axis=1).cumsum() * len(z) <= MAX_INLINE_WEIGHTS
        ]
        missing_indices = [
            [target for target in dict.fromkeys(targets) if mask[target]]
            for mask in inline_masks
        ]
        return replace(self, steps=steps, common_gaps=missing_indices)


class _MissingPatterns:
    """A batch of missingness patterns, each with the cross-product sums of its zero-filled rows."""

    def __init__(self, table: pa.Table | pa.RecordBatch) -> None:
        self.lacks = np.array(table["lacks"].to_pylist())
        self._sums = np.array(
            [_to_symmetric_matrix(sums) for sums in table["sums"].to_pylist()]
        )
        self._fillers, self._steps_taken = None, 0

    def products(self, steps: Sequence[Step], target: int) -> np.ndarray:
        """Return cross-product sums of the rows where ``target`` is observed, after ``steps``."""
        self._fillers = _fillers(self.lacks, steps[self._steps_taken :], self._fillers)
        self._steps_taken, observed = len(steps), ~self.lacks[:, target]
        matrices = self._fillers[observed]
        return (matrices @ self._sums[observed] @ matrices.transpose(0, 2, 1)).sum(
            axis=0
        )


def _distributed_products(
    patterns: DataFrame, batch_size: int
) -> Callable[[list[Step], int], np.ndarray]:
    """Return a distributed ``_MissingPatterns.products`` that scans only the pattern table."""
    ship_package(patterns.sparkSession)

    def compute_products(steps: list[Step], target: int) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(batch_size + 1):
                    sums = _MissingPatterns(chunk).products(steps, target).ravel()
                    yield pa.record_batch({"at": np.arange(len(sums)), "sum": sums})

        totals = (
            patterns.mapInArrow(compute_partial_sums, "at long, sum double")
            .groupBy("at")
            .sum("sum")
        )
        flat = [total for _, total in sorted(totals.collect())]
        return np.reshape(flat, (int(len(flat) ** 0.5), -1))

    return compute_products


def _fillers(
    missing_masks: np.ndarray, steps: Sequence[Step], initial: np.ndarray | None = None
) -> np.ndarray:
    """Return, for each pattern, the matrix that maps a zero-filled row to its imputed row."""
    matrices = (
        np.tile(np.eye(missing_masks.shape[1]), (len(missing_masks), 1, 1))
        if initial is None
        else initial
    )
    for target, weights in steps:
        matrices[missing_masks[:, target], target] = (
            np.array(weights) @ matrices[missing_masks[:, target]]
        )
    return matrices


def _iteration_sql(z: str, steps: str) -> str:
    """Return SQL for a row after one iteration, which re-imputes each of its missing values."""
    updated_row = f"transform(now, (value, at) -> IF(at = gap, {_dot_product_sql(f'{steps}[gap]', 'now')}, value))"
    return f"aggregate(_gaps, {z}, (now, gap) -> {updated_row})"


def _dot_product_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (so_far, term) -> so_far + term)"


def _array_literal_sql(value: list, kind: str) -> str:
    """Return SQL for a large nested array, encoded as one JSON literal so it is parsed once."""
    return f"from_json({text(json.dumps(value))}, '{kind}')"


def _sums_of_products(values: Sequence[str]) -> Column:
    """Aggregate the upper triangle of the cross-product matrix of the values and a constant 1."""
    terms = [*values, "1D"]
    return expr(
        array_sql(f"sum({a} * {b})" for i, a in enumerate(terms) for b in terms[i:])
    )


def _to_symmetric_matrix(triangle: Sequence[float]) -> np.ndarray:
    size = int((2 * len(triangle)) ** 0.5)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T
