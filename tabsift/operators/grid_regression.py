"""Hierarchical grid regression that shrinks each cell's mean towards its parent cell's estimate.

The model captures clusters and nonlinear effects that a linear fit misses, and handles missing
features natively. Fitting needs one aggregate per cell of the finest grid, whose size depends only
on the bin edges.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import array_sql, double, quote_all, total
from tabsift.sources.models import Storable

Grid = Mapping[str, Sequence[float]]

MAX_CELLS = 100_000
# Candidate shrinkage strengths: the weight, in rows, given to the parent cell's estimate.
PRIOR_ROWS = (math.inf, 300.0, 100.0, 30.0, 10.0)


@dataclass(frozen=True)
class GridRegression(Storable):
    """Regression model storing the finest grid's bin edges per feature and an estimate per cell.

    Bins are right-closed. Missing and out-of-range values share one additional bin.
    """

    edges: dict[str, list[float]]
    estimates: list[float]
    prior_rows: float | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        validation_df: DataFrame,
        target: str,
        grids: Sequence[Grid],
    ) -> Self:
        """Fit on ``train_df`` and select the shrinkage strength on ``validation_df``.

        Each grid adds its edges to those of the previous grids. The first grid's means are not
        shrunk, and its empty cells use the global mean, or 0 if there are no target values.
        """
        edges = _merge_edges(grids)
        shape = [len(feature_edges) for feature_edges in edges.values()]
        if math.prod(shape) > MAX_CELLS:
            raise ValueError(f"the grids make more than {MAX_CELLS} cells")
        train_stats, validation_stats = (
            _sums(df, target, edges) for df in (train_df, validation_df)
        )
        levels = [
            _enclosing_cells(edges, _merge_edges(grids[: n + 1]))
            for n in range(len(grids))
        ]
        candidates = {
            prior: _compute_estimates(levels, *train_stats, prior)
            for prior in PRIOR_ROWS
        }

        def validation_loss(prior_rows: float) -> float:
            (counts, sums), predictions = validation_stats, candidates[prior_rows]
            return (predictions * (counts * predictions - 2 * sums)).sum()

        best_prior = min(candidates, key=validation_loss)
        return cls(
            edges,
            candidates[best_prior].tolist(),
            best_prior if best_prior < math.inf else None,
        )

    def predict(self) -> Column:
        """Return the prediction column, which is never null."""
        return expr(
            f"{array_sql(map(double, self.estimates))}[{_cell_sql(self.edges)}]"
        )


def root_mean_squared_errors(
    df: DataFrame, by: Sequence[str], target: str, estimates: Mapping[str, str]
) -> DataFrame:
    """Compute per group the labeled row count ``n_rows`` and each estimate's RMSE, named by key."""
    rmse_exprs = [
        expr(f"sqrt(avg(pow({number_sql(estimate)} - {number_sql(target)}, 2)))").alias(
            name
        )
        for name, estimate in estimates.items()
    ]
    labeled_df = df.filter(f"{number_sql(target)} IS NOT NULL")
    return labeled_df.groupBy(*quote_all(by)).agg(
        count("*").alias("n_rows"), *rmse_exprs
    )


def _merge_edges(grids: Sequence[Grid]) -> dict[str, list[float]]:
    names = dict.fromkeys(name for grid in grids for name in grid)
    return {
        name: sorted({edge for grid in grids for edge in grid.get(name, ())})
        for name in names
    }


def _cell_sql(edges: Grid) -> str:
    cell_id = "0"
    for name, feature_edges in edges.items():
        n_edges_below = total(
            f"int({number_sql(name)} > {double(edge)})" for edge in feature_edges
        )
        cell_id = f"({cell_id} * {len(feature_edges)} + nvl({n_edges_below}, 0) % {len(feature_edges)})"
    return cell_id


def _sums(df: DataFrame, target: str, edges: Grid) -> np.ndarray:
    """Compute the count and sum of target values in each cell."""
    values = df.selectExpr(
        f"{_cell_sql(edges)} AS cell", f"{number_sql(target)} AS y"
    ).dropna()
    stats = np.zeros((2, math.prod(map(len, edges.values()))))
    for cell_id, *cell_stats in (
        values.groupBy("cell").agg(count("y"), F.sum("y")).collect()
    ):
        stats[:, cell_id] = cell_stats
    return stats


def _enclosing_cells(fine: Grid, coarse: Grid) -> np.ndarray:
    """Map each fine cell to the ID of the coarse cell that contains it."""
    cell_ids = np.zeros(1, int)
    for name, fine_edges in fine.items():
        coarse_edges = coarse.get(name, [0])
        bins = [
            0,
            *(
                np.searchsorted(coarse_edges, upper) % len(coarse_edges)
                for _, upper in pairwise(fine_edges)
            ),
        ]
        cell_ids = np.add.outer(cell_ids * len(coarse_edges), bins).ravel()
    return cell_ids


def _compute_estimates(
    levels: Sequence[np.ndarray],
    counts: np.ndarray,
    sums: np.ndarray,
    prior_rows: float,
) -> np.ndarray:
    estimates = np.full(len(counts), sums.sum() / max(counts.sum(), 1))
    for depth, cell_ids in enumerate(levels):
        level_counts, level_sums = (
            np.bincount(cell_ids, weights)[cell_ids] for weights in (counts, sums)
        )
        estimates += (level_sums - level_counts * estimates) / np.maximum(
            level_counts + (prior_rows if depth else 0), 1
        )
    return estimates
