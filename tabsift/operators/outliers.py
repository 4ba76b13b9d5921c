"""Outlier detection, scoring, capping and removal using Tukey fences or z-scores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import double, quote, total
from tabsift.operators.columns import melt_numbers, with_sql
from tabsift.operators.describe import describe
from tabsift.operators.ordering import number_small_frame
from tabsift.operators.quantiles import fit_quantiles, sketch_sql
from tabsift.sources.models import Storable
from tabsift.workspace import create_literal_df

INNER_FENCE = 1.5
OUTER_FENCE = 3.0

_Q1_Q3 = (0.25, 0.75)
_FENCES_SCHEMA = "feature string, k double, q1 double, q3 double, lower_fence double, upper_fence double"


@dataclass(frozen=True)
class Fences(Storable):
    """Tukey fences at ``k`` interquartile ranges beyond each column's fitted quartiles.

    A column with no values at fit time has no fences, and therefore no outliers.
    """

    quartiles: dict[str, list[float | None]]
    k: float = INNER_FENCE

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        k: float = INNER_FENCE,
        exact: bool = True,
    ) -> Self:
        """Fit quartiles for all columns together; ``exact=False`` approximates them in one scan."""
        if exact:
            order_stats = fit_quantiles(df, columns, _Q1_Q3)
            quartiles = {
                name: list(map(stats.quantile, _Q1_Q3))
                for name, stats in order_stats.items()
            }
        else:
            sketch = expr(sketch_sql(_Q1_Q3))
            quartiles = dict(
                melt_numbers(df, columns).groupBy("feature").agg(sketch).collect()
            )
        return cls({name: quartiles.get(name, [None, None]) for name in columns}, k)

    def lower(self, column: str) -> float | None:
        """Return the column's lower fence."""
        q1, q3 = self.quartiles[column]
        return None if q1 is None else q1 - self.k * (q3 - q1)

    def upper(self, column: str) -> float | None:
        """Return the column's upper fence."""
        q1, q3 = self.quartiles[column]
        return None if q3 is None else q3 + self.k * (q3 - q1)

    def n_above(self) -> Column:
        """Return an expression counting the values in a row that exceed their upper fences."""
        return expr(total(f"IF({self._above(name)}, 1, 0)" for name in self.quartiles))

    def cap(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Cap values at their upper fence, in place or in a new ``<column><suffix>`` column.

        Missing values become null rather than the fence value.
        """
        return with_sql(
            df, {name + suffix: self._capped(name) for name in self.quartiles}
        )

    def add_excess(self, df: DataFrame, suffix: str = "_outliers_upper") -> DataFrame:
        """Add each value's excess over its upper fence: 0 if not above it, null if missing."""
        return with_sql(
            df, {name + suffix: self._excess(name, "0D") for name in self.quartiles}
        )

    def rows_reaching_upper(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows at or above the upper fence, with an added ``upper_fence`` column."""
        fence_sql = double(self.upper(column))
        return with_sql(
            df.filter(f"{number_sql(column)} >= {fence_sql}"),
            {"upper_fence": fence_sql},
        )

    def count_outliers(
        self, df: DataFrame, k_values: Sequence[float] | None = None
    ) -> DataFrame:
        """Return quartiles, fences and counts strictly outside the fences, per column and ``k``."""
        fence_variants = [replace(self, k=k) for k in k_values or [self.k]]
        fences_df = create_literal_df(
            df.sparkSession,
            [
                (name, fences.k, *quartiles, fences.lower(name), fences.upper(name))
                for name, quartiles in self.quartiles.items()
                for fences in fence_variants
            ],
            _FENCES_SCHEMA,
        )
        values_df = melt_numbers(df, list(self.quartiles)).join(
            broadcast(fences_df), "feature"
        )
        agg_exprs = {
            "n_values": "count(1)",
            "n_below": "count_if(value < lower_fence)",
            "n_above": "count_if(value > upper_fence)",
        }
        counts_df = values_df.groupBy("feature", "k").agg(
            *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
        )
        report_df = fences_df.join(
            broadcast(counts_df), ["feature", "k"], "left"
        ).fillna(0, list(agg_exprs))
        return report_df.select(
            "feature", "k", "n_values", *fences_df.columns[2:], "n_below", "n_above"
        )

    def rank_upper_outliers(self, df: DataFrame) -> DataFrame:
        """Rank the columns that have upper outliers by descending outlier count."""
        counts_df = self.count_outliers(df).selectExpr(
            "feature", "upper_fence", "n_above AS n_outliers"
        )
        return number_small_frame(
            counts_df.filter("n_outliers > 0"),
            ["-n_outliers", "feature"],
            "outlier_rank",
        )

    def describe_excess(self, df: DataFrame) -> DataFrame:
        """Return each column's upper fence and summary statistics of its positive excesses."""
        columns = list(self.quartiles)
        excess_df = df.selectExpr(
            *[f"{self._excess(name)} AS {quote(name)}" for name in columns]
        )
        fences_df = create_literal_df(
            df.sparkSession,
            [(name, self.upper(name)) for name in columns],
            "feature string, upper_fence double",
        )
        return (
            describe(excess_df, columns)
            .join(broadcast(fences_df), "feature")
            .selectExpr(
                "feature",
                "upper_fence",
                "n_values AS n_outliers",
                "mean AS mean_excess",
                "std AS std_excess",
                "min_value AS min_excess",
                "q1 AS q1_excess",
                "median AS median_excess",
                "q3 AS q3_excess",
                "max_value AS max_excess",
            )
        )

    def _above(self, column: str) -> str:
        return f"{number_sql(column)} > {double(self.upper(column))}"

    def _capped(self, column: str) -> str:
        return f"IF({self._above(column)}, {double(self.upper(column))}, {number_sql(column)})"

    def _excess(self, column: str, otherwise: str = "NULL") -> str:
        upper = self.upper(column)
        value_sql = quote(column)
        fence_sql = double(math.inf if upper is None else upper)
        return f"nanvl(IF({value_sql} <= {fence_sql}, {otherwise}, {value_sql} - {fence_sql}), NULL)"


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    k: float = INNER_FENCE,
    fence_column: str | None = None,
) -> DataFrame:
    """Keep rows strictly inside both fences, column by column. Drop rows with missing values too.

    Each column's fences are fitted on the rows that passed the previous filters. If
    ``fence_column`` is set, its fences are applied to every column.
    """
    for name in columns:
        fit_column = fence_column or name
        fences = Fences.fit(df, [fit_column], k)
        lower = double(fences.lower(fit_column))
        upper = double(fences.upper(fit_column))
        df = df.filter(f"{quote(name)} > {lower} AND {quote(name)} < {upper}")
    return df


def find_zscore_outliers(df: DataFrame, column: str, limit: float = 3.0) -> DataFrame:
    """Return rows over ``limit`` sample standard deviations from the mean, with ``z_score``."""
    value_sql = number_sql(column)
    mean, stddev = df.selectExpr(
        f"avg({value_sql})",
        f"IF(min({value_sql}) < max({value_sql}), stddev_samp({value_sql}), NULL)",
    ).first()
    scored_df = with_sql(
        df, {"z_score": f"try_divide({value_sql} - {double(mean)}, {double(stddev)})"}
    )
    return scored_df.filter(f"abs(z_score) > {double(limit)}")
