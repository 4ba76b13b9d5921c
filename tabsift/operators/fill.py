"""Missing value imputation with one fill value per column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tabsift.functions.missing import missing_count, number_sql, nan_to_null_sql
from tabsift.operators.columns import require_columns
from tabsift.operators.frequencies import fit_modes
from tabsift.operators.quantiles import column_quantiles
from tabsift.sources.models import Storable
from tabsift.workspace import run_concurrently


@dataclass(frozen=True)
class Imputer(Storable):
    """Imputer that stores one fill value per column, or None if there were no values to fit."""

    values: dict[str, object]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        constant: Mapping[str, object] | None = None,
        mean: Sequence[str] = (),
        median: Sequence[str] = (),
        mode: Sequence[str] = (),
    ) -> Self:
        """Compute the mean, exact median or mode of the columns listed for each strategy."""
        require_columns(df, [*(constant or {}), *mean, *median, *mode])
        fill_values = dict.fromkeys([*mean, *median, *mode]) | dict(constant or {})
        for fitted_values in run_concurrently(
            df.sparkSession,
            lambda: fit_means(df, mean) if mean else {},
            lambda: _fit_medians(df, median) if median else {},
            lambda: fit_modes(df, mode) if mode else {},
        ):
            fill_values.update(fitted_values)
        return cls(fill_values)

    def n_filled(self, df: DataFrame) -> Column:
        """Count the values in each row that ``transform`` will impute."""
        return missing_count(
            df.schema[c] for c, value in self.values.items() if value is not None
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values, leaving other values unchanged."""
        return df.withColumns(
            {
                name: coalesce(expr(nan_to_null_sql(df.schema[name])), lit(value))
                for name, value in self.values.items()
            }
        )


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's mean, ignoring missing values."""
    return dict(
        zip(columns, df.selectExpr(*[f"avg({number_sql(c)})" for c in columns]).first())
    )


def _fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return dict(
        column_quantiles(df, columns, {"median": 0.5}).drop("n_values").collect()
    )
