"""Min-max scaling using ranges fitted on a training set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tabsift.functions.missing import number_sql
from tabsift.functions.sqltext import double
from tabsift.operators.columns import with_sql
from tabsift.operators.describe import column_ranges
from tabsift.sources.models import Storable


@dataclass(frozen=True)
class MinMaxScaler(Storable):
    """Maps each column's fitted minimum to 0 and its maximum to 1, without clipping.

    Unlike Spark ML's scaler, it operates on scalar columns, preserves nulls, and maps a
    constant column to 0.
    """

    ranges: dict[str, list[float | None]]
    outputs: dict[str, str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> Self:
        """Fit the column ranges. Pass an input-to-output name mapping, or a list to scale in place."""
        outputs = (
            dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
        )
        return cls(column_ranges(df, list(outputs)), outputs)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace the scaled columns."""
        return with_sql(
            df, {output: self._scaled(name) for name, output in self.outputs.items()}
        )

    def _scaled(self, column: str) -> str:
        min_value, max_value = self.ranges[column]
        span = 1 if min_value == max_value else max_value - min_value
        return f"({number_sql(column)} - {double(min_value)}) / {double(span)}"
