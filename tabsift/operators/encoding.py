"""One-hot encoding of categorical columns."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    concat,
    from_json,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from tabsift.functions.sqltext import as_column
from tabsift.operators.frequencies import value_counts
from tabsift.sources.models import Storable


@dataclass(frozen=True)
class OneHotEncoder(Storable):
    """One-hot encoder that stores each column's sorted categories as strings.

    Nulls and values not seen during fitting are encoded as all zeros.
    """

    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_categories: int | None = None
    ) -> Self:
        """Learn the categories of all columns in one scan.

        Categories are collected to the driver because they become column names. Exceeding
        ``max_categories`` in total raises an error, to guard against encoding an ID by mistake.
        """
        distinct_df = value_counts(df, columns).drop("n_values")
        rows = (
            distinct_df.collect()
            if max_categories is None
            else distinct_df.take(max_categories + 1)
        )
        if max_categories is not None and len(rows) > max_categories:
            raise ValueError(
                f"{', '.join(columns)} have more than {max_categories} categories"
            )
        categories = {name: [] for name in columns}
        for name, category in rows:
            categories[name].append(category)
        for name in columns:
            categories[name].sort(
                key=float if isinstance(df.schema[name].dataType, NumericType) else str
            )
        return cls(categories)

    def drop_first(self) -> Self:
        """Return an encoder without each column's first category, whose indicator is redundant."""
        return type(self)(
            {name: values[1:] for name, values in self.categories.items()}
        )

    def labels(self) -> list[str]:
        """Return the ``<column>_<category>`` label of every indicator, in order."""
        return [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]

    def indicator_array(self) -> Column:
        """Return an array column of all indicators, in the order of ``labels``."""
        arrays = [array().cast("array<int>")]
        for name, values in self.categories.items():
            position = self._position(name)
            zeros = array_repeat(lit(0), len(values))
            one_hot = F.slice(array_insert(zeros, position, lit(1)), 1, len(values))
            arrays.append(when(position > 0, one_hot).otherwise(zeros))
        return concat(*arrays)

    def hot_labels(self) -> Column:
        """Return an array column with the labels of the indicators set to 1."""
        labels = [
            when(self._position(name) > 0, concat(lit(f"{name}_"), _as_string(name)))
            for name in self.categories
        ]
        return array_compact(array(*labels).cast("array<string>"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with indicator columns, appended after the other columns.

        Column names are case-insensitive in Spark and most catalogs, so a label that matches an
        earlier column ignoring case is suffixed with ``#2``, ``#3`` and so on.
        """
        passthrough_cols = df.drop(*self.categories).columns
        name_counts = Counter(name.lower() for name in passthrough_cols)
        output_cols = list(passthrough_cols)
        for label in self.labels():
            name_counts[label.lower()] += 1
            output_cols.append(
                label
                if name_counts[label.lower()] == 1
                else f"{label}#{name_counts[label.lower()]}"
            )

        indexed_df = df.select(
            *map(as_column, passthrough_cols), *map(self._position, self.categories)
        )
        aliases = [f"c{i}" for i in range(len(passthrough_cols) + len(self.categories))]
        indicator_exprs = [
            f"int({alias} = {position})"
            for alias, values in zip(
                aliases[len(passthrough_cols) :], self.categories.values()
            )
            for position in range(1, len(values) + 1)
        ]
        return (
            indexed_df.toDF(*aliases)
            .selectExpr(*aliases[: len(passthrough_cols)], *indicator_exprs)
            .toDF(*output_cols)
        )

    def _position(self, name: str) -> Column:
        """Return the 1-based category index, or 0. Categories are never interpolated into SQL."""
        values = from_json(lit(json.dumps(self.categories[name])), "array<string>")
        return coalesce(array_position(values, _as_string(name)), lit(0)).cast("int")


def _as_string(name: str) -> Column:
    return as_column(name).cast("string")
