"""Sparse one-hot encoding for features whose cardinality is too high for a column per category.

Categories are kept in DataFrames and indexed with a distributed sort. Each row is encoded as
the indices of its non-zero indicators, as in a sparse vector.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabsift.functions.missing import nan_to_null_sql
from tabsift.functions.sqltext import array_sql, text
from tabsift.operators.columns import (
    unique_column_name,
    require_columns,
    select_columns,
    with_sql,
)
from tabsift.operators.joins import lookup_join, union_all
from tabsift.operators.ordering import number_rows
from tabsift.sources import filesystem
from tabsift.workspace import run_concurrently


@dataclass(frozen=True)
class SparseEncoder:
    """Stores each column's cardinality and a lookup table of ``value`` to zero-based ``rank``.

    Indicators are indexed from 0, by column and then by ascending value. Values are compared in
    their original type, without normalization. Missing and unseen values have no indicator.
    """

    categories: dict[str, DataFrame]
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Index each column's distinct values. Only their counts are collected to the driver."""
        require_columns(df, columns)

        def index_categories(name: str) -> tuple[DataFrame, int]:
            distinct_df = (
                df.selectExpr(f"{nan_to_null_sql(df.schema[name])} AS value")
                .dropna()
                .distinct()
            )
            ranked_df = number_rows(distinct_df, ["value"], "rank", start=0)
            return ranked_df, ranked_df.count()

        tables, sizes = zip(
            *run_concurrently(
                df.sparkSession, *[partial(index_categories, c) for c in columns]
            )
        )
        return cls(dict(zip(columns, tables)), dict(zip(columns, sizes)))

    @property
    def n_indicators(self) -> int:
        """The length of the encoded vectors."""
        return sum(self.sizes.values())

    def indicators(self) -> DataFrame:
        """Return each category's ``feature``, string ``value`` and ``indicator`` index."""
        return union_all(
            table.selectExpr(
                f"{text(name)} AS feature",
                "string(value) AS value",
                f"rank + {offset} AS indicator",
            )
            for (name, table), offset in zip(
                self.categories.items(), self._firsts(dropped=0)
            )
        )

    def transform(
        self,
        df: DataFrame,
        output_col: str = "hot_indices",
        drop_first_col: str | None = None,
    ) -> DataFrame:
        """Add each row's non-zero indicator indices, in ascending order, as ``output_col``.

        If set, ``drop_first_col`` holds the encoding without each redundant first category.
        Small lookup tables are broadcast; larger ones are joined with salting on skewed keys.
        """
        joined_df, rank_cols = df, []
        for name, table in self.categories.items():
            rank_cols.append(unique_column_name(f"_rank{len(rank_cols)}", df))
            joined_df = lookup_join(
                joined_df, table.toDF(name, rank_cols[-1]), [name], "left"
            )
        output_exprs = {output_col: self._numbers(rank_cols, dropped=0)}
        if drop_first_col:
            output_exprs[drop_first_col] = self._numbers(rank_cols, dropped=1)
        return with_sql(
            select_columns(joined_df, [*df.columns, *rank_cols]), output_exprs
        ).drop(*rank_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory."""
        tables = enumerate(self.categories.values())
        writes = [
            partial(table.write.parquet, f"{path}/column={i}") for i, table in tables
        ]
        run_concurrently(spark, *writes)
        filesystem.write_text(
            spark, f"{path}/sizes.json", json.dumps(self.sizes, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        sizes = json.loads(filesystem.read_text(spark, f"{path}/sizes.json"))
        tables = [spark.read.parquet(f"{path}/column={i}") for i in range(len(sizes))]
        return cls(dict(zip(sizes, tables)), sizes)

    def _firsts(self, dropped: int) -> list[int]:
        return list(
            accumulate(
                (max(size - dropped, 0) for size in self.sizes.values()), initial=0
            )
        )

    def _numbers(self, rank_cols: Sequence[str], dropped: int) -> str:
        index_exprs = (
            f"IF({rank_col} >= {dropped}, {rank_col} - {dropped} + {offset}L, NULL)"
            for rank_col, offset in zip(rank_cols, self._firsts(dropped))
        )
        return f"array_compact({array_sql(index_exprs)})"
