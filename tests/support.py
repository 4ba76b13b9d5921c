"""Shared test helpers for loading sample tables, querying them in DuckDB and comparing results."""

import contextlib
import io
import math
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tabsift.sources.tables import get_table_path


def get_sample_dir(name: str) -> str:
    """Return the path of a sample data directory, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def plan_of(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a sample table into pandas without using Spark."""
    return pd.read_parquet(get_table_path(data_dir, name))


def make_keyed_points(frame: Callable, points: Sequence) -> tuple[list[int], DataFrame]:
    """Return shuffled keys and a DataFrame with keys in ``id`` and points in ``x0, x1, ...``."""
    points = np.asarray(points, float)
    keys = np.random.default_rng(0).permutation(len(points)).tolist()
    schema = "id bigint, " + ", ".join(f"x{i} double" for i in range(points.shape[1]))
    return keys, frame(
        schema, [(key, *point) for key, point in zip(keys, points.tolist())]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted in an order that is robust to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to seven significant digits."""
    actual = to_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result is non-empty and matches the schema and rows of the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert expected.num_rows
    assert_rows_equal(actual, to_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type.value_type if pa.types.is_list(f.type) else f.type))
        for f in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(cell) for cell in row if not isinstance(cell, float) and cell is not None
    ]
    rounded = [float(f"{cell:.6g}") for cell in row if isinstance(cell, float)]
    floats = [cell for cell in row if isinstance(cell, float)]
    return non_floats, [cell is None for cell in row], rounded, floats


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-11) or (
            got != got and wanted != wanted
        )
    return got == wanted
