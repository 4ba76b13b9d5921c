"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tabsift.workspace import ship_package

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20


def map_batches(
    df: DataFrame, work: Callable[[Batches], Iterable[dict | list[dict]]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns or lists of row dicts."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for result in work(batch for batch in batches if batch.num_rows):
            if isinstance(result, dict):
                yield pa.RecordBatch.from_pydict(result, arrow_schema)
            else:
                yield pa.RecordBatch.from_pylist(result, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_arrays(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to slices of a column. ``func_factory`` creates it once per task."""
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for array in arrays:
            yield from map(func, iter_slices(array, slice_bytes))
        pa.default_memory_pool().release_unused()

    return run(column)


def map_values(
    column: Column, func_factory: Callable[[], Callable], return_type: str
) -> Column:
    """Apply a scalar function to each value of a column. See ``map_arrays``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_array_func() -> Callable[[pa.Array], pa.Array]:
        func = func_factory()
        return lambda array: pa.array(
            [func(value) for value in array.to_pylist()], arrow_type
        )

    return map_arrays(column, make_array_func, return_type)


def iter_slices[T: (pa.Array, pa.RecordBatch)](
    rows: T, limit: int = SLICE_BYTES
) -> Iterator[T]:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized row gets its own slice."""
    if len(rows) <= 1 or rows.nbytes <= limit:
        yield rows
        return
    step = -(-len(rows) // -(-rows.nbytes // limit))
    for start in range(0, len(rows), step):
        yield from iter_slices(rows.slice(start, step), limit)


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str], min_rows: int = 1
) -> Iterator[dict[str, np.ndarray]]:
    """Yield groups of consecutive rows with equal ``keys``, buffering only one batch and one group.

    All columns must be numeric or fixed-length numeric lists. Lists are returned as matrices.
    """
    pending = None
    for batch in batches:
        rows = {name: _to_numpy(batch[name]) for name in batch.column_names}
        if pending:
            rows = {
                name: np.concatenate([pending[name], values])
                for name, values in rows.items()
            }
        key_changed = np.any([rows[key][1:] != rows[key][:-1] for key in keys], axis=0)
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        for start, end in pairwise(starts):
            if end - start >= min_rows:
                yield {name: values[start:end] for name, values in rows.items()}
        pending = {name: values[starts[-1] :] for name, values in rows.items()}
    if pending and len(pending[keys[0]]) >= min_rows:
        yield pending


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()
