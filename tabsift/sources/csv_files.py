"""Read and write CSV files with a header, standard quoting and arbitrary text values.

Values may span lines, so Spark normally reads each file in a single task. Large files are instead
split into byte ranges (see ``csv_ranges``), and their records go through the same parser. For
non-seekable files, records are reassembled from lines (see ``csv_lines``).
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline, lit, lower, min_by, transform
from pyspark.sql.types import IntegralType, StructType

from tabsift.functions.sqltext import quote
from tabsift.operators.columns import (
    columns_of_type,
    unique_column_name,
    nan_to_null,
    normalize_name,
    select_columns,
    with_names,
    with_sql,
)
from tabsift.operators.missing import placeholder_to_null
from tabsift.operators.ordering import number_rows
from tabsift.sources.csv_lines import CsvRecords, read_multiline_records
from tabsift.sources.csv_ranges import CsvFiles
from tabsift.workspace import estimate_size_in_bytes, get_max_partition_bytes

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling and backslashes are literal, as in RFC 4180.
_DIALECT = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, header: bool = True
) -> None:
    """Write a new directory of CSV files, with headers by default. Null and NaN are left empty."""
    writer = nan_to_null(df).write.option("maxRecordsPerFile", rows_per_file)
    writer.csv(str(path), header=header, **_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    row_index: str | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema. Empty fields and NaN become null.

    Fails if a header does not match the schema or a value has the wrong type. ``row_index`` names
    a leading zero-based index column, ordered by file name and position within the file.
    ``range_bytes`` sets the split size and affects neither the rows nor their indices.
    """
    df = spark.read.csv(
        str(path), schema, header=True, enforceSchema=False, **_READ_OPTIONS
    )
    force_split = bool(row_index or range_bytes)
    may_be_large = estimate_size_in_bytes(df) > get_max_partition_bytes(spark)
    files = CsvFiles.at(spark, path) if force_split or may_be_large else None
    if csv_records := files and _cut(files, path, force_split, range_bytes):
        _require_header(csv_records.headers, df.columns)
        return _normalize_nulls(
            _parse_records(csv_records.records, df.schema, row_index)
        )
    return _normalize_nulls(
        _add_whole_file_row_index(df, row_index) if row_index else df
    )


def infer_csv(
    spark: SparkSession,
    path: str,
    key: str | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files, inferring the schema from all rows.

    Integer columns are cast to bigint. Column names are normalized and must remain unique. An
    unnamed first column, such as an exported row index, is named ``key``. All files must have the
    same header.
    """
    files = CsvFiles.at(spark, path)
    csv_records = files and _cut(files, path, bool(range_bytes), range_bytes)
    header = _get_single_header(
        csv_records.headers if csv_records else _read_headers(spark, path, files), path
    )
    default_names = [
        key if key and i == 0 else f"unnamed_{i}" for i in range(len(header))
    ]
    names = [
        normalize_name(name) if name else default
        for name, default in zip(header, default_names)
    ]
    if csv_records is None:
        df = spark.read.csv(str(path), header=True, inferSchema=True, **_READ_OPTIONS)
    else:
        df = _parse_records(
            csv_records.records, _infer_schema(csv_records.records, len(names))
        )
    df = with_names(df, names)
    return _normalize_nulls(
        with_sql(
            df, {c: f"bigint({quote(c)})" for c in columns_of_type(df, IntegralType)}
        )
    )


def _cut(
    files: CsvFiles, path: str, force_split: bool, range_bytes: int | None
) -> CsvRecords | None:
    """Split the files into headers and records, or return None if they should be read whole."""
    spark = files.files.sparkSession
    # Reassembling records needs a shuffle, worthwhile only if whole-file reads leave cores idle.
    min_bytes = (
        0
        if files.seekable
        else files.total_bytes // spark.sparkContext.defaultParallelism
    )
    if not force_split and files.largest_bytes <= max(
        get_max_partition_bytes(spark), min_bytes
    ):
        return None
    if files.seekable:
        records = files.records(range_bytes)
        csv_records = None if records is None else CsvRecords(files.headers(), records)
    else:
        csv_records = read_multiline_records(spark, path)
    if csv_records is None:
        log.warning(
            "a CSV file departs from RFC 4180, so each file is read by a single task"
        )
    return csv_records


def _parse_records(
    records: DataFrame, schema: StructType, row_index: str | None = None
) -> DataFrame:
    ddl = ", ".join(
        f"c{i} {field.dataType.simpleString()}" for i, field in enumerate(schema)
    )
    # The generator ensures each record is parsed once; a filter would otherwise reparse it per use.
    values = inline(array(from_csv("record", ddl, _READ_OPTIONS)))
    if row_index:
        return with_names(
            records.select("position", values), [row_index, *schema.names]
        )
    return with_names(records.select(values), schema.names)


def _infer_schema(records: DataFrame, n_columns: int) -> StructType:
    """Run Spark's schema inference, which accepts a column of records only through the JVM API."""
    spark = records.sparkSession
    # The first record sets the column count, and empty fields are compatible with every type.
    empty_record = spark.range(1, numPartitions=1).select(
        lit(",".join(['""'] * n_columns))
    )
    text_df = empty_record.union(records.select("record")).toDF("value")
    reader = spark.read.options(inferSchema=True, **_READ_OPTIONS)._jreader
    string_dataset = getattr(text_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(reader.csv(string_dataset), spark).schema


def _add_whole_file_row_index(df: DataFrame, row_index: str) -> DataFrame:
    sort_key = unique_column_name("_place", df)
    keyed_df = with_sql(
        df, {sort_key: "struct(input_file_name(), monotonically_increasing_id())"}
    )
    return select_columns(
        number_rows(keyed_df, [sort_key], row_index, 0), [row_index, *df.columns]
    )


def _require_header(headers: DataFrame, names: list[str]) -> None:
    """Raise if any header differs from ``names``. Case-insensitive, like Spark's own check."""
    actual = transform("header", lower)
    expected = lit([name.lower() for name in names])
    for file, header in headers.filter(actual != expected).take(1):
        raise ValueError(
            f"the header of {file} is {header}, but the schema has {names}"
        )


def _get_single_header(headers: DataFrame, path: str) -> list[str | None]:
    distinct_headers = [
        row.header for row in headers.select("header").distinct().take(2)
    ]
    if not distinct_headers:
        raise ValueError(f"{path} has no header")
    if len(distinct_headers) > 1:
        raise ValueError(
            f"the headers in {path} differ: {distinct_headers[0]} and {distinct_headers[1]}"
        )
    return distinct_headers[0]


def _read_headers(spark: SparkSession, path: str, files: CsvFiles | None) -> DataFrame:
    """Read the raw headers of unsplit files, since Spark would rename blank and duplicate names."""
    if files and files.seekable:
        return files.headers()
    lines = spark.read.csv(str(path), header=False, **_READ_OPTIONS).selectExpr(
        "input_file_name() AS file",
        "array(*) AS line",
        "monotonically_increasing_id() AS at",
    )
    return lines.groupBy("file").agg(min_by("line", "at").alias("header"))


def _normalize_nulls(df: DataFrame) -> DataFrame:
    return placeholder_to_null(nan_to_null(df), "")
