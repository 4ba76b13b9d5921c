"""Profile the parcels table: column types, value distributions, rankings and ZIP code statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType

from tabsift.operators import frequencies
from tabsift.operators.charts import box_stats
from tabsift.operators.columns import (
    columns_of_type,
    nan_to_null,
    numeric_columns,
    round_numbers,
)
from tabsift.operators.describe import describe, group_stats, table_shape
from tabsift.operators.histograms import binned_counts
from tabsift.operators.joins import lookup_join, union_all
from tabsift.operators.missing import column_info
from tabsift.operators.ordering import (
    head_rows,
    number_small_frame,
    number_rows,
    sort_order,
    top_rows,
)
from tabsift.operators.quantiles import column_quantiles
from tabsift.sources.tables import CODE_TABLES, PARCELS, SCHEMAS, read_table

ID_COLUMNS = ("parcelid", "id")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each table."""
    shapes = [
        table_shape(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in SCHEMAS
    ]
    return union_all(shapes)


def parcel_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and count of non-missing values."""
    return column_info(read_table(spark, data_dir, PARCELS)).select(
        "feature", "data_type", "n_values"
    )


def describe_numeric(
    spark: SparkSession, data_dir: str, decimals: int | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles and range per numeric attribute."""
    parcels = read_table(spark, data_dir, PARCELS)
    report = describe(parcels, numeric_columns(parcels, exclude=ID_COLUMNS))
    return report if decimals is None else round_numbers(report, decimals)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all double columns in a single scan, using approximate quartiles."""
    parcels = read_table(spark, data_dir, PARCELS)
    return describe(parcels, columns_of_type(parcels, DoubleType), exact=False).drop(
        "value_range"
    )


def exact_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75),
) -> DataFrame:
    """Compute exact quantiles for each double column, regardless of its cardinality."""
    parcels = read_table(spark, data_dir, PARCELS)
    columns = columns_of_type(parcels, DoubleType)
    quantiles = column_quantiles(parcels, columns, {str(p): p for p in probabilities})
    return (
        frequencies.add_missing_features(quantiles, columns, zero=["n_values"])
        .unpivot(["feature", "n_values"], None, "probability", "quantile_value")
        .selectExpr(
            "feature",
            "double(probability) AS probability",
            "n_values",
            "quantile_value",
        )
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct values in each column."""
    parcels = read_table(spark, data_dir, PARCELS)
    return frequencies.distinct_counts(parcels, parcels.columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column without shuffling the values."""
    parcels = read_table(spark, data_dir, PARCELS)
    estimates = frequencies.distinct_counts(parcels, parcels.columns, exact=False)
    return estimates.withColumnRenamed("n_distinct", "approx_distinct")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each double column, with one null for missing values."""
    parcels = read_table(spark, data_dir, PARCELS)
    return frequencies.distinct_numeric_values(
        parcels, columns_of_type(parcels, DoubleType)
    )


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values per string or code column, with one null for missing values."""
    parcels = read_table(spark, data_dir, PARCELS)
    columns = columns_of_type(parcels, StringType, LongType, exclude=ID_COLUMNS)
    return frequencies.distinct_string_values(parcels, columns)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each string or code column, ranked by frequency."""
    parcels = read_table(spark, data_dir, PARCELS)
    columns = columns_of_type(parcels, StringType, LongType, exclude=ID_COLUMNS)
    return frequencies.ranked_value_counts(parcels, columns).withColumnRenamed(
        "n_values", "n_parcels"
    )


def binned_value_counts(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Count each double column's values in equal-width, right-closed bins."""
    parcels = read_table(spark, data_dir, PARCELS)
    return binned_counts(parcels, columns_of_type(parcels, DoubleType), n_bins)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent value of each non-ID column."""
    attributes = read_table(spark, data_dir, PARCELS).drop(*ID_COLUMNS)
    return frequencies.column_modes(attributes, attributes.columns)


def parcels_by_code_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels per code, including null and unmatched codes that an inner join would drop."""
    codes = read_table(spark, data_dir, PARCELS).selectExpr(
        *[f"{name}id AS {name}" for name in CODE_TABLES]
    )
    counts = (
        codes.unpivot([], None, "code_table", "code")
        .groupBy("code_table", "code")
        .count()
    )
    lookup_tables = [
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS code_table",
            f"{name}id AS code",
            f"{description_column} AS description",
            "true AS listed",
        )
        for name, description_column in CODE_TABLES.items()
    ]
    joined = lookup_join(
        counts, union_all(lookup_tables), ["code_table", "code"], "left"
    )
    return joined.selectExpr(
        "code_table",
        "code",
        "description",
        "listed IS NOT NULL AS listed",
        "count AS n_parcels",
    )


def sort_parcels_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to parcels by descending assessed value, with nulls last."""
    values = nan_to_null(
        read_table(spark, data_dir, PARCELS).select("parcelid", "taxvaluedollarcnt")
    )
    order = sort_order(values, "taxvaluedollarcnt", ["parcelid"], descending=True)
    return number_rows(values, order, "sort_position")


def first_and_top_parcels(
    spark: SparkSession, data_dir: str, n_first: int = 5, n_top: int = 10
) -> DataFrame:
    """Preview the first parcels by ID (head) and those with the highest tax amount (top)."""
    taxes = nan_to_null(
        read_table(spark, data_dir, PARCELS).select("parcelid", "taxamount")
    )
    head = number_small_frame(
        head_rows(taxes, ["parcelid"], n_first), ["parcelid"], "list_position"
    )
    top = number_small_frame(
        top_rows(taxes, "taxamount", ["parcelid"], n_top),
        ["taxamount IS NULL", "-taxamount", "parcelid"],
        "list_position",
    )
    columns = ["list_position", *taxes.columns]
    return head.selectExpr("'head' AS list_name", *columns).union(
        top.selectExpr("'top'", *columns)
    )


def zip_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max of living area, assessed value and year built per ZIP code."""
    columns = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt"]
    return group_stats(
        read_table(spark, data_dir, PARCELS), ["regionidzip"], columns, size="n_parcels"
    )


def zip_value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of assessed value per ZIP code, for groups of any size."""
    return box_stats(
        read_table(spark, data_dir, PARCELS), ["regionidzip"], "taxvaluedollarcnt"
    )
