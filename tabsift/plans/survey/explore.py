"""Exploratory analysis of the raw survey responses before preprocessing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators import missing
from tabsift.operators.frequencies import numeric_value_counts
from tabsift.operators.histograms import histogram
from tabsift.operators.ordering import sort_rows
from tabsift.operators.outliers import Fences
from tabsift.operators.summary import summarize
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import SURVEY, read_table, get_table_path

log = logging.getLogger(__name__)


def table_summary_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = SURVEY,
    key: str | None = None,
) -> DataFrame:
    """Summarize a table in one report: data types, statistics, value counts and missing values.

    Works on any Parquet table in ``data_dir``; ``key`` defaults to its first column.
    Writes ``head`` (the first three rows by key) and ``row_nulls`` (missing values per row).
    """
    df = spark.read.parquet(get_table_path(data_dir, table))
    summary_tables = summarize(df, [key or df.columns[0]])
    report = summary_tables.pop("summary")
    saved_tables = JobOutput.open(spark, "table_summary_report", out_dir).tables(
        **summary_tables
    )
    if log.isEnabledFor(logging.INFO):
        log.info("first rows of %s: %s", table, saved_tables["head"].collect())
    return report


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing values in each survey response."""
    return missing.null_mask(read_table(spark, data_dir, SURVEY), key=["respondent"])


def upper_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with an age at or above the upper fence, for manual review."""
    responses = read_table(spark, data_dir, SURVEY).select(
        "respondent", "age", "gender", "yearscode"
    )
    return Fences.fit(responses, ["age"]).rows_reaching_upper(responses, "age")


def capped_age_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Compute age histograms before and after capping at the upper fence."""
    return histogram(_with_capped_age(spark, data_dir), ["age", "age_capped"], n_bins)


def capped_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per age before and after capping, sorted by age to spot implausible values."""
    counts = numeric_value_counts(
        _with_capped_age(spark, data_dir), ["age", "age_capped"]
    )
    return sort_rows(counts, "value", key=["feature"])


def _with_capped_age(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, SURVEY)
    return Fences.fit(responses, ["age"]).cap(responses, "_capped")
