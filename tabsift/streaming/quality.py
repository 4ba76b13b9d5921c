"""Streaming data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabsift.operators.missing import column_info
from tabsift.plans.homes.prepare import MAX_MISSING
from tabsift.plans.survey.prepare import (
    YEAR_COLUMNS,
    accepted_answers,
    with_row_status,
    years_as_numbers,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import PARCELS, SURVEY, read_stream
from tabsift.streaming.sinks import (
    FILES_PER_BATCH,
    MergeOnReadTable,
    append_batch,
    read_appended_batches,
    run_streams,
)


def stream_null_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each parcel column's missing fraction and flag the columns that cleaning would drop.

    The streaming state is a single row of counts. The report is written to ``null_profile``.
    """
    output = JobOutput.open(spark, "stream_null_profile", out_dir, resume=True)
    profile_df = column_info(
        read_stream(spark, data_dir, PARCELS, files_per_batch)
    ).selectExpr(
        "feature",
        "n_rows",
        "n_missing",
        "missing_fraction",
        f"missing_fraction > {MAX_MISSING}D AS too_sparse",
    )
    table = MergeOnReadTable(
        spark, output.path("null_profile"), profile_df.schema.toDDL()
    )
    writer = profile_df.writeStream.outputMode("complete").foreachBatch(table.replace)
    run_streams(output, interval, null_profile=writer)
    return table.read()


def stream_survey_validate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate the year columns of incoming survey responses and return each response's status.

    Accepted rows are written to ``clean`` with numeric year columns. Rejected rows are written to
    ``quarantine`` with their raw text and rejection reason. Each file is read once for both sinks.
    """
    output = JobOutput.open(spark, "stream_survey_validate", out_dir, resume=True)
    validated_df = with_row_status(
        read_stream(spark, data_dir, SURVEY, files_per_batch)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            for name, df in _split_clean_and_quarantine(batch_df.persist()).items():
                append_batch(df, output.path(name), batch_id)
        finally:
            batch_df.unpersist()

    run_streams(
        output, interval, answers=validated_df.writeStream.foreachBatch(write_batch)
    )
    clean_df, quarantine_df = (
        read_appended_batches(spark, output.path(name), df.schema)
        for name, df in _split_clean_and_quarantine(validated_df).items()
    )
    responses_df = clean_df.withColumn("row_status", lit("accepted")).union(
        quarantine_df.withColumns(years_as_numbers())
    )
    return responses_df.select("respondent", *YEAR_COLUMNS, "row_status")


def _split_clean_and_quarantine(validated_df: DataFrame) -> dict[str, DataFrame]:
    rejected_df = validated_df.filter("row_status != 'accepted'")
    return {"clean": accepted_answers(validated_df), "quarantine": rejected_df}
