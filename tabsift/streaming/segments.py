"""Streaming job that assigns new customers to existing segments."""

from pyspark.sql import DataFrame, SparkSession

from tabsift.plans.customers.segments import LABEL_COLUMNS, Segmenter
from tabsift.sources import filesystem
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CUSTOMERS, read_stream, read_table
from tabsift.streaming.sinks import FILES_PER_BATCH, create_append_writer, run_streams


def stream_segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    model_path: str | None = None,
) -> DataFrame:
    """Label incoming customers with a saved segmenter and append them to ``labelled``.

    ``model_path`` points to a segmenter saved by ``customers_segment``. If omitted, the first run
    fits and saves a model on the existing customers, and every restart reuses that model.
    """
    output = JobOutput.open(spark, "stream_segment_customers", out_dir, resume=True)
    if model_path is None:
        model_path = output.path("segmenter.json")
        if not filesystem.exists(spark, model_path):
            Segmenter.fit(read_table(spark, data_dir, CUSTOMERS)).save(
                spark, model_path
            )
    customers = read_stream(spark, data_dir, CUSTOMERS, files_per_batch)
    labelled = (
        Segmenter.load(spark, model_path).transform(customers).select(*LABEL_COLUMNS)
    )
    run_streams(
        output,
        interval,
        labelled=create_append_writer(labelled, output.path("labelled")),
    )
    return spark.read.schema(labelled.schema).parquet(output.path("labelled"))
