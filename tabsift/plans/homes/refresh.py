"""Incrementally update the saved home sales extract as new sales files arrive.

Each batch appends one part containing only the homes sold in that batch. Parts are merged on read,
keeping each home's latest sale date. Sales after the study year are stored as usual and filtered
out on read, so that a late-arriving older sale cannot reintroduce an excluded home.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsift.operators.joins import latest_per_key, without_superseded
from tabsift.plans.homes.extract import (
    LAST_SALE_DAY,
    parse_sale_dates,
    join_home_attributes,
)
from tabsift.sources import filesystem
from tabsift.sources.deliveries import FILES_PER_DELIVERY, DeliveryLog
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import (
    CODE_TABLES,
    PARCELS,
    SALES,
    SCHEMAS,
    read_table,
    get_table_path,
)
from tabsift.streaming.sinks import MergeOnReadTable

_DESCRIPTIONS_SCHEMA = ", ".join(f"{name} string" for name in CODE_TABLES.values())
_EXTRACT_SCHEMA = (
    f"{SCHEMAS[PARCELS]}, logerror double, transactiondate date, {_DESCRIPTIONS_SCHEMA}"
)


def home_sales_current(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sales_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Update the home sales extract saved in ``out_dir``, reading only new sales files.

    Sales arrive as Parquet files under ``sales_dir``, which defaults to the sales table. The result
    equals ``home_sales_extract`` over all sales ingested so far, even after an interrupted run. The
    other tables must not change between runs; if they do, the job requires a new ``out_dir``.
    """
    output = JobOutput.open(spark, "home_sales_current", out_dir, resume=True)
    _require_unchanged_tables(spark, data_dir, output.path("tables.stamp"))
    parcels = read_table(spark, data_dir, PARCELS)
    code_tables = {name: read_table(spark, data_dir, name) for name in CODE_TABLES}
    landing_dir = sales_dir or get_table_path(data_dir, SALES)
    delivery_log = DeliveryLog(spark, output.path("deliveries"), landing_dir)
    extract = _open_extract_table(spark, output.folder)
    for delivery in delivery_log.after(extract.last_batch(), files_per_delivery):
        sales = parse_sale_dates(delivery.read(spark, SCHEMAS[SALES]))
        latest_sales = latest_per_key(sales, ["parcelid"], "transactiondate")
        extract.upsert(
            join_home_attributes(latest_sales, parcels, code_tables), delivery.number
        )
    return read_current_extract(spark, output.folder)


def read_current_extract(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the extract saved by ``home_sales_current``. Safe to call while that job is running."""
    return (
        _open_extract_table(spark, out_dir)
        .read()
        .filter(col("transactiondate") <= LAST_SALE_DAY)
    )


def _open_extract_table(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    merge = partial(without_superseded, key=["parcelid"], time="transactiondate")
    return MergeOnReadTable(
        spark, f"{out_dir}/home_sales_extract", _EXTRACT_SCHEMA, merge
    )


def _require_unchanged_tables(spark: SparkSession, data_dir: str, path: str) -> None:
    source_paths = [get_table_path(data_dir, name) for name in (PARCELS, *CODE_TABLES)]
    fingerprint = filesystem.stamp(spark, source_paths)
    if not filesystem.exists(spark, path):
        filesystem.write_text(spark, path, fingerprint)
    elif filesystem.read_text(spark, path) != fingerprint:
        raise ValueError(
            "the tax roll or a code table has changed; build anew in another out_dir"
        )
