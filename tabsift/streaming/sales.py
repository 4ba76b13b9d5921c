"""Streaming jobs that incrementally update result tables from home sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tabsift.functions.codes import map_values
from tabsift.functions.moments import (
    moments_sql,
    pooled_equal_size_moments_sql,
    pooled_moments_sql,
    variance_sql,
)
from tabsift.operators.joins import last_per_key
from tabsift.plans.homes.extract import (
    COUNTIES,
    LAST_SALE_DAY,
    parse_sale_dates,
    filter_geocoded_single_family_homes,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import (
    LAND_USES,
    PARCELS,
    SALES,
    read_stream,
    read_table,
    get_table_path,
)
from tabsift.streaming.lookups import BucketedLookup
from tabsift.streaming.sinks import FILES_PER_BATCH, MergeOnReadTable, run_streams

_LATEST_SALES_SCHEMA = "parcelid bigint, transaction_date date, logerror double, fips double, taxvaluedollarcnt double"
_MONTHLY_ERRORS_SCHEMA = (
    "county string, sale_month date, n_sales bigint, "
    "errors struct<n: bigint, mean: double, squares: double>"
)


def stream_home_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest sale for each single-family home, handling late and duplicate records.

    The first sale inserts a home and later sales update it. A sale after 2017 deletes it and is
    stored as a tombstone so that older sales cannot reinsert it. The ``latest_sales`` table is
    the only state, so executor memory does not grow with the number of homes.
    """
    output = JobOutput.open(spark, "stream_home_sales_upsert", out_dir, resume=True)
    parcels, land_uses = (
        read_table(spark, data_dir, name) for name in (PARCELS, LAND_USES)
    )
    homes = filter_geocoded_single_family_homes(parcels, land_uses).select(
        "parcelid", "fips", "taxvaluedollarcnt"
    )
    source_paths = [get_table_path(data_dir, name) for name in (PARCELS, LAND_USES)]
    table = _get_latest_sales_table(spark, output.folder)
    sales = parse_sale_dates(read_stream(spark, data_dir, SALES, files_per_batch))
    sales = sales.selectExpr(
        "parcelid", "transactiondate AS transaction_date", "logerror"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(lookup.join(_get_latest_sale_per_parcel(batch_df)), batch_id)

    with BucketedLookup(
        homes, "parcelid", output.path("homes"), source_paths
    ) as lookup:
        run_streams(
            output, interval, latest_sales=sales.writeStream.foreachBatch(upsert_batch)
        )
    return read_latest_sales(spark, output.folder)


def read_latest_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current output of ``stream_home_sales_upsert``. Safe to call while it runs."""
    latest_sales = _get_latest_sales_table(spark, out_dir).read()
    return latest_sales.filter(col("transaction_date") <= LAST_SALE_DAY)


def stream_monthly_county_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate the sale count and estimation error per county and month.

    Each batch is pre-aggregated to moments per parcel and month before the join with the tax roll,
    so frequently sold parcels do not skew it. The moments are then merged into ``monthly_errors``.
    """
    output = JobOutput.open(spark, "stream_monthly_county_error", out_dir, resume=True)
    counties = read_table(spark, data_dir, PARCELS).select("parcelid", "fips")
    source_paths = [get_table_path(data_dir, PARCELS)]
    county = coalesce(map_values("fips", COUNTIES), lit("other"))
    table = _get_monthly_errors_table(spark, output.folder)
    sales = parse_sale_dates(read_stream(spark, data_dir, SALES, files_per_batch))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        month = expr("trunc(transactiondate, 'month') AS sale_month")
        agg_exprs = expr("count(1) AS n_sales"), expr(
            f"{moments_sql('logerror')} AS errors"
        )
        parcel_stats = lookup.join(
            batch_df.groupBy("parcelid", month).agg(*agg_exprs), "left"
        )
        stats_by_size = parcel_stats.groupBy(
            county.alias("county"), "sale_month", "errors.n"
        ).agg(
            expr("sum(n_sales) AS n_sales"),
            expr(f"{pooled_equal_size_moments_sql('errors')} AS errors"),
        )
        table.upsert(_merge_monthly_errors(stats_by_size), batch_id)

    with BucketedLookup(
        counties, "parcelid", output.path("counties"), source_paths
    ) as lookup:
        run_streams(
            output,
            interval,
            monthly_errors=sales.writeStream.foreachBatch(upsert_batch),
        )
    return read_monthly_errors(spark, output.folder)


def read_monthly_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current output of ``stream_monthly_county_error``. Safe to call while it runs."""
    monthly_df = _get_monthly_errors_table(spark, out_dir).read()
    std_sql = f"sqrt({variance_sql('errors')}) AS error_std"
    return monthly_df.selectExpr(
        "county", "sale_month", "n_sales", "errors.mean AS mean_error", std_sql
    )


def _get_latest_sales_table(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{out_dir}/latest_sales",
        _LATEST_SALES_SCHEMA,
        _get_latest_sale_per_parcel,
    )


def _get_monthly_errors_table(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{out_dir}/monthly_errors",
        _MONTHLY_ERRORS_SCHEMA,
        _merge_monthly_errors,
    )


def _get_latest_sale_per_parcel(sales: DataFrame) -> DataFrame:
    return last_per_key(sales, ["parcelid"], order=["transaction_date", "logerror"])


def _merge_monthly_errors(months: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per county and month.

    Groups are small: each has one input row per table part or per sample size.
    """
    return months.groupBy("county", "sale_month").agg(
        expr("sum(n_sales) AS n_sales"),
        expr(f"{pooled_moments_sql('sort_array(collect_list(errors))')} AS errors"),
    )
