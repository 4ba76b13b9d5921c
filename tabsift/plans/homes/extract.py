"""Build home sales extracts by joining sales to parcel attributes."""

import datetime
import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when
from pyspark.sql.types import LongType, StringType

from tabsift.functions.dates import (
    age_at_year,
    format_month_year,
    month_name,
    parse_date,
)
from tabsift.functions.missing import missing_count
from tabsift.operators.columns import columns_of_type, nan_to_null, remove_columns
from tabsift.operators.frequencies import distinct_string_values
from tabsift.operators.joins import join_code_descriptions, latest_per_key, lookup_join
from tabsift.sources.cache import cached_table
from tabsift.sources.csv_files import read_csv, write_csv
from tabsift.sources.database import Database
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import (
    CODE_TABLES,
    LAND_USES,
    PARCELS,
    SALES,
    is_database,
    read_from_database,
    read_table,
    get_table_path,
)
from tabsift.workspace import materialize, materialize_if_large, get_scratch_dir

STUDY_YEAR = 2017
LAST_SALE_DAY = datetime.date(STUDY_YEAR, 12, 31)

# Description and code of the land use type being analysed.
SINGLE_FAMILY = "Single Family Residential"
SINGLE_FAMILY_CODE = 261

# County names by FIPS code.
COUNTIES = {6037: "LA County", 6059: "Orange County", 6111: "Ventura County"}


def parse_sale_dates(sales: DataFrame) -> DataFrame:
    """Parse ``transactiondate``, drop rows without a valid date, and convert NaN to null."""
    parsed = nan_to_null(sales).withColumn(
        "transactiondate", parse_date("transactiondate")
    )
    return parsed.filter("transactiondate IS NOT NULL")


def filter_geocoded_single_family_homes(
    parcels: DataFrame, land_uses: DataFrame
) -> DataFrame:
    """Return geocoded parcels with a single-family land use description, converting NaN to null."""
    single_family_uses = land_uses.filter(col("propertylandusedesc") == SINGLE_FAMILY)
    geocoded = parcels.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    geocoded = geocoded.filter("NOT isnan(latitude) AND NOT isnan(longitude)")
    homes = lookup_join(
        geocoded, single_family_uses, ["propertylandusetypeid"], "left_semi"
    )
    return nan_to_null(homes.select(parcels.columns))


def extract_home_sales(
    parcels: DataFrame, sales: DataFrame, code_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the ``home_sales_extract`` result from DataFrames of any source, such as a database."""
    latest_sales = latest_per_key(
        parse_sale_dates(sales), ["parcelid"], "transactiondate"
    )
    return join_home_attributes(
        latest_sales.filter(col("transactiondate") <= LAST_SALE_DAY),
        parcels,
        code_tables,
    )


def join_home_attributes(
    sales: DataFrame, parcels: DataFrame, code_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join sales to geocoded single-family homes and code descriptions, parcel columns first."""
    homes = filter_geocoded_single_family_homes(parcels, code_tables[LAND_USES])
    home_sales = lookup_join(materialize_if_large(sales), homes, ["parcelid"])
    return join_code_descriptions(
        home_sales.selectExpr(*parcels.columns, "logerror", "transactiondate"),
        code_tables.values(),
    )


def home_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geocoded single-family home with its latest sale and code descriptions.

    Sales tied on a home's latest date are all kept. A home resold after 2017 is excluded
    entirely, because the cutoff applies to the latest sale.
    """
    code_tables = {name: read_table(spark, data_dir, name) for name in CODE_TABLES}
    parcels, sales = (read_table(spark, data_dir, name) for name in (PARCELS, SALES))
    return extract_home_sales(parcels, sales, code_tables)


def home_sales_cached(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return the home sales extract cached for these source files, computing it on a cache miss.

    By default the cache is shared within one application; set ``cache_dir`` to persist it longer.
    If ``data_dir`` is a JDBC URL, delegates to ``extract_from_database``.
    """
    if is_database(data_dir):
        default_cache_dir = (
            f"{get_scratch_dir(spark)}/{hashlib.sha256(data_dir.encode()).hexdigest()}"
        )
        database = Database.from_settings(spark, data_dir)
        return extract_from_database(spark, database, cache_dir or default_cache_dir)
    source_paths = [
        get_table_path(data_dir, name) for name in (PARCELS, SALES, *CODE_TABLES)
    ]
    cache_path = f"{cache_dir or get_scratch_dir(spark)}/home_sales_extract"
    return cached_table(
        spark, cache_path, lambda: home_sales_extract(spark, data_dir), source_paths
    )


def extract_from_database(
    spark: SparkSession, database: Database, cache_dir: str
) -> DataFrame:
    """Load the home sales extract from ``cache_dir``, or build it from the database and cache it.

    Database changes cannot be detected, so the cached extract is reused until manually deleted.
    """

    def build_extract() -> DataFrame:
        code_tables = {
            name: read_from_database(spark, database, name) for name in CODE_TABLES
        }
        # Sales are used twice, so materialize them to avoid a second read over the network.
        sales = materialize(read_from_database(spark, database, SALES))
        return extract_home_sales(
            read_from_database(spark, database, PARCELS), sales, code_tables
        )

    return cached_table(spark, f"{cache_dir}/home_sales_extract", build_extract)


def extract_overview(extract: DataFrame) -> DataFrame:
    """Return each sale's core and string columns, and its missing value count over all columns."""
    core_cols = ["parcelid", "logerror", "transactiondate", "latitude", "longitude"]
    string_cols = columns_of_type(extract, StringType)
    n_missing = missing_count(extract.schema)
    return extract.select(
        *core_cols, "taxvaluedollarcnt", *string_cols, n_missing.alias("n_missing")
    )


def distinct_text_values(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return the distinct values, including null, of each string or code column in the extract."""
    extract = home_sales_cached(spark, data_dir, cache_dir)
    string_cols = columns_of_type(extract, StringType)
    code_cols = columns_of_type(extract, LongType, exclude=["parcelid", "id"])
    values = materialize(distinct_string_values(extract, string_cols + code_cols))
    counts = values.groupBy("feature").agg(count("distinct_value").alias("n_distinct"))
    return values.join(broadcast(counts), "feature").select(
        "feature",
        when(col("feature").isin(string_cols), "string")
        .otherwise("bigint")
        .alias("data_type"),
        col("distinct_value").alias("value_text"),
        "n_distinct",
    )


def home_sales_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Export the home sales extract as ``home_sales_csv`` for tools without Parquet support.

    Returns the rows read back from the CSV, where empty strings and nulls are indistinguishable.
    """
    path = JobOutput.open(spark, "home_sales_csv_export", out_dir).path(
        "home_sales_csv"
    )
    extract = home_sales_cached(spark, data_dir, cache_dir)
    write_csv(extract, path)
    return read_csv(spark, path, extract.schema)


def home_transactions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all single-family home sales up to the end of 2017, joined to parcel attributes."""
    parcels = remove_columns(read_table(spark, data_dir, PARCELS), ["id"])
    homes = nan_to_null(parcels.filter(f"propertylandusetypeid = {SINGLE_FAMILY_CODE}"))
    sales = parse_sale_dates(read_table(spark, data_dir, SALES))
    home_sales = lookup_join(
        sales.filter(col("transactiondate") <= LAST_SALE_DAY), homes, ["parcelid"]
    )
    return home_sales.selectExpr(*homes.columns, "logerror", "transactiondate")


def latest_sale_per_parcel(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Deduplicate to the latest sale per parcel in ``year``, breaking ties by highest error."""
    sales = parse_sale_dates(read_table(spark, data_dir, SALES)).filter(
        F.year("transactiondate") == year
    )
    daily_sales = sales.groupBy("parcelid", "transactiondate").agg(
        expr("max(logerror) AS logerror"), expr("count(1) AS n_sales")
    )
    return daily_sales.groupBy("parcelid").agg(
        expr("max(transactiondate) AS transaction_date"),
        expr("max_by(logerror, transactiondate) AS logerror"),
        expr("sum(n_sales) AS n_sales"),
        expr("max_by(n_sales, transactiondate) AS n_on_last_day"),
    )


def sale_month_and_home_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its parsed date, month-year, month name and home age."""
    year_built_lookup = nan_to_null(
        read_table(spark, data_dir, PARCELS).select("parcelid", "yearbuilt")
    )
    sales = read_table(spark, data_dir, SALES).withColumn(
        "transaction_date", parse_date("transactiondate")
    )
    return lookup_join(sales, year_built_lookup, ["parcelid"], "left").select(
        "parcelid",
        "transactiondate",
        "transaction_date",
        format_month_year("transaction_date").alias("month_year"),
        month_name("transaction_date").alias("transaction_month"),
        age_at_year(STUDY_YEAR, "yearbuilt").alias("home_age"),
    )
