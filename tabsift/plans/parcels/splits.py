"""Split the parcels table 56/24/20 into train, validation and test sets."""

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.splitting import (
    SPLIT_COLUMN,
    sizes_from_holdout_fractions,
    count_rows_per_split,
    split_exactly,
    split_by_hash,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import PARCELS, read_table


def train_validate_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 123
) -> DataFrame:
    """Randomly assign parcels to splits of exact sizes.

    Writes ``sets`` with all columns, partitioned by split, and reports the row counts as ``sizes``.
    """
    output = JobOutput.open(spark, "train_validate_test_split", out_dir)
    parcels = read_table(spark, data_dir, PARCELS)
    split_df = split_exactly(
        parcels,
        sizes_from_holdout_fractions(test=0.2, validate=0.3),
        seed,
        key=["parcelid"],
    )
    saved_df = output.table("sets", split_df, partition_by=SPLIT_COLUMN)
    output.report("sizes", **count_rows_per_split(saved_df))
    return saved_df.select("parcelid", SPLIT_COLUMN)


def approx_stable_split(
    spark: SparkSession, data_dir: str, seed: int = 123
) -> DataFrame:
    """Split parcels by ID hash. Sizes are approximate, but a parcel's assignment never changes."""
    parcels = read_table(spark, data_dir, PARCELS).select("parcelid")
    return split_by_hash(
        parcels, {"train": 0.56, "validate": 0.24, "test": 0.2}, seed, key=["parcelid"]
    )
