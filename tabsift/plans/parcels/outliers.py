"""Count, score, cap and remove outliers in the parcels table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from tabsift.operators import outliers
from tabsift.operators.columns import columns_ending_with, columns_of_type
from tabsift.operators.outliers import INNER_FENCE, OUTER_FENCE, Fences
from tabsift.sources.tables import PARCELS, read_table

# Columns with right-skewed distributions.
LONG_TAILED = (
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inner and outer Tukey fences and their outlier counts for each double column."""
    parcels = read_table(spark, data_dir, PARCELS)
    fences = Fences.fit(parcels, columns_of_type(parcels, DoubleType))
    return fences.count_outliers(parcels, [INNER_FENCE, OUTER_FENCE]).drop("n_values")


def approx_outlier_counts(
    spark: SparkSession, data_dir: str, k: float = INNER_FENCE
) -> DataFrame:
    """Count upper outliers per double column in two scans, using approximate quartiles."""
    parcels = read_table(spark, data_dir, PARCELS)
    fences = Fences.fit(parcels, columns_of_type(parcels, DoubleType), k, exact=False)
    counts = fences.count_outliers(parcels)
    return counts.selectExpr(
        "feature", "n_values", "q1", "q3", "upper_fence", "n_above AS n_outliers"
    )


def upper_outlier_excess(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = LONG_TAILED,
    k: float = INNER_FENCE,
) -> DataFrame:
    """Return the amount by which each parcel's attributes exceed their upper fences."""
    parcels = read_table(spark, data_dir, PARCELS)
    scored = Fences.fit(parcels, columns, k).add_excess(parcels, "_outliers_upper")
    return scored.select("parcelid", *columns_ending_with(scored, "_outliers_upper"))


def cap_outliers(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = LONG_TAILED,
    k: float = INNER_FENCE,
) -> DataFrame:
    """Cap each parcel's attributes at their upper fences."""
    parcels = read_table(spark, data_dir, PARCELS)
    fences = Fences.fit(parcels, columns, k)
    capped = fences.cap(parcels, "_capped")
    return capped.select(
        "parcelid",
        *columns_ending_with(capped, "_capped"),
        fences.n_above().alias("n_capped")
    )


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = LONG_TAILED,
    k: float = INNER_FENCE,
) -> DataFrame:
    """Filter out parcels outside the Tukey fences, one column at a time."""
    parcels = read_table(spark, data_dir, PARCELS).select("parcelid", *columns)
    return outliers.remove_outliers(parcels, columns, k)
