"""Price estimate error analysis: distributions and hypothesis tests by county, ZIP and cluster.

Uses every sale with a recorded ``logerror``, without date filtering or deduplication.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tabsift.operators.bootstrap import bootstrap_means
from tabsift.operators.charts import binned_density_curve
from tabsift.operators.columns import rename_columns
from tabsift.operators.histograms import auto_histogram
from tabsift.operators.hypothesis import (
    anova,
    levene,
    pairwise_t_tests,
    t_tests_against_overall_mean,
    t_tests_against_rest,
)
from tabsift.operators.joins import lookup_join
from tabsift.operators.kmeans import DEFAULT_SEED
from tabsift.operators.missing import drop_null_rows
from tabsift.operators.outliers import find_zscore_outliers
from tabsift.plans.homes.extract import COUNTIES
from tabsift.plans.parcels.places import fit_parcel_clusters
from tabsift.sources.tables import PARCELS, SALES, read_table
from tabsift.workspace import run_concurrently, materialize


def zscore_outliers(
    spark: SparkSession, data_dir: str, limit: float = 3.0
) -> DataFrame:
    """Return sales whose error is more than ``limit`` standard deviations from the mean."""
    sales = read_table(spark, data_dir, SALES).select(
        "parcelid", "transactiondate", "logerror"
    )
    return find_zscore_outliers(sales, "logerror", limit)


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the error, with the bin width chosen from the data."""
    return auto_histogram(read_table(spark, data_dir, SALES), ["logerror"]).drop(
        "feature"
    )


def county_error_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the error's mean (ANOVA) and variance (Levene) differ across counties."""
    errors = materialize(_read_county_errors(spark, data_dir))
    anova_result, levene_result = run_concurrently(
        spark,
        lambda: anova(errors, "fips", "logerror"),
        lambda: levene(errors, "fips", "logerror"),
    )
    tests = anova_result.selectExpr("'anova' AS test_name", "*").union(
        levene_result.selectExpr("'levene'", "*")
    )
    return tests.withColumnRenamed("n_values", "n_sales").withColumn(
        "n_groups", expr("int(n_groups)")
    )


def county_pair_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests on county mean errors, with and without assuming equal variance."""
    pairs = list(combinations(sorted(COUNTIES), 2))
    tests = pairwise_t_tests(
        _read_county_errors(spark, data_dir), "fips", "logerror", pairs
    )
    return rename_columns(tests, {"group_a": "fips_a", "group_b": "fips_b"})


def county_error_bootstrap(
    spark: SparkSession,
    data_dir: str,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each county's mean error, as errors are non-normal."""
    errors = _read_county_errors(spark, data_dir)
    means = bootstrap_means(errors, ["fips"], "logerror", n_resamples, confidence, seed)
    return rename_columns(means, {"n_values": "n_sales", "mean": "mean_error"})


def county_error_density(
    spark: SparkSession, data_dir: str, n_points: int = 100
) -> DataFrame:
    """Approximate each county's smoothed error density to within 0.5%, including outliers."""
    errors = materialize(_read_county_errors(spark, data_dir))
    curves = binned_density_curve(errors, ["fips"], "logerror", n_points)
    return curves.withColumnRenamed("n_values", "n_sales")


def zip_error_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ZIP area's mean error differs significantly from the overall mean."""
    parcels_with_zip = read_table(spark, data_dir, PARCELS).filter(
        "regionidzip IS NOT NULL"
    )
    errors = _read_errors_by_group(spark, data_dir, parcels_with_zip, "regionidzip")
    tests = t_tests_against_overall_mean(errors, "regionidzip", "logerror")
    return rename_columns(tests, {"n_values": "n_sales", "mean": "mean_error"})


def home_cluster_error_tests(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster parcels by location and age, and run a one-vs-rest t-test on each cluster's error."""
    parcels = read_table(spark, data_dir, PARCELS)
    model = fit_parcel_clusters(parcels, seed=seed)
    clustered = model.transform(parcels)
    errors = _read_errors_by_group(spark, data_dir, clustered, "cluster_id")
    tests = t_tests_against_rest(
        errors, "cluster_id", "logerror", range(len(model.kmeans.centres))
    )
    return tests.join(
        broadcast(clustered.groupBy("cluster_id").count()), "cluster_id", "left"
    ).selectExpr(
        "cluster_id",
        f"{model.kmeans.centre_sql('cluster_id')} AS centre",
        "coalesce(count, 0) AS n_parcels",
        "n_a AS n_sales",
        "mean_a AS mean_error",
        "mean_b AS rest_mean",
        "statistic",
        "p_value",
        "reject",
    )


def _read_county_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_table(spark, data_dir, PARCELS).filter(col("fips").isin(*COUNTIES))
    return _read_errors_by_group(
        spark, data_dir, parcels.withColumn("fips", expr("int(fips)")), "fips"
    )


def _read_errors_by_group(
    spark: SparkSession, data_dir: str, parcels: DataFrame, group_col: str
) -> DataFrame:
    """Return the error of each sale of the given parcels, joined to the parcel's ``group_col``."""
    errors = drop_null_rows(
        read_table(spark, data_dir, SALES).select("parcelid", "logerror"), ["logerror"]
    )
    return lookup_join(
        errors, parcels.select("parcelid", group_col), ["parcelid"]
    ).drop("parcelid")
