"""How spending varies with gender, age and income: tests, and the numbers behind the charts.

The jobs look at all customers. Given ``sets_path``, the ``sets`` that ``customers_prepare`` wrote,
they look at its train set alone, so that the held-out rows stay unseen.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tabsift.functions.intervals import bin_labels, cut
from tabsift.operators import charts
from tabsift.operators.columns import melt_numbers, rename_columns
from tabsift.operators.correlation import correlations, pair_correlations
from tabsift.operators.describe import describe, group_stats
from tabsift.operators.histograms import cut_counts, histogram
from tabsift.operators.hypothesis import compare_two_samples
from tabsift.operators.splitting import select_split
from tabsift.plans.customers.prepare import (
    AGE_BANDS,
    AGE_BINS,
    FEATURES,
    INCOME_BINS,
    prepare_customers,
    with_is_male,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CUSTOMERS, read_table
from tabsift.workspace import run_concurrently

GRID_STEP = 5


def customers_explore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sets_path: str | None = None,
) -> DataFrame:
    """Does spending differ between men and others, or between those up to 40 and those over?

    Levene's test of the variances chooses the t-test for each question. Writes
    ``feature_statistics``, ``gender_means`` and ``age_bin_counts``.
    """
    output = JobOutput.open(spark, "customers_explore", out_dir)
    customers = _read_customers(spark, data_dir, sets_path)
    questions = {"gender": expr("is_male = 1"), "age": expr("age <= 40")}
    tests, _ = run_concurrently(
        spark,
        lambda: compare_two_samples(customers, "spending_score", questions),
        lambda: output.tables(
            feature_statistics=describe(customers, FEATURES),
            gender_means=group_stats(
                customers, ["is_male"], FEATURES, ["mean"], size="n_customers"
            ),
            age_bin_counts=cut_counts(customers, "age", AGE_BINS),
        ),
    )
    return tests


def customers_train_explore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sets_path: str | None = None,
) -> DataFrame:
    """Describe each gender, age and income group of train, and test its spending against the rest.

    Without ``sets_path`` the customers are first prepared, into ``sets``. Writes train's
    ``feature_statistics``, and the table behind each chart under the name of that chart's job.
    """
    output = JobOutput.open(spark, "customers_train_explore", out_dir)
    if sets_path is None:
        sets_path = output.path("sets")
        output.table("sets", prepare_customers(read_table(spark, data_dir, CUSTOMERS)))
    train = _read_customers(spark, data_dir, sets_path)

    def write_chart(job: Callable[..., DataFrame]) -> None:
        output.table(job.__name__, job(spark, data_dir, sets_path=sets_path))

    drawn = [
        histograms,
        spending_box_stats,
        density_curve,
        group_mean_interval,
        scatter_grid,
    ]
    report, *_ = run_concurrently(
        spark,
        lambda: _compare_groups_to_rest(train),
        lambda: output.table("feature_statistics", describe(train, FEATURES)),
        *[
            partial(write_chart, job)
            for job in (*drawn, pair_grid, pair_grid_by_gender)
        ],
    )
    return report


def feature_correlations(
    spark: SparkSession, data_dir: str, sets_path: str | None = None
) -> DataFrame:
    """The linear and the rank correlation of every two features, and a test of the latter."""
    report = correlations(_read_customers(spark, data_dir, sets_path), FEATURES)
    return report.withColumnRenamed("n_rows", "n_customers")


def histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 10, sets_path: str | None = None
) -> DataFrame:
    """The histograms of age, income and spending score."""
    return histogram(_read_customers(spark, data_dir, sets_path), FEATURES, n_bins)


def spending_box_stats(
    spark: SparkSession, data_dir: str, sets_path: str | None = None
) -> DataFrame:
    """The box plots of spending score by gender and by age bin."""
    labelled = _read_customers(spark, data_dir, sets_path).select(
        "spending_score",
        expr("string(is_male) AS is_male"),
        cut("age", AGE_BINS).alias("age_bin"),
    )
    grouped = labelled.unpivot("spending_score", None, "grouped_by", "group_label")
    return charts.box_stats(grouped, ["grouped_by", "group_label"], "spending_score")


def density_curve(
    spark: SparkSession, data_dir: str, sets_path: str | None = None
) -> DataFrame:
    """The smooth density of spending score per gender, as a violin plot shows it."""
    customers = _read_customers(spark, data_dir, sets_path)
    return charts.density_curve(customers, ["is_male"], "spending_score")


def group_mean_interval(
    spark: SparkSession, data_dir: str, sets_path: str | None = None
) -> DataFrame:
    """Mean spending score per gender with a 95% confidence interval, as a bar chart shows it."""
    customers = _read_customers(spark, data_dir, sets_path)
    means = charts.mean_interval(customers, ["is_male"], "spending_score")
    return rename_columns(means, {"n_values": "n_customers", "mean": "mean_score"})


def scatter_grid(
    spark: SparkSession,
    data_dir: str,
    step: int = GRID_STEP,
    sets_path: str | None = None,
) -> DataFrame:
    """Income against spending score, by age band and gender, as customers per grid cell."""
    customers = _read_customers(spark, data_dir, sets_path).withColumn(
        "age_band", cut("age", AGE_BANDS)
    )
    steps = {"annual_income": step, "spending_score": step}
    grid = charts.scatter_grid(
        customers, steps, by=["age_band", "is_male"], means=["age"]
    )
    return grid.toDF(
        "age_band", "is_male", "income_cell", "score_cell", "n_customers", "mean_age"
    )


def pair_grid(
    spark: SparkSession,
    data_dir: str,
    step: int = GRID_STEP,
    income_bins: tuple[float, ...] = INCOME_BINS,
    sets_path: str | None = None,
) -> DataFrame:
    """The pair plot of all features, coloured by income bin, as customers per grid cell."""
    customers = _read_customers(spark, data_dir, sets_path).withColumn(
        "income_bin", cut("annual_income", income_bins)
    )
    grid = charts.pair_grid(customers, dict.fromkeys(FEATURES, step), by=["income_bin"])
    return grid.withColumnRenamed("n_rows", "n_customers")


def pair_grid_by_gender(
    spark: SparkSession,
    data_dir: str,
    step: int = GRID_STEP,
    sets_path: str | None = None,
) -> DataFrame:
    """The pair plot of all features, coloured by gender, as customers per grid cell."""
    grid = charts.pair_grid(
        _read_customers(spark, data_dir, sets_path),
        dict.fromkeys(FEATURES, step),
        by=["is_male"],
    )
    return grid.withColumnRenamed("n_rows", "n_customers")


def _compare_groups_to_rest(customers: DataFrame) -> DataFrame:
    """Each gender, age bin and income bin, with its figures and the t-test that suits it."""
    groupings = {
        "is_male": (expr("string(is_male)"), ["0", "1"]),
        "age_bin": (cut("age", AGE_BINS), bin_labels(AGE_BINS)),
        "income_bin": (cut("annual_income", INCOME_BINS), bin_labels(INCOME_BINS)),
    }
    groups = {
        f"{name}:{label}": column.eqNullSafe(label)
        for name, (column, labels) in groupings.items()
        for label in labels
    }
    incomes = customers.withColumns(
        {g: when(groups[g], col("annual_income")) for g in groups}
    )
    tests, ranks = run_concurrently(
        customers.sparkSession,
        lambda: compare_two_samples(customers, "spending_score", groups),
        lambda: pair_correlations(
            incomes, [(g, "spending_score") for g in groups], min_rows=2
        ),
    )
    tests = tests.groupBy(expr("question AS feature")).agg(
        expr("max(IF(test_name = 'levene', p_value, NULL)) AS levene_p"),
        expr("max(IF(chosen, struct(test_name, statistic, p_value), NULL)) AS test"),
    )
    members = melt_numbers(incomes, list(groups), keep=FEATURES)
    means = group_stats(members, ["feature"], FEATURES, ["mean"], size="n_customers")
    counts = members.groupBy("feature", "spending_score").count().groupBy("feature")
    scores = counts.agg(
        expr("sort_array(collect_list(struct(spending_score, count))) AS listed")
    )
    return (
        means.join(scores, "feature")
        .join(ranks.selectExpr("feature_a AS feature", "spearman"), "feature")
        .join(tests, "feature")
        .selectExpr(
            "split_part(feature, ':', 1) AS grouped_by",
            "split_part(feature, ':', 2) AS group_label",
            "n_customers",
            "age_mean AS mean_age",
            "annual_income_mean AS mean_income",
            "spending_score_mean AS mean_score",
            "listed.spending_score AS scores",
            "listed.count AS score_counts",
            "spearman",
            "levene_p",
            "test.*",
        )
    )


def _read_customers(
    spark: SparkSession, data_dir: str, sets_path: str | None
) -> DataFrame:
    if sets_path:
        return select_split(spark.read.parquet(sets_path), "train")
    return with_is_male(read_table(spark, data_dir, CUSTOMERS))
