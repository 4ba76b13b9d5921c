"""Customer segmentation into five named segments, and downstream analysis and modelling jobs.

If ``model_path`` is set, a job loads the segmenter saved by ``customers_segment`` without refitting.
"""

from dataclasses import dataclass, replace
from itertools import combinations
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from tabsift.functions.codes import indicator, map_values
from tabsift.operators.charts import scatter_grid
from tabsift.operators.classification import TreeClassifier
from tabsift.operators.columns import melt_numbers, rename_columns, select_columns
from tabsift.operators.describe import group_stats
from tabsift.operators.hypothesis import chi_square_tests, pairwise_t_tests
from tabsift.operators.kmeans import DEFAULT_SEED, ScaledKMeans
from tabsift.operators.missing import drop_null_rows
from tabsift.operators.regression import GroupRegressors, fit_regression_lines
from tabsift.operators.splitting import (
    SPLIT_COLUMN,
    sizes_from_holdout_fractions,
    split_exactly,
    select_split,
)
from tabsift.plans.customers.prepare import (
    FEATURES,
    KEY,
    SCALED_NAMES,
    SPLIT_SEED,
    split_customers,
)
from tabsift.sources.csv_files import infer_csv
from tabsift.sources.models import Storable
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CUSTOMERS, read_table
from tabsift.workspace import materialize

SCALED_FEATURES = tuple(SCALED_NAMES.values())
LABEL_COLUMNS = (KEY, *SCALED_FEATURES, "cluster_id", "segment", "centre")
OBSERVABLE_FEATURES = (
    "transportation",
    "accompanying_individuals",
    "hair_color",
    "wedding_band",
)

# Segment names by cluster ID.
SEGMENTS = {
    0: "general-older",
    1: "target",
    2: "general-younger",
    3: "frugal-high-income",
    4: "spendthrift-young",
}

# Order matters: each segment is greedily matched to its highest-scoring unassigned centre.
_SEGMENT_SCORERS = {
    "target": lambda age, income, score: income + score,
    "frugal-high-income": lambda age, income, score: income - score,
    "spendthrift-young": lambda age, income, score: score - income,
    "general-older": lambda age, income, score: age,
    "general-younger": lambda age, income, score: -age,
}


@dataclass(frozen=True)
class Segmenter(Storable):
    """Fitted customer segmentation model: scaling ranges, cluster centres and segment names."""

    clusters: ScaledKMeans
    names: list[str]

    @classmethod
    def fit(cls, customers: DataFrame, seed: int = DEFAULT_SEED) -> Self:
        """Fit k-means and name the clusters by their centres, keeping labels stable across fits."""
        model = ScaledKMeans.fit(customers, SCALED_NAMES, len(SEGMENTS), seed)
        unassigned = list(model.kmeans.centres)
        centre_by_segment = {}
        for name, scorer in _SEGMENT_SCORERS.items():
            centre_by_segment[name] = max(
                (scorer(*centre), centre) for centre in unassigned
            )[1]
            unassigned.remove(centre_by_segment[name])
        names = list(SEGMENTS.values())
        reordered_kmeans = replace(
            model.kmeans, centres=[centre_by_segment[name] for name in names]
        )
        return cls(replace(model, kmeans=reordered_kmeans), names)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add scaled features, ``cluster_id``, ``centre`` and ``segment``. Supports streaming."""
        return self.with_names(self.clusters.transform(customers))

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add a ``segment`` column by mapping each ``cluster_id`` to its segment name."""
        return df.withColumn("segment", get(lit(self.names), "cluster_id"))

    def centre_sql(self, cluster: str) -> str:
        """Return a SQL expression that maps the given cluster ID column to its cluster centre."""
        return self.clusters.kmeans.centre_sql(cluster)


def segment_customers(
    customers: DataFrame, seed: int = DEFAULT_SEED, model_path: str | None = None
) -> tuple[Segmenter, DataFrame]:
    """Return the segmenter and the segmented customers, dropping rows with a missing feature."""
    spark = customers.sparkSession
    segmenter = (
        Segmenter.load(spark, model_path)
        if model_path
        else Segmenter.fit(customers, seed)
    )
    return segmenter, segmenter.transform(drop_null_rows(customers, FEATURES))


def customers_segment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    csv_path: str | None = None,
) -> DataFrame:
    """Cluster customers into five named segments on scaled age, income and spending score.

    Reads ``csv_path`` instead of the table if given. Saves the ``segmenter``, and writes a
    per-segment ``profile`` and ``general_segment_tests`` (t-tests between the two general segments).
    """
    output = JobOutput.open(spark, "customers_segment", out_dir)
    customers = (
        infer_csv(spark, csv_path, KEY)
        if csv_path
        else read_table(spark, data_dir, CUSTOMERS)
    )
    segmenter, segmented = segment_customers(customers, seed)
    output.model("segmenter", segmenter)
    profile = group_stats(
        segmented, ["cluster_id"], SCALED_FEATURES, size="n_customers"
    )
    output.tables(
        profile=segmenter.with_names(profile),
        general_segment_tests=_run_segment_t_tests(
            segmented, ["score_scaled", "age_scaled"], [(0, 2)]
        ),
    )
    return select_columns(segmented, LABEL_COLUMNS)


def segment_profile(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Return each segment's size and the mean, minimum and maximum of every scaled feature."""
    segmenter, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    melted = melt_numbers(segmented, SCALED_FEATURES, keep=["cluster_id"])
    profile = group_stats(melted, ["feature", "cluster_id"], ["value"])
    return segmenter.with_names(profile).selectExpr(
        "segment",
        "feature",
        "cluster_id",
        f"{segmenter.centre_sql('cluster_id')} AS centre",
        "n_rows AS n_customers",
        "value_mean AS mean",
        "value_min AS min_value",
        "value_max AS max_value",
    )


def segment_t_tests(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Run a t-test on each scaled feature for every pair of segments."""
    segmenter, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    return _run_segment_t_tests(
        segmented, SCALED_FEATURES, list(combinations(SEGMENTS, 2))
    ).selectExpr(
        "cluster_a",
        "cluster_b",
        "feature",
        f"{segmenter.centre_sql('cluster_a')} AS centre_a",
        f"{segmenter.centre_sql('cluster_b')} AS centre_b",
        "* EXCEPT (cluster_a, cluster_b, feature, test_name, dof)",
    )


def segment_trait_tests(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Run chi-square tests, with Cramér's V, of segment against features not used in clustering."""
    segmenter, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    categorical_cols = ["gender", "transportation", "hair_color", "wedding_band"]
    return chi_square_tests(segmented, "cluster_id", categorical_cols).select(
        col("feature").alias("trait"),
        lit(segmenter.clusters.kmeans.centres).alias("centres"),
        col("n_values").alias("n_customers"),
        *["n_distinct", "statistic", "dof", "p_value", "reject", "cramers_v"],
    )


def segment_scatter_grid(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    step: int = 5,
    model_path: str | None = None,
) -> DataFrame:
    """Bin each segment by income and score, returning the customer count and mean age per cell."""
    _, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    grid = scatter_grid(
        segmented, {"annual_income": step, "spending_score": step}, ["segment"], ["age"]
    )
    return grid.toDF("segment", "income_cell", "score_cell", "n_customers", "mean_age")


def segments_as_features(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Replace each customer's age, income and score with the segment and its one-hot encoding."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    segmenter, _ = segment_customers(customers, seed, model_path)
    indicator_cols = [
        indicator("segment", name).alias(f"is_{name.replace('-', '_')}")
        for name in segmenter.names
    ]
    return segmenter.transform(customers).select(
        KEY, "gender", "transportation", "segment", *indicator_cols
    )


def regression_per_segment(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Regress spending on income per segment and overall; slopes may differ in size or sign."""
    segmenter, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    regressions = fit_regression_lines(
        segmented, "segment", "annual_income", "spending_score"
    )
    centres = dict(zip(segmenter.names, segmenter.clusters.kmeans.centres))
    return regressions.withColumn("centre", map_values("segment", centres)).selectExpr(
        "segment",
        "centre",
        "n_rows AS n_customers",
        "slope",
        "intercept",
        "r_squared",
        "rmse",
    )


def segment_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    split_seed: int = SPLIT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each customer's segment from directly observable features with a decision tree.

    Saves the ``classifier`` and reports its ``accuracy`` on a 20% test split.
    """
    output = JobOutput.open(spark, "segment_decision_tree", out_dir)
    _, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    segmented = split_exactly(
        segmented, sizes_from_holdout_fractions(test=0.2), split_seed, key=[KEY]
    )
    classifier = TreeClassifier.fit(
        select_split(segmented, "train"), OBSERVABLE_FEATURES, "segment", seed=seed
    )
    classifier.save(spark, output.path("classifier"))
    predictions = classifier.transform(segmented, "predicted_segment")
    metrics = select_split(predictions, "test").selectExpr(
        "count(1) AS n_test", "avg(int(segment = predicted_segment)) AS test_accuracy"
    )
    output.report("accuracy", **metrics.first().asDict())
    return predictions.select(KEY, "segment", SPLIT_COLUMN, "predicted_segment")


def best_model_per_segment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    split_seed: int = SPLIT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Predict spending score from income using the best regressor for each segment.

    Saves the ``segmenter`` and the selected ``regressors``, and writes MSE per split to ``errors``.
    """
    output = JobOutput.open(spark, "best_model_per_segment", out_dir)
    segmenter, segmented = segment_customers(
        read_table(spark, data_dir, CUSTOMERS), seed, model_path
    )
    segmented = segmented.select(KEY, "segment", "annual_income", "spending_score")
    segmented = materialize(split_customers(segmented, split_seed))
    regressors = GroupRegressors.fit(
        select_split(segmented, "train"),
        select_split(segmented, "validate"),
        "segment",
        "annual_income",
        "spending_score",
    )
    predictions = regressors.transform(segmented, "predicted_score")
    errors = predictions.groupBy("segment", "model_kind", SPLIT_COLUMN).agg(
        expr("count(1) AS n_customers"),
        expr("avg(pow(spending_score - predicted_score, 2)) AS mean_squared_error"),
    )
    output.table("errors", errors)
    output.model("segmenter", segmenter)
    regressors.save(spark, output.path("regressors"))
    return predictions


def _run_segment_t_tests(
    segmented: DataFrame, features: list[str], pairs: list[tuple[int, int]]
) -> DataFrame:
    melted = melt_numbers(segmented, features, keep=["cluster_id"])
    tests = pairwise_t_tests(
        melted, "cluster_id", "value", pairs, tests=["student"], by=["feature"]
    )
    return rename_columns(tests, {"group_a": "cluster_a", "group_b": "cluster_b"})
