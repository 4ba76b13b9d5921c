"""Find features associated with price estimate error, and evaluate clusters as predictors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, StringType

from tabsift.functions.sqltext import double, text
from tabsift.operators.columns import columns_of_type, melt, with_sql
from tabsift.operators.correlation import pair_correlations
from tabsift.operators.describe import group_stats
from tabsift.operators.frequencies import distinct_counts
from tabsift.operators.hypothesis import ALPHA, anova_with_effect_size
from tabsift.operators.joins import union_all
from tabsift.operators.kmeans import DEFAULT_SEED, ScaledKMeans
from tabsift.operators.linear import LinearModel
from tabsift.operators.missing import drop_null_rows, placeholder_to_null
from tabsift.operators.splitting import (
    SPLIT_COLUMN,
    sizes_from_holdout_fractions,
    split_exactly,
    select_split,
)
from tabsift.plans.homes.extract import home_sales_cached
from tabsift.plans.homes.prepare import TARGET, clean_home_sales, with_month_and_age
from tabsift.sources.outputs import JobOutput
from tabsift.workspace import run_concurrently, materialize

# The clustering features, and the features shared by both regressions.
PLACE_AND_AGE = ("latitude", "longitude", "year_built")
SIZE_AND_VALUE = ("living_sq_feet", "bathroom_count", "bedroom_count", "home_value")


def home_error_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Test each cleaned sales feature for association with the error, and return effect sizes.

    Uses Spearman correlation for numeric features and ANOVA for categorical features. Writes
    ``errors_by_value``: the sale count and mean error for each value of each categorical feature.
    """
    output = JobOutput.open(spark, "home_error_drivers", out_dir)
    cleaned = with_month_and_age(
        clean_home_sales(home_sales_cached(spark, data_dir, cache_dir))
    )
    homes = materialize(
        placeholder_to_null(drop_null_rows(cleaned, [TARGET]), "?").drop("parcelid")
    )
    numeric_cols = columns_of_type(homes, DoubleType, exclude=[TARGET])
    categorical_cols = columns_of_type(homes, StringType)

    def run_spearman_tests() -> DataFrame:
        correlations = pair_correlations(
            homes, [(name, TARGET) for name in numeric_cols]
        )
        return correlations.selectExpr("feature_a", "'spearman'", "spearman", "p_value")

    def run_anova(feature: str) -> DataFrame:
        anova_result = anova_with_effect_size(homes, feature, TARGET)
        return anova_result.selectExpr(text(feature), "'anova'", "effect", "p_value")

    melted = melt(homes, {name: name for name in categorical_cols}, [TARGET])
    errors_by_value = group_stats(
        melted, ["feature", "value"], [TARGET], ["mean"], size="n_sales"
    )
    _, *tests = run_concurrently(
        spark,
        lambda: output.table("errors_by_value", errors_by_value),
        run_spearman_tests,
        *[partial(run_anova, name) for name in categorical_cols],
    )
    results = union_all(tests).toDF("feature", "test_name", "effect", "p_value")
    return results.join(
        distinct_counts(homes, numeric_cols + categorical_cols), "feature"
    ).selectExpr(
        "feature",
        "test_name",
        "n_values AS n_sales",
        "n_distinct",
        "effect",
        "p_value",
        f"p_value < {double(ALPHA)} AS reject",
    )


def home_error_cluster_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    split_seed: int = 123,
) -> DataFrame:
    """Predict the error using a mean baseline and regressions with and without clusters.

    Homes are clustered by location and age. All models are fitted on the training split, and the
    one with the lowest validation MSE is selected. Saves the models and reports ``errors``: the
    training and validation MSE of each, and the test MSE of the selected model only.
    """
    output = JobOutput.open(spark, "home_error_cluster_model", out_dir)
    cleaned = clean_home_sales(home_sales_cached(spark, data_dir, cache_dir))
    required_cols = ["parcelid", TARGET, *PLACE_AND_AGE, *SIZE_AND_VALUE]
    homes = split_exactly(
        cleaned.select(required_cols).dropna(),
        sizes_from_holdout_fractions(0.2, 0.3),
        split_seed,
    )
    scaled_names = {name: f"{name}_scaled" for name in PLACE_AND_AGE}
    cluster_model = ScaledKMeans.fit(
        select_split(homes, "train"), scaled_names, k, seed
    )
    homes = cluster_model.transform(homes).drop(*scaled_names.values())

    fit_model = partial(LinearModel.fit, select_split(homes, "train"), target=TARGET)
    fit_tasks = {
        "baseline": partial(fit_model, []),
        "plain": partial(fit_model, PLACE_AND_AGE + SIZE_AND_VALUE),
        "clustered": partial(fit_model, SIZE_AND_VALUE, cluster="cluster_id"),
    }
    models = dict(zip(fit_tasks, run_concurrently(spark, *fit_tasks.values())))
    for name, model in {"clusters": cluster_model, **models}.items():
        output.model(name, model)
    predictions = with_sql(
        homes, {f"{m}_prediction": models[m].prediction_sql() for m in models}
    )

    mse_exprs = [
        expr(f"avg(pow({TARGET} - {name}_prediction, 2)) AS {name}") for name in models
    ]
    mse_rows = predictions.groupBy(SPLIT_COLUMN).agg(*mse_exprs).collect()
    errors = {
        name: {row[SPLIT_COLUMN]: row[name] for row in mse_rows} for name in models
    }
    best_model_name = min(models, key=lambda name: errors[name]["validate"])
    for name in models.keys() - {best_model_name}:
        del errors[name]["test"]
    output.report("errors", chosen=best_model_name, **errors)
    return predictions.withColumn("chosen_model", lit(best_model_name))
