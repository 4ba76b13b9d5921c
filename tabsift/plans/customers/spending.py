"""Predict customer spending scores from demographic features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from tabsift.operators.grid_regression import GridRegression, root_mean_squared_errors
from tabsift.operators.splitting import SPLIT_COLUMN, select_split
from tabsift.plans.customers.prepare import (
    AGE_BANDS,
    FEATURES,
    INCOME_BINS,
    KEY,
    SPLIT_SEED,
    split_customers,
    with_is_male,
)
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CUSTOMERS, read_table

# The standard age and income bins, then progressively finer bins, and finally gender.
SPENDING_GRIDS = (
    {"age": AGE_BANDS, "annual_income": INCOME_BINS},
    {"age": range(0, 101, 10), "annual_income": range(0, 241, 20)},
    {"age": range(0, 101, 5), "annual_income": range(0, 241, 10)},
    {"is_male": (0, 1)},
)


def customers_spending_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Predict spending score from age, income and gender for labelled and unlabelled customers.

    Labelled rows are split 60/20/20; the rest go in the ``unscored`` split. The baseline is the
    mean training score. Writes model and baseline RMSE per split to ``errors``, and saves the
    ``spending_model`` that ``estimate_spending`` uses to score new customers.
    """
    output = JobOutput.open(spark, "customers_spending_model", out_dir)
    customers = with_is_male(read_table(spark, data_dir, CUSTOMERS))
    customers = customers.select(KEY, *FEATURES, "is_male")
    labelled = split_customers(customers.filter("spending_score IS NOT NULL"), seed)
    unlabelled = customers.filter("spending_score IS NULL").withColumn(
        SPLIT_COLUMN, lit("unscored")
    )
    train = select_split(labelled, "train")
    validation = select_split(labelled, "validate")
    model = GridRegression.fit(train, validation, "spending_score", SPENDING_GRIDS)
    output.model("spending_model", model)

    baseline = lit(train.agg(avg("spending_score")).first()[0]).cast("double")
    predictions = labelled.union(unlabelled).withColumns(
        {"baseline_score": baseline, "predicted_score": model.predict()}
    )
    prediction_cols = {
        "model_rmse": "predicted_score",
        "baseline_rmse": "baseline_score",
    }
    output.table(
        "errors",
        root_mean_squared_errors(
            predictions, [SPLIT_COLUMN], "spending_score", prediction_cols
        ),
    )
    return predictions


def estimate_spending(customers: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_score`` to a batch or streaming DataFrame using a saved model."""
    model = GridRegression.load(customers.sparkSession, model_path)
    return with_is_male(customers).withColumn("predicted_score", model.predict())
