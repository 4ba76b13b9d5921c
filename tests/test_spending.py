import numpy as np
import pandas as pd

from tabsift.operators.grid_regression import GridRegression
from tabsift.plans.customers.prepare import AGE_BANDS, INCOME_BINS
from tabsift.plans.customers.spending import customers_spending_model, estimate_spending
from tabsift.sources.tables import CUSTOMERS, read_table, get_table_path
from tests.support import assert_rows_equal, to_sorted_rows, get_sample_dir

GRIDS = [{"x": (0, 10, 20)}, {"x": (0, 5, 10, 30)}]


def test_finer_grid_is_used_only_when_it_reduces_holdout_error(frame):
    train_df = frame("x int, y int", [(5, 10), (6, 30), (None, 80)] * 990)
    input_df = frame("x int", [5, 6, 15, None])
    for holdout_row, expected in (((5, 10), [10.1, 29.9]), ((5, 30), [20.0, 20.0])):
        model = GridRegression.fit(
            train_df, frame("x int, y int", [holdout_row]), "y", GRIDS
        )
        assert_rows_equal(
            input_df.select(model.predict()), [(y,) for y in [*expected, 40.0, 80.0]]
        )
    empty_model = GridRegression.fit(train_df.limit(0), train_df.limit(0), "y", GRIDS)
    assert set(empty_model.estimates) == {0}


def test_model_is_no_worse_than_band_means_and_has_no_test_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    result_df = customers_spending_model(spark, data_dir, f"{tmp_path}/out")
    result_pdf = result_df.toPandas()
    assert (
        (result_pdf.split_name == "unscored") == result_pdf.spending_score.isna()
    ).all()
    age = pd.cut(result_pdf.age, AGE_BANDS)
    income = pd.cut(result_pdf.annual_income, INCOME_BINS)
    result_pdf["band"] = age.cat.codes * 9 + income.cat.codes
    train, test = (
        result_pdf[result_pdf.split_name == name] for name in ("train", "test")
    )
    by_band = test.band.map(train.groupby("band").spending_score.mean()).fillna(
        test.baseline_score
    )
    model_rmse, band_rmse, baseline_rmse = (
        np.sqrt(((prediction - test.spending_score) ** 2).mean())
        for prediction in (test.predicted_score, by_band, train.spending_score.mean())
    )
    assert (
        result_pdf.predicted_score.notna().all()
        and model_rmse <= band_rmse < baseline_rmse
    )
    test_metrics = (
        pd.read_parquet(tmp_path / "out/errors").set_index("split_name").loc["test"]
    )
    assert np.allclose(test_metrics, [len(test), model_rmse, baseline_rmse])

    predictions = to_sorted_rows(result_df.select("customer_id", "predicted_score"))
    customers = read_table(spark, data_dir, CUSTOMERS)
    scored_df = estimate_spending(customers, f"{tmp_path}/out/spending_model.json")
    assert (
        to_sorted_rows(scored_df.select("customer_id", "predicted_score"))
        == predictions
    )

    in_test = customers.customer_id.isin(test.customer_id.tolist()).cast("int")
    perturbed_df = customers.withColumn(
        "spending_score", customers.spending_score + 50 * in_test
    )
    perturbed_df.write.parquet(get_table_path(tmp_path, CUSTOMERS))
    refit_df = customers_spending_model(spark, str(tmp_path))
    assert (
        to_sorted_rows(refit_df.select("customer_id", "predicted_score")) == predictions
    )
