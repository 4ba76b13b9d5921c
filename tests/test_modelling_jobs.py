"""Check hypothesis-testing and modelling jobs on prepared data against pandas equivalents."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tabsift.catalog import render_duckdb_sql, jobs
from tabsift.operators.hypothesis import chi_square_tests
from tabsift.plans.homes.modelling import PLACE_AND_AGE, SIZE_AND_VALUE
from tabsift.plans.homes.prepare import cap_and_impute_home_sales
from tabsift.sources.tables import CUSTOMERS
from tests.support import assert_rows_equal, read_pandas, run_sql


@pytest.fixture(scope="module")
def clean(odd_dir):
    sales = run_sql(odd_dir, render_duckdb_sql("home_sales_clean")).to_pandas()
    months = [day.strftime("%B") for day in sales.pop("transaction_date")]
    return sales.assign(transaction_month=months, home_age=2017 - sales.year_built)


def t_statistic(a, b, pooled):
    if not pooled:
        return (a.mean() - b.mean()) / math.sqrt(a.var() / len(a) + b.var() / len(b))
    variance = (a.var(ddof=0) * len(a) + b.var(ddof=0) * len(b)) / (len(a) + len(b) - 2)
    return (a.mean() - b.mean()) / math.sqrt(variance / len(a) + variance / len(b))


def test_holdout_homes_are_capped_and_imputed_by_saved_models(
    spark, odd_dir, clean, tmp_path
):
    result = jobs()["home_holdout_prepare"](spark, odd_dir, str(tmp_path)).toPandas()
    caps, imputer = (
        json.loads((tmp_path / f"features/{name}.json").read_text())["fields"]
        for name in ("caps", "imputer")
    )
    assert set(result.split_name) == {"validate", "test"}
    assert (
        len(result) == len(pd.read_parquet(tmp_path / "predictors")) > 0.43 * len(clean)
    )
    features = imputer["features"]
    original = (
        clean.drop_duplicates("parcelid")
        .set_index("parcelid")
        .loc[result.parcelid, features]
    )
    fences = pd.Series(
        {c: q3 + 1.5 * (q3 - q1) for c, (q1, q3) in caps["quartiles"].items()}
    )
    assert list(result.n_capped) == list((original > fences).sum(axis=1))
    assert (
        list(result.n_filled) == list(original.isna().sum(axis=1))
        and result.n_filled.any()
    )

    z = (
        (original.clip(upper=fences, axis=1) - imputer["means"]) / imputer["scales"]
    ).assign(one=1.0)
    missing_mask = z.isna().to_numpy()
    z = z.fillna(0).to_numpy()
    for target, weights in imputer["steps"]:
        z[missing_mask[:, target], target] = z[missing_mask[:, target]] @ weights
    expected = z[:, :-1] * imputer["scales"] + imputer["means"]
    np.testing.assert_allclose(result[features], expected, atol=1e-6)

    new_sales = cap_and_impute_home_sales(
        jobs()["home_sales_clean"](spark, odd_dir), tmp_path / "features"
    )
    assert new_sales.toPandas()[features].notna().all(axis=None)


def test_logerror_effect_sizes_match_pandas(spark, odd_dir, clean, tmp_path):
    report = jobs()["home_error_drivers"](spark, odd_dir, str(tmp_path)).collect()
    errors_by_value = pd.read_parquet(tmp_path / "errors_by_value").set_index(
        ["feature", "value"]
    )
    assert {row.feature for row in report} == set(clean) - {"parcelid", "logerror"}
    for row in report:
        complete_rows = clean[clean[row.feature] != "?"].dropna(
            subset=[row.feature, "logerror"]
        )
        x = complete_rows[row.feature]
        y = complete_rows.logerror
        assert (row.n_sales, row.n_distinct) == (len(x), x.nunique())
        if row.test_name == "anova":
            means = errors_by_value.logerror_mean[row.feature].to_dict()
            assert means == pytest.approx(y.groupby(x).mean().to_dict())
        if x.nunique() < 2:
            assert (row.effect, row.p_value, row.reject) == (None, None, None)
        elif row.test_name == "anova":
            assert row.effect == pytest.approx(
                y.groupby(x).transform("mean").var() / y.var()
            )
        else:
            assert row.effect == pytest.approx(x.rank().corr(y.rank()))


def test_logerror_models_match_numpy_and_lowest_validation_mse_is_selected(
    spark, data_dir, tmp_path
):
    result = jobs()["home_error_cluster_model"](
        spark, data_dir, str(tmp_path)
    ).toPandas()
    x = result[[*PLACE_AND_AGE, *SIZE_AND_VALUE]]
    is_train = result.split_name == "train"
    x = ((x - x.mean()) / x.std()).assign(one=1.0)
    x_clustered = x[list(SIZE_AND_VALUE)].join(
        pd.get_dummies(result.cluster_id, dtype=float)
    )
    reported = json.loads((tmp_path / "errors.json").read_text())
    validation_mse = {}
    for name, inputs in {
        "baseline": x[["one"]],
        "plain": x,
        "clustered": x_clustered,
    }.items():
        predicted = (
            inputs @ np.linalg.lstsq(inputs[is_train], result.logerror[is_train])[0]
        )
        np.testing.assert_allclose(result[f"{name}_prediction"], predicted, atol=1e-9)
        mse_by_split = (
            ((predicted - result.logerror) ** 2).groupby(result.split_name).mean()
        )
        expected_mse = (
            mse_by_split if name == reported["chosen"] else mse_by_split.drop("test")
        )
        assert reported[name] == pytest.approx(expected_mse.to_dict())
        validation_mse[name] = mse_by_split["validate"]
    assert set(result.chosen_model) == {min(validation_mse, key=validation_mse.get)}


def test_one_vs_rest_statistics_on_train_split_match_pandas(spark, odd_dir, tmp_path):
    report = jobs()["customers_train_explore"](spark, odd_dir, str(tmp_path)).collect()
    train = pd.read_parquet(tmp_path / "sets").query("split_name == 'train'")
    labels = {
        "is_male": train.is_male,
        "age_bin": pd.cut(train.age, [0, 40, 80]),
        "income_bin": pd.cut(train.annual_income, [0, 40, 70, 140]),
    }
    assert len(report) == sum(column.nunique() for column in labels.values())
    for row in report:
        in_group = labels[row.grouped_by].astype(str) == row.group_label
        group, rest = train.spending_score[in_group], train.spending_score[~in_group]
        assert dict(zip(row.scores, row.score_counts)) == group.value_counts().to_dict()
        assert row.test_name == ("welch" if row.levene_p < 0.05 else "student")
        levene_t = t_statistic(
            *[(x - x.median()).abs() for x in (group, rest)], pooled=True
        )
        assert row.levene_p == pytest.approx(
            math.erfc(abs(levene_t) / math.sqrt(2)), abs=0.01
        )
        assert row.statistic == pytest.approx(
            t_statistic(group, rest, row.test_name == "student")
        )
        ranks = train.annual_income[in_group].rank()
        assert row.spearman == pytest.approx(
            group.rank().corr(ranks) if ranks.std() else None
        )
        assert row.mean_age == pytest.approx(train.age[in_group].mean())
    assert pd.read_parquet(tmp_path / "histograms").n_values.sum() == 3 * len(train)
    assert len(list(tmp_path.iterdir())) == 9


def test_segment_trait_chi_square_matches_pandas(spark, data_dir):
    segments = jobs()["customers_segment"](spark, data_dir).toPandas()
    customers = segments.merge(read_pandas(data_dir, CUSTOMERS))
    report = jobs()["segment_trait_tests"](spark, data_dir).collect()
    assert len(report) == 4
    for row in report:
        observed = pd.crosstab(customers.cluster_id, customers[row.trait]).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        assert row.statistic == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert (row.n_customers, row.dof) == (
            observed.sum(),
            4 * (observed.shape[1] - 1),
        )


def test_chi_square_with_empty_cells_and_constant_columns(frame):
    rows = [(0, "a", "same", None)] * 4 + [
        (1, "b", "same", None),
        (1, "c", "same", None),
    ] * 2
    df = frame("g int, telling string, flat string, none string", rows)
    assert_rows_equal(
        chi_square_tests(df, "g", df.columns[1:]),
        [
            ("telling", 8, 3, 8.0, 2, 1.0, math.exp(-4), True),
            ("flat", 8, 1, *[None] * 5),
            ("none", 0, 0, *[None] * 5),
        ],
    )
