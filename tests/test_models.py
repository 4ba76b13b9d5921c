import pytest

from tabsift.operators.classification import TreeClassifier
from tabsift.operators.regression import GroupRegressors, fit_regression_lines
from tests.support import assert_rows_equal


def test_group_slopes_can_differ_in_sign_from_overall_slope(frame):
    rows = [("low", 0, 1), ("low", 1, 0), ("high", 10, 11), ("high", 11, 10)]
    slopes = dict(
        fit_regression_lines(frame("g string, x int, y int", rows), "g", "x", "y")
        .select("g", "slope")
        .collect()
    )
    assert slopes == pytest.approx({"low": -1, "high": -1, "all": 99 / 101})


def test_linear_regression_handles_constant_feature_or_target(frame):
    df = frame(
        "g string, x int, y int", [("x", 1, 1), ("x", 1, 2), ("y", 1, 5), ("y", 2, 5)]
    )
    fits = fit_regression_lines(df, "g", "x", "y").filter("g != 'all'")
    assert_rows_equal(
        fits, [("x", 2, None, None, None, None), ("y", 2, 0.0, 5.0, None, 0.0)]
    )


def test_selects_best_model_per_group(spark, frame, tmp_path):
    target_fns = {
        "line": lambda x: 3.0 * x,
        "bowl": lambda x: (x - 60.0) ** 2,
        "step": lambda x: 9.0 * (x >= 64),
    }
    schema = "g string, x int, y double"
    df = frame(
        schema,
        [(name, x, fn(x)) for name, fn in target_fns.items() for x in range(129)],
    )
    fitted = GroupRegressors.fit(
        df.filter("x % 2 = 0"), df.filter("x % 2 = 1"), "g", "x", "y"
    )
    fitted.save(spark, f"{tmp_path}/regressors")
    regressors = GroupRegressors.load(spark, f"{tmp_path}/regressors")
    rows = regressors.transform(df).collect()
    assert {("bowl", "quadratic"), ("step", "tree")} < {
        (row.g, row.model_kind) for row in rows
    }
    assert [row.prediction for row in rows] == pytest.approx(
        [row.y for row in rows], abs=1e-6
    )
    edge_cases = regressors.transform(
        frame(schema, [("new", 1, None), ("line", None, None)])
    )
    assert_rows_equal(
        edge_cases.select("g", "prediction"), [("new", regressors.mean), ("line", None)]
    )


def test_saved_tree_classifier_handles_null_and_unseen_values(spark, frame, tmp_path):
    schema = "ride string, party int, ring boolean, kind string"
    rows = [
        ("car", 1, True, "rich"),
        ("bus", 1, None, "thrifty"),
        ("bus", 5, None, "family"),
        (None, None, False, "shy"),
    ]
    TreeClassifier.fit(
        frame(schema, rows * 20), ["ride", "party", "ring"], "kind"
    ).save(spark, f"{tmp_path}/tree")
    classifier = TreeClassifier.load(spark, f"{tmp_path}/tree")
    predictions = [
        row.prediction
        for row in classifier.transform(
            frame(schema, [*rows, ("boat", 99, None, None)])
        ).collect()
    ]
    assert predictions[:4] == [row[-1] for row in rows]
    assert predictions[4] in predictions[:4]


def test_group_regressors_scale_to_thousands_of_groups(spark):
    df = spark.range(30_000).selectExpr("id % 5000 AS g", "id div 5000 AS x")
    df = df.selectExpr("*", "double(g * x) AS y")
    fitted = GroupRegressors.fit(df.filter("x < 4"), df.filter("x >= 4"), "g", "x", "y")
    assert fitted.curves.count() == 5_000
    assert fitted.transform(df).selectExpr("max(abs(prediction - y))").first()[0] < 1e-6


def test_regression_tree_is_robust_to_extreme_outlier(frame):
    rows = [("g", x, 9.0 * (x >= 32)) for x in range(64)] + [("g", 10**9, 9.0)]
    df = frame("g string, x int, y double", rows)
    predictions = GroupRegressors.fit(df, df, "g", "x", "y").transform(df)
    assert predictions.filter("model_kind != 'tree' OR prediction != y").isEmpty()
