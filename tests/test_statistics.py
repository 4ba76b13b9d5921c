import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tabsift.operators import hypothesis
from tabsift.operators.correlation import correlations, pair_correlations
from tests.support import assert_rows_equal

SAMPLES = [("a", float(x)) for x in (1, 2, 3, 4, 5, "nan")] + [
    ("b", float(x)) for x in range(2, 13, 2)
]


def figures(result_df, *columns):
    return {
        row.test_name: [row[column] for column in columns]
        for row in result_df.collect()
    }


def test_two_sample_tests_match_reference_values(frame):
    df = frame("g string, x double", [*SAMPLES, (None, 99.0)])
    result_df = hypothesis.compare_two_samples(df, "x", {"a or b": expr("g = 'a'")})
    actual = figures(result_df, "statistic", "dof", "p_value", "reject", "chosen")
    assert actual["levene"] == pytest.approx(
        [4.230174, 9, 0.069848, False, False], abs=1e-6
    )
    assert actual["student"] == pytest.approx(
        [-2.215647, 9, 0.053946, False, True], abs=1e-6
    )
    assert actual["welch"] == pytest.approx(
        [-2.376354, 6.972256, 0.049284, True, False], abs=1e-6
    )
    assert hypothesis.levene(df, "g", "x").first().p_value == pytest.approx(
        0.069848, abs=1e-6
    )
    assert hypothesis.anova(df, "g", "x").first().p_value == pytest.approx(
        0.053946, abs=1e-6
    )


def test_comparison_with_empty_sample_still_returns_rows(frame):
    splits = {"all": lit(True), "none": lit(None).cast("boolean")}
    result_df = hypothesis.compare_two_samples(
        frame("g string, x double", SAMPLES), "x", splits
    )
    expected = [
        (question, test_name, n_a, 0, None, None, test_name == "student")
        for question, n_a in (("all", 11), ("none", 0))
        for test_name in ("levene", "student", "welch")
    ]
    assert_rows_equal(
        result_df.select(
            "question", "test_name", "n_a", "n_b", "dof", "reject", "chosen"
        ),
        expected,
    )


def test_undefined_statistics_are_null(frame):
    data = [("flat", 0.1)] * 9 + [("level", 0.7)] * 9 + [("single", 1.0)]
    df = frame("g string, x double", data).repartition(4)
    pairs = [("flat", "level"), ("flat", "single"), ("flat", "absent")]
    result_df = hypothesis.pairwise_t_tests(df, "g", "x", pairs)
    assert_rows_equal(
        result_df.select("statistic", "dof", "p_value", "reject"), [(None,) * 4] * 4
    )
    for data in (df, df.where("g = 'flat'"), df.limit(0)):
        assert_rows_equal(
            hypothesis.anova(data, "g", "x").select("statistic", "p_value", "reject"),
            [(None,) * 3],
        )
    overall_df = hypothesis.t_tests_against_overall_mean(df, "g", "x")
    assert_rows_equal(
        overall_df.select("statistic", "verdict"), [(None, "not significant")] * 3
    )


def test_one_vs_rest_t_tests_match_welch_statistic(frame):
    rng = np.random.default_rng(2)
    groups = rng.integers(3, size=90)
    x = 1e6 + rng.normal(size=90)
    df = frame("g int, x double", list(zip(groups.tolist(), x.tolist())))
    expected = [(3, 0, 90, None)]
    for g in range(3):
        a, b = x[groups == g], x[groups != g]
        std_error = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        expected.append((g, len(a), len(b), float(a.mean() - b.mean()) / std_error))
    result_df = hypothesis.t_tests_against_rest(df, "g", "x", range(4))
    assert_rows_equal(result_df.select("g", "n_a", "n_b", "statistic"), expected)


def test_pair_correlations_rank_shared_column_once(frame, written):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers(5, size=(500, 6)).astype(float), columns=list("abcdef")
    )
    pdf["y"] = (pdf["a"] + rng.normal(size=len(pdf))).round(2)
    pdf = pdf.mask(rng.uniform(size=pdf.shape) < 0.1).assign(f=np.nan)
    schema = ", ".join(f"{name} double" for name in pdf)
    df = frame(schema, list(pdf.itertuples(index=False, name=None)))
    actual = pair_correlations(df, [(name, "y") for name in "abcdef"])
    expected = [
        (a, len(pdf[[a, "y"]].dropna()), pdf.corr("spearman")[a]["y"]) for a in "abcde"
    ]
    assert_rows_equal(
        actual.select("feature_a", "n_rows", "spearman"), [*expected, ("f", 0, None)]
    )
    assert sum(df.sparkSession.read.parquet(path).count() for path in written) < len(
        pdf
    )


def test_perfect_and_undefined_correlations(frame):
    df = frame("x int, cube int, flat int", [(x, -(x**3), 1) for x in range(3)])
    actual = correlations(df, df.columns).select("feature_b", "spearman", "p_value")
    assert_rows_equal(
        actual, [("cube", -1.0, 0.0), ("flat", None, None), ("flat", None, None)]
    )
