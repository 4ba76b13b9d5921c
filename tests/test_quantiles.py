import math

import numpy as np
import pytest

from tabsift.operators.describe import describe
from tabsift.operators.quantiles import column_quantiles
from tests.support import assert_rows_equal

PROBABILITIES = {
    "low": 0,
    "tenth": 0.1,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "high": 1,
}


def test_quartiles_are_interpolated_ignoring_null_and_nan(frame):
    df = frame(
        "x double, empty double",
        [(x, None) for x in (1.0, 2.0, 3.0, 4.0, None, math.nan)],
    )
    assert_rows_equal(column_quantiles(df, ["x", "empty"]), [("x", 4, 1.75, 2.5, 3.25)])


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(1)
    return {
        "both signs": rng.normal(size=301),
        "all magnitudes": rng.choice([-1, 1], 200) * 10 ** rng.uniform(-300, 300, 200),
        "narrow and far": 3.4e7 + rng.uniform(size=400),
        "neighbouring doubles": 1 + np.arange(300) * np.finfo(float).eps,
        "one hot value": np.r_[np.full(300, 1000.5), 1000 + rng.uniform(size=300)],
        "zeros": np.array([0.0, -0.0, 0.0, 5e-324, -5e-324]),
        "single": np.array([7.0]),
    }


def assert_exact_quantiles(quantiles_df, samples):
    actual = {name: stats for name, *stats in quantiles_df.collect()}
    assert actual.keys() == samples.keys()
    for name, sample in samples.items():
        expected = [len(sample), *np.quantile(sample, list(PROBABILITIES.values()))]
        assert actual[name] == pytest.approx(expected, rel=1e-15, abs=0), name


def test_approximate_quantiles_are_within_tolerance(spark):
    row = describe(spark.range(0, 200_000, 1, 9), ["id"], exact=False).first()
    assert [row.q1, row.median, row.q3] == pytest.approx(
        [50_000, 100_000, 150_000], abs=200
    )


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(spark.range(1), ["id"], {"percent": 25})
