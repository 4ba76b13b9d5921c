import math

import numpy as np
import pytest

from tabsift.catalog import render_duckdb_sql
from tabsift.operators import bootstrap
from tabsift.operators.bootstrap import bootstrap_means
from tabsift.operators.charts import binned_density_curve
from tabsift.plans.homes.errors import county_error_bootstrap, county_error_density
from tests.support import run_sql

SCHEMA = "g string, x double"


def make_grouped_df(frame, samples):
    return frame(
        SCHEMA, [(name, float(x)) for name, values in samples.items() for x in values]
    )


def county_errors(data_dir):
    errors = run_sql(data_dir, render_duckdb_sql("county_errors")).to_pandas()
    return {fips: group.to_numpy() for fips, group in errors.groupby("fips").logerror}


def assert_matches_reference_bootstrap(row, values):
    means = np.array(row.resample_means)
    expected = np.sort(
        np.random.default_rng(0).choice(values, (10_000, len(values))).mean(axis=1)
    )
    ecdfs = [
        np.searchsorted(sample, expected + 1e-9) / len(sample)
        for sample in (means, expected)
    ]
    assert len(means) == 1_000 and abs(ecdfs[0] - ecdfs[1]).max() < 0.07
    assert np.allclose([row.ci_low, row.ci_high], np.quantile(means, [0.025, 0.975]))
    assert min(values) <= means[0] and means[-1] <= max(values)


def assert_matches_exact_density(curve, values):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    grid = np.linspace(min(values) - 2 * bandwidth, max(values) + 2 * bandwidth, 100)
    exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
    exact /= bandwidth * math.sqrt(2 * math.pi)
    curve = curve.sort_values("grid_index")
    assert np.allclose(curve.grid_value, grid) and np.allclose(
        curve.bandwidth, bandwidth
    )
    assert (abs(curve.density - exact) <= 0.005 * exact + 1e-30 / bandwidth).all()


def test_bootstrap_matches_reference_and_is_deterministic(frame, monkeypatch):
    monkeypatch.setattr(bootstrap, "SHARD_VALUES", 40)
    samples = {
        "tails": np.random.default_rng(1).standard_t(2, 500),
        "one outlier": [0] * 99 + [1],
        "copies": [1, 2] * 200,
        "single": [0.1],
        "zero": [0, -0.0],
    }
    df = make_grouped_df(frame, samples | {None: [1], "missing": [math.nan]})
    rows = bootstrap_means(df, ["g"], "x").orderBy("g").collect()
    assert [row.g for row in rows] == sorted(samples)
    for row in rows:
        assert row.n_values == len(samples[row.g])
        assert row.mean == pytest.approx(np.mean(samples[row.g]))
        assert_matches_reference_bootstrap(row, samples[row.g])
    assert bootstrap_means(df.repartition(5), ["g"], "x").orderBy("g").collect() == rows


def test_shard_draw_counts_are_multinomial_for_large_group():
    n_values = 10**12
    bounds = [0, 1, 10**11, 10**11 + 7, 6 * 10**11, n_values]
    draws = np.diff(
        [bootstrap._count_draws_before(bound, n_values, 2_000, 5) for bound in bounds],
        axis=0,
    )
    assert (draws >= 0).all() and (draws.sum(axis=0) == n_values).all()
    shard_sizes = np.diff(bounds)
    assert np.allclose(draws.mean(axis=1), shard_sizes, rtol=0.1)
    assert np.allclose(
        draws.var(axis=1), shard_sizes * (1 - shard_sizes / n_values), rtol=0.2
    )


def test_county_error_bootstrap_matches_reference(spark, odd_dir):
    errors = county_errors(odd_dir)
    rows = county_error_bootstrap(spark, odd_dir).collect()
    assert {row.fips: row.n_sales for row in rows} == {
        fips: len(values) for fips, values in errors.items()
    }
    for row in rows:
        assert_matches_reference_bootstrap(row, errors[row.fips])


def test_binned_density_is_within_tolerance_including_tails(frame):
    rng = np.random.default_rng(2)
    samples = {
        "tails": rng.standard_cauchy(5_000),
        "far": rng.normal(1e9, 1, 300),
        "two": [1, 2],
    }
    df = make_grouped_df(
        frame, samples | {"flat": [3, 3], "single": [1, math.nan], None: [1, 2]}
    )
    curves = dict(list(binned_density_curve(df, ["g"], "x").toPandas().groupby("g")))
    assert curves.keys() == samples.keys()
    for name, values in samples.items():
        assert_matches_exact_density(curves[name], values)


def test_county_error_density_matches_exact_kde(spark, odd_dir):
    curves = county_error_density(spark, odd_dir).toPandas()
    for fips, errors in county_errors(odd_dir).items():
        county_curve = curves[(curves.fips == fips) & (curves.n_sales == len(errors))]
        assert_matches_exact_density(county_curve, errors)
