from dataclasses import replace

import numpy as np
import pytest
from tabsift.operators import iterative_imputer
from tabsift.operators.iterative_imputer import IterativeImputer
from tests import plain
from tests.support import assert_rows_equal


def make_indexed_df(frame, matrix):
    schema = "id int, " + ", ".join(f"`x.{i}` double" for i in range(matrix.shape[1]))
    return frame(schema, [(i, *row) for i, row in enumerate(matrix.tolist())])


def as_matrix(df):
    return np.array([row[1:] for row in df.orderBy("id").collect()], float)


def inject_missing_values(matrix, missing_rate, rng):
    return np.where(rng.uniform(size=matrix.shape) < missing_rate, np.nan, matrix)


@pytest.fixture(scope="module")
def related():
    """Return correlated features on very different scales, one being the sum of two others."""
    rng = np.random.default_rng(11)
    base = rng.normal(size=(400, 4)).cumsum(axis=1) * [1, 50, 3e3, 2e3] + [
        0,
        1950,
        1e4,
        0,
    ]
    return inject_missing_values(
        np.column_stack([base, base[:, 2] + base[:, 3]]), 0.15, rng
    )


@pytest.mark.parametrize("estimator", ["least_squares", "bayesian_ridge"])
def test_iterative_imputer_matches_reference_implementation(frame, related, estimator):
    df = make_indexed_df(frame, related).repartition(3)
    imputed = as_matrix(
        IterativeImputer.fit(df, df.columns[1:], estimator).transform(df)
    )
    expected = plain.iterative_impute(related, getattr(plain, estimator))
    assert (abs(imputed - expected) < 1e-6 * expected.std(axis=0)).all()
    assert (imputed == related)[~np.isnan(related)].all()


def test_collect_limit_does_not_change_results_or_scan_count(
    spark, frame, related, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = make_indexed_df(frame, related[:, :3]).toDF("id", "a", "b", "c")
    df = source_df.mapInArrow(count_rows, source_df.schema)

    def fit_and_impute():
        rows_read.value = 0
        imputer = IterativeImputer.fit(df, df.columns[1:], max_iterations=2)
        assert rows_read.value == 3 * len(related)
        return as_matrix(imputer.transform(source_df))

    from_collected_patterns = fit_and_impute()
    monkeypatch.setattr(iterative_imputer, "MAX_COLLECTED_SUMS", 50)
    assert np.allclose(fit_and_impute(), from_collected_patterns)


def test_seen_and_unseen_missing_patterns_give_same_results(frame, related):
    df = make_indexed_df(frame, related)
    imputer = IterativeImputer.fit(df, df.columns[1:], max_iterations=3)
    without_patterns = replace(imputer, common_gaps=[])
    assert np.allclose(
        as_matrix(without_patterns.transform(df)), as_matrix(imputer.transform(df))
    )


@pytest.mark.parametrize("estimator", ["least_squares", "bayesian_ridge"])
def test_saved_imputer_imputes_new_rows(spark, frame, tmp_path, estimator):
    schema = "x int, y double, flat double, none double"
    train = frame(
        schema, [(x, None if x == 4 else 2.0 * x + 1, 0.1, None) for x in range(1, 11)]
    )
    IterativeImputer.fit(train, train.columns, estimator).save(
        spark, f"{tmp_path}/imputer.json"
    )
    imputer = IterativeImputer.load(spark, f"{tmp_path}/imputer.json")
    imputed_df = imputer.transform(
        frame(schema, [(4, None, None, None), (None, 0.0, 0.1, None)])
    )
    assert_rows_equal(imputed_df, [(4.0, 9.0, 0.1, None), (5.5, 0.0, 0.1, None)])
