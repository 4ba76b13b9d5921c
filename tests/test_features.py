import pytest

from tabsift.operators.encoding import OneHotEncoder
from tabsift.operators.scaling import MinMaxScaler
from tabsift.operators.splitting import (
    sizes_from_holdout_fractions,
    sizes_from_train_fractions,
    split_exactly,
    split_by_hash,
)
from tests.support import assert_rows_equal, to_sorted_rows


def sizes(split_df):
    return dict(split_df.groupBy("split_name").count().collect())


def test_scaler_uses_fitted_range_without_clipping(frame):
    schema = "x int, flat int, none double"
    scaler = MinMaxScaler.fit(
        frame(schema, [(10, 5, None), (30, 5, None)]), ["x", "flat", "none"]
    )
    test_df = frame(schema, [(20, 5, 1.0), (40, 7, None), (None, None, None)])
    assert_rows_equal(
        scaler.transform(test_df),
        [(0.5, 0.0, None), (1.5, 2.0, None), (None, None, None)],
    )


def test_one_hot_columns_are_sorted_and_zero_for_null_or_unseen(frame):
    schema = "id int, sex string, size int"
    encoder = OneHotEncoder.fit(
        frame(schema, [(1, "male", 10), (2, "Male", 9), (3, "F.", None)]),
        ["sex", "size"],
    )
    test_df = frame(schema, [(1, "male", 9), (2, None, 3)])
    assert encoder.transform(test_df).columns == [
        "id",
        "sex_F.",
        "sex_Male",
        "sex_male#2",
        "size_9",
        "size_10",
    ]
    assert_rows_equal(
        encoder.transform(test_df), [(1, 0, 0, 1, 1, 0), (2, 0, 0, 0, 0, 0)]
    )
    assert_rows_equal(
        encoder.drop_first().transform(test_df), [(1, 0, 1, 0), (2, 0, 0, 0)]
    )
    assert_rows_equal(
        test_df.select(encoder.hot_labels()), [(["sex_male", "size_9"],), ([],)]
    )


def test_encoder_rejects_too_many_categories(spark):
    with pytest.raises(ValueError, match="more than 5 categories"):
        OneHotEncoder.fit(spark.range(6), ["id"], max_categories=5)


def test_split_sizes_from_holdout_and_train_fractions():
    assert sizes_from_holdout_fractions(0.2, 0.3)(101) == {
        "train": 56,
        "validate": 24,
        "test": 21,
    }
    assert sizes_from_train_fractions(0.8, 0.75)(101) == {
        "train": 60,
        "validate": 20,
        "test": 21,
    }


@pytest.mark.parametrize(
    "n_rows, expected", [(0, {}), (1, {"test": 1}), (2, {"validate": 1, "test": 1})]
)
def test_exact_split_handles_tiny_tables(spark, n_rows, expected):
    assert (
        sizes(
            split_exactly(
                spark.range(n_rows),
                sizes_from_holdout_fractions(0.2, 0.3),
                1,
                key=["id"],
            )
        )
        == expected
    )


def test_exact_split_rejects_duplicate_keys(frame):
    with pytest.raises(ValueError, match="not unique"):
        split_exactly(
            frame("id int", [1] * 10), sizes_from_holdout_fractions(0.2), 1, key=["id"]
        )


def test_hash_split_is_stable_when_table_grows(spark):
    def split(n_rows):
        return split_by_hash(
            spark.range(n_rows), {"train": 0.7, "test": 0.3}, 5, key=["id"]
        )

    assert set(to_sorted_rows(split(500))) < set(to_sorted_rows(split(10_000)))
    assert sizes(split(10_000))["test"] == pytest.approx(3000, abs=200)


def test_encoder_handles_high_cardinality_column(spark):
    df = spark.range(5_000).selectExpr("id", "id AS code")
    encoder = OneHotEncoder.fit(df, ["code"])
    subset_df = df.filter("id IN (0, 4321, 4999)").coalesce(1)
    for row_id, indicators in subset_df.select(
        "id", encoder.indicator_array()
    ).collect():
        assert (len(indicators), sum(indicators), indicators[row_id]) == (5_000, 1, 1)
    encoded_df = encoder.transform(subset_df)
    assert len(encoded_df.columns) == 5_001
    assert_rows_equal(
        encoded_df.select("id", "code_4321"), [(0, 0), (4321, 1), (4999, 0)]
    )
