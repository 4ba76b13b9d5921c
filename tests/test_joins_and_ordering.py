import datetime
import math
from itertools import accumulate

import pytest

from tabsift import workspace
from tabsift.operators import joins, ordering
from tests.support import assert_rows_equal, plan_of


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows are identical and some keys are null."""
    return spark.range(0, 600, 1, 6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id END AS key",
        "IF(id % 3 = 0, 0, id) AS fact",
    )


def test_last_per_key_deduplicates_with_tiebreaker(frame):
    rows = [(9.0, 1, 5), (None, 1, 6), (-1.0, 1, 6), (-1.0, 1, 6), (None, 2, 1)]
    df = frame("error double, key int, day int", rows)
    assert_rows_equal(joins.last_per_key(df, ["key"], ["day", "error"]), rows[-2:])


def test_left_joins_keep_unmatched_rows(frame):
    df = frame("id int, code int", [(1, 5), (2, 999), (3, None)])
    lookup_df = frame("code int, text string", [(5, "five")])
    expected = [(1, 5, "five"), (2, 999, None), (3, None, None)]
    assert_rows_equal(joins.join_code_descriptions(df, [lookup_df]), expected)
    assert_rows_equal(joins.left_join_by_key(df, lookup_df, ["code"]), expected)


def test_missing_values_sort_last_in_both_directions(frame):
    df = frame(
        "id int, x double", [(1, math.nan), (2, 5.0), (3, None), (4, 9.0), (5, 5.0)]
    )
    assert [r.id for r in ordering.sort_rows(df, "x", ["id"]).collect()] == [
        2,
        5,
        4,
        1,
        3,
    ]
    assert [r.id for r in ordering.top_rows(df, "x", ["id"], 4).collect()] == [
        4,
        2,
        5,
        1,
    ]
    assert [r.id for r in ordering.head_rows(df, ["id"], 2).collect()] == [1, 2]


def test_small_table_over_cell_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_CELLS", 100)
    df = spark.range(1_000)
    lookup_df = workspace.materialize(spark.range(500))
    joined_df = joins.lookup_join(df, lookup_df, ["id"])
    assert workspace.is_small(lookup_df) and "Broadcast" not in plan_of(joined_df)
    assert joined_df.count() == 500


def test_broadcast_check_counts_rows_added_by_union_and_explode(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(workspace, "BROADCAST_CELLS", 100)
    stored_df = workspace.write_table(spark.range(60), f"{tmp_path}/odd name%20")
    assert workspace.fits_broadcast(stored_df.distinct())
    assert not workspace.fits_broadcast(stored_df.union(stored_df))
    assert not workspace.fits_broadcast(stored_df.selectExpr("explode(array(id, id))"))
