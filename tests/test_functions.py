import datetime
import math

import pytest
from pyspark.sql.functions import expr

from tabsift.functions import codes, dates, intervals, probability, sqltext


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(frame):
    valid = ["2017-02-28", "2016/02/29"]
    # Synthetic inputs that closely resemble valid dates.
    invalid = [
        "2017-02-30",
        "2017-02/28",
        "06/15/2017",
        " 2017-02-28",
        "2017-02-28\n",
        "2017-2-8",
        "",
        None,
    ]
    parsed = values(frame("day string", valid + invalid), dates.parse_date("day"))
    assert parsed == [datetime.date(2017, 2, 28), datetime.date(2016, 2, 29)] + [
        None
    ] * len(invalid)


def test_month_formatting_and_age_at_year(frame):
    df = frame("day date", [datetime.date(2018, 11, 3), None])
    assert values(df, dates.format_month_year("day")) == ["11/2018", None]
    assert values(df, dates.month_name("day")) == ["November", None]
    assert values(
        frame("built double", [1950.0, None]), dates.age_at_year(2017, "built")
    ) == [67, None]


def test_unmapped_codes_are_kept_by_recode_and_nulled_by_map_values(frame):
    df = frame("code double", [6037.0, 6999.0, 1.5, None])
    mapping = {6037: "LA County"}
    assert values(df, codes.recode("code", mapping)) == [
        "LA County",
        "6999",
        "1.5",
        None,
    ]
    assert values(df, codes.map_values("code", mapping)) == [
        "LA County",
        None,
        None,
        None,
    ]


def test_parse_integer_accepts_only_digits_or_mapped_strings(frame):
    invalid = [" 7", "3.5", "-1", "", "1234567890", "٧", "7\n", "none", None]
    df = frame("typed string", ["07", "None", *invalid])
    assert values(df, codes.parse_integer("typed", {"None": 0})) == [7, 0] + [
        None
    ] * len(invalid)
    with pytest.raises(Exception, match="not a whole number"):
        values(df, codes.parse_integer("typed", {"None": 0}, strict=True))


def test_bins_are_right_closed(frame):
    df = frame("x double", [0.0, 1.0, 7.0, 7.5, 11.0, 12.0, math.nan, None])
    labels = values(df, intervals.cut("x", [0, 7, 9, 11]))
    assert labels == [None, "(0, 7]", "(0, 7]", "(7, 9]", "(9, 11]", None, None, None]
    with pytest.raises(ValueError, match="rising"):
        intervals.cut("x", [0, 7, 7])


def test_rounding_down_handles_negative_values(frame):
    df = frame("x bigint", [-1, -5, 4, 5])
    assert values(df, expr(intervals.round_down_sql("x", 5))) == [-5, -5, 0, 5]
    assert values(df, expr(intervals.round_down_sql("x", 2.5))) == [-2.5, -5, 2.5, 5]


def test_p_values_match_closed_forms(frame):
    cases = [
        (1.0, 1.0),
        (3.0, 2.0),
        (0.0, 9.0),
        (2.0, 1e13),
        (50.0, 99.0),
        (None, 5.0),
        (1.0, 0.0),
    ]
    p_values = values(
        frame("t double, dof double", cases), probability.t_two_sided("t", "dof")
    )
    assert p_values[:5] == pytest.approx(
        [0.5, 1 - 3 / 11**0.5, 1, math.erfc(2**0.5), 0], rel=1e-6
    )
    assert p_values[5:] == [None, None]
    upper_tail = values(
        frame("f double", [3.0]), probability.f_upper_tail("f", "2", "10")
    )
    assert upper_tail == pytest.approx([(1 + 2 * 3 / 10) ** -5])


def test_sql_literals_round_trip(spark):
    special_text = "it's a \\n ${env:HOME} %_ `x`\n"
    number = 0.1 + 0.2
    df = spark.range(1).selectExpr(
        sqltext.text(special_text), sqltext.double(number), sqltext.total(["1"] * 3000)
    )
    assert tuple(df.first()) == (special_text, number, 3000)
