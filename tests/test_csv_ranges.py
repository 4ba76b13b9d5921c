"""Tests for the byte-range CSV reader, using synthetic data that targets parsing edge cases."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tabsift.sources import csv_ranges
from tabsift.sources.csv_files import infer_csv, read_csv
from tests.support import assert_rows_equal, plan_of, to_sorted_rows
from tests.test_sources import EDGE_CASE_TEXTS

SCHEMA = "note string, id bigint, last string"
TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    "note,id,last\n",
    'x\n"fake",7,"record"\n\n木\r\n🙂',
    "\0",
    "\n" * 40,
]
ROWS = [(text, i, text) for i, text in enumerate(TEXTS)] + [(None, None, None)]


def sheet(line_end="\n"):
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows(
        [("note", "id", "last"), *ROWS]
    )
    return content.getvalue()


@pytest.mark.parametrize(
    "content, range_bytes",
    [
        (sheet(), 1),
        (sheet().removesuffix("\n"), 7),
        ("\ufeff" + sheet("\r\n"), 2),
        ("\n\n" + sheet("\n\n"), 64),
        (sheet(), None),
    ],
    ids=["every byte", "no last line end", "windows", "blank lines", "default"],
)
def test_rows_and_positions_are_independent_of_range_size(
    spark, tmp_path, content, range_bytes
):
    path = tmp_path / "one 100% sheet.csv"
    path.write_bytes(content.encode())
    df = read_csv(spark, path, SCHEMA, "at", range_bytes)
    actual = sorted(map(tuple, df.withColumn("task", spark_partition_id()).collect()))
    assert [row[:-1] for row in actual] == [
        (index, *row) for index, row in enumerate(ROWS)
    ]
    assert len({row[-1] for row in actual}) > 1


def test_splits_file_above_max_partition_bytes_without_changing_rows(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(sheet().encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    unsplit_df, split_df = (
        read_csv(reader, tmp_path, SCHEMA) for reader in (spark, session)
    )
    assert "Scan csv" in plan_of(unsplit_df) and "Scan csv" not in plan_of(split_df)
    assert to_sorted_rows(split_df) == to_sorted_rows(unsplit_df)
    assert plan_of(split_df.filter("id > 3 AND note != 'x'")).count("from_csv") == 1


def test_numbers_rows_in_filename_order(spark, tmp_path):
    for name, content in {"c": "x\nx\n", "a": "x\n1\n2", "b": "x\n", "d": ""}.items():
        (tmp_path / f"{name}.csv").write_text(content)
    assert_rows_equal(
        read_csv(spark, tmp_path, "x string", "at", 3), [(0, "1"), (1, "2"), (2, "x")]
    )


@pytest.mark.parametrize(
    "name, content",
    [
        ("inches.csv", b'a,b\n1,5" disk\n2,"two\nlines"\n3,3" disk\n'),
        (
            "packed.csv.gz",
            gzip.compress(b'a,b\n1,"5"" disk"\n2,"two\nlines"\n3,"3"" disk"\n'),
        ),
    ],
    ids=["stray quotes", "compressed"],
)
def test_preserves_values_with_stray_quotes_or_compression(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_bytes(content)
    expected = [(0, 1, '5" disk'), (1, 2, "two\nlines"), (2, 3, '3" disk')]
    assert_rows_equal(read_csv(spark, tmp_path, "a int, b string", "at", 4), expected)


@pytest.mark.parametrize("range_bytes", [1, 5, 97, None])
def test_reads_unquoted_fields_containing_quotes_in_parallel(
    spark, tmp_path, range_bytes
):
    unquoted = ['5"', '5" disk', 'a""', 'a"""b', ' "x', '木"🙂"', "plain", ""]
    quoted = [
        '""',
        '""""',
        '","',
        '"\n"',
        '"a,""\n"",b"',
        '"""\n5"" disk\n"""',
        '"1,x\n2,y"',
    ]
    choice = random.Random(range_bytes or 0).choice
    lines = [
        f"{choice(unquoted + quoted)},{i},{choice(unquoted + quoted)}"
        for i in range(150)
    ]
    content = "\n".join(['"note",id,last', *lines])
    (tmp_path / "sheet.csv").write_bytes(content.encode())

    df = read_csv(spark, tmp_path, SCHEMA, "at", range_bytes)
    actual = sorted(map(tuple, df.withColumn("task", spark_partition_id()).collect()))
    _, *records = csv.reader(io.StringIO(content))
    expected = [
        (int(i), note or None, int(i), last or None) for note, i, last in records
    ]
    assert [row[:-1] for row in actual] == expected
    assert "Scan csv" not in plan_of(df) and len({row[-1] for row in actual}) > 1
    assert "MapInArrow" in plan_of(df)
    assert to_sorted_rows(df.drop("at")) == to_sorted_rows(
        read_csv(spark, tmp_path, SCHEMA)
    )


def test_consecutive_quotes_can_span_multiple_ranges(spark, tmp_path):
    quotes = '"' * 5001
    (tmp_path / "sheet.csv").write_text(f'a\nx{quotes}\n{quotes}\n{quotes}\nend"')
    unescaped = quotes[:2500]
    expected = [(0, f"x{quotes}"), (1, f"{unescaped}\n{unescaped}"), (2, 'end"')]
    assert_rows_equal(read_csv(spark, tmp_path, "a string", "at", 700), expected)


@pytest.mark.parametrize("value", ['"never closed', '"a"b', '""b', "lone\rreturn"])
def test_ambiguous_csv_is_not_split(spark, tmp_path, value):
    (tmp_path / "sheet.csv").write_bytes(f'a\n5" disk\n{value}\nlast\n'.encode())
    assert csv_ranges.CsvFiles.at(spark, tmp_path).records(3) is None


def test_numbers_rows_of_unsplittable_file(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('a,b\n7,"x"y\n8,z\n')
    assert_rows_equal(
        read_csv(spark, tmp_path, "a int, b string", "at", 3).drop("b"),
        [(0, 7), (1, 8)],
    )


def test_rejects_mismatched_header_and_malformed_record(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("a,B\n1,2\n3,many\n")
    with pytest.raises(ValueError, match="header of .*sheet.csv"):
        read_csv(spark, tmp_path, "b int, a string", "at")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, tmp_path, "a int, b int", "at").collect()


def test_reads_header_without_scanning_whole_file(tmp_path, monkeypatch):
    class PositionTrackingStream(io.BytesIO):
        def close(self):
            self.furthest = self.tell()

    stream = PositionTrackingStream(b'\n"a\nb",c\n' + b"1,2\n" * 1_000_000)
    monkeypatch.setattr(csv_ranges, "_open", lambda file: stream)
    assert (
        csv_ranges._read_header("any")["header"] == [["a\nb", "c"]]
        and stream.furthest < 200_000
    )


def test_infers_schema_across_all_ranges(spark, tmp_path):
    lines = [f'{i},{i},"{i}",2017-01-0{i % 9 + 1},' for i in range(300)] + [
        '300,0.5,"n\na",,'
    ]
    (tmp_path / "sheet.csv").write_text(
        "\n".join([",Petal.Length,Code,Day,None", *lines])
    )
    unsplit_df, split_df = (
        infer_csv(spark, tmp_path, "id", size) for size in (None, 500)
    )
    assert split_df.dtypes == unsplit_df.dtypes and split_df.dtypes[1] == (
        "petal_length",
        "double",
    )
    assert to_sorted_rows(split_df) == to_sorted_rows(unsplit_df)
