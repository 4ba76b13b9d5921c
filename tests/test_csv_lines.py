"""Tests for the line-based CSV reader, using synthetic data."""

import bz2
import gzip
import uuid

import pytest

from tabsift.sources import csv_lines
from tabsift.sources.csv_files import infer_csv, read_csv
from tests.support import assert_rows_equal, plan_of
from tests.test_csv_ranges import ROWS, SCHEMA, sheet

NUMBERED_ROWS = [(index, *row) for index, row in enumerate(ROWS)]


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a session with tiny input splits and a Hadoop-only ViewFS URI for ``tmp_path``."""
    session = spark.newSession()
    name = f"m{uuid.uuid4().hex}"
    session.conf.set(f"fs.viewfs.mounttable.{name}.link./sheets", tmp_path.as_uri())
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    return session, f"viewfs://{name}/sheets"


def test_reads_hadoop_only_file_in_parallel(mounted, tmp_path, written):
    (tmp_path / "one 100% sheet.csv").write_bytes(
        ("\ufeff" + sheet("\r\n\r\n")).encode()
    )
    df = read_csv(*mounted, SCHEMA, "at")
    assert_rows_equal(df, NUMBERED_ROWS)
    lines = next(iter(written.values()))
    assert (
        "Scan csv" not in plan_of(df) and lines.select("split").distinct().count() > 5
    )


def test_reads_compressed_file_with_one_line_per_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", 1)
    content = "\n\n" + sheet().removesuffix("\n")
    (tmp_path / "sheet.csv.bz2").write_bytes(bz2.compress(content.encode()))
    df = read_csv(spark, tmp_path, SCHEMA, "at")
    assert_rows_equal(df, NUMBERED_ROWS)
    assert "Scan csv" not in plan_of(df)


def test_reads_header_per_file_and_orders_by_filename(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", 2)
    for name, content in {
        "é": "x\nx\n",
        "a": '"x\n\n""y",,z\n1\n2',
        "b": "x\n",
        "d": "",
    }.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(content.encode()))
    headers, records = csv_lines.read_multiline_records(spark, tmp_path)
    assert [row.header for row in sorted(headers.collect())] == [
        ['x\n\n"y', "", "z"],
        ["x"],
        ["x"],
    ]
    assert_rows_equal(records, [(0, "1"), (1, "2"), (2, "x")])


@pytest.mark.parametrize(
    "content", [b'a\n5" disk\n3" disk\n', b'a\n"open\n1\n', b"a\r1\r2\r"]
)
def test_returns_none_for_unsupported_dialects(spark, tmp_path, content):
    (tmp_path / "sheet.csv").write_bytes(content)
    assert csv_lines.read_multiline_records(spark, tmp_path) is None


def test_infers_schema_across_all_splits(mounted, tmp_path):
    lines = [
        ",Petal.Length,Code",
        *(f"{i},{i},{i}" for i in range(12)),
        '12,0.5,"n\na"',
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    df = infer_csv(*mounted, key="id")
    assert df.dtypes == [
        ("id", "bigint"),
        ("petal_length", "double"),
        ("code", "string"),
    ]
    assert_rows_equal(
        df, [*((i, float(i), str(i)) for i in range(12)), (12, 0.5, "n\na")]
    )
    assert "Scan csv" not in plan_of(df)
