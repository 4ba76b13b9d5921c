import contextlib
import math
import os
import tempfile
import uuid
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tabsift.operators.columns import nan_to_null
from tabsift.plans.homes.extract import home_sales_cached, home_sales_extract
from tabsift.sources.csv_files import infer_csv, read_csv, write_csv
from tabsift.sources.database import Database
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import CODE_TABLES, PARCELS, SALES, read_table
from tabsift.workspace import materialize, get_shared_dir
from tests.support import assert_rows_equal, to_sorted_rows

# Synthetic strings that commonly break CSV parsers.
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "old\rlines",
    "ends in a return\r",
    "\n",
    " padded ",
    " ",
    "\t",
    "#hash",
    "?",
    "07",
    "null",
    "NaN",
    "note",
    "木水 🙂 é",
    "long " * 20_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    rows = [(text, i, i / 3, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    df = frame(
        "note string, id bigint, x double, last string",
        [*rows, ("", 2**62, math.nan, None)],
    )
    write_csv(df, tmp_path / "out", rows_per_file=2)
    assert_rows_equal(
        read_csv(spark, tmp_path / "out", df.schema), [*rows, (None, 2**62, None, None)]
    )


def test_read_csv_handles_crlf_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes("﻿id,note\r\n1,a\r\n2,\r\n".encode())
    assert_rows_equal(
        read_csv(spark, tmp_path / "sheet.csv", "id int, note string"),
        [(1, "a"), (2, None)],
    )


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a\n1\n", "a,b\n1,many\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, tmp_path, "a int, b int").collect()


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    lines = [f"{i},{i},{i}" for i in range(2000)] + ["2000,0.5,n/a"]
    (tmp_path / "sheet.csv").write_text("\n".join([",Petal.Length,Code", *lines]))
    df = infer_csv(spark, tmp_path, key="id")
    assert df.dtypes == [
        ("id", "bigint"),
        ("petal_length", "double"),
        ("code", "string"),
    ]
    assert_rows_equal(
        df.filter("id > 1998"), [(1999, 1999.0, "1999"), (2000, 0.5, "n/a")]
    )


@pytest.mark.parametrize("header", ["A.b,a_b", "Name,name"])
def test_infer_csv_rejects_column_name_collisions(spark, tmp_path, header):
    (tmp_path / "sheet.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        infer_csv(spark, tmp_path)


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database embedded in the Spark JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_jdbc_read_balances_partitions_for_skewed_keys(spark, frame, database):
    keys = [-(2**63), *range(3_000_000_000, 3_000_000_400), 2**63 - 1, None]
    df = frame(
        "id bigint, note string",
        [(key, [" a ", "", None][i % 3]) for i, key in enumerate(keys)],
    )
    database.write_table(df.coalesce(1), "notes")
    for num_partitions in (1, 4, 13):
        result_df = database.read_table(spark, "notes", "id", num_partitions)
        assert_rows_equal(result_df, to_sorted_rows(df))
        assert get_max_partition_rows(result_df) <= 1.5 * len(keys) / num_partitions


def test_jdbc_read_splits_hot_key_by_next_partition_column(spark, frame, database):
    rows = [(7 if i % 2 else i, i / 7 if i % 9 else None) for i in range(400)]
    database.write_table(frame("id bigint, x double", rows).coalesce(1), "facts")
    df = database.read_query(
        spark, 'SELECT * FROM facts WHERE "id" > 0;', ["id", "x"], pieces=8
    )
    assert_rows_equal(df, rows[1:])
    assert get_max_partition_rows(df) <= 1.5 * 400 / 8
    assert database.read_query(
        spark, 'SELECT * FROM facts WHERE "id" < 0', ["id"]
    ).isEmpty()


def test_database_repr_omits_credentials():
    # The password is a dummy value.
    assert "not-a-secret" not in repr(
        Database("jdbc:x?password=not-a-secret", {"password": "not-a-secret"})
    )


def test_outputs_are_never_overwritten(spark, tmp_path):
    output = JobOutput.open(spark, "job", str(tmp_path))
    output.table("rows", spark.range(3))
    output.report("figures", n=3)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        output.table("rows", spark.range(1))
    with pytest.raises(FileExistsError):
        output.report("figures", n=1)
    with pytest.raises(FileExistsError, match="not empty"):
        JobOutput.open(spark, "job", str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


@pytest.mark.parametrize(
    "master, allowed",
    [("local[8]", True), ("yarn", False), ("local-cluster[2,1,1024]", False)],
)
def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(master, allowed):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.side_effect = [None, "temporary"]
    with (
        contextlib.nullcontext()
        if allowed
        else pytest.raises(RuntimeError, match="spark.checkpoint.dir")
    ):
        assert get_shared_dir(session).startswith(f"file:{tempfile.gettempdir()}")
    assert not session.sparkContext.setCheckpointDir.called


def test_infer_csv_rejects_files_with_reordered_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n20,10\n")
    with pytest.raises(ValueError, match="headers .* differ"):
        infer_csv(spark, tmp_path)


def test_job_reads_from_database_and_caches_extract(
    spark, data_dir, database, tmp_path
):
    for name in (PARCELS, SALES, *CODE_TABLES):
        database.write_table(nan_to_null(read_table(spark, data_dir, name)), name)
    expected = to_sorted_rows(home_sales_extract(spark, data_dir))
    assert_rows_equal(home_sales_cached(spark, database.url, str(tmp_path)), expected)
    assert_rows_equal(
        home_sales_cached(spark, "jdbc:unreachable:", str(tmp_path)), expected
    )


def test_connection_properties_are_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.tabsift.jdbc.user", "analyst")
    assert Database.from_settings(session, "jdbc:any:").properties == {
        "user": "analyst"
    }
