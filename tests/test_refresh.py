import datetime
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabsift.catalog import render_duckdb_sql
from tabsift.plans.homes.refresh import home_sales_current, read_current_extract
from tabsift.sources.deliveries import DeliveryLog
from tabsift.sources.tables import CODE_TABLES, PARCELS, SALES, get_table_path
from tabsift.streaming.sinks import MergeOnReadTable
from tests.support import assert_matches_sql, plan_of, to_sorted_rows, run_sql


@pytest.fixture
def sales(data_dir):
    return pq.read_table(get_table_path(data_dir, SALES))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "sales").mkdir()
    return tmp_path / "sales"


@pytest.fixture
def refresh(spark, data_dir, tmp_path, landing):
    return lambda: home_sales_current(spark, data_dir, f"{tmp_path}/out", str(landing))


def test_incremental_refresh_matches_full_rebuild_without_rereading_files(
    spark, data_dir, tmp_path, sales, landing, refresh, monkeypatch
):
    assert refresh().isEmpty()
    pq.write_table(sales[400:], landing / "first [a].parquet")
    refresh()
    # Corrupt the processed file so that any attempt to reread it fails.
    (landing / "first [a].parquet").write_text("no longer Parquet")

    def failing_write(table, df, first_batch_id, last_batch_id):
        Path(
            f"{table._folder}/to-{last_batch_id:012d}-from-{first_batch_id}-unfinished"
        ).mkdir()
        raise OSError("lost")

    pq.write_table(sales[150:400], landing / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(MergeOnReadTable, "_write", failing_write)
        refresh()
    pq.write_table(sales[:150], landing / "back-dated.parquet")
    os.utime(landing / "back-dated.parquet", (0, 0))
    refresh()

    paths_before = sorted((tmp_path / "out").rglob("*"))
    refresh()
    assert sorted((tmp_path / "out").rglob("*")) == paths_before
    extract_df = read_current_extract(spark, f"{tmp_path}/out")
    assert_matches_sql(extract_df, data_dir, render_duckdb_sql("home_sales_extract"))
    assert "hashpartitioning" not in plan_of(extract_df)


def test_new_sale_replaces_appends_or_deletes_parcel_rows(
    data_dir, sales, landing, refresh
):
    parcel_id = run_sql(data_dir, render_duckdb_sql("home_sales_extract"))["parcelid"][
        0
    ].as_py()

    def ingest_sales(*dates):
        rows = [
            {"parcelid": parcel_id, "logerror": 0.5, "transactiondate": date}
            for date in dates
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, sales.schema), landing / f"{dates[0]}.parquet"
        )
        return [date for date, in to_sorted_rows(refresh().select("transactiondate"))]

    march = datetime.date(2017, 3, 1)
    june = datetime.date(2017, 6, 1)
    assert ingest_sales("2017-03-01") == [march]
    assert ingest_sales("2017-06-01", "2017/06/01") == [june] * 2
    assert ingest_sales("2017-01-01", "2017-06-01") == [june] * 3
    assert ingest_sales("2018-01-01") == ingest_sales("2017-12-31") == []


def test_backlog_is_split_into_deliveries_by_max_files(spark, tmp_path, landing):
    for name in ("a", "b", "c", "_hidden"):
        (landing / name).write_text(name)
    delivery_log = DeliveryLog(spark, f"{tmp_path}/log", str(landing))
    deliveries = list(delivery_log.after(None, max_files=2))
    assert [[Path(file).name for file in d.files] for d in deliveries] == [
        ["a", "b"],
        ["c"],
    ]
    assert list(delivery_log.after(0)) == deliveries[1:]


def test_refresh_rejects_changed_parcels_table(spark, tmp_path, landing):
    for name in (PARCELS, *CODE_TABLES):
        Path(get_table_path(tmp_path, name)).write_text("1")
    home_sales_current(spark, str(tmp_path), f"{tmp_path}/out", str(landing))
    Path(get_table_path(tmp_path, PARCELS)).write_text("22")
    with pytest.raises(ValueError, match="has changed"):
        home_sales_current(spark, str(tmp_path), f"{tmp_path}/out", str(landing))
