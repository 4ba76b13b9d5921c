import datetime
import os
import re
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabsift.catalog import render_duckdb_sql, jobs
from tabsift.plans.customers.segments import customers_segment
from tabsift.sources.tables import (
    CODE_TABLES,
    CUSTOMERS,
    LAND_USES,
    PARCELS,
    SALES,
    SURVEY,
    get_table_path,
)
from tabsift.streaming.sales import stream_home_sales_upsert
from tabsift.streaming.segments import stream_segment_customers
from tabsift.streaming.sinks import MergeOnReadTable
from tests.support import assert_matches_sql, assert_rows_equal, to_sorted_rows


class LandingZone:
    """A data directory where one table arrives file by file and the other tables are static."""

    def __init__(self, source_dir, folder, table_name):
        self.data_dir = str(folder / "data")
        self.out_dir = str(folder / "out")
        self.rows = pq.read_table(get_table_path(source_dir, table_name))
        self._files = Path(get_table_path(self.data_dir, table_name))
        self._files.mkdir(parents=True)
        for name in {PARCELS, LAND_USES} - {table_name}:
            pq.write_table(
                pq.read_table(get_table_path(source_dir, name)),
                get_table_path(self.data_dir, name),
            )

    def deliver(self, arrow_table, days_old=0):
        path = self._files / f"part-{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(arrow_table, path)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)

    def forget_last_batch(self):
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.out_dir).glob("progress/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_home_sales_upsert", SALES),
        ("stream_monthly_county_error", SALES),
        ("stream_null_profile", PARCELS),
        ("stream_survey_validate", SURVEY),
    ],
)
def test_results_are_independent_of_file_order_age_and_replay(
    spark, data_dir, tmp_path, name, table
):
    landing = LandingZone(data_dir, tmp_path, table)
    job = jobs()[name]
    assert job(spark, landing.data_dir, landing.out_dir).isEmpty()
    landing.deliver(landing.rows[300:])
    landing.deliver(landing.rows[100:300])
    job(spark, landing.data_dir, landing.out_dir, files_per_batch=1)
    landing.forget_last_batch()
    landing.deliver(landing.rows[:100], days_old=365)
    assert_matches_sql(
        job(spark, landing.data_dir, landing.out_dir), data_dir, render_duckdb_sql(name)
    )


def test_missing_source_table_raises_instead_of_appearing_idle(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=SURVEY):
        jobs()["stream_survey_validate"](spark, str(tmp_path))


def test_upsert_inserts_updates_and_permanently_deletes_parcel(
    spark, data_dir, tmp_path
):
    landing = LandingZone(data_dir, tmp_path, SALES)
    parcel_id = jobs()["home_sales_extract"](spark, data_dir).first().parcelid

    def ingest_sales(*sales):
        records = [
            {"parcelid": parcel_id, "transactiondate": date, "logerror": err}
            for date, err in sales
        ]
        landing.deliver(pa.Table.from_pylist(records, landing.rows.schema))
        result_df = stream_home_sales_upsert(spark, landing.data_dir, landing.out_dir)
        return to_sorted_rows(result_df.select("transaction_date", "logerror"))

    assert ingest_sales(("2017-03-01", float("nan")), ("2018-02-30", 9.0)) == [
        (datetime.date(2017, 3, 1), None)
    ]
    assert ingest_sales(
        ("2017/06/01", -0.5), ("2017-06-01", None), ("2017-01-01", 7.0)
    ) == [(datetime.date(2017, 6, 1), -0.5)]
    assert ingest_sales(("2018-01-01", 0.1)) == []
    assert ingest_sales(("2017-12-31", 0.2)) == []


def test_new_customers_are_segmented_without_refitting(spark, data_dir, tmp_path):
    landing = LandingZone(data_dir, tmp_path, CUSTOMERS)
    landing.deliver(landing.rows)
    stream_segment_customers(spark, landing.data_dir, landing.out_dir)
    landing.forget_last_batch()
    new_customer = {
        "customer_id": -1,
        "age": 30,
        "annual_income": 9000,
        "spending_score": 99,
    }
    landing.deliver(
        pa.Table.from_pylist([new_customer], landing.rows.schema), days_old=365
    )
    segmented_df = stream_segment_customers(spark, landing.data_dir, landing.out_dir)
    assert segmented_df.count() == landing.rows.num_rows + 1
    assert segmented_df.filter("customer_id = -1").first().income_scaled > 1
    existing_df = segmented_df.filter("customer_id > 0 AND segment IS NOT NULL")
    assert to_sorted_rows(existing_df) == to_sorted_rows(
        customers_segment(spark, data_dir)
    )


def test_merge_on_read_compacts_small_parts_and_ignores_incomplete_writes(
    spark, frame, tmp_path
):
    schema = "key bigint, n bigint"

    def open_table():
        return MergeOnReadTable(spark, str(tmp_path), schema, sum_by_key, max_parts=3)

    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    incomplete_dir = tmp_path / "to-000000000003-from-0-unfinished"
    incomplete_dir.mkdir()
    writer = open_table()
    writer.upsert(spark.range(20_000).selectExpr("id AS key", "1L AS n"), 0)
    for batch_id in (1, 1, 2, 3, 3, 4, 5, 6, 7, 8):
        writer.upsert(frame(schema, [(0, 1), (batch_id, 1)]), batch_id)
    assert_rows_equal(
        open_table().read().filter("n > 1"), [(0, 9), *[(k, 2) for k in range(1, 9)]]
    )
    assert any(
        "to-000000000000-from-0" in path for path in open_table().read().inputFiles()
    )
    assert incomplete_dir.exists() and len(list(tmp_path.iterdir())) <= 6


def test_compaction_limits_active_parts_across_short_runs(spark, frame, tmp_path):
    def open_table():
        return MergeOnReadTable(
            spark, str(tmp_path), "n bigint", sum_counts, max_parts=3
        )

    def sum_counts(df):
        return df.selectExpr("sum(n) AS n")

    for batch_id in range(12):
        open_table().upsert(frame("n bigint", [1]), batch_id)
    assert_rows_equal(open_table().read(), [(12,)])
    active_parts = {Path(file).parent.name for file in open_table().read().inputFiles()}
    superseded_parts = {Path(path).name for path in open_table().superseded()}
    assert len(active_parts) <= 3 and not active_parts & superseded_parts
    assert active_parts | superseded_parts == {path.name for path in tmp_path.iterdir()}


def test_single_stream_writes_clean_and_quarantine_tables(spark, data_dir, tmp_path):
    landing = LandingZone(data_dir, tmp_path, SURVEY)
    raw_years = ["07", "Less than 1 year", "about 10", None]
    responses = [
        {"respondent": i, "age1stcode": "9", "yearscode": years, "yearscodepro": "2"}
        for i, years in enumerate(raw_years)
    ]
    landing.deliver(pa.Table.from_pylist(responses, landing.rows.schema))
    jobs()["stream_survey_validate"](spark, landing.data_dir, landing.out_dir)
    clean_df, quarantine_df = (
        spark.read.parquet(f"{landing.out_dir}/{name}")
        for name in ("clean", "quarantine")
    )
    assert_rows_equal(clean_df.select("respondent", "yearscode"), [(0, 7), (1, 0)])
    assert_rows_equal(
        quarantine_df.select("age1stcode", "yearscode", "row_status"),
        [("9", "about 10", "unreadable"), ("9", None, "missing")],
    )
    assert len(list(Path(landing.out_dir).glob("progress/*"))) == 1
