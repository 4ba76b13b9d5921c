import random
import re

import pytest

from tabsift.catalog import render_duckdb_sql
from tabsift.llm.jobs import recurring_line_report
from tabsift.llm.line_dedup import LineDeduplicator, apply_bitmaps
from tests.support import assert_matches_sql, assert_rows_equal, plan_of


def test_bitmaps_are_run_length_encoded_and_skip_modified_documents(numbered):
    docs = numbered(["a\nb", "c\nd\nA\nb\ne\nc", "b", "f"])
    bitmaps = LineDeduplicator().bitmaps(docs)
    actual = {
        row.id: (row.n_dropped, list(map(tuple, row.keep))) for row in bitmaps.collect()
    }
    assert actual == {1: (3, [(0, 2), (4, 1)]), 2: (1, [])}
    edited = numbered(["a\nb", "c\nd\nA\nb\ne\nc", "now another text"])
    expected = [(0, "a\nb"), (1, "c\nd\ne"), (2, "now another text")]
    assert_rows_equal(apply_bitmaps(edited, bitmaps), expected)


def test_counts_each_line_once_per_document(numbered):
    texts = ["x\nx\nx\ny", "x\ny", "y"]
    deduplicated = LineDeduplicator(3, keep_first=False).deduplicate(
        numbered(texts), count_as="n"
    )
    assert_rows_equal(deduplicated, [(0, "x\nx\nx", 1), (1, "x", 1), (2, "", 1)])


def test_sample_report_matches_sql_and_uses_no_python_udfs(spark, corpus_dir, written):
    report = recurring_line_report(spark, corpus_dir)
    assert_matches_sql(report, corpus_dir, render_duckdb_sql("recurring_line_report"))
    assert not report.where("n_dropped > 0").isEmpty()
    for df in [*written.values(), report]:
        assert not re.search("Python|Pandas|Arrow|RDD", plan_of(df))
