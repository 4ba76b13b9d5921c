import gzip
import hashlib
from unittest import mock

import duckdb
import pytest

from tabsift.llm.capture_index import _search_shard
from tabsift.llm.jobs import ARCHIVED_PAGES_SQL, archive_pages
from tabsift.llm.storage import GzipMemberReader
from tabsift.llm.urls import url_key
from tabsift.llm.warc import WarcArchive
from tests.support import assert_rows_equal, read_pandas, to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def build_expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            (k for k, other in payloads if other == payload and k is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def test_url_key_canonicalizes_to_surt(frame):
    expected = {
        "https://www.Blog.example.org:443/A?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        "http://user@example.org:8080": "org,example:8080)/",
        "example.org./a b": "org,example)/a%20b",
        "http://[::1]/": "[::1])/",
        None: ")/",
    }
    assert (
        dict(
            frame("url string", list(expected)).select("url", url_key("url")).collect()
        )
        == expected
    )


def test_lookups_return_only_matching_captures_and_read_few_blocks(frame, tmp_path):
    hosts = ["example.org", "blog.example.org", "example-two.org", "example.net"]
    pages = [
        (page_id, f"http://{hosts[page_id % 4]}/page/{page_id:03}", "<p>")
        for page_id in range(400)
    ]
    archive = WarcArchive.write(
        frame(PAGES_SCHEMA, pages), str(tmp_path), block_lines=8
    )

    def fetch_page_ids(match_type, *urls):
        records = archive.fetch(frame("url string", urls), "url", match_type)
        return {row.page_id for row in records.collect()}

    assert fetch_page_ids(
        "exact", "https://www.example.org/page/004#x", "example.org/page/005", None
    ) == {4}
    assert fetch_page_ids("prefix", "example.net/page/01") == {11, 15, 19}
    assert fetch_page_ids("domain", "example.org") == {
        page_id for page_id in range(400) if page_id % 4 < 2
    }

    lookup_key = "org,example)/page/200"
    shard = next(shard for shard in archive.index.shards if lookup_key <= shard["last"])
    with GzipMemberReader(archive.index.folder) as reader:
        spy = mock.Mock(wraps=reader)
        assert (
            len(
                list(
                    _search_shard(spy, shard, [{"low": lookup_key, "high": lookup_key}])
                )
            )
            == 1
        )
    assert spy.read.call_count <= 3


def test_empty_input_produces_empty_archive(frame, tmp_path):
    archive = WarcArchive.write(frame(PAGES_SCHEMA, []), str(tmp_path))
    assert archive.fetch(frame("url string", ["example.org"])).isEmpty()


def test_archived_sample_pages_match_sql(spark, corpus_dir):
    pages = read_pandas(corpus_dir, "pages")
    expected = duckdb.from_df(pages).query("pages", ARCHIVED_PAGES_SQL).to_arrow_table()
    records = archive_pages(spark, corpus_dir).toArrow()
    assert records.schema.types == expected.schema.types
    assert_rows_equal(records, to_sorted_rows(expected))
