import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabsift.catalog import discover_jobs
from tabsift.llm import jobs
from tabsift.sources.tables import get_table_path
from tests.support import to_sorted_rows

JOBS = discover_jobs(jobs)


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(get_table_path(data_dir, name))[:0],
            get_table_path(tables_dir, name),
        )
    return tables_dir


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", ["token_digests", "license_notices", "recurring_line_report"]
)
def test_column_name_collisions_do_not_affect_results(spark, data_dir, tmp_path, name):
    docs = pq.read_table(get_table_path(data_dir, "documents"))
    for col_name in ("it", "ids", "n_tokens", "license", "n_lines", "n_dropped"):
        docs = docs.append_column(col_name, pa.repeat("mine", len(docs)))
    pq.write_table(docs, get_table_path(tmp_path, "documents"))
    assert to_sorted_rows(JOBS[name](spark, str(tmp_path))) == to_sorted_rows(
        JOBS[name](spark, data_dir)
    )
