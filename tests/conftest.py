import pytest
from pyspark.sql import DataFrameWriter
from tabsift.operators import (
    dbscan,
    neighbors,
)
from tabsift.session import build_session
from tabsift.workspace import create_literal_df
from tests.odd_tables import write_edge_case_tables
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("tabsift tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("odd_tables"))
    write_edge_case_tables(tables_dir)
    return tables_dir


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory taking a schema and rows; non-tuples become single-column rows."""

    def create_df(schema, rows):
        return create_literal_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet, including intermediate ones, keyed by path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param != "small":
        request.getfixturevalue(request.param)
