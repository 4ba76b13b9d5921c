import pytest
from pyspark.sql.functions import xxhash64

from tabsift.llm.rows import sample_by_hash


@pytest.mark.parametrize("n_rows", [0, 30, 264, 265, 100_000])
def test_sample_by_hash_matches_full_sort(spark, n_rows):
    df = spark.range(n_rows)
    hash_col = xxhash64("id")
    assert sample_by_hash(df, hash_col, 50).collect() == df.orderBy(hash_col).take(50)
