"""Memory-bounded joins between streaming micro-batches and a large static table."""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tabsift.functions.sqltext import as_column, quote, text
from tabsift.sources import filesystem
from tabsift.sources.cache import cached_path
from tabsift.workspace import fits_broadcast, estimate_size_in_bytes

# Memory budget per bucket. Each row is estimated as a fixed overhead plus its cells.
BUCKET_BYTES = 64 * 2**20
_ROW_BYTES, _CELL_BYTES = 64, 8
# Maximum number of distinct batch keys to push down as a filter on the lookup table.
SMALL_BATCH_KEYS = 1_000
# Up to this many bytes per bucket, the batch is the join's build side; above it, the bucket is.
SMALL_BATCH_BYTES = 8 * 2**20
_MAX_BUCKETS = 100_000


class BucketedLookup(AbstractContextManager):
    """The required rows and columns of a lookup table, written once and bucketed by join key.

    Each batch is shuffled to match the buckets. A task builds a hash table from either a small
    batch partition or its bucket and streams the other side, so the table should have few rows per
    key. Batches with few keys benefit from bucket pruning, and the table is only shuffled when the
    batch is the larger side.

    The bucketed copy is reused across runs until the files in ``source_paths`` change, and is
    registered in the catalog only inside the ``with`` block. Small tables are broadcast instead.
    """

    def __init__(
        self, lookup_df: DataFrame, key: str, folder: str, source_paths: Sequence[str]
    ) -> None:
        self._spark = lookup_df.sparkSession
        self._key = key
        self._table = lookup_df
        self._name = (
            None if fits_broadcast(lookup_df) else f"tabsift_lookup_{uuid.uuid4().hex}"
        )
        if self._name:
            self._n_buckets = _compute_num_buckets(lookup_df)
            cache_dir = filesystem.get_qualified_uri(
                self._spark, f"{folder}/clustered_into_{self._n_buckets}"
            )
            self._register(
                cached_path(self._spark, cache_dir, self._store, source_paths)
            )
            self._table = self._spark.table(self._name)

    def join(self, batch_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a batch to the lookup table on the join key.

        All rows with the same key go to one task, so pre-aggregate the batch to avoid skew.
        """
        if not self._name:
            return batch_df.join(broadcast(self._table), self._key, how)
        key_col = as_column(self._key)
        lookup_df = self._table
        # Cast to the table's key type, since another type would hash to different buckets.
        batch_df = batch_df.withColumn(
            self._key, key_col.cast(lookup_df.schema[self._key].dataType)
        )
        batch_bytes = estimate_size_in_bytes(batch_df)
        if batch_bytes > BUCKET_BYTES * self._n_buckets:
            # Too few buckets to distribute this batch, no matter how many of its keys are unmatched.
            return batch_df.join(
                lookup_df.repartition(key_col).hint("merge"), self._key, how
            )
        if batch_bytes <= SMALL_BATCH_BYTES:
            batch_keys = [
                row[0]
                for row in batch_df.select(key_col)
                .distinct()
                .take(SMALL_BATCH_KEYS + 1)
            ]
            lookup_df = (
                lookup_df.filter(key_col.isin(batch_keys))
                if len(batch_keys) <= SMALL_BATCH_KEYS
                else lookup_df
            )
        batch_df = batch_df.repartition(self._n_buckets, key_col)
        if batch_bytes <= SMALL_BATCH_BYTES * self._n_buckets:
            return batch_df.hint("shuffle_hash").join(lookup_df, self._key, how)
        return batch_df.join(lookup_df.hint("shuffle_hash"), self._key, how)

    def __exit__(self, *_) -> None:
        """Drop the bucketed table from the catalog. It is external, so its files are preserved."""
        if self._name:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def _store(self, path: str) -> None:
        # With one task per bucket, each bucket is a single sorted file.
        repartitioned_df = self._table.repartition(
            self._n_buckets, as_column(self._key)
        )
        with self:
            writer = repartitioned_df.write.bucketBy(self._n_buckets, self._key).sortBy(
                self._key
            )
            writer.saveAsTable(self._name, "parquet", path=path)

    def _register(self, path: str) -> None:
        key = quote(self._key)
        self._spark.sql(
            f"CREATE TABLE {self._name} ({self._table.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._n_buckets} BUCKETS "
            f"LOCATION {text(path)}"
        )


def _compute_num_buckets(df: DataFrame) -> int:
    """Return the number of buckets needed for each bucket to fit in a task's memory.

    The rows are counted because Spark's size estimate for a few columns of a wide, compressed table
    can be as low as two bytes per row.
    """
    in_memory_bytes = df.count() * (_ROW_BYTES + _CELL_BYTES * len(df.columns))
    return min(
        max(in_memory_bytes, estimate_size_in_bytes(df)) // BUCKET_BYTES + 1,
        _MAX_BUCKETS,
    )
