"""A two-level index from URLs to the archive records that captured them.

The lower level is CDXJ lines, sorted by reversed-host key and stored as compressed blocks in one
shard per task. The upper level is a sparse block index (``directory``) at the end of each shard,
with the first key and byte range of each block. A lookup binary-searches the shards, then the block
index, and reads only the blocks that can contain its keys. Lookups are DataFrame rows, routed to
one task per shard.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    struct,
    substring_index,
    to_json,
)

from tabsift.llm.storage import GzipMemberReader, GzipMemberWriter
from tabsift.llm.tasks import Batches, map_batches, map_values
from tabsift.llm.urls import url_key
from tabsift.sources import filesystem
from tabsift.sources.models import Storable

_MAX_UNICODE_CHAR = "\U0010ffff"


@dataclass(frozen=True)
class CaptureIndex(Storable):
    """Shard metadata in key order: each shard's first key, last key and block index location."""

    folder: str
    fields: str
    shards: list[dict]

    @classmethod
    def build(cls, captures: DataFrame, folder: str, block_lines: int = 1_024) -> Self:
        """Index rows with at least a ``url``, a 14-digit ``timestamp``, a ``file`` and an ``offset``.

        Captures of a hot URL are spread across blocks and shards like any other rows.
        """
        folder = filesystem.get_qualified_uri(captures.sparkSession, folder)

        def write_shard(batches: Batches) -> Iterator[list[dict]]:
            lines = (line for batch in batches for line in batch[0].to_pylist())
            block_index = []
            with GzipMemberWriter(folder, ".cdxj.gz", math.inf) as writer:
                for block in batched(lines, block_lines):
                    location = writer.append("".join(block).encode())
                    block_index.append(
                        {"key": _extract_key(block[0]), "place": location}
                    )
                if not block_index:
                    return
                location = writer.append(json.dumps(block_index).encode())
            yield [
                {
                    "first": block_index[0]["key"],
                    "last": _extract_key(block[-1]),
                    "directory": location,
                }
            ]

        payload_df = captures.drop("timestamp")
        line = concat_ws(" ", "_key", "timestamp", to_json(struct(*payload_df.columns)))
        sorted_df = captures.withColumn("_key", url_key("url")).orderBy(
            "_key", "timestamp", "file", "offset"
        )
        shards = map_batches(
            sorted_df.select(concat(line, lit("\n")).alias("line")),
            write_shard,
            "first string, last string, directory struct<file: string, offset: long, length: long>",
        )
        sorted_shards = sorted(
            shards.toArrow().to_pylist(), key=itemgetter("first", "last")
        )
        return cls(folder, payload_df.schema.toDDL(), sorted_shards)

    def find(
        self, queries: DataFrame, url: str = "url", match: str = "exact"
    ) -> DataFrame:
        """Return the captures for each distinct query, with their ``url_key`` and ``timestamp``.

        ``match`` is ``exact``, ``prefix`` for all URLs starting with the query, or ``domain`` for a
        host and its subdomains. A null URL matches captures with no URL; an unknown URL matches
        nothing.
        """
        spark, folder = queries.sparkSession, self.folder
        shards = spark.sparkContext.broadcast(self.shards)

        def find_overlapping_shards(key_range: dict) -> list[int]:
            first = bisect_left(shards.value, key_range["low"], key=itemgetter("last"))
            end = bisect_right(shards.value, key_range["high"], key=itemgetter("first"))
            return list(range(first, end))

        def search_partition(batches: Batches) -> Iterator[dict]:
            ranges = (row for batch in batches for row in batch.to_pylist())
            with GzipMemberReader(folder) as reader:
                for shard_id, shard_ranges in groupby(ranges, itemgetter("shard")):
                    matches = _search_shard(
                        reader, shards.value[shard_id], shard_ranges
                    )
                    yield from ({"line": lines} for lines in batched(matches, 4_096))

        shard_ids = map_values(
            col("wanted"), lambda: find_overlapping_shards, "array<int>"
        )
        partitioned_df = (
            queries.select(explode(_key_ranges(url_key(url), match)).alias("wanted"))
            .distinct()
            .select("wanted.*", explode(shard_ids).alias("shard"))
            .repartitionById(max(len(self.shards), 1), "shard")
            .sortWithinPartitions("shard", "low")
        )
        line_parts = map_batches(
            partitioned_df, search_partition, "line string"
        ).selectExpr("split(line, ' ', 3) AS it")
        return line_parts.select(
            col("it")[0].alias("url_key"),
            col("it")[1].alias("timestamp"),
            inline(array(from_json(col("it")[2], self.fields))),
        )


def _key_ranges(key: Column, match: str) -> Column:
    host = substring_index(key, ")", 1)
    lower_bounds = {
        "exact": [key],
        "prefix": [key],
        "domain": [concat(host, lit(")")), concat(host, lit(","))],
    }
    if match not in lower_bounds:
        raise ValueError(f"match must be one of {', '.join(lower_bounds)}")
    high_suffix = lit("" if match == "exact" else _MAX_UNICODE_CHAR)
    return array(
        *[
            struct(low.alias("low"), concat(low, high_suffix).alias("high"))
            for low in lower_bounds[match]
        ]
    )


def _search_shard(
    reader: GzipMemberReader, shard: dict, ranges: Iterable[dict]
) -> Iterator[str]:
    """Yield the shard's lines in each key range. Ranges are sorted, so a block is read once."""
    block_index = json.loads(reader.read(**shard["directory"]))
    by_key = itemgetter("key")

    @lru_cache(maxsize=2)
    def read_block(block_id: int) -> list[str]:
        return reader.read(**block_index[block_id]["place"]).decode().split("\n")[:-1]

    for low, high in map(itemgetter("low", "high"), ranges):
        # Start one block early, since the preceding block may end with the key.
        first = max(bisect_left(block_index, low, key=by_key) - 1, 0)
        for lines in map(
            read_block, range(first, bisect_right(block_index, high, key=by_key))
        ):
            start = bisect_left(lines, low, key=_extract_key)
            yield from lines[start : bisect_right(lines, high, start, key=_extract_key)]


def _extract_key(line: str) -> str:
    return line[: line.index(" ")]
