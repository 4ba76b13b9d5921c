"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

If two fingerprints differ in at most d bits and are split into d + m blocks, at least m blocks
match. Distinct fingerprints are therefore bucketed on every combination of m blocks, and Hamming
distance is verified within each bucket. Oversized buckets are split recursively on the remaining
bits until all fit the size limit. Splitting does not lose any links.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from tabsift.functions.sqltext import as_column
from tabsift.llm.groups import assign_component_ids
from tabsift.llm.rows import join_by_row_key, row_key, sanitize_text, temp_column_name
from tabsift.llm.tasks import Batches, map_batches, map_values
from tabsift.operators.box_tree import find_component_roots
from tabsift.operators.joins import lookup_join, union_all
from tabsift.workspace import materialize

BUCKET_SIZE = 1_024
_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Lowercases A-Z, splits on ASCII whitespace and hashes every shingle with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words return 0.
    """

    def simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    return map_values(sanitize_text(text).cast("binary"), lambda: simhash, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and the smallest key in its connected component.

    Duplicate rows are preserved. Rows with null keys are linked as usual, but ``component_id`` is
    null only if every key in the component is null. Empty input returns no rows, and only the key
    and text columns are read.
    """
    fingerprints = docs.select(
        as_column(key).alias("id"), fingerprint(text, shingle_words).alias("node")
    )
    grouped = _add_component_ids(materialize(fingerprints), max_distance)
    return grouped.select("id", "node", "component_id").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest key, nulls last.

    Ties are broken by a hash of the text, then arbitrarily if both key and text are equal. Empty
    input returns no rows, and all columns are preserved regardless of their names.
    """
    row_hash = row_key(key, text)
    sort_key = struct(
        as_column(key).isNull().alias("is_null"), as_column(key).alias("id")
    )
    fingerprints = materialize(
        docs.select(
            sort_key.withField("key", row_hash).alias("id"),
            fingerprint(text, shingle_words).alias("node"),
        )
    )
    # Omit retained rows that occur only once, to keep the join back to the documents small.
    decisions = materialize(
        _add_component_ids(fingerprints, max_distance)
        .groupBy("id.key")
        .agg(expr("any(id = component_id) AS stays"), count("*").alias("copies"))
        .filter("NOT stays OR copies > 1")
        .drop("copies")
    )
    joined, decision = join_by_row_key(docs, [key, text], decisions)
    deduplicated = joined.filter(decision.isNull())
    if not decisions.filter("stays").isEmpty():
        hash_col = temp_column_name()
        exact_duplicates = joined.filter(decision["stays"]).withColumn(
            hash_col, row_hash
        )
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates([hash_col]).drop(hash_col)
        )
    return deduplicated.select(*map(as_column, docs.columns))


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, shared_blocks: int = 2
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges produce the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must lie between 0 and 8")
    masks = lit(_block_masks(0, max_distance, shared_blocks)).cast("array<long>")
    refined_masks = map_values(
        col("mask"),
        lambda: lambda mask: _block_masks(mask, max_distance, 1),
        "array<long>",
    )
    bucket_keys = ["mask", "bits"]
    finalized = []
    pending = fingerprints
    while True:
        assigned = pending.select("node", explode(masks).alias("mask"))
        assigned = assigned.selectExpr("mask", "node & mask AS bits", "node")
        bucket_sizes = assigned.groupBy(*bucket_keys).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > BUCKET_SIZE).drop("count")
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup_join(assigned, oversized, bucket_keys, "left_anti"))
        bucket_splits = materialize(oversized.withColumn("finer", refined_masks))
        pending = materialize(
            lookup_join(assigned, bucket_splits, bucket_keys)
            .groupBy("node")
            .agg(expr("array_distinct(flatten(collect_list(finer))) AS masks"))
        )
        masks = col("masks")

    def verify_candidates(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            links = [
                _spanning_links(b.values.to_numpy(), max_distance)
                for b in batch["members"]
            ]
            yield dict(zip("ab", np.concatenate(links, axis=1)))

    members = sort_array(collect_list("node")).alias("members")
    buckets = (
        union_all([*finalized, assigned])
        .repartition(*bucket_keys)
        .groupBy(*bucket_keys)
        .agg(members)
    )
    candidate_buckets = buckets.select("members").filter("size(members) > 1")
    return map_batches(
        candidate_buckets, verify_candidates, "a long, b long"
    ).distinct()


def _add_component_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    components = assign_component_ids(nodes, find_hamming_links(nodes, max_distance))
    duplicate_nodes = (
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .select("node", coalesce("component_id", "first_id").alias("component_id"))
    )
    grouped = lookup_join(fingerprints, materialize(duplicate_nodes), ["node"], "left")
    return grouped.withColumn("component_id", coalesce("component_id", "id"))


def _block_masks(base_mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Extend ``base_mask`` with each combination of ``shared_blocks`` blocks of its unset bits."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    n_blocks = max_distance + shared_blocks
    blocks = [sum(unset_bits[start::n_blocks]) for start in range(n_blocks)]
    return [
        base_mask + sum(selected) for selected in combinations(blocks, shared_blocks)
    ]


def _spanning_links(members: np.ndarray, max_distance: int) -> np.ndarray:
    bits = members.view(np.uint64)
    near_pairs = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    roots = members[find_component_roots(len(members), *near_pairs)]
    return np.stack([members, roots])[:, members != roots]
