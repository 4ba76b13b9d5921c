"""Iceberg query for terms with high document frequency, using iterative byte-prefix refinement.

A term's document frequency cannot exceed that of any of its prefixes. Documents are therefore
counted for short prefixes first, and only prefixes that meet the threshold are extended, doubling
in length at each level. Terms under a pruned prefix (the long tail of identifiers and noise) are
never aggregated. A prefix shorter than its level's width is a complete term.

The text is scanned once. Each task counts documents per prefix within slices of bounded size.
No document spans two slices, so the partial counts sum to the exact distinct document count.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from tabsift.llm.rows import sanitize_text
from tabsift.llm.tasks import Batches, map_batches, iter_slices
from tabsift.operators.joins import lookup_join, union_all
from tabsift.workspace import materialize

SLICE_BYTES = 12 * 2**20
_INITIAL_PREFIX_WIDTH = 4
# Terms in more documents than this are salted so that several tasks aggregate their counts.
DOCUMENTS_PER_TASK = 1_000_000

# Lowercase ASCII letters, preserve non-ASCII bytes, and treat everything else as a delimiter.
_TERM_BYTE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
).lower()
_PARTIAL_COUNTS_SCHEMA = """level int, corpus string, prefix binary, n_documents long,
    groups array<string>, counts array<int>"""


class FrequentTerms(NamedTuple):
    """``terms`` holds document frequencies: ``corpus``, ``term`` and ``n_documents``. ``uses``
    holds the occurrence ``count`` for each observed ``corpus``, ``term`` and ``group``.
    """

    terms: DataFrame
    uses: DataFrame


def find_frequent_terms(
    docs: DataFrame,
    corpus_col: Column | str,
    group_col: Column | str,
    text_col: Column | str = "text",
    min_documents: int = 10,
) -> FrequentTerms:
    """Find terms in at least ``min_documents`` rows of a corpus, with their counts per group.

    A term is a run of ASCII letters and non-ASCII characters of any length, with A-Z lowercased.
    A null text, corpus or group is treated as an empty string. Duplicate rows count separately.
    """
    input_df = docs.select(
        sanitize_text(corpus_col),
        sanitize_text(group_col),
        sanitize_text(text_col).cast("binary"),
    )
    prefix_counts = map_batches(
        input_df.toDF("corpus", "group", "text"),
        _count_prefixes,
        _PARTIAL_COUNTS_SCHEMA,
    )
    partial_counts = materialize(prefix_counts.withColumn("task", spark_partition_id()))
    terms = _refine_prefixes(partial_counts, min_documents)
    return FrequentTerms(
        terms.selectExpr("corpus", "string(prefix) AS term", "n AS n_documents"),
        _aggregate_term_counts(partial_counts, terms),
    )


def _refine_prefixes(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return each frequent ``prefix`` that is a complete term, with its document count ``n``."""
    term_dfs, active_prefixes = [], None
    for level in count():
        width = _INITIAL_PREFIX_WIDTH << level
        prefixes = partial_counts.filter(col("level") == level).selectExpr(
            "corpus",
            f"substring(prefix, 1, {width // 2}) AS parent",
            "prefix",
            "n_documents",
        )
        if level:
            prefixes = lookup_join(
                prefixes, active_prefixes, ["corpus", "parent"], "left_semi"
            )
        totals = prefixes.groupBy("corpus", "parent", "prefix").agg(
            F.sum("n_documents").alias("n")
        )
        frequent_df = materialize(
            totals.filter(col("n") >= min_documents).drop("parent")
        )
        term_dfs.append(frequent_df.filter(length("prefix") < width))
        active_prefixes = frequent_df.filter(length("prefix") == width)
        active_prefixes = active_prefixes.selectExpr("corpus", "prefix AS parent")
        if active_prefixes.isEmpty():
            return union_all(term_dfs)


def _aggregate_term_counts(partial_counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum occurrence counts per corpus, term and group.

    Repartitioning before exploding shuffles only one row per term and slice.
    """
    frequent_df = lookup_join(
        partial_counts.filter("groups IS NOT NULL"), terms, ["corpus", "prefix"]
    )
    salt_expr = f"IF(n > {DOCUMENTS_PER_TASK}, task % ceil(n / {DOCUMENTS_PER_TASK}), NULL) AS piece"
    key_cols = ["corpus", "term", "piece"]
    total_count = F.sum("count").alias("count")
    group_counts = materialize(
        frequent_df.selectExpr(
            "corpus", "string(prefix) AS term", salt_expr, "groups", "counts"
        )
        .repartition(*key_cols)
        .selectExpr(*key_cols, "inline(arrays_zip(groups, counts)) AS (group, count)")
        .groupBy(*key_cols, "group")
        .agg(total_count)
    )
    salted_totals = (
        group_counts.filter("piece IS NOT NULL")
        .groupBy("corpus", "term", "group")
        .agg(total_count)
    )
    return (
        group_counts.filter("piece IS NULL")
        .drop("piece")
        .union(materialize(salted_totals))
    )


def _count_prefixes(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for corpus in batch["corpus"].unique():
            for docs in iter_slices(
                batch.filter(pc.equal(batch["corpus"], corpus)), SLICE_BYTES
            ):
                for level_counts in _levels(docs):
                    yield {
                        "corpus": pa.repeat(corpus, len(level_counts["prefix"])),
                        **level_counts,
                    }


def _levels(docs: pa.RecordBatch) -> Iterator[dict]:
    """Yield prefix counts per level for a corpus slice, with group counts for complete terms."""
    terms, term_ids, doc_ids = _extract_term_occurrences(docs["text"])
    groups, counts = _count_terms_by_group(
        len(terms), term_ids, doc_ids, docs["group"].dictionary_encode()
    )
    # Deduplicate and sort each document's terms so that those sharing a prefix are adjacent.
    doc_ids, term_ids = np.divmod(
        _value_counts(doc_ids * len(terms) + term_ids)[0], len(terms)
    )
    lengths = pc.binary_length(terms).to_numpy()
    active_term_ids = np.arange(len(terms))
    for level in count():
        if not len(active_term_ids):
            return
        width = _INITIAL_PREFIX_WIDTH << level
        prefixes = pc.binary_slice(
            terms.take(active_term_ids), 0, width
        ).dictionary_encode()
        term_to_prefix = np.zeros(len(terms), np.int32)
        prefix_to_term = np.zeros(len(prefixes.dictionary), int)
        term_to_prefix[active_term_ids], prefix_to_term[prefixes.indices] = (
            prefixes.indices,
            active_term_ids,
        )
        prefix_ids = term_to_prefix[term_ids]
        is_run_start = np.r_[
            True, (prefix_ids[1:] != prefix_ids[:-1]) | (doc_ids[1:] != doc_ids[:-1])
        ]
        complete_term_ids = pa.array(
            prefix_to_term, mask=lengths[prefix_to_term] >= width
        )
        yield {
            "level": np.full(len(prefix_to_term), level, np.int32),
            "prefix": prefixes.dictionary,
            "n_documents": np.bincount(prefix_ids[is_run_start]),
            "groups": groups.take(complete_term_ids),
            "counts": counts.take(complete_term_ids),
        }
        is_active = lengths[term_ids] >= width
        doc_ids = doc_ids[is_active]
        term_ids = term_ids[is_active]
        active_term_ids = np.flatnonzero(lengths >= width)


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms in byte order, and each occurrence's term and document index."""
    normalized = [text.as_py().translate(_TERM_BYTE_TABLE) for text in texts]
    tokens = pc.split_pattern(pa.array(normalized, pa.binary()), b" ")
    encoded = tokens.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    order = order.filter(pc.not_equal(encoded.dictionary.take(order), b""))
    rank = np.full(len(encoded.dictionary), -1, np.int32)
    rank[order] = np.arange(len(order))
    term_ids = rank[encoded.indices]
    doc_ids = pc.list_parent_indices(tokens).to_numpy()
    return (
        encoded.dictionary.take(order),
        term_ids[term_ids >= 0],
        doc_ids[term_ids >= 0],
    )


def _count_terms_by_group(
    n_terms: int, term_ids: np.ndarray, doc_ids: np.ndarray, groups: pa.DictionaryArray
) -> tuple[pa.Array, pa.Array]:
    """Return the groups that contain each term and its occurrence count in each."""
    n_groups = np.int64(len(groups.dictionary))
    pair_keys, counts = _value_counts(
        term_ids * n_groups + groups.indices.to_numpy()[doc_ids]
    )
    offsets = np.searchsorted(pair_keys, np.arange(n_terms + 1) * n_groups).astype(
        np.int32
    )
    columns = groups.dictionary.take(pair_keys % n_groups), counts.astype(np.int32)
    return tuple(pa.ListArray.from_arrays(offsets, column) for column in columns)


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)
