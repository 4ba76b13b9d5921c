"""Group the spelling variants in a vocabulary under their most frequent forms.

Two words at edit distance 1 share the prefix and suffix around any window that contains their first
difference. Character positions are therefore split into windows, and words that match outside a
window form a block, where they are compared using a bit-sliced index. Each matching pair falls in
exactly one block. Oversized blocks are split by halving the window, which loses no pairs; at a
width of one character, block size is bounded by the square of the alphabet size. Tasks emit
per-word summaries rather than pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabsift.llm.bit_slices import find_one_edit_pairs
from tabsift.llm.rows import lower_ascii, sanitize_text
from tabsift.llm.tasks import Batches, map_batches, iter_slices
from tabsift.operators.joins import lookup_join, union_all
from tabsift.workspace import materialize

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

BLOCK_WORDS = 4_096

# A block holds words of length ``size`` or ``size + 1``. Its window is ``[start, end)``.
_BLOCKING_KEYS = ["size", "start", "end", "outside"]
_INDEXED_BYTES = 2**17
_SUMMARY_SCHEMA = "word string, n long, n_near long, form string, form_n long"


def extract_words(text: Column | str, pattern: str = LATIN_WORD_PATTERN) -> Column:
    """Lowercase A-Z and extract all matches of ``pattern``. Null text returns an empty array."""
    return regexp_extract_all(lower_ascii(sanitize_text(text)), lit(pattern), 0)


def group_variants(
    occurrences: DataFrame,
    word: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Map each distinct word that meets ``min_length`` and ``min_count`` to its canonical form.

    Takes one row per occurrence and returns one row per word. ``n`` is the word's frequency and
    ``n_near`` counts its neighbours: words that differ by one inserted, deleted or substituted code
    point. ``form`` is the most frequent neighbour, with ties broken by code-point order, provided
    its frequency satisfies ``form_n >= dominance * n``. ``root`` is the end of the chain of forms,
    or the word itself if it has no form.

    Null and empty words are ignored, and long words are compared in full. Duplicate rows are each
    counted. Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError("dominance must be above 1, and min_length at least 1")
    words = occurrences.select(sanitize_text(word).alias("word")).filter(
        length("word") >= min_length
    )
    word_counts = words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = materialize(word_counts.filter(col("n") >= min_count))

    block_summaries = map_batches(
        _blocks(vocabulary), _summarize_neighbours, _SUMMARY_SCHEMA
    )
    form_rank = when(
        col("form_n") >= dominance * col("n"), struct(-col("form_n"), "form")
    )
    summaries = (
        block_summaries.unionByName(
            vocabulary.withColumn("n_near", lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(form_rank).alias("best"))
    )
    word_forms = materialize(
        summaries.selectExpr("word", "best.form", "n", "n_near", "-best.col1 AS form_n")
    )
    variants = lookup_join(
        word_forms.filter("form IS NOT NULL"),
        _resolve_roots(word_forms),
        ["form"],
        "left",
    )
    resolved = variants.unionByName(
        word_forms.filter("form IS NULL"), allowMissingColumns=True
    )
    root_sql = "coalesce(root, form, word) AS root"
    return resolved.selectExpr("word", "form", root_sql, "n", "n_near", "form_n")


def _blocks(vocabulary: DataFrame) -> DataFrame:
    """Build blocks of at least two words, with ``members`` sorted by descending frequency."""
    sizes = "explode(array(length(word), length(word) - 1)) AS size"
    pending = vocabulary.selectExpr("*", sizes).selectExpr(
        "*", "0 AS start", "size AS end"
    )
    finalized = []
    while True:
        assigned = _assign_blocks(pending)
        block_sizes = assigned.filter("end - start > 1").groupBy("block").count()
        oversized = materialize(
            block_sizes.filter(col("count") > BLOCK_WORDS).select("block")
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup_join(assigned, oversized, ["block"], "left_anti"))
        pending = materialize(lookup_join(assigned, oversized, ["block"], "left_semi"))
    members = sort_array(collect_list(struct((-col("n")).alias("rarity"), "word")))
    blocks = (
        union_all([*finalized, assigned])
        .groupBy(*_BLOCKING_KEYS)
        .agg(members.alias("members"))
    )
    return blocks.filter("size(members) > 1").drop("outside")


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Emit a row for each half of an entry's window, hashing its blocking keys into ``block``."""
    midpoint = "int((start + end) div 2)"
    halves = (
        f"array(struct(start, {midpoint} AS end), struct({midpoint} AS start, end))"
    )
    outside = "left(word, start) || right(word, size - end) AS outside"
    exploded = entries.selectExpr("word", "n", "size", f"inline({halves})").filter(
        "start < end"
    )
    return exploded.selectExpr("*", outside).select(
        xxhash64(*_BLOCKING_KEYS).alias("block"), "*"
    )


def _summarize_neighbours(batches: Batches) -> Iterator[dict]:
    """Yield the neighbour count and most frequent neighbour for each matched word in a block."""
    for blocks in (
        chunk for batch in batches for chunk in iter_slices(batch, _INDEXED_BYTES)
    ):
        negated_counts, words = blocks["members"].flatten().flatten()
        a, b = _find_near_pairs(blocks, words)
        n_near = np.bincount(np.r_[a, b], minlength=len(words))
        best_idx = np.full(len(words), 2**62)
        np.minimum.at(best_idx, np.r_[a, b], np.r_[b, a])
        matched_idx = np.flatnonzero(n_near)
        counts = -negated_counts.to_numpy()
        yield {
            "word": words.take(matched_idx),
            "n": counts[matched_idx],
            "n_near": n_near[matched_idx],
            "form": words.take(best_idx[matched_idx]),
            "form_n": counts[best_idx[matched_idx]],
        }


def _find_near_pairs(blocks: pa.RecordBatch, words: pa.Array) -> np.ndarray:
    """Find position pairs in ``words`` one edit apart, using one index per window width."""
    block_ids = np.repeat(np.arange(len(blocks)), blocks["members"].value_lengths())
    size, start, end = (
        blocks[name].to_numpy()[block_ids] for name in ("size", "start", "end")
    )
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        "".join([*words.to_pylist(), " "]).encode("utf-32-le"), np.uint32
    )
    window_offsets = lengths.cumsum() - lengths + start
    pairs = []
    for width in np.unique(end - start):
        rows = np.flatnonzero(end - start == width)
        windows = code_points[window_offsets[rows, None] + np.arange(width + 1)]
        matches = find_one_edit_pairs(
            windows, (lengths > size)[rows], block_ids[rows], (end == size)[rows]
        )
        pairs.append(rows[np.array(matches)])
    return np.concatenate(pairs, axis=1)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Use pointer jumping to find the ``root`` of each ``form`` that is itself a variant.

    Counts grow by at least a fixed factor along a chain and each iteration doubles the distance
    covered, so this converges in a few iterations on any corpus.
    """
    links = word_forms.filter("form IS NOT NULL")
    internal_links = links.join(
        links.selectExpr("form AS word").distinct(), "word", "left_semi"
    )
    pointers = materialize(internal_links.selectExpr("word AS form", "form AS root"))
    while True:
        next_hops = pointers.selectExpr("form AS root", "root AS further")
        joined = materialize(lookup_join(pointers, next_hops, ["root"], "left"))
        pointers = joined.selectExpr("form", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
