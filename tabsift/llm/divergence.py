"""Divergence between the term distributions of corpus sources, and their overrepresented terms.

Within a language, each source has a smoothed distribution over the frequent terms, in integer parts
per billion. Two distributions are compared by their triangular discrimination, the sum of
``(p - q)**2 // (p + q)``. All arithmetic is on integers, so results are deterministic.

Distributions are stored sparsely. All terms absent from a source share one probability, its
``floor``, so terms absent from both sources are accounted for by a single multiplication. The rest
are summed in tiles (source block by source block by term shard), which bounds the work per task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from tabsift.llm.iceberg import find_frequent_terms
from tabsift.llm.rows import sanitize_text
from tabsift.operators.joins import lookup_join
from tabsift.workspace import materialize, ship_package

TILE_SOURCES = 32
TILE_TERMS = 8_192

_PROBABILITY_SCALE = 1_000_000_000
_TILE_KEYS = ["lang", "low", "high", "shard"]


def compute_source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
) -> DataFrame:
    """Return two rankings of ``item`` by descending ``value`` for each ``lang`` and ``source``.

    Rows whose ``part`` is ``pair`` hold the divergence from every other source in the language.
    Rows whose ``part`` is ``term`` hold the ``top_terms`` most overrepresented in the source
    relative to the language. A language's vocabulary is the terms in at least ``min_documents`` of
    its rows, and ``smoothing`` is added to each term count. Ties are broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string, and texts are never truncated.
    Duplicate rows are each counted. A source without terms is compared like any other, and in a
    language without terms all divergences are 0. Empty input returns no rows, and other columns are
    ignored regardless of their names.
    """
    terms, term_counts = find_frequent_terms(docs, lang, source, text, min_documents)
    term_counts = term_counts.toDF("lang", "term", "source", "count")
    zero_counts = docs.select(sanitize_text(lang), sanitize_text(source), lit(0))
    source_stats = _compute_source_stats(
        term_counts.drop("term").union(zero_counts), terms, smoothing
    )
    term_probs = lookup_join(term_counts, source_stats, ["lang", "source"]).withColumn(
        "p", _smoothed_probability("count", "total", smoothing)
    )
    ranked_terms = _rank_items(
        _find_overrepresented_terms(term_probs, term_counts, smoothing), "term"
    )
    return _rank_items(_pairs(term_probs, source_stats), "pair").union(
        ranked_terms.filter(col("rank") <= top_terms)
    )


def _compute_source_stats(
    counts: DataFrame, terms: DataFrame, smoothing: int
) -> DataFrame:
    """Return each source's ``total`` term count, ``floor`` probability and language-level counts."""
    totals = materialize(
        counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    )
    lang_stats = (
        totals.selectExpr("lang", "total", "true AS is_source")
        .union(terms.selectExpr("corpus", "0", "false"))
        .groupBy("lang")
        .agg(
            expr("sum(total) AS lang_total"),
            expr("count_if(NOT is_source) AS n_terms"),
            expr(f"ceil(count_if(is_source) / {TILE_SOURCES}) AS n_blocks"),
            expr(f"count_if(NOT is_source) div {TILE_TERMS} + 1 AS n_shards"),
        )
    )
    source_stats = lookup_join(totals, materialize(lang_stats), ["lang"])
    return materialize(
        source_stats.withColumn("floor", _smoothed_probability("0", "total", smoothing))
    )


def _smoothed_probability(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return the probability in parts per billion, at least 1. Uses decimals to avoid overflow."""
    numerator = (
        f"CAST({count_expr} + {smoothing} AS DECIMAL(20)) * {_PROBABILITY_SCALE}"
    )
    return expr(
        f"1 + {numerator} div greatest({total_expr} + {smoothing} * n_terms, 1)"
    )


def _find_overrepresented_terms(
    term_probs: DataFrame, term_counts: DataFrame, smoothing: int
) -> DataFrame:
    lang_counts = term_counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count")
    )
    joined_df = lookup_join(
        term_probs, materialize(lang_counts), ["lang", "term"]
    ).withColumn("q", _smoothed_probability("lang_count", "lang_total", smoothing))
    divergence_expr = "(p - q) * (p - q) div (p + q) AS value"
    return joined_df.filter("p > q").selectExpr(
        "lang", "source", "term AS item", divergence_expr
    )


def _pairs(term_probs: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Compute each source's divergence from every other source (``item``) in its language."""
    ship_package(term_probs.sparkSession)
    common_exprs = [
        "lang",
        "source",
        "n_blocks",
        "pmod(xxhash64(source), n_blocks) AS block",
    ]
    term_rows = term_probs.selectExpr(
        *common_exprs, "pmod(xxhash64(term), n_shards) AS shard", "p", "term"
    )
    # Null-term rows replicate each source's floor to every shard, even where it has no terms.
    floor_rows = source_stats.selectExpr(
        *common_exprs,
        "explode(sequence(0, n_shards - 1)) AS shard",
        "floor AS p",
        "n_terms",
    )
    tiles = (
        term_rows.unionByName(floor_rows, allowMissingColumns=True)
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select(*_TILE_KEYS, "block", "source", "term", "p", "n_terms")
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = tiles.groupBy(*_TILE_KEYS).applyInArrow(_sum_tile_divergence, schema)
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _sum_tile_divergence(tile: pa.Table) -> pa.Table:
    """Sum a term shard's contribution to each pair's divergence, relative to a floor-only baseline.

    The first shard also adds the baseline itself, for all terms in the language.
    """
    floor_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    sources = floor_rows["source"]
    floor = floor_rows["p"].to_numpy()
    block = floor_rows["block"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    p = np.repeat(floor[:, None], len(terms.dictionary), axis=1)
    p[pc.index_in(term_rows["source"], sources), terms.indices] = term_rows["p"]

    tile_info = floor_rows.slice(0, 1).to_pylist()[0]
    baseline_weight = (0 if tile_info["shard"] else tile_info["n_terms"]) - p.shape[1]
    a, b = np.triu_indices(len(sources), 1)
    belongs_to_tile = (block[a] != block[b]) | (tile_info["low"] == tile_info["high"])
    a, b = a[belongs_to_tile], b[belongs_to_tile]
    divergences = np.array(
        [_triangular_discrimination(p[i], p[j]).sum() for i, j in zip(a, b)], np.int64
    )
    divergences += baseline_weight * _triangular_discrimination(floor[a], floor[b])
    pair_rows = floor_rows.select(["lang", "source"]).take(np.r_[a, b])
    return pair_rows.append_column("item", sources.take(np.r_[b, a])).append_column(
        "value", pa.array(np.r_[divergences, divergences])
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(window).alias("rank")
    return items.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank
    )
