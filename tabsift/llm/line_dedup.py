"""Cross-document line deduplication using only built-in Spark functions.

Lines are compared by 128-bit hash, never by text. The hashes are range-partitioned and sorted by
document and position, so a single pass over a partition sees each line's occurrences in order,
grouped by document. The result is one run-length encoded bitmap per document marking the lines to
keep, which is small enough to store and apply later.

To avoid skew, lines too frequent for one partition are counted up front by partial aggregation.
Their occurrences then need not be co-located and can be spread across multiple partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lag,
    length,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabsift.functions.sqltext import array_sql, as_column, double
from tabsift.llm.rows import join_by_row_key, lower_ascii, row_key, sanitize_text
from tabsift.workspace import materialize, get_shuffle_partitions

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEYS = ["id", "digest_high", "digest_low"]
# A hash prefix short enough for a quantile sketch to return without losing precision.
_HASH_PREFIX_SQL = "shiftright(high, 12)"


@dataclass(frozen=True)
class LineDeduplicator:
    """Drops lines that occur in at least ``min_documents`` documents.

    Lines are compared after trimming whitespace and lowercasing A-Z. Normalised lines shorter than
    ``min_length`` code points, such as blank lines, are always kept. With ``keep_first``, each
    line's first occurrence by key and position is also kept, so the defaults retain every distinct
    line exactly once.

    Null or empty text counts as one empty line, and long texts are never truncated. Rows with the
    same key and text count as one document and get the same result. Null keys sort first, and
    different texts with the same key are ordered by digest. Empty input returns an empty result,
    and other columns are preserved regardless of their names.
    """

    min_documents: int = 1
    keep_first: bool = True
    min_length: int = 1

    def bitmaps(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``id``, ``digest``, ``n_dropped`` and ``keep`` per document with dropped lines.

        ``keep`` lists the runs of retained lines as zero-based ``(start, length)`` pairs. The
        digest of key and text ensures a bitmap only applies to the text it was computed from.
        """
        dropped_lines = self._dropped(self._lines(docs, key, text))
        positions = sort_array(collect_list("position")).alias("at")
        starts = "concat(array(-1), at)"
        ends = "concat(at, array(n_lines))"
        runs = f"zip_with({starts}, {ends}, (a, b) -> struct(a + 1 AS start, b - a - 1 AS length))"
        return (
            dropped_lines.groupBy(*_DOCUMENT_KEYS, "n_lines")
            .agg(positions)
            .selectExpr(
                "id",
                "struct(digest_high AS high, digest_low AS low) AS digest",
                "size(at) AS n_dropped",
                f"filter({runs}, run -> run.length > 0) AS keep",
            )
        )

    def deduplicate(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        count_as: str | None = None,
    ) -> DataFrame:
        """Compute and apply the bitmaps; see ``apply_bitmaps``."""
        return apply_bitmaps(
            docs, materialize(self.bitmaps(docs, key, text)), key, text, count_as
        )

    def _lines(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """Return the hash, document and ``position`` of each line that meets ``min_length``."""
        lines = split(lower_ascii(sanitize_text(text)), "\n")
        trimmed = transform(lines, lambda line: btrim(line, lit(_WHITE_SPACE)))
        hashes = transform(
            trimmed, lambda line: when(length(line) >= self.min_length, row_key(line))
        )
        hashed = docs.select(as_column(key), row_key(key, text), hashes).toDF(
            "id", "it", "hashes"
        )
        distinct_docs = (
            hashed.select("id", "it.*", "hashes")
            .toDF(*_DOCUMENT_KEYS, "hashes")
            .distinct()
        )
        return (
            materialize(distinct_docs)
            .selectExpr(*_DOCUMENT_KEYS, "size(hashes) AS n_lines", "hashes")
            .selectExpr(
                *_DOCUMENT_KEYS, "n_lines", "posexplode(hashes) AS (position, hash)"
            )
            .filter("hash IS NOT NULL")
            .select("hash.*", *_DOCUMENT_KEYS, "n_lines", "position")
        )

    def _dropped(self, lines: DataFrame) -> DataFrame:
        """Find the lines to drop in one sorted pass over each range partition."""
        document = struct(*_DOCUMENT_KEYS)
        location = struct(*_DOCUMENT_KEYS, "position")
        salt = when(col("n_documents").isNotNull(), col("digest_high"))
        partitioned = (
            lines.join(
                broadcast(_aggregate_boundary_hashes(lines)), _HASH_COLUMNS, "left"
            )
            .withColumn("piece", salt)
            .repartitionByRange(*_HASH_COLUMNS, "piece")
        )
        window = Window.partitionBy(*_HASH_COLUMNS, "piece").orderBy(
            *_DOCUMENT_KEYS, "position"
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        annotated = partitioned.withColumns(
            {
                "is_first": coalesce(
                    location == col("first"), row_number().over(window) == 1
                ),
                "opens_document": ~document.eqNullSafe(lag(document).over(window)),
            }
        ).withColumn(
            "n_documents",
            coalesce("n_documents", count_if("opens_document").over(full_window)),
        )
        frequent_lines = annotated.filter(col("n_documents") >= self.min_documents)
        return (
            frequent_lines.filter("NOT is_first") if self.keep_first else frequent_lines
        )


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    count_as: str | None = None,
) -> DataFrame:
    """Remove dropped lines from each text, optionally recording their count in ``count_as``.

    All rows and columns are preserved. Text without a bitmap is unchanged, including null text.
    If every line is dropped, the text becomes an empty string.
    """
    keyed_bitmaps = bitmaps.selectExpr("digest AS key", "n_dropped", "keep")
    joined, bitmap = join_by_row_key(docs, [key, text], keyed_bitmaps)

    def rebuild_text(lines: Column) -> Column:
        runs = transform(
            bitmap["keep"], lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    deduplicated = transform(array(split(sanitize_text(text), "\n")), rebuild_text)[0]
    updates = {text: when(bitmap.isNull(), as_column(text)).otherwise(deduplicated)}
    if count_as:
        updates[count_as] = coalesce(bitmap["n_dropped"], lit(0)).cast("long")
    return joined.withColumns(updates).drop(
        *set(joined.columns).difference(docs.columns)
    )


def _aggregate_boundary_hashes(lines: DataFrame) -> DataFrame:
    """Compute ``n_documents`` and the ``first`` occurrence of hashes at evenly spaced quantiles.

    This selects one hash per shuffle partition, including every hash too frequent for one partition.
    """
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    quantiles = array_sql(double((i + 0.5) / n_partitions) for i in range(n_partitions))
    sketch = lines.selectExpr(
        f"percentile_approx({_HASH_PREFIX_SQL}, {quantiles}, {10 * n_partitions}) AS leads"
    )
    boundaries = broadcast(sketch.selectExpr("explode(leads) AS lead"))
    boundary_lines = lines.withColumn("lead", expr(_HASH_PREFIX_SQL)).join(
        boundaries, "lead", "left_semi"
    )
    first_per_doc = boundary_lines.groupBy(*_HASH_COLUMNS, *_DOCUMENT_KEYS).agg(
        F.min("position").alias("position")
    )
    first = F.min(struct(*_DOCUMENT_KEYS, "position")).alias("first")
    return materialize(
        first_per_doc.groupBy(*_HASH_COLUMNS).agg(
            count("*").alias("n_documents"), first
        )
    )
