"""Order-preserving packing of documents into fixed-length training sequences.

A sequence may end at a document or sentence boundary. Dynamic programming picks the split points
that minimise padding plus penalties. A padded sequence always costs its full length, so a split's
best predecessor is the cheapest split at most one sequence length earlier: a sliding-window
minimum, which a monotonic queue provides in constant time. If short sequences are enabled, the few
splits a power of two earlier are also considered, since sequences of those lengths are not padded.

Documents are range-partitioned by key and balanced by text size. Each task tokenises its partition
and plans one bounded window at a time. The last sequences of each window are carried over and
replanned with the next one.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tabsift.functions.sqltext import as_column
from tabsift.llm.bpe import Tokenizer, Vocabulary
from tabsift.llm.ranges import range_partition_by_weight
from tabsift.llm.rows import sanitize_text
from tabsift.llm.tasks import Batches, map_batches, iter_slices

_SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?…")
_FULL_WIDTH_TERMINATORS = tuple(mark.encode() for mark in "。！？")
_CLOSING_PUNCTUATION = b"\"')]"
_SEQUENCES_PER_TASK = 2**32

# Bytes of text to encode per chunk, and number of sequences to plan per window.
_ENCODED_BYTES = 3 * 2**20
PLANNED_SEQUENCES = 256
_OPEN_SEQUENCES = 8


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents, each terminated by ``end_id``, into sequences of ``length`` tokens.

    Split penalties are measured in padding tokens, and splitting between documents is free. A
    sentence may also be split internally if it is long enough that this can save more padding than
    ``truncation_penalty``, or if it would not fit otherwise. Each task packs about ``range_bytes``
    of text.

    With ``short_sequences``, power-of-two lengths incur no padding cost. This minimises padding
    but produces more sequences, some only a few tokens long.
    """

    length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    truncation_penalty: int = 64
    range_bytes: int = 16 * 2**20
    short_sequences: bool = False

    def pack(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return one row per document piece, with its ``ids`` as little-endian 32-bit integers.

        ``start``, ``length`` and ``doc_tokens`` locate a piece in its document; ``sequence_id`` and
        ``offset`` locate it in its sequence. Sequence ids increase with the keys, with gaps between
        tasks. Every row is packed, including duplicates. Null keys sort first, and null or empty
        text yields only ``end_id``. Long texts are packed in full, empty input returns no pieces,
        and other columns are not read. The output is deterministic regardless of Arrow batch size
        and, unless there are duplicate rows, of input order and partitioning.
        """

        def pack_partition(batches: Batches) -> Iterator[dict]:
            vocabulary = tokenizer.vocabulary()
            chunks = (
                chunk
                for batch in batches
                for chunk in iter_slices(batch, _ENCODED_BYTES)
            )
            encoded = (
                {"key": chunk["key"], "ids": vocabulary.encode(chunk["text"])}
                for chunk in chunks
            )
            first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
            return self._plan(
                map(pa.table, encoded), _get_sentence_splitter(vocabulary), first_id
            )

        rows = docs.select(
            as_column(key).alias("key"),
            sanitize_text(text).alias("text"),
            xxhash64(as_column(text)).alias("digest"),
            spark_partition_id().alias("origin"),
        )
        # Include digest and origin so that a skewed key can span several partitions.
        sort_cols = ["key", "digest", "origin"]
        weight = octet_length("text") + 1
        ordered = range_partition_by_weight(
            rows, sort_cols, weight, self.range_bytes
        ).select("key", "text")
        schema = f"""key {rows.schema["key"].dataType.simpleString()}, start long, length long,
            ids binary, doc_tokens long, sequence_id long, offset long"""
        return map_batches(ordered, pack_partition, schema).withColumnRenamed(
            "key", key
        )

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence, padded to full length unless its length is a power of two."""
        ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
        assembled = pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
        padded = rpad("ids", 4 * self.length, lit(pad_id.to_bytes(4, "little")))
        is_power_of_two = bit_count("n_tokens") == 1
        return assembled.withColumn(
            "ids", when(is_power_of_two, col("ids")).otherwise(padded)
        )

    def _plan(
        self, chunks: Iterator[pa.Table], splitter: "_Sentences", next_id: int
    ) -> Iterator[dict]:
        """Yield pieces per window. Window boundaries depend on the documents, not on chunking."""
        pending, n_packed = None, 0
        for chunk in chunks:
            pending = chunk if pending is None else pa.concat_tables([pending, chunk])
            while True:
                ends = np.cumsum(pc.list_value_length(pending["ids"])) - n_packed
                n_docs = np.searchsorted(ends, PLANNED_SEQUENCES * self.length) + 1
                if n_docs >= len(pending):
                    break
                pieces = self._pieces(pending[:n_docs], n_packed, splitter, next_id)
                next_id = pieces["sequence_id"][-1] + 1 - _OPEN_SEQUENCES
                n_final = np.searchsorted(pieces["sequence_id"], next_id)
                yield {name: values[:n_final] for name, values in pieces.items()}
                pending = pending[pieces["row"][n_final] :]
                n_packed = pieces["start"][n_final]
        if pending is not None:
            yield self._pieces(pending, n_packed, splitter, next_id)

    def _pieces(
        self, docs: pa.Table, n_packed: int, splitter: "_Sentences", first_id: int
    ) -> dict:
        """Split documents into pieces, skipping the first ``n_packed`` tokens of the first one."""
        keys, encoded = (column.combine_chunks() for column in docs.columns)
        ids = encoded.flatten().to_numpy()
        text_ends = np.cumsum(encoded.value_lengths())
        sentence_ends = splitter.ends(ids)
        sentence_ends += np.searchsorted(text_ends, sentence_ends, "right")
        ids = np.insert(ids.view("<u4"), text_ends, self.end_id)
        doc_bounds = np.r_[0, text_ends + np.arange(1, len(keys) + 1)]

        positions, penalties = self._possible_cuts(doc_bounds, sentence_ends)
        is_pending = positions > n_packed
        positions = np.r_[n_packed, positions[is_pending]]
        penalties = np.r_[0, penalties[is_pending]]
        short_lengths = (
            2 ** np.arange((self.length - 1).bit_length())
            if self.short_sequences
            else ()
        )
        splits = np.array(
            find_optimal_splits(
                positions.tolist(), penalties.tolist(), self.length, short_lengths
            )
        )
        edges = np.union1d(doc_bounds[1:], splits)
        doc_idx, seq_idx = (
            np.searchsorted(bounds, edges[:-1], "right") - 1
            for bounds in (doc_bounds, splits)
        )
        buffers = [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ids)]
        return {
            "row": doc_idx,
            "key": keys.take(doc_idx),
            "start": edges[:-1] - doc_bounds[doc_idx],
            "length": np.diff(edges),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_id + seq_idx,
            "offset": edges[:-1] - splits[seq_idx],
        }

    def _possible_cuts(
        self, doc_bounds: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        truncation, sentence, document = 1, 2, 3
        split_types = np.zeros(doc_bounds[-1] + 1, np.int8)
        split_types[sentence_ends], split_types[doc_bounds] = sentence, document
        boundaries = np.flatnonzero(split_types)
        stride = max(1, self.length // 128)
        for i in np.flatnonzero(
            np.diff(boundaries) > min(self.truncation_penalty, self.length)
        ):
            split_types[boundaries[i] + stride : boundaries[i + 1] : stride] = (
                truncation
            )
        positions = np.flatnonzero(split_types)
        penalty_by_type = np.array(
            [0, self.truncation_penalty, self.sentence_penalty, 0]
        )
        return positions, penalty_by_type[split_types[positions]]


def find_optimal_splits(
    positions: Sequence[int],
    penalties: Sequence[int],
    length: int,
    short_lengths: Sequence[int] = (),
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    A sequence is padded to ``length`` unless it has one of the ``short_lengths``, which are chosen
    only when cheaper. Adjacent positions must be at most ``length`` apart. Ties resolve to the
    later split.
    """
    cost = [0] * len(positions)
    previous = [0] * len(positions)
    queue = deque([0])
    unpadded_spans = (
        _spans(np.array(positions), short_lengths) if len(short_lengths) else iter(())
    )
    start, end = next(unpadded_spans, (0, 0))
    for i in range(1, len(positions)):
        while positions[i] - positions[queue[0]] > length:
            queue.popleft()
        previous[i], min_cost = queue[0], cost[queue[0]] + length
        while end == i:
            if (
                unpadded_cost := cost[start] + positions[i] - positions[start]
            ) < min_cost:
                previous[i], min_cost = start, unpadded_cost
            start, end = next(unpadded_spans, (0, 0))
        cost[i] = min_cost + penalties[i]
        while cost[queue[-1]] >= cost[i]:
            queue.pop()
        queue.append(i)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[i] for i in reversed(path)]


def _spans(positions: np.ndarray, lengths: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Return index pairs of positions one of ``lengths`` apart, sorted by end, longest first."""
    sizes = np.sort(lengths)[::-1]
    index_by_position = np.full(positions[-1] + sizes[0] + 1, -1, np.int32)
    index_by_position[positions] = np.arange(len(positions))
    # Spans starting before the first token wrap around to the unused end of the lookup table.
    starts = index_by_position[positions[:, None] - sizes]
    return zip(starts[starts >= 0].tolist(), np.nonzero(starts >= 0)[0].tolist())


class _Sentences:
    """Detects sentence boundaries in token ids: a newline, or a terminator followed by a space."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        suffix = vocabulary.word_suffix
        tokens = [
            vocabulary.bytes_of((t or "").removesuffix(suffix))
            for t in vocabulary.tokens
        ]
        self._closes = np.array(
            [token.endswith((b"\n", *_FULL_WIDTH_TERMINATORS)) for token in tokens]
        )
        self._stops = np.array(
            [
                token.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)
                for token in tokens
            ]
        )
        self._spaced = np.array(
            [bool(suffix) or token.startswith(b" ") for token in tokens]
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of every sentence except the last."""
        candidates = np.flatnonzero((self._closes | self._stops)[ids[:-1]])
        return (
            candidates[
                self._closes[ids[candidates]] | self._spaced[ids[candidates + 1]]
            ]
            + 1
        )


@lru_cache(maxsize=2)
def _get_sentence_splitter(vocabulary: Vocabulary) -> _Sentences:
    return _Sentences(vocabulary)
