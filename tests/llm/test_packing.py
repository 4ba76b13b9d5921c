import zlib
from itertools import combinations

import numpy as np
import pytest

from tabsift.llm import packing
from tabsift.llm.jobs import load_tokenizer, packed_pieces
from tabsift.llm.packing import SequencePacker, find_optimal_splits

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(library_tokenizer):
    return library_tokenizer(VOCABULARY_FILE)


def sort_and_validate_pieces(pieces, max_length):
    """Return pieces in sequence order, asserting they are contiguous and fit in ``max_length``."""
    pieces = pieces.toPandas().sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() <= max_length
    assert pieces.length.min() > 0
    return pieces


@pytest.mark.parametrize("short", [(), (1, 2, 4, 8)])
@pytest.mark.parametrize("seed", range(20))
def test_splits_minimize_cost(seed, short):
    rng = np.random.default_rng(seed)
    offsets = [0, *rng.integers(1, 9, 10).cumsum().tolist()]
    penalties = dict(zip(offsets, [0, *rng.choice([0, 3, 20], 9).tolist(), 0]))

    def compute_cost(splits):
        padding = np.where(np.isin(np.diff(splits), short), 0, 12 - np.diff(splits))
        return (
            padding.sum() + sum(map(penalties.get, splits))
            if padding.min() >= 0
            else np.inf
        )

    candidates = (
        [0, *inner, offsets[-1]]
        for n in range(10)
        for inner in combinations(offsets[1:-1], n)
    )
    actual = find_optimal_splits(offsets, list(penalties.values()), 12, short)
    assert (actual[0], actual[-1], compute_cost(actual)) == (
        0,
        offsets[-1],
        min(map(compute_cost, candidates)),
    )


def test_packs_all_sample_tokens_in_order_with_little_padding(
    spark, corpus_dir, texts, library
):
    pieces = sort_and_validate_pieces(packed_pieces(spark, corpus_dir), 1024)
    assert pieces.doc_id.is_monotonic_increasing and set(pieces.doc_id) == texts.keys()
    for doc_id, doc_pieces in pieces.groupby("doc_id"):
        token_ids = np.array([*library.encode(texts[doc_id]).ids, 0], "<u4")
        chunks = np.split(token_ids, doc_pieces.start[1:])
        assert list(doc_pieces.length) == list(map(len, chunks)) and set(
            doc_pieces.doc_tokens
        ) == {len(token_ids)}
        assert list(doc_pieces.ids_crc32) == list(map(zlib.crc32, chunks))
    assert pieces.length.sum() > 0.97 * 1024 * pieces.sequence_id.nunique()


def test_short_sequences_reduce_padding_and_preserve_tokens(
    numbered, tokenizer, texts, library
):
    texts = list(texts.values())
    expected = [token for text in texts for token in [*library.encode(text).ids, 0]]
    padding = {}
    for allow_short in (False, True):
        pieces = sort_and_validate_pieces(
            SequencePacker(short_sequences=allow_short).pack(
                numbered(texts), tokenizer
            ),
            1024,
        )
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == expected
        sizes = pieces.groupby("sequence_id").length.sum()
        padding[allow_short] = sum(
            1024 - size for size in sizes if size.bit_count() > 1
        )
    assert padding[True] < padding[False]


def test_packing_is_independent_of_partitioning(numbered, tokenizer):
    texts = [f"Sentence number {n} ends here. " * (n % 23) for n in range(300)]
    docs = numbered(texts)
    packer = SequencePacker(length=128, range_bytes=20_000)
    coalesced, repartitioned = (
        sort_and_validate_pieces(packer.pack(df, tokenizer), 128)
        for df in (docs.coalesce(1), docs.repartition(5, "text"))
    )
    assert coalesced.values.tolist() == repartitioned.values.tolist()
    assert coalesced.doc_id.is_monotonic_increasing
    assert (coalesced.sequence_id.diff() > 1).sum() == len(
        " ".join(texts)
    ) // packer.range_bytes


def test_packing_is_independent_of_arrow_batch_size(
    spark, numbered, tokenizer, library
):
    texts = [f"Sentence number {n} ends here. " * (n % 23) for n in range(1_500)]
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    results = []
    for batch_size in ("7", "10000"):
        spark.conf.set(conf_key, batch_size)
        try:
            results.append(
                sort_and_validate_pieces(
                    SequencePacker(length=32).pack(numbered(texts), tokenizer), 32
                )
            )
        finally:
            spark.conf.unset(conf_key)
    small_batch, large_batch = results
    assert small_batch.values.tolist() == large_batch.values.tolist()
    assert small_batch.sequence_id.nunique() > 3 * packing.PLANNED_SEQUENCES
    expected = [token for text in texts for token in [*library.encode(text).ids, 0]]
    assert np.frombuffer(b"".join(small_batch.ids), "<u4").tolist() == expected
    assert (
        small_batch.groupby("doc_id").length.cumsum()
        == small_batch.start + small_batch.length
    ).all()


def test_splits_at_sentence_boundaries(numbered, tokenizer, library):
    texts = [f"It costs 3.5 of {n} coins. Is it so? " * n + "Yes." for n in range(30)]
    pieces = sort_and_validate_pieces(
        SequencePacker(length=128).pack(numbered(texts), tokenizer), 128
    )
    last_tokens = {
        library.decode([int(np.frombuffer(ids, "<u4")[-1])]) for ids in pieces.ids
    }
    assert len(pieces) > len(texts) and last_tokens <= {".", "?", library.decode([0])}


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 1, 2, to_bytes(2, 3)),
        (0, 0, 1, to_bytes(1)),
        (1, 0, 4, to_bytes(4, 5, 6, 7)),
    ]
    pieces = frame("sequence_id bigint, offset bigint, length bigint, ids binary", rows)
    actual = sorted(SequencePacker(length=6).sequences(pieces, pad_id=9).collect())
    assert actual == [(0, 3, to_bytes(1, 2, 3, 9, 9, 9)), (1, 4, to_bytes(4, 5, 6, 7))]
