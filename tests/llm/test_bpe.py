import hashlib
import json
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsift.llm import recent_unicode
from tabsift.llm.bpe import Vocabulary
from tabsift.llm.jobs import load_tokenizer, token_digests
from tabsift.llm.pair_merging import MergeTable
from tests.support import assert_rows_equal, plan_of

# Synthetic edge cases on which tokenizers tend to disagree.
EDGE_CASE_TEXTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u200b\u205f\u3000\0",
    *[
        "ΟΔΟΣ",
        "İ",
        "ẞ",
        "e\u0301",
        "é",
        "'s",
        "'LL",
        "12",
        "½",
        "!?",
        "😀",
        "漢字",
        "a",
        "aa",
        "the",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"],
    *[".", ",", "...", "z.\nZ", "\n\nA", "@.", "{,", ".\u0301"],
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.characters(max_codepoint=0x52F)
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, spark, library_tokenizer):
    return load_tokenizer(spark, request.param), library_tokenizer(request.param)


def round_trip_with_library(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("n_words", [3, 400])
def test_merges_leftmost_lowest_rank_pair_first(n_words):
    merges = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (0, 1, 5),
        (2, 3, 6),
        (3, 1, 7),
        (4, 0, 8),
    ]

    def merge_brute_force(word):
        while candidates := [
            (rank, pos)
            for pos, token_pair in enumerate(pairwise(word))
            for rank, merge in enumerate(merges)
            if merge[:2] == token_pair
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [merges[rank][2]]
        return word

    rng = np.random.default_rng(n_words)
    words = [rng.integers(2, size=size) for size in rng.integers(40, size=n_words)]
    ids, offsets = MergeTable(merges).merge(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        merge_brute_force(w.tolist()) for w in words
    ]


def test_recent_unicode_characters_match_library(pair):
    tokenizer, library = pair
    chars = [
        char
        for char in map(chr, range(0x34000))
        if unicodedata.combining(char) or recent_unicode.has_recent_characters(char)
    ]
    texts = [f"a{char}\u0301\u0334 B{char}1{char}!" for char in chars] + [
        "\U00011935\U00011930"
    ]
    result = tokenizer.vocabulary().encode(pa.array(texts)).to_pylist()
    assert result == [round_trip_with_library(library, text)[0] for text in texts]


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY))
def test_arbitrary_texts_match_library(pair, texts):
    tokenizer, library = pair
    result = tokenizer.vocabulary().round_trip(
        pa.array(["before", *texts], pa.string())[1:]
    )
    expected = [round_trip_with_library(library, text) for text in texts]
    assert [tuple(row.values()) for row in result.to_pylist()] == expected


def test_edge_case_rows_match_library(pair, numbered):
    tokenizer, library = pair
    texts = [
        None,
        "",
        "".join(EDGE_CASE_TEXTS),
        "ab" * 20_000,
        "many words. " * 30_000,
        "same",
        "same",
    ]
    encoded = numbered(texts).select("doc_id", tokenizer.encode("text").alias("ids"))
    result = encoded.select("*", tokenizer.decode("ids"))
    assert_rows_equal(
        result,
        [
            (doc_id, *round_trip_with_library(library, text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert numbered([]).select(tokenizer.encode("text")).isEmpty()


def test_unknown_and_null_ids_are_skipped(pair, frame):
    tokenizer, library = pair
    ids = frame("ids array<int>", [([500, None, -1, 10**6, 158],), (None,)])
    assert_rows_equal(
        ids.select(tokenizer.decode("ids")), [(library.decode([500, 158]),), ("",)]
    )


def test_rejects_unsupported_normalizer(pair):
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(
            json.loads(pair[1].to_str()) | {"normalizer": {"type": "StripAccents"}}
        )


def test_token_digests_match_library_without_shuffle(
    spark, corpus_dir, texts, library_tokenizer
):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    library = library_tokenizer("word_bpe_49k.json")
    expected = []
    for doc_id, text in texts.items():
        ids, decoded = round_trip_with_library(library, text)
        expected.append(
            (
                doc_id,
                len(ids),
                compute_digest(" ".join(map(str, ids))),
                compute_digest(decoded),
            )
        )
    digests = token_digests(spark, corpus_dir)
    assert "Exchange" not in plan_of(digests)
    assert_rows_equal(digests, expected)
