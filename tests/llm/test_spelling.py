import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabsift.llm import spelling
from tabsift.llm.bit_slices import find_one_edit_pairs
from tabsift.llm.jobs import spelling_variants
from tabsift.llm.spelling import group_variants, extract_words
from tests.llm import brute_force
from tests.support import assert_rows_equal, read_pandas


@given(
    st.sets(
        st.tuples(st.integers(0, 2), st.text("abc", min_size=3, max_size=4)), min_size=1
    )
)
def test_index_finds_each_one_edit_pair_once_per_block(entries):
    blocks, words = zip(*sorted(entries))
    code_points = np.array(
        [[ord(char) for char in word.ljust(4, "a")] for word in words]
    )
    is_longer = np.array([len(word) == 4 for word in words])
    left, right = find_one_edit_pairs(
        code_points, is_longer, np.array(blocks), np.ones(len(words), bool)
    )

    def is_one_edit_apart(i, j):
        if len(words[j]) == 3:
            return i < j and sum(x != y for x, y in zip(words[i], words[j])) == 1
        return any(words[j][:pos] + words[j][pos + 1 :] == words[i] for pos in range(4))

    pairs = product(np.flatnonzero(~is_longer), range(len(words)))
    expected = [
        (i, j) for i, j in pairs if blocks[i] == blocks[j] and is_one_edit_apart(i, j)
    ]
    assert sorted(zip(left, right)) == expected


def test_common_prefix_does_not_create_oversized_blocks(frame, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 100)
    words = [
        ("commonstart" + "".join(suffix), 3) for suffix in product("abcdefgh", repeat=4)
    ]
    blocks = spelling._blocks(frame("word string, n long", words))
    assert blocks.selectExpr("max(size(members))").first()[0] <= 100


def test_resolves_variants_to_root_and_breaks_ties_by_code_point(frame):
    chain = {"b" * i + "a" * (9 - i): 3 * 2**i for i in range(10)}
    counts = chain | {"house": 3, "zouse": 6, "éouse": 6, "horse": 5}
    groups = group_variants(
        frame("word string", [w for w, n in counts.items() for _ in range(n)])
    )
    row_by_word = {row.word: row for row in groups.collect()}
    assert {row_by_word[word].root for word in chain} == {"b" * 9}
    assert tuple(row_by_word["house"]) == ("house", "zouse", "zouse", 3, 3, 6)
    assert tuple(row_by_word["horse"]) == ("horse", None, "horse", 5, 1, None)


def test_handles_edge_case_rows(frame):
    long_word = "ab" * 10_000
    words = frame(
        "word string",
        [None, "", "tiny", long_word] * 3 + [long_word + "c"] * 6 + ["twice"] * 2,
    )
    words = words.selectExpr(
        "*", *[f"1 AS {name}" for name in ("n", "size", "form", "block")]
    )
    expected = [
        (long_word, long_word + "c", long_word + "c", 3, 1, 6),
        (long_word + "c", None, long_word + "c", 6, 1, None),
    ]
    assert_rows_equal(group_variants(words), expected)
    assert group_variants(words.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        group_variants(words, dominance=1)


def test_extracts_latin_script_words_and_lowercases_only_ascii(numbered):
    actual = (
        numbered(["ÉCOLE d'Été2x×y Ωz", None, ""])
        .select(extract_words("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [["École", "d", "Été", "x×y", "z"], [], []]


def test_sample_variants_match_brute_force(spark, data_dir):
    text = " ".join(read_pandas(data_dir, "documents").text)
    words = re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    assert_rows_equal(
        spelling_variants(spark, data_dir), brute_force.group_spelling_variants(words)
    )
