import re

import numpy as np
import pytest
import xxhash

from tabsift.llm import simhash
from tabsift.llm.groups import assign_component_ids
from tabsift.llm.jobs import simhash_groups
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows_equal, read_pandas


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def test_fingerprints_match_reference_for_edge_case_texts(numbered):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "É é\xa0x\x1cy Z",
        "a b c d",
        "a b " * 40_000,
    ]
    actual = sorted(
        numbered(texts).select("doc_id", simhash.fingerprint("text")).collect()
    )
    assert [value % 2**64 for _, value in actual] == list(map(plain_fingerprint, texts))


def test_sample_groups_match_brute_force(spark, data_dir):
    docs = read_pandas(data_dir, "documents")
    fingerprints = list(map(plain_fingerprint, docs.text))
    components = find_connected_components(
        docs.doc_id, find_close_pairs(fingerprints, 2)
    )
    expected = zip(docs.doc_id, (f"{value:016x}" for value in fingerprints), components)
    assert len(set(components)) < len(docs)
    assert_rows_equal(simhash_groups(spark, data_dir), list(expected))


@pytest.mark.parametrize("distance, bucket_size", [(2, 16), (3, 1_024), (0, 16)])
def test_skewed_buckets_preserve_connected_components(
    frame, monkeypatch, distance, bucket_size
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = np.random.default_rng(3)
    bit_masks = np.uint64(1) << rng.integers(64, size=(900, 3)).astype(np.uint64)
    cluster = np.bitwise_xor.reduce(bit_masks, axis=1)
    chain = ~np.bitwise_xor.accumulate(bit_masks[:60, 0])
    fingerprints = np.unique(np.r_[cluster, chain[::2]])
    node_ids = fingerprints.view(np.int64).tolist()
    nodes = frame("node bigint", node_ids).selectExpr("node", "node AS first_id")
    component_by_node = dict(
        assign_component_ids(
            nodes, simhash.find_hamming_links(nodes, distance)
        ).collect()
    )
    expected = find_connected_components(
        node_ids, find_close_pairs(fingerprints, distance)
    )
    assert [component_by_node.get(node_id, node_id) for node_id in node_ids] == expected


def test_handles_edge_case_rows(frame):
    docs = frame(
        "doc_id bigint, text string", [(5, "a"), (5, "a"), (None, "a"), (None, "b")]
    )
    groups = simhash.find_near_duplicate_groups(
        docs.selectExpr("*", "0 AS fingerprint")
    )
    assert_rows_equal(
        groups.drop("fingerprint"), [(5, 5), (5, 5), (None, 5), (None, None)]
    )
    assert simhash.find_near_duplicate_groups(docs.limit(0)).isEmpty()
