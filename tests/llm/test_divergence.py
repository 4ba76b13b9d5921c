import random

import pytest

from tabsift.catalog import render_duckdb_sql
from tabsift.llm import divergence
from tabsift.llm.divergence import compute_source_divergence
from tabsift.llm.iceberg import find_frequent_terms
from tabsift.llm.jobs import source_divergence_audit
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows_equal

DOCUMENTS_SCHEMA = "text string, lang string, source string"


@pytest.fixture(scope="module")
def generated():
    """Generate documents whose terms are prefixes of each other.

    The terms include multi-byte characters that span the prefix boundaries.
    """
    rng = random.Random(3)
    stems = ["".join(rng.choices("abÉ木", k=40)) for _ in range(12)]
    terms = [
        stem[:length]
        for stem in stems
        for length in (1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 40)
    ]
    terms += ["a" * length for length in range(3, 34)]
    sources = ["hot"] * 5 + [f"source {i}" for i in range(9)]
    return [
        (
            " ".join(rng.choices(terms, k=rng.randrange(12))),
            rng.choice("xy"),
            rng.choice(sources),
        )
        for _ in range(300)
    ]


def test_prefix_with_low_document_frequency_is_not_extended(frame, written):
    rare_terms_text = " ".join(f"junk{letter * 500}" for letter in "abcdefgh")
    rows = [("the", "x", "a")] * 3 + [(rare_terms_text, "x", "a")]
    find_frequent_terms(
        frame(DOCUMENTS_SCHEMA, rows), "lang", "source", min_documents=3
    )
    [prefix_counts] = [
        df for df in written.values() if df.columns == ["corpus", "prefix", "n"]
    ]
    assert_rows_equal(prefix_counts, [("x", b"the", 3)])


def test_handles_edge_case_rows(frame):
    rows = [("Tie1tied_TIES", "en", "a")] * 3 + [
        ("tie " * 200_000 + "x" * 5_000, "en", None)
    ] * 2
    rows += [
        (None, "en", "silent"),
        ("", "en", ""),
        ("once", None, "a"),
        ("only", "", "b"),
    ]
    rows += [("alone alone", "fr", "a")] * 2
    docs = frame(DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "1 AS term", "2 AS corpus", "3 AS count"
    )
    audit = compute_source_divergence(docs, min_documents=2)
    assert_rows_equal(audit, brute_force.source_divergence(rows, 2))
    assert_rows_equal(
        audit.filter("lang = ''"), [("", a, "pair", b, 0, 1) for a, b in ("ab", "ba")]
    )
    assert compute_source_divergence(docs.limit(0)).isEmpty()


def test_probabilities_are_exact_for_large_counts(frame):
    count, total = 10**15 + 1, 3 * 10**15
    counts_df = frame("count long, total long, n_terms long", [(count, total, 5)])
    result = counts_df.select(divergence._smoothed_probability("count", "total", 2))
    assert_rows_equal(result, [(1 + 10**9 * (count + 2) // (total + 10),)])


def test_audit_matches_duckdb_on_sample_data(spark, corpus_dir):
    audit = source_divergence_audit(spark, corpus_dir)
    assert_matches_sql(audit, corpus_dir, render_duckdb_sql("source_divergence_audit"))
