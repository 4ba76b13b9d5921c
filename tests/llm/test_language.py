import numpy as np
import pytest

from tabsift.llm import language
from tabsift.llm.jobs import HOLDOUT_PREDICATE, corpus_languages
from tabsift.llm.language import (
    LanguageModel,
    extract_declared_language,
    extract_visible_text,
)
from tests.support import assert_rows_equal, read_pandas

PAGES_SCHEMA = "id int, text string, declared string, url string"
# Synthetic vocabulary: one word unique to each language and one shared by both.
GERMAN = "a" * 40
FRENCH = "b" * 40
SHARED = "c" * 40


@pytest.fixture(scope="module")
def model(frame):
    rows = [("de", f"{GERMAN} {SHARED}"), ("fr", f"{FRENCH} {SHARED}")]
    rows += [(None, "zzzz"), ("de", None)]
    return LanguageModel.fit(frame("lang string, text string", rows))


def test_posteriors_match_reference_implementation(frame, model):
    rng = np.random.default_rng(7)
    log_probs = np.array(model.log_probabilities)
    texts = [" ".join(rng.choice(["aa", "bb", "cc"], 3)) for _ in range(80)]
    declared = rng.choice(["", "de", "fr", "it"], 80)
    host_labels = [
        rng.choice(labels, 80)
        for labels in (["x", "y"], ["one", "two"], ["com", "fr", "it"])
    ]
    text_probs = np.exp(
        [log_probs[:, language._hash_trigrams(text)].sum(axis=1) / 3 for text in texts]
    )
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    global_prior = (text_probs.sum(axis=0) + 1) / (len(text_probs) + 3)
    tag_counts = np.array(
        [text_probs[declared == tag].sum(axis=0) for tag in ("de", "fr", "it")]
    )
    tag_counts += 5 * (0.9 * np.eye(3) + 0.1 / 3)
    likelihoods = dict(zip(["de", "fr", "it"], tag_counts / tag_counts.sum(axis=0))) | {
        "": 1
    }

    rows = zip(range(80), texts, declared.tolist(), map(".".join, zip(*host_labels)))
    predictions = model.identify(
        frame(PAGES_SCHEMA, rows), ["id"], "text", "declared", "url", min_probability=0
    )
    for i, predicted, probability, _ in predictions.collect():
        tld_prior = {"fr": np.eye(3)[1], "it": np.eye(3)[2]}.get(
            host_labels[2][i], global_prior
        )
        prior = 0.8 * tld_prior + 0.2 * global_prior
        peer_mask = np.arange(80) != i
        for labels in reversed(host_labels):
            peer_mask &= labels == labels[i]
            prior = (text_probs[peer_mask].sum(axis=0) + 5 * prior) / (
                peer_mask.sum() + 5
            )
        joint = prior * likelihoods[declared[i]] * text_probs[i]
        assert predicted == ["de", "fr", "und"][joint.argmax()]
        assert probability == pytest.approx(joint.max() / joint.sum(), abs=1e-4)


def test_unseen_language_is_labelled_undetermined(documents):
    model = LanguageModel.fit(
        documents.where(f"NOT {HOLDOUT_PREDICATE} AND lang != 'es'")
    )
    predictions = model.identify(documents, ["lang"], address="source").toPandas()
    unknown = predictions[predictions.lang == "es"]
    known = predictions[predictions.lang != "es"]
    assert (unknown.language == "und").mean() > 0.98
    assert unknown[(unknown.language != "und") & (unknown.probability > 0.9)].empty
    assert (known.language == known.lang).mean() > 0.99


def test_small_training_sample_retains_rare_language(frame):
    rows = [("de", f"Wort {i}") for i in range(999)] + [("fr", "mot")]
    df = frame("lang string, text string", rows)
    assert LanguageModel.fit(df, sample_size=20).languages == ["de", "fr"]
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(df, max_languages=1)


def test_handles_edge_case_rows_and_ties(frame, model):
    texts = [None, "", "123 !?", "совсем другой язык", SHARED, f"{FRENCH} " * 300_000]
    df = frame("id int, text string", list(enumerate(texts))).selectExpr(
        "*", "0 AS language"
    )
    select_exprs = "id", "language", "round(probability, 3)", "text_language"
    predictions = model.identify(df, ["id", "language"]).selectExpr(*select_exprs[:3])
    assert_rows_equal(
        predictions,
        [*[(i, "und", 0.0) for i in range(4)], (4, "fr", 5 / 8), (5, "fr", 1.0)],
    )
    tie = model.identify(df.where("id = 4"), ["id"]).selectExpr(*select_exprs)
    assert_rows_equal(tie, [(4, "und", 0.5, "de")])
    assert model.identify(df.limit(0), ["id"]).isEmpty()
    untrained = LanguageModel.fit(frame("lang string, text string", []))
    assert {row.language for row in untrained.identify(df, ["id"]).collect()} == {"und"}


def test_filter_drops_undetermined_rows_and_corrects_labels(frame, model):
    rows = [(1, GERMAN, "fr", None)] * 2 + [
        (1, "42", "de", "s"),
        (None, FRENCH, None, "s"),
    ]
    docs = frame("doc_id bigint, text string, lang string, source string", rows)
    filtered = model.keep_identified(docs.selectExpr("*", "7 AS language"))
    assert_rows_equal(
        filtered, [(1, GERMAN, "de", None, 7)] * 2 + [(None, FRENCH, "fr", "s", 7)]
    )


def test_extracts_declared_language_and_visible_text_from_html(frame):
    expected_tags = {
        "<HTML dir=ltr LANG='de-AT'><script>a='</p>'</script>Wort&nbsp;<!-- <b>x -->": "de-AT",
        '<meta content="fr" http-equiv="Content-Language"><style>p{}</style>Wort<script>x': "fr",
        '<p lang="es">Wort': "",
    }
    df = frame("html string", list(expected_tags))
    extracted = df.select(
        "html", extract_declared_language("html"), extract_visible_text("html")
    )
    for html, tag, text in extracted.collect():
        assert (tag, text.strip()) == (expected_tags[html], "Wort")


def test_holdout_accuracy(documents):
    model = LanguageModel.fit(
        documents.where(f"NOT {HOLDOUT_PREDICATE}"), sample_size=300
    )
    predictions = model.identify(
        documents.where(HOLDOUT_PREDICATE), ["lang"], address="source"
    ).toPandas()
    assert (
        len(predictions) > 150
        and (predictions.lang == predictions.language).mean() > 0.99
    )


def test_assigns_language_to_all_documents_and_pages(spark, data_dir):
    predictions = corpus_languages(spark, data_dir).toPandas()
    docs, pages = (read_pandas(data_dir, name) for name in ("documents", "pages"))
    assert len(predictions) == len(docs) + len(pages)
    pages = pages.merge(predictions)
    assert (pages.language == pages.url.str.split("/").str[3]).mean() > 0.9
    held_out = docs.merge(predictions[predictions.held_out])
    assert (held_out.language == held_out.lang).mean() > 0.95
