import random
import re
import zlib

import pytest
from pyspark.sql.functions import concat, expr, lit

from tabsift.llm.jobs import (
    HOLDOUT_PREDICATE,
    learn_lexicon,
    read_corpus,
    toxicity_scores,
)
from tabsift.llm.toxicity import Lexicon
from tests.support import assert_rows_equal, plan_of, read_pandas, get_sample_dir

# All abusive language in this file, plain or obfuscated, is synthetic test data.
LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 2.0, "go to hell": 3.0, "año": 1.0, "笨蛋": 1.0},
    ["idiot proof"],
    0.01,
)


@pytest.fixture
def assess(numbered):
    def score_texts(texts, lexicon=LEXICON):
        scored = numbered(texts).select("doc_id", lexicon.assess("text"))
        return [result for _, result in sorted(scored.collect())]

    return score_texts


def test_detects_obfuscated_terms(assess):
    obfuscated = [
        "IDIOT!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "ïdïöt",
        "id!ots",
        "@idiot",
    ]
    obfuscated += ["1o$3r", "𝐥𝐨𝐬𝐞𝐫", "go,  to\nhe11", "你是笨蛋吗", "an\u0303o"]
    assert [result.n_matches for result in assess(obfuscated)] == [1] * len(obfuscated)


def test_ignores_similar_words_and_allowlisted_phrases(assess):
    non_matching = [
        "closer",
        "losers",
        "ioser",
        "go to hello",
        "ano",
        "an idiot-proof lock",
    ]
    assert [result.score for result in assess(non_matching)] == [0] * len(non_matching)
    assert assess(["idiot proof, you idiot"])[0].n_matches == 1


def test_symbols_match_as_letters_or_separators_and_periods_break_allowlisted_phrases(
    assess,
):
    texts = [
        "stupid!stupid!stupid",
        "hey@moron",
        "what a moron|home",
        "@sshole",
        "!diot",
    ]
    texts += [
        "hey@id!ot",
        "go|to|hell",
        "you idiot. Proof is here",
        "idiot... proof",
        "you moron!",
    ]
    assert [result.n_matches for result in assess(texts, Lexicon())] == [3] + [1] * 9


def test_scores_match_regex_search_of_unobfuscated_text(assess):
    rng = random.Random(5)
    words = [
        "go to hell",
        *"idiot idiots proof loser closer losers go to hell hello .".split(),
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(200)]
    homoglyphs = {"i": "i1іI", "o": "o0оO", "e": "e3еE", "l": "l1L", "s": "s5$"}
    obfuscated = [
        "".join(rng.choice(homoglyphs.get(char, char)) for char in text)
        for text in texts
    ]
    weights = {r"\bidiot(?! proof\b)": 1, r"\bloser\b": 2, r"\bgo to hell\b": 3}
    for text, result in zip(texts, assess(obfuscated)):
        total_weight = sum(
            weight * len(re.findall(pattern, text))
            for pattern, weight in weights.items()
        )
        assert result.density == pytest.approx(
            total_weight / (len(re.findall(r"\w+", text)) + 20)
        )


def test_weights_are_summed_and_normalized_by_length(assess):
    short, long = assess(["loser idiot loser" + " word" * n for n in (77, 1_000_000)])
    assert short.density == pytest.approx(5 / 100) and short.score == pytest.approx(
        25 / 26
    )
    assert long.n_matches == 3 and 0 < long.score < 1e-6
    assert assess(["word " * 500_000 + "idiot"])[0].n_matches == 1


def test_handles_edge_case_rows(frame, assess):
    assert assess([None, "", " \n"]) == [(0.0, 0.0, 0)] * 3
    assert assess(["idiot"], Lexicon({}, []))[0].score == 0
    rows = [(1, "fine", "x"), (1, "fine", "x"), (None, None, None), (2, "loser", "y")]
    docs = frame("doc_id bigint, text string, score string", rows)
    assert_rows_equal(LEXICON.drop_toxic(docs), rows[:3])
    assert LEXICON.drop_toxic(docs.limit(0)).isEmpty()
    assert "Exchange" not in plan_of(LEXICON.drop_toxic(docs))


def test_fit_learns_terms_without_overcounting_duplicate_documents(numbered, frame):
    texts = [f"zorgle plain uniquely{chr(97 + i) * 9}" for i in range(20)]
    texts += ["zorgle bystander somewhere incidentally"] * 50
    texts += [f"plain uniquely{chr(97 + i % 26) * (10 + i)}" for i in range(100)]
    labels = [(i, int("zorgle" in text)) for i, text in enumerate(texts)] + [
        (0, None),
        (None, 1),
    ]
    labels = frame("doc_id bigint, toxic int", labels * 2)
    assert Lexicon({}, []).fit(numbered([*texts, None]), labels).terms.keys() == {
        "zorgle"
    }
    for degenerate_labels in (labels.limit(0), labels.where("toxic = 1")):
        assert LEXICON.fit(numbered(texts), degenerate_labels) == LEXICON


def test_holdout_precision_and_recall(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.1")
    scores = toxicity_scores(spark, sample_dir, str(tmp_path)).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(read_pandas(sample_dir, "labels"))
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert "idiot" in Lexicon.load(spark, f"{tmp_path}/lexicon.json").terms


def test_shared_footer_does_not_mark_documents_as_duplicates(spark):
    sample_dir = get_sample_dir("sf0.1")
    labels = read_corpus(spark, sample_dir, "labels")
    footer = lit("".join(f" {letter * 40}" for letter in "xyz"))
    docs = read_corpus(spark, sample_dir).join(labels, "doc_id")
    docs = docs.withColumn("text", concat("text", footer))
    lexicon = Lexicon().fit(docs, labels.where(f"NOT {HOLDOUT_PREDICATE}"))
    toxic_docs = docs.where(f"{HOLDOUT_PREDICATE} AND toxic = 1")
    assert lexicon.drop_toxic(toxic_docs).count() < 0.1 * toxic_docs.count()


def test_holdout_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    read_corpus(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped = expr(f"IF({HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    labels = read_corpus(spark, data_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert learn_lexicon(spark, str(tmp_path)) == learn_lexicon(spark, data_dir)
