"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

Match weights are summed, excluding matches inside an exception phrase, and divided by the length
of the text. Scoring requires no shuffle. The lexicon can be written by hand or extended from
labelled documents in any language.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Self

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    log,
    sequence,
    xxhash64,
)

from tabsift.functions.sqltext import as_column
from tabsift.llm.folding import (
    WORD_BOUNDARY_CHARS,
    extract_folded_words,
    expand_symbol_variants,
    normalize_for_search,
    to_skeleton,
    matches_term,
)
from tabsift.llm.rows import sample_by_hash, sanitize_text
from tabsift.llm.simhash import find_near_duplicate_groups
from tabsift.llm.tasks import map_values
from tabsift.sources.models import Storable
from tabsift.workspace import materialize

# Seed lexicon of common English abusive terms. A trailing "*" matches any suffix.
ENGLISH_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "cretin*": 1.0,
    "dumbass*": 1.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 3.0,
    "moron": 1.0,
    "morons": 1.0,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shut up": 0.5,
    "stupid": 0.6,
}
# Allowlist of harmless phrases that contain otherwise abusive words.
ENGLISH_EXCEPTIONS = [
    "bastard sword*",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
]

# Added to every word count so that a single match does not dominate a very short text.
_SMOOTHING_WORDS = 20
_STEM_LENGTHS = (5, 8)
_NEAR_DUPLICATE_BITS = 6
# Toxic-to-clean likelihood ratios a term needs to be learned and to reach weight 1, respectively.
_LEAST_RATIO, _FULL_RATIO = 20.0, 400.0


@dataclass(frozen=True)
class Lexicon(Storable):
    """Weighted terms, exception phrases, and the density (weight per word) that scores 0.5."""

    terms: dict[str, float] = field(default_factory=ENGLISH_TERMS.copy)
    exceptions: list[str] = field(default_factory=ENGLISH_EXCEPTIONS.copy)
    midpoint: float = 0.005

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` in [0, 1), ``density`` and ``n_matches`` for the full text.

        Null or empty text scores 0. If several terms start at the same word, only the highest
        weight counts. Terms and exceptions never match across sentence boundaries.
        """
        return_type = "struct<score: double, density: double, n_matches: int>"
        return map_values(
            sanitize_text(text), lambda: _TermMatcher(self).assess, return_type
        )

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, including duplicates.

        All columns are preserved, regardless of name. Empty input produces empty output.
        """
        return docs.filter(self.assess(text)["score"] < threshold)

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        examples_per_class: int = 20_000,
    ) -> Self:
        """Return a copy extended with words and stems that predict label 1, with a fitted midpoint.

        Trains on at most ``examples_per_class`` documents per label, sampled by key hash. Null keys
        and labels are ignored, exact and near duplicates count once, and a key with both labels is
        treated as toxic. Returns the lexicon unchanged if either class has no examples.
        """
        examples = _sample_training_examples(
            docs.select(as_column(key).alias("key"), sanitize_text(text).alias("text")),
            labels.select(as_column(key).alias("key"), as_column(label).alias("label")),
            examples_per_class,
        )
        learned_terms = _find_discriminative_terms(examples)
        if learned_terms is None:
            return self
        lexicon = replace(self, terms=self.terms | learned_terms)
        scored = examples.select(
            "toxic", lexicon.assess("text")["density"].alias("density")
        )
        return replace(lexicon, midpoint=_find_best_threshold(scored) or self.midpoint)


class _TermMatcher:
    """Matches all terms and exceptions with a single automaton. Exceptions have weight None."""

    def __init__(self, lexicon: Lexicon) -> None:
        entries = defaultdict(list)
        for phrase, weight in [
            *lexicon.terms.items(),
            *dict.fromkeys(lexicon.exceptions).items(),
        ]:
            if term := " ".join(extract_folded_words(phrase)):
                entries[to_skeleton(term)].append((term, phrase.endswith("*"), weight))
        self._automaton = ahocorasick.Automaton()
        self._midpoint = lexicon.midpoint
        for pattern, candidates in entries.items():
            self._automaton.add_word(pattern, candidates)
        self._automaton.make_automaton()

    def assess(self, text: str) -> tuple[float, float, int]:
        normalized = normalize_for_search(text)
        weights = self._weights(normalized) if len(self._automaton) else []
        n_words = normalized.count(" ") - 1 - normalized.count(".")
        density = sum(weights) / (n_words + _SMOOTHING_WORDS)
        return density**2 / (density**2 + self._midpoint**2), density, len(weights)

    def _weights(self, normalized: str) -> list[float]:
        matches = []
        exception_mask = bytearray(len(normalized))
        for start, end, weight in self._matches(normalized):
            if weight is None:
                exception_mask[start:end] = b"\1" * (end - start)
            else:
                matches.append((start, end, weight))
        max_weight_by_start = defaultdict(float)
        for start, end, weight in matches:
            if not all(exception_mask[start:end]):
                max_weight_by_start[start] = max(max_weight_by_start[start], weight)
        return list(max_weight_by_start.values())

    def _matches(self, normalized: str) -> Iterator[tuple[int, int, float | None]]:
        for variant in expand_symbol_variants(normalized):
            for last_index, candidates in self._automaton.iter(to_skeleton(variant)):
                for term, is_stem, weight in candidates:
                    start = last_index + 1 - len(term)
                    end = last_index + 1
                    starts_word = normalized[start - 1] in WORD_BOUNDARY_CHARS
                    ends_word = normalized[end] in WORD_BOUNDARY_CHARS
                    if (
                        starts_word
                        and (ends_word or is_stem)
                        and matches_term(variant[start:end], term)
                    ):
                        yield start, end, weight


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample and normalize texts, keeping one per label in each near-duplicate group."""
    key_labels = materialize(
        labels.dropna().groupBy("key").agg(expr("max(int(label)) = 1 AS toxic"))
    )
    toxic, clean = (
        sample_by_hash(key_labels.filter(predicate), xxhash64("key"), per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    sample = (
        docs.join(broadcast(toxic.union(clean)), "key")
        .select("toxic", "text")
        .distinct()
    )
    normalized = map_values(
        col("text"), lambda: lambda text: " ".join(extract_folded_words(text)), "string"
    )
    sample_with_ids = sample.withColumn("id", xxhash64("toxic", "text"))
    sample = materialize(sample_with_ids.withColumn("text", normalized))
    groups = find_near_duplicate_groups(sample, "id", max_distance=_NEAR_DUPLICATE_BITS)
    representatives = (
        groups.join(sample, "id")
        .groupBy("toxic", "component_id")
        .agg(F.min("id").alias("id"))
    )
    return sample.join(broadcast(materialize(representatives.select("id"))), "id")


def _find_discriminative_terms(examples: DataFrame) -> dict[str, float] | None:
    """Weight the words and stems overrepresented in toxic text, correcting for multiple testing."""
    word_counts = materialize(
        examples.selectExpr(
            "toxic", "explode(array_distinct(split(text, ' '))) AS term"
        )
        .groupBy("term")
        .agg(
            expr("count_if(toxic) AS in_toxic"), expr("count_if(NOT toxic) AS in_clean")
        )
    )
    totals = word_counts.selectExpr("count(1)", "sum(in_toxic)", "sum(in_clean)")
    n_words, n_toxic, n_clean = totals.first()
    if not n_toxic or not n_clean:
        return None
    stem_counts = (
        word_counts.withColumn("n", explode(sequence(*map(lit, _STEM_LENGTHS))))
        .filter("n <= length(term)")
        .groupBy(expr("left(term, n) || '*' AS term"))
        .agg(
            F.sum("in_toxic"),
            F.sum("in_clean"),
            expr("count_if(in_toxic > 0) AS forms"),
        )
        .filter("forms >= 3")
        .drop("forms")
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (n_toxic + n_clean)
    log_likelihood_ratio = sum(
        coalesce(count * log(count / total / pooled_rate), lit(0))
        for count, total in ((in_toxic, n_toxic), (in_clean, n_clean))
    )
    ratio = in_toxic / n_toxic / ((in_clean + 0.5) / n_clean)
    significant = word_counts.union(stem_counts).filter(
        (ratio >= _LEAST_RATIO) & (log_likelihood_ratio >= math.log(n_words))
    )
    return dict(
        significant.select("term", least(log(_FULL_RATIO, ratio), lit(1))).collect()
    )


def _find_best_threshold(scored: DataFrame) -> float | None:
    """Return the midpoint of adjacent observed densities that misclassifies the fewest examples."""
    density_bin = F.round(least("density", lit(1)), 5)
    bin_counts = sorted(
        scored.groupBy(density_bin).agg(expr("sum(IF(toxic, 1, -1))")).collect()
    )
    if len(bin_counts) < 2:
        return None
    densities, net_toxic_counts = np.array(bin_counts).T
    best_index = np.lexsort((-np.diff(densities), net_toxic_counts.cumsum()[:-1]))[0]
    return float(densities[best_index : best_index + 2].mean())
