"""Language identification that combines text, declared language and URL using Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | address)

The text model is naive Bayes over hashed byte trigrams. The other two factors are estimated from
its predictions over the whole corpus: the confusion matrix of declared and predicted languages,
and the language distribution of each host, domain and top-level domain (TLD). Each level's counts
are smoothed towards its parent level and exclude the row being scored (leave-one-out).

An extra class represents all unseen languages. Its trigram distribution is an equal mixture of the
known languages' average and a uniform distribution. Language tags and TLDs of unseen languages
count as evidence for it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    explode_outer,
    expr,
    get,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tabsift.functions.sqltext import as_column
from tabsift.llm.rows import join_by_row_key, row_key, sanitize_text
from tabsift.llm.tasks import Batches, map_batches, map_values, iter_slices
from tabsift.llm.urls import extract_host
from tabsift.operators.joins import lookup_join
from tabsift.sources.models import Storable
from tabsift.workspace import materialize

UNDETERMINED = "und"

# Country-code TLDs in which each language is dominant.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Registered domain: one label plus the TLD or a second-level suffix such as "co.uk".
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

_BUCKET_BITS = 16
_TRIGRAMS_PER_BATCH = 2**16
# Pseudocount, in rows, given to the parent level when smoothing a level's distribution.
_PRIOR_ROWS = 5.0
_DOMINANT_LANGUAGE_SHARE = 0.8
# Fraction of a known language's text that may be names, quotations or other foreign content.
_FOREIGN_SHARE = 0.1


@dataclass(frozen=True)
class LanguageModel(Storable):
    """Trigram bucket log probabilities per language, with a final row for unseen languages."""

    languages: list[str]
    log_probabilities: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        sample_size: int = 50_000,
        max_languages: int = 500,
    ) -> Self:
        """Fit trigram frequencies on a deduplicated sample of about ``sample_size`` labelled rows.

        The sample is stratified with an equal quota per language, so rare languages use all their
        rows. More than ``max_languages`` labels suggest the wrong column and raise ``ValueError``.
        """

        def count_trigrams(batches: Batches) -> Iterator[dict]:
            counts = {}
            for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
                for language, texts in chunk.to_pandas().groupby("language")["text"]:
                    histogram = np.bincount(
                        _hash_trigrams(" ".join(texts)), minlength=2**_BUCKET_BITS
                    )
                    counts[language] = counts.get(language, 0) + histogram
            for language, histogram in counts.items():
                buckets = np.flatnonzero(histogram)
                yield {
                    "language": [language] * len(buckets),
                    "bucket": buckets,
                    "n": histogram[buckets],
                }

        labelled_df = docs.select(
            as_column(label_col).alias("language"),
            sanitize_text(text_col).alias("text"),
        )
        labelled_df = labelled_df.where(col("language") != UNDETERMINED)
        label_counts = labelled_df.groupBy("language").count().take(max_languages + 1)
        if len(label_counts) > max_languages:
            raise ValueError(f"{label_col} has more than {max_languages} languages")
        n_rows = create_map(*map(lit, chain((UNDETERMINED, 1), *label_counts)))[
            col("language")
        ]
        quota = sample_size / max(len(label_counts), 1)
        sample_df = labelled_df.where(pmod(xxhash64("text"), n_rows) < quota)
        partial_counts = map_batches(
            sample_df.distinct(), count_trigrams, "language string, bucket int, n long"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages, language_ids = np.unique(
            totals["language"].to_pylist(), return_inverse=True
        )
        counts = np.zeros((len(languages), 2**_BUCKET_BITS))
        counts[language_ids, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        unknown_probs = (
            frequencies.sum(axis=0) / max(len(frequencies), 1) + 2.0**-_BUCKET_BITS
        ) / 2
        known_probs = (
            1 - _FOREIGN_SHARE
        ) * frequencies + _FOREIGN_SHARE * unknown_probs
        return cls(languages.tolist(), np.log([*known_probs, unknown_probs]).tolist())

    @property
    def _classes(self) -> list[str]:
        return [*self.languages, UNDETERMINED]

    def identify(
        self,
        df: DataFrame,
        keep_cols: Sequence[Column | str],
        text_col: Column | str = "text",
        declared: Column | str | None = None,
        address: Column | str | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Return ``keep_cols``, ``language``, ``probability`` and ``text_language`` for each row.

        ``declared`` is a tag such as ``en-GB`` and ``address`` is a URL or host; nulls in either
        are ignored. The language is ``und`` if the unknown class is most likely or no class reaches
        ``min_probability``. It is also ``und``, with probability 0, if the text is null, has no
        letters, or consists mostly of unseen trigrams. Ties are broken alphabetically. Texts are
        not truncated, duplicate rows count separately, and empty input yields empty output.
        """
        declared, address = (
            sanitize_text(lit("") if c is None else c) for c in (declared, address)
        )
        input_df = df.select(
            struct(*map(as_column, keep_cols)).alias("kept"),
            sanitize_text(text_col).alias("text"),
            regexp_extract(lower(declared), "[a-z]+", 0).alias("declared"),
            extract_host(address).alias("host"),
        )
        language = text_language = lit(UNDETERMINED)
        probability = lit(0.0)
        if self.languages:
            input_df = self._with_posterior(materialize(self._evidence(input_df)))
            probability = coalesce(array_max("posterior"), probability)
            language = self._likeliest(
                when(probability >= min_probability, col("posterior"))
            )
            text_language = self._likeliest(col("vote"))
        prediction = {
            "language": language,
            "probability": probability,
            "text_language": text_language,
        }
        output_struct = col("kept")
        for name, value in prediction.items():
            output_struct = output_struct.withField(name, value)
        return input_df.select(output_struct.alias("row")).select("row.*")

    def keep_identified(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text_col: str = "text",
        address: str = "source",
        label_col: str = "lang",
    ) -> DataFrame:
        """Drop rows with an undetermined language and correct ``label_col`` in the rest.

        Only predictions that drop or relabel a row are joined back. Null and duplicate keys are
        supported, and all other columns are preserved regardless of their names.
        """
        key_cols = [key, text_col, address, label_col]
        keep_cols = [
            row_key(*key_cols).alias("key"),
            as_column(label_col).alias("label"),
        ]
        predictions = self.identify(docs, keep_cols, text_col, address=address)
        updates = predictions.where(
            f"language = '{UNDETERMINED}' OR NOT language <=> label"
        )
        joined_df, update = join_by_row_key(
            docs, key_cols, materialize(updates.select("key", "language").distinct())
        )
        relabelled_df = joined_df.withColumn(
            label_col, coalesce(update["language"], as_column(label_col))
        )
        identified_df = relabelled_df.where(as_column(label_col) != UNDETERMINED)
        return identified_df.select(*map(as_column, docs.columns))

    def _evidence(self, df: DataFrame) -> DataFrame:
        """Return narrow rows with the text replaced by ``vote``, its normalized likelihoods."""
        broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
            np.array(self.log_probabilities, np.float32).T.copy()
        )
        vote = map_values(
            col("text"),
            lambda: _TextScorer(broadcast_log_probs.value).vote,
            "array<double>",
        )
        known_idx = nullif(array_position(lit(self.languages), col("declared")), lit(0))
        is_tag = length("declared").between(2, 3) & (col("declared") != UNDETERMINED)
        declared_idx = coalesce(
            known_idx, when(is_tag, len(self._classes)).otherwise(0)
        )
        return df.select(
            "kept", "host", declared_idx.cast("int").alias("claim"), vote.alias("vote")
        )

    def _with_posterior(self, evidence: DataFrame) -> DataFrame:
        n_classes = len(self._classes)
        votes_by_tag = np.zeros((n_classes + 1, n_classes))
        for declared_idx, votes in self._sum_votes(evidence, "claim").collect():
            votes_by_tag[declared_idx] = votes
        global_prior = (votes_by_tag.sum(axis=0) + 1) / (votes_by_tag.sum() + n_classes)
        # Smooth with a prior that assumes 90% of declared language tags are correct.
        tag_counts = votes_by_tag[1:] + _PRIOR_ROWS * (
            0.9 * np.eye(n_classes) + 0.1 / n_classes
        )
        tag_likelihoods = [
            [1.0] * n_classes,
            *(tag_counts / tag_counts.sum(axis=0)).tolist(),
        ]

        level_votes = self._votes_by_level(evidence)
        df = lookup_join(evidence, level_votes, ["host"], "left")
        prior = self._suffix_prior(lit(global_prior.tolist()))
        for level in ("suffix", "domain", "host"):
            other_votes = zip_with(
                f"{level}_votes",
                "vote",
                lambda votes, row_vote: F.abs(votes - row_vote),
            )
            smoothed = zip_with(
                other_votes, prior, lambda votes, p: votes + _PRIOR_ROWS * p
            )
            df = df.withColumn(f"{level}_weights", smoothed)
            prior = _normalize_weights(col(f"{level}_weights"))
        joint = coalesce(prior, lit(global_prior.tolist()))
        for likelihood in (lit(tag_likelihoods)[col("claim")], col("vote")):
            joint = zip_with(joint, likelihood, lambda a, b: a * b)
        # Use a generator to evaluate the posterior once; a filter would re-evaluate it per use.
        return df.withColumn(
            "posterior", explode_outer(array(_normalize_weights(joint)))
        )

    def _votes_by_level(self, evidence: DataFrame) -> DataFrame:
        """Return each non-empty host with its vote totals at host, domain and TLD level."""
        domain = nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit(""))
        hosts = materialize(
            self._sum_votes(evidence.where("host != ''"), "host").withColumns(
                {
                    "domain": coalesce(domain, "host"),
                    "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
                }
            )
        )
        level_votes = hosts.withColumnRenamed("vote", "host_votes")
        for level in ("domain", "suffix"):
            votes = self._sum_votes(hosts, level).withColumnRenamed(
                "vote", f"{level}_votes"
            )
            level_votes = lookup_join(level_votes, votes, [level], "left")
        return materialize(level_votes)

    def _sum_votes(self, df: DataFrame, group_col: str) -> DataFrame:
        sum_exprs = ", ".join(f"sum(vote[{i}])" for i in range(len(self._classes)))
        return (
            df.where("vote IS NOT NULL")
            .groupBy(group_col)
            .agg(expr(f"array({sum_exprs}) AS vote"))
        )

    def _suffix_prior(self, global_prior: Column) -> Column:
        other_tlds = " ".join(
            tlds
            for name, tlds in TLDS_BY_LANGUAGE.items()
            if name not in self.languages
        )
        class_tlds = [
            *(TLDS_BY_LANGUAGE.get(name, "") for name in self.languages),
            other_tlds,
        ]
        tld_matches = array(*[col("suffix").isin(tlds.split()) for tlds in class_tlds])
        weight = _DOMINANT_LANGUAGE_SHARE
        tld_prior = zip_with(
            tld_matches,
            global_prior,
            lambda is_match, p: weight * is_match.cast("int") + (1 - weight) * p,
        )
        return when(array_contains(tld_matches, True), tld_prior).otherwise(
            global_prior
        )

    def _likeliest(self, probabilities: Column) -> Column:
        best_position = array_position(probabilities, array_max(probabilities)).cast(
            "int"
        )
        return coalesce(get(lit(self._classes), best_position - 1), lit(UNDETERMINED))


def extract_declared_language(html: Column | str) -> Column:
    """Extract the html element's ``lang`` or Content-Language meta value; empty if absent."""
    attr_pattern = r"<html\b[^<>]*?[\s:]lang"
    meta_pattern = r"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent"
    return regexp_extract(
        sanitize_text(html),
        rf"""(?i)(?:{attr_pattern}|{meta_pattern})\s*=["'\s]*([\w-]+)""",
        1,
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, comments, tags and character references from HTML."""
    hidden_pattern = r"(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    return regexp_replace(
        sanitize_text(html), rf"(?is)<(?:{hidden_pattern}|[^<>]*+>)|&#?\w{{1,8}};", " "
    )


class _TextScorer:
    def __init__(self, log_probs: np.ndarray) -> None:
        self._table = log_probs
        self._known = log_probs[:, -1] > log_probs[:, -1].min()

    def vote(self, text: str) -> np.ndarray | None:
        buckets = _hash_trigrams(text)
        if 2 * np.count_nonzero(self._known.take(buckets)) <= len(buckets):
            return None
        log_likelihoods = np.zeros(self._table.shape[1])
        for start in range(0, len(buckets), _TRIGRAMS_PER_BATCH):
            log_probs = self._table.take(
                buckets[start : start + _TRIGRAMS_PER_BATCH], axis=0
            )
            log_likelihoods += np.ones(len(log_probs), np.float32) @ log_probs
        # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting evidence.
        likelihoods = np.exp((log_likelihoods - log_likelihoods.max()) / 3)
        return likelihoods / likelihoods.sum()


_LETTER_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def _hash_trigrams(text: str) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte of each word."""
    text_bytes = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTER_BYTE_TABLE), np.uint8
    )
    codes = text_bytes.astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
        text_bytes[1:-1] != 0x20
    ]
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)


def _normalize_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )
