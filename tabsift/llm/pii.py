"""Pseudonymize PII with format-preserving surrogates, using only built-in Spark functions.

A single regex finds the mentions in each text. Mentions with the same canonical value are one
entity across the corpus and share a surrogate, which is formatted to match each original mention.
Once a person is detected in a text, other uses of their given name or surname in that text also
count as mentions. These are found by joining the text's capitalised words to its detected names,
so the cost stays linear regardless of the number of names.
"""

import hashlib
import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    initcap,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tabsift.functions.sqltext import as_column
from tabsift.llm.names import (
    EITHER,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    PARTICLES,
    SURNAMES,
    TITLES,
)
from tabsift.llm.rows import join_by_row_key, row_key
from tabsift.llm.surrogates import (
    assign_surrogates,
    detect_script_sql,
    append_luhn_digit_sql,
)
from tabsift.operators.joins import lookup_join
from tabsift.workspace import materialize

log = logging.getLogger(__name__)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"[0-9a-fA-F]{1,4}"
_SECRET_NAME_PATTERN = (
    r"(?i:pass(?:word|wd)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
# Lookaheads that distinguish an unquoted secret from prose and from code.
_HAS_DIGIT = r"(?=[^\s\d]{0,40}\d)"
_NO_CALL = r"(?![\w.]{1,200}+[(\[])"

# Maps each kind to (prefix to keep, value to replace). The first matching kind takes precedence.
PII_PATTERNS = {
    "email": (
        "",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    "secret": (
        rf"""{_SECRET_NAME_PATTERN}["']? ?(?:[=:] ?["']|(?:= ?|: ?{_HAS_DIGIT}){_NO_CALL})"""
        r"|(?:AKIA|ASIA)(?=[A-Z\d]{16}\b)|(?:gh[opsu]_|xox[abp]-|sk-|sk_live_)(?=[\w-]{20})",
        r"""[^\s"',;]{5,}[\p{L}\d]""",
    ),
    "iban": ("", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?"),
    "card": ("", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    "national_id": ("", r"\d{3}-\d\d-\d{4}"),
    "ipv4": ("", rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)"),
    "ipv6": (
        "",
        rf"{_HEXTET_PATTERN}(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{1,5}}:(?::{_HEXTET_PATTERN}){{1,5}})",
    ),
    "phone": (
        r"(?:\+(?:[17]|\d\d(?:\d(?=[ .-]))?)[ .-]?|0(?=[1-9]))?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|(?<=\+\d{1,3}[ .-]?)(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
        r"|(?<=\b0)(?:\d{2,3} \d{3,4} \d{4}|\d{4} \d{6}|\d(?:[ .]\d\d){4})",
    ),
}

_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_STRUCTURED_PII_PATTERN = "|".join(
    f"(?:{prefix})(?:{value})" for prefix, value in PII_PATTERNS.values()
)
_NAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_UPPERCASE_NAME_PATTERN = r"(?:O')?\p{Lu}{2,30}+(?:-\p{Lu}{2,30}+)?"
_ANY_NAME_PATTERN = f"(?:{_NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN})"
_PARTICLE_PATTERN = f"(?:{'|'.join(PARTICLES)}) "
_NAME_INFIX_PATTERN = rf"(?:\p{{Lu}}\. ?|{_PARTICLE_PATTERN}){{0,3}}"
_TITLE_PATTERN = "(?:{})\\.? ".format(
    "|".join(title for titles in TITLES.values() for title in titles)
)
_NUMERIC_KINDS = ("iban", "card", "national_id", "phone")
_NAME_KINDS = ("given_name", "surname")


def replace_personal_data(
    docs: DataFrame,
    secret: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    count_as: str | None = None,
    given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in the text column with surrogates, optionally counting them in ``count_as``.

    Entities map one-to-one to surrogates, and no surrogate equals a real value in the corpus. If a
    format runs out of unused values, the surrogate is lengthened. The same secret produces the same
    surrogates across corpora, except where collisions occur. If no secret is given, a hash of all
    detected entities is used instead and a warning is logged.

    All rows and columns are returned. Null texts, empty texts and texts without mentions are
    unchanged, and long texts are scanned in full. Null keys and duplicate rows are supported. Empty
    input returns no rows, and other columns are preserved regardless of their names.
    """
    candidates = materialize(_extract_candidates(docs, key, text, given_names))
    mentions = candidates.filter("kind IS NOT NULL")
    entities = materialize(
        mentions.groupBy("kind", "value").agg(F.max("gender").alias("gender"))
    )
    surrogates = assign_surrogates(entities, _derive_key(entities, secret), given_names)

    mapped_mentions = lookup_join(mentions, surrogates, ["kind", "value"], "left")
    replacements = mapped_mentions.withColumn("match", _format_surrogate()).drop(
        "surrogate"
    )
    replacements = replacements.unionByName(candidates.filter("kind IS NULL"))
    sorted_matches = sort_array(collect_set(struct("position", "match", "kind"))).alias(
        "it"
    )
    edits = (
        replacements.groupBy("key", "has_persons")
        .agg(sorted_matches)
        .selectExpr(
            "key",
            "has_persons",
            "it.match AS texts",
            "size(array_compact(it.kind)) AS n_mentions",
        )
    )
    joined, edit = join_by_row_key(
        docs, [key, text], materialize(edits.filter("n_mentions > 0"))
    )

    gaps = _apply_candidate_pattern(
        lambda pattern: split(as_column(text), pattern), edit["has_persons"]
    )
    parts = zip_with(gaps, edit["texts"], lambda gap, new: concat_ws("", gap, new))
    updates = {
        text: when(edit.isNull(), as_column(text)).otherwise(concat_ws("", parts))
    }
    if count_as:
        updates[count_as] = coalesce(edit["n_mentions"], lit(0))
    return joined.withColumns(updates).drop(
        *set(joined.columns).difference(docs.columns)
    )


def _derive_key(entities: DataFrame, secret: str | None) -> str:
    if secret is None:
        log.warning(
            "no secret is set, so the surrogates' key is a digest of the data they replace"
        )
        digests = entities.select(row_key("kind", "value").alias("it"))
        secret = str(tuple(digests.agg(bit_xor("it.high"), bit_xor("it.low")).first()))
    return hashlib.sha256(secret.encode()).hexdigest()


def _extract_candidates(
    docs: DataFrame, key: str, text: str, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each ``match`` with its row ``key`` and ``position``; ``kind`` is null for non-PII."""
    pii_pattern = f"{_START}(?:{_STRUCTURED_PII_PATTERN}|({_build_person_pattern(given_names)})){_END}"
    df = docs.select(row_key(key, text).alias("key"), as_column(text).alias("text"))
    persons = array_remove(regexp_extract_all("text", lit(pii_pattern), 1), "")
    df = df.filter(col("text").rlike(pii_pattern)).withColumn("persons", persons)
    has_persons = (size("persons") > 0).alias("has_persons")
    matches = _apply_candidate_pattern(
        lambda pattern: regexp_extract_all("text", lit(pattern), 0), has_persons
    )
    extracted = materialize(
        df.select("key", "persons", has_persons, matches.alias("matches"))
    )

    full_names = extracted.selectExpr("key", "posexplode(persons) AS (at, person)")
    name_parts = full_names.select(
        "key", "at", inline(_parse_name_parts(col("person"), given_names))
    )
    roles = name_parts.groupBy("key", lower("name").alias("word")).agg(
        F.min(struct("at", "kind", "gender")).alias("role")
    )
    candidates = extracted.selectExpr(
        "key", "has_persons", "posexplode(matches) AS (position, match)"
    )
    candidates = candidates.withColumn("word", lower("match"))
    return _normalize_mentions(
        lookup_join(candidates, materialize(roles), ["key", "word"], "left")
    )


def _build_person_pattern(given_names: Mapping[str, Sequence[str]]) -> str:
    """Build a regex for names with a title, a known given name or, mid-sentence, a known surname."""
    known_names = "|".join(
        re.escape(name) for names in given_names.values() for name in names
    )
    lookahead = rf"(?=\p{{Lu}}[\p{{L}}'-]{{0,64}}+\.? (?:{_PARTICLE_PATTERN})?\p{{Lu}})"
    title_or_given = (
        rf"(?:(?:{_TITLE_PATTERN}){{1,3}}|(?<given>{known_names}) (?!\k<given>\b))"
    )
    alternatives = [
        f"{title_or_given}{_NAME_INFIX_PATTERN}{_ANY_NAME_PATTERN}(?: {_NAME_INFIX_PATTERN}{_NAME_PATTERN})?",
        f"(?:{known_names.upper()}) {_NAME_INFIX_PATTERN}{_UPPERCASE_NAME_PATTERN}",
        rf"(?<=[\p{{Ll}},] ){_NAME_PATTERN} {_NAME_INFIX_PATTERN}(?:{'|'.join(SURNAMES)})",
    ]
    return f"{lookahead}(?:{'|'.join(alternatives)})"


def _apply_candidate_pattern(
    func: Callable[[str], Column], has_persons: Column
) -> Column:
    """Call ``func`` with the candidate regex, adding all capitalised words if ``has_persons``."""
    with_names = f"{_START}(?:{_STRUCTURED_PII_PATTERN}|{_ANY_NAME_PATTERN}){_END}"
    structured_only = f"{_START}(?:{_STRUCTURED_PII_PATTERN}){_END}"
    return when(has_persons, func(with_names)).otherwise(func(structured_only))


def _parse_name_parts(
    person: Column, given_names: Mapping[str, Sequence[str]]
) -> Column:
    """Split a full name into parts, each with its kind and a gender inferred from title or name."""
    without_titles = regexp_replace(person, f"^(?:{_TITLE_PATTERN})+", "")
    words = regexp_extract_all(without_titles, lit(_ANY_NAME_PATTERN), 0)
    person_gender = lit(EITHER)
    for gender in (FEMALE, MALE):
        indicators = lit([*TITLES[gender], *given_names.get(gender, [])])
        has_indicator = arrays_overlap(split(initcap(person), "[. ]+"), indicators)
        person_gender = when(has_indicator, gender).otherwise(person_gender)

    def classify_word(word: Column, index: Column) -> Column:
        word_gender = person_gender
        for gender, names in given_names.items():
            word_gender = when(initcap(word).isin(*names), gender).otherwise(
                word_gender
            )
        kind = when(index == size(words) - 1, "surname").otherwise("given_name")
        return struct(
            word.alias("name"), kind.alias("kind"), word_gender.alias("gender")
        )

    return transform(words, classify_word)


def _normalize_mentions(mentions: DataFrame) -> DataFrame:
    match = col("match")
    kind = col("kind")
    raw_value = col("written")
    patterns = {
        name: f"^({prefix})(?:{value})$"
        for name, (prefix, value) in PII_PATTERNS.items()
    }
    # Strip the secret prefix's positive lookaheads, which may need text beyond the extracted match.
    patterns["secret"] = re.sub(r"\(\?=[^)]*\)", "", patterns["secret"])
    kinds = [when(match.rlike(pattern), name) for name, pattern in patterns.items()]
    prefixes = [
        when(kind == name, regexp_extract(match, pattern, 1))
        for name, pattern in patterns.items()
    ]
    value = (
        when(kind.isin(*_NUMERIC_KINDS), regexp_replace(raw_value, r"[^A-Z\d]", ""))
        .when(kind == "secret", raw_value)
        .otherwise(lower(raw_value))
    )
    # Latin-script surnames are gender-neutral, and family members must share the same surrogate.
    is_gender_neutral = expr(
        f"kind = 'surname' AND {detect_script_sql('written')} = 'Latin'"
    )
    structured_kind = when(
        ~match.rlike(f"^{_ANY_NAME_PATTERN}$"), coalesce(*kinds, lit("secret"))
    )
    luhn_sql = append_luhn_digit_sql("left(value, length(value) - 1)")
    return (
        mentions.withColumn("kind", coalesce("role.kind", structured_kind))
        .withColumn("lead", coalesce(*prefixes, lit("")))
        .withColumn("written", expr("substr(match, length(lead) + 1)"))
        .withColumn("value", value)
        .withColumn(
            "gender", when(is_gender_neutral, EITHER).otherwise(col("role.gender"))
        )
        .withColumn(
            "kind", expr(f"IF(kind = 'card', IF(value = {luhn_sql}, kind, NULL), kind)")
        )
        .drop("word", "role")
    )


def _format_surrogate() -> Column:
    """Format the surrogate with the original mention's prefix, separators and casing."""
    kind = col("kind")
    raw_value = col("written")
    surrogate = col("surrogate")
    characters = split(surrogate, "")
    with_separators = zip_with(
        split(raw_value, r"[A-Z\d]"),
        characters,
        lambda sep, char: concat_ws("", sep, char),
    )
    case_matched = zip_with(
        split(raw_value, ""),
        characters,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    formatted = (
        when(kind.isin(*_NUMERIC_KINDS), concat_ws("", with_separators))
        .when(
            kind.isin(*_NAME_KINDS) & (raw_value == upper(raw_value)), upper(surrogate)
        )
        .when(kind.isin(*_NAME_KINDS), initcap(surrogate))
        .otherwise(concat_ws("", case_matched))
    )
    return concat("lead", formatted)
