"""Generate keyed, format-preserving surrogates for PII using only built-in Spark functions.

An entity has a ``kind``, a canonical ``value`` and, for names, a ``gender``. Its surrogate is
seeded by a keyed hash of its kind, its value and the attempt number. A proposal that collides with
a real value of the same kind or another entity's surrogate is rejected, and the entity is retried.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, sha2

from tabsift.functions.sqltext import array_sql, text
from tabsift.llm.names import ALPHABETS, NAME_SUFFIXES, LETTERS
from tabsift.operators.joins import lookup_join, union_all
from tabsift.workspace import create_literal_df, materialize

# After this many attempts, treat the format as exhausted and lengthen the surrogate on each retry.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_KNOWN_NAME_ATTEMPTS = 2


def assign_surrogates(
    entities: DataFrame, secret: str, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``kind``, ``value`` and ``surrogate`` for each entity.

    Within a kind, surrogates are unique and never equal a real value.
    """
    # Pass the secret as a scalar subquery, since a literal would be logged with every query plan.
    key = create_literal_df(
        entities.sparkSession, [(secret,)], "secret string"
    ).scalar()
    unique_cols = ["kind", "surrogate"]
    originals = entities.selectExpr("kind", "value", "value AS surrogate")
    pending, assignments = entities, []
    for attempt in count():
        proposals = _propose_surrogates(pending, key, attempt, given_names)
        reserved = union_all([originals, *assignments]).select(*unique_cols)
        available = lookup_join(proposals, reserved, unique_cols, "left_anti")
        accepted = materialize(
            available.groupBy(*unique_cols).agg(F.min("value").alias("value"))
        )
        assignments.append(accepted.select(*originals.columns))
        pending = materialize(pending.join(accepted, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return union_all(assignments)


def detect_script_sql(value: str) -> str:
    """Build SQL that detects the script: Cyrillic or Greek if any letter is, otherwise Latin."""
    return _case_by_script_sql(value, {script: script for script in LETTERS})


def _case_by_script_sql(value: str, choices: Mapping[str, str]) -> str:
    cases = [
        f"WHEN {value} RLIKE {text(rf'\p{{Is{script}}}')} THEN {text(choice)}"
        for script, choice in choices.items()
        if script != "Latin"
    ]
    latin = text(choices["Latin"])
    is_ascii = f"octet_length({value}) = length({value})"
    return f"CASE WHEN {is_ascii} THEN {latin} {' '.join(cases)} ELSE {latin} END"


def _propose_surrogates(
    entities: DataFrame,
    key: Column,
    attempt: int,
    given_names: Mapping[str, Sequence[str]],
) -> DataFrame:
    padding = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    pad_digits = f"repeat('0', {padding})"
    pad_letters = f"repeat('a', {padding})"
    padded = f"value || {pad_digits}"
    given_name_sql = _synthetic_name_sql(0, padding)
    if attempt < _MAX_KNOWN_NAME_ATTEMPTS:
        given_name_sql = f"coalesce({_known_name_sql(given_names)}, {given_name_sql})"
    tld = r"regexp_extract(value, '\\.[^.]+$', 0)"
    email_without_tld = f"{pad_letters} || left(value, length(value) - length({tld}))"
    sql_by_kind = {
        "email": f"{_scramble_sql(email_without_tld)} || {tld}",
        "phone": f"(2 + {_random_int_sql(-1, 8)}) || {_scramble_sql(f'substr({padded}, 2)')}",
        "card": append_luhn_digit_sql(
            "left(value, 1) || " + _scramble_sql(f"substr({padded}, 3)")
        ),
        "iban": _iban_sql("left(value, 2)", _scramble_sql(f"substr({padded}, 5)")),
        "ipv4": f"{_ipv4_sql(same_widths=not padding)} || {_scramble_sql(f'substr({pad_digits}, 9)')}",
        "given_name": given_name_sql,
        "surname": _synthetic_name_sql(1, padding),
    }
    cases = " ".join(f"WHEN '{kind}' THEN {sql}" for kind, sql in sql_by_kind.items())
    surrogate = f"CASE kind {cases} ELSE {_scramble_sql(padded)} END AS surrogate"
    seeded = entities.withColumns(
        {
            "seed": _keyed_hash(key, concat_ws(":", "kind", lit(attempt), "value")),
            "script": expr(detect_script_sql("value")),
            "is_hex": expr(
                "kind IN ('secret', 'ipv6') AND value RLIKE '^[0-9a-fA-F:-]+$'"
            ),
        }
    )
    return seeded.selectExpr("kind", "value", surrogate)


def _keyed_hash(key: Column, message: Column) -> Column:
    """Compute an HMAC-style nested SHA-256, prepending the key to the message and inner digest."""
    inner = sha2(concat_ws(":", lit("inner"), key, message), 256)
    return sha2(concat_ws(":", lit("outer"), key, inner), 256)


def _random_int_sql(salt: int | str, upper_bound: int | str) -> str:
    return f"int(pmod(xxhash64(seed, {salt}), {upper_bound}))"


def _random_letter_sql(alphabet: str, salt: int | str) -> str:
    return f"substr({alphabet}, 1 + {_random_int_sql(salt, f'length({alphabet})')}, 1)"


def _random_item_sql(items: str, salt: int) -> str:
    return f"get({items}, {_random_int_sql(salt, f'greatest(size({items}), 1)')})"


def _script_letters_sql(letter_class: int) -> str:
    cases = " ".join(
        f"WHEN '{script}' THEN '{letters[letter_class]}'"
        for script, letters in LETTERS.items()
    )
    return f"CASE script {cases} END"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` for reuse in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _scramble_sql(value: str) -> str:
    """Build SQL that replaces each digit and letter with one of the same class, case and script."""
    letters = _case_by_script_sql("c", ALPHABETS)
    digit, letter = text(r"\p{N}"), text(r"\p{L}")
    alphabet = f"""CASE WHEN c RLIKE {digit} THEN '0123456789' WHEN c NOT RLIKE {letter} THEN c
        WHEN is_hex THEN 'abcdef' ELSE {letters} END"""
    random_char = _random_letter_sql("IF(c = lower(c), alphabet, upper(alphabet))", "i")
    characters = f"regexp_extract_all({value}, '(?s).', 0)"
    return f"concat_ws('', transform({characters}, (c, i) -> {_let_sql('alphabet', alphabet, random_char)}))"


def append_luhn_digit_sql(digits: str) -> str:
    """Build SQL that appends the Luhn check digit used on payment cards."""
    doubled = "IF(at % 2 = 0, 2 * int(d) - 9 * int(d > '4'), int(d))"
    terms = f"transform(split(reverse(body), ''), (d, at) -> {doubled})"
    return _let_sql(
        "body", digits, f"body || pmod(-aggregate({terms}, 0, (s, t) -> s + t), 10)"
    )


def _iban_sql(country: str, account: str) -> str:
    """Build SQL for an IBAN: country code, ISO 7064 check digits and account number."""
    step = "(r, d) -> (r * IF(d <= '9', 10, 100) + int(conv(d, 36, 10))) % 97"
    remainder = f"aggregate(split(body || {country} || '00', ''), 0, {step})"
    return _let_sql(
        "body", account, f"{country} || lpad(string(98 - {remainder}), 2, '0') || body"
    )


def _ipv4_sql(same_widths: bool) -> str:
    width_idx = "length(octet) - 1"
    same_width_octet = f"array(1, 10, 100)[{width_idx}] + {_random_int_sql('i', f'array(9, 90, 124)[{width_idx}]')}"
    random_octet = same_width_octet if same_widths else _random_int_sql("i", 256)
    return f"concat_ws('.', transform(split(value, '[.]'), (octet, i) -> string({random_octet})))"


def _known_name_sql(given_names: Mapping[str, Sequence[str]]) -> str:
    """Build SQL that picks a known name of the entity's gender and script, or null if none exists."""
    cases = " ".join(
        f"WHEN '{gender}' THEN {array_sql(text(name.lower()) for name in names)}"
        for gender, names in given_names.items()
    )
    candidates = (
        f"filter(CASE gender {cases} END, name -> {detect_script_sql('name')} = script)"
    )
    return _let_sql("fitting", candidates, _random_item_sql("fitting", 0))


def _synthetic_name_sql(kind_idx: int, extra_syllables: int) -> str:
    """Build SQL that generates a name from syllables in the entity's script and a gendered suffix."""
    consonant, vowel = (
        _random_letter_sql(_script_letters_sql(letter_class), "i")
        for letter_class in (0, 1)
    )
    cases = " ".join(
        f"WHEN '{script} {gender}' THEN {array_sql(map(text, suffixes[kind_idx].split()))}"
        for (script, gender), suffixes in NAME_SUFFIXES.items()
    )
    suffix = _random_item_sql(f"CASE script || ' ' || gender {cases} END", -1)
    last_idx = f"{3 + 2 * extra_syllables} + int(NOT contains({_script_letters_sql(0)}, left(ending, 1)))"
    stem = (
        f"transform(sequence(0, {last_idx}), i -> IF(i % 2 = 0, {consonant}, {vowel}))"
    )
    return _let_sql("ending", suffix, f"concat_ws('', {stem}, ending)")
