"""Fold obfuscated spellings such as ``1d10t``, ``ｉｄｉｏｔ`` or Cyrillic ``іdіоt`` to plain words.

Two obfuscations are ambiguous: a character such as ``1`` may be an i or an l, and an accent may be
decorative or change the word. Folding preserves both. They are normalised away in the text's
skeleton, which is used for searching, and each match is then verified against the folded text. A
symbol such as ``@`` may be a letter or a word separator, so text containing one is searched both
ways.
"""

import re
import unicodedata
from collections.abc import Callable

# Maps each Latin letter to look-alike digits, symbols and Cyrillic, Greek or phonetic letters.
HOMOGLYPHS = {
    "a": "4аАαΑɑ",
    "b": "8вВβΒ",
    "c": "сС",
    "d": "ԁđ",
    "e": "3€еЕεΕ",
    "g": "9ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "łӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟø",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

_I_L_PLACEHOLDER = "1"
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# These symbols may be either letters or punctuation.
_INWORD_SYMBOLS = {"@": "a", "!": _I_L_PLACEHOLDER, "|": _I_L_PLACEHOLDER}
_INWORD_SYMBOL_PATTERN = re.compile(r"[@!|](?<=\w.)(?=\w)")
_SYMBOLS_TO_LETTERS = str.maketrans(_INWORD_SYMBOLS)
_SYMBOLS_TO_SPACES = str.maketrans(dict.fromkeys(_INWORD_SYMBOLS, " "))
_SEPARATOR_PATTERN = re.compile(r"[.@|](?:(?<=\.)(?=\w)|(?<![\w$€].)(?<!\.)(?![\w$€]))")
_SENTENCE_END_PATTERN = re.compile(r"[.!?。](?:(?<=。)|(?![\w$€]))")
WORD_BOUNDARY_CHARS = " " + "".join(_INWORD_SYMBOLS)
_LOOSE_ACCENTS = range(0x300, 0x370)
_VARIATION_SELECTORS = range(0xFE00, 0xFE10)


def extract_folded_words(text: str) -> list[str]:
    """Return case-folded words with invisible characters removed and homoglyphs replaced."""
    if any(symbol in text for symbol in _INWORD_SYMBOLS):
        text = _INWORD_SYMBOL_PATTERN.sub(lambda match: _INWORD_SYMBOLS[match[0]], text)
    return unicodedata.normalize("NFKC", text).translate(_FOLD_TABLE).split()


def normalize_for_search(text: str) -> str:
    """Fold text to space-delimited words, keeping ambiguous symbols and ending sentences in ``.``."""
    text = _SEPARATOR_PATTERN.sub(" ", unicodedata.normalize("NFKC", text))
    return f" {' '.join(_SENTENCE_END_PATTERN.sub(' . ', text).translate(_SEARCH_TABLE).split())} "


def expand_symbol_variants(text: str) -> list[str]:
    """Return variants with symbols as letters and as spaces, or just the text if it has none."""
    if any(symbol in text for symbol in _INWORD_SYMBOLS):
        return [text.translate(_SYMBOLS_TO_LETTERS), text.translate(_SYMBOLS_TO_SPACES)]
    return [text]


def to_skeleton(folded: str) -> str:
    """Strip accents and replace each i and l with a placeholder, preserving character offsets."""
    return folded.translate(_SKELETON_TABLE)


def matches_term(folded: str, term: str) -> bool:
    """Verify a skeleton match against the term. Extra accents are allowed; missing ones are not."""
    return all(
        actual == _I_L_PLACEHOLDER or expected in (actual, _strip_accents(actual))
        for actual, expected in zip(folded, term)
    )


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]) -> None:
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._rule(chr(code_point)))


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    code_point = ord(character)
    if character in _HOMOGLYPH_TO_LETTER:
        return _HOMOGLYPH_TO_LETTER[character]
    if (
        category == "Cf"
        or code_point in _LOOSE_ACCENTS
        or code_point in _VARIATION_SELECTORS
    ):
        return ""
    if category[0] not in "LMN":
        return " "
    # In scripts without spaces, treat each character as a word so that terms match as phrases.
    if unicodedata.east_asian_width(character) == "W":
        return f" {character} "
    return character.casefold()


def _strip_accents(character: str) -> str:
    return unicodedata.normalize("NFD", character)[0]


_FOLD_TABLE = _LazyTranslationTable(_fold_character)
_SEARCH_TABLE = _LazyTranslationTable(
    lambda character: (
        character
        if character in f".{WORD_BOUNDARY_CHARS}"
        else _fold_character(character)
    )
)
_SKELETON_TABLE = _LazyTranslationTable(
    lambda character: re.sub("[il]", _I_L_PLACEHOLDER, _strip_accents(character))
)
