"""Handle recent characters where the Unicode tables of Python and ``tokenizers`` 0.23 differ.

A model expects the token ids its tokenizer produced during training, so these functions match the
behaviour of ``tokenizers``.
"""

import re
import unicodedata

import regex

# Marks added after Unicode 9, which ``tokenizers`` does not reorder, compose or decompose.
_MARKS = """
    07FD 0898-089F 08CA-08D3 09FE 0C3C 0D3B-0D3C 0EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27
    10EAB-10EAC 10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 11938
    1193D-1193E 11943 119E0 11A34 11A47 11A99 11D42 11D44-11D45 11D97 11F41-11F42 16FF0-16FF1
    1E08F 1E130-1E136 1E2AE 1E2EC-1E2EF 1E4EC-1E4EF
"""
# Letters and numbers added after Unicode 16, which ``tokenizers`` regexes treat as symbols.
_LETTERS_AND_NUMBERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""
# Uppercase letters added after Unicode 15.1, mapped to their lowercase forms in ``tokenizers``.
_LOWERCASE_MAP = {
    **{upper: upper + 1 for upper in (0x1C89, 0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)},
    0xA7CB: 0x0264,
    0xA7DC: 0x019B,
    **{upper: upper + 32 for upper in range(0x10D50, 0x10D66)},
    **{upper: upper + 27 for upper in range(0x16EA0, 0x16EB9)},
}


def _character_class(ranges: str) -> str:
    return (
        "[" + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), ranges) + "]"
    )


_MARK_PATTERN = re.compile(f"({_character_class(_MARKS)})")
_RECENT_CHAR_CLASS = _character_class(
    _MARKS + _LETTERS_AND_NUMBERS + " ".join(map(hex, _LOWERCASE_MAP))
)
# A character class with many ranges is slow, so rule out Latin, Greek and Cyrillic first.
_RECENT_CHAR_PATTERN = re.compile(rf"[^\0-\u052f](?<={_RECENT_CHAR_CLASS})")


def has_recent_characters(text: str) -> bool:
    """Check for recent characters. Without any, Python's faster built-ins give the same results."""
    return _RECENT_CHAR_PATTERN.search(text) is not None


def normalize(form: str, text: str) -> str:
    """Apply ``unicodedata.normalize``, leaving recent marks unchanged and in place."""
    parts = _MARK_PATTERN.split(text)
    parts[::2] = [unicodedata.normalize(form, part) for part in parts[::2]]
    return "".join(parts)


def lower_capitals(text: str) -> str:
    """Lowercase the recent uppercase letters that ``str.lower`` does not handle."""
    return text.translate(_LOWERCASE_MAP)


def compile_pattern(pattern: str) -> regex.Pattern:
    """Compile the pattern, excluding recent letters and numbers from its Unicode categories."""
    excluded = _character_class(_LETTERS_AND_NUMBERS)
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(category, f"[{category}--{excluded}]")
    return regex.compile(pattern, regex.VERSION1)
