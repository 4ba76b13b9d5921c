"""Licence detection using conditional compression.

Passages around keywords such as "license" or "rights" are the candidate blocks. Each block is
compressed once per template, with the template as a raw zstandard dictionary. Templates are ranked
by bytes saved, normalised by the savings on their own text, and aligned with the block word by word
in that order until one matches: it is nearly complete, and no difference negates it or changes its
version. Similar templates are then checked for a better match. Any remaining difference outside the
template's placeholders marks the notice as modified, so only an exact match is reported as the
licence itself.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple, Self

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline_outer

from tabsift.functions.sqltext import as_column
from tabsift.llm.license_templates import LICENSE_FROM_TAG, Template, standard_templates
from tabsift.llm.rows import sanitize_text
from tabsift.llm.tasks import map_values

LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc-by",
    "cc0",
    "commons",
)
# Adding, removing or changing one of these words negates the licence or makes it a different one.
NEGATIONS = set("neither never no nor not".split())
QUALIFIERS = set(
    "affero lesser library nc nd noderivatives noncommercial sa sharealike".split()
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# These words are equivalent to "licensed" when followed by "under".
_LICENSED_SYNONYMS = set("available distributed provided published released".split())
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:cannot|never|no longer|nor|not)|n['’]t)\s+(?:\w+ +){0,2}\Z", re.I
)
_RESTRICTION_PATTERN = "but|except|only|unless|non-?commercial"
_RESTRICTION_CLAUSE_PATTERN = re.compile(
    rf"[ ,;(]*((?:\w+ ){{0,4}}(?:{_RESTRICTION_PATTERN})\b[^.\n]{{0,80}})"
)
_SPDX_ID_PATTERN = r"\(*[A-Za-z\d](?:[\w.:-]*\w)?\+?\)*"
_SPDX_EXPRESSION_PATTERN = re.compile(
    rf":?[ \t]*({_SPDX_ID_PATTERN}(?: +(?:AND|OR|WITH) +{_SPDX_ID_PATTERN})*)"
)
# Maximum number of words by which a name may exceed the template's placeholder.
_NAME_SLACK = 8
_NOTICE_SCHEMA = """license: string, start: int, end: int, bytes_saved: int, similarity: double,
    differences: array<struct<expected: string, found: string>>, modified: boolean"""


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[Template] | None = None,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Return one row per licence notice, scanning the full text in one pass without a shuffle.

    ``start`` and ``end`` are zero-based character offsets, and ``bytes_saved`` is the compression
    gain from the template. A notice is ``modified`` if there are ``differences`` in wording, in
    which case it only resembles its ``license``. For SPDX tags, ``license`` is the full expression.

    A row without a notice, including null or empty text, yields one row with its key and nulls.
    Duplicate rows are each scanned, and ties resolve to the earlier template. Empty input returns
    no rows. Only the key and text columns are read.
    """
    notices = find_notices(text, templates, min_similarity)
    return docs.select(as_column(key), inline_outer(notices))


def find_notices(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_similarity: float = 0.9,
) -> Column:
    """Return an array of each text's notices in order of appearance; see ``scan_licenses``."""
    templates, return_type = (
        list(templates or standard_templates()),
        f"array<struct<{_NOTICE_SCHEMA}>>",
    )
    return map_values(
        sanitize_text(text),
        lambda: _LicenseScanner(templates, min_similarity).scan,
        return_type,
    )


class _Match(NamedTuple):
    """A template match covering a block's words from ``start`` to ``end`` (exclusive)."""

    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    differences: list[tuple[str, str]]
    modified: bool = False

    @property
    def merit(self) -> float:
        return (self.end - self.start) * (2 * self.similarity - 1)


class _CompiledTemplate(NamedTuple):
    """A tokenised template with its placeholder spans and the licence text it omits."""

    license: str
    words: list[str]
    slots: list[tuple[int, int]]
    fixed: Counter
    omitted: list[tuple[str, str]]

    @classmethod
    def of(cls, license: str, text: str, omitted: str = "") -> Self:
        words, slots, fixed_counts = [], [], Counter()
        for i, segment in enumerate(
            _normalize_words(_WORD_PATTERN.findall(raw))
            for raw in re.split("[{}]", text)
        ):
            if i % 2:
                slots.append((len(words), len(words) + len(segment)))
            else:
                fixed_counts.update(segment)
            words += segment
        omitted_text = " ".join(_normalize_words(_WORD_PATTERN.findall(omitted)))
        return cls(
            license,
            words,
            slots,
            fixed_counts,
            [(omitted_text, "")] if omitted_text else [],
        )

    def allows(self, start: int, end: int, found: list[str]) -> bool:
        """Return whether replacing ``words[start:end]`` with ``found`` only fills a placeholder."""
        is_number = len(found) == 1 and len(found[0]) <= 3
        return NEGATIONS.isdisjoint(found) and any(
            slot_start <= start
            and end <= slot_end
            and (slot_start < slot_end or is_number)
            for slot_start, slot_end in self.slots
            if len(found) <= end - start + _NAME_SLACK
        )

    def share_among(self, word_counts: Counter) -> float:
        """Return the fraction of fixed words in ``word_counts``, an upper bound on similarity."""
        return (self.fixed & word_counts).total() / max(self.fixed.total(), 1)


class _LicenseScanner:
    def __init__(self, templates: list[Template], min_similarity: float) -> None:
        self._min_similarity = min_similarity
        self._wordings = [
            _CompiledTemplate.of(t.license, f"{t.text} {t.rest}") for t in templates
        ]
        self._wordings += [_CompiledTemplate.of(*t) for t in templates if t.rest]
        template_texts = [" ".join(wording.words) for wording in self._wordings]
        # Use a blank dictionary as the baseline so that sizes are compared under the same settings.
        self._blank, *self._compressors = map(
            _build_compressor, ["\0" * 8, *template_texts]
        )
        self._most_saved = [max(self._savings(text)) for text in template_texts]
        self._reach = 2 * max(map(len, template_texts))
        without_keywords = (
            text
            for text in template_texts
            if not any(kw in text for kw in LICENSE_KEYWORDS)
        )
        self._cues = {
            *LICENSE_KEYWORDS,
            *(max(text.split(), key=len) for text in without_keywords),
        }

    def scan(self, text: str) -> list[_Match]:
        candidates = []
        for block_start, block_end in self._blocks(text):
            words = list(_WORD_PATTERN.finditer(text, block_start, block_end))
            for match in self._notices(_normalize_words([word[0] for word in words])):
                start = words[match.start].start()
                end = words[match.end - 1].end()
                candidates.append(
                    _apply_match_context(text, match._replace(start=start, end=end))
                )
        # Deduplicate matches: overlapping blocks can find the same notice twice, fully or in part.
        notices = []
        for match in sorted(
            filter(None, candidates), key=lambda match: (match.start, -match.end)
        ):
            if not notices or match.start >= notices[-1].end:
                notices.append(match._replace(modified=bool(match.differences)))
        return notices

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield a span covering each ``_reach``-sized chunk with a keyword and its neighbours."""
        lowered = text.replace("İ", "i").lower()
        chunk_ids = set()
        for keyword in self._cues:
            pos = lowered.find(keyword)
            while pos >= 0:
                chunk_ids.add(pos // self._reach)
                pos = lowered.find(keyword, (pos // self._reach + 1) * self._reach)
        for chunk_id in sorted(chunk_ids):
            start = max(chunk_id - 1, 0) * self._reach
            end = (chunk_id + 2) * self._reach
            yield start, end + len(re.match(r"[\w.]*", text[end : end + 32])[0])

    def _notices(self, words: list[str]) -> Iterator[_Match]:
        """Yield the block's best match, then search the words before and after it."""
        spans = [(0, len(words))]
        while spans:
            start, end = spans.pop()
            if match := self._best_notice(words[start:end]):
                yield match._replace(start=start + match.start, end=start + match.end)
                spans += [(start, start + match.start), (start + match.end, end)]

    def _best_notice(self, words: list[str]) -> _Match | None:
        block = " ".join(words)
        if not any(keyword in block for keyword in self._cues):
            return None
        savings = self._savings(block)
        word_counts = Counter(words)
        ranked = sorted(
            range(len(savings)), key=lambda i: -savings[i] / max(self._most_saved[i], 1)
        )
        best_match, best_counts = None, None
        for wording, bytes_saved in ((self._wordings[i], savings[i]) for i in ranked):
            if best_match and not _are_similar(wording.fixed, best_counts):
                continue
            if wording.share_among(word_counts) >= self._min_similarity:
                match = self._confirm(wording, words, bytes_saved)
                if match and (not best_match or match.merit > best_match.merit):
                    best_match, best_counts = match, wording.fixed
        return best_match

    def _savings(self, block: str) -> list[int]:
        """Return the bytes saved by compressing the block with each template as the dictionary."""
        content = f" {block} ".encode() + b"\1" * 16
        baseline = len(self._blank.compress(content))
        return [
            baseline - len(compressor.compress(content))
            for compressor in self._compressors
        ]

    def _confirm(
        self, wording: _CompiledTemplate, words: list[str], bytes_saved: int
    ) -> _Match | None:
        expected = wording.words
        anchor = SequenceMatcher(
            None, expected, words, autojunk=False
        ).find_longest_match()
        margin = 2 + len(expected) // 5
        window_start = max(anchor.b - anchor.a - margin, 0)
        window = words[window_start : anchor.b - anchor.a + len(expected) + margin]
        runs = SequenceMatcher(
            None, expected, window, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        gaps, (a, b) = [], (0, start)
        for run_a, run_b, size in [*runs, (len(expected), end, 0)]:
            if (a, b) != (run_a, run_b) and not wording.allows(
                a, run_a, window[b:run_b]
            ):
                gaps.append((expected[a:run_a], window[b:run_b]))
            a, b = run_a + size, run_b + size
        n_removed, n_added = (sum(len(gap[side]) for gap in gaps) for side in (0, 1))
        n_fixed = wording.fixed.total()
        similarity = (n_fixed - n_removed) / max(
            n_fixed, n_fixed - n_removed + n_added, 1
        )
        if similarity < self._min_similarity or any(
            _changes_meaning(*gap) for gap in gaps
        ):
            return None
        differences = [
            (" ".join(removed), " ".join(added)) for removed, added in gaps
        ] + wording.omitted
        span = window_start + start, window_start + end
        return _Match(wording.license, *span, bytes_saved, similarity, differences)


def _apply_match_context(text: str, match: _Match) -> _Match | None:
    """Use the surrounding text to resolve an SPDX tag, drop a negated match or add a restriction."""
    if match.license == LICENSE_FROM_TAG:
        spdx_match = _SPDX_EXPRESSION_PATTERN.match(text, match.end)
        return spdx_match and match._replace(
            license=spdx_match[1], end=spdx_match.end()
        )
    if _NEGATION_PATTERN.search(text, max(match.start - 48, 0), match.start):
        return None
    if restriction := _RESTRICTION_CLAUSE_PATTERN.match(text, match.end):
        return match._replace(differences=[*match.differences, ("", restriction[1])])
    return match


def _are_similar(a: Counter, b: Counter) -> bool:
    shorter, longer = sorted((a, b), key=len)
    return 2 * (shorter & longer).total() >= shorter.total()


def _changes_meaning(expected: list[str], found: list[str]) -> bool:
    version_changed = any(word[0].isdigit() for word in expected)
    return version_changed or not (NEGATIONS | QUALIFIERS).isdisjoint(expected + found)


def _normalize_words(words: list[str]) -> list[str]:
    """Lowercase the words and map spelling variants and synonyms to a canonical form."""
    normalized = [
        word.lower().replace("licence", "license").removesuffix(".0") for word in words
    ]
    for i, (word, next_word) in enumerate(pairwise(normalized)):
        if next_word == "under" and word in _LICENSED_SYNONYMS:
            normalized[i] = "licensed"
        elif word == "v":
            normalized[i] = "version"
    return normalized


def _build_compressor(wording: str) -> zstandard.ZstdCompressor:
    content = f" {wording} ".encode() + b"\0" * 8
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=6, dict_data=dictionary)
