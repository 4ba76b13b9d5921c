"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Encoding needs no shuffle. Within a batch, texts are split into chunks at guaranteed word
boundaries. Each distinct chunk is normalised and pre-tokenized once, and BPE merges are applied to
each distinct word once, using the segment trees in ``pair_merging``.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from tabsift.functions.sqltext import as_column
from tabsift.llm import recent_unicode
from tabsift.llm.pair_merging import MergeTable
from tabsift.llm.rows import sanitize_text
from tabsift.llm.tasks import map_arrays, iter_slices
from tabsift.sources import filesystem

# Larger batches deduplicate better, but encoding takes about 15 times the batch size in memory.
BATCH_BYTES = 6 * 2**20
_CACHE_BYTES = 8 * 2**20

# Pre-tokenizer patterns for the two supported vocabulary families. Neither lets a word extend into
# whitespace or from letters into punctuation, so text can safely be chunked at those boundaries.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_PUNCTUATION = ".,!?"


class Tokenizer:
    """Column functions for encoding and decoding that match the ``tokenizers`` library.

    Ties in merge rank go to the leftmost pair. Rows are encoded independently and no helper
    columns are added, so duplicate rows, empty DataFrames and other columns of any name need no
    special handling.
    """

    def __init__(self, definition: Broadcast) -> None:
        self._definition = definition

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a byte-level BPE ``tokenizer.json``. Raise ``ValueError`` for any other kind."""
        definition = filesystem.read_text(spark, path)
        _load_vocabulary(definition)
        return cls(spark.sparkContext.broadcast(definition))

    def vocabulary(self) -> "Vocabulary":
        """Return the vocabulary's lookup tables, built once per process."""
        return _load_vocabulary(self._definition.value)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array.

        Special tokens are recognised where they appear in the text, but are never added.
        """
        return_type = "array<int>"
        return map_arrays(
            sanitize_text(text),
            lambda: self.vocabulary().encode,
            return_type,
            BATCH_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ones. A null array gives an empty string."""
        ids = coalesce(as_column(ids).cast("array<int>"), array().cast("array<int>"))
        return map_arrays(ids, lambda: self.vocabulary().decode, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python pass, returning a struct of ``ids`` and ``decoded``."""
        return_type = "struct<ids: array<int>, decoded: string>"
        return map_arrays(
            sanitize_text(text),
            lambda: self.vocabulary().round_trip,
            return_type,
            BATCH_BYTES,
        )


class Vocabulary:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, definition: dict) -> None:
        _validate_definition(definition)
        model = definition["model"]
        alphabet = _byte_alphabet()
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._steps = {
            use_recent_unicode: _build_pretokenizer_steps(
                definition, use_recent_unicode
            )
            for use_recent_unicode in (False, True)
        }

        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_ids = {
            _mark_special_token(token): token_id
            for token, token_id in special_tokens.items()
        }
        self._marks = [
            ord(char) for char in _PUNCTUATION if char not in "".join(special_tokens)
        ]

        self._decodes_bytes = definition["decoder"] is not None
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        to_bytes = self.bytes_of if self._decodes_bytes else str.encode
        self._spelled = pa.array(
            [token and to_bytes(token) for token in self.tokens], pa.binary()
        )
        self.word_suffix = suffix
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def bytes_of(self, token: str) -> bytes:
        """Return the raw bytes that a token represents."""
        if all(char in self._byte_of for char in token):
            return bytes(self._byte_of[char] for char in token)
        return token.encode()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. The input must not contain nulls."""
        chunks, chunk_offsets = _split_at_word_boundaries(texts, self._marks)
        chunks = chunks.dictionary_encode()
        ids_per_chunk = self._recall_or_encode(chunks.dictionary)
        return _concat_list_ranges(ids_per_chunk.take(chunks.indices), chunk_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Without a decoder, tokens are joined with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spelled.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spelled)))
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = np.r_[0, np.cumsum(tokens.is_valid())].astype(np.int32)[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(
            token_lists, pa.scalar(b"" if self._decodes_bytes else b" ")
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of the token ids and their decoded string for each text."""
        ids = self.encode(texts)
        decoded = pa.concat_arrays([self.decode(batch) for batch in iter_slices(ids)])
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        """Encode distinct chunks, caching the first ones seen, which tend to be common."""
        indices = np.full(len(chunks), -1)
        cache_hits = pc.index_in(self._known, chunks)
        indices[cache_hits.drop_null()] = pc.indices_nonzero(cache_hits.is_valid())
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        words, word_offsets = self._split(uncached)
        words = words.dictionary_encode()
        new_ids = _concat_list_ranges(
            self._merge(words.dictionary).take(words.indices), word_offsets
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if self._known.nbytes + uncached.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(indices)

    def _split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize chunks, returning a flat array of words and each chunk's offset into it."""
        parts = []
        for start in range(0, len(chunks), 4096):
            batch = chunks.slice(start, 4096).to_pylist()
            if self._specials.search("".join(batch)):
                words = map(self._words_and_specials, batch)
            else:
                words = self._words(batch)
            parts.append(pa.array(words, pa.list_(pa.binary())))
        word_lists = pa.chunked_array(parts, pa.list_(pa.binary())).combine_chunks()
        return word_lists.values, word_lists.offsets.to_numpy()

    def _words(self, texts: list[str]) -> Iterator[list[str]]:
        for step in self._steps[recent_unicode.has_recent_characters("".join(texts))]:
            texts = map(step, texts)
        return texts

    def _words_and_specials(self, text: str) -> list[str | bytes]:
        parts = self._specials.split(text)
        parts[::2] = self._words(parts[::2])
        parts[1::2] = [[_mark_special_token(token)] for token in parts[1::2]]
        return list(chain.from_iterable(parts))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        content, offsets = _get_string_buffers(words)
        symbols = self._inner_ids[content]
        ends = offsets[1:] - 1
        symbols[ends] = self._final_ids[content[ends]]
        ids, starts = self._merges.merge(symbols, offsets)
        for idx in np.flatnonzero(content[offsets[:-1]] == 0xFF):
            special_id = self._special_ids[words[idx].as_py()]
            ids = np.r_[
                ids[: starts[idx]], np.int32(special_id), ids[starts[idx + 1] :]
            ]
            starts[idx + 1 :] -= starts[idx + 1] - starts[idx] - 1
        return pa.ListArray.from_arrays(starts, ids)


@lru_cache(maxsize=2)
def _load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def _mark_special_token(special_token: str) -> bytes:
    """Prefix a special token with a byte that UTF-8 never uses, to distinguish it from words."""
    return b"\xff" + special_token.encode()


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of all texts and the offsets that delimit them."""
    _, offsets, content = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_at_word_boundaries(
    texts: pa.Array, punctuation_bytes: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or line feed that is guaranteed to follow non-whitespace.

    Also split between such a line feed and a following ASCII letter, and between an ASCII letter
    and trailing punctuation, so that a word gives the same chunk anywhere in a sentence.
    """
    content, offsets = _get_string_buffers(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((content[1:] == 0x20) | (content[1:] == 0x0A)) & (
        content[:-1] > 0x20
    )
    boundaries = np.flatnonzero(is_boundary)
    is_boundary[
        boundaries[np.isin(content[boundaries - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_boundary[:-2] & (content[:-1] == 0x0A) & is_letter[1:]
    for byte in punctuation_bytes:
        is_boundary[1:-1] |= is_letter[:-1] & (content[1:] == byte)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return chunks, np.searchsorted(boundaries, offsets)


def _concat_list_ranges(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _byte_alphabet() -> list[str]:
    substitute_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(substitute_codes))
        for byte in range(0x100)
    ]


def _build_pretokenizer_steps(
    definition: dict, use_recent_unicode: bool
) -> list[Callable]:
    """Return the normalisers followed by the word splitter, with optional recent Unicode support."""
    compile_pattern = (
        recent_unicode.compile_pattern if use_recent_unicode else regex.compile
    )
    find_words = compile_pattern(_get_word_pattern(definition["pre_tokenizer"])).findall
    return [
        *_build_normalizers(definition["normalizer"], use_recent_unicode),
        find_words,
    ]


def _build_normalizers(
    config: dict | None, use_recent_unicode: bool
) -> Iterator[Callable[[str], str]]:
    match config:
        case None:
            return
        case {"type": "Sequence", "normalizers": steps}:
            yield from chain.from_iterable(
                _build_normalizers(step, use_recent_unicode) for step in steps
            )
        case {"type": "NFC" | "NFD" as form}:
            yield partial(
                (
                    recent_unicode.normalize
                    if use_recent_unicode
                    else unicodedata.normalize
                ),
                form,
            )
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Python's \s also matches four separators that Unicode does not class as whitespace.
            yield partial(re.compile(r"[^\S\x1c-\x1f]+").sub, " ")
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a sigma ending a word must not become a final sigma.
            yield lambda text: text.replace("Σ", "σ").lower()
            if use_recent_unicode:
                yield recent_unicode.lower_capitals
        case _:
            raise ValueError(f"this normalizer is not supported: {config}")


def _get_word_pattern(config: dict | None) -> str:
    match config:
        case {"type": "ByteLevel", "add_prefix_space": False} if config.get(
            "use_regex", True
        ):
            return _SPACE_PREFIXED_WORD_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            pattern == _BARE_WORD_PATTERN
        ):
            return pattern
    raise ValueError(f"this pre-tokenizer is not supported: {config}")


def _validate_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"] or {"type": "ByteLevel"}
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in definition["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported += [token["normalized"] and definition["normalizer"]]
        unsupported += [re.search(r"\s", token["content"])]
    if model["type"] != "BPE" or decoder["type"] != "ByteLevel" or any(unsupported):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
