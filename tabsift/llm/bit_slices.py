"""Find words at edit distance 1 using a bit-sliced position index, 64 words per instruction.

For each position and letter, a bitset marks the words with that letter at that position. A query
is scanned letter by letter while tracking three candidate sets: exact matches so far, matches with
one substitution, and matches with one insertion, for which later lookups shift one position to the
right. A deletion is handled as an insertion with the two words swapped.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_LANE_BITS = 64
_ONE = np.uint64(1)


def find_one_edit_pairs(
    code_points: np.ndarray,
    is_longer: np.ndarray,
    block_ids: np.ndarray,
    allow_append: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two row index arrays for the unique word pairs at edit distance 1 within each block.

    ``code_points`` has one row per word; its last column is used only where ``is_longer`` is set.
    ``block_ids`` must be non-decreasing. An insertion at the end of a word counts as a match only
    where ``allow_append`` is set.
    """
    query, lane, exact = _expand_queries_to_lanes(block_ids, np.flatnonzero(~is_longer))
    alphabet, codes = np.unique(code_points, return_inverse=True)
    substituted = inserted = np.zeros_like(exact)
    slices = (_build_bitsets(column, len(alphabet)) for column in codes.T)
    for position, (current_slice, next_slice) in enumerate(pairwise(slices)):
        letter = codes[query, position]
        matches = current_slice[letter, lane]
        first_mismatch = exact & ~matches
        substituted = substituted & matches | first_mismatch
        inserted = (inserted | first_mismatch) & next_slice[letter, lane]
        exact = exact & matches

    longer_mask = _build_bitsets(is_longer.astype(np.intp), 2)[1, lane]
    inserted = inserted | exact * allow_append[query]
    after_query_mask = ~_low_bit_masks(query + 1 - lane * _LANE_BITS)
    pair_mask = substituted & ~longer_mask & after_query_mask | inserted & longer_mask
    pairs = [
        (query[idx], lane[idx] * _LANE_BITS + bit)
        for idx, bit in _iter_set_bits(pair_mask)
    ]
    return tuple(np.concatenate([np.empty((2, 0), np.intp), *pairs], axis=1))


def _expand_queries_to_lanes(
    block_ids: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query, lane and block bitmask for every 64-word lane a query's block spans."""
    start, end = (
        np.searchsorted(block_ids, block_ids[queries], side)
        for side in ("left", "right")
    )
    n_lanes = (end - 1) // _LANE_BITS - start // _LANE_BITS + 1
    query, start, end, offset = (
        np.repeat(values, n_lanes)
        for values in (queries, start, end, n_lanes.cumsum() - n_lanes)
    )
    lane = start // _LANE_BITS + np.arange(len(query)) - offset
    return (
        query,
        lane,
        _low_bit_masks(end - lane * _LANE_BITS)
        & ~_low_bit_masks(start - lane * _LANE_BITS),
    )


def _build_bitsets(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Build a bitset of matching rows for each code, packed into 64-bit lanes."""
    lane, bit = np.divmod(np.arange(len(codes)), _LANE_BITS)
    bitsets = np.zeros((n_codes, lane[-1] + 1), np.uint64)
    np.bitwise_or.at(bitsets, (codes, lane), _ONE << bit.astype(np.uint64))
    return bitsets


def _low_bit_masks(n_bits: np.ndarray) -> np.ndarray:
    masks = (_ONE << np.clip(n_bits, 0, _LANE_BITS - 1).astype(np.uint64)) - _ONE
    return np.where(n_bits >= _LANE_BITS, ~np.uint64(0), masks)


def _iter_set_bits(bitsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bitset indices and their lowest remaining set bit positions until no bits remain."""
    indices = np.flatnonzero(bitsets)
    remaining = bitsets[indices]
    while len(indices):
        yield indices, np.bitwise_count(~remaining & (remaining - _ONE))
        remaining = remaining & (remaining - _ONE)
        indices = indices[remaining != 0]
        remaining = remaining[remaining != 0]
