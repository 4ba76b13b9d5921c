"""The byte-pair encoding merge loop, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * size + i`` for the pair starting at symbol ``i``, and
each internal node stores the minimum of its children, so the root is the leftmost lowest-rank pair.
A merge updates three leaves and propagates each update to the root, so a word of n symbols takes
O(n log n) steps. Symbols stay in place, in a circular doubly linked list ending in ``BLANK_ID``.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

BLANK_ID = -1
_NO_PAIR = 2**62
_SLOTS_PER_BATCH = 2**16
# Below this many words of the same size, NumPy's per-call overhead outweighs the speedup.
_MIN_WORDS_TO_VECTORIZE = 16


class MergeTable:
    """A vocabulary's merge rules, as ``(left id, right id, merged id)`` in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._rank = {
            pair: rank for rank, pair in enumerate(_encode_pair(left, right).tolist())
        }
        self._pairs = pd.Index(list(self._rank), np.int64)
        self._pair_ranks = np.array([*self._rank.values(), -1])

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[offsets[i]:offsets[i + 1]]``; return new symbols and offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        sizes = 2 ** np.frexp(lengths)[1]
        for size in np.unique(sizes[lengths > 1]).tolist():
            word_indices = np.flatnonzero(sizes == size)
            batch_size = max(1, _SLOTS_PER_BATCH // size)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                mask = np.arange(size) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(size))[mask]
                slots = np.full(mask.shape, BLANK_ID, np.int64)
                slots[mask] = symbols[positions]
                if len(batch) >= _MIN_WORDS_TO_VECTORIZE:
                    slots = self._merge_side_by_side(slots)
                else:
                    slots = np.array(
                        [self._merge_word(word) for word in slots.tolist()]
                    )
                symbols[positions] = slots[mask]
        non_blank = symbols != BLANK_ID
        return (
            symbols[non_blank],
            np.r_[0, np.cumsum(non_blank)].astype(np.int32)[offsets],
        )

    def _merge_word(self, slots: list[int]) -> list[int]:
        size, get_rank = len(slots), self._rank.get
        next_pos = [*range(1, size), 0]
        prev_pos = [size - 1, *range(size - 1)]

        def compute_leaf(pos: int) -> int:
            rank = get_rank(_encode_pair(slots[pos], slots[next_pos[pos]]))
            return _NO_PAIR if rank is None else rank * size + pos

        tree = [_NO_PAIR] * size + [compute_leaf(pos) for pos in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], size)
            right = next_pos[left]
            slots[left], slots[right] = int(self._merged[rank]), BLANK_ID
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (prev_pos[left], left, right):
                node = size + changed
                tree[node] = compute_leaf(changed)
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return slots

    def _merge_side_by_side(self, words: np.ndarray) -> np.ndarray:
        """Run a vectorised ``_merge_word``, applying one merge per unfinished word each round."""
        n_words, size = words.shape
        slots = words.ravel()
        indices = np.arange(words.size).reshape(words.shape)
        next_pos, prev_pos = (
            np.roll(indices, shift, axis=1).ravel() for shift in (-1, 1)
        )
        levels = size.bit_length() - 1

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_idx = self._pairs.get_indexer(
                _encode_pair(slots[pos], slots[next_pos[pos]])
            )
            return np.where(
                pair_idx < 0,
                _NO_PAIR,
                self._pair_ranks[pair_idx] * size + (pos & size - 1),
            )

        trees = np.full((n_words, 2 * size), _NO_PAIR)
        has_pair = words[:, 1:] != BLANK_ID
        trees[:, size:-1][has_pair] = compute_leaves(indices[:, :-1][has_pair])
        for width in 2 ** np.arange(levels)[::-1]:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes, active = trees.ravel(), np.arange(n_words)
        while (active := active[trees[active, 1] != _NO_PAIR]).size:
            root = trees[active, 1]
            left = active * size + (root & size - 1)
            right = next_pos[left]
            slots[left], slots[right] = self._merged[root >> levels], BLANK_ID
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left, right])
            tree_offset = np.tile(active * 2 * size, 3)
            node = size + (changed & size - 1)
            min_values = np.concatenate(
                [compute_leaves(changed[: -len(right)]), np.full(len(right), _NO_PAIR)]
            )
            nodes[tree_offset + node] = min_values
            for _ in range(levels):
                min_values = np.minimum(min_values, nodes[tree_offset + (node ^ 1)])
                node >>= 1
                nodes[tree_offset + node] = min_values
        return words


def _encode_pair[T: (int, np.ndarray)](left: T, right: T) -> T:
    """Pack two ids into one integer. If either is blank, it is negative and matches no pair."""
    return left << 32 | right
