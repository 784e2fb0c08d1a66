"""Apply BPE merges using segment trees.

Each word has a tree with one leaf per symbol, keyed by the rank of the pair starting there and then by the symbol's
position. Internal nodes store the minimum of their children, so the root is the leftmost lowest-ranked pair. A merge
updates three leaves, each propagating to the root in O(log n). A word of n symbols costs O(n log n).
"""

from collections.abc import Sequence

import numpy as np

_NO_SYMBOL = -1
# Each batch of trees fits in the CPU cache. With only a few trees, NumPy call overhead outweighs vectorization.
_MAX_LEAVES_PER_BATCH = 2**16
_MIN_VECTORIZED_TREES = 16


class MergeRules:
    """A vocabulary's merge rules as (left, right, merged) token ids, in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.no_rank = len(merges)
        self.merged = np.array([merged for _, _, merged in merges], np.int64)
        self._rank_by_pair = {
            _pair_key(left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        sorted_entries = [
            *sorted(self._rank_by_pair.items()),
            (np.iinfo(np.int64).max, self.no_rank),
        ]
        self._pairs, self._ranks = np.array(sorted_entries, np.int64).T.copy()

    def rank(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(_pair_key(left, right), self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pair_key(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_rank
        )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each word until no mergeable pair remains.

    Input and output use the same layout: a flat array of all symbols and an array of word lengths.
    """
    merged = symbols.astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    # Pad to the next power of two strictly above the length, so every word ends with an empty leaf.
    widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        word_indices = np.flatnonzero(widths == width)
        batch_size = max(1, _MAX_LEAVES_PER_BATCH // width)
        for batch_start in range(0, len(word_indices), batch_size):
            batch_indices = word_indices[batch_start : batch_start + batch_size]
            symbol_mask = np.arange(width) < lengths[batch_indices, None]
            symbol_indices = (offsets[batch_indices, None] + np.arange(width))[
                symbol_mask
            ]
            padded = np.full(symbol_mask.shape, _NO_SYMBOL)
            padded[symbol_mask] = merged[symbol_indices]
            merged[symbol_indices] = _Forest(padded, rules).merge_all()[symbol_mask]
    return filter_lists(merged, lengths, merged != _NO_SYMBOL)


def filter_lists(
    values: np.ndarray, lengths: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter flattened lists by ``mask``, returning the selected values and the new list lengths."""
    return values[mask], sum_lists(mask, lengths)


def sum_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list in a flattened array. Empty lists sum to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths, dtype=np.int64)], prepend=0)


class _Forest:
    """Segment trees for a batch of words padded to the same width.

    A word is identified by ``offset``, the index of its first symbol. Its tree starts at ``2 * offset``, with the root
    at node 1. The same methods run vectorized over an array of offsets for many words, or on plain lists for a single
    long word.
    """

    def __init__(self, words: np.ndarray, rules: MergeRules):
        self._count, self._width = num_words, width = words.shape
        positions = np.arange(width)
        nodes = np.zeros((num_words, 2 * width), np.int64)
        nodes[:, width:] = (
            rules.ranks(words, np.roll(words, -1, axis=1)) * width + positions
        )
        level_size = width
        while level_size > 1:
            children = nodes[:, level_size : 2 * level_size]
            nodes[:, level_size // 2 : level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level_size //= 2

        self._no_rank = rules.no_rank
        self._in_step = num_words >= _MIN_VECTORIZED_TREES
        self._smaller, self._rank = (
            (np.minimum, rules.ranks) if self._in_step else (min, rules.rank)
        )
        self._merged = rules.merged.take if self._in_step else rules.merged.item
        arrays = (
            words,
            nodes,
            np.tile(np.roll(positions, -1), num_words),
            np.tile(np.roll(positions, 1), num_words),
        )
        self._symbols, self._nodes, self._following, self._preceding = (
            array.ravel() if self._in_step else array.ravel().tolist()
            for array in arrays
        )

    def merge_all(self) -> np.ndarray:
        offsets = np.arange(self._count) * self._width
        if self._in_step:
            while (offsets := offsets[self._can_merge(offsets)]).size:
                self._merge_best(offsets)
        else:
            for offset in offsets.tolist():
                while self._can_merge(offset):
                    self._merge_best(offset)
        return np.reshape(self._symbols, (self._count, self._width))

    def _can_merge(self, offset):
        return self._nodes[2 * offset + 1] < self._no_rank * self._width

    def _merge_best(self, offset) -> None:
        rank, left = divmod(self._nodes[2 * offset + 1], self._width)
        right = self._following[offset + left]
        prev_pos = self._preceding[offset + left]
        next_pos = self._following[offset + right]
        merged = self._merged(rank)
        self._symbols[offset + left], self._symbols[offset + right] = merged, _NO_SYMBOL
        self._following[offset + left], self._preceding[offset + next_pos] = (
            next_pos,
            left,
        )
        self._update(offset, right, self._no_rank)
        self._update(offset, left, self._rank(merged, self._symbols[offset + next_pos]))
        self._update(
            offset, prev_pos, self._rank(self._symbols[offset + prev_pos], merged)
        )

    def _update(self, offset, position, rank) -> None:
        nodes = self._nodes
        tree_offset = 2 * offset
        node = self._width + position
        nodes[tree_offset + node] = min_key = rank * self._width + position
        for _ in range(self._width.bit_length() - 1):
            min_key = self._smaller(min_key, nodes[tree_offset + (node ^ 1)])
            node = node >> 1
            nodes[tree_offset + node] = min_key


def _pair_key(left, right):
    """Pack two token ids into one integer key. The key is negative if either id is ``_NO_SYMBOL``."""
    return left << 32 | right
