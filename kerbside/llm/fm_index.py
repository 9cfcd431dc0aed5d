"""A compressed full-text index (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from kerbside.llm import ragged


class _BitVector:
    """A packed bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = ragged.lengths_to_offsets(
            np.bitwise_count(self._words)
        ).astype(np.int32)
        self.zeros = len(bits) - int(self._ones_before[-1])

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & mask
        )


class WaveletTree:
    """A wavelet tree over non-negative integers, with each level's nodes concatenated into one bit vector."""

    def __init__(self, values: np.ndarray, max_value: int) -> None:
        self._levels = []
        for bit_index in reversed(range(int(max_value).bit_length())):
            bits = (values >> bit_index & 1).astype(bool)
            self._levels.append((bit_index, _BitVector(bits)))
            values = np.concatenate([values[~bits], values[bits]])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (its occurrences before the given position) plus a constant per-value offset."""
        for bit_index, level in self._levels:
            ones = level.ones(positions)
            zeros = positions - ones
            positions = zeros + (values >> bit_index & 1) * (ones - zeros + level.zeros)
        return positions

    def any_below(self, bounds: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Return whether each span, given as a (start, stop) column, contains a value less than its bound."""
        n_below = np.zeros(len(bounds), np.int64)
        for bit_index, level in self._levels:
            ones = level.ones(spans)
            bit = bounds >> bit_index & 1
            zeros = spans - ones
            n_below += bit * (zeros[1] - zeros[0])
            spans = zeros + bit * (ones - zeros + level.zeros)
        return n_below > 0


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each 0 terminates a text and sorts as a unique sentinel before all symbols."""
    is_sentinel = text == 0
    ranks = np.where(
        is_sentinel, np.cumsum(is_sentinel), text + np.count_nonzero(is_sentinel)
    )
    step = 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-step] += ranks[step:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(text):
            return order
        step *= 2


class FMIndex:
    """An FM-index over one or more texts of positive integer symbols. Each text has an arbitrary integer owner id.

    It stores only wavelet trees of the Burrows-Wheeler transform and the owner ids, not the text or the suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(symbols.astype(np.int64), offsets[1:], 0)
        order = _suffix_array(text)
        self._size = len(text)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        self._owner_tree = WaveletTree(
            np.repeat(owner_ranks, np.diff(offsets) + 1)[order], len(self._owners)
        )
        # Reserve one extra symbol to represent all out-of-alphabet symbols.
        alphabet = np.arange(text.max() + 2)
        self._transform = WaveletTree(text[order - 1], alphabet[-1])
        self._shift = ragged.lengths_to_offsets(
            np.bincount(text)
        ) - self._transform.descend(alphabet, np.zeros_like(alphabet))

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        query_owners: np.ndarray,
    ) -> np.ndarray:
        """Return the longest suffix match length of each ``symbols[start:stop]`` in texts with a smaller owner id."""
        lengths = np.zeros(len(stops), np.int64)
        active = np.flatnonzero(starts < stops)
        owner_bounds = np.searchsorted(self._owners, query_owners)
        intervals = np.tile(np.array([[0], [self._size]]), len(active))
        while len(active):
            positions = stops[active] - lengths[active] - 1
            symbol = np.minimum(symbols[positions], len(self._shift) - 1).astype(
                np.int64
            )
            intervals = self._shift[symbol] + self._transform.descend(symbol, intervals)
            matched = self._owner_tree.any_below(owner_bounds[active], intervals)
            lengths[active[matched]] += 1
            still_active = matched & (positions > starts[active])
            active = active[still_active]
            intervals = np.compress(still_active, intervals, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        query_owners: np.ndarray,
        min_length: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan texts backwards and yield (text index, start, stop) for matches of at least ``min_length`` symbols.

        The yielded spans cover every such match. Scanning a text stops once a match extends to its start.
        """
        active = np.flatnonzero(stops - starts >= min_length)
        stops = stops[active]
        while len(active):
            lengths = self.matching_statistics(
                symbols, starts[active], stops, query_owners[active]
            )
            is_long = lengths >= min_length
            yield active[is_long], (stops - lengths)[is_long], stops[is_long]
            still_active = stops - starts[active] > np.maximum(lengths, min_length)
            active = active[still_active]
            stops = stops[still_active] - 1
