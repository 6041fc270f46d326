"""Suffix array construction and binary search over one shard's words (Manber and Myers, 1993)."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ledgerloom.llm.batches import TokenizedTexts

_NO_WORD = -1


class Matches(NamedTuple):
    """Match ranges: suffixes ``order[low:high]`` begin with ``length`` query words from ``start``.

    Each start position has one entry per length at which some of its occurrences stop matching.
    Entries are ordered by increasing length, so the last one for a start is its longest match.
    """

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        """Return the entries selected by an index array or a boolean mask."""
        return Matches(*(column[indexer] for column in self))


def offsets_with_separators(words: TokenizedTexts) -> np.ndarray:
    """Return each text's start offset and the final end offset, with a separator after each."""
    return words.bounds + np.arange(len(words.bounds))


class SuffixArray:
    """The suffixes of a batch of texts, sorted in ``order``. Each text has a unique terminator."""

    def __init__(self, words: TokenizedTexts):
        self._distinct = words.distinct
        self._texts = len(words.bounds) - 1
        self._starts = offsets_with_separators(words)
        self._symbols = np.insert(
            words.codes + self._texts, words.bounds[1:], range(self._texts)
        )
        self.order = _sort_suffixes(self._symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions taken from ``order`` to text indices and word offsets within each text."""
        text_indices = np.searchsorted(self._starts, positions, side="right") - 1
        return text_indices, positions - self._starts[text_indices]

    def search(self, words: TokenizedTexts) -> Matches:
        """Look up every suffix of the query texts in one vectorized search.

        Each ``start`` is a position in the layout given by ``offsets_with_separators``. A suffix's
        range is narrowed one word at a time, using two binary searches, until it is empty.
        """
        code_to_symbol = pc.add(
            pc.index_in(words.distinct, self._distinct), self._texts
        )
        symbols = code_to_symbol.fill_null(_NO_WORD).to_numpy()[words.codes]
        symbols = np.insert(symbols, words.bounds[1:], _NO_WORD)
        start = np.flatnonzero(symbols != _NO_WORD)
        low = np.zeros_like(start)
        high = np.full_like(start, len(self.order))
        matches = [np.zeros((len(Matches._fields), 0), np.int64)]
        length = 0
        while len(start):
            targets = symbols[start + length]
            next_low = self._first_not_below(targets, low, high, length)
            next_high = self._first_not_below(targets + 1, next_low, high, length)
            if length:
                entries = np.array([start, np.full_like(start, length), low, high])
                matches.append(entries[:, next_high - next_low < high - low])
            is_active = next_low < next_high
            start = start[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1
        return Matches(*np.hstack(matches))

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) >> 1
            symbol = self._symbols.take(
                self.order.take(middle, mode="clip") + depth, mode="clip"
            )
            is_below = (symbol < targets) & (middle < high)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by as many symbols as fit in one integer, then break ties by prefix doubling."""
    count = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // symbol_bits
    keys = np.zeros(count, np.int64)
    for shift in range(min(prefix_length, count)):
        keys <<= symbol_bits
        keys[: count - shift] |= symbols[shift:]
    order = np.arange(count)
    slots = np.arange(count)
    ranks = np.zeros(count, np.int64)
    while len(slots):
        key_order = keys.argsort()
        order[slots] = suffixes = order[slots][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * count + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
