"""A full-text index over a sequence of word numbers.

Holds the Burrows-Wheeler transform of the sequence in a wavelet matrix and
the positions of some suffixes. Number 0 is a break: no phrase crosses it.
"""

from __future__ import annotations

import numpy as np

from smogscope.llm.textbytes import spread

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``symbols`` ends with a break,
    and breaks rank by position, so a comparison ends at the first one."""
    n = len(symbols)
    width = max(1, 62 // int(symbols.max(initial=0) + 1).bit_length())
    bits = 62 // width
    key, open_ = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for j in range(width):
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: n - j] = symbols[j:]
        key = (key << bits) | np.where(open_, ahead, 0)
        open_ &= ahead > 0
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.r_[True, key[1:] != key[:-1]] | ~open_[order]
    places = np.arange(n)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    tied = places[~new | ~np.r_[new[1:], True]]
    while len(tied):
        at = order[tied]
        key = rank[at] * n + rank[at + width]
        turn = np.argsort(key, kind="stable")
        at, key = at[turn], key[turn]
        new = np.r_[True, key[1:] != key[:-1]]
        order[tied] = at
        rank[at] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | ~np.r_[new[1:], True]]
        width *= 2
    return order


class PhraseIndex:
    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        column = symbols[order - 1]
        # Phrases end at breaks, so a walk to the left may stop right after one.
        kept = (order % SAMPLE_EVERY == 0) | (column == 0)
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]
        self.levels = []
        starts = np.zeros(alphabet, dtype=np.int64)
        letters = np.arange(alphabet)
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            high = ((column >> bit) & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(high, dtype=np.int32)])
            zeros = len(column) - int(ones[-1])
            self.levels.append((bit, ones, zeros))
            column = np.concatenate([column[~high], column[high]])
            up = ones[starts]
            starts = np.where((letters >> bit) & 1, zeros + up, starts - up)
        self.starts = starts

    def rank(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Times ``letter`` stands in the transform before ``row``."""
        for bit, ones, zeros in self.levels:
            up = ones[row]
            row = np.where((letter >> bit) & 1, zeros + up, row - up)
        return row - self.starts[letter]

    def step_left(self, row: np.ndarray) -> np.ndarray:
        """Row of the suffix that begins one place earlier."""
        letter = np.zeros(len(row), dtype=np.int64)
        for bit, ones, zeros in self.levels:
            up = ones[row]
            high = ones[row + 1] > up
            letter |= high.astype(np.int64) << bit
            row = np.where(high, zeros + up, row - up)
        return self.first[letter] + row - self.starts[letter]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase (one
        per line of ``phrases``), read from its last word to its first."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        alive = np.flatnonzero(low < high)
        for j in range(phrases.shape[1] - 2, -1, -1):
            letter = phrases[alive, j]
            start = self.first[letter]
            low[alive], high[alive] = start + self.rank(letter, low[alive]), start + self.rank(letter, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and start position of every occurrence."""
        phrase, place = spread(high - low)
        row = low[phrase] + place
        found = np.zeros(len(row), dtype=np.int64)
        left = np.arange(len(row))
        steps = 0
        while len(left):
            known = self.kept_before[row + 1] > self.kept_before[row]
            found[left[known]] = self.positions[self.kept_before[row[known]]] + steps
            left, row = left[~known], self.step_left(row[~known])
            steps += 1
        return phrase, found
