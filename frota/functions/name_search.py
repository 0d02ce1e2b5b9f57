"""Search many names for the ones most similar to another, scoring only few of them.

Two names can be no more alike than the characters and words they share allow.
These are counted for all names at once. Short names may have all their characters
in a long one, so such pairs are then bounded by the characters they share in the
same order. ``sim`` scores those names whose bound reaches what is looked for, so
the result is that of scoring every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np

from frota.functions.similarity import sim

REPEATS = 8  # of a character in a name that are counted one by one
SLACK = 1e-3  # for rounding in bounds
BLOCK = 256  # names looked up at a time
LONGEST = 64  # characters of a name that are compared in order with many others at a time


def word_set_length(name: str) -> int:
    words = set(name.split())
    return sum(map(len, words)) + max(len(words) - 1, 0)


def sorted_words(name: str) -> str:
    return " ".join(sorted(name.split()))


class Spellings:
    """Many names at once, to count the characters that another one has in the same order."""

    def __init__(self, names: list[str]) -> None:
        self._codes = {ch: code for code, ch in enumerate(sorted(set().union(*names)), 1)}
        self._letters = np.zeros((len(names), LONGEST), np.int32)
        self._length = np.array([len(n) for n in names])
        for row, name in enumerate(names):
            self._letters[row, :len(name)] = [self._codes[ch] for ch in name[:LONGEST]]

    def in_order(self, name: str, at: np.ndarray) -> np.ndarray:
        """``similarity.lcs`` of ``name`` with the names ``at``; the shorter length, which is no less, if one is over ``LONGEST``."""
        length = self._length[at]
        if len(name) > LONGEST:
            return np.minimum(length, len(name))
        places = np.zeros(len(self._codes) + 1, np.uint64)
        for place, ch in enumerate(name):
            places[self._codes.get(ch, 0)] |= np.uint64(1 << place)
        places[0] = 0
        left = np.full(len(at), ~np.uint64(0))
        for letter in places[self._letters[at, :length.max(initial=0)].T]:
            met = left & letter
            left = (left + met) | (left - met)
        return np.where(length > LONGEST, np.minimum(length, len(name)), np.bitwise_count(~left))


class NameSearch:
    """``names`` in plain text order, ready to be searched."""

    def __init__(self, names) -> None:
        self.names = sorted(set(names))
        self._columns: dict[tuple[str, int], int] = {}
        for name in self.names:
            for mark in self._marks(name)[0]:
                self._columns.setdefault(mark, len(self._columns))
        self._table, self._beyond = self._counted(self.names)
        self._length = np.array([len(n) for n in self.names], np.float32)
        self._words_length = np.array([word_set_length(n) for n in self.names], np.float32)
        holders: dict[str, list[int]] = {}
        for at, name in enumerate(self.names):
            for word in set(name.split()):
                holders.setdefault(word, []).append(at)
        self._holders = {word: np.array(at) for word, at in holders.items()}
        self._spelled, self._sorted = Spellings(self.names), Spellings([sorted_words(n) for n in self.names])

    @staticmethod
    def _marks(name: str) -> tuple[list[tuple[str, int]], int]:
        """The n-th occurrence of each character, and how many are beyond ``REPEATS``."""
        counts = {ch: name.count(ch) for ch in set(name)}
        marks = [(ch, n) for ch, count in counts.items() for n in range(min(count, REPEATS))]
        return marks, len(name) - len(marks)

    def _counted(self, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        table, beyond = np.zeros((len(names), len(self._columns)), np.float32), np.zeros(len(names), np.float32)
        for row, name in enumerate(names):
            marks, beyond[row] = self._marks(name)
            table[row, [self._columns[m] for m in marks if m in self._columns]] = 1
        return table, beyond

    def _bounds(self, names: list[str], floors: Iterable[float] = repeat(0.0)) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Each name with two figures for all names searched: the most that the score can be, and the score where it is plain, else -1.

        Bounds are drawn tighter where they reach the name's floor and the best plain score.
        """
        floors = iter(floors)
        for start in range(0, len(names), BLOCK):
            block = names[start:start + BLOCK]
            table, beyond = self._counted(block)
            for name, common, more in zip(block, table @ self._table.T, beyond):
                common = common + np.minimum(more, self._beyond)
                words = np.zeros(len(self.names), np.float32)  # length of the shared words, joined
                for word in set(name.split()):
                    if word in self._holders:
                        words[self._holders[word]] += len(word) + 1
                shared = words > 0
                words -= shared
                own = word_set_length(name)
                least = np.maximum(np.minimum(self._words_length, own), 1)
                longer, shorter = np.maximum(self._length, len(name)), np.minimum(self._length, len(name))
                near = longer < 1.5 * shorter
                scale = np.where(longer < 8 * shorter, 0.9, 0.6)
                part = np.minimum(200 * common / (least + common), 100)
                whole = np.maximum(200 * common / np.maximum(self._words_length + own, 1), 190 * words / (words + least))
                by_word = np.where(shared, 0.95 * scale * 100.0, 0.0)
                most = np.where(near, whole, np.maximum(scale * part, by_word))
                plain = np.where(~near & shared & (part < 95 - SLACK), by_word, -1.0)
                plain[common == 0] = 0.0
                far = np.flatnonzero(~near & (plain < 0) & (most + SLACK >= max(next(floors), plain.max(initial=0))))
                if far.size:
                    part, by_order = (200 * n / (least[far] + n) for n in (self._spelled.in_order(name, far), self._sorted.in_order(sorted_words(name), far)))
                    most[far] = np.minimum(most[far], np.maximum(scale[far] * part, np.where(shared[far], by_word[far], 0.95 * scale[far] * by_order)))
                    plain[far] = np.where(shared[far] & (part < 95 - SLACK), by_word[far], -1.0)
                yield name, most + SLACK, plain

    def best(self, names: list[str], least: list[float]) -> list[str | None]:
        """The most similar name for each of ``names``, the first in text order of equals; None if it scores below ``least``."""
        found = []
        for (name, most, plain), floor in zip(self._bounds(names, least), least):
            at = int(plain.argmax())
            top = round(float(plain[at]), 8)
            rest = np.flatnonzero((plain < 0) & (most >= max(top, floor)))
            for other in rest[np.argsort(-most[rest], kind="stable")].tolist():
                if most[other] < top:
                    break
                score = round(sim(name, self.names[other]), 8)
                if score > top or (score == top and other < at):
                    top, at = score, other
            found.append(self.names[at] if top >= floor - SLACK else None)
        return found

    def alike(self, names: list[str], threshold: float) -> Iterator[list[str]]:
        """For each of ``names`` all names that score at least ``threshold`` with it."""
        for name, most, plain in self._bounds(names, repeat(threshold)):
            yield [self.names[at] for at in np.flatnonzero((most >= threshold) & ((plain < 0) | (plain >= threshold))).tolist()
                   if plain[at] >= 0 or sim(name, self.names[at]) >= threshold]
