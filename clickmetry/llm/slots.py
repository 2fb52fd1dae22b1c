"""Minimal perfect hashing of 128-bit digests, for whole numpy arrays at once."""

from __future__ import annotations

import numpy as np

from clickmetry.llm.words import mix

LEVELS, ROOM = 40, 2  # a level has this many places for each digest that reaches it


class Slots:
    """Gives each of ``n`` distinct digests a number of its own below ``n``, and -1 to all others.

    On each level the digests are hashed to places, and those alone in theirs stay there; the rest go on
    to the next level. A digest's number is the rank of its place. Each slot keeps its digest, so a
    lookup also tells whether the digest is one of those that the slots were made for.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        left, before = np.arange(len(high)), 0
        while len(left):
            if len(self.levels) == LEVELS:
                raise ValueError("digests to be numbered must be distinct")
            places = self._places(high[left], low[left], len(self.levels), ROOM * len(left))
            alone = np.bincount(places, minlength=ROOM * len(left)) == 1
            self.levels.append((before, np.where(alone, np.cumsum(alone) - 1 + before, -1)))
            before += int(alone.sum())
            left = left[~alone[places]]
        self.high = self.low = np.zeros(len(high), high.dtype)
        numbers = self._numbers(high, low)
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self.high[numbers], self.low[numbers] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, room: int) -> np.ndarray:
        mixed = mix(high.view(np.uint64) ^ mix(low.view(np.uint64) + np.uint64(level)))
        return (mixed % np.uint64(room)).astype(np.int64)

    def _numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(high), -1), np.arange(len(high))
        for level, (_, ranks) in enumerate(self.levels):
            found = ranks[self._places(high[left], low[left], level, len(ranks))]
            numbers[left] = found
            left = left[found < 0]
        return numbers

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each digest, or -1."""
        if not len(self.high):
            return np.full(len(high), -1)
        numbers = self._numbers(high, low)
        return np.where((numbers >= 0) & (self.high[numbers] == high) & (self.low[numbers] == low), numbers, -1)
