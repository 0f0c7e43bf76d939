"""A Gray-order hierarchical index over 64-bit codes, for Hamming range joins.

Codes are sorted by Gray rank, so neighbours differ in few bits. Runs of codes
become nodes that keep the bits all their codes share, as a pattern and a mask;
runs of nodes become nodes of the next level up. Two codes differ at least where
their nodes' shared bits differ, so whole groups are left out as soon as these
differences exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN = 16
#: Pairs of nodes that are opened at once; bounds the memory of a join.
STEP = 8192


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The index over distinct ``codes`` (uint64)."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        every, some = self.codes, self.codes
        self.levels = [(self.codes, np.full(len(codes), ~np.uint64(0)))]
        while len(every) > 1:
            starts = np.arange(0, len(every), FAN)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            self.levels.append((every, ~(every ^ some)))

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``codes`` of all pairs that differ in at most ``radius`` bits, each pair once, in blocks."""
        top = len(self.levels) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            if len(a) > STEP:
                todo += [(level, a[i : i + STEP], b[i : i + STEP]) for i in range(0, len(a), STEP)]
                continue
            below = len(self.levels[level - 1][0])
            steps = np.arange(FAN)
            left = (a[:, None, None] * FAN + steps[None, :, None] + 0 * steps).ravel()
            right = (b[:, None, None] * FAN + steps[None, None, :] + 0 * steps[:, None]).ravel()
            there = (left < below) & (right < below) & (left <= right)
            left, right = left[there], right[there]
            pattern, mask = self.levels[level - 1]
            apart = np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right])
            near = apart <= radius
            if near.any():
                todo.append((level - 1, left[near], right[near]))


def linked_groups(codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in index order, and for each the smallest code it is linked to by any chain."""
    index = GrayIndex(np.unique(codes))
    place = np.arange(len(index.codes))
    pairs = [p for p in index.links(radius) if len(p[0])]
    while pairs:
        before = place.copy()
        for a, b in pairs:
            low = np.minimum(place[a], place[b])
            np.minimum.at(place, place[a], low)
            np.minimum.at(place, place[b], low)
            np.minimum.at(place, a, low)
            np.minimum.at(place, b, low)
        place = place[place]
        if np.array_equal(before, place):
            break
    least = index.codes.copy()
    np.minimum.at(least, place, index.codes)
    return index.codes, least[place]
