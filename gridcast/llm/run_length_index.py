"""A run-length index over repetitive text, and the matches it yields.

The index keeps one entry per run of equal letters in the Burrows-Wheeler
transform of the text: the places where a run begins or ends, with the
length that their suffix shares with its neighbour in sorted order.  Every
other place follows from those: it matches one byte less than the place
before it.  Streaming over the text in order thus gives, for each place, the
longest string that starts there and somewhere else too.
"""

from __future__ import annotations

import numpy as np


class RunLengthIndex:
    """Index of ``pieces``, arrays of letters from 0.

    ``ends`` holds the sampled run ends: places in the joined text and the
    length matched there.
    """

    def __init__(self, pieces: list[np.ndarray]):
        lengths = np.array([len(p) + 1 for p in pieces], np.int64)
        # Each piece ends in a letter of its own, so no match crosses an end.
        text = np.concatenate([part for i, p in enumerate(pieces) for part in (p, [-1 - i])])
        self.size = len(text)
        order, ranks = self._sort(text, int(lengths.max()))
        before = np.append(text[-1:], text[:-1])[order]
        change = np.flatnonzero(before[1:] != before[:-1])
        shared = self._shared(ranks, order[change], order[change + 1])
        self.runs = len(change) + 1
        self.ends = np.concatenate([order[change], order[change + 1]]), np.concatenate([shared, shared])

    @staticmethod
    def _sort(text: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sorted suffixes, and the rank of every place by its next 1, 2, 4, ... letters."""
        ranks, known = [np.unique(text, return_inverse=True)[1].astype(np.int32) + 1], 1
        while True:
            rank = ranks[-1].astype(np.int64)
            after = np.zeros(len(rank), np.int64)
            after[:-known] = rank[known:]
            key = rank << 32 | after
            order = np.argsort(key)
            key = key[order]
            rank = np.empty(len(rank), np.int32)
            rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0) + 1
            ranks.append(rank)
            known *= 2
            if known > longest or known >= len(text) or rank.max(initial=0) == len(rank):
                return order, ranks

    def _shared(self, ranks: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Letters that pairs of suffixes have in common at their start."""
        total = np.zeros(len(one), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            rank = ranks[level]
            here, there = one + total, two + total
            inside = np.maximum(here, there) < self.size
            same = np.zeros(len(one), bool)
            same[inside] = rank[here[inside]] == rank[there[inside]]
            total[same] += 1 << level
        return total

    def matching_statistics(self) -> np.ndarray:
        """For each place, the longest match elsewhere."""
        reach = np.zeros(self.size, np.int64)
        np.maximum.at(reach, self.ends[0], self.ends[0] + self.ends[1])
        place = np.arange(self.size)
        return np.maximum(np.maximum.accumulate(reach) - place, 0)

