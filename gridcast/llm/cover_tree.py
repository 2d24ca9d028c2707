"""Exact search for large inner products with a cover tree.

Vectors get one more component that brings them all to the same length.  A
query without that component then has its largest inner product with the
vector at the smallest angle.  Each node of the tree has one of its vectors
as centre and a covering angle that reaches all others, which bounds every
inner product below the node from both sides.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

#: Members up to which a node is not split.
LEAF = 128
#: Most children of a node; vectors that need more are too scattered for a split to help.
CHILDREN = 24
#: Covering angle of a child, as a share of its parent's.
SHRINK = 0.7
#: Bits of a key that hold a vector's place in its block.
PLACE_BITS = 20
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    centre: int
    angle: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def angles(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(others @ one, -1.0, 1.0))


class CoverTree:
    """Whole-number vectors of one block, in the order in which ties are broken."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)  # sums of whole numbers under 2^53 stay exact
        squares = (self.vectors ** 2).sum(axis=1)
        self.length = max(1.0, float(np.sqrt(squares.max(initial=0))))
        rest = np.sqrt(np.maximum(self.length ** 2 - squares, 0.0))
        self.unit = np.column_stack([self.vectors, rest]) / self.length
        everything = np.arange(len(vectors))
        self.root = self._node(0, everything, angles(self.unit[0], self.unit))

    def _node(self, centre: int, members: np.ndarray, away: np.ndarray) -> Node:
        top = Node(centre, float(away.max()), members)
        waiting = [(top, away)]
        while waiting:
            node, away = waiting.pop()
            if len(node.members) <= LEAF or node.angle < 1e-6:
                continue
            reach, centres, nearest = node.angle * SHRINK, [node.centre], np.zeros(len(away), np.int64)
            away = away.copy()
            while len(centres) <= CHILDREN and away.max() > reach:
                centres.append(int(node.members[away.argmax()]))
                new = angles(self.unit[centres[-1]], self.unit[node.members])
                nearest[new < away] = len(centres) - 1
                away = np.minimum(away, new)
            if len(centres) > CHILDREN:
                continue
            for number, own in enumerate(centres):
                inside = nearest == number
                if inside.any():
                    child = Node(own, float(away[inside].max()), node.members[inside])
                    node.children.append(child)
                    waiting.append((child, away[inside]))
        return top

    def _bounds(self, node: Node, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that a vector below ``node`` can have with each query."""
        scale = lengths * self.length
        turn = np.arccos(np.clip(queries @ self.vectors[node.centre] / scale, -1.0, 1.0))
        slack = 1e-6 * scale + 1e-6
        return (scale * np.cos(np.minimum(turn + node.angle, np.pi)) - slack,
                scale * np.cos(np.maximum(turn - node.angle, 0.0)) + slack)

    def search(self, queries: np.ndarray, windows: np.ndarray, low: np.ndarray, high: np.ndarray, most: int,
               allowed) -> np.ndarray:
        """The first ``most`` vectors of each window by falling inner product, ties by place.

        Window ``w`` asks for products of ``queries[windows[w]]`` from
        ``low[w]`` to ``high[w]``; ``allowed(windows, places)`` tells which
        vectors each window accepts.  Nodes are opened best first; one that
        lies outside a window, or below what the window already holds, is
        skipped for it.  Returns keys, ``NONE`` where too few were found;
        ``found`` takes them apart.
        """
        queries = queries.astype(np.float64)
        lengths = np.maximum(np.sqrt((queries ** 2).sum(axis=1)), 1e-9)
        held = np.full((len(windows), most), NONE)
        heap, count = [(0.0, 0, self.root, np.arange(len(windows)))], 0
        while heap:
            _, _, node, asking = heapq.heappop(heap)
            asked, which = np.unique(windows[asking], return_inverse=True)
            least, largest = self._bounds(node, queries[asked], lengths[asked])
            least, largest = least[which], largest[which]
            worst = np.where(held[asking, -1] == NONE, -np.inf, held[asking, -1] >> PLACE_BITS)
            open_ = (largest >= np.maximum(low[asking], worst)) & (least <= high[asking])
            if not open_.any():
                continue
            asking = asking[open_]
            if node.children:
                for child in node.children:
                    count += 1
                    near = queries[windows[asking]] @ self.vectors[child.centre]
                    heapq.heappush(heap, (-float(near.max()), count, child, asking))
                continue
            for at in range(0, len(node.members), 1024):
                self._verify(node.members[at:at + 1024], queries, windows, asking, low, high, held, allowed)
        return held

    def _verify(self, places, queries, windows, asking, low, high, held, allowed) -> None:
        most = held.shape[1]
        asked, which = np.unique(windows[asking], return_inverse=True)
        products = np.rint(queries[asked] @ self.vectors[places].T).astype(np.int64)
        for first in range(0, len(asking), 512):
            some = asking[first:first + 512]
            score = products[which[first:first + 512]]
            keys = (score << PLACE_BITS) + ((1 << PLACE_BITS) - 1 - places)
            fits = (score >= low[some][:, None]) & (score <= high[some][:, None]) & (keys > held[some, -1:]) & allowed(some, places)
            better = np.flatnonzero(fits.any(axis=1))
            if len(better):
                both = np.concatenate([held[some[better]], np.where(fits[better], keys[better], NONE)], axis=1)
                best = np.partition(both, both.shape[1] - most, axis=1)[:, -most:]
                held[some[better]] = np.sort(best, axis=1)[:, ::-1]


def found(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, inner product and place of each key that is there."""
    window, column = np.nonzero(keys != NONE)
    key = keys[window, column]
    return window, key >> PLACE_BITS, (1 << PLACE_BITS) - 1 - (key & ((1 << PLACE_BITS) - 1))
