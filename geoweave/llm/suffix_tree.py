"""Suffix trees of word sequences, for the longest common extension of any two places in constant time."""

from __future__ import annotations

from itertools import groupby

import numpy as np


def grow(text: list[int], symbols: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's suffix tree of ``text``, whose last symbol occurs once and whose symbols lie below ``symbols``.

    Returns where the label of the edge into each node starts and ends, and the edges: node * symbols + first symbol
    to child.  Node 0 is the root.  The text is read once, in linear time."""
    size, starts, ends, links, edges = len(text), [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        fresh = 0
        while waiting:
            if not length:
                edge = i
            key = node * symbols + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                parent = node
            else:
                span = ends[child] - starts[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                place = starts[child] + length
                if text[place] == symbol:
                    links[fresh] = node if fresh else 0
                    length += 1
                    break
                parent = len(starts)
                starts.append(starts[child])
                ends.append(place)
                links.append(0)
                edges[key] = parent
                starts[child] = place
                edges[parent * symbols + text[place]] = child
                edges[parent * symbols + symbol] = len(starts)
            starts.append(i)
            ends.append(size)
            links.append(0)
            if fresh:
                links[fresh] = parent
            fresh = parent
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return starts, ends, edges


class Extensions:
    """The longest common extension of any two places of a sequence of numbers from 1 up, and the order of its suffixes.

    An Euler tour of the suffix tree notes the string depth of each node that it passes.  Two places have in common
    what the lowest node between their leaves spells out, the least depth in that part of the tour."""

    def __init__(self, text: list[int]):
        size, symbols = len(text) + 1, max(text, default=0) + 1
        starts, ends, edges = grow([*text, 0], symbols)
        children = {node: [edges[k] for k in keys] for node, keys in groupby(sorted(edges), lambda k: k // symbols)}
        tour, order, leaves, depths = [], [], [], [0] * len(starts)
        todo = [0]
        while todo:
            node = todo.pop()
            if node < 0:
                tour.append(depths[~node])
                continue
            depth = depths[node]
            if node in children:
                for child in reversed(children[node]):
                    depths[child] = depth + ends[child] - starts[child]
                    todo += ~node, child
            else:
                order.append(size - depth)
                leaves.append(len(tour))
            tour.append(depth)
        self.tour, self.leaf, self.rank = np.array(tour), np.empty(size, np.int64), np.empty(size, np.int64)
        self.leaf[order], self.rank[order] = leaves, np.arange(size)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of what follows both of two different places, for arrays of places; the end is a place, too.

        A minimum over any stretch comes from two entries of a table of minima over powers of two, of which one level
        is held at a time."""
        first, last = np.minimum(self.leaf[a], self.leaf[b]), np.maximum(self.leaf[a], self.leaf[b])
        level, least, found = np.frexp(last - first + 1)[1] - 1, self.tour, np.zeros(len(first), np.int64)
        for k in range(int(level.max(initial=-1)) + 1):
            now = np.flatnonzero(level == k)
            found[now] = np.minimum(least[first[now]], least[last[now] - (1 << k) + 1])
            least = np.minimum(least[:-(1 << k)], least[1 << k:])
        return found
