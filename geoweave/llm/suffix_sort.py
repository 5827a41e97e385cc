"""Deep-shallow sorting of byte strings, with the lengths of their common prefixes."""

from __future__ import annotations

import numpy as np

SHALLOW = 3
END = -1


class BlindTrie:
    """A trie that stores only the positions where its strings differ.

    A string finds its place by the bytes at those positions alone, and one comparison with the string met there
    tells where it branches off.  A string that ends at a position comes before all that go on."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | None = None

    def insert(self, number: int) -> None:
        text = self.strings[number]
        if self.root is None:
            self.root = [None, [number]]
            return
        node, path = self.root, []
        while node[0] is not None:
            path.append(node)
            at = node[0]
            byte = text[at] if at < len(text) else END
            node = node[1].get(byte) or next(iter(node[1].values()))
        there = self.strings[node[1][0]]
        if there == text:
            node[1].append(number)
            return
        same = common_prefix(there, text)
        parent, edge = None, self.root
        for step in path:
            if step[0] >= same:
                edge = step
                break
            parent = step
            edge = step[1].get(text[step[0]] if step[0] < len(text) else END)
            if edge is None:
                break
        own = text[same] if same < len(text) else END
        if edge is not None and edge[0] == same:
            edge[1][own] = [None, [number]]
            return
        other = there[same] if same < len(there) else END
        branch = [same, {own: [None, [number]], other: edge}]
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]] if parent[0] < len(text) else END] = branch

    def order(self) -> list[int]:
        found, stack = [], [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if node[0] is None:
                found += node[1]
            else:
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        return found


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of the strings, and the common prefix of each with the one before it (0 for the first).

    A multikey quicksort takes eight bytes at a time and goes on only within runs of equal ones.  Runs that still
    hold several strings after three steps have long common prefixes; a blind trie orders each of them."""
    if not strings:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    heads = np.frombuffer(b"".join(s[:8 * SHALLOW].ljust(8 * SHALLOW, b"\0") for s in strings), ">u8")
    heads = heads.reshape(-1, SHALLOW).astype(np.uint64)
    order, run = np.arange(len(strings)), np.zeros(len(strings), np.int64)
    for level in range(SHALLOW):
        several = np.flatnonzero(np.bincount(run)[run] > 1)
        own = order[several]
        order[several] = own[np.lexsort((heads[own, level], run[several]))]
        key = heads[order, level]
        run = np.cumsum(np.r_[0, (run[1:] != run[:-1]) | (key[1:] != key[:-1])])
    begins = np.flatnonzero(np.r_[True, run[1:] != run[:-1], True])
    for i in np.flatnonzero(np.diff(begins) > 1):
        trie = BlindTrie(strings)
        for number in order[begins[i]:begins[i + 1]].tolist():
            trie.insert(number)
        order[begins[i]:begins[i + 1]] = trie.order()
    prefixes = np.zeros(len(strings), np.int64)
    inside = np.flatnonzero(run[1:] == run[:-1]) + 1
    for i in inside.tolist():
        prefixes[i] = common_prefix(strings[order[i - 1]], strings[order[i]])
    return order, prefixes
