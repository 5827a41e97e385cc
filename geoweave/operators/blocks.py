"""Cut outlines to square blocks, so that no later step has to carry or search a whole large outline."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from geoweave.functions import planar

Parts = list[list[np.ndarray]]


def keep_side(parts: Parts, a: tuple[float, float], b: tuple[float, float]) -> Parts:
    """What lies left of the line from ``a`` to ``b``; a part goes with its shell."""
    cut = [[planar.clip_halfplane(ring, a, b) for ring in part] for part in parts]
    return [[ring for ring in part if len(ring) >= 3] for part in cut if len(part[0]) >= 3]


def keep_near(parts: Parts, a: tuple[float, float], b: tuple[float, float]) -> Parts:
    """The stretches of lines whose segments aren't wholly right of the line from ``a`` to ``b``; segments stay whole."""
    found = []
    for (line,) in parts:
        left = (b[0] - a[0]) * (line[:, 1] - a[1]) - (b[1] - a[1]) * (line[:, 0] - a[0]) >= 0
        near = left[:-1] | left[1:] if len(line) > 1 else left
        borders = np.flatnonzero(np.diff(np.r_[False, near, False])).reshape(-1, 2)
        found += [[line[start:end + 1]] for start, end in borders.tolist()]
    return found


def halved(parts: Parts, columns: tuple[int, int], rows: tuple[int, int], size: float, margin: tuple[float, float],
           small: int = 0, keep: Callable = keep_side) -> Iterator[tuple[int, int, Parts]]:
    """(column, row, parts) for every block in the given ranges, first and last, that the outline may reach.

    The longer range is halved again and again, and each half keeps the outline up to ``margin`` beyond its border.  So
    the work grows with the outline's length and the logarithm of the number of blocks.  Where the cut leaves edges of its
    own, they lie outside the block.  Outlines of at most ``small`` vertices are handed to their blocks uncut.  For lines,
    ``keep`` is ``keep_near``."""
    todo = [(parts, columns, rows)]
    while todo:
        parts, (c0, c1), (r0, r1) = todo.pop()
        if not parts:
            continue
        if (c0, r0) == (c1, r1):
            yield c0, r0, parts
        elif sum(len(ring) for part in parts for ring in part) <= small:
            for column in range(c0, c1 + 1):
                for row in range(r0, r1 + 1):
                    yield column, row, parts
        elif c1 - c0 >= r1 - r0:
            middle = (c0 + c1 + 1) // 2
            low, high = middle * size + margin[0], middle * size - margin[0]
            todo.append((keep(parts, (low, 0.0), (low, 1.0)), (c0, middle - 1), (r0, r1)))
            todo.append((keep(parts, (high, 1.0), (high, 0.0)), (middle, c1), (r0, r1)))
        else:
            middle = (r0 + r1 + 1) // 2
            low, high = middle * size + margin[1], middle * size - margin[1]
            todo.append((keep(parts, (1.0, low), (0.0, low)), (c0, c1), (r0, middle - 1)))
            todo.append((keep(parts, (0.0, high), (1.0, high)), (c0, c1), (middle, r1)))


def block_range(parts: Parts, size: float, margin: tuple[float, float]) -> tuple[tuple[int, int], tuple[int, int]]:
    """The first and last column, and the first and last row, of the blocks within ``margin`` of an outline's box."""
    vertices = np.vstack([ring for part in parts for ring in part])
    low, high = np.floor((vertices.min(axis=0) - margin) / size), np.floor((vertices.max(axis=0) + margin) / size)
    return (int(low[0]), int(high[0])), (int(low[1]), int(high[1]))


def edges_of(parts: Parts) -> np.ndarray:
    """All edges of open rings as rows x0, y0, x1, y1."""
    rings = [ring for part in parts for ring in part]
    return np.vstack([np.hstack([ring, np.roll(ring, -1, axis=0)]) for ring in rings]) if rings else np.zeros((0, 4))
