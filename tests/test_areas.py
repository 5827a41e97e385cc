"""Vegetation index by area against a test of every pixel, and outlines cut to blocks against whole ones."""

import math

import numpy as np
from geoweave.operators.blocks import block_range, edges_of, halved


def star(r, n, centre=(0.0, 0.0), size=1.0):
    angle = np.sort(r.uniform(0, 2 * np.pi, n))
    return np.stack([np.cos(angle), np.sin(angle)], 1) * r.uniform(0.3, 1, (n, 1)) * size + centre


def inside(x, y, edges):
    """Even-odd test of points against all edges."""
    ax, ay, bx, by = edges.T[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        return (((ay > y) != (by > y)) & (x < ax + (y - ay) / (by - ay) * (bx - ax))).sum(axis=0) % 2 == 1


def test_blocks_hold_the_outline_up_to_their_borders():
    r = np.random.default_rng(2)
    for small in (0, 40):
        for n in (15, 60, 3000):
            parts = [[star(r, n), star(r, 5, size=0.05)], [star(r, 9, (3.0, 1.0))]]
            margin, whole = (0.01, 0.02), edges_of(parts)
            blocks = {(c, w): p for c, w, p in halved(parts, *block_range(parts, 0.25, margin), 0.25, margin, small)}
            points = r.uniform(-1.5, 4.5, (4000, 2))
            expected = inside(*points.T, whole)
            for (x, y), truth in zip(points.tolist(), expected.tolist(), strict=True):
                own = blocks.get((math.floor(x / 0.25), math.floor(y / 0.25)), [])
                assert truth == (bool(own) and bool(inside(np.array([x]), np.array([y]), edges_of(own))[0]))
            if n == 3000 and not small:
                assert max(sum(len(ring) for part in p for ring in part) for p in blocks.values()) < 700
