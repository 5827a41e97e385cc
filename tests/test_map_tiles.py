"""Map tiles of made-up slopes, which interpolation must return exactly, and of the stored scenes."""

import numpy as np
import pytest

from geoweave.functions import crs

WEST, NORTH = 320000.0, 5812000.0
TILES = ("scene_id string, band string, col0 int, row0 int, width int, height int, x0 double, y0 double, dx double, dy double, "
         "srid int, nodata int, samples array<int>")


def slope(band, step, cols, rows, across, down, size=50, srid=32755):
    """Tiles of a band whose values grow evenly to the east and south, by the metre."""
    values = 1000 + across * (np.arange(cols) + 0.5) * step + down * (np.arange(rows)[:, None] + 0.5) * step
    for r in range(0, rows, size):
        for c in range(0, cols, size):
            part = values[r:r + size, c:c + size]
            yield ("s", band, c, r, part.shape[1], part.shape[0], WEST + c * step, NORTH - r * step, float(step), -float(step), srid, 0,
                   part.round().astype(int).ravel().tolist())


def test_utm_there_and_back():
    r = np.random.default_rng(1)
    x, y = r.uniform(200000, 800000, 1000), r.uniform(5.2e6, 9.9e6, 1000)
    assert np.abs(np.subtract(crs.convert(*crs.convert(x, y, 32755, 4326), 4326, 32755), (x, y))).max() < 1e-3
