"""Outlines of valid pixels against a flood fill of the undivided raster."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from geoweave.operators.outlines import data_outlines, enclosed, polygons, tile_corners
from geoweave.plans import raster


def groups(mask):
    """Groups of true pixels that share sides, by flood fill."""
    left, found = {tuple(p) for p in np.argwhere(mask).tolist()}, []
    while left:
        todo, group = [left.pop()], []
        while todo:
            r, c = todo.pop()
            group.append((r, c))
            for near in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if near in left:
                    left.remove(near)
                    todo.append(near)
        found.append(set(group))
    return found


def painted(part, shape):
    """Pixels inside a polygon, by the even-odd rule along each row."""
    inside = np.zeros(shape, bool)
    for ring in part:
        for (ax, ay), (bx, by) in zip(ring.tolist(), np.roll(ring, -1, axis=0).tolist(), strict=True):
            assert (ax == bx) != (ay == by)
            if ax == bx:
                inside[min(ay, by):max(ay, by), ax:] ^= True
    return inside


def check(mask, corners):
    pieces, parts = groups(mask), polygons(*corners)
    assert len(parts) == len(pieces)
    assert enclosed(*corners) == len(groups(~np.pad(mask, 1))) - 1
    assert {frozenset(map(tuple, np.argwhere(painted(p, mask.shape)).tolist())) for p in parts} == set(map(frozenset, pieces))
    for part in parts:
        for ring in part:
            assert len({tuple(v) for v in ring.tolist()}) == len(ring)


def test_random_masks_are_covered_exactly():
    r = np.random.default_rng(5)
    for share in (0.1, 0.4, 0.5, 0.6, 0.8, 0.95, 1.0):
        for _ in range(25):
            mask = r.random(r.integers(1, 14, 2)) < share
            check(mask, tile_corners(mask))


def tile(mask, band, row0, col0, height, width, nodata=0, srid=32755):
    part = mask[row0:row0 + height, col0:col0 + width]
    return ("s", band, col0, row0, part.shape[1], part.shape[0], 500000.0 + 10 * col0, 5.8e6 - 10 * row0, 10.0, -10.0, srid,
            nodata, part.astype(int).ravel().tolist())


TILES = ("scene_id string, band string, col0 int, row0 int, width int, height int, x0 double, y0 double, dx double, dy double, "
         "srid int, nodata int, samples array<int>")


def test_division_and_repeats_do_not_matter(spark):
    mask = np.random.default_rng(8).random((23, 31)) < 0.6
    whole = [tile(mask, "whole", 0, 0, 23, 31)]
    cut = [tile(mask, "cut", r, c, 7, 9) for r in range(0, 23, 7) for c in range(0, 31, 9)]
    empty = [tile(np.zeros((2, 2)), "empty", 0, 0, 2, 2)]
    kept = [tile(np.zeros((2, 3)), "no nodata", 0, 0, 2, 3, None)]
    found = {r.band: r for r in data_outlines(spark.createDataFrame(whole + cut + cut[:5] + empty + kept, TILES)).collect()}
    assert set(found) == {"whole", "cut", "no nodata"}
    assert found["whole"][2:6] == found["cut"][2:6] == (32755, mask.sum(), len(groups(mask)), found["cut"].holes)
    assert found["whole"].holes == len(groups(~np.pad(mask, 1))) - 1
    assert len(found["whole"].geometry) == len(found["cut"].geometry)
    corners = {(500000, 5800000), (500030, 5800000), (500030, 5799980), (500000, 5799980)}
    text = found["no nodata"].geometry
    assert text.startswith("POLYGON ((") and {tuple(map(int, p.split())) for p in text[10:-2].split(", ")} == corners


def test_tiles_must_agree_on_the_coordinate_system(spark):
    mask = np.ones((4, 4))
    rows = [tile(mask, "b", 0, 0, 4, 2), tile(mask, "b", 0, 2, 4, 2, srid=32756)]
    with pytest.raises(PySparkException, match="disagree on srid"):
        data_outlines(spark.createDataFrame(rows, TILES)).collect()


def test_stored_scenes(spark, small):
    masks = {}
    for t in spark.read.parquet(f"{small}/band_tiles.parquet").collect():
        mask = masks.setdefault((t.scene_id, t.band), np.zeros((400, 400), bool))
        mask[t.row0:t.row0 + t.height, t.col0:t.col0 + t.width] = (np.array(t.samples) != t.nodata).reshape(t.height, t.width)
    found = {(r.scene_id, r.band): (r.valid_pixels, r.pieces, r.holes) for r in raster.scene_data_outlines(spark, small).collect()}
    assert found == {k: (m.sum(), len(groups(m)), len(groups(~np.pad(m, 1))) - 1) for k, m in masks.items()}
