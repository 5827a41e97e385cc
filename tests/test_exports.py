"""Exported rasters and map overlays against the rows that they are made from."""

import json

import numpy as np

from geoweave.plans import raster
from geoweave.sources.geotiff import read_geotiffs


def whole(rows):
    """The pixels of every raster, by place."""
    found = {}
    for t in rows:
        grid = found.setdefault((t.scene_id, t.band), np.full((400, 400), -1))
        grid[t.row0:t.row0 + t.height, t.col0:t.col0 + t.width] = np.reshape(t.samples, (t.height, t.width))
    return found


def test_exported_rasters_read_back(spark, small, tmp_path):
    tiles = raster.tiles(spark, small)
    written = raster.export_tiles(tiles, str(tmp_path)).collect()
    expected, found = whole(tiles.collect()), whole(read_geotiffs(spark, str(tmp_path)).collect())
    assert set(found) == set(expected) == {(r.scene_id, r.band) for r in written}
    for key, grid in expected.items():
        held = grid >= 0
        assert (found[key][held] == grid[held]).all()
    for r in written:
        assert (r.height, r.width) == tuple(np.argwhere(expected[r.scene_id, r.band] >= 0).max(axis=0) + 1)
    places = {(t.scene_id, t.band): (t.x0, t.y0, t.dx, t.dy, t.srid) for t in tiles.where("col0 = 0 AND row0 = 0").collect()}
    read = {(t.scene_id, t.band): (t.x0, t.y0, t.dx, t.dy, t.srid) for t in read_geotiffs(spark, str(tmp_path)).where("col0 = 0 AND row0 = 0").collect()}
    assert {k: read[k] for k in places} == places
