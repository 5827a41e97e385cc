"""Jobs run on one folder and then another must not see tables left by the first; faults must not pass unseen."""

import json

import pytest
from geoweave.plans import raster


def test_tiles_of_another_size_fail_the_pixel_job(spark):
    def tile(band, size, step):
        return ("s", band, 0, 0, size, size, 0.0, 0.0, step, -step, 32755, 0, [1] * size * size)
    tiles = spark.createDataFrame([tile("B02", 4, 10.0), tile("B03", 4, 10.0), tile("B04", 4, 10.0), tile("B08", 2, 20.0)],
                                  "scene_id string, band string, col0 int, row0 int, width int, height int, x0 double, y0 double, "
                                  "dx double, dy double, srid int, nodata int, samples array<int>")
    with pytest.raises(Exception, match="band grids differ"):
        raster.scene_pixels(tiles, tiles.select("scene_id").distinct()).collect()
