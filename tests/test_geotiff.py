"""GeoTIFF reading: filters that choose files, and extents from headers alone."""

import numpy as np
import pytest

from geoweave.plans import raster
from geoweave.sources.geotiff import read_geotiffs, write_geotiff


def test_other_bands_are_not_opened(spark, tmp_path):
    pixels = np.arange(70 * 90).reshape(70, 90)
    write_geotiff(f"{tmp_path}/s1_B04.tif", pixels, 5000.0, 9000.0, 10.0, -10.0, 32755, 0)
    for name in ("s1_B02.tif", "s2_B04.tif"):
        (tmp_path / name).write_bytes(b"this is no image")
    found = read_geotiffs(spark, str(tmp_path)).where("band = 'B04' AND scene_id IN ('s1', 's3') AND col0 = 64").collect()
    assert [(r.row0, r.width, r.height) for r in found] == [(0, 26, 64), (64, 26, 6)]
    assert found[1].samples == pixels[64:, 64:].ravel().tolist()
    with pytest.raises(Exception, match="not a classic TIFF"):
        read_geotiffs(spark, str(tmp_path)).where("scene_id = 's1'").count()


def test_extents_from_headers(spark, tmp_path):
    for i, compression in enumerate(("none", "deflate", "lzw")):
        path = tmp_path / f"s{i}_B02.tif"
        write_geotiff(str(path), np.full((40 + i, 200), 7), 1000.0 * i, 500.0, 20.0, -10.0, 32755, None, compression=compression)
        size = path.stat().st_size
        with open(path, "r+b") as f:
            f.truncate(size - 20)
    found = raster.geotiff_extents(spark, str(tmp_path)).orderBy("file").collect()
    assert [tuple(r)[:8] for r in found] == [(f"s{i}_B02.tif", 32755, 200, 40 + i, 1000.0 * i, 100.0 - 10 * i, 1000.0 * i + 4000, 500.0) for i in range(3)]
    corners = [tuple(map(float, c.split())) for c in found[0].geometry.removeprefix("POLYGON ((").removesuffix("))").split(", ")]
    assert corners == [(4000.0, 100.0), (4000.0, 500.0), (0.0, 500.0), (0.0, 100.0), (4000.0, 100.0)]
    (tmp_path / "other_B02.tif").write_bytes(b"this is no image")
    with pytest.raises(Exception, match="not a classic TIFF"):
        raster.geotiff_extents(spark, str(tmp_path))
