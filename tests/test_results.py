"""Results of the table, geometry and raster jobs against plain Python over the same rows."""

import json
from collections import Counter, defaultdict

import pytest
from geoweave.plans import raster, vector


def rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def vertices(geometry):
    """A geometry value or a parsed text as nested lists."""
    if geometry is None:
        return None
    if isinstance(geometry, tuple) and not hasattr(geometry, "kind"):
        return geometry[0], [[r.tolist() for r in part] for part in geometry[2]]
    return geometry.kind, [[[[v.x, v.y] for v in ring] for ring in part] for part in geometry.parts]


@pytest.fixture(scope="module")
def tiles(spark, data_root):
    """The distinct tiles by scene, band and place."""
    return {(t.scene_id, t.band, t.col0, t.row0): t for t in rows(spark, f"{data_root}/sf0.001", "band_tiles")}


@pytest.fixture(scope="module")
def pixels(tiles):
    """The samples of each scene by band, column and row, null where they are declared as no data; and each band's grid."""
    found, grids = defaultdict(dict), defaultdict(set)
    for (scene, band, col, row), t in tiles.items():
        for k, value in enumerate(t.samples):
            found[scene, band][col + k % t.width, row + k // t.width] = (value, None if value == t.nodata else value)
        grids[scene, band].add((t.x0 - col * t.dx, t.y0 - row * t.dy, t.dx, t.dy))
    return found, {key: (own, max(found[key])) for key, own in grids.items()}


def shared(pixels, scene, bands):
    """Positions that all bands of a scene have on one grid."""
    found, grids = pixels
    if len({repr(grids.get((scene, b))) for b in bands}) > 1 or (scene, bands[0]) not in grids:
        return []
    return set.intersection(*(set(found[scene, b]) for b in bands))


def test_one_band(spark, small, tiles):
    found = {tuple(r)[:4]: r for r in raster.raster_band(spark, small).collect()}
    assert found == {key: t for key, t in tiles.items() if key[1] == "B04"}


def test_vegetation_index(spark, small, pixels):
    expected = {}
    for scene in {s for s, _ in pixels[0]}:
        for place in shared(pixels, scene, ["B04", "B08"]):
            (red, r), (nir, n) = pixels[0][scene, "B04"][place], pixels[0][scene, "B08"][place]
            expected[scene, *place] = (red, nir, (n - r) / (n + r) if r is not None and n is not None and n + r else None)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in raster.raster_ndvi(spark, small).collect()} == expected != {}


def test_colours(spark, small, pixels):
    expected, bands = {}, ["B04", "B03", "B02"]
    for scene in {s for s, _ in pixels[0]}:
        own = {place: [pixels[0][scene, b][place] for b in bands] for place in shared(pixels, scene, bands)}
        valid = [v for samples in own.values() for _, v in samples if v is not None]
        low, width = (min(valid), max(valid) - min(valid)) if valid else (0, 0)
        for place, samples in own.items():
            expected[scene, *place] = tuple((v - low) / width if v is not None and width else None for _, v in samples)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in raster.raster_rgb_normalize(spark, small).collect()} == expected != {}


def test_cell_texts_and_parents(spark, small):
    for r in vector.cell_to_string(spark, small).collect():
        assert r.h3_text == (None if r.h3 is None else f"{r.h3:x}")
    for r in vector.cell_to_parent(spark, small).collect():
        assert r.parent7 == (None if r.h3 is None else r.h3 & ~(15 << 52) | 7 << 52 | 0o77 << 18)


def test_assets_in_the_cells_of_roads(spark, small):
    segments = Counter((r.ufi, r.cellid) for r in vector.cell_tessellate_lines(spark, small).collect())
    assets = defaultdict(list)
    for r in vector.cell_index_points(spark, small).collect():
        assets[r.h3].append(r.ufi)
    expected = Counter()
    for (ufi, cell), n in segments.items():
        for asset in assets[cell]:
            expected[ufi, asset, cell] += n
    assert Counter(map(tuple, vector.join_line_cells(spark, small).collect())) == expected != {}


def test_matched_flood_outlines(spark, small):
    texts = {r.ufi: (r.geometry, r.flood_obs_) for r in rows(spark, small, "flood_extents")}
    pairs = {texts[r.flood_ufi] for r in vector.addresses_in_flood_zone(spark, small).select("flood_ufi").distinct().collect()}
    found = [tuple(r) for r in vector.distinct_polygons(spark, small).collect()]
    assert len(found) == len(set(found)) and set(found) == pairs != set()
