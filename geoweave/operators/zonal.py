"""Values of raster pixels per area: polygons are filled on packed tiles, and only sums leave a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import crs, planar
from geoweave.operators.blocks import block_range, edges_of, halved

#: Tiles and areas meet on squares this many degrees wide, about two kilometres.
SQUARE = 0.02
MARGIN = 1e-4
STATS = pa.schema([("scene_id", pa.string()), ("area", pa.int64()), ("pixels", pa.int64()), ("valid", pa.int64()),
                   ("total", pa.float64()), ("least", pa.float64()), ("most", pa.float64())])


def areas_on_squares(areas: DataFrame, id_col: str, geom_col: str) -> DataFrame:
    """The lon/lat outline of each area on each square it reaches: ``area``, ``sx``, ``sy`` and flat ``edges``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, geometry in zip(batch.column(0), planar.geometries_from_arrow(batch.column(1)), strict=True):
                parts = [[planar.open_ring(r) for r in part] for part in geometry[2]]
                margin = (MARGIN, MARGIN)
                rows = [(id_.as_py(), sx, sy, edges_of(own).ravel()) for sx, sy, own in
                        halved(parts, *block_range(parts, SQUARE, margin), SQUARE, margin)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["area", "sx", "sy", "edges"])

    rows = areas.where(F.size(f"{geom_col}.parts") > 0).select(F.col(id_col).cast("long"), geom_col)
    return rows.mapInArrow(cut, "area long, sx long, sy long, edges array<double>")


def pixel_places(x0: float, y0: float, dx: float, dy: float, width: int, height: int, srid: int) -> tuple[np.ndarray, np.ndarray]:
    """Longitudes and latitudes of all pixel centres of a tile, by row and column."""
    x, y = np.meshgrid(x0 + (np.arange(width) + 0.5) * dx, y0 + (np.arange(height) + 0.5) * dy)
    lon, lat = crs.convert(x.ravel(), y.ravel(), srid, 4326)
    return lon.reshape(height, width), lat.reshape(height, width)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("sx", T.LongType()), T.StructField("sy", T.LongType())])))
def squares_of(x0: pa.Array, y0: pa.Array, dx: pa.Array, dy: pa.Array, width: pa.Array, height: pa.Array, srid: pa.Array) -> pa.Array:
    """The squares that hold pixel centres of each tile."""
    found = []
    for tile in zip(*(c.to_pylist() for c in (x0, y0, dx, dy, width, height, srid)), strict=True):
        places = np.stack([np.floor(c / SQUARE).astype(np.int64).ravel() for c in pixel_places(*tile)], 1)
        found.append([{"sx": sx, "sy": sy} for sx, sy in np.unique(places, axis=0).tolist()])
    return pa.array(found, pa.list_(pa.struct([("sx", pa.int64()), ("sy", pa.int64())])))


def filled(lon: np.ndarray, lat: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which pixel centres lie inside an outline.

    Each edge is followed down the pixel rows that it crosses, and there it turns all pixels west of it inside out."""
    inside = np.zeros(lon.shape, bool)
    south, north = lat.min(axis=1), lat.max(axis=1)
    for ax, ay, bx, by in edges.tolist():
        rows = np.flatnonzero((north >= min(ay, by)) & (south < max(ay, by)))
        if len(rows):
            part = slice(rows[0], rows[-1] + 1)
            here = lat[part]
            inside[part] ^= ((ay > here) != (by > here)) & (lon[part] < ax + (here - ay) / (by - ay) * (bx - ax))
    return inside


def index_values(red: np.ndarray, nir: np.ndarray, red_nodata: int | None, nir_nodata: int | None) -> np.ndarray:
    """(nir - red) / (nir + red); not a number for a zero sum or a declared no-data sample."""
    total = nir + red
    bad = total == 0
    for band, nodata in ((red, red_nodata), (nir, nir_nodata)):
        if nodata is not None:
            bad |= band == nodata
    return np.where(bad, np.nan, (nir - red) / np.where(total == 0, 1.0, total))


def sum_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pixels of each tile inside each area on each square; pixels on the square's other side count there."""
    for batch in batches:
        rows, before, tile = [], None, None
        for i in range(batch.num_rows):
            r = {n: batch.column(n)[i] for n in batch.schema.names}
            shape = tuple(r[n].as_py() for n in ("x0", "y0", "dx", "dy", "width", "height", "srid"))
            if shape != before:
                before, tile = shape, pixel_places(*shape)
            lon, lat = tile
            own = (np.floor(lon / SQUARE) == r["sx"].as_py()) & (np.floor(lat / SQUARE) == r["sy"].as_py())
            own &= filled(lon, lat, r["edges"].values.to_numpy().reshape(-1, 4))
            if own.any():
                red, nir = (r[n].values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(lon.shape)[own] for n in ("red_s", "nir_s"))
                values = index_values(red, nir, r["red_nd"].as_py(), r["nir_nd"].as_py())
                values = values[~np.isnan(values)]
                ends = (values.sum(), values.min(), values.max()) if len(values) else (None,) * 3
                rows.append((r["scene_id"].as_py(), r["area"].as_py(), int(own.sum()), len(values), *ends))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), STATS, strict=True)], schema=STATS)


def index_by_area(tiles: DataFrame, areas: DataFrame, id_col: str, geom_col: str) -> DataFrame:
    """Vegetation index of the pixels whose centres lie inside each lon/lat area, for every scene.

    ``tiles`` has red and near infrared side by side (``red_s``, ``red_nd``, ``nir_s``, ``nir_nd``).  A tile meets an area
    on the squares that both reach, with just the outline that lies there.  One row of sums for each such meeting is all
    that is shuffled.  Returns ``scene_id``, ``area``, ``pixels``, ``valid_pixels``, ``mean``, ``least`` and ``most``."""
    place = squares_of("x0", "y0", "dx", "dy", "width", "height", "srid")
    tiles = tiles.withColumn("s", F.explode(place)).select(*tiles.columns, "s.sx", "s.sy")
    met = tiles.join(areas_on_squares(areas, id_col, geom_col), ["sx", "sy"])
    sums = met.mapInArrow(sum_tiles, "scene_id string, area long, pixels long, valid long, total double, least double, most double")
    return sums.groupBy("scene_id", "area").agg(
        F.sum("pixels").alias("pixels"), F.sum("valid").alias("valid_pixels"), F.try_divide(F.sum("total"), F.sum("valid")).alias("mean"),
        F.min("least").alias("least"), F.max("most").alias("most"))
