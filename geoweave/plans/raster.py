"""Raster jobs on the tile table: band selection, pixel tables, band alignment, NDVI, RGB stretch, footprints.

Tiles stay packed as arrays through every join: bands are aligned tile against tile on (scene, offset, size),
and samples are exploded only for the final pixel rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.operators.map_tiles import vegetation_tiles
from geoweave.operators.outlines import data_outlines
from geoweave.session import materialize, new_output_dir, overwrite_table, read_layer, spread, stored
from geoweave.sources.geotiff import read_extents

# Band numbers counted from 1: blue, green, red, near infrared.
BAND_NUMBERS = {1: "B02", 2: "B03", 3: "B04", 4: "B08"}
RED, GREEN, BLUE, NIR = "B04", "B03", "B02", "B08"
TILE_KEY = ["scene_id", "band", "col0", "row0"]


def tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tile table with repeated tiles counted once."""
    return tile_rows(spark, data_dir).dropDuplicates(TILE_KEY)


def tile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tile table as it is, repeated tiles included."""
    return spread(read_layer(spark, data_dir, "band_tiles"))


def raster_band(spark: SparkSession, data_dir: str, band: int = 3) -> DataFrame:
    """All tiles of band number ``band`` (1 to 4)."""
    if band not in BAND_NUMBERS:
        raise ValueError(f"band number must be 1 to 4, got {band}")
    return tiles(spark, data_dir).where(F.col("band") == BAND_NUMBERS[band])


def explode_pixels(t: DataFrame, *keep: str) -> DataFrame:
    """One row per sample: ``i``/``j`` inside the tile, ``col``/``row`` in the raster, ``value``."""
    px = t.select(*keep, "col0", "row0", "width", "x0", "y0", "dx", "dy", "nodata",
                  F.posexplode("samples").alias("k", "value"))
    return (px.withColumn("i", F.col("k") % F.col("width")).withColumn("j", F.floor(F.col("k") / F.col("width")))
            .withColumn("col", (F.col("col0") + F.col("i")).cast("int"))
            .withColumn("row", (F.col("row0") + F.col("j")).cast("int")))


def raster_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample of every tile at its pixel-centre coordinates."""
    px = explode_pixels(tiles(spark, data_dir), "scene_id", "band")
    x = F.col("x0") + (F.col("i") + 0.5) * F.col("dx")
    y = F.col("y0") + (F.col("j") + 0.5) * F.col("dy")
    return px.select("scene_id", "band", "col", "row", x.alias("x"), y.alias("y"), "value")


def pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    px = explode_pixels(tiles(spark, data_dir), "scene_id", "band")
    return px.select("scene_id", "band", "col", "row", F.col("value").cast("int").alias("value"))


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-pixel band table to a new Parquet folder and read it back."""
    path = new_output_dir(spark, "pixels")
    pixel_table(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def band_grids(t: DataFrame) -> DataFrame:
    """One row per (scene, band): raster origin, pixel size and size in pixels, from its tiles."""
    return t.groupBy("scene_id", "band").agg(
        F.min(F.col("x0") - F.col("col0") * F.col("dx")).alias("ox"),
        F.max(F.col("x0") - F.col("col0") * F.col("dx")).alias("ox_hi"),
        F.min(F.col("y0") - F.col("row0") * F.col("dy")).alias("oy"),
        F.max(F.col("y0") - F.col("row0") * F.col("dy")).alias("oy_hi"),
        F.min("dx").alias("dx"), F.max("dx").alias("dx_hi"),
        F.min("dy").alias("dy"), F.max("dy").alias("dy_hi"),
        F.max(F.col("col0") + F.col("width")).alias("w"),
        F.max(F.col("row0") + F.col("height")).alias("h"))


def grid_check(t: DataFrame, bands: list[str]) -> DataFrame:
    """Per scene holding all ``bands``: ``aligned`` when they share one grid (origin, pixel size, size)."""
    g = band_grids(t.where(F.col("band").isin(*bands)))
    sig = F.struct("ox", "oy", "dx", "dy", "w", "h")
    consistent = ((F.col("ox") == F.col("ox_hi")) & (F.col("oy") == F.col("oy_hi"))
                  & (F.col("dx") == F.col("dx_hi")) & (F.col("dy") == F.col("dy_hi")))
    per_scene = g.groupBy("scene_id").agg(
        F.count_distinct("band").alias("n_bands"),
        F.count_distinct(sig).alias("n_grids"),
        F.min(consistent.cast("int")).alias("consistent"))
    return per_scene.where(F.col("n_bands") == len(bands)).select(
        "scene_id", ((F.col("n_grids") == 1) & (F.col("consistent") == 1)).alias("aligned"))


def side_by_side(t: DataFrame, bands: dict[str, str]) -> DataFrame:
    """One row for each tile position that all ``bands`` have, with ``<name>_s`` and ``<name>_nd`` for each band.

    The tiles are read and shuffled once, whatever the number of bands, and repeated tiles count once."""
    def own(code: str) -> F.Column:
        return F.first(F.when(F.col("band") == code, F.struct("samples", "nodata")), ignorenulls=True)

    place = [F.min(c).alias(c) for c in ("srid", "x0", "y0", "dx", "dy")]
    grouped = t.where(F.col("band").isin(*bands.values())).groupBy("scene_id", "col0", "row0", "width", "height").agg(
        *place, *(own(code).alias(f"_{name}") for name, code in bands.items()))
    for name in bands:
        grouped = grouped.where(F.col(f"_{name}").isNotNull())
    return grouped.select("scene_id", "col0", "row0", "width", "height", "srid", "x0", "y0", "dx", "dy", *(
        F.col(f"_{name}.{field}").alias(f"{name}_{short}") for name in bands for field, short in (("samples", "s"), ("nodata", "nd"))))


def aligned_tiles(t: DataFrame, bands: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Tiles of the named bands joined side by side (one row per scene and tile position), only for scenes
    whose bands share a grid; also the quarantine of scenes whose grids differ.  ``bands`` maps an output
    name to a band code."""
    check = grid_check(t, list(bands.values()))
    ok = check.where("aligned").select("scene_id")
    quarantine = check.where(~F.col("aligned")).select("scene_id", F.lit("band grids differ").alias("reason"))
    joined = side_by_side(t.join(ok, "scene_id", "left_semi"), bands)
    return joined, quarantine


def joined_pixels(t: DataFrame, names: list[str]) -> DataFrame:
    z = F.arrays_zip(*[F.col(f"{n}_s").alias(n) for n in names])
    px = t.select("*", F.posexplode(z).alias("k", "v"))
    px = px.withColumn("i", F.col("k") % F.col("width")).withColumn("j", F.floor(F.col("k") / F.col("width")))
    px = px.withColumn("col", (F.col("col0") + F.col("i")).cast("int")).withColumn(
        "row", (F.col("row0") + F.col("j")).cast("int"))
    for n in names:
        px = px.withColumn(n, F.col("v")[n].cast("int"))
    return px


def join_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red, green and blue samples side by side, one row per scene and pixel; mismatched scenes quarantined."""
    t, quarantine = aligned_tiles(tile_rows(spark, data_dir), {"red": RED, "green": GREEN, "blue": BLUE})
    overwrite_table(quarantine, "quarantine_join_bands")
    return joined_pixels(t, ["red", "green", "blue"]).select("scene_id", "col", "row", "red", "green", "blue")


def ndvi(nir: F.Column, red: F.Column, nir_nodata: F.Column, red_nodata: F.Column) -> F.Column:
    """(nir - red) / (nir + red) on doubles; null for a zero sum or a declared no-data sample."""
    s = nir.cast("double") + red.cast("double")
    bad = (s == 0) | (nir_nodata.isNotNull() & (nir == nir_nodata)) | (red_nodata.isNotNull() & (red == red_nodata))
    return F.when(~bad, (nir.cast("double") - red.cast("double")) / s)


def raster_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vegetation index of every pixel present in both red and near infrared on one grid."""
    t, quarantine = aligned_tiles(tile_rows(spark, data_dir), {"red": RED, "nir": NIR})
    overwrite_table(quarantine, "quarantine_raster_ndvi")
    px = joined_pixels(t, ["red", "nir"])
    return px.select("scene_id", "col", "row", "red", "nir",
                     ndvi(F.col("nir"), F.col("red"), F.col("nir_nd"), F.col("red_nd")).alias("ndvi"))


def vegetation_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vegetation index of every stored scene as web-map tiles at zooms 0 to 14."""
    return vegetation_tiles(tile_rows(spark, data_dir), RED, NIR).withColumnRenamed("value", "ndvi")


def raster_rgb_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red, green and blue scaled to 0..1 with one minimum and maximum per scene over all three bands."""
    t, _ = aligned_tiles(tile_rows(spark, data_dir), {"red": RED, "green": GREEN, "blue": BLUE})
    names = ["red", "green", "blue"]

    def data(samples: F.Column, nodata: F.Column) -> F.Column:
        return F.filter(samples, lambda v: nodata.isNull() | (v != nodata))

    own = [data(F.col(f"{n}_s"), F.col(f"{n}_nd")) for n in names]

    # the range comes from the packed tiles and goes back to them, so no pixel is shuffled
    t = stored(t, "colour-tiles")
    span = t.groupBy("scene_id").agg(F.min(F.least(*map(F.array_min, own))).alias("lo"), F.max(F.greatest(*map(F.array_max, own))).alias("hi"))
    px = joined_pixels(t.join(span, "scene_id"), names)

    def scaled(n):
        valid = F.col(f"{n}_nd").isNull() | (F.col(n) != F.col(f"{n}_nd"))
        width = (F.col("hi") - F.col("lo")).cast("double")
        return F.when((width != 0) & valid, (F.col(n) - F.col("lo")).cast("double") / width)

    return px.select("scene_id", "col", "row", scaled("red").alias("r"), scaled("green").alias("g"),
                     scaled("blue").alias("b"))


def footprints(t: DataFrame) -> DataFrame:
    """One extent per (scene, band) in its own coordinate system; disagreeing SRIDs raise."""
    x1 = F.col("x0") + F.col("width") * F.col("dx")
    y1 = F.col("y0") + F.col("height") * F.col("dy")
    agg = t.groupBy("scene_id", "band").agg(
        F.min("srid").alias("srid"), F.max("srid").alias("srid_hi"),
        F.min(F.least("x0", x1)).alias("west"), F.max(F.greatest("x0", x1)).alias("east"),
        F.min(F.least("y0", y1)).alias("south"), F.max(F.greatest("y0", y1)).alias("north"))
    srid = F.when(F.col("srid") != F.col("srid_hi"),
                  F.raise_error(F.lit("tiles of one raster disagree on srid"))).otherwise(F.col("srid"))
    agg = agg.withColumn("srid", srid.cast("int")).drop("srid_hi")
    return agg.withColumn("geom", G.box(F.col("west"), F.col("south"), F.col("east"), F.col("north"), F.col("srid")))


def raster_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent rectangle of every raster (scene and band) in its own SRID."""
    return footprints(tiles(spark, data_dir)).select("scene_id", "band", "srid", "west", "south", "east",
                                                     "north", "geom")


def scene_data_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline of the pixels of every raster that hold data, so that searches can skip a scene's empty corners."""
    return data_outlines(tile_rows(spark, data_dir))


def geotiff_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Write table ``geotiff_extents``: size, coordinate system and outer edges of every GeoTIFF in ``folder``.

    Only headers are read.  A file that is no GeoTIFF or has no georeference fails the job."""
    found = read_extents(spark, folder)
    box = G.as_wkt(G.box(F.col("west"), F.col("south"), F.col("east"), F.col("north"), F.col("srid")), 9)
    return overwrite_table(found.withColumn("geometry", box), "geotiff_extents")


def scene_pixels(t: DataFrame, scene: DataFrame) -> DataFrame:
    """Pixel table (red, green, blue, near infrared, NDVI, pixel centres) of the scenes in ``scene``.

    Mismatched band grids fail the job: a raise is planned into the rows of any such scene."""
    t = t.join(scene.select("scene_id"), "scene_id", "left_semi")
    bands = {"red": RED, "green": GREEN, "blue": BLUE, "nir": NIR}
    # grids are checked on the tiles themselves: tiles of another size would find no partner and vanish in the join
    t = t.join(grid_check(t, list(bands.values())), "scene_id").withColumn(
        "scene_id", F.when(F.col("aligned"), F.col("scene_id")).otherwise(
            F.raise_error(F.concat(F.lit("band grids differ in scene "), F.col("scene_id")))))
    joined = side_by_side(t, bands)
    px = joined_pixels(joined, list(bands))
    x = F.col("x0") + (F.col("i") + 0.5) * F.col("dx")
    y = F.col("y0") + (F.col("j") + 0.5) * F.col("dy")
    return px.select("scene_id", "col", "row", x.alias("x"), y.alias("y"), "red", "green", "blue", "nir",
                     ndvi(F.col("nir"), F.col("red"), F.col("nir_nd"), F.col("red_nd")).alias("ndvi"))


# Equivalent SQL (DuckDB dialect) stating what the pixel jobs above return; tests compare the two.
DISTINCT_TILES_SQL = "SELECT DISTINCT ON (scene_id, band, col0, row0) * FROM band_tiles"
RASTER_TO_PIXELS_SQL = f"""
SELECT scene_id, band, CAST(col0 + k % width AS INT) AS col, CAST(row0 + k // width AS INT) AS row,
       x0 + (k % width + 0.5) * dx AS x, y0 + (k // width + 0.5) * dy AS y, samples[k + 1] AS value
FROM (SELECT *, unnest(range(len(samples))) AS k FROM ({DISTINCT_TILES_SQL}))"""
PIXEL_TABLE_SQL = f"""
SELECT scene_id, band, CAST(col0 + k % width AS INT) AS col, CAST(row0 + k // width AS INT) AS row,
       samples[k + 1] AS value
FROM (SELECT *, unnest(range(len(samples))) AS k FROM ({DISTINCT_TILES_SQL}))"""


EXPORT_SCHEMA = "scene_id string, band string, width int, height int, samples_written bigint"


def assemble_raster(pdf):
    """Full raster of one (scene, band) from its tiles; uncovered pixels hold the nodata value (or 0)."""
    import numpy as np

    w = int((pdf["col0"] + pdf["width"]).max())
    h = int((pdf["row0"] + pdf["height"]).max())
    nodata = pdf["nodata"].dropna()
    fill = int(nodata.iloc[0]) if len(nodata) else 0
    raster = np.full((h, w), fill, dtype=np.int64)
    for r in pdf.itertuples(index=False):
        raster[r.row0:r.row0 + r.height, r.col0:r.col0 + r.width] = np.asarray(r.samples).reshape(r.height, r.width)
    first = pdf.iloc[0]
    x0 = float(first["x0"] - first["col0"] * first["dx"])
    y0 = float(first["y0"] - first["row0"] * first["dy"])
    return raster, x0, y0, float(first["dx"]), float(first["dy"]), int(first["srid"]), \
        (int(nodata.iloc[0]) if len(nodata) else None)


def export_tiles(t: DataFrame, folder: str, layout: str = "tiles", compression: str = "deflate",
                 predictor: bool = True) -> DataFrame:
    """Write every (scene, band) raster of tile table ``t`` as ``<scene>_<band>.tif`` in ``folder``.

    Each raster is one file, so its tiles are grouped into one task; files are written by the executors."""
    import pandas as pd

    from geoweave.session import local_path
    from geoweave.sources.geotiff import write_geotiff

    target = local_path(folder)

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        raster, x0, y0, dx, dy, srid, nodata = assemble_raster(pdf)
        scene, band = pdf["scene_id"].iloc[0], pdf["band"].iloc[0]
        os.makedirs(target, exist_ok=True)
        n = write_geotiff(os.path.join(target, f"{scene}_{band}.tif"), raster, x0, y0, dx, dy, srid, nodata,
                          layout=layout, compression=compression, predictor=predictor)
        return pd.DataFrame([{"scene_id": scene, "band": band, "width": raster.shape[1],
                              "height": raster.shape[0], "samples_written": n}])

    return t.groupBy("scene_id", "band").applyInPandas(write, EXPORT_SCHEMA)


def export_geotiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raster of the tile table as one GeoTIFF per scene and band; one row per file written."""
    folder = new_output_dir(spark, "geotiff")
    out = export_tiles(tiles(spark, data_dir), folder)
    return materialize(out)
