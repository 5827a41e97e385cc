"""Jobs on map areas: raster values summed up over them, and compact covers of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.compact import compact, compact_join
from geoweave.operators.zonal import index_by_area
from geoweave.plans import raster
from geoweave.plans.vector import RES_POINTS, cell_tessellate_polygons, localities_4326, road_asset_points
from geoweave.session import overwrite_table, read_layer


def ndvi_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vegetation index of every scene over each locality that it reaches, with the time of the scene.

    Scenes whose red and near-infrared grids differ go to table ``quarantine_ndvi_by_locality``."""
    tiles, mismatched = raster.aligned_tiles(raster.tile_rows(spark, data_dir), {"red": raster.RED, "nir": raster.NIR})
    overwrite_table(mismatched, "quarantine_ndvi_by_locality")
    areas = localities_4326(spark, data_dir).where(F.col("reason").isNull()).select("ufi", "locality", "geom")
    found = index_by_area(tiles, areas, "ufi", "geom").withColumnRenamed("area", "locality_ufi")
    times = read_layer(spark, data_dir, "scenes").groupBy("scene_id").agg(F.max_by("datetime", "updated").alias("datetime"))
    names = areas.select(F.col("ufi").alias("locality_ufi"), "locality")
    return found.join(names, "locality_ufi").join(times, "scene_id", "left").select(
        "scene_id", "datetime", "locality_ufi", "locality", "pixels", "valid_pixels", F.col("mean").alias("mean_ndvi"),
        F.col("least").alias("min_ndvi"), F.col("most").alias("max_ndvi"))


def locality_compact_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells and chips of every locality, with complete groups of core cells merged into larger cells."""
    found = compact(cell_tessellate_polygons(spark, data_dir), ["ufi"], RES_POINTS)
    return found.select("ufi", "cellid", "resolution", "core", F.when(~F.col("core"), F.col("chip")).alias("chip"))


def join_compact_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road assets and the localities that hold them, found through compact covers of the localities."""
    areas = localities_4326(spark, data_dir).where(F.col("reason").isNull()).select(F.col("ufi").alias("locality_ufi"), "locality", "geom")
    return compact_join(road_asset_points(spark, data_dir), areas).select("ufi", "locality_ufi", "locality")
