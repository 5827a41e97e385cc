"""Road assets by kind for each locality, asked in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.functions.sql import register
from geoweave.operators.spatial_join import chip_pad
from geoweave.operators.tessellate import tessellate
from geoweave.plans.vector import RES_POINTS, localities_4326, road_asset_points
from geoweave.session import stored

#: ``outline`` is what a locality covers of a cell, null where it covers all of it.
ASSETS_BY_KIND = """
SELECT locality_ufi, locality, kind, count(DISTINCT asset) AS assets
FROM {places} INNER JOIN {cover} USING (cell)
WHERE st_contains(outline, place) OR outline IS NULL
GROUP BY ALL
"""


def sql_asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct road assets of each kind lie in each locality; kinds ignore case, and null is one of them.

    The localities' cells are cut once by many tasks and stored; the question itself is SQL over them, and only assets in
    cells that a locality covers in part are tested against an outline."""
    register(spark)
    areas = localities_4326(spark, data_dir).where(F.col("reason").isNull()).select(F.col("ufi").alias("locality_ufi"), "locality", "geom")
    cells = tessellate(areas, ["locality_ufi", "locality"], "geom", RES_POINTS, pad=chip_pad(RES_POINTS), chip="geometry")
    cover = stored(cells.select("locality_ufi", "locality", F.col("cellid").alias("cell"), F.col("chip_geom").alias("outline")), "locality-cover")
    places = road_asset_points(spark, data_dir).where(F.col("reason").isNull()).select(
        F.col("ufi").alias("asset"), F.lower("ftype_code").alias("kind"), F.col("h3").alias("cell"),
        G.point(F.col("lon"), F.col("lat"), 4326).alias("place"))
    return spark.sql(ASSETS_BY_KIND, places=places, cover=cover)
