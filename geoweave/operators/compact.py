"""Compact cell covers: full groups of cells give way to their parent cell, and points look for every size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions import cells, hexgrid
from geoweave.functions import geometry as G
from geoweave.operators.spatial_join import chip_pad
from geoweave.operators.tessellate import tessellate
from geoweave.session import materialize, stored


def child_count(cell: Column, res: int) -> Column:
    """Children of a cell at resolution ``res``: seven, or six for a pentagon, the centre of its base cell."""
    bases = np.flatnonzero(hexgrid.base_cells().pentagon).tolist()
    digits = cell.bitwiseAND(F.lit((1 << 45) - 1))
    five = F.shiftright(cell, 45).bitwiseAND(F.lit(127)).isin(bases) & (digits == F.lit((1 << 3 * (15 - res)) - 1))
    return F.when(five, 6).otherwise(7)


def compact(chips: DataFrame, keys: list[str], res: int) -> DataFrame:
    """The cover of each feature (``keys``) with every complete group of core cells replaced by its parent.

    ``chips`` has ``cellid`` at resolution ``res``, ``core`` and columns for cells that aren't core; these columns are
    null in core cells here.  The result adds ``resolution``.  Each round looks at one resolution, with a seventh of the
    rows of the one before, and the last one finds no complete group.  A core cell stands for its descendants at
    ``res``, which together are not quite the cell's own hexagon."""
    chips = stored(chips, "cells")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in chips.schema if f.name not in (*keys, "cellid", "core")]
    done = chips.where(~F.col("core")).withColumn("resolution", F.lit(res))
    level = chips.where("core").select(*keys, "cellid")
    for r in range(res, -1, -1):
        if r:
            groups = level.groupBy(*keys, cells.to_parent(F.col("cellid"), r - 1).alias("parent")).agg(F.collect_set("cellid").alias("own"))
            groups = stored(groups.withColumn("full", F.size("own") == child_count(F.col("parent"), r - 1)), "cell-groups")
            left, level = groups.where("NOT full").select(*keys, F.explode("own").alias("cellid")), groups.where("full")
        else:
            left = level
        done = done.unionByName(left.select(*keys, "cellid", F.lit(True).alias("core"), *others, F.lit(r).alias("resolution")))
        if r == 0 or level.isEmpty():
            return done
        level = level.select(*keys, F.col("parent").alias("cellid"))
    return done


def compact_join(points: DataFrame, polys: DataFrame, *, geom: str = "geom", lon: str = "lon", lat: str = "lat",
                 res: int = 9, cell: str = "h3") -> DataFrame:
    """Points inside polygons, by a compact cover; the pairs of ``cell_join`` from far fewer rows of cells.

    A point's cell has one ancestor at each resolution that occurs in the cover, and an area holds at most one of them."""
    keyed = materialize(polys.withColumn("__pid", F.monotonically_increasing_id()))
    chips = tessellate(keyed.select("__pid", geom), ["__pid"], geom, res, pad=chip_pad(res), chip="geometry")
    cover = stored(compact(chips, ["__pid"], res).withColumnRenamed("cellid", "__cell"), "compact-cover")
    sizes = sorted(r.resolution for r in cover.select("resolution").distinct().collect())
    own = F.array(*(cells.to_parent(F.col(cell), r) for r in sizes)) if sizes else F.array().cast("array<bigint>")
    points = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).withColumn("__cell", F.explode(own))
    inside = F.col("core") | G.chip_contains(F.col("chip_geom"), F.col(lon), F.col(lat))
    hits = points.join(cover, "__cell").where(inside).drop("__cell", "core", "chip_geom", "resolution")
    return hits.join(keyed, "__pid").drop("__pid")
