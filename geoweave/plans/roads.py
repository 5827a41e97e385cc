"""Road jobs: how much of each road lies under recorded floods, and which junctions floods cut off.

Everything is measured in the layers' own plane metres (EPSG:7899)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.functions import planar
from geoweave.operators.blocks import block_range, edges_of, halved
from geoweave.operators.components import connected_components
from geoweave.operators.nearest import nearest_edges, on_squares
from geoweave.operators.prepare import LAYER_SRID
from geoweave.operators.tessellate import with_polygon_validity
from geoweave.session import in_small_tasks, read_layer, spread, stored

TILE = 250.0
#: Chips reach this far over their tile, so a road on the border of two tiles lies inside both chips.
OVERLAP = 1.0
#: A chip of at least this area fills its tile; the rest is rounding.
WHOLE_TILE = (TILE + 2 * OVERLAP) ** 2 * (1 - 1e-11)
#: A shorter flooded stretch is taken for a road that only touches the water.
LEAST_METRES = 0.0005
#: Outlines are parsed and cut in tasks of about this many rows, some seconds each.
ROADS_PER_TASK, FLOODS_PER_TASK = 5_000, 200


def road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per segment id, with its geometry where usable."""
    roads = read_layer(spark, data_dir, "road_segments").select("ufi", "ezi_rdname", "from_ufi", "to_ufi", "geometry")
    roads = in_small_tasks(roads, "ufi", ROADS_PER_TASK).dropDuplicates(["ufi"])
    roads = G.with_wkt_geometry(roads, "geometry", "geom", LAYER_SRID).drop("geometry")
    parts = F.col("geom.parts")
    usable = (F.col("geom.kind").isin("LineString", "MultiLineString") & (F.size(parts) > 0)
              & F.forall(parts, lambda p: F.size(p[0]) >= 2))
    return roads.withColumn("geom", F.when(usable, F.col("geom")))


def road_edges(roads: DataFrame) -> DataFrame:
    """The straight edges of all usable segments: ufi, edge (numbered over all parts), x0, y0, x1, y1, length."""
    def edges(part):
        line = part[0]
        return F.transform(F.sequence(F.lit(1), F.size(line) - 1), lambda i: F.struct(
            F.get(line, i - 1).alias("a"), F.get(line, i).alias("b")))

    each = roads.where(F.col("geom").isNotNull()).select(
        "ufi", F.posexplode(F.flatten(F.transform("geom.parts", edges))).alias("edge", "e"))
    each = each.select("ufi", "edge", F.col("e.a.x").alias("x0"), F.col("e.a.y").alias("y0"), F.col("e.b.x").alias("x1"),
                       F.col("e.b.y").alias("y1"))
    return each.withColumn("length", F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))


def cut_to_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of each flood outline on every tile that it reaches; none, but ``whole``, where it covers the tile."""
    for batch in batches:
        for geometry in planar.geometries_from_arrow(batch.column(0)):
            parts, margin = [[planar.open_ring(r) for r in part] for part in geometry[2]], (OVERLAP, OVERLAP)
            rows = []
            for tx, ty, own in halved(parts, *block_range(parts, TILE, margin), TILE, margin):
                whole = [len(part) for part in own] == [1] and abs(planar.signed_area(own[0][0] - own[0][0][0])) >= WHOLE_TILE
                rows.append((tx, ty, whole, None if whole else edges_of(own).ravel()))
            if rows:
                tx, ty, whole, edges = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(tx, pa.int64()), pa.array(ty, pa.int64()), pa.array(whole, pa.bool_()),
                                                  pa.array(edges, pa.list_(pa.float64()))], ["tx", "ty", "whole", "water"])


def water_on_tiles(floods: DataFrame) -> DataFrame:
    """The outlines of water on each tile: tx, ty, water.

    A tile that some flood covers is one square of water, whatever other floods reach it.  So where many floods overlap,
    roads meet few outlines."""
    chips = stored(floods.mapInArrow(cut_to_tiles, "tx long, ty long, whole boolean, water array<double>"), "flood-tiles")
    covered = stored(chips.where("whole").select("tx", "ty").distinct(), "covered-tiles")
    x0, y0 = F.col("tx") * TILE - OVERLAP, F.col("ty") * TILE - OVERLAP
    x1, y1 = (F.col("tx") + 1) * TILE + OVERLAP, (F.col("ty") + 1) * TILE + OVERLAP
    square = F.array(x0, y0, x1, y0, x1, y0, x1, y1, x1, y1, x0, y1, x0, y1, x0, y0)
    shores = chips.where("NOT whole").join(covered, ["tx", "ty"], "left_anti").select("tx", "ty", "water")
    return stored(shores.unionByName(covered.withColumn("water", square)), "tile-water")


def wet_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of road edges inside flood chips, as fractions of the edge.

    The line through a road edge enters and leaves a chip in turn, so its crossings with the chip's outline, sorted
    along the line, bound the wet stretches in pairs.  ``inside`` is the wet share that remains if outlines on the line
    itself count as dry, whichever side the water is on."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x0, y0, x1, y1 = (batch.column(n).to_numpy() for n in ("x0", "y0", "x1", "y1"))
        water = batch.column("water")
        sizes = np.diff(water.offsets.to_numpy()) // 4
        outline = water.flatten().to_numpy().reshape(-1, 4)
        pair = np.repeat(np.arange(batch.num_rows), sizes)
        dx, dy = (x1 - x0)[pair], (y1 - y0)[pair]
        ax, ay, bx, by = outline[:, 0] - x0[pair], outline[:, 1] - y0[pair], outline[:, 2] - x0[pair], outline[:, 3] - y0[pair]
        side_a, side_b = dx * ay - dy * ax, dx * by - dy * bx
        along_a, along_b = (ax * dx + ay * dy) / (dx * dx + dy * dy), (bx * dx + by * dy) / (dx * dx + dy * dy)
        found = []
        for across in ((side_a > 0) != (side_b > 0), (side_a >= 0) != (side_b >= 0)):
            a, b = side_a[across], side_b[across]
            at = along_a[across] + a / (a - b) * (along_b[across] - along_a[across])
            who = pair[across]
            order = np.lexsort((at, who))
            at, who = np.clip(at[order], 0.0, 1.0), who[order]
            found.append((who[::2], at[::2], at[1::2]))
        shares = [np.bincount(who, b - a, batch.num_rows) for who, a, b in found]
        who, a, b = found[0]
        wet = b > a
        rows = pa.array(who[wet])
        yield pa.RecordBatch.from_arrays(
            [batch.column("ufi").take(rows), batch.column("edge").take(rows), batch.column("length").take(rows),
             pa.array(a[wet]), pa.array(b[wet]), pa.array(np.minimum(*shares)[who[wet]])],
            ["ufi", "edge", "length", "from", "to", "inside"])


def flooded_stretches(spark: SparkSession, data_dir: str, roads: DataFrame) -> DataFrame:
    """Wet stretches of road edges, one for each flood and tile; they may overlap.

    Road edges and floods meet on the square tiles that both reach, so no road is held against a whole flood layer."""
    floods = read_layer(spark, data_dir, "flood_extents").select("ufi", "geometry")
    floods = in_small_tasks(floods, "ufi", FLOODS_PER_TASK).dropDuplicates(["ufi"])
    floods = G.with_wkt_geometry(floods, "geometry", "geom", LAYER_SRID).where(F.size("geom.parts") > 0)
    floods = with_polygon_validity(floods.select("geom"), "geom", "valid").where("valid").select("geom")
    edges = on_squares(road_edges(roads).where("length > 0"), TILE, 0.0).withColumnsRenamed({"sx": "tx", "sy": "ty"})
    return edges.join(water_on_tiles(floods), ["tx", "ty"]).drop("tx", "ty").mapInArrow(
        wet_stretches, "ufi long, edge int, length double, `from` double, `to` double, inside double")


def flooded_road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each road name, its usable segments, their length and how much of it lies under recorded floods.

    Ground under several floods counts once: of each stretch, only what lies beyond those before it is added."""
    roads = stored(road_lines(spark, data_dir), "roads")
    wet = flooded_stretches(spark, data_dir, roads)
    before = Window.partitionBy("ufi", "edge").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0.0), F.col("to") - F.greatest("from", F.coalesce(F.max("to").over(before), F.lit(0.0))))
    wet = wet.withColumn("metres", fresh * F.col("length")).groupBy("ufi").agg(F.sum("metres").alias("flooded_m"))
    lengths = road_edges(roads).groupBy("ufi").agg(F.sum("length").alias("length_m"))
    each = roads.where(F.col("geom").isNotNull()).select("ufi", "ezi_rdname").join(lengths, "ufi").join(wet, "ufi", "left")
    total = each.groupBy("ezi_rdname").agg(F.count("*").alias("segments"), F.sum("length_m").alias("length_m"),
                                           F.coalesce(F.sum("flooded_m"), F.lit(0.0)).alias("flooded_m"))
    return total.withColumn("flooded_m", F.least("flooded_m", "length_m"))


def roads_cut_off_by_flood(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each road junction, the network it belongs to with all roads open and with flooded segments closed.

    Networks are named by their smallest node.  ``cut_off`` marks nodes that leave the largest network."""
    roads = stored(road_lines(spark, data_dir), "roads")
    wet = flooded_stretches(spark, data_dir, roads).where(F.col("inside") * F.col("length") > LEAST_METRES)
    dry = roads.join(wet.select("ufi").distinct(), "ufi", "left_anti")
    nodes = stored(roads.select(F.explode(F.array("from_ufi", "to_ufi")).alias("node")).distinct(), "junctions")
    found = nodes
    for name, links in (("before", roads), ("after", dry)):
        networks = connected_components(nodes, links.select(F.col("from_ufi").alias("a"), F.col("to_ufi").alias("b")))
        largest = networks.groupBy("root").count().orderBy(F.desc("count"), "root").limit(1).select("root")
        networks = networks.join(largest.withColumn("main", F.lit(True)), "root", "left")
        found = found.join(networks.select("node", F.col("root").alias(f"network_{name}"),
                                           F.coalesce("main", F.lit(False)).alias(f"main_{name}")), "node")
    return found.select(F.col("node").alias("node_ufi"), "network_before", "network_after",
                        (F.col("main_before") & ~F.col("main_after")).alias("cut_off"))


def address_nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest road segment of every usable address point, and the plane metres to it.

    Addresses at one place, such as the flats of a tower, are looked up once."""
    addresses = spread(read_layer(spark, data_dir, "addresses").select("ufi", "geometry"))
    x, y = G.point_xy_from_wkt(F.col("geometry"))
    addresses = addresses.select("ufi", x.alias("x"), y.alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    roads = stored(road_lines(spark, data_dir), "roads")
    edges = road_edges(roads).select(F.col("ufi").alias("id"), "x0", "y0", "x1", "y1")
    near = nearest_edges(addresses.select("x", "y").distinct(), edges)
    names = roads.select(F.col("ufi").alias("id"), "ezi_rdname")
    near = stored(near.join(names, "id", "left"), "nearest-roads")
    return addresses.join(near, ["x", "y"], "left").select(
        "ufi", F.col("id").alias("segment_ufi"), "ezi_rdname", F.col("distance").alias("distance_m"))
