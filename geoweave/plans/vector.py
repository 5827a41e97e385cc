"""Vector jobs: reproject map layers, index them on hexagonal cells and answer point-in-polygon questions.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the layer tables as Parquet, and returns a
DataFrame.  Jobs that build a silver or result table write it to the session catalog and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import cells
from geoweave.functions import geometry as G
from geoweave.operators import prepare
from geoweave.operators.spatial_join import cell_join, chip_pad, contains_join
from geoweave.operators.tessellate import tessellate, with_polygon_validity
from geoweave.session import built_from, materialize, note_source, overwrite_table, read_layer, stored

RES_POINTS = 9
RES_FLOOD = 7
WKT_DECIMALS = 12
ASHVALE = "%ashvale%"
KESTREL = "KESTREL ROAD"


def _copies(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows that are copies (equal in ``key``) into one row with their count ``__n``."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("__n"))


def _expand(df: DataFrame) -> DataFrame:
    """Undo :func:`_copies`: repeat each row ``__n`` times."""
    return df.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), F.col("__n").cast("int")))).drop("__rep", "__n")


def _wkt(c) -> F.Column:
    return G.as_wkt(c, WKT_DECIMALS)


# --- points ------------------------------------------------------------------------------------------------------

def road_asset_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.point_layer(read_layer(spark, data_dir, "road_assets"))


def address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.point_layer(read_layer(spark, data_dir, "addresses"))


def cell_index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution-9 cell of every road-asset point (null for unusable geometry)."""
    return road_asset_points(spark, data_dir).select("ufi", "h3")


def cell_to_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution-9 cells of address points and their resolution-7 parents."""
    pts = address_points(spark, data_dir)
    return pts.select("ufi", "h3", cells.to_parent(F.col("h3"), 7).alias("parent7"))


def cell_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-asset cells printed as lower-case hexadecimal."""
    pts = road_asset_points(spark, data_dir)
    return pts.select("ufi", "h3", cells.to_string(F.col("h3")).alias("h3_text"))


def cell_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline polygons of the distinct address cells (distinct first, so each outline is computed once)."""
    pts = address_points(spark, data_dir)
    distinct = pts.where(F.col("h3").isNotNull()).select(F.col("h3").alias("cellid")).distinct()
    return distinct.select("cellid", cells.boundary(F.col("cellid")).alias("boundary"))


ADDRESS_COLUMNS = ["ufi", "pfi", "property_pfi", "ezi_address", "locality_name", "postcode"]


def silver_rows(raw: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Usable points of a raw layer in lon/lat with their resolution-9 cell, and the other rows with the reason."""
    pts = prepare.point_layer(raw)
    bad = pts.where(F.col("reason").isNotNull()).select(*keep, "geometry", "reason")
    return pts.where(F.col("reason").isNull()).select(
        *keep, "lon", "lat", _wkt(G.point(F.col("lon"), F.col("lat"), 4326)).alias("geom_4326"), "h3"), bad


def silver_points(raw: DataFrame, keep: list[str], table: str) -> DataFrame:
    good, bad = silver_rows(raw, keep)
    overwrite_table(bad, f"quarantine_{table}")
    return overwrite_table(good, table)


def silver_addresses_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``silver_address``: usable address points in lon/lat with their resolution-9 cell."""
    return silver_points(read_layer(spark, data_dir, "addresses"), ADDRESS_COLUMNS, "silver_address")


def silver_road_assets_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``silver_road_infra``: usable road-asset points in lon/lat with their resolution-9 cell."""
    table = silver_points(read_layer(spark, data_dir, "road_assets"), ["ufi", "pfi", "ftype_code"], "silver_road_infra")
    note_source(spark, "silver_road_infra", data_dir)
    return table


# --- polygons and lines --------------------------------------------------------------------------------------------

def localities_4326(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = read_layer(spark, data_dir, "localities")
    return prepare.shape_layer(locs, ("Polygon", "MultiPolygon"))


def cell_tessellate_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution-9 cells and chips of every locality."""
    locs = localities_4326(spark, data_dir).where(F.col("reason").isNull())
    return tessellate(locs.select("ufi", "geom"), ["ufi"], "geom", RES_POINTS)


def _segments_4326(spark, data_dir):
    segs = read_layer(spark, data_dir, "road_segments")
    return prepare.shape_layer(segs, ("LineString", "MultiLineString"))


def _line_chips(segs: DataFrame) -> DataFrame:
    """Chips of every usable segment row; copies are cut once and repeated afterwards."""
    uniq = _copies(segs.where(F.col("reason").isNull() & F.col("ufi").isNotNull()).select("ufi", "geom"), "ufi")
    return _expand(tessellate(uniq, ["ufi", "__n"], "geom", RES_POINTS, lines=True))


def cell_tessellate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution-9 cells and clipped pieces of every road segment row."""
    return _line_chips(_segments_4326(spark, data_dir)).select("ufi", "cellid", "core", "chip")


SEGMENT_ATTRS = ["ufi", "pfi", "ftype_code", "ezi_rdname", "left_loc", "right_loc", "from_ufi", "to_ufi"]


def silver_roads_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``silver_road``: one row per segment row and resolution-9 cell it passes through."""
    segs = _segments_4326(spark, data_dir)
    overwrite_table(segs.where(F.col("reason").isNotNull()).select(*SEGMENT_ATTRS, "geometry", "reason"),
                    "quarantine_silver_road")
    good = segs.where(F.col("reason").isNull())
    uniq = stored(_copies(good.select(*SEGMENT_ATTRS, "geom"), "ufi"), "road-lines")
    chips = tessellate(uniq.select("ufi", "geom"), ["ufi"], "geom", RES_POINTS, lines=True)
    out = chips.join(uniq.withColumn("geom_4326", _wkt(F.col("geom"))).drop("geom"), "ufi")
    out = _expand(out).select(*SEGMENT_ATTRS, "geom_4326", "cellid", "core", "chip")
    return overwrite_table(out, "silver_road")


FLOOD_ATTRS = ["ufi", "subtype", "incident_n", "flood_obs_", "source", "comments"]


def floods_4326(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood polygons in lon/lat; self-crossing outlines are marked unusable."""
    fl = prepare.shape_layer(read_layer(spark, data_dir, "flood_extents"), ("Polygon", "MultiPolygon"))
    fl = with_polygon_validity(fl, "geom", "__valid")
    why = F.when(F.col("reason").isNull() & ~F.col("__valid"), F.lit("self-crossing polygon")).otherwise(F.col("reason"))
    return fl.withColumn("reason", why).drop("__valid")


def _flood_chips(fl_good: DataFrame, res: int, pad: float, chip: str) -> DataFrame:
    uniq = _copies(fl_good.select(*FLOOD_ATTRS, "geometry", "geom"), "ufi")
    chips = tessellate(uniq.select("ufi", "geom"), ["ufi"], "geom", res, pad=pad, chip=chip)
    return uniq, chips


def floods_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`floods_4326` computed once and checkpointed to the shared folder, for jobs that use it twice."""
    return materialize(floods_4326(spark, data_dir))


def silver_flooding_build(spark: SparkSession, data_dir: str, floods: DataFrame | None = None) -> DataFrame:
    """Write ``silver_flooding``: resolution-7 cells, core flags and chips of every usable flood polygon row."""
    fl = floods if floods is not None else floods_checkpointed(spark, data_dir)
    overwrite_table(fl.where(F.col("reason").isNotNull()).select(*FLOOD_ATTRS, "geometry", "reason"),
                    "quarantine_silver_flooding")
    uniq, chips = _flood_chips(fl.where(F.col("reason").isNull()), RES_FLOOD, 0.0, "wkb")
    out = chips.join(uniq.withColumn("geom_4326", _wkt(F.col("geom"))).drop("geom", "geometry"), "ufi")
    out = _expand(out).select(*FLOOD_ATTRS, "geom_4326", "cellid", "core", "chip")
    return overwrite_table(out, "silver_flooding")


# --- joins ------------------------------------------------------------------------------------------------------

def _ashvale(spark, data_dir):
    locs = localities_4326(spark, data_dir)
    return locs.where(prepare.ilike_name(F.col("locality"), ASHVALE) & F.col("reason").isNull())


def _asset_pairs(pts: DataFrame, polys: DataFrame, indexed: bool) -> DataFrame:
    polys = polys.select(F.col("ufi").alias("locality_ufi"), "locality", "geom")
    if indexed:
        return cell_join(pts, polys, geom="geom", res=RES_POINTS, cell="h3")
    return contains_join(pts, polys, geom="geom")


def assets_in_ashvale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road assets inside the localities named like 'ashvale', each asset tested against whole polygons."""
    pts = road_asset_points(spark, data_dir)
    out = _asset_pairs(pts, _ashvale(spark, data_dir), indexed=False)
    return out.select("ufi", "pfi", "ftype_code", "lon", "lat", "h3", "locality_ufi", "locality")


def assets_in_ashvale_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs through resolution-9 cells and chips; writes the matching localities' chips and
    ``silver_road_infra`` unless it was built from the same folder."""
    if not built_from(spark, "silver_road_infra", data_dir):
        silver_road_assets_build(spark, data_dir)
    locs = _ashvale(spark, data_dir)
    chips = tessellate(locs.select("ufi", "geom"), ["ufi"], "geom", RES_POINTS)
    overwrite_table(chips.join(locs.select("ufi", "locality"), "ufi"), "ashvale_polygons")
    pts = spark.table("silver_road_infra")
    out = _asset_pairs(pts, locs, indexed=True)
    return out.select("ufi", "pfi", "ftype_code", "lon", "lat", "h3", "locality_ufi", "locality")


def join_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (road asset, locality) pair with the asset inside the whole locality polygon."""
    pts = road_asset_points(spark, data_dir)
    locs = localities_4326(spark, data_dir).where(F.col("reason").isNull())
    return _asset_pairs(pts, locs, indexed=False).select("ufi", "locality_ufi", "locality")


def join_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join_contains pairs, found by an equality join on resolution-9 cells and chip tests."""
    pts = road_asset_points(spark, data_dir)
    locs = localities_4326(spark, data_dir).where(F.col("reason").isNull())
    return _asset_pairs(pts, locs, indexed=True).select("ufi", "locality_ufi", "locality")


def geom_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is each address inside the locality its address names?  Matched by trimmed, case-folded name."""
    pts = prepare.point_layer(read_layer(spark, data_dir, "addresses"), res=None)
    locs = localities_4326(spark, data_dir).select(
        F.col("ufi").alias("locality_ufi"), prepare.norm_name(F.col("locality")).alias("__key"), "geom")
    pts = pts.withColumn("__key", prepare.norm_name(F.col("locality_name")))
    j = pts.join(locs, "__key", "left")
    inside = F.when(F.col("locality_ufi").isNotNull(), G.contains_point(F.col("geom"), F.col("lon"), F.col("lat")))
    return j.select("ufi", "locality_ufi", inside.alias("inside"))


def _line_cell_pairs(spark, data_dir, segs: DataFrame) -> DataFrame:
    chips = _line_chips(segs).select(F.col("ufi").alias("segment_ufi"), "cellid")
    pts = road_asset_points(spark, data_dir).where(F.col("h3").isNotNull())
    return chips.join(pts.select(F.col("ufi").alias("asset_ufi"), F.col("h3").alias("cellid"),
                                 "ftype_code", "lon", "lat"), "cellid")


def join_line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(segment, asset, cell) for every asset whose resolution-9 cell is one of the segment's cells."""
    return _line_cell_pairs(spark, data_dir, _segments_4326(spark, data_dir)).select(
        "segment_ufi", "asset_ufi", "cellid")


def assets_on_kestrel_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road assets sharing a resolution-9 cell with a segment named exactly 'KESTREL ROAD'; writes the named
    road's segment cells as ``kestrel_road_linestring``."""
    named = read_layer(spark, data_dir, "road_segments").where(F.col("ezi_rdname") == F.lit(KESTREL))
    segs = prepare.shape_layer(named, ("LineString", "MultiLineString"))
    uniq = _copies(segs.where(F.col("reason").isNull()).select(*SEGMENT_ATTRS, "geom"), "ufi")
    chips = tessellate(uniq.select("ufi", "geom"), ["ufi"], "geom", RES_POINTS, lines=True)
    road_cells = _expand(chips.join(uniq.withColumn("geom_4326", _wkt(F.col("geom"))).drop("geom"), "ufi"))
    road_cells = overwrite_table(road_cells.select(*SEGMENT_ATTRS, "geom_4326", "cellid", "core", "chip"),
                                 "kestrel_road_linestring")
    pts = road_asset_points(spark, data_dir).where(F.col("h3").isNotNull())
    pts = pts.select(F.col("ufi").alias("asset_ufi"), F.col("h3").alias("cellid"),
                     F.col("ftype_code").alias("silver_ftype_code"),
                     _wkt(G.point(F.col("lon"), F.col("lat"), 4326)).alias("infra_geom"))
    out = road_cells.select(F.col("ufi").alias("segment_ufi"), "cellid",
                            F.col("ftype_code").alias("kestrel_ftype_code"), "left_loc",
                            F.col("geom_4326").alias("kestrel_road_line_geom")).join(pts, "cellid")
    return out.select("segment_ufi", "asset_ufi", "cellid", "kestrel_ftype_code", "left_loc",
                      "silver_ftype_code", "kestrel_road_line_geom", "infra_geom")


FLOOD_JOIN_COLS = ["ufi", "pfi", "property_pfi", "ezi_address", "locality_name", "postcode", "lon", "lat", "h3",
                   "flood_ufi", "flood_obs_", "incident_n", "comments", "geom_polygon"]


#: Pairs are dealt by flood and region, a cell of this resolution.
RES_REGION = 7
#: Bytes of distinct flood texts for each task that writes pairs; Parquet writes repeated texts once while they stay below a megabyte.
TASK_TEXTS = 1 << 19


def _flood_attrs(uniq: DataFrame) -> DataFrame:
    return uniq.select(F.col("ufi").alias("flood_ufi"), "flood_obs_", "incident_n", "comments", "__n",
                       _wkt(F.col("geom")).alias("geom_polygon"))


class FloodSide:
    """The floods' side of the address join: chips to find pairs with, and the texts that each pair carries.

    ``texts`` has one row per flood.  The chips are cut once and stored, so Spark knows their size: small ones go to
    every task, larger ones are shuffled with the addresses, where adaptive execution splits hot cells."""

    def __init__(self, fl_good: DataFrame, res: int, pad: float):
        uniq, chips = _flood_chips(fl_good, res, pad, "geometry")
        region = cells.to_parent(F.col("cellid"), RES_REGION)
        self.chips = stored(chips.withColumnRenamed("ufi", "flood_ufi").withColumn("region", region), "flood-chips")
        self.texts = stored(_flood_attrs(uniq), "flood-texts")
        self.regions = self.chips.select("flood_ufi", "region").distinct()
        long = F.length("geom_polygon") + F.coalesce(F.length("comments"), F.lit(0))
        total = self.regions.join(self.texts.select("flood_ufi", long.alias("long")), "flood_ufi").agg(F.sum("long")).first()[0] or 0
        self.tasks = max(fl_good.sparkSession.sparkContext.defaultParallelism, total // TASK_TEXTS)

    def pairs(self, points: DataFrame, cell: str) -> DataFrame:
        """The points inside each flood, with the flood's texts; copies of floods repeat their pairs.

        An outline is far longer than the rest of a pair and comes back in thousands of them.  So only narrow pairs are
        shuffled, by flood and region, and get their texts afterwards.  Equal outlines then follow each other, few to a
        task, and files hold each of them once."""
        hits = points.join(self.chips, points[cell] == self.chips["cellid"]).where(
            F.col("core") | G.chip_contains(F.col("chip_geom"), F.col("lon"), F.col("lat"))).drop("cellid", "core", "chip_geom")
        key = ["flood_ufi", "region"]
        texts = self.regions.join(self.texts, "flood_ufi").repartition(self.tasks, *key)
        return _expand(hits.repartition(self.tasks, *key).join(texts.hint("merge"), key))


def flood_zone(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The pairs of :func:`addresses_in_flood_zone`, and one row of texts for each flood."""
    fl = floods_checkpointed(spark, data_dir)
    addresses = silver_addresses_build(spark, data_dir)
    silver_flooding_build(spark, data_dir, fl)
    side = FloodSide(fl.where(F.col("reason").isNull()), RES_POINTS, chip_pad(RES_POINTS))
    return overwrite_table(side.pairs(addresses, "h3").select(*FLOOD_JOIN_COLS), "address_in_flood_zone"), side.texts


def addresses_in_flood_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every address row inside a flood polygon row; writes silver tables and ``address_in_flood_zone``."""
    return flood_zone(spark, data_dir)[0]


def addresses_in_flood_zone_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent-cell flood join: an address's resolution-7 parent against resolution-7 flood chips, accepting
    core chips or points inside the chip.  Hexagons do not nest, so this can differ from the exact join."""
    side = FloodSide(floods_4326(spark, data_dir).where(F.col("reason").isNull()), RES_FLOOD, 0.0)
    pts = prepare.point_layer(read_layer(spark, data_dir, "addresses")).where(F.col("reason").isNull())
    pts = pts.withColumn("__parent", cells.to_parent(F.col("h3"), RES_FLOOD))
    return side.pairs(pts, "__parent").select(*FLOOD_JOIN_COLS)


def distinct_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (flood geometry text, observation label) among the address-flood pairs.

    One address is enough for a flood.  So floods with an address in a cell that they cover wholly are settled by the
    cells alone, and only the others are tested against points."""
    fl = materialize(floods_4326(spark, data_dir).where(F.col("reason").isNull()))
    pts = prepare.point_layer(read_layer(spark, data_dir, "addresses")).where(F.col("reason").isNull())
    pts = stored(pts.select("lon", "lat", F.col("h3").alias("cellid")).distinct(), "address-places")
    uniq, chips = _flood_chips(fl, RES_POINTS, chip_pad(RES_POINTS), "geometry")
    chips = stored(chips, "flood-chips")
    sure = stored(chips.where("core").select("ufi", "cellid").join(pts.select("cellid").distinct(), "cellid", "left_semi")
                  .select("ufi").distinct(), "matched-floods")
    tested = chips.where("NOT core").join(sure, "ufi", "left_anti").join(pts, "cellid").where(
        G.chip_contains(F.col("chip_geom"), F.col("lon"), F.col("lat"))).select("ufi").distinct()
    return uniq.join(sure.unionByName(tested), "ufi", "left_semi").select("geometry", "flood_obs_").distinct()


def flood_exposure_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood exposure per locality: addresses inside the locality, how many of them lie in a flood polygon,
    and how many distinct flood incidents reach them.

    Both memberships are exact.  The counts are distinct address ids, so copies and addresses in overlapping flood
    polygons count once.  Localities without addresses show 0.  Pairs of addresses and floods are never listed: cells
    that a flood covers wholly settle all their addresses at once, and points are only tested for what is then open."""
    pts = address_points(spark, data_dir).where(F.col("reason").isNull())
    locs = materialize(localities_4326(spark, data_dir).where(F.col("reason").isNull()).select(
        F.col("ufi").alias("locality_ufi"), "locality", "geom"))
    key = ["locality_ufi", "locality"]
    homes = stored(cell_join(pts.select("ufi", "lon", "lat", "h3"), locs, geom="geom", res=RES_POINTS, cell="h3")
                   .select("ufi", "lon", "lat", F.col("h3").alias("cellid"), *key).distinct(), "homes")
    fl = floods_checkpointed(spark, data_dir).where(F.col("reason").isNull())
    uniq, chips = _flood_chips(fl, RES_POINTS, chip_pad(RES_POINTS), "geometry")
    chips = stored(chips.join(uniq.select("ufi", "incident_n"), "ufi").select("cellid", "incident_n", "core", "chip_geom"), "flood-chips")
    whole = stored(chips.where("core").select("cellid", "incident_n").distinct(), "covered-cells")
    edge = chips.where("NOT core").select("cellid", "incident_n", "chip_geom")
    inside = G.chip_contains(F.col("chip_geom"), F.col("lon"), F.col("lat"))

    covered = whole.select("cellid").distinct()
    open_homes = homes.join(covered, "cellid", "left_anti")
    flooded = homes.join(covered, "cellid", "left_semi").select(*key, "ufi").unionByName(
        open_homes.join(edge, "cellid").where(inside).select(*key, "ufi"))

    places = homes.select(*key, "cellid").distinct()
    reached = stored(places.join(whole, "cellid").select(*key, "incident_n").distinct(), "reached")
    doubtful = places.join(edge, "cellid").join(reached, [*key, "incident_n"], "left_anti")
    spots = homes.select(*key, "cellid", "lon", "lat").distinct()
    reached = reached.unionByName(doubtful.join(spots, [*key, "cellid"]).where(inside).select(*key, "incident_n").distinct())

    held = homes.groupBy(*key).agg(F.count_distinct("ufi").alias("n_addresses"))
    hit = flooded.groupBy(*key).agg(F.count_distinct("ufi").alias("n_flooded"))
    incidents = reached.groupBy(*key).agg(F.count("incident_n").alias("n_incidents"))
    found = locs.select(*key)
    for part in (held, hit, incidents):
        found = found.join(part, key, "left")
    return found.select(*key, *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_addresses", "n_flooded", "n_incidents")))
