"""Turn raw map layers (WKT in EPSG:7899) into analysis-ready lon/lat layers, with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions import cells, crs
from geoweave.functions import geometry as G
from geoweave.session import spread

LAYER_SRID = 7899


def _reason(wkt: Column, geom: Column, want: tuple[str, ...]) -> Column:
    return (F.when(wkt.isNull(), F.lit("null geometry"))
            .when(geom.isNull(), F.lit("malformed geometry"))
            .when(~geom["kind"].isin(*want), F.lit("unexpected geometry kind"))
            .when(F.size(geom["parts"]) == 0, F.lit("empty geometry")))


def point_layer(df: DataFrame, wkt_col: str = "geometry", res: int | None = 9) -> DataFrame:
    """Add ``x``, ``y`` (layer metres), ``lon``, ``lat`` and optionally ``h3``; ``reason`` says why a row is
    unusable (null when usable).  The point path is flat columns end to end, with no nested arrays."""
    wkt = F.col(wkt_col)
    x, y = G.point_xy_from_wkt(wkt)
    out = spread(df).withColumn("x", x).withColumn("y", y)
    empty = wkt.rlike(r"^\s*[Pp][Oo][Ii][Nn][Tt]\s+[Ee][Mm][Pp][Tt][Yy]\s*$")
    out = out.withColumn("reason", F.when(F.col("x").isNull(), F.when(wkt.isNull(), F.lit("null geometry"))
                                          .when(empty, F.lit("empty geometry"))
                                          .otherwise(F.lit("malformed geometry"))))
    out = crs.lcc_inverse_flat(out, "x", "y")
    if res is not None:
        out = out.withColumn("h3", cells.point_to_cell(F.col("lon"), F.col("lat"), res))
    return out


def shape_layer(df: DataFrame, kinds: tuple[str, ...], wkt_col: str = "geometry", out: str = "geom") -> DataFrame:
    """Add the lon/lat geometry ``out`` and an unusable-row ``reason`` for line or polygon layers."""
    wkt = F.col(wkt_col)
    with_geom = G.with_wkt_geometry(spread(df), wkt_col, "__parsed", LAYER_SRID)
    with_geom = with_geom.withColumn("reason", _reason(wkt, F.col("__parsed"), kinds))
    # unusable rows carry no geometry; the reprojection runs once per Arrow batch over all vertices
    with_geom = with_geom.withColumn("__usable", F.when(F.col("reason").isNull(), F.col("__parsed")))
    return with_geom.withColumn(out, crs.geometry_lcc_to_lonlat(F.col("__usable"))).drop("__parsed", "__usable")


def ilike_name(col: Column, pattern: str) -> Column:
    """Case-insensitive LIKE on the raw text (padding kept, so it cannot block a substring match)."""
    return F.lower(col).like(pattern.lower())


def norm_name(col: Column) -> Column:
    """Name key: white space (no-break space included) trimmed at both ends, case folded."""
    return F.lower(F.regexp_replace(col, r"^[\s ]+|[\s ]+$", ""))
