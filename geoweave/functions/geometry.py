"""Geometry values as native Spark columns.

A geometry is ``struct<kind, srid, parts>`` where ``parts`` nests part -> ring -> vertex (``struct<x, y>``).
Functions here map Columns to Columns with built-in Spark expressions, so parsing, printing and
containment stay on the JVM inside the query plan; WKT/WKB/GeoJSON text is only used at the edges.
Only ``chip_contains`` works on Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
PART = T.ArrayType(RING)
PARTS = T.ArrayType(PART)
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("parts", PARTS),
])
GEOMETRY_DDL = "struct<kind:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"

# WKT keywords and the kind names they map to.
KINDS = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PAIR = rf"({_NUM})\s+({_NUM})"


def _json_numbers(c: Column) -> Column:
    """Rewrite WKT number spellings that JSON rejects (+1, .5, 1.) into JSON numbers."""
    c = F.regexp_replace(c, r"\+(?=[\d.])", "")
    c = F.regexp_replace(c, r"(^|[^\d])\.(\d)", "$10.$2")
    return F.regexp_replace(c, r"(\d)\.(?![\d])", "$1.0")


def _vertex_count_json(c: Column) -> Column:
    return F.length(c) - F.length(F.regexp_replace(c, r"\{", ""))


def _closed(ring: Column) -> Column:
    return (F.size(ring) >= 4) & (ring[0]["x"] == F.element_at(ring, -1)["x"]) & (
        ring[0]["y"] == F.element_at(ring, -1)["y"])


def _wkt_keyword(wkt: Column) -> Column:
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def _wkt_body(wkt: Column, kw: Column) -> Column:
    """What follows the keyword, with the points of a MULTIPOINT free of their own brackets."""
    body = F.regexp_extract(wkt, r"^\s*[A-Za-z]+\s*(.*?)\s*$", 1)
    return F.when(kw == "MULTIPOINT", F.regexp_replace(body, rf"\(\s*({_NUM}\s+{_NUM})\s*\)", "$1")).otherwise(body)


def _json_vertices(body: Column) -> Column:
    return _json_numbers(F.translate(F.regexp_replace(body, _PAIR, '{"x":$1,"y":$2}'), "()", "[]"))


def _json_nested(kw: Column, body: Column, js: Column) -> Column:
    """``js`` nested part -> ring -> vertex for every kind (null for EMPTY)."""
    return (F.when(F.upper(body) == "EMPTY", F.lit(None))
            .when(kw.isin("POINT", "LINESTRING"), F.concat(F.lit("[["), js, F.lit("]]")))
            .when(kw == "POLYGON", F.concat(F.lit("["), js, F.lit("]")))
            .when(kw == "MULTIPOINT", F.regexp_replace(js, r"(\{[^}]*\})", "[[$1]]"))
            .when(kw == "MULTILINESTRING", F.regexp_replace(js, r"\[(\{[^\[\]]*\})\]", "[[$1]]"))
            .otherwise(js))


def _wkt_json(wkt: Column, kw: Column) -> Column:
    """WKT body as JSON nested part -> ring -> vertex for every kind (null for EMPTY)."""
    body = _wkt_body(wkt, kw)
    return _json_nested(kw, body, _json_vertices(body))


def _json_ok(js: Column) -> Column:
    skeleton = F.regexp_replace(js, r"\{[^}]*\}", "")
    return (skeleton.rlike(r"^[\[\], ]*$")
            & (F.length(F.regexp_replace(js, r"[^\[]", "")) == F.length(F.regexp_replace(js, r"[^\]]", ""))))


def _checked_parts(kw: Column, parts: Column, n_json: Column) -> Column:
    """The parsed parts when they fit the keyword's rules, else null."""
    n_verts = F.aggregate(parts, F.lit(0), lambda a, p: a + F.aggregate(p, F.lit(0), lambda b, r: b + F.size(r)))
    no_nulls = F.forall(parts, lambda p: F.forall(p, lambda r: F.forall(
        r, lambda v: v["x"].isNotNull() & v["y"].isNotNull())))
    one_ring = F.forall(parts, lambda p: F.size(p) == 1)
    ok = (F.size(parts) >= 1) & (n_verts == n_json) & no_nulls & F.forall(parts, lambda p: F.size(p) >= 1)
    rule = (F.when(kw == "POINT", (F.size(parts) == 1) & (n_verts == 1))
            .when(kw == "LINESTRING", (F.size(parts) == 1) & one_ring & (F.size(parts[0][0]) >= 2))
            .when(kw == "POLYGON", (F.size(parts) == 1) & F.forall(parts[0], _closed))
            .when(kw == "MULTIPOINT", F.forall(parts, lambda p: (F.size(p) == 1) & (F.size(p[0]) == 1)))
            .when(kw == "MULTILINESTRING", one_ring & F.forall(parts, lambda p: F.size(p[0]) >= 2))
            .when(kw == "MULTIPOLYGON", F.forall(parts, lambda p: F.forall(p, _closed)))
            .otherwise(F.lit(False)))
    return F.when(ok & rule, parts)


def _kind(kw: Column) -> Column:
    return F.create_map(*[x for k, v in KINDS.items() for x in (F.lit(k), F.lit(v))])[kw]


def _srid_col(srid) -> Column:
    if srid is None:
        return F.lit(None).cast("int")
    return (srid if isinstance(srid, Column) else F.lit(srid)).cast("int")


def from_wkt(wkt: Column, srid: Column | int | None = None) -> Column:
    """Parse WKT into a geometry; null, malformed, unclosed or non-2-D text gives null.

    Keywords ignore case and white space between tokens is free.  ``EMPTY`` yields the kind with no parts.
    For large tables prefer :func:`with_wkt_geometry`, which stages the same steps across projections.
    """
    kw = _wkt_keyword(wkt)
    js = _wkt_json(wkt, kw)
    empty = wkt.isNotNull() & js.isNull() & _kind(kw).isNotNull()
    parts = F.when(_json_ok(js), _checked_parts(kw, F.from_json(js, PARTS), _vertex_count_json(js)))
    parts = F.when(empty, F.array().cast(PARTS)).otherwise(parts)
    return F.when(_kind(kw).isNotNull() & parts.isNotNull(),
                  F.struct(_kind(kw).alias("kind"), _srid_col(srid).alias("srid"), parts.alias("parts")))


def with_wkt_geometry(df, wkt_col: str, out: str, srid: int | None = None):
    """Add geometry column ``out`` parsed from ``wkt_col``; each step is its own projection so the generated
    code stays small and every intermediate is computed once."""
    wkt = F.col(wkt_col)
    step = df.withColumn("__kw", _wkt_keyword(wkt))
    step = step.withColumn("__body", _wkt_body(wkt, F.col("__kw")))
    step = step.withColumn("__vertices", _json_vertices(F.col("__body")))
    step = step.withColumn("__js", _json_nested(F.col("__kw"), F.col("__body"), F.col("__vertices"))).drop("__body", "__vertices")
    step = step.withColumn("__nj", F.when(_json_ok(F.col("__js")), _vertex_count_json(F.col("__js"))))
    step = step.withColumn("__pp", F.when(F.col("__nj").isNotNull(), F.from_json(F.col("__js"), PARTS)))
    parts = _checked_parts(F.col("__kw"), F.col("__pp"), F.col("__nj"))
    empty = wkt.isNotNull() & F.col("__js").isNull() & _kind(F.col("__kw")).isNotNull()
    parts = F.when(empty, F.array().cast(PARTS)).otherwise(parts)
    kind = _kind(F.col("__kw"))
    step = step.withColumn(out, pinned(F.when(kind.isNotNull() & parts.isNotNull(), F.struct(
        kind.alias("kind"), _srid_col(srid).alias("srid"), parts.alias("parts")))))
    return step.drop("__kw", "__js", "__nj", "__pp")


def pinned(c: Column) -> Column:
    """``c`` computed in its own projection: the partition-id guard is never false, but it marks the
    projection non-deterministic, so the optimizer neither pushes later filters into the staged steps below
    (which would copy their expressions into every filter) nor merges the steps back together."""
    return F.when(F.spark_partition_id() >= 0, c)


def point_xy_from_wkt(wkt: Column) -> tuple[Column, Column]:
    """x and y of a WKT POINT via one regular expression; anything else gives nulls.

    This is the flat fast path for point layers (no nested arrays), kept inside whole-stage codegen.
    """
    pat = rf"^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"
    ok = wkt.rlike(pat)
    x = F.when(ok, F.regexp_extract(wkt, pat, 1).cast("double"))
    y = F.when(ok, F.regexp_extract(wkt, pat, 2).cast("double"))
    return x, y


def point(x: Column, y: Column, srid: int | Column | None = None) -> Column:
    srid_col = F.lit(srid).cast("int") if not isinstance(srid, Column) else srid.cast("int")
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(
        F.lit("Point").alias("kind"), srid_col.alias("srid"),
        F.array(F.array(F.array(F.struct(x.alias("x"), y.alias("y"))))).alias("parts")))


def set_srid(g: Column, srid: int) -> Column:
    return F.when(g.isNotNull(), g.withField("srid", F.lit(srid).cast("int")))


def map_vertices(g: Column, fn, srid: int | None = None) -> Column:
    """Apply ``fn(x, y) -> (x2, y2)`` to every vertex, keeping kind and structure."""
    def vert(v):
        x2, y2 = fn(v["x"], v["y"])
        return F.struct(x2.alias("x"), y2.alias("y"))
    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, vert)))
    out = g.withField("parts", parts)
    if srid is not None:
        out = out.withField("srid", F.lit(srid).cast("int"))
    return F.when(g.isNotNull(), out)


def n_vertices(g: Column) -> Column:
    return F.aggregate(g["parts"], F.lit(0), lambda a, p: a + F.aggregate(p, F.lit(0), lambda b, r: b + F.size(r)))


def box(west: Column, south: Column, east: Column, north: Column, srid: Column | int | None = None) -> Column:
    """Closed counter-clockwise rectangle starting at (east, south)."""
    def v(x, y):
        return F.struct(x.alias("x"), y.alias("y"))
    ring = F.array(v(east, south), v(east, north), v(west, north), v(west, south), v(east, south))
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    return F.struct(F.lit("Polygon").alias("kind"), srid_col.cast("int").alias("srid"),
                    F.array(F.array(ring)).alias("parts"))


def bounds_struct(g: Column) -> Column:
    """struct<w, s, e, n> of a geometry's vertices, in one pass."""
    flat = F.flatten(F.flatten(g["parts"]))
    init = F.struct(F.lit(float("inf")).alias("w"), F.lit(float("inf")).alias("s"),
                    F.lit(float("-inf")).alias("e"), F.lit(float("-inf")).alias("n"))
    return F.aggregate(flat, init, lambda acc, v: F.struct(
        F.least(acc["w"], v["x"]).alias("w"), F.least(acc["s"], v["y"]).alias("s"),
        F.greatest(acc["e"], v["x"]).alias("e"), F.greatest(acc["n"], v["y"]).alias("n")))


# --- text output ---------------------------------------------------------------------------------------------

_WKT_KW = {v: k for k, v in KINDS.items()}


def _fmt(c: Column, decimals: int) -> Column:
    return F.format_string(f"%.{decimals}f", F.bround(c, decimals) + F.lit(0.0))


def as_wkt(g: Column, decimals: int = 9) -> Column:
    """WKT text with fixed-notation coordinates at ``decimals`` places (half-even); null stays null."""
    def ring_txt(r):
        return F.concat(F.lit("("), F.array_join(
            F.transform(r, lambda v: F.concat(_fmt(v["x"], decimals), F.lit(" "), _fmt(v["y"], decimals))),
            ", "), F.lit(")"))

    def part_txt(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_txt), ", "), F.lit(")"))

    parts = g["parts"]
    kind = g["kind"]
    kw = F.create_map(*[x for k, v in _WKT_KW.items() for x in (F.lit(k), F.lit(v))])[kind]
    body = (F.when(kind == "Point", ring_txt(parts[0][0]))
            .when(kind == "LineString", ring_txt(parts[0][0]))
            .when(kind == "Polygon", part_txt(parts[0]))
            .when(kind == "MultiPoint", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: ring_txt(p[0])), ", "), F.lit(")")))
            .when(kind == "MultiLineString", F.concat(F.lit("("), F.array_join(
                F.transform(parts, lambda p: ring_txt(p[0])), ", "), F.lit(")")))
            .otherwise(F.concat(F.lit("("), F.array_join(F.transform(parts, part_txt), ", "), F.lit(")"))))
    return F.when(g.isNotNull(), F.when(F.size(parts) == 0, F.concat(kw, F.lit(" EMPTY")))
                  .otherwise(F.concat(kw, F.lit(" "), body)))


def as_geojson(g: Column) -> Column:
    """RFC 7946 geometry object text; null stays null."""
    def xy(v):
        return F.array(v["x"], v["y"])

    def ring(r):
        return F.transform(r, xy)

    parts = g["parts"]
    kind = g["kind"]
    coords = (F.when(kind == "Point", F.to_json(xy(parts[0][0][0])))
              .when(kind == "LineString", F.to_json(ring(parts[0][0])))
              .when(kind == "Polygon", F.to_json(F.transform(parts[0], ring)))
              .when(kind == "MultiPoint", F.to_json(F.transform(parts, lambda p: xy(p[0][0]))))
              .when(kind == "MultiLineString", F.to_json(F.transform(parts, lambda p: ring(p[0]))))
              .otherwise(F.to_json(F.transform(parts, lambda p: F.transform(p, ring)))))
    empty_coords = F.lit("[]")
    coords = F.when(F.size(parts) == 0, empty_coords).otherwise(coords)
    return F.when(g.isNotNull(), F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'), coords, F.lit("}")))


def geojson_feature(geometry_json: Column, properties_json: Column) -> Column:
    return F.when(geometry_json.isNotNull(), F.concat(
        F.lit('{"type":"Feature","geometry":'), geometry_json, F.lit(',"properties":'), properties_json,
        F.lit("}")))


# --- containment ---------------------------------------------------------------------------------------------

_ON_EDGE = 1 << 20


def _edge_code(a: Column, b: Column, px: Column, py: Column) -> Column:
    xi, yi, xj, yj = a["x"], a["y"], b["x"], b["y"]
    d = (xj - xi) * (py - yi) - (px - xi) * (yj - yi)
    on = ((d == 0) & (px >= F.least(xi, xj)) & (px <= F.greatest(xi, xj))
          & (py >= F.least(yi, yj)) & (py <= F.greatest(yi, yj)))
    cross = ((yi > py) != (yj > py)) & ((d > 0) == (yj > yi))
    return F.when(on, F.lit(_ON_EDGE)).when(cross, F.lit(1)).otherwise(F.lit(0))


def _ring_code(r: Column, px: Column, py: Column) -> Column:
    return F.when(F.size(r) < 2, F.lit(0)).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.size(r) - 2), F.lit(0),
        lambda acc, i: acc + _edge_code(r[i], r[i + 1], px, py)))


def contains_point(poly: Column, px: Column, py: Column) -> Column:
    """Planar point-in-polygon with the boundary excluded (holes included); nulls give null.

    Even-odd crossings per part over all its rings; a point on any edge is outside.  Non-areal geometry
    gives false.
    """
    codes = F.transform(poly["parts"], lambda p: F.aggregate(p, F.lit(0), lambda a, r: a + _ring_code(r, px, py)))
    inside = F.forall(codes, lambda c: c < _ON_EDGE) & F.exists(codes, lambda c: (c % 2) == 1)
    areal = poly["kind"].isin("Polygon", "MultiPolygon")
    return F.when(poly.isNotNull() & px.isNotNull() & py.isNotNull(), areal & inside)


def _ends(lists: pa.ListArray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Where the lists from ``first`` to ``last`` begin and end; without any list, Arrow may keep no offsets at all."""
    ends = lists.offsets.to_numpy()[first:None if last is None else last + 1]
    return ends if len(ends) else np.zeros(1, np.int32)


@F.arrow_udf(T.BooleanType())
def chip_contains(poly: pa.Array, px: pa.Array, py: pa.Array) -> pa.Array:
    """:func:`contains_point` for joins that test millions of points: all edges of a batch are tested at once."""
    parts = poly.field("parts")
    part_ends = _ends(parts)
    ring_ends = _ends(parts.values, part_ends[0], part_ends[-1])
    vertex_ends = _ends(parts.values.values, ring_ends[0], ring_ends[-1])
    vertices = parts.values.values.values[vertex_ends[0]:vertex_ends[-1]]
    x, y = (vertices.field(n).to_numpy(zero_copy_only=False) for n in "xy")
    row = np.repeat(np.arange(len(poly)), np.diff(part_ends))
    part = np.repeat(np.arange(len(row)), np.diff(ring_ends))
    ring = np.repeat(np.arange(len(part)), np.diff(vertex_ends))
    edge = np.flatnonzero(ring[:-1] == ring[1:])
    part = part[ring[edge]]
    xi, yi, xj, yj = x[edge], y[edge], x[edge + 1], y[edge + 1]
    qx, qy = (c.to_numpy(zero_copy_only=False).astype(float)[row[part]] for c in (px, py))
    d = (xj - xi) * (qy - yi) - (qx - xi) * (yj - yi)
    on = (d == 0) & (qx >= np.minimum(xi, xj)) & (qx <= np.maximum(xi, xj)) & (qy >= np.minimum(yi, yj)) & (qy <= np.maximum(yi, yj))
    cross = ((yi > qy) != (yj > qy)) & ((d > 0) == (yj > yi))
    inside = np.zeros(len(poly), bool)
    inside[row[np.bincount(part[cross], minlength=len(row)) % 2 == 1]] = True
    inside[row[part[on]]] = False
    areal = pc.is_in(poly.field("kind"), value_set=pa.array(["Polygon", "MultiPolygon"]))
    known = pc.and_(pc.and_(poly.is_valid(), px.is_valid()), py.is_valid())
    return pc.if_else(known, pc.and_(pa.array(inside), areal), None)
