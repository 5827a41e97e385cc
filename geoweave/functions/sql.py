"""Spatial functions for SQL text: ``register(spark)`` makes them callable by name.

Geometries are the library's struct values; every function gives null for null, and the parsers also for malformed
input.  For large layers the DataFrame operators are faster, as they spread a large outline over many tasks."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from geoweave.functions import crs, hexgrid, planar
from geoweave.functions.geometry import GEOMETRY_DDL
from geoweave.operators.spatial_join import chip_pad
from geoweave.operators.tessellate import chips_of
from geoweave.session import ship_package

#: How deep the coordinates of each kind are nested, and the fewest that one of its lines or rings has.
SHAPES = {"Point": (1, 1), "LineString": (1, 2), "Polygon": (2, 4), "MultiPoint": (1, 1), "MultiLineString": (2, 2),
          "MultiPolygon": (3, 4)}
KINDS = {kind.upper(): kind for kind in SHAPES}
CHIPS = pa.list_(pa.struct([("cellid", pa.int64()), ("core", pa.bool_()), ("chip", pa.binary())]))


def parse(text: str | None) -> tuple | None:
    """(kind, srid, parts) of WKT text; None if it is malformed."""
    match = re.fullmatch(r"\s*([A-Za-z]+)\s*(\(.*\)|EMPTY)\s*", text or "", re.DOTALL | re.IGNORECASE)
    kind = match and KINDS.get(match[1].upper())
    if not kind:
        return None
    if match[2].upper() == "EMPTY":
        return kind, None, []
    depth, least = SHAPES[kind]
    body = re.sub(r"\(\s*([^\s(),]+\s+[^\s(),]+)\s*\)", r"\1", match[2]) if kind == "MultiPoint" else match[2]
    try:
        body = re.sub(r"([^\s(),]+)\s+([^\s(),]+)", lambda m: json.dumps([float(m[1]), float(m[2])], allow_nan=False), body)
        values = json.loads(body.replace("(", "[").replace(")", "]"))
        points = np.array(values, float) if depth == 1 else None
        if depth == 1 and points.shape != (1 if kind == "Point" else len(values), 2):
            return None
        if kind in ("Point", "LineString"):
            parts = [[points]]
        elif kind == "MultiPoint":
            parts = [[p[None]] for p in points]
        else:
            nested = {"Polygon": [values], "MultiLineString": [[v] for v in values], "MultiPolygon": values}[kind]
            parts = [[np.array(r, float) for r in part] for part in nested]
    except (ValueError, TypeError):
        return None
    rings = [r for part in parts for r in part]
    sound = all(r.ndim == 2 and r.shape[1] == 2 and len(r) >= least and (least < 4 or (r[0] == r[-1]).all()) for r in rings)
    return (kind, None, parts) if sound else None


def print_text(geometry: tuple | None) -> str | None:
    if geometry is None:
        return None
    kind, _, parts = geometry
    if not parts:
        return f"{kind.upper()} EMPTY"
    rings = [["(" + ", ".join(f"{x!r} {y!r}" for x, y in r.tolist()) + ")" for r in part] for part in parts]
    body = [f"({', '.join(part)})" if "Polygon" in kind else part[0] for part in rings]
    return f"{kind.upper()} " + (f"({', '.join(body)})" if kind.startswith("Multi") else body[0])


def decode(data: bytes | None) -> tuple | None:
    try:
        kind, parts = planar.wkb_decode(data)
    except (ValueError, TypeError):
        return None
    return kind, None, parts


def contains(area: tuple | None, inner: tuple | None) -> bool | None:
    """Whether all points of ``inner``, a point or several, lie inside a polygon and not on its edge."""
    if area is None or inner is None:
        return None
    if inner[0] not in ("Point", "MultiPoint"):
        raise ValueError(f"st_contains takes points, not {inner[0]}")
    if "Polygon" not in area[0] or not inner[2]:
        return False
    return all(any(inside(part, *p[0][0]) for part in area[2]) for p in inner[2])


def inside(rings: list[np.ndarray], x: float, y: float) -> bool:
    a, b = np.vstack([r[:-1] for r in rings]), np.vstack([r[1:] for r in rings])
    side = (b[:, 0] - a[:, 0]) * (y - a[:, 1]) - (x - a[:, 0]) * (b[:, 1] - a[:, 1])
    low, high = np.minimum(a, b), np.maximum(a, b)
    if ((side == 0) & (low <= (x, y)).all(1) & (high >= (x, y)).all(1)).any():
        return False
    crossed = ((a[:, 1] > y) != (b[:, 1] > y)) & ((side > 0) == (b[:, 1] > a[:, 1]))
    return bool(crossed.sum() % 2)


def tessellate(text: str | None, res: int) -> list[tuple] | None:
    """The cells of a lon/lat line or polygon, whether each lies wholly inside, and what the feature holds of it.

    Cells are grown by a thousandth of an edge, so that no point between two of them is lost."""
    geometry = parse(text)
    if geometry is None or not geometry[2]:
        return None
    kind, _, parts = geometry
    if "Point" in kind:
        raise ValueError("h3_tessellateaswkb takes lines and polygons")
    chips = chips_of(parts, res, lines="Line" in kind, pad=chip_pad(res))
    return [{"cellid": int(c), "core": bool(core), "chip": planar.wkb_encode(k, p)} for c, core, k, p in chips]


def geometries(values) -> pa.Array:
    return planar.geometries_to_arrow(list(values))


def from_text(text: pa.Array) -> pa.Array:
    return geometries(map(parse, text.to_pylist()))


def from_bytes(data: pa.Array) -> pa.Array:
    return geometries(map(decode, data.to_pylist()))


def as_text(geom: pa.Array) -> pa.Array:
    return pa.array(map(print_text, planar.geometries_from_arrow(geom)), pa.string())


def with_srid(geom: pa.Array, srid: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([geom.field("kind"), srid.cast(pa.int32()), geom.field("parts")], fields=list(geom.type),
                                      mask=geom.is_null())


def contains_all(area: pa.Array, inner: pa.Array) -> pa.Array:
    return pa.array(map(contains, planar.geometries_from_arrow(area), planar.geometries_from_arrow(inner)), pa.bool_())


def point_cells(text: pa.Array, res: pa.Array) -> pa.Array:
    """Cells of points given as lon/lat WKT."""
    parsed = [g if g and g[0] == "Point" and g[2] else None for g in map(parse, text.to_pylist())]
    lon, lat = np.array([g[2][0][0][0] if g else (math.nan, math.nan) for g in parsed]).reshape(-1, 2).T
    levels, out = res.to_numpy(zero_copy_only=False), np.full(len(parsed), -1)
    for level in np.unique(levels):
        own = levels == level
        out[own] = hexgrid.geo_to_cell(lat[own], lon[own], int(level))
    return pa.array(out, pa.int64(), mask=out < 0)


def feature_cells(text: pa.Array, res: pa.Array) -> pa.Array:
    return pa.array(map(tessellate, text.to_pylist(), res.to_pylist()), CHIPS)


FUNCTIONS = {
    "st_geomfromwkt": (from_text, GEOMETRY_DDL),
    "st_geomfromtext": (from_text, GEOMETRY_DDL),
    "st_geomfromwkb": (from_bytes, GEOMETRY_DDL),
    "st_setsrid": (with_srid, GEOMETRY_DDL),
    "st_transform": (crs.reproject, GEOMETRY_DDL),
    "st_astext": (as_text, "string"),
    "st_contains": (contains_all, "boolean"),
    "h3_pointash3": (point_cells, "bigint"),
    "h3_tessellateaswkb": (feature_cells, "array<struct<cellid: bigint, core: boolean, chip: binary>>"),
}
#: Functions that are plain SQL: arguments, type and body.
PLAIN = {
    "h3_h3tostring": ("cell BIGINT", "STRING", "lower(hex(cell))"),
    "h3_toparent": ("cell BIGINT, res INT", "BIGINT", "(cell & ~(15L << 52)) | (CAST(res AS BIGINT) << 52) | ((1L << (3 * (15 - res))) - 1)"),
}


def register(spark: SparkSession) -> None:
    """Make the spatial functions callable from the session's SQL."""
    ship_package(spark)
    for name, (function, kind) in FUNCTIONS.items():
        spark.udf.register(name, F.arrow_udf(function, kind))
    for name, (arguments, kind, body) in PLAIN.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {kind} RETURN {body}")
