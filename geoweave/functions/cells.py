"""Hexagonal cell functions on Spark columns.

Bit-level operations (parent, text form, resolution) are native expressions.  Point indexing and cell
outlines are Arrow-batched UDFs over :mod:`geoweave.functions.hexgrid`; Arrow keeps 64-bit ids exact
(a pandas round trip would turn a batch with one null into float64 and corrupt ids).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import hexgrid
from geoweave.functions.geometry import GEOMETRY


def _to_np(a: pa.Array) -> np.ndarray:
    return a.to_numpy(zero_copy_only=False).astype(np.float64)


def _make_point_to_cell(res: int):
    @F.arrow_udf(T.LongType())
    def point_to_cell(lon: pa.Array, lat: pa.Array) -> pa.Array:
        x = _to_np(lon.fill_null(np.nan))
        y = _to_np(lat.fill_null(np.nan))
        h = hexgrid.geo_to_cell(y, x, res)
        return pa.array(h, type=pa.int64(), mask=h < 0)
    return point_to_cell


_P2C = {}


def point_to_cell(lon: Column, lat: Column, res: int) -> Column:
    """H3 cell (bigint) at ``res`` holding the lon/lat point; null for null coordinates."""
    if not 0 <= res <= 15:
        raise ValueError("resolution must be 0 to 15")
    if res not in _P2C:
        _P2C[res] = _make_point_to_cell(res)
    return _P2C[res](lon, lat)


def resolution(cell: Column) -> Column:
    return F.shiftright(cell, 52).bitwiseAND(F.lit(15))


def to_parent(cell: Column, res: int) -> Column:
    """Parent by the bit rule: resolution field set to ``res``, finer digits set to 7."""
    if not 0 <= res <= 15:
        raise ValueError("resolution must be 0 to 15")
    clear = ~(15 << 52) & ((1 << 64) - 1)
    clear = clear - (1 << 64) if clear >= (1 << 63) else clear
    fill = (1 << (3 * (15 - res))) - 1
    parent = cell.bitwiseAND(F.lit(clear)).bitwiseOR(F.lit(res << 52)).bitwiseOR(F.lit(fill))
    return F.when(cell.isNull(), F.lit(None).cast("bigint")).when(
        resolution(cell) < res, F.raise_error(F.lit(f"parent resolution {res} is finer than the cell"))
    ).otherwise(parent)


def to_string(cell: Column) -> Column:
    """Lower-case hexadecimal text of a cell id."""
    return F.lower(F.hex(cell))


_VERTEX_T = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_GEOM_T = pa.struct([
    ("kind", pa.string()), ("srid", pa.int32()),
    ("parts", pa.list_(pa.list_(pa.list_(_VERTEX_T)))),
])


def rings_to_polygons(rings: list, srid: int = 4326) -> pa.Array:
    """Arrow geometry structs (one closed ring each) from open (n, 2) vertex arrays; None gives null."""
    valid = [r is not None for r in rings]
    closed = [np.vstack([r, r[:1]]) if r is not None else np.zeros((0, 2)) for r in rings]
    counts = np.array([len(r) for r in closed], dtype=np.int32)
    allv = np.vstack(closed) if len(closed) else np.zeros((0, 2))
    verts = pa.StructArray.from_arrays([pa.array(allv[:, 0]), pa.array(allv[:, 1])], fields=list(_VERTEX_T))
    ring_off = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    ring_arr = pa.ListArray.from_arrays(pa.array(ring_off), verts)
    one = np.arange(len(rings) + 1, dtype=np.int32)
    part_arr = pa.ListArray.from_arrays(pa.array(one), ring_arr)
    parts = pa.ListArray.from_arrays(pa.array(one), part_arr)
    n = len(rings)
    return pa.StructArray.from_arrays(
        [pa.array(["Polygon"] * n), pa.array([srid] * n, pa.int32()), parts],
        fields=list(_GEOM_T), mask=pa.array([not v for v in valid], pa.bool_()))


@F.arrow_udf(GEOMETRY)
def _cell_boundary(cell: pa.Array) -> pa.Array:
    h = cell.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    ok = h >= 0
    rings = [None] * len(h)
    if ok.any():
        idx = np.nonzero(ok)[0]
        for q, r in zip(idx, hexgrid.cell_to_boundary(h[ok])):
            rings[q] = r
    return rings_to_polygons(rings)


def boundary(cell: Column) -> Column:
    """Outline polygon of a cell: one closed ring, x = longitude, y = latitude, srid 4326."""
    return _cell_boundary(cell)
