"""Coordinate reference systems: EPSG:7899, EPSG:4326, EPSG:3857 and UTM south zones.

The Spark forms build native Column expressions (codegen friendly for flat point columns, usable inside
``transform`` for nested geometry).  NumPy forms serve per-batch helpers and tests.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid
A = 6378137.0
INV_F = 298.257222101
FLAT = 1.0 / INV_F
E2 = FLAT * (2.0 - FLAT)
E = math.sqrt(E2)

# EPSG:7899 (GDA2020 / Vicgrid): Lambert conformal conic, two standard parallels.
LCC_PHI1 = math.radians(-36.0)
LCC_PHI2 = math.radians(-38.0)
LCC_PHI0 = math.radians(-37.0)
LCC_LAM0 = math.radians(145.0)
LCC_FE = 2500000.0
LCC_FN = 2500000.0
LAYER_SRID = 7899

# Spherical web Mercator radius and half extent.
WEB_R = 6378137.0
WEB_M = 20037508.342789244


def _m(phi):
    return math.cos(phi) / math.sqrt(1.0 - E2 * math.sin(phi) ** 2)


def _t(phi):
    s = math.sin(phi)
    return math.tan(math.pi / 4.0 - phi / 2.0) / ((1.0 - E * s) / (1.0 + E * s)) ** (E / 2.0)


LCC_N = (math.log(_m(LCC_PHI1)) - math.log(_m(LCC_PHI2))) / (math.log(_t(LCC_PHI1)) - math.log(_t(LCC_PHI2)))
LCC_F = _m(LCC_PHI1) / (LCC_N * _t(LCC_PHI1) ** LCC_N)
LCC_RHO0 = A * LCC_F * _t(LCC_PHI0) ** LCC_N
_SIGN = 1.0 if LCC_N > 0 else -1.0
_LAT_ITERATIONS = 6


# --- EPSG:7899 ----------------------------------------------------------------------------------------------

def _phi_step(phi: Column, t: Column) -> Column:
    # ((1 - e sin phi) / (1 + e sin phi)) ** (e / 2) == exp(-e * atanh(e sin phi)): phi appears once, so
    # an expression inlined through several steps grows linearly, not by doubling
    return F.lit(math.pi / 2.0) - 2.0 * F.atan(t * F.exp(-E * F.atanh(E * F.sin(phi))))


def lcc_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """(lon, lat) degrees of EPSG:7899 metres; latitude by fixed-point iteration in a higher-order loop."""
    dx = x - LCC_FE
    dy = F.lit(LCC_RHO0) - (y - LCC_FN)
    rho = _SIGN * F.hypot(dx, dy)
    theta = F.atan2(_SIGN * dx, _SIGN * dy)
    t = F.pow(rho / (A * LCC_F), F.lit(1.0 / LCC_N))
    chi = F.lit(math.pi / 2.0) - 2.0 * F.atan(t)
    phi = F.aggregate(F.array_repeat(F.lit(0), _LAT_ITERATIONS), chi, lambda acc, _: _phi_step(acc, t))
    lon = F.degrees(theta / LCC_N + LCC_LAM0)
    return lon, F.degrees(phi)


def lcc_inverse_flat(df, x: str, y: str, lon: str = "lon", lat: str = "lat"):
    """Flat-column variant for point layers: the latitude loop is unrolled across projections so every step
    stays inside whole-stage codegen (Catalyst keeps the steps apart instead of duplicating them)."""
    dx = F.col(x) - LCC_FE
    dy = F.lit(LCC_RHO0) - (F.col(y) - LCC_FN)
    rho = _SIGN * F.hypot(dx, dy)
    out = df.withColumn("__t", F.pow(rho / (A * LCC_F), F.lit(1.0 / LCC_N))) \
            .withColumn(lon, F.degrees(F.atan2(_SIGN * dx, _SIGN * dy) / LCC_N + LCC_LAM0)) \
            .withColumn("__phi", F.lit(math.pi / 2.0) - 2.0 * F.atan(F.col("__t")))
    for _ in range(_LAT_ITERATIONS):
        out = out.withColumn("__phi", _phi_step(F.col("__phi"), F.col("__t")))
    return out.withColumn(lat, F.degrees(F.col("__phi"))).drop("__t", "__phi")


def lcc_forward_np(lon, lat):
    lam = np.radians(np.asarray(lon, dtype=float))
    phi = np.radians(np.asarray(lat, dtype=float))
    s = np.sin(phi)
    t = np.tan(np.pi / 4.0 - phi / 2.0) / ((1.0 - E * s) / (1.0 + E * s)) ** (E / 2.0)
    rho = A * LCC_F * t ** LCC_N
    theta = LCC_N * (lam - LCC_LAM0)
    return LCC_FE + rho * np.sin(theta), LCC_FN + LCC_RHO0 - rho * np.cos(theta)


def lcc_inverse_np(x, y):
    dx = np.asarray(x, dtype=float) - LCC_FE
    dy = LCC_RHO0 - (np.asarray(y, dtype=float) - LCC_FN)
    rho = _SIGN * np.sqrt(dx * dx + dy * dy)
    theta = np.arctan2(_SIGN * dx, _SIGN * dy)
    t = (rho / (A * LCC_F)) ** (1.0 / LCC_N)
    phi = np.pi / 2.0 - 2.0 * np.arctan(t)
    for _ in range(_LAT_ITERATIONS):
        s = np.sin(phi)
        phi = np.pi / 2.0 - 2.0 * np.arctan(t * ((1.0 - E * s) / (1.0 + E * s)) ** (E / 2.0))
    return np.degrees(theta / LCC_N + LCC_LAM0), np.degrees(phi)


# --- EPSG:3857 -------------------------------------------------------------------------------------------------

def web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    return F.radians(lon) * WEB_R, F.lit(WEB_R) * F.ln(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0))


# --- UTM (WGS84), inverse by the Krueger series -------------------------------------------------------------

_WGS_A = 6378137.0
_WGS_F = 1.0 / 298.257223563


def utm_inverse_np(easting, northing, zone: int, south: bool):
    """(lon, lat) degrees from UTM metres on WGS84 (series to n^6, sub-millimetre)."""
    f = _WGS_F
    n = f / (2.0 - f)
    a_hat = _WGS_A / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0 + n ** 6 / 256.0)
    k0 = 0.9996
    beta = [
        n / 2.0 - 2.0 * n ** 2 / 3.0 + 37.0 * n ** 3 / 96.0 - n ** 4 / 360.0 - 81.0 * n ** 5 / 512.0,
        n ** 2 / 48.0 + n ** 3 / 15.0 - 437.0 * n ** 4 / 1440.0 + 46.0 * n ** 5 / 105.0,
        17.0 * n ** 3 / 480.0 - 37.0 * n ** 4 / 840.0 - 209.0 * n ** 5 / 4480.0,
        4397.0 * n ** 4 / 161280.0 - 11.0 * n ** 5 / 504.0,
        4583.0 * n ** 5 / 161280.0,
    ]
    e = np.asarray(easting, dtype=float) - 500000.0
    nn = np.asarray(northing, dtype=float) - (10000000.0 if south else 0.0)
    xi = nn / (k0 * a_hat)
    eta = e / (k0 * a_hat)
    xi_p = xi.copy()
    eta_p = eta.copy()
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - b * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
        eta_p = eta_p - b * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
    tau_p = np.sin(xi_p) / np.sqrt(np.sinh(eta_p) ** 2 + np.cos(xi_p) ** 2)
    lam = np.arctan2(np.sinh(eta_p), np.cos(xi_p))
    ecc = math.sqrt(f * (2.0 - f))
    tau = tau_p.copy()
    for _ in range(8):
        sigma = np.sinh(ecc * np.arctanh(ecc * tau / np.sqrt(1.0 + tau ** 2)))
        tau_i = tau * np.sqrt(1.0 + sigma ** 2) - sigma * np.sqrt(1.0 + tau ** 2)
        dtau = (tau_p - tau_i) / np.sqrt(1.0 + tau_i ** 2) * (1.0 + (1.0 - ecc ** 2) * tau ** 2) / (
            (1.0 - ecc ** 2) * np.sqrt(1.0 + tau ** 2))
        tau = tau + dtau
    lat = np.degrees(np.arctan(tau))
    lon0 = (zone - 1) * 6 - 180 + 3
    return lon0 + np.degrees(lam), lat


def utm_forward_np(lon, lat, zone: int, south: bool):
    """UTM metres on WGS84 from degrees (series to n^4, below a millimetre within a zone)."""
    n = _WGS_F / (2.0 - _WGS_F)
    scale = 0.9996 * _WGS_A / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)
    alpha = [n / 2.0 - 2.0 * n ** 2 / 3.0 + 5.0 * n ** 3 / 16.0 + 41.0 * n ** 4 / 180.0,
             13.0 * n ** 2 / 48.0 - 3.0 * n ** 3 / 5.0 + 557.0 * n ** 4 / 1440.0,
             61.0 * n ** 3 / 240.0 - 103.0 * n ** 4 / 140.0,
             49561.0 * n ** 4 / 161280.0]
    ecc = math.sqrt(_WGS_F * (2.0 - _WGS_F))
    sin = np.sin(np.radians(lat))
    t = np.sinh(np.arctanh(sin) - ecc * np.arctanh(ecc * sin))
    lam = np.radians(np.asarray(lon, dtype=float) - ((zone - 1) * 6 - 180 + 3))
    xi, eta = np.arctan2(t, np.cos(lam)), np.arctanh(np.sin(lam) / np.sqrt(1.0 + t * t))
    north = xi + sum(a * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, a in enumerate(alpha, start=1))
    east = eta + sum(a * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, a in enumerate(alpha, start=1))
    return 500000.0 + scale * east, (10000000.0 if south else 0.0) + scale * north


def utm_zone(srid: int) -> tuple[int, bool]:
    """Zone and hemisphere of a WGS84 UTM code (326zz north, 327zz south)."""
    if 32601 <= srid <= 32660:
        return srid - 32600, False
    if 32701 <= srid <= 32760:
        return srid - 32700, True
    raise ValueError(f"unsupported coordinate system {srid}")


# --- nested geometries, per Arrow batch -------------------------------------------------------------------------

def _reproject_batch(geom, fn, srid: int):
    """Apply vectorised ``fn(x, y) -> (x2, y2)`` to every vertex of an Arrow geometry array in one call."""
    if isinstance(geom, pa.ChunkedArray):
        geom = geom.combine_chunks()
    parts = geom.field("parts")
    rings = parts.values
    verts = rings.values
    xy = verts.values
    x2, y2 = fn(xy.field("x").to_numpy(zero_copy_only=False), xy.field("y").to_numpy(zero_copy_only=False))
    new_xy = pa.StructArray.from_arrays([pa.array(x2, pa.float64()), pa.array(y2, pa.float64())],
                                        fields=list(xy.type))
    new_verts = pa.ListArray.from_arrays(verts.offsets, new_xy, type=verts.type)
    new_rings = pa.ListArray.from_arrays(rings.offsets, new_verts, type=rings.type)
    new_parts = pa.ListArray.from_arrays(parts.offsets, new_rings, type=parts.type)
    n = len(geom)
    return pa.StructArray.from_arrays(
        [geom.field("kind"), pa.array([srid] * n, pa.int32()), new_parts],
        fields=list(geom.type), mask=geom.is_null())


def _lcc_to_lonlat_udf():
    from geoweave.functions.geometry import GEOMETRY

    @F.arrow_udf(GEOMETRY)
    def lcc_geometry_to_lonlat(geom: pa.Array) -> pa.Array:
        return _reproject_batch(geom, lcc_inverse_np, 4326)

    return lcc_geometry_to_lonlat


_UDFS = {}


def geometry_lcc_to_lonlat(geom: Column) -> Column:
    """Reproject a whole EPSG:7899 geometry column to lon/lat, one vectorised call per Arrow batch (for
    layers with many vertices per row, where per-vertex expressions would dominate)."""
    if "lcc" not in _UDFS:
        _UDFS["lcc"] = _lcc_to_lonlat_udf()
    return _UDFS["lcc"](geom)


def convert(x: np.ndarray, y: np.ndarray, source: int | None, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of system ``source`` in ``target``; an error for a system that isn't known or not given."""
    if source == target:
        return x, y
    if source == LAYER_SRID:
        x, y = lcc_inverse_np(x, y)
    elif source == 3857:
        x, y = np.degrees(x / WEB_R), np.degrees(np.arctan(np.sinh(y / WEB_R)))
    elif source != 4326:
        x, y = utm_inverse_np(x, y, *utm_zone(source or 0))
    if target == LAYER_SRID:
        return lcc_forward_np(x, y)
    if target == 3857:
        return WEB_R * np.radians(x), WEB_R * np.arcsinh(np.tan(np.radians(y)))
    if target != 4326:
        return utm_forward_np(x, y, *utm_zone(target))
    return x, y


def reproject(geom: pa.Array, target: pa.Array) -> pa.Array:
    """Carry each geometry from the system it names to its ``target``: one call for each pair of systems."""
    pairs = list(zip(geom.field("srid").to_pylist(), target.to_pylist(), geom.is_valid().to_pylist(), strict=True))
    rows, done = [], []
    for source, to, valid in dict.fromkeys(pairs):
        own = np.flatnonzero([p == (source, to, valid) for p in pairs])
        rows.append(own)
        part = geom.take(pa.array(own))
        done.append(_reproject_batch(part, lambda x, y, a=source, b=to: convert(x, y, a, b), to) if valid else part)
    return pa.concat_arrays(done).take(pa.array(np.argsort(np.concatenate(rows)))) if done else geom
