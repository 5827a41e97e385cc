import math

import numpy as np
from pyspark.sql import functions as F

from geoweave.functions import crs
from geoweave.functions import geometry as G

# made-up WKT rows covering odd spellings and malformed text
WKT_CASES = [
    ("POINT (1 2)", "Point", 1),
    ("point(1.5   -2e1)", "Point", 1),
    ("POINT EMPTY", "Point", 0),
    ("PONT (1 2)", None, None),
    ("POINT (1, 2)", None, None),
    ("POINT (1)", None, None),
    ("POINT (1 2", None, None),
    ("LINESTRING (0 0, 1 1, 2 0)", "LineString", 3),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))", "Polygon", 9),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4))", None, None),
    ("MULTIPOINT ((1 2), (3 4))", "MultiPoint", 2),
    ("MULTIPOINT (1 2, 3 4)", "MultiPoint", 2),
    ("MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))", "MultiLineString", 4),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", "MultiPolygon", 8),
    (None, None, None),
]


def test_from_wkt_cases(spark):
    df = spark.createDataFrame([(i, w) for i, (w, _, _) in enumerate(WKT_CASES)], "i int, w string")
    staged = G.with_wkt_geometry(df, "w", "g").select("i", "g").orderBy("i").collect()
    single = df.select("i", G.from_wkt(F.col("w")).alias("g")).orderBy("i").collect()
    for (w, kind, n), a, b in zip(WKT_CASES, staged, single):
        assert a["g"] == b["g"], w
        if kind is None:
            assert a["g"] is None, w
        else:
            assert a["g"]["kind"] == kind, w
            assert sum(len(r) for p in a["g"]["parts"] for r in p) == n, w


def test_wkt_output_format(spark):
    df = spark.createDataFrame([("LINESTRING (1.00049 -0.0001, 2 3)",), ("POINT EMPTY",)], "w string")
    out = [r[0] for r in G.with_wkt_geometry(df, "w", "g").select(G.as_wkt(F.col("g"), 3)).collect()]
    assert out == ["LINESTRING (1.000 0.000, 2.000 3.000)", "POINT EMPTY"]


def test_contains_excludes_boundary_and_holes(spark):
    poly = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"
    pts = [(0.5, 0.5, True), (2.0, 2.0, False), (0.0, 2.0, False), (1.0, 2.0, False), (3.5, 3.5, True),
           (5.0, 1.0, False)]
    df = spark.createDataFrame([(poly, x, y) for x, y, _ in pts], "w string, x double, y double")
    got = [r[0] for r in G.with_wkt_geometry(df, "w", "g").select(
        G.contains_point(F.col("g"), F.col("x"), F.col("y"))).collect()]
    assert got == [e for _, _, e in pts]


def test_chip_test_equals_the_point_test(spark):
    shapes = ["POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))", None, "LINESTRING (0 0, 4 4)", "POLYGON EMPTY",
              "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((2 2, 5 2, 5 5, 2 2)))"]
    places = [None, *(i / 2 for i in range(11))]
    df = spark.createDataFrame([(w, x, y) for w in shapes for x in places for y in places], "w string, x double, y double")
    point = F.col("g"), F.col("x"), F.col("y")
    rows = G.with_wkt_geometry(df, "w", "g").select(G.contains_point(*point).alias("a"), G.chip_contains(*point).alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]
    assert {r.b for r in rows} == {True, False, None}
    # batches without a single outline, as where every cell lies wholly inside
    none = G.with_wkt_geometry(df.where("w IS NULL OR w LIKE '%EMPTY'").coalesce(1), "w", "g").select("w", "x", "y", G.chip_contains(*point).alias("b"))
    assert {(r.w, r.b) for r in none.where("x IS NOT NULL AND y IS NOT NULL").collect()} == {(None, None), ("POLYGON EMPTY", False)}
    assert {r.b for r in none.where("w IS NULL").collect()} == {None}


def test_projection_origin_and_round_trip(spark):
    lon, lat = crs.lcc_inverse_np([2500000.0], [2500000.0])
    assert abs(lon[0] - 145.0) < 1e-12 and abs(lat[0] + 37.0) < 1e-12
    assert abs(crs.LCC_N - (-0.60184610505263)) < 1e-12
    x = np.array([2470000.0, 2512345.6, 2530000.0])
    y = np.array([2380000.0, 2411111.1, 2440000.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    rows = crs.lcc_inverse_flat(df, "x", "y").select("lon", "lat").collect()
    fx, fy = crs.lcc_forward_np([r[0] for r in rows], [r[1] for r in rows])
    assert np.abs(fx - x).max() < 1e-6 and np.abs(fy - y).max() < 1e-6


def test_wkt_is_rewritten_once(spark):
    parsed = G.with_wkt_geometry(spark.createDataFrame([("POINT (1 2)",)], "wkt string"), "wkt", "g")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"x":$1,"y":$2}') == 1
