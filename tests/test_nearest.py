"""The nearest-road join against a comparison of every point with every edge."""

import numpy as np
from pyspark.sql import functions as F

from geoweave.operators import nearest
from geoweave.operators.nearest import nearest_edges
from geoweave.plans import roads


def every_distance(points, edges):
    """Distances of all points (rows) to all edges (columns)."""
    a, d = edges[:, :2], edges[:, 2:] - edges[:, :2]
    square = np.maximum((d ** 2).sum(axis=1), 1e-300)
    along = np.clip(((points[:, None] - a) * d).sum(axis=2) / square, 0, 1)
    return np.hypot(*np.moveaxis(points[:, None] - a - along[:, :, None] * d, 2, 0))


def test_nearest_edges(spark):
    r = np.random.default_rng(4)
    a = r.uniform(0, 10_000, (300, 2))
    edges = np.hstack([a, a + r.normal(0, 1, (300, 2)) * r.choice([0, 1, 50, 6000], (300, 1))])
    edges[:5, 2] = edges[:5, 0]
    points = np.vstack([r.uniform(-500, 10_500, (500, 2)), edges[:20, :2], np.round(r.uniform(0, 100, (60, 2))) * 100,
                        [[-3e6, 5e5], [9e7, -2e7]]])
    points = np.unique(points, axis=0)
    found = nearest_edges(spark.createDataFrame(points.tolist(), "x double, y double"),
                          spark.createDataFrame([(i, *e) for i, e in enumerate(edges.tolist())], "id long, x0 double, y0 double, x1 double, y1 double"))
    found = {(row.x, row.y): row for row in found.collect()}
    all_ = every_distance(points, edges)
    assert len(found) == len(points)
    for point, distances in zip(points.tolist(), all_, strict=True):
        row = found[tuple(point)]
        assert abs(row.distance - distances.min()) < 1e-6 and distances[row.id] < distances.min() + 1e-6


def test_equal_distances_and_no_edges(spark):
    points = spark.createDataFrame([(0.0, 0.0), (50.0, 9.0)], "x double, y double")
    edges = spark.createDataFrame([(7, -5.0, 3.0, 5.0, 3.0), (2, -5.0, -3.0, 5.0, -3.0), (9, 3.0, -1.0, 3.0, 1.0)],
                                  "id long, x0 double, y0 double, x1 double, y1 double")
    assert {(r.x, r.id, r.distance) for r in nearest_edges(points, edges).where("x = 0").collect()} == {(0.0, 2, 3.0)}
    assert {(r.x, r.id, r.distance) for r in nearest_edges(points, edges.limit(0)).collect()} == {(0.0, None, None), (50.0, None, None)}


def test_nearest_road_of_every_address(spark, small):
    found = roads.address_nearest_road(spark, small).collect()
    segments = roads.road_edges(roads.road_lines(spark, small)).collect()
    edges = np.array([(e.x0, e.y0, e.x1, e.y1) for e in segments])
    ids = np.array([e.ufi for e in segments])
    names = {r.ufi: r.ezi_rdname for r in spark.read.parquet(f"{small}/road_segments.parquet").collect()}
    number = r"([-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?)"
    point = rf"(?i)^\s*POINT\s*\(\s*{number}\s+{number}\s*\)\s*$"
    places = spark.read.parquet(f"{small}/addresses.parquet").where(F.col("geometry").rlike(point)).select(
        "ufi", *(F.regexp_extract("geometry", point, i).cast("double") for i in (1, 2))).collect()
    assert sorted(r.ufi for r in found) == sorted(p[0] for p in places)
    at = {p[0]: (p[1], p[2]) for p in places}
    distances = every_distance(np.array([at[r.ufi] for r in found]), edges)
    for row, all_ in zip(found, distances, strict=True):
        assert abs(row.distance_m - all_.min()) < 1e-6
        assert all_[ids == row.segment_ufi].min() < all_.min() + 1e-6 and row.ezi_rdname == names[row.segment_ufi]


def test_dense_edges_are_copied_to_few_squares(spark, monkeypatch):
    """Edges much longer than the space between them."""
    r = np.random.default_rng(4)
    start, turn = r.random((4000, 2)) * 1000, r.random(4000) * 2 * np.pi
    rows = [(i, *map(float, a), float(a[0] + 100 * np.cos(t)), float(a[1] + 100 * np.sin(t))) for i, (a, t) in enumerate(zip(start, turn, strict=True))]
    edges, copies, original = spark.createDataFrame(rows, "id long, x0 double, y0 double, x1 double, y1 double"), [], nearest.on_squares
    monkeypatch.setattr(nearest, "on_squares", lambda *args: copies.append(original(*args)) or copies[-1])
    points = spark.createDataFrame([(500.0, 500.0), (20.0, 990.0)], "x double, y double")
    assert nearest.nearest_edges(points, edges).count() == 2
    assert copies[0].count() < 10 * len(rows)
