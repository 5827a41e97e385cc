"""Nearest-neighbour join of points to straight edges, in plane coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import spread, stored

#: Squares overlap by a little more than the distance searched, so rounding can't hide an edge.
GROWN = 1.001
WIDEN = 3.0
#: The distance searched, as a share of a square's width.
NEAR = 1 / 3


def edge_distance(x: Column, y: Column) -> Column:
    """Distance from a point to anywhere on the edge (x0, y0) to (x1, y1)."""
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    square = dx * dx + dy * dy
    along = F.when(square > 0, ((x - F.col("x0")) * dx + (y - F.col("y0")) * dy) / square).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - F.col("x0") - along * dx, y - F.col("y0") - along * dy)


def on_squares(edges: DataFrame, size: float, reach: float) -> DataFrame:
    """Each edge once for every square ``size`` wide that it comes as near to as ``reach``.

    The squares of each column follow from the part of the edge that lies near that column, so a long slanting edge
    doesn't fill its whole box."""
    def squares(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor((low - reach) / size), F.floor((high + reach) / size)))

    left = F.least("x0", "x1")
    right = F.greatest("x0", "x1")
    edges = edges.withColumn("sx", squares(left, right))
    slope = F.when(right > left, (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0")))

    def height(x: Column) -> Column:
        inside = F.least(right, F.greatest(left, x))
        return F.col("y0") + (inside - F.col("x0")) * slope

    a = F.coalesce(height(F.col("sx") * size - reach), F.col("y0"))
    b = F.coalesce(height((F.col("sx") + 1) * size + reach), F.col("y1"))
    return edges.withColumn("sy", squares(F.least(a, b), F.greatest(a, b)))


def nearest_edges(points: DataFrame, edges: DataFrame) -> DataFrame:
    """The nearest edge of every point: ``x``, ``y``, ``id``, ``distance``.

    ``points`` has distinct (x, y) and ``edges`` (id, x0, y0, x1, y1).  Points meet the edges that come near
    their own square, which hold everything within a third of its width.  A nearest edge within that distance is final;
    points without one look again on squares three times as wide.  Squares are at least half as wide as an edge is long
    on average, so that however dense the edges are, each is copied to a few squares only.  So most points, which have a road nearby, are done
    in the first rounds with few edges each, and no distance is too far.  Of equally near edges the smallest id wins.
    Without edges, ``id`` and ``distance`` are null."""
    points, edges = stored(points.select("x", "y"), "points"), stored(edges, "edges")
    length = F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    box = edges.agg(F.count("*").alias("n"), F.avg(length).alias("length"), *(f(g(f"{c}0", f"{c}1")).alias(f"{f.__name__}_{c}") for c in "xy"
                                               for f, g in ((F.min, F.least), (F.max, F.greatest)))).first()
    if not box.n:
        return points.select("x", "y", F.lit(None).cast(edges.schema["id"].dataType).alias("id"), F.lit(None).cast("double").alias("distance"))
    size = max(1.0, box.length / 2, math.sqrt((box.max_x - box.min_x) * (box.max_y - box.min_y) / box.n))
    found = []
    while True:
        placed = points.withColumn("sx", F.floor(F.col("x") / size)).withColumn("sy", F.floor(F.col("y") / size))
        met = on_squares(spread(edges), size, size * NEAR * GROWN).join(placed, ["sx", "sy"])
        best = F.min(F.struct(edge_distance(F.col("x"), F.col("y")).alias("distance"), "id")).alias("best")
        near = stored(met.groupBy("x", "y").agg(best).where(F.col("best.distance") <= size * NEAR), "nearest")
        found.append(near.select("x", "y", "best.id", "best.distance"))
        points = stored(points.join(near, ["x", "y"], "left_anti"), "points")
        if points.isEmpty():
            break
        size *= WIDEN
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every
