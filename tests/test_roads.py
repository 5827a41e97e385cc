"""Flooded roads and cut-off junctions, on small layers whose answers are plain."""

import math

import pytest

from geoweave.plans import roads


def square(x0, y0, x1, y1):
    return f"({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("roads"))
    lines = [
        (1, "LONG", 1, 2, "LINESTRING (-500 50, 2500 50)"),
        (1, "LONG", 1, 2, "LINESTRING (-500 50, 2500 50)"),
        (2, "LONG", 2, 3, "MULTILINESTRING ((2500 50, 2600 50), (2600 50, 2600 350))"),
        (3, None, 3, 4, "LINESTRING (0 0, 0 100)"),
        (4, "BORDER", 4, 5, "LINESTRING (1000 -100, 1000 100)"),
        (5, "SLANT", 5, 6, "LINESTRING (5000 5000, 5100 5100)"),
        (6, "BROKEN", 6, 7, None),
        (7, "BROKEN", 7, 1, "LINESTRING EMPTY"),
    ]
    spark.createDataFrame(lines, "ufi long, ezi_rdname string, from_ufi long, to_ufi long, geometry string") \
        .write.parquet(f"{path}/road_segments.parquet")
    floods = [
        (1, f"POLYGON ({square(0, 0, 2000, 100)}, {square(100, 40, 200, 60)})"),
        (2, f"MULTIPOLYGON (({square(150, 0, 300, 100)}), ({square(5000, 5000, 5050, 5100)}))"),
        (3, "POLYGON ((0 0, 5000 5000, 5000 0, 0 5000, 0 0))"),
        (4, None),
    ]
    spark.createDataFrame(floods, "ufi long, geometry string").write.parquet(f"{path}/flood_extents.parquet")
    return path


def test_flooded_lengths(spark, folder):
    found = {r.ezi_rdname: r for r in roads.flooded_road_lengths(spark, folder).collect()}
    assert set(found) == {"LONG", None, "BORDER", "SLANT"}
    assert (found["LONG"].segments, found["LONG"].length_m) == (2, 3400)
    # 2,000 m under water but for the dry hole from 100 to 150, whose other half a second flood covers
    assert found["LONG"].flooded_m == pytest.approx(1950, abs=1e-3)
    assert found["BORDER"].flooded_m == pytest.approx(100, abs=1e-3)
    assert found["SLANT"].flooded_m == pytest.approx(50 * math.sqrt(2), abs=1e-3)


def test_cut_off_junctions(spark, folder):
    found = {r.node_ufi: (r.network_before, r.network_after, r.cut_off) for r in roads.roads_cut_off_by_flood(spark, folder).collect()}
    # segments 1, 4 and 5 are closed; 3 only touches the water's edge, and segments without a line stay open
    assert found == {1: (1, 1, False), 6: (1, 1, False), 7: (1, 1, False), 2: (1, 2, True), 3: (1, 2, True),
                     4: (1, 2, True), 5: (1, 5, True)}


def test_water_under_many_floods_is_met_once(spark):
    """Forty floods over the same ground leave one square on each tile that any of them covers."""
    def flood(i):
        corners = [(2_500_000.0 + x + i, 2_400_000.0 + y + i) for x, y in ((0, 0), (1200, 30), (1230, 1200), (-20, 1180), (0, 0))]
        return ("Polygon", 7899, [[corners]])

    floods = spark.createDataFrame([(flood(i),) for i in range(40)], "geom struct<kind: string, srid: int, parts: array<array<array<struct<x: double, y: double>>>>>")
    water = {}
    for r in roads.water_on_tiles(floods).collect():
        water.setdefault((r.tx, r.ty), []).append(len(r.water) // 4)
    inner = [water[tx, ty] for tx in range(10_001, 10_004) for ty in range(9_601, 9_604)]
    assert inner == [[4]] * 9 and len(water[10_000, 9_600]) == 40


def test_outlines_are_parsed_in_small_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(roads, "ROADS_PER_TASK", 1)
    assert roads.road_lines(spark, folder).rdd.getNumPartitions() == 8
