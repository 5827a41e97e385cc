"""Spatial functions in SQL text against the DataFrame operators."""

import pytest

from geoweave.functions.sql import parse, print_text, register
from geoweave.plans import inventory, vector


def test_text_round_trip_and_malformed_text():
    for text in ("POINT (1.0 2.5)", "LINESTRING (0.0 0.0, 1.0 1.0)", "POLYGON ((0.0 0.0, 1.0 0.0, 1.0 1.0, 0.0 0.0))",
                 "MULTIPOINT ((1.0 2.0), (3.0 4.0))", "MULTILINESTRING ((0.0 0.0, 1.0 1.0), (2.0 2.0, 3.0 3.0))",
                 "MULTIPOLYGON (((0.0 0.0, 1.0 0.0, 1.0 1.0, 0.0 0.0)))", "POINT EMPTY"):
        assert print_text(parse(text)) == text == print_text(parse(text.lower()))
    for text in (None, "", "PONT (1 2)", "POINT (1, 2)", "POINT (1)", "POINT (1 nan)", "POINT (1 2", "LINESTRING (1 2)",
                 "POLYGON ((0 0, 1 0, 1 1))", "POLYGON (0 0, 1 0, 1 1, 0 0)"):
        assert parse(text) is None


def test_functions_in_sql(spark):
    register(spark)
    row = spark.sql("""SELECT h3_h3tostring(h3_pointash3('POINT (-122.41795063018799 37.775938728915946)', 9)) AS cell,
                              h3_h3tostring(h3_toparent(617700169958293503, 7)) AS parent,
                              st_astext(st_transform(st_setsrid(st_geomfromwkt('POINT (2500000 2500000)'), 7899), 4326)) AS origin,
                              st_contains(st_geomfromtext('POLYGON ((0 0, 4 0, 4 4, 0 0))'), st_geomfromtext('POINT (3 1)')) AS inside,
                              st_contains(st_geomfromtext('POLYGON ((0 0, 4 0, 4 4, 0 0))'), st_geomfromtext('POINT (2 2)')) AS edge,
                              st_astext(st_geomfromwkt('PONT (1 2)')) AS malformed""").first()
    assert (row.cell, row.parent, row.inside, row.edge, row.malformed) == ("8928308280fffff", "872830828ffffff", True, False, None)
    assert [round(float(v), 9) for v in row.origin[7:-1].split()] == [145.0, -37.0]
    for source in ("st_setsrid(st_geomfromwkt('POINT (1 2)'), 1234)", "st_geomfromwkt('POINT (1 2)')"):
        with pytest.raises(Exception, match="unsupported coordinate system"):
            spark.sql(f"SELECT st_transform({source}, 4326)").collect()


def test_inventory_counts_the_contained_assets(spark, medium):
    pairs = vector.join_contains(spark, medium).select("ufi", "locality_ufi").distinct()
    kinds = spark.read.parquet(f"{medium}/road_assets.parquet").selectExpr("ufi", "lower(ftype_code) AS kind").distinct()
    wanted = pairs.join(kinds, "ufi").groupBy("locality_ufi", "kind").count().collect()
    found = inventory.sql_asset_inventory(spark, medium).collect()
    assert {(r.locality_ufi, r.kind): r.assets for r in found} == {(r.locality_ufi, r.kind): r["count"] for r in wanted} != {}
