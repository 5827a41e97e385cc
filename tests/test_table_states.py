"""Replaced tables, while others still read or build them."""

from concurrent.futures import ThreadPoolExecutor

from geoweave.session import overwrite_table


def test_rows_stay_readable_after_the_table_is_replaced(spark):
    first = overwrite_table(spark.range(5), "state_check")
    overwrite_table(spark.range(2).selectExpr("id AS other"), "state_check")
    assert first.count() == 5
    assert spark.table("state_check").columns == ["other"]


def test_jobs_build_one_table_side_by_side(spark):
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda n: overwrite_table(spark.range(n), "side_by_side").count(), range(1, 9)))
    assert found == list(range(1, 9))
    assert spark.table("side_by_side").count() in found
