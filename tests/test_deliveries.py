"""A new delivery of addresses leads to the table that a full build makes."""

from collections import Counter

import duckdb

from geoweave.plans.deliveries import ADDRESS_CHANGES_SQL, apply_address_delivery
from geoweave.plans.vector import ADDRESS_COLUMNS, silver_points


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_update_equals_full_build(spark, small):
    raw = spark.read.parquet(f"{small}/addresses.parquet")
    states = "ufi % 10 <> 0", "ufi % 10 <> 1"
    before, after = (raw.where(s) for s in states)
    # more copies of some versions, and one address that only the new delivery has, without a usable place
    after = after.unionAll(after.where("ufi % 7 = 0"))
    extra = after.limit(1).selectExpr(*(f"CAST({dict(ufi=-1, pfi=-1, geometry='NULL').get(c, c)} AS {t}) AS {c}" for c, t in after.dtypes))
    after = after.unionAll(extra)
    silver_points(after, ADDRESS_COLUMNS, "full_address")
    silver_points(before, ADDRESS_COLUMNS, "updated_address")
    found = apply_address_delivery(spark, after, "updated_address")
    con = duckdb.connect()
    for name, df in (("before_delivery", before), ("after_delivery", after)):
        con.register(name, df.select("pfi", "ufi").toArrow())
    expected = Counter(con.sql(ADDRESS_CHANGES_SQL).fetchall())
    assert rows(found) == expected and {r[1] for r in expected} >= {"added", "removed"} and (-1, "added", 0, 1) in expected
    for table in ("{}_address", "quarantine_{}_address"):
        assert rows(spark.table(table.format("updated"))) == rows(spark.table(table.format("full")))
    again = apply_address_delivery(spark, after, "updated_address")
    assert again.isEmpty() and rows(spark.table("updated_address")) == rows(spark.table("full_address"))
    # a build may follow an update
    silver_points(before, ADDRESS_COLUMNS, "updated_address")
    assert spark.table("updated_address").count() < spark.table("full_address").count()
