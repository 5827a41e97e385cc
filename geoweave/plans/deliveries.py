"""New deliveries of a point layer, applied to its silver table without converting what stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.plans.vector import ADDRESS_COLUMNS, silver_rows
from geoweave.session import new_output_dir, quote_name, stored


def compare_versions(held: DataFrame, delivery: DataFrame) -> DataFrame:
    """Objects (``pfi``) whose rows differ between two states of a layer, with the number of versions (``ufi``) in each.

    ``listed`` tells whether the set of versions differs; otherwise only the number of copies of a version does."""
    both = held.select("pfi", "ufi", F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        delivery.select("pfi", "ufi", F.lit(0).alias("old"), F.lit(1).alias("new")))
    versions = both.groupBy("pfi", "ufi").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    objects = versions.groupBy("pfi").agg(
        F.count_if(F.col("old") > 0).alias("versions_before"), F.count_if(F.col("new") > 0).alias("versions_after"),
        F.bool_or((F.col("old") > 0) != (F.col("new") > 0)).alias("listed"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    return objects.where("differs").drop("differs")


def replace_objects(table: str, touched: DataFrame, fresh: DataFrame) -> None:
    """Put ``fresh`` in place of the touched objects' rows in ``table``; all other rows are copied as they are.

    The new state is written beside the old one, and the table's name moves to it when it is complete.  So a job that stops
    halfway leaves the old state, and readers never see a mixture."""
    spark = fresh.sparkSession
    now = spark.table(table)
    same = now["pfi"].eqNullSafe(touched["pfi"])
    folder = new_output_dir(spark, table)
    now.join(touched, same, "left_anti").unionByName(fresh.select(*now.columns)).write.parquet(folder)
    spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def apply_address_delivery(spark: SparkSession, delivery: DataFrame, table: str = "silver_address") -> DataFrame:
    """Bring the silver address table to the state of a new delivery and list the addresses that changed.

    ``delivery`` holds the raw address layer as a whole.  An address is a ``pfi`` and its versions are its ``ufi``; a version
    never changes.  Only addresses whose versions differ are converted.  Rows with unusable geometry count as versions and
    are kept in ``quarantine_<table>``.  Applying the same delivery again changes nothing and lists nothing; after a stop it
    finishes what was left.

    Returns ``pfi``, ``change`` (added, removed or changed), ``versions_before`` and ``versions_after``."""
    refused = f"quarantine_{table}"
    held = spark.table(table).select("pfi", "ufi").unionAll(spark.table(refused).select("pfi", "ufi"))
    found = stored(compare_versions(held, delivery), "address-changes")
    if not found.isEmpty():
        touched = found.select("pfi")
        good, bad = silver_rows(delivery.join(touched, delivery["pfi"].eqNullSafe(touched["pfi"]), "left_semi"), ADDRESS_COLUMNS)
        replace_objects(table, touched, good)
        replace_objects(refused, touched, bad)
    change = F.when(F.col("versions_before") == 0, "added").when(F.col("versions_after") == 0, "removed").otherwise("changed")
    return found.where("listed").select("pfi", change.alias("change"), "versions_before", "versions_after")


# Equivalent SQL (DuckDB dialect) over the views before_delivery and after_delivery; tests compare the two.
ADDRESS_CHANGES_SQL = """
SELECT pfi, CASE WHEN b = 0 THEN 'added' WHEN a = 0 THEN 'removed' ELSE 'changed' END AS change, b AS versions_before, a AS versions_after
FROM (SELECT pfi, count(DISTINCT ufi) FILTER (old) AS b, count(DISTINCT ufi) FILTER (NOT old) AS a, count(DISTINCT ufi) AS n
      FROM (SELECT pfi, ufi, true AS old FROM before_delivery UNION ALL SELECT pfi, ufi, false FROM after_delivery) GROUP BY pfi)
WHERE n > least(a, b)"""
