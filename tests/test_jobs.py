"""Job-level checks: equivalent SQL in DuckDB, golden values, table semantics, raster arithmetic."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from geoweave.plans import raster

SQL_JOBS = [
    (raster.raster_to_pixels, raster.RASTER_TO_PIXELS_SQL),
    (raster.parquet_roundtrip, raster.PIXEL_TABLE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_job_equals_equivalent_sql(spark, medium, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(medium):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(medium, f)}'")
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, medium).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
    assert got == want


def test_ndvi_examples(spark):
    df = spark.createDataFrame([(3000, 1000), (1000, 3000), (0, 0), (0, 5)], "nir int, red int")
    out = [r[0] for r in df.select(raster.ndvi(F.col("nir"), F.col("red"), F.lit(None), F.lit(None))).collect()]
    assert out[:3] == [0.5, -0.5, None] and out[3] == -1.0
    masked = df.select(raster.ndvi(F.col("nir"), F.col("red"), F.lit(0), F.lit(0))).collect()
    assert masked[3][0] is None
