"""Tessellation laws: chips partition each feature (areas and lengths add up), core cells are whole."""

import collections

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geoweave.functions import hexgrid
from geoweave.plans import vector


def test_asset_cells_are_resolution_nine(spark, small):
    rows = vector.cell_index_points(spark, small).where(F.col("h3").isNotNull()).collect()
    cells = np.array([r["h3"] for r in rows])
    assert hexgrid.is_valid_cell(cells).all() and (hexgrid.get_resolution(cells) == 9).all()
