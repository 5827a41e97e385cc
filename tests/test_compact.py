"""Compact cell covers against the plain ones that they stand for."""

from collections import Counter, defaultdict

import numpy as np

from geoweave.functions import hexgrid
from geoweave.operators.compact import compact
from geoweave.plans import areas, vector


PENTAGON = int(np.flatnonzero(hexgrid.base_cells().pentagon)[0]) << 45 | 1 << 59 | (1 << 45) - 1


def children(cell):
    """The cells one resolution finer, by their digits; a pentagon has none with digit 1."""
    res = cell >> 52 & 15
    return [cell + (1 << 52) - ((7 - digit) << 3 * (14 - res)) for digit in range(7) if digit != 1 or cell != PENTAGON]


def descendants(cell, res):
    cells = [cell]
    while cells[0] >> 52 & 15 < res:
        cells = [c for own in cells for c in children(own)]
    return cells


def test_complete_groups_merge(spark):
    cell = int(hexgrid.geo_to_cell(np.array([-37.8]), np.array([145.0]), 3)[0])
    rows = [(1, c, True, None) for c in descendants(cell, 6)] + [(2, c, True, None) for c in descendants(cell, 6)[1:]]
    rows += [(3, c, True, None) for c in children(PENTAGON)] + [(4, c, i != 3, "x") for i, c in enumerate(children(cell))]
    table = spark.createDataFrame(rows, "id long, cellid long, core boolean, chip string")
    found = defaultdict(list)
    for r in compact(table.where("id < 3"), ["id"], 6).collect():
        found[r.id].append((r.cellid, r.resolution))
        assert r.core and r.chip is None
    assert found[1] == [(cell, 3)]
    assert Counter(res for _, res in found[2]) == {6: 6, 5: 6, 4: 6}
    partly = compact(table.where("id = 4"), ["id"], 4).collect()
    assert Counter((r.core, r.chip) for r in partly) == {(True, None): 6, (False, "x"): 1}
    assert [(r.cellid, r.resolution) for r in compact(table.where("id = 3"), ["id"], 1).collect()] == [(PENTAGON, 0)]


def test_covers_of_localities(spark, small):
    plain = vector.cell_tessellate_polygons(spark, small).collect()
    found = areas.locality_compact_cells(spark, small).collect()
    assert 3 * len(found) < 2 * len(plain)
    assert all(r.cellid >> 52 & 15 == r.resolution and (r.chip is None) == r.core for r in found)
    whole = Counter((r.ufi, c, r.core) for r in found for c in descendants(r.cellid, 9))
    assert whole == Counter((r.ufi, r.cellid, r.core) for r in plain)
    groups = Counter((r.ufi, int(hexgrid.cell_to_parent(np.array([r.cellid]), r.resolution - 1)[0])) for r in found if r.core)
    assert max(groups.values()) < 7


def test_the_same_pairs(spark, small):
    found = areas.join_compact_cells(spark, small).collect()
    assert found and Counter(map(tuple, found)) == Counter(map(tuple, vector.join_chips(spark, small).collect()))
