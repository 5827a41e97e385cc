"""The address flood join and its offspring on a few overlapping squares, whose pairs are plain."""

from itertools import groupby

import pytest

from geoweave.functions.hexgrid import cell_to_parent
from geoweave.plans import vector

ADDRESS = "ufi long, pfi long, property_pfi long, ezi_address string, locality_name string, postcode string, geometry string"
FLOOD = "ufi long, subtype string, incident_n string, flood_obs_ string, source string, comments string, geometry string"


def square(x, y, size):
    x, y = 2500000 + x, 2410000 + y
    return f"POLYGON (({x} {y}, {x + size} {y}, {x + size} {y + size}, {x} {y + size}, {x} {y}))"


#: Squares 1 and 2 cover whole cells, 3 holds a few addresses, 4 none.
SQUARES = {1: (0, 0, 3000), 2: (-1000, -1000, 4000), 3: (195, 195, 20), 4: (9000, 9000, 50)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("floods"))
    places = [(k, 100 + 10 * k, 100 + 10 * k) for k in range(60)]
    rows = [(k, k, None, f"{k} MAIN ROAD", "HERE", None, f"POINT ({2500000 + x} {2410000 + y})") for k, x, y in places]
    spark.createDataFrame(rows, ADDRESS).repartition(1).write.parquet(f"{path}/addresses.parquet")
    rows = [(k, "observed", f"I{k // 3}", "1993", None, None, square(*at)) for k, at in SQUARES.items()]
    spark.createDataFrame(rows, FLOOD).write.parquet(f"{path}/flood_extents.parquet")
    rows = [(7, 7, "HERE", square(0, 0, 405)), (8, 8, "THERE", square(20000, 0, 400))]
    spark.createDataFrame(rows, "ufi long, pfi long, locality string, geometry string").write.parquet(f"{path}/localities.parquet")
    return path


@pytest.mark.parametrize("job", [vector.addresses_in_flood_zone, vector.addresses_in_flood_zone_parent])
def test_pairs_of_one_flood_follow_each_other(spark, folder, job):
    rows = job(spark, folder).collect()
    found = [(r.flood_ufi, r.ufi) for r in rows]
    assert {p for p in found if p[0] == 3} == {(3, 10), (3, 11)}
    assert sum(f == 1 for f, _ in found) == sum(f == 2 for f, _ in found) == 60
    # files hold a long outline once if its rows aren't mixed with others
    places = [(r.flood_ufi, int(cell_to_parent([r.h3], vector.RES_REGION)[0])) for r in rows]
    assert len([p for p, _ in groupby(places)]) == len(set(places))


def test_distinct_polygons_are_those_with_an_address(spark, folder):
    found = {tuple(r) for r in vector.distinct_polygons(spark, folder).collect()}
    assert found == {(square(*SQUARES[k]), "1993") for k in (1, 2, 3)}


def test_exposure_counts_addresses_and_incidents_once(spark, folder):
    found = {r.locality: (r.n_addresses, r.n_flooded, r.n_incidents) for r in vector.flood_exposure_by_locality(spark, folder).collect()}
    assert found == {"HERE": (31, 31, 2), "THERE": (0, 0, 0)}
