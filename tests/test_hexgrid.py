import numpy as np
import pytest

from geoweave.functions import hexgrid as H


def test_published_point_vectors():
    assert hex(H.geo_to_cell([37.775938728915946], [-122.41795063018799], 9)[0]) == "0x8928308280fffff"
    assert hex(H.geo_to_cell([37.3615593], [-122.0553238], 5)[0]) == "0x85283473fffffff"


def test_boundary_of_published_cell():
    ring = H.cell_to_boundary(np.array([0x8928308280FFFFF]))[0]
    assert ring.shape == (6, 2)
    # first vertex of the published outline, (lon, lat)
    assert abs(ring[0, 0] - (-122.41719971841658)) < 1e-9
    assert abs(ring[0, 1] - 37.775197782893386) < 1e-9


def test_base_cells_and_pentagons():
    grid = H.base_cells()
    assert set(grid.cell.ravel()) == {-1, *range(122)}
    assert np.flatnonzero(grid.pentagon).tolist() == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


def test_parent_bit_rule_and_errors():
    assert hex(H.cell_to_parent(np.array([0x8928308280FFFFF]), 7)[0]) == "0x872830828ffffff"
    try:
        H.cell_to_parent(np.array([0x872830828FFFFFF]), 9)
    except ValueError:
        pass
    else:
        raise AssertionError("finer parent must raise")


def globe(seed: int, n: int = 3000, spread: float = 0.01) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random points all over the sphere, and as many close to the twelve pentagons."""
    rng, grid = np.random.default_rng(seed), H.base_cells()
    five = np.flatnonzero(grid.pentagon)[rng.integers(0, 12, n)]
    near = H.to_sphere(H.number(grid.position[five]), grid.home[five]) + rng.normal(size=(n, 3)) * spread
    points = np.concatenate([rng.normal(size=(n, 3)), near])
    points /= np.linalg.norm(points, axis=1)[:, None]
    return points, *H.degrees(points)


@pytest.mark.parametrize("res", [0, 1, 2, 3, 4, 5, 8, 9, 15])
def test_points_lie_inside_the_outline_of_their_cell(res):
    points, lat, lon = globe(res, spread=0.3 / 7 ** (res / 2))
    cells = H.geo_to_cell(lat, lon, res)
    assert H.is_valid_cell(cells).all() and (H.get_resolution(cells) == res).all()
    assert (H.geo_to_cell(*H.cell_to_geo(cells), res) == cells).all()
    sizes = set()
    for point, ring in zip(points, H.cell_to_boundary(cells), strict=True):
        corners = H.on_sphere(*np.radians(ring[:, ::-1].T))
        # seen from the point, the outline turns once around it; it may be concave where it crosses a face's edge
        toward = corners - corners @ point[:, None] * point
        after = np.roll(toward, -1, 0)
        assert round(np.arctan2(np.cross(toward, after) @ point, (toward * after).sum(1)).sum() / (2 * np.pi)) == 1
        sizes.add(len(ring))
    assert sizes <= ({5, 6} if res % 2 == 0 else {6, 7, 8, 10}) and len(sizes) > 1


def test_all_cells_cover_the_sphere_once():
    _, lat, lon = globe(1, 200_000)
    for res, count in ((0, 122), (1, 842), (2, 5882)):
        cells = np.unique(H.geo_to_cell(lat, lon, res))
        area = 0.0
        for ring, (la, lo) in zip(H.cell_to_boundary(cells), zip(*H.cell_to_geo(cells), strict=True), strict=True):
            a, c = H.on_sphere(*np.radians(ring[:, ::-1].T)), H.on_sphere(np.radians(la), np.radians(lo))
            b = np.roll(a, -1, 0)
            area += (2 * np.arctan2(np.cross(a, b) @ c, 1 + (a * b).sum(1) + a @ c + b @ c)).sum()
        assert len(cells) == count and abs(area - 4 * np.pi) < 1e-9


def test_melbourne_area_round_trip():
    rng = np.random.default_rng(3)
    lat = rng.uniform(-38.3, -37.4, 3000)
    lon = rng.uniform(144.5, 145.5, 3000)
    cells = H.geo_to_cell(lat, lon, 9)
    assert (H.get_base_cell(cells) == 95).all()
    clat, clon = H.cell_to_geo(cells)
    assert (H.geo_to_cell(clat, clon, 9) == cells).all()


def test_nan_gives_no_cell():
    assert H.geo_to_cell([np.nan], [145.0], 9)[0] == -1
