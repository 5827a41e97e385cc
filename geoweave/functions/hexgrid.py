"""H3 cell ids, centres and outlines of whole Arrow batches, in NumPy.

The grid is built from its definition.  An icosahedron touches the sphere at its twenty face centres.  Each face's
plane carries a triangular lattice whose points are numbers a + b w, with whole a, b and w the cube root of one, and a
cell is what lies nearest to its point.  A finer resolution divides the plane by a lattice number of norm seven, so a
parent is a rounded quotient and its child's digit the remainder.  Lattices of neighbouring faces match along their
edge, so a position beyond an edge is unfolded onto the next face by a turn and a shift.
"""

from __future__ import annotations

import functools
from types import SimpleNamespace

import numpy as np

MAX_RES = 15
#: Distance of neighbouring lattice points at resolution 0 on a face's plane; the sphere's radius is 1.
SPACING = 0.381966011250105
#: Latitude and longitude of the face centres, and the clockwise angle from north to the first lattice axis; radians.
FACES = np.array([
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
])
#: Home faces of the base cells that lie on several faces.  Base cells are numbered from north to south.
HOMES = {1: 2, 4: 0, 5: 1, 11: 1, 13: 3, 14: 11, 19: 2, 22: 0, 24: 10, 28: 4, 30: 0, 35: 11, 38: 12, 39: 6, 40: 7, 43: 3,
         49: 14, 52: 10, 53: 4, 54: 12, 58: 13, 63: 6, 67: 5, 68: 16, 69: 8, 72: 7, 78: 15, 81: 14, 82: 13, 83: 5, 86: 9,
         91: 17, 93: 16, 97: 8, 99: 17, 102: 19, 107: 9, 108: 15, 110: 18, 116: 18, 117: 19, 120: 19}

W = np.exp(2j * np.pi / 3)
SIXTH = np.exp(1j * np.pi / 3)
#: Lattice numbers of norm seven that lead to an even and to an odd resolution.
REFINE = ((3, 1), (2, -1))
#: Digits in counter-clockwise order from the first axis; digit 0 is the centre.
AROUND = (4, 6, 2, 3, 1, 5)
#: The digit that a pentagon lacks: its cells are one sixth short of a full turn.
MISSING = 1
OUTWARD = -W ** np.arange(3)
CORNERS = SIXTH ** (np.arange(6) + 0.5) / np.sqrt(3)


def times(z: np.ndarray, m: tuple[int, int]) -> np.ndarray:
    """The product of lattice numbers, given as their whole parts (a, b)."""
    a, b = z[..., 0], z[..., 1]
    return np.stack([a * m[0] - b * m[1], a * m[1] + b * m[0] - b * m[1]], -1)


def number(z: np.ndarray) -> np.ndarray:
    return z[..., 0] + z[..., 1] * W


def nearest(z: np.ndarray) -> np.ndarray:
    """The lattice number nearest to each point: one of the four around it."""
    b = z.imag / W.imag
    low = np.floor(np.stack([z.real + b / 2, b], -1)).astype(np.int64)
    around = low[..., None, :] + np.array([(0, 0), (1, 0), (0, 1), (1, 1)])
    best = np.abs(number(around) - z[..., None]).argmin(-1)
    return np.take_along_axis(around, best[..., None, None], -2)[..., 0, :]


def refinement(res: int) -> complex:
    """What multiplies a position on the plane when going from resolution 0 to ``res``."""
    return complex(np.prod([number(np.array(REFINE[r % 2])) for r in range(1, res + 1)]))


def directions() -> tuple[np.ndarray, np.ndarray]:
    """The lattice number of each digit, and each digit after a number of counter-clockwise sixths of a turn."""
    steps, turned = np.zeros((8, 2), np.int64), np.zeros((8, 6), np.int64)
    for i, digit in enumerate(AROUND):
        steps[digit] = nearest(SIXTH ** i)
        turned[digit] = np.roll(AROUND, -i)
    return steps, turned


STEPS, TURNED = directions()
DIGITS = np.zeros((3, 3), np.int64)
DIGITS[tuple(STEPS[:7].T + 1)] = np.arange(7)


def on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)


def axes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first axis and the direction a quarter turn further of every face, as vectors."""
    lat, lon, angle = FACES.T
    centre = on_sphere(lat, lon)
    north, east = on_sphere(lat + np.pi / 2, lon), on_sphere(0 * lat, lon + np.pi / 2)
    first = north * np.cos(angle)[:, None] + east * np.sin(angle)[:, None]
    return centre, first, np.cross(centre, first)


CENTRE, FIRST, SECOND = axes()


def to_plane(points: np.ndarray, face: np.ndarray) -> np.ndarray:
    """Positions on a face's plane, in lattice units of resolution 0, of points on the sphere."""
    x, y, depth = ((points * axis[face]).sum(-1) for axis in (FIRST, SECOND, CENTRE))
    return (x + 1j * y) / depth / SPACING


def to_sphere(z: np.ndarray, face: np.ndarray) -> np.ndarray:
    z = np.asarray(z)[..., None] * SPACING
    points = CENTRE[face] + z.real * FIRST[face] + z.imag * SECOND[face]
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def degrees(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, y, z = np.moveaxis(points, -1, 0)
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def unfolding() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each face and edge: the face beyond, and the turn and shift that carry positions onto its plane."""
    beyond, turn, shift = np.zeros((20, 3), np.int64), np.zeros((20, 3), complex), np.zeros((20, 3), complex)
    for face in range(20):
        for edge in range(3):
            ends = 2 * W ** np.array([edge + 1, edge + 2])
            points = to_sphere(ends, np.array([face, face]))
            # the two faces at an edge are those with their centres nearest to its middle
            other = [f for f in np.argsort(-CENTRE @ points.sum(0))[:2] if f != face][0]
            there = to_plane(points, np.array([other, other]))
            beyond[face, edge] = other
            turn[face, edge] = (there[0] - there[1]) / (ends[0] - ends[1])
            shift[face, edge] = there[0] - turn[face, edge] * ends[0]
    return beyond, turn, shift


BEYOND, TURN, SHIFT = unfolding()


def sixths(turn: complex) -> int:
    return round(np.angle(turn) / (np.pi / 3)) % 6


@functools.lru_cache(maxsize=1)
def base_cells() -> SimpleNamespace:
    """Home face and position of every base cell, and which cell each lattice point of each face belongs to.

    ``cell``, ``turns`` and ``lap`` are indexed by face and position.  ``turns`` are the sixths that lead from
    directions on that face to those on the home face.  The five faces around a pentagon follow clockwise from its home
    face; ``lap`` counts them, and ``walks`` holds (face, corner, turn) for laps -1 to 5."""
    places = np.array([0, *(k * W ** i for i in range(3) for k in (1, 2)), *(-W ** i for i in range(3))])
    face, place = np.repeat(np.arange(20), len(places)), np.tile(places, 20)
    height = to_sphere(place, face)[:, 2]
    order = np.argsort(-height)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.r_[0, -np.diff(height[order]) > 1e-6])
    own = np.array([HOMES.get(int(r), f) == f for r, f in zip(rank, face, strict=True)])
    home, position = np.zeros(122, np.int64), np.zeros((122, 2), np.int64)
    home[rank[own]], position[rank[own]] = face[own], nearest(place[own])
    pentagon = np.bincount(rank, minlength=122) == 5

    cell, turns, lap = np.full((20, 5, 5), -1), np.zeros((20, 5, 5), np.int64), np.zeros((20, 5, 5), np.int64)
    walks = {}

    def enter(number_: int, at_face: int, at: complex, turn: complex, laps: int = 0) -> None:
        a, b = nearest(np.array(at)) + 2
        if 0 <= a < 5 and 0 <= b < 5:
            cell[at_face, a, b], turns[at_face, a, b], lap[at_face, a, b] = number_, -sixths(turn) % 6, laps

    def cross(at_face: int, corner: complex, turn: complex, side: int) -> tuple[int, complex, complex]:
        edge = (round(np.angle(corner) / (2 * np.pi / 3)) + side) % 3
        return (int(BEYOND[at_face, edge]), TURN[at_face, edge] * corner + SHIFT[at_face, edge], turn * TURN[at_face, edge])

    for n in range(122):
        f, z = int(home[n]), complex(number(position[n]))
        if pentagon[n]:
            walk = [(f, z, 1 + 0j)]
            for _ in range(5):
                walk.append(cross(*walk[-1], 2))
            for laps, step in enumerate(walk[:5]):
                enter(n, *step, laps)
            walks[n] = [cross(f, z, 1 + 0j, 1), *walk]
        else:
            enter(n, f, z, 1)
            for edge in range(3):
                enter(n, int(BEYOND[f, edge]), TURN[f, edge] * z + SHIFT[f, edge], TURN[f, edge])
    return SimpleNamespace(home=home, position=position, pentagon=pentagon, cell=cell, turns=turns, lap=lap, walks=walks)


# An id holds, from the top: mode 1, the resolution, the base cell and fifteen digits, 7 where unused.

def pack(base: np.ndarray, digits: np.ndarray) -> np.ndarray:
    res = digits.shape[1]
    ids = np.full(len(base), 1 << 59 | res << 52 | (1 << 3 * (MAX_RES - res)) - 1, np.int64) | base << 45
    for r in range(res):
        ids |= digits[:, r] << 3 * (MAX_RES - 1 - r)
    return ids


def get_resolution(cells: np.ndarray) -> np.ndarray:
    return cells >> 52 & 15


def get_base_cell(cells: np.ndarray) -> np.ndarray:
    return cells >> 45 & 127


def get_digits(cells: np.ndarray, res: int) -> np.ndarray:
    return cells[:, None] >> 3 * (MAX_RES - 1 - np.arange(res)) & 7


def leading(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first digit of each row that isn't 0, and its resolution; both 0 if there is none."""
    at = (digits != 0).argmax(1) if digits.shape[1] else np.zeros(len(digits), np.int64)
    first = digits[np.arange(len(digits)), at] if digits.shape[1] else at
    return first, np.where(first > 0, at + 1, 0)


def geo_to_cell(lat, lon, res: int) -> np.ndarray:
    """Cell ids (int64) of points given in degrees; -1 where a coordinate isn't finite."""
    lat, lon = np.asarray(lat, float), np.asarray(lon, float)
    out = np.full(len(lat), -1, np.int64)
    known = np.isfinite(lat) & np.isfinite(lon)
    if not known.any():
        return out
    grid, points = base_cells(), on_sphere(np.radians(lat[known]), np.radians(lon[known]))
    face = (points @ CENTRE.T).argmax(1)
    z = nearest(to_plane(points, face) * refinement(res))
    digits = np.zeros((len(z), res), np.int64)
    for r in range(res, 0, -1):
        a, b = REFINE[r % 2]
        parent = (times(z, (a - b, -b)) + 3) // 7
        digits[:, r - 1] = DIGITS[tuple((z - times(parent, (a, b))).T + 1)]
        z = parent
    place = (face, *(z + 2).T)
    base = grid.cell[place]
    digits = TURNED[digits, grid.turns[place][:, None]]
    # next to a pentagon's gap a cell can seem to lie in it; it belongs to the gap's other side
    gap = np.flatnonzero(grid.pentagon[base] & (leading(digits)[0] == MISSING))
    digits[gap] = TURNED[digits[gap], np.where(grid.lap[place][gap] == 0, 1, 5)[:, None]]
    out[known] = pack(base, digits)
    return out


def unfold(face: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry positions that lie beyond an edge of their face onto the next face."""
    over = (z[..., None] * OUTWARD.conj()).real
    edge = over.argmax(-1)
    beyond = over.max(-1) > 1 + 1e-12
    return np.where(beyond, BEYOND[face, edge], face), np.where(beyond, TURN[face, edge] * z + SHIFT[face, edge], z)


def positions(cells: np.ndarray, res: int) -> tuple[np.ndarray, np.ndarray]:
    """The face on which each cell's centre lies and its position there, in lattice units of resolution 0."""
    grid, base, digits = base_cells(), get_base_cell(cells), get_digits(cells, res)
    z = grid.position[base]
    for r in range(1, res + 1):
        z = times(z, REFINE[r % 2]) + STEPS[digits[:, r - 1]]
    z = number(z) / refinement(res)
    face, placed = unfold(grid.home[base], z)
    first, since = leading(digits)
    for i in np.flatnonzero(grid.pentagon[base]):
        # the sixths of a turn, clockwise from the home face, say on which of the five faces the cell lies
        offset, laps = z[i] - number(grid.position[base[i]]), 0
        if first[i]:
            toward = number(STEPS[first[i]]) / refinement(int(since[i]))
            sixth = (3 - AROUND.index(first[i])) % 6
            slant = np.angle(toward / number(STEPS[first[i]])) + np.angle(offset / toward)
            laps = round(sixth - slant / (np.pi / 3))
        face[i], corner, turn = grid.walks[int(base[i])][laps + 1]
        placed[i] = corner + turn * offset
    return face, placed


def cell_to_geo(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell centres as (latitudes, longitudes) in degrees."""
    cells = np.asarray(cells, np.int64)
    lat, lon, each = np.empty(len(cells)), np.empty(len(cells)), get_resolution(cells)
    for res in np.unique(each):
        own = each == res
        face, z = positions(cells[own], int(res))
        lat[own], lon[own] = degrees(to_sphere(z, face))
    return lat, lon


def outline(face: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corners of cells, and where the side after each crosses an edge between faces (NaN if it doesn't).

    ``start`` and ``end`` are the ends of each side on the plane of ``face``."""
    corners = np.stack(degrees(to_sphere(*unfold(face, start)[::-1]))[::-1], -1)
    a, b = ((z[..., None] * OUTWARD.conj()).real - 1 for z in (start, end))
    least = 1e-6 * np.abs(end - start)[..., None]
    crosses = (a * b < 0) & (np.abs(a) > least) & (np.abs(b) > least)
    part = np.where(crosses, a / np.where(crosses, a - b, 1), 0).max(-1)
    bends = np.stack(degrees(to_sphere(start + part * (end - start), face))[::-1], -1)
    bends[~crosses.any(-1)] = np.nan
    return corners, bends


def cell_to_boundary(cells: np.ndarray) -> list[np.ndarray]:
    """The outline of each cell: an open counter-clockwise ring of (longitude, latitude) in degrees.

    Hexagons have six corners and pentagons five; at odd resolutions there is a further vertex wherever a side crosses
    from one face of the icosahedron to another."""
    cells = np.asarray(cells, np.int64)
    grid, out, each = base_cells(), [None] * len(cells), get_resolution(cells)
    for res in np.unique(each):
        own, scale = np.flatnonzero(each == res), refinement(int(res))
        five = grid.pentagon[get_base_cell(cells[own])] & (leading(get_digits(cells[own], int(res)))[0] == 0)
        for i in own[five]:
            walk = [grid.walks[int(get_base_cell(cells[i]))][lap + 1] for lap in (4, 3, 2, 1, 0)]
            face, corner, turn = (np.array(x) for x in zip(*walk, strict=True))
            side = turn * CORNERS[2] * SIXTH ** -np.array([4, 3, 2, 1, 0]) / scale
            corners, bends = outline(face, corner + side, corner + side * SIXTH)
            ring = np.stack([corners, bends], 1).reshape(-1, 2)
            out[i] = ring[~np.isnan(ring[:, 0])]
        own = own[~five]
        face, z = positions(cells[own], int(res))
        start = z[:, None] + CORNERS / scale
        corners, bends = outline(np.repeat(face[:, None], 6, 1), start, np.roll(start, -1, 1))
        bent = ~np.isnan(bends[..., 0]).all(1)
        for i, ring, between, more in zip(own, corners, bends, bent, strict=True):
            if more:
                ring = np.stack([ring, between], 1).reshape(-1, 2)
                ring = ring[~np.isnan(ring[:, 0])]
            out[i] = ring
    return out


def cell_to_parent(cells: np.ndarray, res: int) -> np.ndarray:
    """The cells of resolution ``res`` that hold the given ones; an error if one of these is coarser."""
    cells = np.asarray(cells, np.int64)
    if (get_resolution(cells) < res).any():
        raise ValueError("parent resolution is finer than the cell")
    return cells & ~(15 << 52) | res << 52 | (1 << 3 * (MAX_RES - res)) - 1


def is_valid_cell(cells: np.ndarray) -> np.ndarray:
    cells = np.asarray(cells, np.int64)
    used = np.arange(MAX_RES) < get_resolution(cells)[:, None]
    return (cells >> 59 == 1) & (get_base_cell(cells) < 122) & ((get_digits(cells, MAX_RES) == 7) != used).all(1)
