"""Cover features with hexagonal cells: one row per feature and cell, with a ``core`` flag and a clipped chip.

Plan: each feature is cut to blocks of about 48 cell edges by repeated halving, the (feature, block) rows are spread
over tasks by a hash repartition, and an Arrow-batched task clips what lies in a block against every cell centred
there.  So no row carries a whole large outline, its cells are cut by many tasks, and every cell comes from exactly one
block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import hexgrid, planar
from geoweave.functions.geometry import GEOMETRY
from geoweave.operators.blocks import block_range, halved, keep_near, keep_side
from geoweave.session import stored

# average hexagon edge at resolution 0, km; every resolution divides it by sqrt(7)
_EDGE0_KM = 1281.256011
_KM_PER_DEG = 111.32
BLOCK_EDGES = 48
#: Outlines of more vertices than this are cut to their blocks.
SMALL_OUTLINE = 256
#: Blocks for each task: a block of an area can hold a thousand cells, one of a line a few dozen.
AREA_BLOCKS, LINE_BLOCKS = 50, 2000
#: Lines clipped together, and places on them looked up together; both bound memory.
LINES_AT_ONCE, SAMPLES = 1000, 200_000


def edge_deg(res: int) -> float:
    return _EDGE0_KM / (7.0 ** (res / 2.0)) / _KM_PER_DEG


def block_deg(res: int) -> float:
    return BLOCK_EDGES * edge_deg(res)


def _hexagons(cells: np.ndarray, pad: float):
    rings = hexgrid.cell_to_boundary(cells)
    out = []
    for r in rings:
        r = planar.ccw(r)
        if pad > 0:
            c = r.mean(axis=0)
            rad = np.hypot(r[:, 0] - c[0], r[:, 1] - c[1]).max()
            r = c + (r - c) * (1.0 + pad / rad)
        out.append(r)
    return out


def _rings(cells: np.ndarray, pad: float) -> tuple[np.ndarray, np.ndarray]:
    """The hexagons of some cells as one array, shorter rings filled up with their last corner, and their numbers of corners."""
    rings = _hexagons(cells, pad)
    sides = np.array([len(r) for r in rings])
    if sides.min() == sides.max():
        return np.array(rings), sides
    return np.array([np.pad(r, ((0, sides.max() - len(r)), (0, 0)), mode="edge") for r in rings]), sides


def _neighbours(cells: np.ndarray, res: int) -> np.ndarray:
    """The cells across each side of the given cells, a row for each of them (points just beyond each side's middle)."""
    rings, sides = _rings(cells, 0.0)
    real = np.arange(rings.shape[1]) < sides[:, None]
    middle = (rings * real[..., None]).sum(axis=1, keepdims=True) / sides[:, None, None]
    across = middle + ((rings + np.roll(rings, -1, axis=1)) / 2.0 - middle) * 1.5
    return hexgrid.geo_to_cell(across[..., 1].ravel(), across[..., 0].ravel(), res).reshape(len(cells), -1)


def _centers_in_block(cells, x0, y0, x1, y1):
    lat, lon = hexgrid.cell_to_geo(cells)
    return (lon >= x0) & (lon < x1) & (lat >= y0) & (lat < y1)


def _polygon_cells(parts, res, bx, by, bsize, pad):
    allv = np.vstack([r for p in parts for r in p])
    fx0, fy0 = allv.min(axis=0)
    fx1, fy1 = allv.max(axis=0)
    x0, y0, x1, y1 = bx * bsize, by * bsize, (bx + 1) * bsize, (by + 1) * bsize
    e = edge_deg(res)
    coslat = max(math.cos(math.radians(max(abs(fy0), abs(fy1)))), 0.05)
    mx = 3 * e / coslat + pad
    my = 3 * e + pad
    rx0, ry0 = max(x0 - mx, fx0 - mx), max(y0 - my, fy0 - my)
    rx1, ry1 = min(x1 + mx, fx1 + mx), min(y1 + my, fy1 + my)
    if rx0 > rx1 or ry0 > ry1:
        return [], None
    sy = 0.5 * e
    sx = sy / coslat
    gx = np.arange(rx0, rx1 + sx, sx)
    gy = np.arange(ry0, ry1 + sy, sy)
    mxg, myg = np.meshgrid(gx, gy)
    cells = np.unique(hexgrid.geo_to_cell(myg.ravel(), mxg.ravel(), res))
    cells = cells[cells >= 0]
    cells = cells[_centers_in_block(cells, x0, y0, x1, y1)]
    # pre-clip every ring to the region that holds all hexagons centred in this block
    region = (x0 - mx, y0 - my, x1 + mx, y1 + my)
    pre = []
    for rings in parts:
        clipped = [planar.clip_ring_box(planar.open_ring(r), *region) for r in rings]
        if len(clipped[0]) >= 3:
            pre.append(clipped)
    return cells, pre


def _clip_polygon(pre, hexring):
    # rings are first cut to a box a little larger than the hexagon, so what that leaves on the box stays outside
    (x0, y0), (x1, y1) = hexring.min(axis=0), hexring.max(axis=0)
    wide, high = (x1 - x0) / 8, (y1 - y0) / 8
    out_parts = []
    area = 0.0
    for rings in pre:
        near = [planar.clip_ring_box(r, x0 - wide, y0 - high, x1 + wide, y1 + high) for r in rings]
        if len(near[0]) < 3:
            continue
        clipped = [planar.clip_ring_convex(r, hexring) for r in near]
        expected = abs(planar.signed_area(clipped[0])) - sum(abs(planar.signed_area(h)) for h in clipped[1:])
        if expected <= 0.0:
            continue
        area += expected
        parts = planar.clip_polygon_convex([r for r in near if len(r) >= 3], hexring)
        if abs(sum(planar.polygon_area(p) for p in parts) - expected) > 1e-10 * abs(planar.signed_area(hexring)):
            # an outline that runs along the hexagon's edge leaves no clear place to join its pieces
            parts = [[r for r in clipped if len(r) >= 3 and planar.signed_area(r) != 0.0]]
        out_parts += [[planar.close_ring(r) for r in part] for part in parts]
    return area, out_parts


def _near_block(p0: np.ndarray, p1: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch of each segment between the corners ``low`` and ``high``, as fractions of it (from > to: none)."""
    step = p1 - p0
    with np.errstate(divide="ignore", invalid="ignore"):
        a, b = (low - p0) / step, (high - p0) / step
    level, inside = step == 0, (p0 >= low) & (p0 <= high)
    enter = np.where(level, np.where(inside, 0.0, 2.0), np.minimum(a, b)).max(axis=1)
    leave = np.where(level, 1.0, np.maximum(a, b)).min(axis=1)
    return np.maximum(enter, 0.0), np.minimum(leave, 1.0)


def _met_cells(p0: np.ndarray, p1: np.ndarray, blocks: np.ndarray, res: int, bsize: float, pad: float):
    """(segment, cell, from, to) for every cell centred in a segment's block whose hexagon the segment meets.

    Places a quarter of a cell's edge apart lie in all cells that a segment meets or in a neighbour of those."""
    low, e = blocks * bsize, edge_deg(res)
    coslat = np.maximum(np.cos(np.radians(np.abs(np.hstack([p0[:, 1:], p1[:, 1:]])).max(axis=1))), 0.05)
    margin = np.column_stack([3 * e / coslat, np.full(len(p0), 3 * e)]) + pad
    start, end = _near_block(p0, p1, low - margin, low + bsize + margin)
    near = np.flatnonzero(start <= end)
    lengths = np.hypot(*(p1 - p0)[near].T) * (end - start)[near]
    counts = np.maximum(np.ceil(lengths / (0.25 * e)), 1).astype(np.int64) + 1
    for some in np.split(np.arange(len(near)), np.flatnonzero(np.diff(np.cumsum(counts) // SAMPLES)) + 1):
        if not len(some):
            continue
        n, own = counts[some], near[some]
        who = np.repeat(own, n)
        step = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)
        at = start[who] + step / np.repeat(n - 1, n) * (end - start)[who]
        places = p0[who] + at[:, None] * (p1 - p0)[who]
        cells = hexgrid.geo_to_cell(places[:, 1], places[:, 0], res)
        fresh = (cells >= 0) & np.r_[True, (who[1:] != who[:-1]) | (cells[1:] != cells[:-1])]
        who, (known, cell) = who[fresh], np.unique(cells[fresh], return_inverse=True)
        if not len(known):
            continue
        around = np.column_stack([known, _neighbours(known, res)])
        known, inverse = np.unique(around, return_inverse=True)
        around = inverse.reshape(around.shape)[cell]
        pairs = np.unique(np.repeat(who, around.shape[1]) * len(known) + around.ravel())
        who, cell = pairs // len(known), pairs % len(known)
        lat, lon = hexgrid.cell_to_geo(known)
        corner = low[who]
        kept = ((known[cell] >= 0) & (lon[cell] >= corner[:, 0]) & (lon[cell] < (blocks[who, 0] + 1) * bsize)
                & (lat[cell] >= corner[:, 1]) & (lat[cell] < (blocks[who, 1] + 1) * bsize))
        who, cell = who[kept], cell[kept]
        if not len(who):
            continue
        used, cell = np.unique(cell, return_inverse=True)
        rings, _ = _rings(known[used], pad)
        west, east = rings.min(axis=1)[cell], rings.max(axis=1)[cell]
        kept = ((np.minimum(p0, p1)[who] <= east) & (np.maximum(p0, p1)[who] >= west)).all(axis=1)
        who, cell = who[kept], cell[kept]
        t0, t1 = planar.clip_segments_convex(p0[who], p1[who], rings[cell].transpose(1, 2, 0))
        hit = t0 <= t1
        yield who[hit], known[used][cell[hit]], t0[hit], t1[hit]


def _cut_lines(features: list, blocks: np.ndarray, res: int, bsize: float, pad: float) -> list[tuple]:
    """(row, cell, kind, pieces) of all lines in ``features``, each of which is cut to the cells centred in its own block.

    All segments are clipped together; pieces of segments that follow each other in a cell are joined."""
    lines = [(row, rings[0]) for row, parts in enumerate(features) for rings in parts if len(rings[0]) >= 2]
    if not lines:
        return []
    sizes = np.array([len(v) - 1 for _, v in lines])
    line = np.repeat(np.arange(len(lines)), sizes)
    row = np.repeat(np.array([r for r, _ in lines]), sizes)
    p0, p1 = np.vstack([v[:-1] for _, v in lines]), np.vstack([v[1:] for _, v in lines])
    met = list(_met_cells(p0, p1, blocks[row], res, bsize, pad))
    if not met:
        return []
    who, cell, t0, t1 = (np.concatenate(c) for c in zip(*met, strict=True))
    order = np.lexsort((who, cell, row[who]))
    who, cell, t0, t1 = who[order], cell[order], t0[order, None], t1[order, None]
    if not len(who):
        return []
    a, b = p0[who] + t0 * (p1[who] - p0[who]), p0[who] + t1 * (p1[who] - p0[who])
    other = np.r_[True, (row[who[1:]] != row[who[:-1]]) | (cell[1:] != cell[:-1])]
    first = other | np.r_[True, (who[1:] != who[:-1] + 1) | (line[who[1:]] != line[who[:-1]]) | (a[1:] != b[:-1]).any(axis=1)]
    starts = np.flatnonzero(first)
    corners = np.insert(b, starts, a[starts], axis=0)
    bounds = np.r_[starts + np.arange(len(starts)), len(corners)].tolist()
    pieces = [[corners[i:j]] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    chips = np.flatnonzero(other)
    ends = np.r_[np.searchsorted(starts, chips), len(pieces)].tolist()
    return [(r, c, "LineString" if j - i == 1 else "MultiLineString", pieces[i:j])
            for r, c, i, j in zip(row[who[chips]].tolist(), cell[chips].tolist(), ends[:-1], ends[1:], strict=True)]


def _edges(rings_list):
    """All edges (x0, y0, x1, y1) of a list of open rings."""
    segs = []
    for r in rings_list:
        if len(r) >= 2:
            c = planar.close_ring(r)
            segs.append(np.column_stack([c[:-1], c[1:]]))
    return np.vstack(segs) if segs else np.zeros((0, 4))


def _touching(hx_boxes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per hexagon box: does any edge's box overlap it?  Chunked to bound memory."""
    out = np.zeros(len(hx_boxes), dtype=bool)
    if len(edges) == 0:
        return out
    ex0 = np.minimum(edges[:, 0], edges[:, 2])
    ex1 = np.maximum(edges[:, 0], edges[:, 2])
    ey0 = np.minimum(edges[:, 1], edges[:, 3])
    ey1 = np.maximum(edges[:, 1], edges[:, 3])
    step = max(1, 2_000_000 // max(len(edges), 1))
    for i in range(0, len(hx_boxes), step):
        b = hx_boxes[i:i + step]
        hit = ((ex0[None, :] <= b[:, 2:3]) & (ex1[None, :] >= b[:, 0:1])
               & (ey0[None, :] <= b[:, 3:4]) & (ey1[None, :] >= b[:, 1:2]))
        out[i:i + step] = hit.any(axis=1)
    return out


def _inside_even_odd(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd containment of points against all edges (used only for points away from every edge)."""
    out = np.zeros(len(px), dtype=bool)
    if len(edges) == 0 or len(px) == 0:
        return out
    x0, y0, x1, y1 = edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 3]
    step = max(1, 2_000_000 // len(edges))
    for i in range(0, len(px), step):
        X = px[i:i + step, None]
        Y = py[i:i + step, None]
        straddle = (y0[None, :] > Y) != (y1[None, :] > Y)
        d = (x1 - x0)[None, :] * (Y - y0[None, :]) - (X - x0[None, :]) * (y1 - y0)[None, :]
        cross = straddle & ((d > 0) == (y1 > y0)[None, :])
        out[i:i + step] = (cross.sum(axis=1) % 2) == 1
    return out


def _polygon_chips(parts, cells, pre, hexes):
    """(cell, core, kind, chip parts) for polygons: cells away from every edge are wholly in or out and are
    decided in bulk; only cells an edge passes near are clipped."""
    all_rings = [r for rings in pre for r in rings]
    edges = _edges(all_rings)
    boxes = np.array([(h[:, 0].min(), h[:, 1].min(), h[:, 0].max(), h[:, 1].max()) for h in hexes])
    near = _touching(boxes, edges)
    far = np.nonzero(~near)[0]
    centers = np.array([h.mean(axis=0) for h in hexes]) if hexes else np.zeros((0, 2))
    inside_far = _inside_even_odd(centers[far, 0], centers[far, 1], edges) if len(far) else np.zeros(0, bool)
    out = []
    for k, idx in enumerate(far):
        if inside_far[k]:
            out.append((cells[idx], True, "Polygon", [[planar.close_ring(hexes[idx])]]))
    for idx in np.nonzero(near)[0]:
        hx = hexes[idx]
        hex_area = abs(planar.signed_area(hx))
        area, chip_parts = _clip_polygon(pre, hx)
        if area <= hex_area * 1e-12 or not chip_parts:
            continue
        core = area >= hex_area * (1.0 - 1e-12)
        out.append((cells[idx], core, "Polygon" if len(chip_parts) == 1 else "MultiPolygon", chip_parts))
    return out


def _chip_batches(res: int, pad: float, bsize: float, lines: bool, id_cols: list, out_geom: bool, out_wkb: bool):
    def line_chips(features, blocks):
        for at in range(0, len(features), LINES_AT_ONCE):
            for i, c, kind, pieces in _cut_lines(features[at:at + LINES_AT_ONCE], blocks[at:at + LINES_AT_ONCE], res, bsize, pad):
                yield at + i, c, False, kind, pieces

    def polygon_chips(features, blocks):
        for i, (parts, (bx, by)) in enumerate(zip(features, blocks.tolist(), strict=True)):
            cells, pre = _polygon_cells(parts, res, bx, by, bsize, pad) if parts else ([], None)
            if pre and len(cells):
                for chip in _polygon_chips(parts, cells, pre, _hexagons(cells, pad)):
                    yield i, *chip

    def run(batches):
        for batch in batches:
            geoms = planar.geometries_from_arrow(batch.column("__g"))
            blocks = np.column_stack([batch.column("__bx").to_numpy(), batch.column("__by").to_numpy()])
            ids = {c: batch.column(c) for c in id_cols}
            take, cellids, cores, wkbs, chip_geoms = [], [], [], [], []
            for i, c, core, kind, chip_parts in (line_chips if lines else polygon_chips)([g[2] if g else [] for g in geoms], blocks):
                take.append(i)
                cellids.append(int(c))
                cores.append(bool(core))
                if out_wkb:
                    wkbs.append(planar.wkb_encode(kind, chip_parts))
                if out_geom:
                    # a core chip is the whole (grown) cell; joins accept it without a test
                    chip_geoms.append(None if core else (kind, 4326, chip_parts))
            idx = pa.array(take, pa.int64())
            cols = {c: ids[c].take(idx) for c in id_cols}
            cols["cellid"] = pa.array(cellids, pa.int64())
            cols["core"] = pa.array(cores, pa.bool_())
            if out_wkb:
                cols["chip"] = pa.array(wkbs, pa.binary())
            if out_geom:
                cols["chip_geom"] = planar.geometries_to_arrow(chip_geoms)
            yield pa.RecordBatch.from_pydict(cols)
    return run


def _block_batches(res: int, pad: float, bsize: float, lines: bool, id_cols: list):
    """Each feature once for every block that it may reach, with what of a large outline lies there."""
    def run(batches):
        for batch in batches:
            take, columns, rows, geoms = [], [], [], []
            for i, (kind, srid, parts) in enumerate(planar.geometries_from_arrow(batch.column("__g"))):
                (_, south), (_, north) = (f(np.vstack([r for p in parts for r in p]), axis=0) for f in (np.min, np.max))
                # a cell centred just outside a block can still reach into it
                grow = 3 * edge_deg(res) + pad
                margin = (grow / max(math.cos(math.radians(max(abs(south), abs(north)))), 0.05), grow)
                large = sum(len(r) for p in parts for r in p) > SMALL_OUTLINE
                own = [[planar.open_ring(r) for r in p] for p in parts] if large and not lines else parts
                for bx, by, here in halved(own, *block_range(parts, bsize, margin), bsize, margin, SMALL_OUTLINE, keep_near if lines else keep_side):
                    take.append(i)
                    columns.append(bx)
                    rows.append(by)
                    geoms.append((kind, srid, here))
                    if len(take) >= 1000:
                        yield _block_batch(batch, id_cols, take, columns, rows, geoms)
                        take, columns, rows, geoms = [], [], [], []
            if take:
                yield _block_batch(batch, id_cols, take, columns, rows, geoms)
    return run


def _block_batch(batch: pa.RecordBatch, id_cols: list, take: list, columns: list, rows: list, geoms: list) -> pa.RecordBatch:
    own = {c: batch.column(c).take(pa.array(take, pa.int64())) for c in id_cols}
    return pa.RecordBatch.from_pydict(own | {"__g": planar.geometries_to_arrow(geoms), "__bx": pa.array(columns, pa.int32()),
                                             "__by": pa.array(rows, pa.int32())})


def chips_of(parts: list, res: int, *, lines: bool, pad: float = 0.0) -> list[tuple]:
    """(cell, core, kind, chip parts) of one feature, found block by block."""
    size, grow = block_deg(res), 3 * edge_deg(res) + pad
    (west, south), (east, north) = (f(np.vstack([r for p in parts for r in p]), axis=0) for f in (np.min, np.max))
    wide = grow / max(math.cos(math.radians(max(abs(south), abs(north)))), 0.05)
    found = []
    for bx in range(math.floor((west - wide) / size), math.floor((east + wide) / size) + 1):
        for by in range(math.floor((south - grow) / size), math.floor((north + grow) / size) + 1):
            if lines:
                found += [(c, False, kind, pieces) for _, c, kind, pieces in _cut_lines([parts], np.array([[bx, by]]), res, size, pad)]
            else:
                cells, pre = _polygon_cells(parts, res, bx, by, size, pad)
                found += _polygon_chips(parts, cells, pre, _hexagons(cells, pad)) if pre and len(cells) else []
    return found


def tessellate(df: DataFrame, id_cols: list[str], geom_col: str, res: int, *, lines: bool = False,
               pad: float = 0.0, chip: str = "wkb") -> DataFrame:
    """Cells covering each feature of ``df`` (lon/lat geometry column ``geom_col``).

    Polygons: every cell whose hexagon (straight lon/lat edges, grown by ``pad`` degrees) overlaps the interior
    with positive area; ``core`` when the hexagon lies wholly inside.  Lines: every cell whose hexagon shares a
    point with the line; ``core`` is false.  ``chip`` selects the chip column: ``"wkb"`` (binary ``chip``),
    ``"geometry"`` (struct ``chip_geom``) or ``"both"``.  Features yielding no cell give no rows.
    """
    bsize = block_deg(res)
    fields = [next(f for f in df.schema.fields if f.name == c) for c in id_cols]
    whole = df.select(*id_cols, F.col(geom_col).alias("__g")).where(F.col("__g").isNotNull() & (F.size("__g.parts") > 0))
    kinds = [T.StructField("__g", GEOMETRY), T.StructField("__bx", T.IntegerType()), T.StructField("__by", T.IntegerType())]
    blocks = stored(whole.mapInArrow(_block_batches(res, pad, bsize, lines, list(id_cols)), T.StructType(fields + kinds)), "outline-blocks")
    # clipping is compute-bound: the number of tasks follows the number of blocks, and small inputs still use all cores
    n_parts = max(2 * df.sparkSession.sparkContext.defaultParallelism, blocks.count() // (LINE_BLOCKS if lines else AREA_BLOCKS))
    staged = blocks.repartition(n_parts, *[F.col(c) for c in id_cols], F.col("__bx"), F.col("__by"))
    out_fields = fields + [T.StructField("cellid", T.LongType()), T.StructField("core", T.BooleanType())]
    out_wkb = chip in ("wkb", "both")
    out_geom = chip in ("geometry", "both")
    if out_wkb:
        out_fields.append(T.StructField("chip", T.BinaryType()))
    if out_geom:
        out_fields.append(T.StructField("chip_geom", GEOMETRY))
    fn = _chip_batches(res, pad, bsize, lines, list(id_cols), out_geom, out_wkb)
    return staged.mapInArrow(fn, T.StructType(out_fields))


def with_polygon_validity(df: DataFrame, geom_col: str, out: str = "valid") -> DataFrame:
    """Append boolean ``out``: the geometry is areal, closed and free of crossing edges (null input: false).

    A per-batch map over whole rows rather than an expression, so it stays one plan node however the
    surrounding filters are rewritten."""
    pos = df.columns.index(geom_col)

    def run(batches):
        for batch in batches:
            flags = []
            for g in planar.geometries_from_arrow(batch.column(pos)):
                flags.append(g is not None and g[0] in ("Polygon", "MultiPolygon") and planar.polygon_valid(g[2]))
            yield batch.append_column(out, pa.array(flags, pa.bool_()))

    schema = T.StructType(df.schema.fields + [T.StructField(out, T.BooleanType())])
    return df.mapInArrow(run, schema)


@F.arrow_udf(T.BinaryType())
def as_wkb(geom: pa.Array) -> pa.Array:
    out = []
    for g in planar.geometries_from_arrow(geom):
        out.append(None if g is None else planar.wkb_encode(g[0], g[2]))
    return pa.array(out, pa.binary())
