"""Outlines of the pixels of a raster that hold data, traced from nothing but its corners."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EAST, SOUTH, WEST, NORTH = range(4)
CORNERS = "scene_id string, band string, col0 int, row0 int, rows array<int>, cols array<int>, turns array<int>"
OUTLINE = "scene_id string, band string, srid int, valid_pixels long, pieces long, holes long, geometry string"


def tile_corners(valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and turns of the pixel corners at which the outline of ``valid`` turns.

    A turn is the number of valid pixels south-east and north-west of a corner less that of the other two."""
    p = np.pad(valid.astype(np.int32), 1)
    turn = p[1:, 1:] - p[:-1, 1:] - p[1:, :-1] + p[:-1, :-1]
    rows, cols = np.nonzero(turn)
    return rows, cols, turn[rows, cols]


def corners_of_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            scene, band, col0, row0, width, height, nodata = (batch.column(c)[i].as_py() for c in range(7))
            samples = batch.column(7)[i].values
            valid = np.ones(len(samples), bool) if nodata is None else samples.to_numpy(zero_copy_only=False) != nodata
            rows, cols, turns = tile_corners(valid.reshape(height, width))
            found.append((scene, band, col0, row0, rows + row0, cols + col0, turns))
        if found:
            types = [pa.string(), pa.string(), pa.int32(), pa.int32()] + [pa.list_(pa.int32())] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)],
                                             ["scene_id", "band", "col0", "row0", "rows", "cols", "turns"])


def outgoing(rows: np.ndarray, cols: np.ndarray, turns: np.ndarray) -> list[list[int]]:
    """For each heading, the corner that the outline reaches from each corner (-1: it doesn't leave that way).

    Valid pixels lie to the right of every edge.  Summed up along a row, turns tell whether the valid pixel is below
    the line (1), above it (-1) or on neither or both sides (0); along a column they do the same for right and left."""
    to = np.full((4, len(rows)), -1)
    for order, ahead, back in ((np.lexsort((cols, rows)), EAST, WEST), (np.lexsort((rows, cols)), SOUTH, NORTH)):
        side = np.cumsum(turns[order])[:-1] * (1 if ahead == EAST else -1)
        a, b = order[:-1], order[1:]
        to[ahead, a[side > 0]] = b[side > 0]
        to[back, b[side < 0]] = a[side < 0]
    return to.tolist()


def trace(rows: np.ndarray, cols: np.ndarray, turns: np.ndarray) -> list[list[int]]:
    """The rings of the outline as lists of corners; no ring meets a corner twice.

    Where two valid pixels touch at a corner alone, the outline turns right and so stays with its pixel.  A ring that
    comes back to a corner is closed there: that leaves a hole which touches its surroundings at that corner."""
    to = outgoing(rows, cols, turns)
    rings = []
    for start in range(len(rows)):
        for heading in (EAST, WEST):
            at, path, place = start, [start], {start: 0}
            while to[heading][at] >= 0:
                following, to[heading][at] = to[heading][at], -1
                at = following
                if at in place:
                    ring = path[place[at]:]
                    rings.append(ring)
                    for corner in ring[1:]:
                        del place[corner]
                    del path[place[at] + 1:]
                else:
                    place[at] = len(path)
                    path.append(at)
                right, left = (heading + 1) % 4, (heading + 3) % 4
                heading = right if to[right][at] >= 0 else left
    return rings


def clockwise(ring: np.ndarray) -> bool:
    """Whether a ring of (column, row) has its inside to the right, as outer rings do."""
    following = np.roll(ring, -1, axis=0)
    return int((ring[:, 0] * following[:, 1] - following[:, 0] * ring[:, 1]).sum()) > 0


def places(rows: np.ndarray, cols: np.ndarray, turns: np.ndarray) -> list[np.ndarray]:
    return [np.stack([cols[r], rows[r]], 1).astype(np.int64) for r in trace(rows, cols, turns)]


def enclosed(rows: np.ndarray, cols: np.ndarray, turns: np.ndarray) -> int:
    """The number of groups of other pixels that are closed off from the outside.

    They are the pieces of the inverted raster, whose turns are the opposite ones.  A group between pieces that touch at
    corners alone is one of them, though it is no hole in any polygon."""
    return sum(map(clockwise, places(rows, cols, -turns)))


def polygons(rows: np.ndarray, cols: np.ndarray, turns: np.ndarray) -> list[list[np.ndarray]]:
    """The outline as polygons, each a list of rings of (column, row), the outer ring first.

    Rows are swept from the top.  The pixel west of a hole's upper left corner belongs to the polygon around it, and so
    does the next edge to the west, whose ring is known by then."""
    rings = places(rows, cols, turns)
    outer = [clockwise(r) for r in rings]
    found = {k: [ring] for k, ring in enumerate(rings) if outer[k]}
    if len(found) == len(rings):
        return list(found.values())
    starts, ends, asked = {}, {}, {}
    for k, ring in enumerate(rings):
        following = np.roll(ring, -1, axis=0)
        upright = ring[:, 0] == following[:, 0]
        edges = zip(ring[upright, 0].tolist(), np.minimum(ring, following)[upright, 1].tolist(),
                    np.maximum(ring, following)[upright, 1].tolist(), strict=True)
        for col, top, bottom in edges:
            starts.setdefault(top, []).append((col, k))
            ends.setdefault(bottom, []).append((col, k))
        if not outer[k]:
            top = ring[:, 1].min()
            asked.setdefault(int(top), []).append((int(ring[ring[:, 1] == top, 0].min()), k))
    owner = {k: k for k in found}
    active: list[tuple[int, int]] = []
    for row in sorted(starts):
        for end in sorted(r for r in ends if r <= row):
            for edge in ends.pop(end):
                del active[bisect_left(active, edge)]
        for edge in starts[row]:
            insort(active, edge)
        for col, k in sorted(asked.get(row, [])):
            owner[k] = owner[active[bisect_left(active, (col, -1)) - 1][1]]
            found[owner[k]].append(rings[k])
    return list(found.values())


def as_text(parts: list[list[np.ndarray]], ox: float, oy: float, dx: float, dy: float) -> str:
    """WKT of polygons given in columns and rows."""
    def ring(r: np.ndarray) -> str:
        closed = np.vstack([r, r[:1]])
        xy = zip((ox + closed[:, 0] * dx).tolist(), (oy + closed[:, 1] * dy).tolist(), strict=True)
        return "(" + ", ".join(f"{x:.15g} {y:.15g}" for x, y in xy) + ")"

    texts = ["(" + ", ".join(map(ring, part)) + ")" for part in parts]
    return f"POLYGON {texts[0]}" if len(texts) == 1 else f"MULTIPOLYGON ({', '.join(texts)})"


def outline_raster(corners: pa.Table) -> pa.Table:
    """The outline of one raster from all its corners."""
    rows, cols, turns = (corners[c].to_numpy().astype(np.int64) for c in ("row", "col", "turn"))
    parts = polygons(rows, cols, turns)
    first = corners.slice(0, 1).to_pylist()[0]
    text = as_text(parts, first["ox"], first["oy"], first["dx"], first["dy"])
    return pa.table({"scene_id": [first["scene_id"]], "band": [first["band"]], "srid": pa.array([first["srid"]], pa.int32()),
                     "valid_pixels": [int((rows * cols * turns).sum())], "pieces": [len(parts)],
                     "holes": [enclosed(rows, cols, turns)], "geometry": [text]})


def agreed(col: str) -> F.Column:
    """The value that all tiles of a raster share; an error when they differ."""
    differ = F.raise_error(F.lit(f"tiles of one raster disagree on {col}"))
    return F.when(F.min(col) == F.max(col), F.min(col)).otherwise(differ.cast("double")).alias(col)


def data_outlines(tiles: DataFrame) -> DataFrame:
    """Outline the valid pixels of every raster (``scene_id``, ``band``) of a tile table.

    A pixel is valid unless its sample is its tile's ``nodata``.  Tiles may have any size but don't overlap; repeated
    tiles count once, and a raster without valid pixels has no row.  Pixels that share a side belong together.

    Each tile hands on only the corners of its own outline.  Added up, corners along the border of two tiles cancel out, so
    what remains are the corners of the undivided raster.  The task that links them holds no more than the one row it returns."""
    place = ["scene_id", "band", "col0", "row0"]
    packed = tiles.select(*place, "width", "height", "nodata", "samples").mapInArrow(corners_of_tiles, CORNERS)
    corner = F.explode(F.arrays_zip("rows", "cols", "turns")).alias("c")
    corners = packed.dropDuplicates(place).select("scene_id", "band", corner).groupBy(
        "scene_id", "band", F.col("c.rows").alias("row"), F.col("c.cols").alias("col")).agg(F.sum("c.turns").alias("turn"))
    grids = tiles.groupBy("scene_id", "band").agg(
        *map(agreed, ("srid", "dx", "dy")), F.min(F.expr("x0 - col0 * dx")).alias("ox"), F.min(F.expr("y0 - row0 * dy")).alias("oy"))
    grids = grids.withColumn("srid", F.col("srid").cast("int"))
    return corners.where("turn <> 0").join(grids, ["scene_id", "band"]).groupBy("scene_id", "band").applyInArrow(outline_raster, OUTLINE)
