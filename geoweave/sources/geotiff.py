"""Single-band 16-bit GeoTIFF files as a Spark data source and as a sink for the tile table.

Reading (``format("geotiff")`` after :func:`register`): one row per 64 x 64 block of each file, row-major from
the top left (edge blocks are smaller), with the georeferencing of the tile table (origin, pixel size, srid,
nodata).  Files are split into ranges of block rows, one Spark partition each, so a large file is read by
several tasks.  Strip and tile layouts are read; compression none, Deflate and LZW, with or without the
horizontal predictor.  Anything else raises.  Filters on scene and band choose the files by name.
``format("geotiff_extents")`` reads headers alone.

Writing: :func:`write_geotiff` stores one raster as a tiled or stripped file with the chosen compression.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField, StructType)

BLOCK = 64
ROW_BLOCKS_PER_PARTITION = 16
FILES_PER_PARTITION = 200
COMPRESSION = {"none": 1, "lzw": 5, "deflate": 8}
TILE_SCHEMA = StructType([
    StructField("scene_id", StringType()), StructField("band", StringType()),
    StructField("col0", IntegerType()), StructField("row0", IntegerType()),
    StructField("width", IntegerType()), StructField("height", IntegerType()),
    StructField("x0", DoubleType()), StructField("y0", DoubleType()),
    StructField("dx", DoubleType()), StructField("dy", DoubleType()),
    StructField("srid", IntegerType()), StructField("nodata", IntegerType()),
    StructField("samples", ArrayType(IntegerType())),
])

# TIFF field types: byte, ascii, short, long, rational, ..., double
_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 12: ("d", 8), 16: ("Q", 8)}


# --- LZW (TIFF variant: MSB-first codes, clear 256, end 257, early change) -------------------------------------

def lzw_decode(data: bytes) -> bytes:
    out = bytearray()
    table = [bytes([i]) for i in range(256)] + [b"", b""]
    bits, nbits, pos, width = 0, 0, 0, 9
    prev = None
    n = len(data)
    while True:
        while nbits < width and pos < n:
            bits = (bits << 8) | data[pos]
            pos += 1
            nbits += 8
        if nbits < width:
            break
        code = (bits >> (nbits - width)) & ((1 << width) - 1)
        nbits -= width
        if code == 257:
            break
        if code == 256:
            table = table[:258]
            width = 9
            prev = None
            continue
        if code < len(table):
            entry = table[code]
            if prev is not None:
                table.append(prev + entry[:1])
        elif prev is not None:
            entry = prev + prev[:1]
            table.append(entry)
        else:
            raise ValueError("corrupt LZW stream")
        out += entry
        prev = entry
        if len(table) + 1 >= (1 << width) and width < 12:
            width += 1
    return bytes(out)


def lzw_encode(data: bytes) -> bytes:
    out = bytearray()
    bits, nbits = 0, 0

    def put(code, width):
        nonlocal bits, nbits
        bits = (bits << width) | code
        nbits += width
        while nbits >= 8:
            out.append((bits >> (nbits - 8)) & 0xFF)
            nbits -= 8
        bits &= (1 << nbits) - 1 if nbits else 0

    table = {bytes([i]): i for i in range(256)}
    next_code, width = 258, 9
    put(256, width)
    w = b""
    for b in data:
        wc = w + bytes([b])
        if wc in table:
            w = wc
            continue
        put(table[w], width)
        table[wc] = next_code
        next_code += 1
        if next_code == 4094:
            put(256, width)
            table = {bytes([i]): i for i in range(256)}
            next_code, width = 258, 9
        elif next_code > (1 << width) - 1:
            width += 1
        w = bytes([b])
    if w:
        put(table[w], width)
    put(257, width)
    if nbits:
        out.append((bits << (8 - nbits)) & 0xFF)
    return bytes(out)


# --- reading ---------------------------------------------------------------------------------------------------

def _read_ifd(f, wanted: frozenset[int] | None = None):
    """Byte order and tags of a file; with ``wanted``, only these, so that long lists of offsets aren't read."""
    head = f.read(8)
    order = "<" if head[:2] == b"II" else ">" if head[:2] == b"MM" else None
    if order is None or struct.unpack(order + "H", head[2:4])[0] != 42:
        raise ValueError("not a classic TIFF file")
    f.seek(struct.unpack(order + "I", head[4:8])[0])
    count = struct.unpack(order + "H", f.read(2))[0]
    tags = {}
    entries = [f.read(12) for _ in range(count)]
    for e in entries:
        tag, typ, n = struct.unpack(order + "HHI", e[:8])
        if typ not in _TYPES or (wanted and tag not in wanted):
            continue
        fmt, size = _TYPES[typ]
        raw = e[8:12]
        if size * n > 4:
            here = f.tell()
            f.seek(struct.unpack(order + "I", raw)[0])
            raw = f.read(size * n)
            f.seek(here)
        if typ == 2:
            tags[tag] = raw[:n].split(b"\x00", 1)[0].decode("ascii")
        else:
            tags[tag] = list(struct.unpack(order + fmt * n, raw[:size * n]))
    return order, tags


#: Tags for the size and the place of a raster.
PLACE_TAGS = frozenset({256, 257, 33550, 33922, 34735})


def _geo_keys(tags: dict) -> dict[int, int]:
    """The short values among the georeferencing keys."""
    keys = tags.get(34735, [])
    return {keys[k]: keys[k + 3] for k in range(4, len(keys) - 3, 4) if keys[k + 1] == 0}


def raster_extent(f, name: str) -> tuple[int, int, int, float, float, float, float]:
    """(srid, width, height, west, south, east, north) of an open GeoTIFF, from its header alone."""
    _, tags = _read_ifd(f, PLACE_TAGS)
    keys = _geo_keys(tags)
    srid = keys.get(3072) or keys.get(2048)
    if not srid or 33550 not in tags or 33922 not in tags:
        raise ValueError(f"{name}: no georeference")
    (width,), (height,), scale, tie = tags[256], tags[257], tags[33550], tags[33922]
    # the tie point names a pixel's corner or, if the file says so, its centre
    half = 0.5 if keys.get(1025) == 2 else 0.0
    west, north = tie[3] - (tie[0] + half) * scale[0], tie[4] + (tie[1] + half) * scale[1]
    return srid, width, height, west, north - height * scale[1], west + width * scale[0], north


def _raster_info(path: str) -> dict:
    with open(path, "rb") as f:
        order, tags = _read_ifd(f)
    if tags.get(258, [16])[0] != 16 or tags.get(277, [1])[0] != 1:
        raise ValueError(f"{path}: only single-band 16-bit rasters are read")
    comp = tags.get(259, [1])[0]
    if comp not in (1, 5, 8, 32946):
        raise ValueError(f"{path}: unsupported compression {comp}")
    pred = tags.get(317, [1])[0]
    if pred not in (1, 2):
        raise ValueError(f"{path}: unsupported predictor {pred}")
    tiled = 322 in tags
    if not tiled and 273 not in tags:
        raise ValueError(f"{path}: unsupported layout")
    scale = tags.get(33550, [1.0, 1.0, 0.0])
    tie = tags.get(33922, [0, 0, 0, 0.0, 0.0, 0.0])
    keys = _geo_keys(tags)
    srid = keys.get(3072, keys.get(2048))
    nodata = tags.get(42113)
    return {
        "order": order, "w": tags[256][0], "h": tags[257][0], "comp": comp, "pred": pred, "tiled": tiled,
        "tw": tags[322][0] if tiled else tags[256][0],
        "th": tags[323][0] if tiled else tags.get(278, [tags[257][0]])[0],
        "offsets": tags[324] if tiled else tags[273], "counts": tags[325] if tiled else tags[279],
        "x0": tie[3] - tie[0] * scale[0], "y0": tie[4] + tie[1] * scale[1], "dx": scale[0], "dy": -scale[1],
        "srid": srid, "nodata": int(float(nodata)) if nodata not in (None, "") else None,
    }


def _decode_chunk(raw: bytes, info: dict, width: int, rows: int) -> np.ndarray:
    if info["comp"] == 5:
        raw = lzw_decode(raw)
    elif info["comp"] in (8, 32946):
        raw = zlib.decompress(raw)
    a = np.frombuffer(raw, dtype=info["order"] + "u2", count=width * rows).reshape(rows, width)
    if info["pred"] == 2:
        a = np.cumsum(a.astype(np.uint32), axis=1).astype(np.uint16)
    return a.astype(np.int32)


def _read_rows(path: str, info: dict, r0: int, r1: int) -> np.ndarray:
    """Raster rows r0..r1-1 (all columns) as int32."""
    w, th, tw = info["w"], info["th"], info["tw"]
    out = np.zeros((r1 - r0, w), dtype=np.int32)
    with open(path, "rb") as f:
        for cr in range(r0 // th, (r1 - 1) // th + 1):
            ncols = -(-w // tw) if info["tiled"] else 1
            for cc in range(ncols):
                k = cr * ncols + cc
                f.seek(info["offsets"][k])
                raw = f.read(info["counts"][k])
                rows = th if info["tiled"] else min(th, info["h"] - cr * th)
                chunk = _decode_chunk(raw, info, tw, rows)
                top = cr * th
                lo, hi = max(r0, top), min(r1, top + rows, info["h"])
                c_lo = cc * tw
                c_hi = min(w, c_lo + tw)
                out[lo - r0:hi - r0, c_lo:c_hi] = chunk[lo - top:hi - top, :c_hi - c_lo]
    return out


def _name_parts(path: str) -> tuple[str, str]:
    stem = os.path.basename(path).rsplit(".", 1)[0]
    scene, band = stem.rsplit("_", 1)
    return scene, band


class _Rows(InputPartition):
    def __init__(self, path: str, r0: int, r1: int):
        super().__init__((path, r0, r1))
        self.path, self.r0, self.r1 = path, r0, r1


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _files(folder: str) -> list[str]:
    folder = _local(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.lower().endswith((".tif", ".tiff")))


class GeoTiffReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder
        self.names: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take equality filters on scene and band: they choose files by name, and no other file is opened."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in ("scene_id", "band"):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.names[column] = self.names.get(column, values) & values
            else:
                yield f

    def partitions(self):
        parts = []
        for path in _files(self.folder):
            own = dict(zip(("scene_id", "band"), _name_parts(path), strict=True))
            if any(own[column] not in values for column, values in self.names.items()):
                continue
            info = _raster_info(path)
            step = BLOCK * ROW_BLOCKS_PER_PARTITION
            for r0 in range(0, info["h"], step):
                parts.append(_Rows(path, r0, min(info["h"], r0 + step)))
        return parts

    def read(self, part: _Rows):
        info = _raster_info(part.path)
        scene, band = _name_parts(part.path)
        rows = _read_rows(part.path, info, part.r0, part.r1)
        for rb in range(part.r0, part.r1, BLOCK):
            h = min(BLOCK, info["h"] - rb)
            for cb in range(0, info["w"], BLOCK):
                w = min(BLOCK, info["w"] - cb)
                block = rows[rb - part.r0:rb - part.r0 + h, cb:cb + w]
                yield (scene, band, cb, rb, w, h, info["x0"] + cb * info["dx"], info["y0"] + rb * info["dy"],
                       info["dx"], info["dy"], info["srid"], info["nodata"], block.ravel().tolist())


class GeoTiffDataSource(DataSource):
    """``format("geotiff")``: a folder of ``<scene_id>_<band>.tif`` single-band files as 64-pixel tiles."""

    @classmethod
    def name(cls):
        return "geotiff"

    def schema(self):
        return TILE_SCHEMA

    def reader(self, schema):
        return GeoTiffReader(self.options["path"])


class _Headers(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class HeaderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self):
        paths = _files(self.folder)
        return [_Headers(paths[i:i + FILES_PER_PARTITION]) for i in range(0, len(paths), FILES_PER_PARTITION)] or [_Headers([])]

    def read(self, part: _Headers):
        for path in part.paths:
            with open(path, "rb") as f:
                yield (os.path.basename(path), *raster_extent(f, path))


class HeaderDataSource(DataSource):
    """``format("geotiff_extents")``: size, place and coordinate system of each GeoTIFF in a folder, without its pixels."""

    @classmethod
    def name(cls):
        return "geotiff_extents"

    def schema(self):
        return "file string, srid int, width int, height int, west double, south double, east double, north double"

    def reader(self, schema):
        return HeaderReader(self.options["path"])


def register(spark) -> None:
    """Make the formats known; their filters are only pushed down where the session allows it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(GeoTiffDataSource)
    spark.dataSource.register(HeaderDataSource)


def read_extents(spark, folder: str):
    """One row for each GeoTIFF in ``folder``: file, srid, width, height, west, south, east, north."""
    register(spark)
    return spark.read.format("geotiff_extents").load(folder)


def read_geotiffs(spark, folder: str):
    register(spark)
    return spark.read.format("geotiff").load(folder)


# --- writing ---------------------------------------------------------------------------------------------------

def _encode_chunk(a: np.ndarray, comp: str, predictor: bool) -> bytes:
    a = a.astype(np.uint16)
    if predictor:
        a = np.concatenate([a[:, :1], np.diff(a.astype(np.int32), axis=1).astype(np.uint16)], axis=1)
    raw = a.astype("<u2").tobytes()
    if comp == "deflate":
        return zlib.compress(raw)
    if comp == "lzw":
        return lzw_encode(raw)
    return raw


def write_geotiff(path: str, raster: np.ndarray, x0: float, y0: float, dx: float, dy: float, srid: int,
                  nodata: int | None, layout: str = "tiles", compression: str = "deflate",
                  predictor: bool = False) -> int:
    """Write one single-band uint16 GeoTIFF; returns the number of samples stored."""
    h, w = raster.shape
    if layout == "tiles":
        tw = th = BLOCK
        chunks = []
        for r in range(0, h, th):
            for c in range(0, w, tw):
                tile = np.zeros((th, tw), dtype=np.uint16)
                part = raster[r:r + th, c:c + tw]
                tile[:part.shape[0], :part.shape[1]] = part
                chunks.append(_encode_chunk(tile, compression, predictor))
    else:
        tw, th = w, max(1, min(h, 8192 // max(w, 1)))
        chunks = [_encode_chunk(raster[r:r + th], compression, predictor) for r in range(0, h, th)]
    keys = [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, int(srid)]
    nodata_txt = (str(int(nodata)) + "\x00").encode("ascii") if nodata is not None else None
    entries = [
        (256, 4, [w]), (257, 4, [h]), (258, 3, [16]), (259, 3, [COMPRESSION[compression]]), (262, 3, [1]),
        (277, 3, [1]), (284, 3, [1]), (339, 3, [1]), (317, 3, [2 if predictor else 1]),
        (33550, 12, [float(dx), float(-dy), 0.0]), (33922, 12, [0.0, 0.0, 0.0, float(x0), float(y0), 0.0]),
        (34735, 3, keys),
    ]
    if layout == "tiles":
        entries += [(322, 3, [tw]), (323, 3, [th]), (324, 4, None), (325, 4, [len(c) for c in chunks])]
    else:
        entries += [(273, 4, None), (278, 4, [th]), (279, 4, [len(c) for c in chunks])]
    if nodata_txt is not None:
        entries.append((42113, 2, nodata_txt))
    entries.sort(key=lambda e: e[0])
    offsets_tag = 324 if layout == "tiles" else 273
    n = len(entries)
    ifd_size = 2 + 12 * n + 4
    data_start = 8 + ifd_size
    # lay out out-of-line values, then the image chunks
    extra = bytearray()
    chunk_base = None

    def value_bytes(typ, vals):
        if typ == 2:
            return vals
        fmt, _ = _TYPES[typ]
        return struct.pack("<" + fmt * len(vals), *vals)

    out_entries = []
    sizes = {}
    for tag, typ, vals in entries:
        if tag == offsets_tag:
            vals = [0] * len(chunks)
        sizes[tag] = (typ, vals)
    for tag, (typ, vals) in sizes.items():
        raw = value_bytes(typ, vals)
        count = len(vals)
        if len(raw) <= 4:
            out_entries.append([tag, typ, count, raw.ljust(4, b"\x00"), None])
        else:
            out_entries.append([tag, typ, count, None, len(extra)])
            extra += raw
            if len(extra) % 2:
                extra += b"\x00"
    chunk_base = data_start + len(extra)
    offs, pos = [], chunk_base
    for c in chunks:
        offs.append(pos)
        pos += len(c)
    for e in out_entries:
        if e[0] == offsets_tag:
            raw = struct.pack("<" + "I" * len(offs), *offs)
            if e[3] is not None:
                e[3] = raw.ljust(4, b"\x00")
            else:
                extra[e[4]:e[4] + len(raw)] = raw
    with open(path, "wb") as f:
        f.write(b"II" + struct.pack("<HI", 42, 8))
        f.write(struct.pack("<H", n))
        for tag, typ, count, inline, off in sorted(out_entries, key=lambda e: e[0]):
            f.write(struct.pack("<HHI", tag, typ, count))
            f.write(inline if inline is not None else struct.pack("<I", data_start + off))
        f.write(struct.pack("<I", 0))
        f.write(bytes(extra))
        for c in chunks:
            f.write(c)
    return int(h * w)
