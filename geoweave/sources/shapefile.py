"""Shapefile sets (.shp, .shx, .dbf) as a Spark data source, and a writer for point and polygon layers.

Reading: ``spark.read.format("shapefile").load(folder)`` after :func:`register`.  The schema comes from the
first set's dBASE header (numeric fields without decimals as bigint, with decimals as double, character fields
as string, logical as boolean) followed by ``x``, ``y`` and ``geometry`` (WKT).  Every set is split into record
ranges using its ``.shx`` index, and each range is one Spark partition, so a large file is read by several
tasks.  Deleted dBASE records are left out; blank fields are null; trailing pad spaces are removed.
"""

from __future__ import annotations

import os
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType)

RECORDS_PER_PARTITION = 50_000
SHAPE_NULL, SHAPE_POINT, SHAPE_POLYLINE, SHAPE_POLYGON = 0, 1, 3, 5


# --- dBASE ---------------------------------------------------------------------------------------------------

@dataclass
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int


def read_dbf_header(path: str):
    with open(path, "rb") as f:
        head = f.read(32)
        n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            d = f.read(32)
            if not d or d[0] == 0x0D:
                break
            name = d[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
            fields.append(DbfField(name, chr(d[11]), d[16], d[17]))
    return n_records, header_len, record_len, fields


def _spark_type(field: DbfField):
    if field.kind in ("N", "F"):
        return LongType() if field.kind == "N" and field.decimals == 0 else DoubleType()
    if field.kind == "L":
        return BooleanType()
    return StringType()


def _parse_value(raw: bytes, field: DbfField, encoding: str):
    text = raw.decode(encoding, "replace").rstrip(" \x00")
    if field.kind in ("N", "F"):
        t = text.strip()
        if not t or set(t) <= {"*"}:
            return None
        return int(t) if field.kind == "N" and field.decimals == 0 else float(t)
    if field.kind == "L":
        t = text.strip().upper()
        return True if t in ("Y", "T") else False if t in ("N", "F") else None
    return text if text != "" else None


def _parse_column(raw: np.ndarray, field: DbfField, encoding: str) -> pa.Array:
    """The values of one field, a row of bytes each, as :func:`_parse_value` gives them.

    Text and whole numbers are parsed together unless one of them is irregular."""
    whole, n = field.kind == "N" and field.decimals == 0, len(raw)
    if (whole or field.kind == "C") and encoding.lower().replace("-", "") == "utf8" and field.length:
        fixed = pa.Array.from_buffers(pa.binary(field.length), n, [None, pa.py_buffer(np.ascontiguousarray(raw))])
        try:
            text = pc.ascii_rtrim(fixed.cast(pa.binary()).cast(pa.string()), characters=" \0")
            if not whole:
                return pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)
            text = pc.ascii_ltrim(text, characters=" ")
            return pc.if_else(pc.match_substring_regex(text, r"^\**$"), pa.scalar(None, pa.string()), text).cast(pa.int64())
        except pa.ArrowInvalid:
            pass
    kinds = {LongType: pa.int64(), DoubleType: pa.float64(), BooleanType: pa.bool_(), StringType: pa.string()}
    return pa.array([_parse_value(r.tobytes(), field, encoding) for r in raw], kinds[type(_spark_type(field))])


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _shape_sets(folder: str) -> list[str]:
    folder = _local(folder)
    sets = sorted(os.path.join(folder, f[:-4]) for f in os.listdir(folder) if f.lower().endswith(".shp"))
    if not sets:
        raise FileNotFoundError(f"no .shp files in {folder}")
    return sets


def _encoding(base: str) -> str:
    cpg = base + ".cpg"
    if os.path.exists(cpg):
        with open(cpg, encoding="ascii") as f:
            return f.read().strip() or "utf-8"
    return "utf-8"


def _wkt_number(v: float) -> str:
    return repr(float(v))


def _shape_to_wkt(shape_type: int, content: bytes):
    if shape_type == SHAPE_NULL:
        return None, None, None
    if shape_type == SHAPE_POINT:
        x, y = struct.unpack("<dd", content[4:20])
        return x, y, f"POINT ({_wkt_number(x)} {_wkt_number(y)})"
    if shape_type in (SHAPE_POLYLINE, SHAPE_POLYGON):
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts])) + [n_points]
        pts = np.frombuffer(content, dtype="<f8", count=2 * n_points, offset=44 + 4 * n_parts).reshape(-1, 2)
        rings = ["(" + ", ".join(f"{_wkt_number(a)} {_wkt_number(b)}" for a, b in pts[parts[i]:parts[i + 1]])
                 + ")" for i in range(n_parts)]
        if shape_type == SHAPE_POLYLINE:
            kw = "LINESTRING " + rings[0] if n_parts == 1 else "MULTILINESTRING (" + ", ".join(rings) + ")"
            return None, None, kw
        # rings in file order: a clockwise ring opens a new polygon, counter-clockwise rings are its holes
        polys = []
        for i in range(n_parts):
            ring = pts[parts[i]:parts[i + 1]]
            area = 0.5 * float(np.dot(ring[:, 0] - ring[0, 0], np.roll(ring[:, 1] - ring[0, 1], -1))
                               - np.dot(ring[:, 1] - ring[0, 1], np.roll(ring[:, 0] - ring[0, 0], -1)))
            if area <= 0 or not polys:
                polys.append([rings[i]])
            else:
                polys[-1].append(rings[i])
        if len(polys) == 1:
            return None, None, "POLYGON (" + ", ".join(polys[0]) + ")"
        return None, None, "MULTIPOLYGON (" + ", ".join("(" + ", ".join(p) + ")" for p in polys) + ")"
    raise ValueError(f"unsupported shape type {shape_type}")


def _read_points(shp, index: bytes) -> tuple[pa.Array, pa.Array, pa.Array] | None:
    """x, y and WKT of the records that ``index`` lists, read at once; None unless all are points or null shapes."""
    shp.seek(32)
    starts = 2 * np.frombuffer(index, ">i4")[::2].astype(np.int64) + 8
    if struct.unpack("<i", shp.read(4))[0] != SHAPE_POINT or not len(starts):
        return None
    first = int(starts.min())
    shp.seek(first)
    data = np.frombuffer(shp.read(int(starts.max()) - first + 20).ljust(int(starts.max()) - first + 20, b"\0"), np.uint8)
    records = data[(starts - first)[:, None] + np.arange(20)].view([("type", "<i4"), ("x", "<f8"), ("y", "<f8")]).ravel()
    null = records["type"] == SHAPE_NULL
    if not np.all(null | (records["type"] == SHAPE_POINT)):
        return None
    x, y = (pa.array(np.ascontiguousarray(records[c]), mask=null) for c in "xy")
    wkt = [None if a is None else f"POINT ({a!r} {b!r})" for a, b in zip(x.to_pylist(), y.to_pylist())]
    return x, y, pa.array(wkt, pa.string())


class _Range(InputPartition):
    def __init__(self, base: str, start: int, end: int):
        super().__init__((base, start, end))
        self.base = base
        self.start = start
        self.end = end


class ShapefileReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType, names: list[str] | None):
        self.folder = folder
        self.schema = schema
        self.names = names

    def partitions(self):
        out = []
        for base in _shape_sets(self.folder):
            n = (os.path.getsize(base + ".shx") - 100) // 8
            for start in range(0, n, RECORDS_PER_PARTITION):
                out.append(_Range(base, start, min(n, start + RECORDS_PER_PARTITION)))
        return out

    def read(self, partition: _Range):
        base = partition.base
        encoding = _encoding(base)
        _, header_len, record_len, fields = read_dbf_header(base + ".dbf")
        with open(base + ".shx", "rb") as shx:
            shx.seek(100 + 8 * partition.start)
            index = shx.read(8 * (partition.end - partition.start))
        with open(base + ".shp", "rb") as shp, open(base + ".dbf", "rb") as dbf:
            dbf.seek(header_len + record_len * partition.start)
            block = dbf.read(record_len * (partition.end - partition.start))
            points = _read_points(shp, index)
            if points is not None:
                records = np.frombuffer(block, np.uint8).reshape(-1, record_len)
                there = records[:, 0] != ord("*")
                ends = np.cumsum([1, *(fd.length for fd in fields)])
                columns = [_parse_column(records[there, a:b], fd, encoding) for fd, a, b in zip(fields, ends, ends[1:])]
                columns += [c.filter(pa.array(there)) for c in points]
                yield pa.RecordBatch.from_arrays(columns, names=self.schema.names)
                return
            for k in range(partition.end - partition.start):
                rec = block[k * record_len:(k + 1) * record_len]
                offset, length = struct.unpack(">ii", index[8 * k:8 * k + 8])
                if rec[:1] == b"*":
                    continue
                shp.seek(2 * offset + 8)
                content = shp.read(2 * length)
                shape_type = struct.unpack("<i", content[:4])[0]
                values, pos = [], 1
                for fd in fields:
                    values.append(_parse_value(rec[pos:pos + fd.length], fd, encoding))
                    pos += fd.length
                x, y, wkt = _shape_to_wkt(shape_type, content)
                yield tuple(values) + (x, y, wkt)


class ShapefileDataSource(DataSource):
    """``format("shapefile")``: a folder of shapefile sets; option ``names`` renames the dBASE fields in
    order (dBASE limits names to ten characters)."""

    @classmethod
    def name(cls):
        return "shapefile"

    def schema(self):
        folder = self.options["path"]
        _, _, _, fields = read_dbf_header(_shape_sets(folder)[0] + ".dbf")
        names = self.options.get("names")
        names = names.split(",") if names else [f.name for f in fields]
        if len(names) != len(fields):
            raise ValueError("names must list one name per dBASE field")
        cols = [StructField(n, _spark_type(f)) for n, f in zip(names, fields)]
        cols += [StructField("x", DoubleType()), StructField("y", DoubleType()),
                 StructField("geometry", StringType())]
        return StructType(cols)

    def reader(self, schema: StructType):
        names = self.options.get("names")
        return ShapefileReader(self.options["path"], schema, names.split(",") if names else None)


def register(spark) -> None:
    spark.dataSource.register(ShapefileDataSource)


def read_shapefiles(spark, folder: str, names: list[str] | None = None):
    """All records of the shapefile sets in ``folder`` as a DataFrame."""
    register(spark)
    reader = spark.read.format("shapefile")
    if names:
        reader = reader.option("names", ",".join(names))
    return reader.load(folder)


# --- writing -------------------------------------------------------------------------------------------------

def _dbf_fields(columns: list[tuple[str, str]], rows: list[tuple]) -> list[DbfField]:
    out = []
    for i, (name, kind) in enumerate(columns):
        if kind == "long":
            width = max([len(str(r[i])) for r in rows if r[i] is not None] + [1])
            out.append(DbfField(name[:10], "N", min(max(width, 1), 19), 0))
        elif kind == "double":
            out.append(DbfField(name[:10], "F", 19, 11))
        else:
            width = max([len(str(r[i]).encode("utf-8")) for r in rows if r[i] is not None] + [1])
            out.append(DbfField(name[:10], "C", min(width, 254), 0))
    return out


def _fmt_field(value, fd: DbfField) -> bytes:
    if value is None:
        return b" " * fd.length
    if fd.kind == "N":
        return str(int(value)).rjust(fd.length).encode("ascii")
    if fd.kind == "F":
        return f"{float(value):.{fd.decimals}e}".rjust(fd.length)[:fd.length].encode("ascii")
    raw = str(value).encode("utf-8")[:fd.length]
    return raw + b" " * (fd.length - len(raw))


def _shape_record(geom) -> tuple[int, bytes]:
    """(shape type, content) for None, ("Point", x, y) or ("Polygon", rings as lists of (x, y))."""
    if geom is None:
        return SHAPE_NULL, struct.pack("<i", SHAPE_NULL)
    if geom[0] == "Point":
        return SHAPE_POINT, struct.pack("<idd", SHAPE_POINT, geom[1], geom[2])
    rings = [np.asarray(r, dtype=float) for r in geom[1]]
    allv = np.vstack(rings)
    head = struct.pack("<i4dii", SHAPE_POLYGON, *allv.min(0), *allv.max(0), len(rings), len(allv))
    starts = np.cumsum([0] + [len(r) for r in rings[:-1]]).astype("<i4").tobytes()
    return SHAPE_POLYGON, head + starts + allv.astype("<f8").tobytes()


def _shape_header(length_words: int, shape_type: int, box: tuple) -> bytes:
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words) + struct.pack("<2i", 1000, shape_type)
            + struct.pack("<8d", *box, 0.0, 0.0, 0.0, 0.0))


def _dbf_header(fields: list[DbfField], n_records: int) -> bytes:
    record_len, header_len = 1 + sum(f.length for f in fields), 32 + 32 * len(fields) + 1
    own = [f.name.encode("ascii").ljust(11, b"\x00") + f.kind.encode("ascii") + b"\x00" * 4 + bytes([f.length, f.decimals])
           + b"\x00" * 14 for f in fields]
    return struct.pack("<B3BIHH20x", 3, 124, 1, 1, n_records, header_len, record_len) + b"".join(own) + b"\x0d"


def write_points(base: str, columns: list[tuple[str, str]], rows: pa.Table):
    """Write a point layer as :func:`write_shapefile` does, from Arrow columns; places are in ``x`` and ``y``, null for null shapes.

    ``columns`` are (name, 'long'|'string')."""
    n, fields, values = rows.num_rows, [], []
    for name, kind in columns:
        text = pc.fill_null(rows[name].combine_chunks().cast(pa.string()), "").cast(pa.binary())
        width = min(max(pc.max(pc.binary_length(text)).as_py() or 0, 1), 19 if kind == "long" else 254)
        text = pc.binary_slice(text, 0, width).to_pylist()
        fields.append(DbfField(name[:10], "N" if kind == "long" else "C", width, 0))
        padded = b"".join(t.rjust(width) for t in text) if kind == "long" else b"".join(t.ljust(width) for t in text)
        values.append(np.frombuffer(padded, np.uint8).reshape(n, width))
    with open(base + ".dbf", "wb") as dbf:
        dbf.write(_dbf_header(fields, n))
        dbf.write(np.hstack([np.full((n, 1), 32, np.uint8), *values]).tobytes() + b"\x1a")
    x, y = (rows[c].combine_chunks().to_numpy(zero_copy_only=False) for c in "xy")
    null = pc.is_null(rows["x"]).to_numpy()
    words = np.where(null, 2, 10)
    records = np.zeros(n, [("number", ">i4"), ("words", ">i4"), ("type", "<i4"), ("x", "<f8"), ("y", "<f8")])
    records["number"], records["words"], records["type"] = np.arange(1, n + 1), words, np.where(null, SHAPE_NULL, SHAPE_POINT)
    records["x"], records["y"] = x, y
    kept = ~null[:, None] | (np.arange(28) < 12)
    index = np.zeros(n, [("offset", ">i4"), ("words", ">i4")])
    index["offset"], index["words"] = 50 + np.cumsum(words + 4) - words - 4, words
    x, y = x[~null], y[~null]
    box = (x.min(), y.min(), x.max(), y.max()) if len(x) else (0.0, 0.0, 0.0, 0.0)
    with open(base + ".shp", "wb") as shp, open(base + ".shx", "wb") as shx:
        shp.write(_shape_header(50 + int((words + 4).sum()), SHAPE_POINT, box))
        shp.write(records.view(np.uint8).reshape(n, 28)[kept].tobytes())
        shx.write(_shape_header(50 + 4 * n, SHAPE_POINT, box))
        shx.write(index.tobytes())
    with open(base + ".cpg", "w", encoding="ascii") as cpg:
        cpg.write("UTF-8")


def write_shapefile(base: str, columns: list[tuple[str, str]], rows: list[tuple], geoms: list, shape_type: int):
    """Write one shapefile set ``base``.shp/.shx/.dbf/.cpg; ``columns`` are (name, 'long'|'double'|'string')."""
    recs = [_shape_record(g) for g in geoms]
    xs, ys = [], []
    for g in geoms:
        if g is None:
            continue
        if g[0] == "Point":
            xs.append(g[1])
            ys.append(g[2])
        else:
            v = np.vstack([np.asarray(r, float) for r in g[1]])
            xs.extend(v[:, 0])
            ys.extend(v[:, 1])
    box = (min(xs), min(ys), max(xs), max(ys)) if xs else (0.0, 0.0, 0.0, 0.0)

    shp_len = 100 + sum(8 + len(c) for _, c in recs)
    with open(base + ".shp", "wb") as shp, open(base + ".shx", "wb") as shx:
        shp.write(_shape_header(shp_len // 2, shape_type, box))
        shx.write(_shape_header((100 + 8 * len(recs)) // 2, shape_type, box))
        offset = 100
        for i, (_, content) in enumerate(recs, start=1):
            shp.write(struct.pack(">2i", i, len(content) // 2) + content)
            shx.write(struct.pack(">2i", offset // 2, len(content) // 2))
            offset += 8 + len(content)
    fields = _dbf_fields(columns, rows)
    with open(base + ".dbf", "wb") as dbf:
        dbf.write(_dbf_header(fields, len(rows)))
        for r in rows:
            dbf.write(b" " + b"".join(_fmt_field(v, f) for v, f in zip(r, fields)))
        dbf.write(b"\x1a")
    with open(base + ".cpg", "w", encoding="ascii") as cpg:
        cpg.write("UTF-8")
