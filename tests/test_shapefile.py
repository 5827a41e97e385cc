"""Point shapefiles written and read column by column, against the same work done record by record."""

import pyarrow as pa
import pytest

from geoweave.sources import shapefile

COLUMNS = [("id", "long"), ("name", "string"), ("nothing", "string")]
#: Made-up records: a null shape, padding, text that is cut within a character and a field without values.
RECORDS = [(1, "Mill Lane", None, 1.5, -2.0), (None, " é  ", None, None, None), (-37, "é" * 130 + "x", None, 1e20, 0.1), (4, None, None, 3.0, 4.0), (5, "", None, 5.0, 6.0)]


def written(folder, records):
    folder.mkdir()
    rows = pa.table(dict(zip(["id", "name", "nothing", "x", "y"], map(list, zip(*records)), strict=True)),
                    schema=pa.schema([("id", pa.int64()), ("name", pa.string()), ("nothing", pa.string()), ("x", pa.float64()), ("y", pa.float64())]))
    shapefile.write_points(str(folder / "points"), COLUMNS, rows)
    return folder


def read(folder):
    source = shapefile.ShapefileDataSource({"path": str(folder)})
    reader = source.reader(source.schema())
    batches = [b for p in reader.partitions() for b in reader.read(p)]
    assert all(isinstance(b, pa.RecordBatch) for b in batches)
    return [tuple(r.values()) for b in batches for r in b.to_pylist()]


@pytest.mark.parametrize("records", [RECORDS, RECORDS[1:2], RECORDS[:1]])
def test_points_are_written_as_record_by_record(tmp_path, records):
    folder = written(tmp_path / "columns", records)
    shapes = [None if r[3] is None else ("Point", *r[3:]) for r in records]
    shapefile.write_shapefile(str(tmp_path / "rows"), COLUMNS, [r[:3] for r in records], shapes, shapefile.SHAPE_POINT)
    for end in ("shp", "shx", "dbf", "cpg"):
        assert (folder / f"points.{end}").read_bytes() == (tmp_path / f"rows.{end}").read_bytes()


def test_points_are_read_in_batches(tmp_path):
    folder = written(tmp_path / "points", RECORDS)
    expected = [(1, "Mill Lane", None, 1.5, -2.0, "POINT (1.5 -2.0)"), (None, " é", None, None, None, None),
                (-37, "é" * 127, None, 1e20, 0.1, "POINT (1e+20 0.1)"), (4, None, None, 3.0, 4.0, "POINT (3.0 4.0)"), (5, None, None, 5.0, 6.0, "POINT (5.0 6.0)")]
    assert read(folder) == expected
    dbf = folder / "points.dbf"
    data = bytearray(dbf.read_bytes())
    header, size = int.from_bytes(data[8:10], "little"), int.from_bytes(data[10:12], "little")
    data[header] = ord("*")
    data[header + 3 * size + 1:header + 3 * size + 4] = b"***"
    data[header + 2 * size + 4 + 253] = ord("?")
    dbf.write_bytes(data)
    found = read(folder)
    assert found[1][1] == "é" * 126 + "�?" and [r[0] for r in found] == [None, -37, None, 5]
