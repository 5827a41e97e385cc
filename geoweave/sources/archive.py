"""Zip deliveries expanded into a table of member files, one archive per task."""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _expand(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        blobs = batch.column("content").to_pylist()
        out = {"archive": [], "member": [], "size": [], "content": []}
        for path, blob in zip(paths, blobs):
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    data = zf.read(info)
                    out["archive"].append(os.path.basename(path))
                    out["member"].append(info.filename)
                    out["size"].append(info.file_size)
                    out["content"].append(data)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()), ("content", pa.binary())]))


def expand_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """One row per file member of every zip archive in ``folder`` (folder entries left out)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInArrow(_expand, MEMBER_SCHEMA)
