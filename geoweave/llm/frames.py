"""Helpers shared by the corpus operators: stored intermediates, joins that survive hot keys, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import ship_package, stored

__all__ = ["BatchWriter", "by_batch", "lookup", "row_key", "rows_of", "slices_by_size", "stored", "text_bytes"]


def by_batch(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run ``function`` over each partition's Arrow batches, on workers that can import this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_bytes(column: str) -> Column:
    """The UTF-8 bytes of a text column, null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(bytearray()))


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit number for a row's id, null or not, and its whole text.

    It tells rows apart that share an id.  Rows equal in both have the same key."""
    return F.xxhash64(F.col(id_col).cast("long"), text_bytes(text_col))


def lookup(rows: DataFrame, table: DataFrame, key: str, hot_keys: int = 500) -> DataFrame:
    """Left join of ``rows`` to ``table``, whose ``key`` is unique, where a few keys may hold most of ``rows``.

    Keys that hold more than one in ``hot_keys`` rows, of which there are fewer than ``hot_keys``, are looked up
    in a broadcast of just their entries, so their rows stay where they are; the others are shuffled by key.
    ``rows`` is read three times and should be a stored table.  Rows with a null key find nothing."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    total = rows.count()
    hot = [r[0] for r in counts.filter(F.col("_rows") > total / hot_keys).select(key).collect()] if total > hot_keys else []
    if not hot:
        return rows.join(table, key, "left")
    kind = rows.schema[key].dataType.simpleString()
    entries = rows.sparkSession.createDataFrame([(k,) for k in hot], f"`{key}` {kind}")
    few = table.join(F.broadcast(entries), key, "left_semi")
    there = rows.join(F.broadcast(entries), key, "left_semi").join(F.broadcast(few), key, "left")
    rest = rows.join(F.broadcast(entries), key, "left_anti").join(table, key, "left")
    return there.unionByName(rest)


class BatchWriter:
    """Collects rows and hands them out as Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema, rows: int = 10_000, size: int = 8 << 20):
        self.schema, self.rows, self.size = schema, rows, size
        self.held: list[tuple] = []
        self.bytes = 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.held.append(row)
        self.bytes += size
        if len(self.held) >= self.rows or self.bytes >= self.size:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            columns = zip(*self.held, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, self.schema, strict=True)], schema=self.schema)
            self.held, self.bytes = [], 0


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a slice at a time so that few Python objects are alive."""
    for batch in batches:
        for i in range(0, batch.num_rows, 512):
            part = batch.slice(i, 512)
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def slices_by_size(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts in ``column`` take about ``size`` bytes each; longer texts stand alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
