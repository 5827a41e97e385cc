"""Removal of repeated runs of lines, found by an index of every two adjacent lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, lookup, rows_of, stored, text_bytes

NO_ID = -(1 << 63)
PLACES = pa.schema([("id", pa.int64()), ("tag", pa.int64()), ("number", pa.int64()), ("hash", pa.binary())])
CONTENTS = pa.schema([("hash", pa.binary()), ("content", pa.binary()), ("id", pa.int64()), ("tag", pa.int64()), ("number", pa.int64())])
RESULT = pa.schema([("id", pa.int64()), ("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def line_borders(text: bytes) -> list[int]:
    """Where each line starts, and the end of the text; lines keep the breaks that end them."""
    return [0, *accumulate(map(len, text.splitlines(keepends=True)))]


def pair(text: bytes, borders: list[int], number: int) -> bytes:
    """What is compared of line ``number`` and the next: the last line may lack its break at the end of a text."""
    return text[borders[number]:borders[number + 2]].rstrip(b"\r\n")


def place_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(PLACES)
    for id_, tag, text in rows_of(batches):
        borders = line_borders(text)
        for number in range(len(borders) - 2):
            yield from out.add((id_, tag, number, xxhash.xxh3_128_digest(pair(text, borders, number))))
    yield from out.flush()


def pair_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pairs whose hash repeats."""
    out = BatchWriter(CONTENTS)
    for id_, tag, text, numbers in rows_of(batches):
        borders = line_borders(text)
        for number in numbers:
            own = pair(text, borders, number)
            yield from out.add((xxhash.xxh3_128_digest(own), own, id_, tag, number), len(own))
    yield from out.flush()


def repeated_runs(text: bytes, borders: list[int], numbers: Iterable[int]) -> list[tuple[int, int]]:
    """(first line, line after the last) of the runs that repeated pairs add up to, if two lines or more are visible."""
    runs: list[tuple[int, int]] = []
    for number in sorted(numbers):
        if runs and number <= runs[-1][1]:
            runs[-1] = (runs[-1][0], number + 2)
        else:
            runs.append((number, number + 2))
    return [(a, b) for a, b in runs if sum(bool(text[borders[i]:borders[i + 1]].strip()) for i in range(a, b)) > 1]


def drop_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(RESULT)
    for id_, text, numbers in rows_of(batches):
        borders = line_borders(text)
        runs, kept, at = repeated_runs(text, borders, numbers or ()), [], 0
        for first, after in runs:
            kept.append(text[at:borders[first]])
            at = borders[after]
        left = b"".join([*kept, text[at:]])
        yield from out.add((id_, len(borders) - 1, sum(b - a for a, b in runs), left.decode("utf-8", "replace")), len(left))
    yield from out.flush()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove runs of two or more lines that occur anywhere before: in a document with a smaller id, or further up.

    A run repeats where each two adjacent lines of it do, so every such pair is looked up by its hash, whatever lines
    stand around it.  Pairs whose hashes repeat are compared byte by byte; should two contents share a hash, all pairs
    with it stay.  A pair is not a repeat of one that it shares a line with.

    Returns one row for each input row: the id, ``n_lines``, ``n_removed`` (lines) and the remaining ``text``.

    Single lines always stay, also with blank lines around them that repeat, and so do blank lines alone.  A null text is empty, with no lines.  Of equal rows
    that repeat an id, all keep or lose the same lines.  An empty table gives an empty result."""
    text = text_bytes(text_col)
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text"))
    places = stored(by_batch(own, place_pairs, "id long, tag long, number long, hash binary"), "line-pairs")
    again = places.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash", "n")
    again = stored(lookup(places, stored(again, "repeated-hashes"), "hash").filter("n > 1"), "repeated-pairs")
    wanted = again.groupBy("id", "tag").agg(F.collect_set("number").alias("numbers"))
    found = by_batch(own.join(wanted, ["id", "tag"]), pair_contents, "hash binary, content binary, id long, tag long, number long")
    place = F.struct("id", "tag", "number")
    equal = found.groupBy("hash", "content").agg(F.min(place).alias("first")).groupBy("hash").agg(
        F.count("*").alias("contents"), F.min("first").alias("first"))
    equal = equal.filter("contents = 1").select("hash", "first")
    apart = (F.struct("id", "tag") != F.struct("first.id", "first.tag")) | (F.col("number") > F.col("first.number") + 1)
    gone = lookup(again.drop("n"), equal, "hash").filter(F.col("first").isNotNull() & apart)
    gone = gone.groupBy("id", "tag").agg(F.collect_set("number").alias("numbers"))
    result = by_batch(own.join(gone, ["id", "tag"], "left").select("id", "text", "numbers"), drop_runs,
                      "id long, n_lines long, n_removed long, text string")
    return result.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_lines", "n_removed", F.col("text").alias(text_col))
