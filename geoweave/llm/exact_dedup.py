"""Exact deduplication by Grace hashing: complete contents are compared, never just their hashes."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, rows_of, stored, text_bytes

FANOUT_BITS = 4
LOCAL = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("head", pa.int64()), ("hash", pa.int64()),
                   ("copies", pa.int64()), ("size", pa.int64()), ("content", pa.binary())])
CLASSES = pa.schema([("head", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()),
                     ("group_size", pa.int64()), ("digest", pa.binary())])


class ContentTable:
    """Open-addressing hash table with linear probing whose keys are complete byte strings.

    ``place`` gives the number of an equal content seen before, or a new one.  ``bytes`` is what the distinct
    contents take."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.bytes = 0

    def place(self, hash_: int, content: bytes) -> int:
        slots, hashes, mask = self.slots, self.hashes, len(self.slots) - 1
        i = hash_ & mask
        while (entry := slots[i]) >= 0:
            if hashes[entry] == hash_ and self.contents[entry] == content:
                return entry
            i = (i + 1) & mask
        slots[i] = entry = len(hashes)
        hashes.append(hash_)
        self.contents.append(content)
        self.bytes += len(content) + 200
        if 2 * len(hashes) > len(slots):
            self.grow()
        return entry

    def grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        slots = self.slots = [-1] * (mask + 1)
        for entry, hash_ in enumerate(self.hashes):
            i = hash_ & mask
            while slots[i] >= 0:
                i = (i + 1) & mask
            slots[i] = entry


def later(a: tuple, b: tuple) -> tuple:
    """Of two (id, row), that with the larger id, then row; a null id comes before all others."""
    return max(a, b, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))


def combine_partition(batches: Iterable[pa.RecordBatch], memory: int) -> Iterator[pa.RecordBatch]:
    """Fold equal contents of one input partition: a row (id, row, head) for each record and one for each head.

    Head rows carry the content, the number of its copies here, and the id and row to keep of them.  A full table
    is emptied, which at worst leaves a second head."""
    out, row = BatchWriter(LOCAL), TaskContext.get().partitionId() << 36
    table, heads = ContentTable(), []

    def emptied() -> Iterator[pa.RecordBatch]:
        for (head, copies, keep), hash_, content in zip(heads, table.hashes, table.contents, strict=True):
            yield from out.add((*keep, head, hash_ - (1 << 63), copies, len(content), content), len(content))

    for id_, content in rows_of(batches):
        entry = table.place(xxhash.xxh3_64_intdigest(content), content)
        if entry == len(heads):
            heads.append([row, 0, (id_, row)])
        head = heads[entry]
        head[1] += 1
        head[2] = later(head[2], (id_, row))
        yield from out.add((id_, row, head[0], None, None, None, None))
        row += 1
        if table.bytes > memory:
            yield from emptied()
            table, heads = ContentTable(), []
    yield from emptied()
    yield from out.flush()


def grouped(records: Iterable[tuple], memory: int, level: int = 0) -> Iterator[tuple]:
    """Groups of equal contents among (hash, content, heads, copies, keep): one such tuple for each content.

    Records fill a table; when its distinct contents outgrow ``memory``, they and all later records are dealt to
    spill files by the next bits of the hash, and each file is treated the same way."""
    table, groups, files = ContentTable(), [], None
    shift = 64 - FANOUT_BITS * (level + 1)
    with tempfile.TemporaryDirectory(prefix="buckets-") as folder:
        for hash_, content, heads, copies, keep in records:
            if files is None:
                entry = table.place(hash_, content)
                if entry == len(groups):
                    groups.append([[], 0, keep])
                group = groups[entry]
                group[0] += heads
                group[1] += copies
                group[2] = later(group[2], keep)
                if table.bytes > memory and len(groups) > 1 and shift >= 0:
                    files = [open(f"{folder}/{i}", "w+b") for i in range(1 << FANOUT_BITS)]
                    for h, c, g in zip(table.hashes, table.contents, groups, strict=True):
                        pickle.dump((h, c, *g), files[h >> shift & len(files) - 1], 5)
                    table, groups = ContentTable(), []
            else:
                pickle.dump((hash_, content, heads, copies, keep), files[hash_ >> shift & len(files) - 1], 5)
        for h, c, g in zip(table.hashes, table.contents, groups, strict=True):
            yield h, c, *g
        del table, groups
        for file in files or ():
            file.seek(0)
            yield from grouped(unpickled(file), memory, level + 1)
            file.close()


def unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def group_bucket(batches: Iterable[pa.RecordBatch], memory: int) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(CLASSES)
    records = ((h + (1 << 63), content, [head], copies, (id_, row))
               for id_, row, head, h, copies, content in rows_of(batches))
    for _, content, heads, copies, keep in grouped(records, memory):
        digest = hashlib.sha256(content).digest()
        for head in heads:
            yield from out.add((head, *keep, copies, digest))
    yield from out.flush()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", memory: int = 48 << 20,
                     bucket_bytes: int = 128 << 20) -> DataFrame:
    """Find documents with identical texts; the one with the largest id of each group is kept.

    Returns one row for each input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Equal texts of one input partition are folded first, so a text that a third of all rows share reaches its
    bucket once for each partition.  Buckets of about ``bucket_bytes`` are then dealt out by hash, and each is
    grouped within ``memory`` bytes of distinct text, in spill files if need be.

    A null text equals an empty one.  Exactly one row of each group is kept, also among rows that repeat an id; a
    null id is kept only where its group has no other.  An empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("content"))
    folded = stored(by_batch(rows, lambda b: combine_partition(b, memory), to_ddl(LOCAL)), "folded-texts")
    heads = folded.filter("copies IS NOT NULL").select("id", "row", "head", "hash", "copies", "content")
    size = folded.agg(F.sum("size")).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = heads.repartition(max(least, size // bucket_bytes + 1), "hash")
    classes = by_batch(buckets, lambda b: group_bucket(b, memory), to_ddl(CLASSES))
    members = folded.filter("copies IS NULL").select("id", "row", "head")
    return members.join(classes, "head").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of identical texts."""
    digest = "_digest"
    while digest in docs.columns:
        digest += "_"
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(
        F.col(id_col).alias("_id"), F.col("text_sha256").alias("_kept"))
    own = docs.withColumn(digest, F.sha2(text_bytes(text_col), 256))
    same = own[id_col].cast("long").eqNullSafe(kept["_id"]) & (own[digest] == kept["_kept"])
    return own.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)


def to_ddl(schema: pa.Schema) -> str:
    """The Spark schema string of an Arrow schema of plain columns."""
    names = {"int64": "long", "int32": "int", "double": "double", "binary": "binary", "string": "string",
             "bool": "boolean"}
    return ", ".join(f"`{f.name}` {names[str(f.type)]}" for f in schema)
