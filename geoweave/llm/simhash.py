"""Near-duplicate detection by SimHash fingerprints and an inverted index over their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.components import connected_components
from geoweave.llm.frames import by_batch, lookup, row_key, stored, text_bytes

BYTES = 8
SMALL_LIST = 64
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of the shingles' hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    ends = [*gaps[words - 1:].tolist(), len(joined)] if len(tokens) > words else [len(joined)]
    starts = [0, *(gaps[:len(ends) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(ends), 50_000):
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(starts[i:i + 50_000], ends[i:i + 50_000], strict=True)], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        counts += (np.ones(len(bits), np.float32) @ bits.astype(np.float32)).astype(np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big", signed=True)


def fingerprint_batches(batches: Iterable[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), words, seed) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])


def postings(distance: int) -> Column:
    """The index entries of a fingerprint: its bytes at every choice of positions that a partner must share.

    Two fingerprints that differ in ``distance`` bits differ in as many bytes at most, so they share at least
    8 - ``distance`` bytes in place, and thus an entry.  Pairs without a common entry fall short of that count."""
    entries = []
    for number, places in enumerate(combinations(range(BYTES), BYTES - distance)):
        mask = sum(0xFF << 8 * p for p in places)
        mask -= (mask >> 63) << 64
        entries.append(F.struct(F.lit(number).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared")))
    return F.explode(F.array(*entries))


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def link_lists(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting list; rows (places, shared, fingerprint, first) come sorted, lists in one piece.

    All pairs of a short list are compared, one lag at a time for all short lists of a batch.  The members of a
    long list differ only in the ``distance`` bytes left over, so each looks up its possible partners instead."""
    flips = [np.uint64(sum(1 << b for b in bits)) for n in range(1, distance + 1) for bits in combinations(range(64), n)]
    held: list[np.ndarray] = []

    def links(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places, shared, prints, first = columns
        new = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (shared[1:] != shared[:-1])])
        sizes = np.diff(np.r_[new, len(prints)])
        group = np.repeat(np.arange(len(new)), sizes)
        bits = prints.view(np.uint64)
        a, b = [], []
        short = np.flatnonzero((sizes > 1) & (sizes <= SMALL_LIST))
        rows = np.flatnonzero(np.isin(group, short))
        for lag in range(1, int(sizes[short].max(initial=1))):
            rows = rows[rows + lag < len(prints)]
            rows = rows[group[rows + lag] == group[rows]]
            near = rows[differing_bits(bits[rows], bits[rows + lag]) <= distance]
            a.append(first[near])
            b.append(first[near + lag])
        for g in np.flatnonzero(sizes > SMALL_LIST):
            members = slice(new[g], new[g] + sizes[g])
            order = np.argsort(bits[members])
            own, ids = bits[members][order], first[members][order]
            free = np.bitwise_or.reduce(own ^ own[0])
            for flip in flips:
                if flip & ~free == 0:
                    at = np.minimum(np.searchsorted(own, own ^ flip), len(own) - 1)
                    hit = np.flatnonzero(own[at] == own ^ flip)
                    a.append(ids[hit])
                    b.append(ids[at[hit]])
        if a and len(x := np.concatenate(a)):
            y = np.concatenate(b)
            pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=LINKS)

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not batch.num_rows:
            continue
        columns = [np.concatenate(x) for x in zip(held, columns, strict=True)] if held else columns
        places, shared = columns[:2]
        last = int(np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (shared[1:] != shared[:-1])])[-1])
        if last:
            yield from links([c[:last] for c in columns])
        held = [c[last:] for c in columns]
    if held:
        yield from links(held)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    distance: int = 2, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` (at most 3) differing bits or fewer.

    Returns one row for each input row: the id, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``, the
    smallest id in the group.  Every distinct fingerprint enters the index once, however many documents share it.
    A posting list holds at most 256 ** ``distance`` fingerprints, so no list outgrows a task.

    A text without words, or null, has fingerprint zero and is linked like any other.  A row with a null id gets a
    fingerprint and the group of its equals; a group of null ids alone has a null ``component_id``."""
    if not 0 <= distance <= 3:
        raise ValueError("distance must lie between 0 and 3")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    prints = stored(by_batch(rows, lambda b: fingerprint_batches(b, words, seed), "id long, fingerprint long"),
                    "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = distinct.withColumn("component_id", F.col("first"))
    if distance:
        lists = (distinct.filter("first IS NOT NULL").select(postings(distance).alias("p"), "fingerprint", "first")
                 .select("p.places", "p.shared", "fingerprint", "first")
                 .repartition("places", "shared").sortWithinPartitions("places", "shared", "fingerprint"))
        links = by_batch(lists, lambda b: link_lists(b, distance), "a long, b long")
        roots = connected_components(links).withColumnRenamed("node", "first")
        groups = distinct.join(roots, "first", "left").withColumn("component_id", F.coalesce("root", "first"))
    groups = stored(groups.select("fingerprint", "component_id"), "fingerprint-groups")
    return lookup(prints, groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, with the document of the smallest id left of each near-duplicate group.

    A row with a null id stays where its group has no other.  Of rows that share an id but not the text, one stays.
    Rows equal in id and text are one document here and stay or go together."""
    key = row_key(id_col, text_col)
    rows = docs.select(key.alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicates(rows, "row", "text", **options).select("row", "component_id").distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    kept = groups.join(rows.select("row", "id").distinct(), "row").groupBy("component_id").agg(first).select("first.row")
    return docs.join(kept, key == kept["row"], "left_semi")
