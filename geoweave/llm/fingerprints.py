"""Document fingerprints by weighted SimHash, and block tables that find all of them within a Hamming radius."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import by_batch, lookup, stored

BLOCK = 50_000
#: Lists of more fingerprints than this are searched by lookups, whose number for each fingerprint is bounded.
LONG_LIST = 1 << 16
COUNTS = pa.schema([("fingerprint", pa.int64()), ("near", pa.int64())])


def simhash(text: bytes) -> int:
    """The 64-bit SimHash of a text's words, as a signed number; zero for a text without words.

    The hash of each word votes on every bit, for or against it.  A vote weighs as much as the word is long, as long
    words are rarer, times the number of binary digits of the word's count, so that repeating a word adds little.
    Whole weights make the sums exact in any order."""
    words = Counter(text.lower().split())
    terms, votes, total = list(words), np.zeros(64), 0
    for i in range(0, len(terms), BLOCK):
        part = terms[i:i + BLOCK]
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in part], ">u8")
        weights = np.array([len(t) * words[t].bit_length() for t in part], np.float64)
        votes += weights @ np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        total += weights.sum()
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column as a 64-bit number; a null text counts as empty."""
    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py().encode()) for t in texts], pa.int64())

    return of_batch(F.coalesce(text.cast("string"), F.lit("")))


def as_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_tables(radius: int) -> list[int]:
    """The bits that the entries of each table share: two of the ``radius`` + 2 blocks of a fingerprint.

    Fingerprints that differ in ``radius`` bits or fewer have at least two blocks in common, so they meet in a table."""
    borders = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def first_table(difference: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The first table in which two fingerprints with this difference meet."""
    return np.argmax((difference[:, None] & tables) == 0, axis=1)


def compare_all(table: np.ndarray, prints: np.ndarray, docs: np.ndarray, lists: np.ndarray, radius: int,
                tables: np.ndarray) -> np.ndarray:
    """The documents near each fingerprint within its list, all pairs compared one distance in the list at a time."""
    near, rows, lag = np.zeros(len(prints), np.int64), np.arange(len(prints)), 0
    while len(rows):
        lag += 1
        rows = rows[rows + lag < len(prints)]
        rows = rows[lists[rows + lag] == lists[rows]]
        difference = prints[rows] ^ prints[rows + lag]
        close = np.flatnonzero(np.bitwise_count(difference) <= radius)
        close = close[first_table(difference[close], tables) == table[rows[close]]]
        near[rows[close]] += docs[rows[close] + lag]
        near[rows[close] + lag] += docs[rows[close]]
    return near


def look_up_all(table: int, prints: np.ndarray, docs: np.ndarray, radius: int, tables: np.ndarray) -> np.ndarray:
    """The same for one long list in ascending order: each fingerprint looks up all that differ in few of the free bits."""
    free = [1 << b for b in range(64) if not int(tables[table]) >> b & 1]
    near = np.zeros(len(prints), np.int64)
    for n in range(1, radius + 1):
        for bits in combinations(free, n):
            flip = np.array([sum(bits)], np.uint64)
            if first_table(flip, tables)[0] == table:
                at = np.minimum(np.searchsorted(prints, prints ^ flip), len(prints) - 1)
                near += np.where(prints[at] == prints ^ flip, docs[at], 0)
    return near


def search_lists(batches: Iterable[pa.RecordBatch], radius: int, long_list: int) -> Iterator[pa.RecordBatch]:
    """How many documents lie near each fingerprint; rows (table, shared, fingerprint, docs) come sorted, lists whole."""
    tables = np.array(block_tables(radius), np.uint64)
    held = None

    def search(table, shared, prints, docs):
        starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (shared[1:] != shared[:-1])])
        sizes = np.diff(np.r_[starts, len(table)])
        bits, lists = prints.view(np.uint64), np.repeat(np.arange(len(starts)), sizes)
        short = np.repeat(sizes <= long_list, sizes)
        near = np.zeros(len(table), np.int64)
        near[short] = compare_all(table[short], bits[short], docs[short], lists[short], radius, tables)
        for i in np.flatnonzero(sizes > long_list):
            part = slice(starts[i], starts[i] + sizes[i])
            order = np.argsort(bits[part])
            near[starts[i] + order] = look_up_all(int(table[starts[i]]), bits[part][order], docs[part][order], radius, tables)
        found = near > 0
        return pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(near[found])], schema=COUNTS)

    for batch in batches:
        if batch.num_rows:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            columns = [np.concatenate(c) for c in zip(held, columns, strict=True)] if held else columns
            table, shared = columns[:2]
            last = int(np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (shared[1:] != shared[:-1])])[-1])
            if last:
                yield search(*(c[:last] for c in columns))
            held = [c[last:] for c in columns]
    if held:
        yield search(*held)


def with_near_counts(prints: DataFrame, column: str = "fingerprint", radius: int = 3, long_list: int = LONG_LIST) -> DataFrame:
    """Add ``n_near``: how many other rows have a fingerprint that differs in at most ``radius`` bits (1 to 8).

    Equal fingerprints are counted once and enter each block table as one entry.  A table's lists hold what shares two
    blocks, and a pair counts in the first table where it meets, so counts are exact and no pairs are written out.
    ``prints`` is read more than once and should be a stored table.  A null fingerprint has a null count."""
    if not 1 <= radius <= 8:
        raise ValueError("radius must lie between 1 and 8")
    distinct = stored(prints.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_print"))
                      .agg(F.count("*").alias("_docs")), "distinct-fingerprints")
    signed = [m - (m >> 63 << 64) for m in block_tables(radius)]
    entry = F.array(*(F.struct(F.lit(i).alias("table"), F.col("_print").bitwiseAND(F.lit(m)).alias("shared"))
                      for i, m in enumerate(signed)))
    lists = (distinct.select(F.explode(entry).alias("e"), "_print", "_docs").select("e.table", "e.shared", "_print", "_docs")
             .repartition("table", "shared").sortWithinPartitions("table", "shared"))
    near = by_batch(lists, lambda b: search_lists(b, radius, long_list), "_print long, near long")
    near = near.groupBy("_print").agg(F.sum("near").alias("near"))
    counts = distinct.join(near, "_print", "left").select(
        F.col("_print").alias(column), (F.coalesce("near", F.lit(0)) + F.col("_docs") - 1).alias("n_near"))
    return lookup(prints, stored(counts, "near-fingerprints"), column).select(*prints.columns, "n_near")
