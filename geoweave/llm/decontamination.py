"""Benchmark decontamination: documents are scanned once for word windows of test items."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, row_key, rows_of, text_bytes

#: Lower-cases A-Z and turns every other ASCII character that isn't a letter or digit into a space.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
HITS = pa.schema([("id", pa.int64()), ("n_words", pa.int64()),
                  ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("start", pa.int64()),
                                               ("end", pa.int64())]))),
                  ("items", pa.list_(pa.string()))])


def windows_of(items: Iterable[tuple], words: int) -> dict[str, set[str]]:
    """The items of each window of ``words`` words; an item with fewer is one window, one without any has none."""
    found = defaultdict(set)
    for item, text in items:
        tokens = bytes(text).translate(NORMAL).split()
        for i in range(max(1, len(tokens) - words + 1) if tokens else 0):
            found[(b" " + b" ".join(tokens[i:i + words]) + b" ").decode("latin-1")].add(item)
    return found


def automaton(windows: dict[str, set[str]]):
    """One Aho-Corasick automaton that reports the length in words and the items of every window."""
    import ahocorasick

    machine = ahocorasick.Automaton()
    for window, items in windows.items():
        machine.add_word(window, (window.count(" ") - 1, items))
    machine.make_automaton()
    return machine


def hit_words(line: bytes, machine, hit: np.ndarray, items: set) -> None:
    """Mark the words of a normalised text that lie in a window, and add the window's items."""
    found = list(machine.iter(line.decode("latin-1")))
    if found:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        for last, (_, (length, names)) in zip(np.searchsorted(gaps, [e for e, _ in found]), found, strict=True):
            hit[last - length:last] = True
            items |= names


def groups_of(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    held, taken = [], 0
    for row in rows:
        held.append(row)
        taken += len(row[1])
        if taken >= size:
            yield held
            held, taken = [], 0
    yield held


def scan(batches: Iterable[pa.RecordBatch], blocks: list, words: int) -> Iterator[pa.RecordBatch]:
    """Runs of hit words, with their byte offsets in the original text, and the items hit.

    Usually ``blocks`` is one; more take turns on every few megabytes of text, so one automaton is held at a time."""
    out = BatchWriter(HITS)
    machine = automaton(windows_of(blocks[0].value, words)) if len(blocks) == 1 else None
    for group in groups_of(rows_of(batches), (1 if machine else 64) << 20):
        lines = [text.translate(NORMAL).split() for _, text in group]
        found = [(np.zeros(len(tokens), bool), set()) for tokens in lines]
        lines = [b" " + b" ".join(tokens) + b" " for tokens in lines]
        for block in blocks:
            one = machine or automaton(windows_of(block.value, words))
            for line, (hit, items) in zip(lines, found, strict=True):
                if len(hit):
                    hit_words(line, one, hit, items)
        for (id_, text), (hit, items) in zip(group, found, strict=True):
            runs = []
            if items:
                spans = [m.span() for m in WORD.finditer(text)]
                runs = [{"first": a, "last": b - 1, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in
                        np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2).tolist()]
            yield from out.add((id_, len(hit), runs, sorted(items)))
    yield from out.flush()


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> list:
    """The benchmark's items as broadcast blocks of about ``size`` bytes of text, without those that have no words."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")), text_bytes(text_col))
    context = benchmark.sparkSession.sparkContext
    named = ((name, bytes(text)) for name, text in items.toLocalIterator())
    return [context.broadcast(block) for block in groups_of((x for x in named if x[1].translate(NORMAL).split()), size) if block]


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", words: int = 10,
                  block_bytes: int = 1 << 20) -> DataFrame:
    """Find the words of each document that lie in a window of ``words`` consecutive words of a benchmark item.

    Texts count as words of letters, digits and non-ASCII characters, with A-Z lower-cased.  An item with fewer
    words than a window is one window.  All windows form one automaton, and each document is scanned once.

    Returns one row for each input row: the id, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted as strings),
    ``spans`` (first and last word, start and end byte in the original UTF-8 text) and ``contaminated``.

    Items go to the tasks in blocks of ``block_bytes`` of text.  One block holds any usual test set; the windows of
    a larger benchmark take turns, one automaton at a time.  Null texts have no words; items with a null id are
    named ``null``.  Repeated rows each get their own result, and an empty benchmark hits nothing."""
    blocks = item_blocks(benchmark, item_col, item_text_col, block_bytes)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    run = "struct<first: long, last: long, start: long, end: long>"
    found = by_batch(rows, lambda b: scan(b, blocks, words), f"id long, n_words long, runs array<{run}>, items array<string>")
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        "items", F.col("runs").alias("spans"), (F.size("runs") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """The rows of ``docs``, all columns, without documents that hold a window of a benchmark item.

    Each row is judged by its own text, whatever its id: null and repeated ids make no difference."""
    key = row_key(id_col, text_col)
    rows = docs.select(key.alias("row"), F.col(text_col).alias("text"))
    found = contamination(rows, benchmark, "row", "text", **options).filter("contaminated").select("row").distinct()
    return docs.join(found, key == found["row"], "left_anti")
