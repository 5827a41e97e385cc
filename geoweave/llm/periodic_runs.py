"""Periodic runs: stretches of a text where the same words come round three times or more."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, rows_of, text_bytes
from geoweave.llm.suffix_tree import Extensions

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def repeated_stretches(words: np.ndarray, least: int, repeats: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches that can hold a run.

    A run of at least ``least`` words and ``repeats`` periods is so long that each of its windows of ``size`` words
    comes again one period on or back, still inside the run.  So every run lies within a stretch of windows whose hash
    occurs more than once; all other words need no tree."""
    size = max(1, least * (repeats - 2) // repeats)
    if len(words) < least:
        return []
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    count = len(words) - size + 1
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + count]
    _, kinds, times = np.unique(hashes, return_inverse=True, return_counts=True)
    borders = np.flatnonzero(np.diff(np.r_[False, times[kinds] > 1, False])).reshape(-1, 2)
    return [(a, b + size - 1) for a, b in borders.tolist() if b + size - 1 - a >= least]


def next_lower(ranks: list[int]) -> np.ndarray:
    """For each place, the next one with a lower rank; the length where none has."""
    found, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found)


def runs_of(words: np.ndarray, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least`` words and ``repeats`` periods.

    ``words`` are numbers.  Each run repeats a Lyndon word, which is the longest such word from its first place on, in the order of the words
    or in the reverse order.  So these are the candidates: from each place to the next lower or next higher suffix.
    The common extensions of its two ends, forward in the text and in the reversed text, give the whole run."""
    size = len(words)
    text = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    forward, backward = Extensions(text), Extensions(text[::-1])
    ranks = forward.rank[:size]
    start = np.tile(np.arange(size), 2)
    after = np.concatenate([next_lower(ranks.tolist()), next_lower((-ranks).tolist())])
    near = (after < size) & ((after - start) * repeats <= size)
    start, after = start[near], after[near]
    period = after - start
    first = start - backward.common(size - start, size - after)
    length = after + forward.common(start, after) - first
    found = np.stack([first, length, period], 1)[length >= np.maximum(least, repeats * period)]
    return [tuple(run) for run in np.unique(found, axis=0).tolist()]


def all_runs(words: np.ndarray, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """The runs of a whole text, by start and period."""
    runs = [(a + start, length, period) for a, b in repeated_stretches(words, least, repeats)
            for start, length, period in runs_of(words[a:b], least, repeats)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def scan(batches: Iterable[pa.RecordBatch], least: int, repeats: int) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(RESULT)
    for id_, text in rows_of(batches):
        words = text.split()
        kinds = {word: i for i, word in enumerate(dict.fromkeys(words))}
        numbers = np.fromiter(map(kinds.__getitem__, words), np.int64, len(words))
        runs = all_runs(numbers, least, repeats)
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        left = b" ".join(words)
        yield from out.add((id_, len(numbers), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs],
                            left.decode("utf-8", "replace")), len(left))
    yield from out.flush()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24,
                  repeats: int = 3) -> DataFrame:
    """Find the periodic runs of every text and collapse each to its first period.

    A run is a stretch of words in which words ``period`` places apart are the same, as long as it can be, with the
    smallest period that fits.  It counts from ``least`` words and ``repeats`` periods on.  Words are separated by
    ASCII white space.

    Returns one row for each input row: the id, ``n_words``, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``, the words that follow no run's first period, joined by single spaces.  Each text is
    searched whole, in memory that grows with its longest repetitive stretch.

    A null text is empty, without words or runs.  Rows that repeat an id each get their own result.  An empty table
    gives an empty result."""
    if least < 2 or repeats < 2:
        raise ValueError("a run has two words and two periods at least")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    found = by_batch(rows, lambda b: scan(b, least, repeats),
                     "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
