"""Packing of documents into training sequences with a controlled mixture of sources."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, rows_of, slices_by_size, stored
from geoweave.llm.tokens import batch_encoder, id_type, read_tokenizer

TOKENS = pa.schema([("id", pa.int64()), ("queue", pa.string()), ("part", pa.int64()), ("at", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary())])
PIECES = pa.schema([("id", pa.int64()), ("queue", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("tokens", pa.binary())])
PHASE = "array<struct<begin: long, before: long, amount: long, total: long, origin: long>>"
MOST_TARGETS = 1000
#: Texts are encoded together up to this size, which bounds memory.
TEXT_BYTES = 8 << 20
_ENCODERS: dict = {}


def tokenize(batches: Iterable[pa.RecordBatch], spec, end_id: int) -> Iterator[pa.RecordBatch]:
    """Token ids of each document and its place ``at`` in this partition's part of its source's queue."""
    if (spec.value, end_id) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec.value, end_id] = batch_encoder(spec.value, end_id)
    encode, part, taken = _ENCODERS[spec.value, end_id], TaskContext.get().partitionId(), Counter()
    size = np.dtype(id_type(spec.value)).itemsize
    for batch in batches:
        for rows in slices_by_size(batch, "text", TEXT_BYTES):
            ids = encode(rows["text"])
            queues, lengths, at = rows["queue"].to_pylist(), pc.binary_length(ids).to_numpy() // size, []
            for queue, length in zip(queues, lengths.tolist(), strict=True):
                at.append(taken[queue])
                taken[queue] += length
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(queues, pa.string()), pa.array([part] * len(at), pa.int64()),
                                              pa.array(at, pa.int64()), pa.array(lengths, pa.int64()), ids.cast(pa.binary())], schema=TOKENS)


class Turn:
    """One source's turns in the round-robin, while the set of sources doesn't change.

    In each window of ``window`` tokens the source is owed its share, amount / total of them.  It gets whole tokens
    and carries the rest, its deficit, to the next window; a deficit always stays below one token, so what the
    source got before any window follows from the window's number alone.  That lets every task continue the
    round-robin at its own place without replaying what went before."""

    def __init__(self, window: int, begin: int, before: int, amount: int, total: int, origin: int):
        self.window, self.begin, self.before, self.amount, self.total, self.origin = (
            window, begin, before, amount, total, origin)

    def dealt(self, windows: int, amount: int) -> int:
        """Tokens that the first sources, holding ``amount`` together, got in so many windows."""
        return min(windows * self.window, self.total) * amount // self.total

    def got(self, windows: int) -> int:
        return self.dealt(windows, self.before + self.amount) - self.dealt(windows, self.before)

    def runs(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(from, to, place) for the tokens ``start`` to ``end`` of this phase's share of the queue."""
        k = start * self.total // (self.window * self.amount)
        while self.got(k) > start:
            k -= 1
        while start < end:
            while self.got(k + 1) <= start:
                k += 1
            stop = min(end, self.got(k + 1))
            ahead = self.dealt(k + 1, self.before) - self.dealt(k, self.before)
            yield start, stop, self.origin + k * self.window + ahead + start - self.got(k)
            start = stop


def cut(batches: Iterable[pa.RecordBatch], dtype: type, length: int, window: int,
        keep_tokens: bool) -> Iterator[pa.RecordBatch]:
    """Cut documents where a window or a sequence ends."""
    out = BatchWriter(PIECES)
    for id_, queue, at, ids, phases in rows_of(batches):
        ids = np.frombuffer(ids, dtype).astype("<u4")
        for phase in phases:
            turn = Turn(window, **phase)
            start, end = max(at - turn.begin, 0), min(at + len(ids) - turn.begin, turn.amount)
            for a, b, place in turn.runs(start, end) if start < end else ():
                while a < b:
                    stop = min(b, a + length - place % length)
                    first = a + turn.begin - at
                    piece = ids[first:first + stop - a].tobytes()
                    yield from out.add((id_, queue, first, stop - a, zlib.crc32(piece), len(ids), place // length,
                                        place % length, piece if keep_tokens else None), len(piece) * keep_tokens)
                    place += stop - a
                    a = stop
    yield from out.flush()


def plan_targets(totals: dict[str, int], targets: Mapping[str, float]) -> list[tuple]:
    """(queue, phases) for given shares: whenever a source runs out, the others go on in their own proportions.

    Sources with share zero follow at the end."""
    left, phases, origin = {q: n for q, n in sorted(totals.items()) if n}, {q: [] for q in totals}, 0
    while left:
        share = {q: targets.get(q, 0) for q in left if targets.get(q, 0) > 0} or dict(left)
        until = min(left[q] / w for q, w in share.items())
        amounts = {q: left[q] if left[q] / w <= until else min(left[q], int(until * w)) for q, w in share.items()}
        before, total = 0, sum(amounts.values())
        for q, n in amounts.items():
            if n:
                phases[q].append((totals[q] - left[q], before, n, total, origin))
            before += n
            left[q] -= n
        origin += total
        left = {q: n for q, n in left.items() if n}
    return list(phases.items())


def in_proportion(totals: DataFrame, origin: int) -> DataFrame:
    """(queue, phases) that spread each queue of ``totals`` over all of them, from the place ``origin`` on."""
    order = Window.orderBy("queue")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    phase = F.struct(F.lit(0).cast("long").alias("begin"), (F.sum("amount").over(order) - F.col("amount")).alias("before"), "amount",
                     F.sum("amount").over(whole).alias("total"), F.lit(origin).cast("long").alias("origin"))
    return totals.select("queue", F.array(phase).alias("phases"))


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         length: int = 1024, window_sequences: int = 64, targets: Mapping[str, float] | str | None = None,
         tokenizer: str | None = None, end_id: int = 0, keep_tokens: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens with a controlled mixture of their sources.

    The documents of a source form its queue.  A deficit round-robin over the queues fills each window, a batch of
    ``window_sequences`` sequences, to the target proportions within one token; ``targets`` gives the share of each
    source by name, or is ``"even"`` for equal shares; whenever a source runs out, the others share its part.  Without
    targets every source is spread over the whole corpus in proportion to its tokens.  At most 1,000 sources can have
    targets, the largest ones if even; all others start when those have run out.
    Sequences follow each other without gaps, so only the last one is padded.

    Returns one row for each piece of a document: the id, its source's ``queue``, ``start`` (ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens`` (``end_id`` included),
    ``sequence_id``, ``offset`` in that sequence and, if ``keep_tokens``, the ids themselves.

    A null or empty text gives a piece that holds ``end_id`` alone.  Documents with a null source share one queue.
    Rows that repeat an id are packed as documents of their own.  An empty table gives no pieces."""
    spark = docs.sparkSession
    text = read_tokenizer(tokenizer)
    spec, dtype = spark.sparkContext.broadcast(text), id_type(text)
    queue = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    if targets is not None and targets != "even":
        if len(targets) > MOST_TARGETS:
            raise ValueError("at most 1000 sources can have a target")
        queue = F.when(queue.isin(list(targets)), queue).otherwise(F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       queue.alias("queue"))
    tokens = stored(by_batch(rows, lambda b: tokenize(b, spec, end_id),
                             "id long, queue string, part long, at long, length long, ids binary"), "tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("length").alias("length"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("queue", "part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("ahead"))
    totals = tokens.groupBy("queue").agg(F.sum("length").alias("amount"))
    if targets is None:
        phases = in_proportion(totals, 0)
    else:
        named = {r.queue: r.amount for r in totals.orderBy(F.desc("amount"), "queue").limit(MOST_TARGETS + 1).collect()}
        others = targets == "even" and len(named) > MOST_TARGETS
        if others:
            named.popitem()
        shares = dict.fromkeys(named, 1.0) if targets == "even" else targets
        phases = spark.createDataFrame(plan_targets(named, shares), f"queue string, phases {PHASE}")
        if others:
            rest = totals.join(F.broadcast(phases), "queue", "left_anti")
            phases = phases.unionByName(in_proportion(rest, sum(named.values())))
    places = stored(parts.join(phases, "queue"), "queue-places")
    placed = tokens.join(places, ["queue", "part"]).withColumn("at", F.col("at") + F.col("ahead"))
    own = F.filter("phases", lambda p: (p["begin"] < F.col("at") + F.col("length")) & (p["begin"] + p["amount"] > F.col("at")))
    placed = placed.select("id", "queue", "at", "ids", own.alias("phases"))
    window = length * window_sequences
    pieces = by_batch(
        placed, lambda b: cut(b, dtype, length, window, keep_tokens),
        "id long, queue string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
        "offset long, tokens binary")
    return pieces.withColumnRenamed("id", id_col) if keep_tokens else pieces.withColumnRenamed("id", id_col).drop("tokens")
