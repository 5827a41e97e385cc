"""Removal of repeated passages, found by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, rows_of, stored, text_bytes
from geoweave.llm.suffix_sort import sort_strings

GRAM = 64
NO_ID = -(1 << 63)
CHUNK = (1 << 20) - 1
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFF51AFD7ED558CCD))


def longs(*names: str) -> pa.Schema:
    return pa.schema([(n, pa.int64()) for n in names])


ANCHORS = longs("hash", "digest", "id", "tag", "anchor", "low", "high", "copies")
STATES = longs("id", "tag", "anchor", "low", "high", "state")
RUNS = longs("id", "tag", "low", "high")
CONTEXTS = pa.schema([*longs("key", "id", "tag", "middle", "low", "high", "state", "least", "most"), ("before", pa.binary()), ("after", pa.binary())])
CONTEXT_COLUMNS = ("key long, id long, tag long, middle long, low long, high long, state long, least long, most long, "
                   "before binary, after binary")
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT = pa.schema([*longs("id", "n_bytes", "n_removed", "n_spans"), ("kept_sha256", pa.string()), ("spans", pa.list_(SPAN)),
                    ("kept", pa.binary())])


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 64 bytes from each position, made from hashes of 8, 16 and 32 bytes."""
    x = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * MIX[0]
    for step, factor in zip((8, 16, 32), MIX[1:], strict=True):
        x ^= x >> np.uint64(29)
        x = x[:-step] * factor + x[step:]
    x ^= x >> np.uint64(32)
    return x * MIX[0]


def anchors(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Rows (hash, anchor, low, high): strings of ``length`` bytes that start from ``low`` to ``high`` share an anchor.

    A string's anchor is the leftmost of its 64-byte grams with the smallest hash, so equal strings have equal
    anchors at the same distance from their start, wherever they lie."""
    window = length - GRAM + 1
    for begin in range(0, len(text) - length + 1, CHUNK - length + 1):
        part = np.frombuffer(text, np.uint8, min(len(text) - begin, CHUNK), begin)
        if len(part) < length:
            return
        hashes = gram_hashes(part)
        least = hashes & np.uint64(~CHUNK & (1 << 64) - 1) | np.arange(len(hashes), dtype=np.uint64)
        step = 1
        while 2 * step <= window:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < window:
            least = np.minimum(least[:step - window], least[window - step:])
        place = (least & np.uint64(CHUNK)).astype(np.int64)
        low = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        high = np.r_[low[1:], len(place)] - 1
        at = place[low]
        yield np.stack([hashes[at].view(np.int64), at + begin, low + begin, high + begin], 1)


def mark_repeats(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, with a digest of all text that the strings at an anchor cover.

    Where a digest repeats within a few hundred thousand anchors, all its strings are known to repeat: they are
    reported as such (copies 0), and one row (copies 2) stands for them when anchors meet those of other tasks."""
    held, count = [], 0
    for id_, tag, text in rows_of(batches):
        for rows in anchors(text, length) if len(text) >= length else ():
            digests = [xxhash.xxh3_64_intdigest(text[low:high + length], at - low) for _, at, low, high in rows.tolist()]
            digests = np.array(digests, np.uint64).view(np.int64)
            held.append(np.column_stack([rows[:, 0], digests, np.full((len(rows), 2), (id_, tag)), rows[:, 1:]]))
            count += len(rows)
        if count > 300_000:
            yield from folded(np.concatenate(held))
            held, count = [], 0
    if held:
        yield from folded(np.concatenate(held))


def folded(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
    several = ~(new & np.r_[new[1:], True])
    copies = np.where(several, 2, 1)
    known = rows[several].copy()
    known[:, 0] = known[:, 2] * 1_000_003 + known[:, 4]
    first = new | ~several
    yield from table(np.concatenate([rows[first], known]), np.r_[copies[first], np.zeros(len(known), np.int64)], ANCHORS)


def table(rows: np.ndarray, last: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    columns = [*(np.ascontiguousarray(c) for c in rows.T), last]
    for i in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 50_000], pa.int64()) for c in columns], schema=schema)


def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort anchors into those whose strings all repeat (``state`` 0) and those to compare with others.

    Rows come sorted by hash and digest, so a look at both neighbours tells.  An anchor with a new digest among
    others of its hash is to be compared (1); of each repeated digest there, a row or two serve as partners (2)."""
    before = after = None

    def judged(rows: np.ndarray, before: np.ndarray | None, after: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        hashes, digests, copies = rows[:, 0], rows[:, 1], rows[:, 7]
        edge = [[False] if x is None else [True] for x in (before, after)]
        ends = [rows[0] if before is None else before, rows[-1] if after is None else after]
        hash_before = np.r_[edge[0] if ends[0][0] == hashes[0] else [False], hashes[1:] == hashes[:-1]]
        hash_after = np.r_[hashes[1:] == hashes[:-1], edge[1] if ends[1][0] == hashes[-1] else [False]]
        same_before = hash_before & (digests == np.r_[ends[0][1], digests[:-1]])
        same_after = hash_after & (digests == np.r_[digests[1:], ends[1][1]])
        again = (same_before | same_after) & (copies == 1)
        near = (hash_before & ~same_before) | (hash_after & ~same_after)
        lone = ~same_before & ~same_after & (copies == 1)
        for keep, state in ((again | (copies == 0), 0), (near & lone, 1), (near & ~lone & (copies > 0), 2)):
            part = rows[keep][:, 2:7]
            yield from table(part, np.full(len(part), state), STATES)

    for batch in batches:
        if batch.num_rows:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if after is not None:
                rows = np.concatenate([after[None], rows])
            after = rows[-1]
            if len(rows) > 1:
                yield from judged(rows[:-1], before, after)
                before = rows[-2]
    if after is not None:
        yield from judged(after[None], before, None)


def contexts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut out the text around anchors that must be compared, split in the middle of the anchor's gram."""
    out, half = BatchWriter(CONTEXTS), GRAM // 2
    for id_, tag, text, requests in rows_of(batches):
        for r in requests:
            low, high, middle = r["low"], r["high"], r["anchor"] + half
            whole = (None, id_, tag, middle, low, high, r["state"], half - length, -half, text[low:middle][::-1],
                     text[middle:high + length])
            for row in halves(whole, length):
                yield from out.add(row, 2 * length)
    yield from out.flush()


def halves(context: tuple, length: int) -> Iterator[tuple]:
    """Split a context by where its strings start, from ``least`` to ``most`` bytes after the middle (both negative).

    All strings of a half share the text between its last start and its first end, which is the half's key.  Equal
    strings lie equally far from their middles, so they get into the same half and have the same key."""
    _, id_, tag, middle, low, high, state, least, most, before, after = context
    centre = (least + most) // 2
    for a, b in ((least, centre), (centre + 1, most)):
        first, last = max(low, middle + a), min(high, middle + b)
        if first <= last:
            key = xxhash.xxh3_64_intdigest(before[:-b][::-1] + after[:a + length], -a << 32 | -b) - (1 << 63)
            yield (key, id_, tag, middle, first, last, state, a, b, before[:middle - first],
                   after[:last + length - middle])


def halve(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(CONTEXTS)
    for context in rows_of(batches):
        for row in halves(context, length):
            yield from out.add(row, 2 * length)
    yield from out.flush()


def split_hot(around: DataFrame, length: int, group_rows: int) -> tuple[DataFrame, DataFrame]:
    """Contexts in groups of at most ``group_rows`` with a common key, and the runs found repeated on the way.

    A larger group, such as that of a line that a third of all documents hold, is halved until its parts are small or
    hold the same text throughout, which then repeats in all of them.  That happens at one string start at the latest."""
    small, runs = None, around.sparkSession.createDataFrame([], "id long, tag long, low long, high long")
    for _ in range(length.bit_length()):
        around = stored(around, "contexts")
        text = F.xxhash64("before", "after")
        hot = around.groupBy("key").agg(F.count("*").alias("rows"), F.min(text).alias("a"), F.max(text).alias("b"))
        hot = stored(hot.filter(F.col("rows") > group_rows).select("key", (F.col("a") == F.col("b")).alias("equal")), "hot-keys")
        if hot.isEmpty():
            break
        rest = around.join(hot, "key", "left_anti")
        small = rest if small is None else small.unionByName(rest)
        members = around.join(hot, "key")
        runs = runs.union(members.filter("equal AND state = 1").select("id", "tag", "low", "high"))
        around = by_batch(members.filter("NOT equal").select(*around.columns), lambda b: halve(b, length), CONTEXT_COLUMNS)
    return (around if small is None else small.unionByName(around)), runs


def compare(batches: Iterable[pa.RecordBatch], length: int, at_once: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Runs of string starts that repeat, among contexts sorted by key; equal strings always have equal keys."""
    held: list[tuple] = []
    for row in rows_of(batches):
        if len(held) >= at_once and row[0] != held[-1][0]:
            yield from repeated(held, length)
            held = []
        held.append(row)
    if held:
        yield from repeated(held, length)


def repeated(rows: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes from each anchor's middle and the reversed prefixes before it.

    Contexts that share ``n`` bytes to the left and ``length - n`` to the right hold the same string.  For each ``n``,
    both sorted orders fall into classes where the common prefix gets shorter than that."""
    keys, ids, tags, middle, low, high, state = (np.array(c, np.int64) for c in list(zip(*rows, strict=True))[:7])
    several = np.unique(keys, return_inverse=True, return_counts=True)
    use = np.flatnonzero(several[2][several[1]] > 1)
    use = use[np.isin(keys[use], keys[use][state[use] == 1])]
    if not len(use):
        return
    heads = [(k + (1 << 63)).to_bytes(8, "big") for k in keys[use].tolist()]
    sides = [sort_strings([h + rows[i][c] for h, i in zip(heads, use.tolist(), strict=True)]) for c in (9, 10)]
    least, most = (middle - high)[use], (middle - low)[use]
    hit = np.zeros((len(use), int(most.max()) + 2), bool)
    for n in range(int(least.min()), int(most.max()) + 1):
        there = np.flatnonzero((least <= n) & (n <= most))
        classes = np.zeros(len(there), np.int64)
        for (order, prefixes), size in zip(sides, (n, length - n), strict=True):
            own = np.empty(len(use), np.int64)
            own[order] = np.cumsum(prefixes < size + 8)
            classes = classes * (len(use) + 1) + own[there]
        _, inverse, counts = np.unique(classes, return_inverse=True, return_counts=True)
        hit[there, n] = counts[inverse] > 1
    hit[state[use] != 1] = False
    who, edge = np.nonzero(np.diff(hit, axis=1, prepend=False))
    who, begin, end = who[::2], edge[::2], edge[1::2]
    own = use[who]
    found = np.column_stack([ids[own], tags[own], middle[own] - end + 1])
    yield from table(found, middle[own] - begin, RUNS)


def remove(batches: Iterable[pa.RecordBatch], length: int, keep_text: bool) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(RESULT)
    for id_, text, runs in rows_of(batches):
        spans, kept, at = [], [], 0
        for low, high in sorted((r["low"], r["high"] + length) for r in runs or ()):
            if spans and low <= spans[-1]["end"]:
                spans[-1]["end"] = max(high, spans[-1]["end"])
            else:
                spans.append({"start": low, "end": high})
        for span in spans:
            kept.append(text[at:span["start"]])
            at = span["end"]
        rest = b"".join([*kept, text[at:]]) if spans else text
        yield from out.add((id_, len(text), len(text) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), spans,
                            rest if keep_text else None), len(rest) if keep_text else 0)
    yield from out.flush()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                      keep_text: bool = False, group_rows: int = 2000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes (135 or more) that also starts elsewhere.

    Strings are judged on the UTF-8 input, in the same document too, and never cross documents; no copy stays.
    Returns one row for each input row: the id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, the removed
    ``spans`` (byte offsets) and, if ``keep_text``, the remaining ``kept`` bytes, which may end within a character.

    Each string has an anchor, a 64-byte gram that its content chooses, so only strings with a common anchor can be
    equal.  Anchors whose whole surroundings repeat are settled by 128 bits of hash; around the others, text is
    sorted by suffix to both sides, which finds the exact strings that repeat.  At most ``group_rows`` places that share
    much of their text are sorted together; more are first split by the text that they share further on.

    A null text is empty and loses nothing.  Rows that repeat an id count as documents of their own, so long equal
    rows remove each other.  An empty table gives an empty result."""
    if length < 2 * GRAM + 7:
        raise ValueError(f"length must be {2 * GRAM + 7} or more")
    text = text_bytes(text_col)
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.crc32(text).alias("tag"), text.alias("text"))
    seen = by_batch(own, lambda b: mark_repeats(b, length),
                    "hash long, digest long, id long, tag long, anchor long, low long, high long, copies long")
    states = stored(by_batch(
        seen.repartition("hash").sortWithinPartitions("hash", "digest"), judge, "id long, tag long, anchor long, low long, high long, state long"), "anchors")
    requests = states.filter("state > 0").groupBy("id", "tag").agg(
        F.collect_list(F.struct("anchor", "low", "high", "state")).alias("requests"))
    around = by_batch(
        own.join(requests, ["id", "tag"]), lambda b: contexts(b, length), CONTEXT_COLUMNS)
    around, settled = split_hot(around, length, group_rows)
    exact = by_batch(
        around.repartition("key").sortWithinPartitions("key"), lambda b: compare(b, length), "id long, tag long, low long, high long")
    runs = states.filter("state = 0").select("id", "tag", "low", "high").union(settled).union(exact)
    runs = runs.groupBy("id", "tag").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    result = by_batch(
        own.join(runs, ["id", "tag"], "left").select("id", "text", "runs"), lambda b: remove(b, length, keep_text),
        "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>, "
        "kept binary")
    result = result.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), *result.columns[1:])
    return result if keep_text else result.drop("kept")
