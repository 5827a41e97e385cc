"""Fill-in-the-middle training texts: a cut text whose last part a model learns to fill in between the others."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, rows_of, text_bytes

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
BLOCK = 1 << 20
RESULT = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def as_marks(sentinels: Iterable[str]) -> list[bytes]:
    """The sentinels in UTF-8; none may overlap another or itself, or they couldn't be found again for certain."""
    marks = [s.encode() for s in sentinels]
    if any(a[-k:] == b[:k] for i, a in enumerate(marks) for j, b in enumerate(marks)
           for k in range(1, min(len(a), len(b)) + (i != j))) or not all(marks):
        raise ValueError("sentinels overlap or are empty")
    return marks


def characters(text: np.ndarray) -> np.ndarray:
    """Where the code points of a UTF-8 text start."""
    return (text & 0xC0) != 0x80


def units(text: np.ndarray) -> np.ndarray:
    """Where the units start between which a text may be cut: runs of the letters A-Z and a-z, and single characters."""
    letter = ((text | 32) - 97) < 26
    inside = np.r_[False, letter[:-1]] & letter
    return characters(text) & ~inside


def place_of(starts: np.ndarray, number: int) -> int:
    """The place of the start with this number, or the end of the text after the last one."""
    for at in range(0, len(starts), BLOCK):
        here = np.count_nonzero(starts[at:at + BLOCK])
        if number < here:
            return at + int(np.flatnonzero(starts[at:at + BLOCK])[number])
        number -= here
    return len(starts)


def exchange(text: bytearray, first: int, second: int) -> None:
    """Exchange the blocks from ``first`` to ``second`` and from there to the end, in place, by three reversals."""
    view = np.frombuffer(text, np.uint8)
    for part in (view[first:second], view[second:], view[first:]):
        part[:] = part[::-1]


def arrange(text: bytes, first: int, second: int, form: str, sentinels: Iterable[bytes]) -> bytearray:
    """The text with a sentinel before each part; ``form`` gives the order of the parts."""
    prefix, suffix, middle = sentinels
    out = bytearray(text)
    out[second:second] = suffix
    out[first:first] = middle
    out[0:0] = prefix
    last = second + len(prefix) + len(middle)
    exchange(out, first + len(prefix) if form == "psm" else 0, last)
    return out


def restore(output: bytes, form: str, sentinels: Iterable[bytes]) -> bytes:
    """The text that ``arrange`` was given, from what it made of it."""
    if form == "plain":
        return output
    prefix, suffix, middle = sentinels
    text = bytearray(output)
    first = text.index(suffix) if form == "psm" else 0
    exchange(text, first, text.index(middle if form == "psm" else prefix))
    for sentinel in (suffix, middle, prefix):
        at = text.index(sentinel)
        del text[at:at + len(sentinel)]
    return bytes(text)


def transform(batches: Iterable[pa.RecordBatch], seed: str, percent: int, suffix_first: int,
              sentinels: list[bytes]) -> Iterator[pa.RecordBatch]:
    out = BatchWriter(RESULT)
    for id_, text in rows_of(batches):
        digest = hashlib.sha256(f"{seed}:{'' if id_ is None else id_}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        view = np.frombuffer(text, np.uint8)
        starts = units(view)
        n = int(np.count_nonzero(starts))
        if not text or draws[2] % 100 >= percent or any(s in text for s in sentinels):
            row = (id_, n, "plain", None, None, text)
        else:
            form = "spm" if draws[3] % 100 < suffix_first else "psm"
            first, second = (place_of(starts, k) for k in sorted(d % (n + 1) for d in draws[:2]))
            chars = characters(view)
            row = (id_, n, form, int(np.count_nonzero(chars[:first])), int(np.count_nonzero(chars[first:second])),
                   arrange(text, first, second, form, sentinels))
        yield from out.add((*row[:-1], row[-1].decode("utf-8", "replace")), len(row[-1]))
    yield from out.flush()


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", percent: int = 90,
                   suffix_first: int = 20, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Cut texts into prefix, middle and suffix and move the middle to the end, each part behind its sentinel.

    ``percent`` of all texts are rearranged, and of these ``suffix_first`` percent start with the suffix.  Cuts fall
    between units: a run of the letters A-Z and a-z, or any other single character.  All choices follow from a digest
    of ``seed`` and the document's id, so a task that runs again gives the same texts.

    Returns one row for each input row: the id, ``n`` (units), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars``, ``middle_chars`` and ``output``.  Texts that hold a sentinel stay ``plain``, as do empty and null
    ones, whose output is empty; both counts are then null.  Rows that repeat an id are cut at the same draws, and null
    ids draw as an empty id does.  An empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    marks = as_marks(sentinels)
    found = by_batch(rows, lambda b: transform(b, seed, percent, suffix_first, marks),
                     "id long, n long, form string, prefix_chars long, middle_chars long, output string")
    return found.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original text of an ``output`` column of ``fill_in_middle``; null stays null."""
    marks = as_marks(sentinels)

    @F.arrow_udf("string")
    def rebuild(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([None if t is None else restore(t.encode(), f, marks).decode()
                         for t, f in zip(texts.to_pylist(), forms.to_pylist(), strict=True)], pa.string())

    return rebuild(output, form)
