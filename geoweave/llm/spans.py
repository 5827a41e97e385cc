"""Pattern matches with their positions in a text, from built-in column functions alone."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: int, rank: int, kind: string, end: int, value: string>>"
Kind = tuple[str, Callable[[Column], Column]]


def find_spans(text: Column, found: Column, kind: str, rank: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The valid ones among ``found``, all matches of ``pattern`` in ``text``, with start and end in code points.

    The text between matches comes from splitting it by the same pattern; adding up lengths gives the positions."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        pair["match"].alias("value"))
        good = pair["match"].isNotNull() & F.coalesce(valid(pair["match"]), F.lit(False))
        spans = F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPAN).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, none, step)["spans"]).otherwise(F.array().cast(SPAN))


def all_spans(rows, text: str, kinds: Mapping[str, Kind]):
    """Add a column of spans for each kind; ``kinds`` gives its pattern and the test that its matches must pass."""
    found = rows.select("*", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}") for k, (p, _) in kinds.items()))
    return found.select(*rows.columns, *(find_spans(F.col(text), F.col(f"_{k}"), k, i, p, valid).alias(k)
                                         for i, (k, (p, valid)) in enumerate(kinds.items())))


def listed(spans: Column) -> Column:
    """Sorted spans as kind:start:end, joined by commas."""
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.concat_ws(",", one)
