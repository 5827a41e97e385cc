"""Secrets in texts: assignments, access keys, hexadecimal keys and other strings of high entropy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.spans import all_spans, find_spans, listed

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
    "access": (r"AKIA[A-Z0-9]++", lambda m: F.length(m) >= 18),
    "hex": (r"[0-9a-f]{16,}+", lambda m: F.lit(True)),
}
#: Stretches that look random but are no secrets: letters alone, as in long words, and digits alone.
ALLOWED = (r"^[A-Za-z]+$", r"^[0-9]+$")
#: Parts of a string that are no secrets, whatever stands beside them.
HARMLESS = r"(?i)0123456789|abcdefghij|example"
WINDOW = 20
#: Pieces of a run of letters and digits, each with the characters after it that complete the windows over its end.
#: All other characters separate the parts of addresses, paths, ids and titles, which are judged one by one.
PIECE = rf"[A-Za-z0-9]{{{WINDOW},256}}+(?=([A-Za-z0-9]{{0,{WINDOW - 1}}}+))"
#: Least entropy, in bits for each character of a window, by class of characters.
LEAST = {"^[0-9A-Fa-f]+$": 3.0, "": 3.8}


def looks_secret(value: Column, allowed: Sequence[str], window: int = WINDOW) -> Column:
    """Whether any ``window`` consecutive characters have a high Shannon entropy for their class of characters.

    The first window's counts are taken once.  Each step then changes only the counts of the character that leaves
    and the one that enters, and with them the sum of n log2(n) that the entropy follows from.  Class and allowed
    patterns are those of the window itself, so it doesn't matter where a long string was cut."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def secret(part: Column, total: Column) -> Column:
        least = F.coalesce(*(F.when(part.rlike(p), F.lit(bits)) for p, bits in LEAST.items()))
        high = F.log2(F.lit(float(window))) - total / window >= least
        for pattern in allowed:
            high = high & ~part.rlike(pattern)
        return high

    first = F.substring(value, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(weight(count(first, c))))

    def slide(state: Column, i: Column) -> Column:
        shared = F.substring(value, i + 1, F.lit(window - 1))
        leaves, enters = F.substring(value, i, F.lit(1)), F.substring(value, i + window, F.lit(1))
        out, into = count(shared, leaves), count(shared, enters)
        now = state["sum"] - weight(out + 1) + weight(out) + weight(into + 1) - weight(into)
        found = state["found"] | secret(F.substring(value, i + 1, F.lit(window)), now)
        return F.struct(now.alias("sum"), found.alias("found"))

    steps = F.when(F.length(value) > window, F.sequence(F.lit(1), F.length(value) - window)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.struct(total.alias("sum"), secret(first, total).alias("found")), slide)["found"]


def blank(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The text with its valid matches of ``pattern`` blanked by line breaks, so that positions stay."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def part(gap: Column, match: Column) -> Column:
        return F.concat(gap, F.when(match.isNull(), "").when(valid(match), F.repeat(F.lit("\n"), F.length(match))).otherwise(match))

    return F.when(F.size(found) > 0, F.array_join(F.zip_with(F.split(text, pattern, -1), found, part), "")).otherwise(text)


def random_strings(text: Column, rank: int, allowed: Sequence[str]) -> Column:
    """Spans of the pieces that look secret, and of the seams between pieces that do."""
    pieces = find_spans(text, F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), "random", rank, PIECE, lambda m: F.lit(True))

    def seam(piece: Column, after: Column) -> Column:
        return F.struct((piece["end"] - (WINDOW - 1)).alias("start"), piece["rank"].alias("rank"), piece["kind"].alias("kind"),
                        (piece["end"] + F.length(after)).alias("end"), F.concat(F.right(piece["value"], F.lit(WINDOW - 1)), after).alias("value"))

    seams = F.filter(F.zip_with(pieces, F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)), seam), lambda s: F.length(s["value"]) >= WINDOW)
    return F.filter(F.concat(pieces, seams), lambda s: looks_secret(s["value"], allowed))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Find secrets in every text, each document on its own and in column functions alone.

    Returns one row for each input row: the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (a digest of
    the spans of these kinds), and ``spans``, all of them as kind:start:end in code points.  Kind ``random`` marks
    further runs of 20 to 256 letters and digits with a window of high entropy.  Longer runs are judged in such pieces,
    and once more around each cut, so these spans may overlap.  What other spans or harmless words cover is left out
    first, and the rest of the run is judged.  Windows that match ``allowed`` are never secret.

    A null text is empty, without spans.  Rows that repeat an id each get their own result.  An empty table gives an
    empty result."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    found = all_spans(rows, "_text", KINDS).withColumn("_base", F.array_sort(F.concat(*KINDS)))
    for pattern, valid in [*KINDS.values(), (HARMLESS, lambda m: F.lit(True))]:
        found = found.withColumn("_text", blank(F.col("_text"), pattern, valid))
    found = found.withColumn("_random", random_strings(F.col("_text"), len(KINDS), allowed))
    return found.select(
        id_col, *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS), F.sha2(listed(F.col("_base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("_base", "_random"))).alias("spans"))
