"""Approximate lookup of names: an index of names with letters left out finds the candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column, letters: int) -> Column:
    """The distinct texts that remain of ``name`` with up to so many characters left out."""
    found = F.array(name)
    for _ in range(letters):
        fewer = F.flatten(F.transform(found, lambda s: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(s)), lambda i: i < F.length(s)),
            lambda i: F.concat(F.substring(s, F.lit(1), i), F.substring(s, i + 2, F.length(s))))))
        found = F.array_distinct(F.concat(found, fewer))
    return found


def similar_names(typed: DataFrame, names: DataFrame, typed_col: str, name_col: str, edits: int = 2) -> DataFrame:
    """All pairs of a typed text and a name that at most ``edits`` inserted, deleted or replaced characters tell apart.

    Such a pair has a text in common once each side leaves out up to ``edits`` characters.  So both sides are expanded
    and meet on equal texts, and only these candidates are compared; no text is held against all names.  Both columns
    should be distinct.  Returns both and ``distance``."""
    left = typed.select(typed_col, F.explode(shortened(F.col(typed_col), edits)).alias("_left"))
    right = names.select(name_col, F.explode(shortened(F.col(name_col), edits)).alias("_left"))
    pairs = left.join(right, "_left").select(typed_col, name_col).distinct()
    return pairs.withColumn("distance", F.levenshtein(typed_col, name_col)).where(F.col("distance") <= edits)
