"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import by_batch, row_key, stored, text_bytes

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "capitals", "digits", "marks", "symbols", "bars",
              "line_words", "distinct_lines", "worst_line")
MARKS, SYMBOLS = b"!?", b"#$%&*+<=>@\\^_`~{}[]"


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a text's form; those of an empty text are all zero."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    lines = [line for line in text.split(b"\n") if line]
    worst = max(sum(line.count(c) for c in (b"!", b"#", b"%", b"&", b"*", b"|")) / len(line) for line in lines)
    return [math.log(n), sum(map(len, words)) / n, len(set(words)) / n ** 0.9,
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n, capitals / max(1, capitals + small),
            counts[48:58].sum() / size, counts[list(MARKS)].sum() / size, counts[list(SYMBOLS)].sum() / size,
            counts[124] / size, math.log(n / len(lines)), len(set(lines)) / len(lines), worst]


def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c) for c in rows.T)], ["id", "row", *STATISTICS])


Rule = tuple[tuple[int, float, float], ...]


def tree_rules(node, bounds: dict[int, tuple[float, float]]) -> Iterator[Rule]:
    """The path to every node below ``node`` as a conjunction of (statistic, above, at most)."""
    if bounds:
        yield tuple((i, *b) for i, b in sorted(bounds.items()))
    if node.getClass().getSimpleName() == "InternalNode":
        i, at = node.split().featureIndex(), node.split().threshold()
        low, high = bounds.get(i, (-math.inf, math.inf))
        yield from tree_rules(node.leftChild(), bounds | {i: (low, min(high, at))})
        yield from tree_rules(node.rightChild(), bounds | {i: (max(low, at), high)})


def rule_column(rule: Rule) -> Column:
    parts = [F.col(STATISTICS[i]) > low for i, low, _ in rule if low > -math.inf]
    parts += [F.col(STATISTICS[i]) <= high for i, _, high in rule if high < math.inf]
    return reduce(lambda a, b: a & b, parts).cast("double")


def learn_rules(sample: DataFrame, trees: int, depth: int, penalty: float) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules of a lasso logistic regression; few of the trees' rules keep a weight."""
    vectors = sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.5, featureSubsetStrategy="onethird",
                                    seed=7).fit(vectors)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"), {})})
    if not rules:
        share = sample.agg(F.avg("label")).first()[0]
        return math.log((share + 1e-6) / (1 - share + 1e-6)), []
    hits = stored(sample.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features")), "rule-hits")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(hits)
    return lasso.intercept, [(w, r) for w, r in zip(lasso.coefficients.toArray().tolist(), rules, strict=True) if w]


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Score how likely each document is of good quality (label 1), from statistics of its whole text.

    The paths of a random forest become rules, a lasso picks and weighs the useful ones, and their sum is compiled
    into one column expression over the statistics.  It learns from about ``sample_rows`` labelled documents at
    most, and never from those whose id, as text, has a CRC-32 divisible by 5: ``held_out`` marks these for tests.
    The other options are those of ``score_rows``.

    Returns one row for each input row: the id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on).  A null text counts as empty and is scored like any other.  Null labels are ignored.  Without
    any labels to learn from, every score is 0.5; if all are equal, scores are near that label.  Repeated rows get
    equal scores, and a null id is not held out.  An empty table of documents gives an empty result."""
    return score_rows(docs, labels, id_col, text_col, **options).drop("row")


def score_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "quality", sample_rows: int = 20_000, threshold: float = 0.3, trees: int = 20,
               depth: int = 4, penalty: float = 0.001) -> DataFrame:
    """The scores of all documents, each with its ``row`` key."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    facts = stored(by_batch(rows, describe, "id long, row long, " + ", ".join(f"{s} double" for s in STATISTICS)), "statistics")
    fold = F.crc32(F.col("id").cast("string").cast("binary")) % 5
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label"))
    known = stored(facts.join(known, "id").filter(fold != 0).drop("id", "row").withColumn("at", F.xxhash64(*STATISTICS)), "labelled")
    count = known.count()
    share = min(1.0, sample_rows / max(1, count))
    sample = known.filter(F.col("at") <= int((2 * share - 1) * (2 ** 63 - 1))) if share < 1 else known
    intercept, rules = learn_rules(stored(sample, "sample"), trees, depth, penalty) if count else (0.0, [])
    total = reduce(lambda a, b: a + b, [F.lit(w) * rule_column(r) for w, r in rules], F.lit(float(intercept)))
    score = 1 / (1 + F.exp(-total))
    scored = facts.select(F.col("id").alias(id_col), "row", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose predicted quality is 0.

    Each row is judged by its own text, whatever its id: null and repeated ids make no difference."""
    poor = score_rows(docs, labels, id_col, text_col, **options).filter("predicted = 0").select("row").distinct()
    return docs.join(poor, row_key(id_col, text_col) == poor["row"], "left_anti")
