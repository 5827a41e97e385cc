"""Mixture of sources in packed sequences."""

from collections import defaultdict

from pyspark.sql import functions as F

from geoweave.llm import packing


def shares_by_window(pieces, tokens):
    """The tokens of each source in each window of so many tokens."""
    found = defaultdict(lambda: defaultdict(int))
    for r in pieces.collect():
        found[(r.sequence_id * 1024 + r.offset) // tokens][r.queue] += r.length
    return [dict(v) for _, v in sorted(found.items())]


def many_documents(spark, sizes):
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, i int").repartition(4)
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "source", F.repeat(F.lit("some words "), 100).alias("text"))


def test_equal_shares_until_a_source_runs_out(spark):
    docs = many_documents(spark, {"big": 900, "b": 300, "c": 100})
    windows = shares_by_window(packing.pack(docs, targets="even", window_sequences=4), 4096)
    for window in windows[:10]:
        assert max(window.values()) - min(window.values()) <= 2 and len(window) == 3
    assert set(windows[-2]) == {"big"}


def test_sources_beyond_the_largest_follow(spark, monkeypatch):
    monkeypatch.setattr(packing, "MOST_TARGETS", 2)
    docs = many_documents(spark, {"big": 90, "b": 80, "c": 40, "d": 20})
    pieces = packing.pack(docs, targets="even", window_sequences=1).cache()
    places = sorted((r.sequence_id * 1024 + r.offset, r.length, r.queue) for r in pieces.collect())
    assert all(a + n == b for (a, n, _), (b, _, _) in zip(places, places[1:], strict=False))
    first = next(i for i, p in enumerate(places) if p[2] in "cd")
    assert {p[2] for p in places[first:]} == {"c", "d"}
    assert pieces.select("doc_id").distinct().count() == 230
