"""Fingerprints against a plain version of the vote, and block tables against a comparison of all pairs."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from geoweave.llm.fingerprints import as_digits, fingerprint, likeness, simhash, with_near_counts

R = random.Random(5)


def plain_vote(text):
    votes = [0] * 64
    for word, n in Counter(text.lower().encode().split()).items():
        for bit in range(64):
            votes[bit] += len(word) * len(f"{n:b}") * (1 if xxhash.xxh3_64_intdigest(word) >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def test_fingerprints(spark):
    texts = [None, "", " \n", "one", "One", "é ü", "word " * 3000, *(" ".join(R.choices("abcdefgh", k=R.randint(1, 60))) for _ in range(60)),
             " ".join(f"w{i}" for i in range(120_000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").repartition(4)
    found = {r.id: r.f for r in docs.select("id", as_digits(fingerprint(F.col("text"))).alias("f")).collect()}
    assert found == {i: f"{plain_vote(t or ''):016x}" for i, t in enumerate(texts)}
    assert found[0] == "0" * 16 and found[3] == found[4]


def test_edited_texts_stay_alike(spark):
    words = ["".join(R.choices("abcdefghij", k=R.randint(2, 9))) for _ in range(2000)]
    texts = [R.choices(words, k=200) for _ in range(50)]
    rows = [(" ".join(t), " ".join(t[:130] + o[:70]), " ".join(o)) for t, o in zip(texts, texts[1:], strict=False)]
    prints = spark.createDataFrame(rows, "a string, b string, c string").select(*(fingerprint(F.col(c)).alias(c) for c in "abc"))
    for r in prints.select(likeness(F.col("a"), F.col("b")).alias("edited"), likeness(F.col("a"), F.col("c")).alias("other")).collect():
        assert r.other < r.edited < 1


@pytest.mark.parametrize("radius, long_list", [(3, 1 << 16), (3, 4), (1, 1 << 16), (5, 1 << 16)])
def test_all_fingerprints_within_the_radius_are_counted(spark, radius, long_list):
    centres = [R.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints = [c ^ sum({1 << R.randrange(64) for _ in range(R.randint(0, 4))}) for c in centres for _ in range(25)] + [centres[0]] * 40
    rows = [(i, p - (p >> 63 << 64), "x") for i, p in enumerate(prints)] + [(None, None, "x")]
    table = spark.createDataFrame(rows, "id long, fingerprint long, near string").cache()
    found = {r.id: r.n_near for r in with_near_counts(table, radius=radius, long_list=long_list).collect()}
    assert found.pop(None) is None
    assert found == {i: sum((p ^ q).bit_count() <= radius for q in prints) - 1 for i, p in enumerate(prints)}


def test_an_empty_table(spark):
    assert with_near_counts(spark.createDataFrame([], "fingerprint long")).count() == 0
    assert simhash(b"") == 0
