"""Periodic runs against a search of every period, on made-up texts."""

import random

import numpy as np
import pytest

from geoweave.llm.periodic_runs import all_runs, periodic_runs
from geoweave.llm.suffix_tree import Extensions

R = random.Random(7)


def words_with_runs(size, kinds):
    words = [R.randint(1, kinds) for _ in range(size)]
    for _ in range(R.randint(0, 2) if size else 0):
        period, start = R.randint(1, 12), R.randrange(size)
        for i in range(start + period, R.randint(start, size)):
            words[i] = words[i - period]
    return words


def every_period(words, least, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                whole = any(period % p == 0 and s <= start and s + n >= start + length for s, n, p in found)
                if length >= max(least, repeats * period) and not whole:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least, repeats", [(24, 3), (2, 2), (6, 2), (9, 3), (12, 4)])
def test_runs(least, repeats):
    for _ in range(500):
        words = words_with_runs(R.randint(0, 90), R.randint(1, 4))
        assert all_runs(np.array(words, np.int64), least, repeats) == every_period(words, least, repeats)


def test_common_extensions():
    for _ in range(100):
        words = words_with_runs(R.randint(1, 40), 3)
        places = [(a, b) for a in range(len(words) + 1) for b in range(len(words) + 1) if a != b]
        common = Extensions(words).common(*np.array(places).T)
        for (a, b), n in zip(places, common.tolist(), strict=True):
            assert words[a:a + n] == words[b:b + n] and (max(a, b) + n == len(words) or words[a + n] != words[b + n])


def test_texts_collapse_to_the_first_period(spark):
    tune = [f"tune{i}" for i in range(10)]
    texts = [None, "", " \t ", "once " * 23, "once\n" * 24, " ".join(["start", *tune * 3, "end"]), " ".join(["start", *(tune * 3)[:29], "end"]),
             " ".join(["é"] * 24 + tune * 4), " ".join(map(str, range(30_000))), "la " * 40_000, "once " * 24]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "la " * 30, "x"), (4, "no run", "x")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = next(t or "" for i, t, _ in rows if i == r.doc_id and (i != 4 or ("run" in t) == (r.n_words == 2)))
        words = text.split()
        runs = [tuple(x) for x in r.runs]
        if len(words) < 1000:
            assert runs == every_period(words, 24, 3)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (r.n_words, r.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    by_id = {r.doc_id: r for r in found if r.n_words != 2}
    assert by_id[5].collapsed == " ".join(["start", *tune, "end"]) and by_id[9].collapsed == "la" and not by_id[3].runs + by_id[6].runs + by_id[8].runs


def test_an_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
