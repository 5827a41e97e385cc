"""Approximate name lookup against a comparison of all pairs."""

import random

import pytest

from geoweave.operators.fuzzy import similar_names

R = random.Random(3)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_all_close_pairs_are_found(spark, most):
    typed, names = ({"".join(R.choices("abé ", k=R.randint(0, 7))) for _ in range(120)} for _ in range(2))
    found = similar_names(spark.createDataFrame([(t,) for t in typed], "typed string"), spark.createDataFrame([(n,) for n in names], "name string"),
                          "typed", "name", most).collect()
    expected = {(t, n, edits(t, n)) for t in typed for n in names if edits(t, n) <= most}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
