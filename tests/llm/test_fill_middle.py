"""Fill-in-the-middle texts against a plain version, and back again."""

import hashlib
import re

import pytest

from geoweave.llm.fill_middle import arrange, as_marks, fill_in_middle, restore, restored

TEXTS = [None, "", "word", "é", "two words", "a" * 5000, "日本語 text, with\nlines  ", "ends in <", "holds <S> itself", "x<P", "<" * 9,
         *(f"{'lorem ipsum, ' * (i % 9)}{i} dolor é{i}" for i in range(150)), "same text", "same text", "long one. " * 300_000]


def plain_version(id_, text):
    """(n, form, prefix, middle, output) by string functions alone."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{id_}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1), (3, "other text of the same id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    expected = [(i, *plain_version("" if i is None else i, t or ""), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_every_cut_restores():
    marks = as_marks(("<P>", "<S>", "<M>"))
    for text in (b"ab<", b"<S<M", b">P>"):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                for form in ("psm", "spm"):
                    assert restore(bytes(arrange(text, a, b, form, marks)), form, marks) == text


def test_sentinels_that_overlap_are_refused():
    for sentinels in (("aa", "b", "c"), ("<p>", "><", "m"), ("", "b", "c"), ("p", "p", "m")):
        with pytest.raises(ValueError):
            as_marks(sentinels)


def test_an_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
