"""What the filtering steps keep of rows with null, shared and repeated ids, and texts that once ended a job."""

import random
import re

import pytest

import corpus_pipeline
from geoweave.llm.decontamination import drop_contaminated
from geoweave.llm.exact_dedup import drop_exact_duplicates
from geoweave.llm.line_dedup import repeated_lines
from geoweave.llm.packing import pack
from geoweave.llm.quality import drop_poor
from geoweave.llm.simhash import drop_near_duplicates
from geoweave.llm.tokens import encoder, read_tokenizer

R = random.Random(11)
NAMES = "doc_id long, text string, _digest string, _id long, row string, id int"


def prose(n):
    return " ".join("".join(R.choices("abcdefgh", k=R.randint(1, 8))) for _ in range(n)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, "d", 5, "r", None) for i, t in rows], NAMES).repartition(3)


def kept(docs):
    assert docs.columns == re.findall(r"(\w+) \w+(?:,|$)", NAMES)
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_contaminated_rows_go_by_their_text(spark):
    item, clean = prose(12), [prose(20) for _ in range(3)]
    rows = [(None, item), (None, clean[0]), (1, f"{clean[1]} {item}"), (1, clean[1]), (2, clean[2]), (2, clean[2]), (3, None), (4, "")]
    found = drop_contaminated(table(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept(found) == sorted((r for r in rows if item not in (r[1] or "")), key=repr)


def test_poor_rows_go_by_their_text(spark):
    good, bad = [prose(60) for _ in range(300)], ["!! ## " * R.randint(20, 60) for _ in range(300)]
    rows = [*enumerate(good + bad), (None, prose(60)), (None, "!! ## " * 70), (7, "!! ## " * 80), (450, prose(60))]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600) if i not in (7, 450)], "doc_id long, quality int")
    assert kept(drop_poor(table(spark, rows), labels)) == sorted((r for r in rows if "!!" not in r[1]), key=repr)


def test_one_row_stays_of_each_near_duplicate_group(spark):
    a, b, c, d, e = (prose(300) for _ in range(5))
    rows = [(None, a), (None, a + " x"), (5, b), (5, b + " x"), (None, b), (6, c), (7, c + " x"), (5, d), (9, e), (9, e)]
    left = kept(drop_near_duplicates(table(spark, rows), distance=3))
    assert [r for r in left if r[1][:50] == a[:50]] in ([(None, a)], [(None, a + " x")])
    assert [r for r in left if r[1][:50] == b[:50]] in ([(5, b)], [(5, b + " x")])
    assert [r for r in left if r[1][:50] not in (a[:50], b[:50])] == sorted([(6, c), (5, d), (9, e), (9, e)], key=repr)


def test_exact_copies_and_a_clashing_column(spark):
    found = kept(drop_exact_duplicates(table(spark, [(None, "x"), (1, "x"), (1, "x"), (1, "y"), (2, None), (3, "")])))
    assert found == [(1, "x"), (1, "y"), (3, "")]


def test_single_headings_between_blank_lines_stay(spark):
    texts = {i: f"own {i}\n\nHeading\n\nother {i}" for i in range(5)} | {9: "first\n\nsecond\nend", 10: "more\nfirst\n\nsecond\nlast"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeated_lines(rows).collect()}
    assert found == texts | {10: "more\nlast"}


@pytest.mark.parametrize("blank", [" ", "\n", "\t \n"])
def test_a_million_blanks_are_packed(spark, blank):
    from tokenizers import Tokenizer

    text = f"before{blank * (1_100_000 // len(blank))}after"
    expected = Tokenizer.from_str(read_tokenizer()).encode(text, add_special_tokens=False).ids
    assert encoder(read_tokenizer())(text).tolist() == expected
    pieces = pack(spark.createDataFrame([(1, text, "a"), (2, "word", "a")], "doc_id long, text string, source string")).collect()
    assert sum(p.length for p in pieces if p.doc_id == 1) == len(expected) + 1


def test_the_pipeline_takes_odd_and_empty_tables(spark, tmp_path):
    texts = [prose(80) for _ in range(40)] + [" " * 1_100_000 + prose(50), None, "", prose(50)]
    rows = [(i if i % 9 else None, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("1", prose(12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
