"""Personal data in texts: known formats, and identifiers that only their context gives away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import lookup, stored
from geoweave.llm.spans import all_spans, listed

LOCAL = "A-Za-z0-9._%+-"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


#: Patterns start where a run of their characters starts or the last match ended, so long runs are read only once.
KINDS = {
    "email": (rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
           lambda m: F.forall(F.split(m, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))),
    "card": (r"[0-9](?:[\x20-]?[0-9])++",
             lambda m: F.when(F.length(digits(m)).between(12, 19), passes_luhn(digits(m))).otherwise(False)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
}
#: A word and the token after it that holds a digit; such tokens may be identifiers.
CANDIDATE = r"(?<!\S)[^\s0-9]++[\x20\t]++[^\s0-9]*+[0-9]\S*+"


def score_patterns(candidates: DataFrame, uses: DataFrame, rounds: int) -> DataFrame:
    """Confidence of each pattern, a word before the identifier, from its share of uses that hold a likely one.

    Patterns and values form a graph.  Values of known formats count fully; every other value is as likely as its
    best pattern, and raises the other patterns that it is seen with in the next round."""
    seen = lookup(candidates, uses, "pattern").filter("uses IS NOT NULL")
    seeds = seen.groupBy("pattern", "value", "uses").agg(F.count("*").alias("times"), F.max("known").alias("likely"))
    graph = stored(seeds.withColumn("likely", F.col("likely").cast("double")), "pattern-graph")
    edges = graph
    for _ in range(rounds):
        patterns = edges.groupBy("pattern").agg((F.sum(F.col("times") * F.col("likely")) / F.first("uses")).alias("score"))
        best = lookup(graph, patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
        edges = stored(lookup(graph, best, "value").withColumn("likely", F.greatest("likely", "best")), "pattern-graph")
    return edges.groupBy("pattern").agg((F.sum(F.col("times") * F.col("likely")) / F.first("uses")).alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_score: float = 0.5,
                       least_support: int = 5, rounds: int = 3) -> DataFrame:
    """Find personal data in every text, in column functions and joins alone.

    E-mail and IP addresses, payment cards and phone numbers are known by their format.  They are also the seeds of
    a bootstrap: the word before a seed becomes a pattern, patterns are scored over the whole corpus, and other
    tokens with at least four digits that follow a pattern of ``least_score`` or more are added as kind ``context``.
    A pattern needs ``least_support`` candidates, however large the corpus is.

    Returns one row for each input row: the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (a
    digest of the spans of known format) and ``spans``, all of them as kind:start:end in code points.

    A null text is empty, without spans.  Rows that repeat an id each get their own result."""
    kinds = KINDS | {"context": (CANDIDATE, lambda m: F.length(digits(m)) >= 1)}
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = all_spans(texts, "text", kinds).withColumn("base", F.array_sort(F.concat(*KINDS)))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "id", "base", F.col("context").alias("near"),
                                *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS)), "personal-data")

    each = found.select("row", "base", F.explode("near").alias("c"))
    pattern = F.lower(F.regexp_extract("c.value", r"^(\S+)", 1))
    token = F.regexp_extract("c.value", r"(\S+)$", 1)
    inner = F.regexp_replace(token, "^[^A-Za-z0-9+(]+", "")
    value = F.regexp_replace(inner, "[^A-Za-z0-9)]+$", "")
    start = F.col("c.end") - F.length(inner)
    each = each.select("row", "base", pattern.alias("pattern"), value.alias("value"), start.alias("start"),
                       (start + F.length(value)).alias("end"))
    touches = F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    each = each.select("row", "pattern", "value", "start", "end", touches.alias("known")).filter(
        F.col("known") | (F.length(digits(F.col("value"))) >= 4))
    candidates = stored(each, "candidates")

    words = stored(candidates.groupBy("pattern").count().filter(F.col("count") >= least_support).select("pattern"), "patterns")
    uses = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("uses"))
    uses = stored(uses.join(words, "pattern", "left_semi"), "pattern-uses")
    sure = stored(score_patterns(candidates, uses, rounds).filter(F.col("score") >= least_score), "sure-patterns")
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), F.lit("context").alias("kind"), "end", "value")
    more = lookup(candidates.filter("NOT known"), sure, "pattern").filter("score IS NOT NULL").groupBy("row").agg(F.collect_list(span).alias("more"))
    both = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return found.join(more, "row", "left").select(
        F.col("id").alias(id_col), *(f"n_{k}" for k in KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(both).alias("spans"))
