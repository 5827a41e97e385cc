"""Jobs over a folder of corpus tables; each takes (spark, data_dir) and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.decontamination import contamination
from geoweave.llm.exact_dedup import exact_duplicates
from geoweave.llm.fill_middle import fill_in_middle, restored
from geoweave.llm.line_dedup import repeated_lines
from geoweave.llm.packing import pack
from geoweave.llm.personal_data import find_personal_data
from geoweave.llm.quality import quality_scores
from geoweave.llm.secrets import find_secrets
from geoweave.llm.simhash import near_duplicates
from geoweave.llm.suffix_dedup import repeated_passages
from geoweave.llm.warc import read_archives, write_archives
from geoweave.session import read_layer


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one to keep of each."""
    return exact_duplicates(read_layer(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and the near-duplicate group of each."""
    return near_duplicates(read_layer(spark, data_dir, "documents"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1,024 tokens, with equal shares of all sources."""
    return pack(read_layer(spark, data_dir, "documents"), targets="even")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data lies in every document."""
    return find_personal_data(read_layer(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items."""
    found = contamination(read_layer(spark, data_dir, "documents"), read_layer(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", "spans")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled four fifths of them."""
    return quality_scores(read_layer(spark, data_dir, "documents"), read_layer(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document holds already."""
    return repeated_lines(read_layer(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets lie in every document."""
    return find_secrets(read_layer(spark, data_dir, "documents"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written as WARC archives and read back."""
    archives, folder = write_archives(read_layer(spark, data_dir, "pages"))
    return read_archives(archives, folder, keep_payload=False).drop("payload")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is made of 200-byte strings that also occur elsewhere."""
    return repeated_passages(read_layer(spark, data_dir, "documents"))


def fill_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the new text and of the one restored from it."""
    found = fill_in_middle(read_layer(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
