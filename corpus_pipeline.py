"""From raw documents to training sequences: five stages, each working on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoweave.llm.decontamination import drop_contaminated
from geoweave.llm.exact_dedup import drop_exact_duplicates
from geoweave.llm.frames import stored
from geoweave.llm.packing import pack
from geoweave.llm.quality import drop_poor
from geoweave.llm.simhash import drop_near_duplicates
from geoweave.session import read_layer


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    return drop_poor(docs, read_layer(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each near-duplicate group: three-word shingles, fingerprints linked at two bits or fewer."""
    return drop_near_duplicates(docs, words=3, distance=2)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_layer(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens, with equal shares of the sources that aren't used up."""
    return pack(docs, targets="even", keep_tokens=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_one_of_similar),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; what a stage keeps is stored before the next one starts.

    Null and repeated ids are allowed, as each row is judged by its own text.  Null texts count as empty.  Rows equal
    in id and text are exact copies, of which one stays.  Without documents there are no sequences."""
    docs = read_layer(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
