"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the stage before it left, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.llm import exact_copies, packing, passages, quality, simhash
from applens.llm.common import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents outside fixed limits, or that trees fitted to the labelled ones hold for bad."""
    model = quality.fit_labelled(docs, read_table(spark, sf_dir, "labels"))
    return quality.judge(docs, model).where("kept").select("doc.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with close fingerprints."""
    return simhash.drop_near_copies(docs, shingle=3, distance=2)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur elsewhere; other texts stay as they are."""
    left = passages.remove_passages(docs, length=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("doc.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*[new.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table `documents` in the folder `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
