"""Find documents with equal texts, treating texts with very many copies apart from the rest.

A text may make up a large part of a corpus. Such frequent texts are found first, by a small summary of frequent
digests for each partition. Their exact counts are then broadcast, and their copies are resolved where they are read,
without a shuffle. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import arrow_map, stored, text_or_empty

#: Digests that a summary holds. Every digest with more than a 1/256 share of the rows is found.
SUMMARY_SIZE = 256


def frequent_digests(digests: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """At most `size` digests, among them each one that more than a 1/(size + 1) share of the rows have.

    Each partition keeps a Misra-Gries summary: a new digest takes a free counter, and where none is free all counters
    are lowered. The summaries are added up and lowered once more, to the same size.
    """

    def summarise(batches):
        counters: Counter[str] = Counter()
        for batch in batches:
            counters.update(batch.column(0).to_pylist())
            if len(counters) > size:
                lowered = counters.most_common(size + 1)[-1][1]
                counters = Counter({k: n - lowered for k, n in counters.items() if n > lowered})
        yield {"text_sha256": list(counters), "seen": list(counters.values())}

    parts = arrow_map(digests.select("text_sha256"), summarise, "text_sha256 string, seen long")
    totals = parts.groupBy("text_sha256").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen")).limit(size + 1).collect()
    lowered = totals[size]["seen"] if len(totals) > size else 0
    return digests.sparkSession.createDataFrame([(r["text_sha256"],) for r in totals if r["seen"] > lowered], "text_sha256 string")


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(text_or_empty(text_col), 256).alias("text_sha256"))


def _winners(digests: DataFrame, size: int) -> DataFrame:
    """The exact group of each frequent digest: at most `size` rows."""
    return _groups(digests.join(F.broadcast(frequent_digests(digests, size)), "text_sha256"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SUMMARY_SIZE) -> DataFrame:
    """For each document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when all their characters are. Of each group of equal texts, the row with the largest id is kept.
    A null text counts as empty, and a null id as smaller than any other. Of rows that are equal in both id and text,
    exactly one is kept. An empty table gives an empty result; other columns play no part.
    """
    digests = stored(_digests(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "text-digests")
    winners = stored(_winners(digests, size), "frequent-texts")
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    rest = marked.where("group_size IS NULL").select("text_sha256", "doc_id", "row")
    resolved = marked.where("group_size IS NOT NULL").unionByName(rest.join(_groups(rest), "text_sha256"))
    return resolved.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SUMMARY_SIZE) -> DataFrame:
    """`docs` with one row for each text, that with the largest id; all columns stay.

    Copies of frequent texts are dropped where they are read. Nulls and ties are treated as in `copy_groups`.
    """
    digests = stored(_digests(docs, id_col, text_col).withColumn("row", F.lit(0)), "text-digests")
    winners = F.broadcast(_winners(digests, size).select("text_sha256", F.col("keep.doc_id").alias("keep_id"), F.lit(True).alias("frequent")))
    rows = docs.select(F.struct("*").alias("doc"), F.struct(F.col(id_col)).alias("id"), F.sha2(text_or_empty(text_col), 256).alias("text_sha256"))
    left = rows.join(winners, "text_sha256", "left").where(F.col("frequent").isNull() | F.col(f"id.{id_col}").eqNullSafe(F.col("keep_id")))
    return left.groupBy("text_sha256").agg(F.max_by("doc", "id").alias("doc")).select("doc.*")
