"""One job for each training-data operator, over the whole table it is made for: `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.llm import byte_pairs, chat, exact_copies, lines, middles, negatives, packing, passages, pseudo_likelihood, quality
from applens.llm import sharding, simhash, strings
from applens.llm.common import read_table

#: Shards that documents are placed on.
SHARDS = [f"shard-{k:03d}" for k in range(256)]


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Formats conversations as training windows, and shows by counts and digests what can be read back from them."""
    return chat.conversation_digests(chat.format_windows(conversations))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document, and whether fixed limits and the trees fitted to `labels` let it pass."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.judge(docs, quality.fit_labelled(docs, read_table(spark, tables_dir, "labels")))
    return judged.select("doc.doc_id", *quality.COUNTS, "base_failed", "score", "kept")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts each document's words from both sides."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = pseudo_likelihood.count_words(docs)
    scored = pseudo_likelihood.score(docs, words, pseudo_likelihood.train(docs, words), columns=("doc_id",))
    return scored.select("doc.doc_id", "n_words", "log_likelihood", "mean_log_likelihood")


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(read_table(spark, tables_dir, "documents"), SHARDS)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = passages.remove_passages(docs, length=35)
    return left.select("doc.doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document is in, and which document stays."""
    return exact_copies.copy_groups(read_table(spark, tables_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them.

    `ranks_path` names the rank file; by default it is the one for many languages in the folder TOKENIZER_DIR.
    """
    ranks = byte_pairs.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode(docs, ranks).select("doc.doc_id", "ids")
    return byte_pairs.decode(encoded, ranks).select(
        "doc.doc_id",
        F.size("doc.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("doc.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id that links of close fingerprints reach from it."""
    groups = simhash.near_copies(read_table(spark, tables_dir, "documents"), shingle=3, distance=2)
    return groups.select(F.col("key.id").alias("doc_id"), "fingerprint", F.col("first.id").alias("component_id"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence that each piece of each document is packed into."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes or more that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = strings.remove_strings(docs, length=400)
    return left.select("doc.doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document with its middle moved to the end, and of the text put together again from that."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return middles.fill_in_middle(docs).select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(middles.restored(), 256).alias("restored_sha256"),
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """The hardest negatives for every hundredth vector and each of its positives."""
    found = negatives.hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that five documents or more hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
