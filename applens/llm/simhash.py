"""Find near copies of documents by 64-bit fingerprints that differ in few bits.

Fingerprints are cut into blocks. If two of them differ in at most two bits, all blocks but two are equal at least, so
they meet in a join on one of the choices of equal blocks; their distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.llm.common import arrow_map, row_key, stored, texts_of
from applens.llm.components import components

BITS = 64
#: Blocks of a fingerprint, and smaller blocks for those that too many fingerprints have in common.
BLOCKS, SMALL_BLOCKS = 4, 16
#: Fingerprints with equal blocks that are compared with each other directly.
CROWD = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit k is set if it is set in over half of the hashes of all runs of `shingle` words, repeated ones included.

    ASCII capitals count as small letters, and words end at ASCII white space. Fewer words are one run; none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """The `key` (see `row_key`) and `fingerprint` of each document, as a signed number; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            yield {"key": batch.column("key"), "fingerprint": [fingerprint(t, shingle) for t in texts_of(batch.column("text"))]}

    rows = docs.select(row_key().alias("key"), "text")
    return arrow_map(rows, run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def _without(blocks: int, distance: int, free: Column | None = None) -> Column:
    """An array of the fingerprint with each choice of `distance` blocks cleared, numbered by the choice.

    With `free`, a mask of bits, only choices of blocks within it count.
    """
    width = BITS // blocks
    masks = [sum(((1 << width) - 1) << (width * k) for k in chosen) for chosen in combinations(range(blocks), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(~m).cast("long")).alias("rest")) for m in signed])
    return keys if free is None else F.filter(keys, lambda k: k["mask"].bitwiseAND(F.bitwise_not(free)) == 0)


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs `a`, `b` of different fingerprints with at most `distance` differing bits.

    Only blocks that several fingerprints share go into the join. Where more than `CROWD` share them, the bits outside
    these blocks are cut into small blocks in the same way, which leaves at most 2 ** (4 * distance) fingerprints to
    compare with each other, however many near copies there are.
    """
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"distance must be less than {BLOCKS}")
    different = prints.select("fingerprint").distinct()
    blocks = stored(different.select("fingerprint", F.explode(_without(BLOCKS, distance)).alias("block")), "fingerprint-blocks")
    shared = blocks.groupBy("block").count().where("count > 1")
    met = blocks.join(shared, "block")
    few = met.where(f"count <= {CROWD}").select("fingerprint", "block")
    many = met.where(f"count > {CROWD}").select("fingerprint", F.explode(_without(SMALL_BLOCKS, distance, F.col("block.mask"))).alias("block"))
    ready = stored(few.unionByName(many), "shared-blocks")
    a, b = (ready.select("block", F.col("fingerprint").alias(x)) for x in "ab")
    return a.join(b, "block").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b").distinct()


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """For each document: its `key`, `fingerprint` as 16 hexadecimal digits, and `first`, the smallest key of its group.

    Documents are linked if their fingerprints differ in at most `distance` bits, and a group is all that links connect.
    A null text counts as empty; all empty texts have fingerprint 0. Keys order by id, nulls first. Rows that are equal
    in id and text have one key and the same result. An empty table gives an empty result; other columns play no part.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    roots = components(close_pairs(prints, distance)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = grouped.groupBy("root").agg(F.min("key").alias("first"))
    return grouped.join(firsts, "root").select("key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "first")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """`docs` with the document of the smallest id from each group of near copies; all columns stay.

    Rows that are equal in both id and text stay or go together: drop exact copies first.
    """
    dropped = near_copies(docs, shingle, distance).where("key <> first").select("key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return rows.join(dropped, "key", "left_anti").select("doc.*")
