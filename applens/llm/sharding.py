"""Place documents on shards by a lookup table that changes little when shards come or go."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime, and over 100 for each of the default shards.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], table_size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number of every slot.

    Each shard prefers the slots in an order of its own, given by an offset and a step drawn from its name. The shards
    take turns: each claims its most preferred slot that is still free. As the table size is prime, every order visits
    all slots, and shards get equal numbers of slots to within one.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    if table_size < len(shards) or table_size < 2 or any(table_size % k == 0 for k in range(2, int(table_size**0.5) + 1)):
        raise ValueError("table_size must be a prime no smaller than the number of shards")
    drawn = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % table_size for d in drawn]
    step = [int.from_bytes(d[8:16], "big") % (table_size - 1) + 1 for d in drawn]
    table, free = np.full(table_size, -1, np.int32), table_size
    while free:
        for shard in range(min(len(shards), free)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % table_size
            table[at[shard]] = shard
            free -= 1
    return table


def place(docs: DataFrame, shards: list[str], id_col: str = "doc_id", text_col: str = "text", table_size: int = TABLE_SIZE) -> DataFrame:
    """For each document: `doc_id`, its `slot` in the lookup table and the name of its `shard`.

    A document's slot is drawn from its id alone, or from its text where the id is null, so that such rows spread too.
    Rows that are equal in both go to the same shard. Only the table, of a fixed size, is broadcast; no row is
    shuffled. An empty table gives an empty result; other columns play no part.
    """
    table = lookup_table(shards, table_size).tolist()
    slots = docs.sparkSession.createDataFrame([(slot, shards[shard]) for slot, shard in enumerate(table)], "slot long, shard string")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    placed = docs.select(F.col(id_col).alias("doc_id"), F.pmod(key, F.lit(table_size)).alias("slot"))
    return placed.join(F.broadcast(slots), "slot").select("doc_id", "slot", "shard")
