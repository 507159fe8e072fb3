"""Pack documents into training sequences of equal capacity, each document where it leaves the least room.

Two documents of one source, or of one group of copies, never share a sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.llm.common import WORD_PATTERN, arrow_map, text_or_empty

#: Words that a sequence holds.
CAPACITY = 2048
#: Mean number of pieces that are packed together in one task.
GROUP_ROWS = 20_000


class Bins:
    """Open sequences by room left; those with equal room are held together by the set of sources in them."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.rooms: list[int] = []
        self.by_room: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(dict)

    def _put(self, room: int, sources: int, number: int, clusters: int) -> None:
        if not self.by_room[room]:
            insort(self.rooms, room)
        self.by_room[room].setdefault(sources, []).append((number, clusters))

    def place(self, length: int, source: int, cluster: int, copies: int) -> list[tuple[int, int]]:
        """The (sequence, start) of each of `copies` pieces that are alike in length, source and cluster.

        Such pieces conflict with each other, so one walk from the tightest fit upwards serves them all.
        """
        found: list[tuple[int, int, int, int]] = []
        for room in self.rooms[bisect_left(self.rooms, length) :]:
            held = self.by_room[room]
            for sources in list(held):
                if len(found) == copies:
                    break
                if sources & source:
                    continue
                left = []
                for number, clusters in held[sources]:
                    if len(found) < copies and not clusters & cluster:
                        found.append((room, sources, number, clusters))
                    else:
                        left.append((number, clusters))
                if left:
                    held[sources] = left
                else:
                    del held[sources]
            if len(found) == copies:
                break
        for room in {f[0] for f in found if not self.by_room[f[0]]}:
            self.rooms.pop(bisect_left(self.rooms, room))
        while len(found) < copies:
            found.append((self.capacity, 0, self.count, 0))
            self.count += 1
        for room, sources, number, clusters in found:
            self._put(room - length, sources | source, number, clusters | cluster)
        return [(number, self.capacity - room) for room, _, number, _ in found]


def pack(
    docs: DataFrame,
    length: Column | None = None,
    source: Column | None = None,
    cluster: Column | None = None,
    id_col: str = "doc_id",
    capacity: int = CAPACITY,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """One row for each piece of a document: `doc_id`, `piece`, `n_words`, `sequence` and `start` in that sequence.

    A document longer than `capacity` is cut into full pieces and a rest. Pieces are dealt at random into groups of
    about `group_rows`; each group is packed in one task, longest pieces first, into the fullest sequence that has room
    and no piece of the same source or cluster. By default a length is the number of words, and documents are in one
    cluster if their texts are equal apart from letter case and white space. Null sources, and null clusters, count as
    one value. A document without words is a piece of length 0 without a sequence. Every row of `docs` is packed,
    repeated ones too; an empty table gives an empty result, and other columns play no part.
    """
    text = text_or_empty()
    length = F.regexp_count(text, F.lit(WORD_PATTERN)) if length is None else length
    source = F.col("source") if source is None else source
    cluster = F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")))) if cluster is None else cluster
    sized = docs.select(
        F.col(id_col).alias("doc_id"), length.cast("long").alias("length"), F.xxhash64(source).alias("source"), F.xxhash64(cluster).alias("cluster")
    )
    last = F.expr(f"greatest((length - 1) div {capacity}, 0)")
    pieces = sized.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        "doc_id", "piece", F.least(F.col("length") - F.col("piece") * capacity, F.lit(capacity)).alias("n_words"), "source", "cluster"
    )
    groups = max(1, -(-(sized.agg(F.sum(last + 1)).first()[0] or 0) // group_rows))

    def pack_group(batches):
        rows = pa.Table.from_batches(batches).to_pydict() if (batches := list(batches)) else None
        if not rows or not rows["doc_id"]:
            return
        seen = Counter(rows["cluster"])
        source_bit = {v: 1 << i for i, v in enumerate(dict.fromkeys(rows["source"]))}
        cluster_bit = {v: 1 << i for i, v in enumerate(v for v, n in seen.items() if n > 1)}  # a lone piece has no conflicts
        first = TaskContext.get().partitionId() << 32
        # The id and piece make the order, and so the result, the same when a task runs again.
        place = lambda i: (rows["doc_id"][i] is not None, rows["doc_id"][i], rows["piece"][i])
        order = sorted(range(len(rows["doc_id"])), key=lambda i: (-rows["n_words"][i], rows["cluster"][i], rows["source"][i], *place(i)))
        alike = lambda i: (rows["n_words"][i], rows["cluster"][i], rows["source"][i])
        bins, sequence, start = Bins(capacity), [None] * len(order), [None] * len(order)
        for (n_words, cluster, source), same in groupby(order, alike):
            same = list(same)
            if n_words > 0:
                for i, (number, at) in zip(same, bins.place(n_words, source_bit[source], cluster_bit.get(cluster, 0), len(same)), strict=True):
                    sequence[i], start[i] = first + number, at
        yield {"doc_id": rows["doc_id"], "piece": rows["piece"], "n_words": rows["n_words"], "sequence": sequence, "start": start}

    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "cluster"))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return arrow_map(dealt, pack_group, f"doc_id {id_type}, piece long, n_words long, sequence long, start long")
