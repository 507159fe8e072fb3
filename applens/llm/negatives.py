"""Find hard negatives: vectors of another label that are close to an anchor, but not as close as its positives.

Vectors lie in cover trees: every node has a centre and the distance within which all its vectors lie, and the nodes
below it cover the same vectors with smaller distances. One more component gives all vectors of a tree the same norm. The
inner product with an anchor then depends only on the distance to it, so a node's centre and radius bound the scores in it.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applens.llm.common import arrow_map, stored

#: Vectors that a page, the lowest kind of node, holds at most, and nodes that lie directly below another at most.
PAGE, FAN_OUT = 4096, 256
#: Numbers in the vectors of one tree: at most so many, and no fewer if that would leave cores idle.
MOST_NUMBERS, LEAST_NUMBERS = 1 << 24, 1 << 18
#: Anchors and windows that descend a tree together.
TOGETHER = 256
#: The square of a vector's norm stays below this, so that every score is a whole number of 63 bits.
NORM_LIMIT = 2.0**62


def scores(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """All inner products of two sets of whole vectors, exact because no partial sum exceeds `bound`."""
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class Best:
    """The highest scores found so far for each of a block of windows; ties go to the smaller id."""

    def __init__(self, windows: int, size: int):
        self.size = size
        self.window, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(windows, -np.inf)

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        window, score, ids = np.append(self.window, window), np.append(self.score, score), np.append(self.id, ids)
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        top = place < self.size
        self.window, self.score, self.id = window[top], score[top], ids[top]
        last = place == self.size - 1
        self.least[window[last]] = score[last]


class CoverTree:
    """Labelled vectors of whole numbers, to be searched for the highest inner products within given windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors**2).sum(axis=1)
        self.square = float(squares.max())
        self.lift = np.sqrt(self.square - squares)
        self.order = np.arange(len(ids))
        self.nodes: list[tuple] = []  # centre, radius, first and last place in `order`, numbers of the nodes below
        self._node(int(np.argmax(squares)), 0, len(ids))
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes += self._split(node)

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        near = ((self.vectors[members] - self.vectors[centre]) ** 2).sum(axis=1)
        return np.sqrt(near + (self.lift[members] - self.lift[centre]) ** 2)

    def _node(self, centre: int, first: int, last: int) -> int:
        members = self.order[first:last]
        labels = self.labels[members]
        self.nodes.append((centre, self._distances(centre, members).max(), first, last, [], labels.min(), labels.max()))
        return len(self.nodes) - 1

    def _split(self, node: int) -> list[int]:
        """Covers a node's vectors by nodes of half its radius; returns those that can be split again.

        Where that takes too many nodes, as for vectors without clusters, they are put into pages by label.
        """
        centre, radius, first, last, below, *_ = self.nodes[node]
        if last - first <= PAGE // 32 or radius == 0 and last - first <= PAGE:
            return []
        members = self.order[first:last]
        owner, centres, left = np.full(len(members), -1), [centre], np.arange(len(members))
        while len(left) and radius > 0 and len(centres) <= FAN_OUT:
            covered = self._distances(centres[-1], members[left]) <= radius / 2
            owner[left[covered]] = len(centres) - 1
            left = left[~covered]
            if len(left):
                centres.append(int(members[left[0]]))
        if len(left):
            if len(members) <= PAGE:
                return []
            by_label = np.argsort(self.labels[members], kind="stable")
            self.order[first:last] = members[by_label]
            below += [self._node(centre, at, min(at + PAGE, last)) for at in range(first, last, PAGE)]
            return []
        order = np.argsort(owner, kind="stable")
        self.order[first:last] = members[order]
        ends = first + np.searchsorted(owner[order], np.arange(len(centres) + 1))
        below += [self._node(c, a, b) for c, a, b in zip(centres, ends[:-1].tolist(), ends[1:].tolist(), strict=True) if a < b]
        return list(below)

    def search(
        self, anchors: np.ndarray, anchor_ids: np.ndarray, labels: np.ndarray, same: bool, size: int, low: np.ndarray, high: np.ndarray
    ) -> Best:
        """For each anchor, its `size` best scores from `low` to `high` among other ids with the same (or another) label.

        The node with the highest possible score is opened first. It is left to those anchors for which it may still hold
        a score within the window that is high enough; at a page, their scores are computed one by one.
        """
        best = Best(len(anchors), size)
        squares = (anchors**2).sum(axis=1)
        total = squares + self.square
        slack = 1 + total * 1e-9
        norms = np.sqrt(squares.max() * self.square)

        def reach(nodes: list[int], asking: np.ndarray):
            """Lowest and highest possible score of each asking anchor in each node."""
            centres = self.vectors[[self.nodes[n][0] for n in nodes]]
            radius = np.array([self.nodes[n][1] for n in nodes])
            inner = scores(anchors[asking], centres, norms).astype(float)
            apart = np.sqrt(np.maximum(total[asking, None] - 2 * inner, 0))
            spare = slack[asking, None]
            return (total[asking, None] - (apart + radius) ** 2) / 2 - spare, (total[asking, None] - np.maximum(apart - radius, 0) ** 2) / 2 + spare

        def useful(node: int, asking: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            lowest, highest = self.nodes[node][5:]
            fits = (lowest <= labels[asking]) & (labels[asking] <= highest) if same else (lowest != highest) | (labels[asking] != lowest)
            return fits & (least <= high[asking]) & (most >= np.maximum(low[asking], best.least[asking]))

        everyone, number = np.arange(len(anchors)), count()
        least, most = reach([0], everyone)
        heap = [(0.0, next(number), 0, everyone, least[:, 0], most[:, 0])]
        while heap:
            _, _, node, asking, least, most = heapq.heappop(heap)
            asking = asking[useful(node, asking, least, most)]
            if not len(asking):
                continue
            _, _, first, last, below, *_ = self.nodes[node]
            if below:
                least, most = reach(below, asking)
                for k, child in enumerate(below):
                    mine = useful(child, asking, least[:, k], most[:, k])
                    if mine.any():
                        first_come = -np.minimum(most[mine, k], high[asking[mine]]).max()
                        heapq.heappush(heap, (first_come, next(number), child, asking[mine], least[mine, k], most[mine, k]))
                continue
            members = self.order[first:last]
            found = scores(anchors[asking], self.vectors[members], norms)
            equal = self.labels[members] == labels[asking, None]
            fits = (equal if same else ~equal) & (self.ids[members] != anchor_ids[asking, None])
            fits &= (found >= np.maximum(low[asking], best.least[asking])[:, None]) & (found <= high[asking, None])
            if len(members) > size:  # of more, only those that are among the best of this page
                ranked = np.where(fits, found, -np.inf)
                fits &= found >= np.partition(ranked, -size, axis=1)[:, -size, None]
            row, column = np.nonzero(fits)
            best.add(asking[row], found[row, column].astype(np.int64), self.ids[members[column]])
        return best


def _whole(vectors: pa.Array, scale: float) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def _search(vectors: DataFrame, anchors: DataFrame, parts: int, same: bool, size: int, scale: float, shares: tuple[int, int]) -> DataFrame:
    """The best rows of every part for each anchor, or for each of its `positives` and their window.

    Vectors are dealt into `parts`, and all anchors go to each part, where they meet the tree of its vectors in blocks.
    """
    number = F.monotonically_increasing_id()
    rows = vectors.select(F.pmod(number, F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "*").unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "*"), allowMissingColumns=True
    )

    def ask(tree: CoverTree, batch: pa.RecordBatch):
        ids, labels, vectors = batch.column("id").to_numpy(), batch.column("label").to_numpy(), _whole(batch.column("vector"), scale)
        if same:
            owner = np.arange(len(ids))
            positive = positive_score = np.zeros(len(ids), np.int64)
            low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        else:
            lists = batch.column("positives")
            owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            positive, positive_score = (lists.flatten().field(name).to_numpy() for name in ("id", "score"))
            low, high = -(-shares[0] * positive_score // 100), shares[1] * positive_score // 100
        for at in range(0, len(owner), TOGETHER):
            block = slice(at, at + TOGETHER)
            who = owner[block]
            best = tree.search(vectors[who], ids[who], labels[who], same, size, low[block], high[block])
            row = at + best.window
            yield {"anchor": batch.column("anchor").take(owner[row]), "positive_id": positive[row], "positive_score": positive_score[row], "id": best.id, "score": best.score}

    def run(batches):
        part, held, tree = None, [], None
        for whole in batches:
            kind = np.stack([whole.column("part").to_numpy(), whole.column("asks").to_numpy(zero_copy_only=False)])
            edges = np.append(np.flatnonzero(np.append(True, (kind[:, 1:] != kind[:, :-1]).any(axis=0))), whole.num_rows) if whole.num_rows else [0]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                batch = whole.slice(first, last - first)
                if kind[0, first] != part:
                    part, held, tree = kind[0, first], [], None
                if not kind[1, first]:
                    held.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(), _whole(batch.column("vector"), scale)))
                elif held or tree:
                    if tree is None:
                        tree, held = CoverTree(*map(np.concatenate, zip(*held, strict=True))), []
                    yield from ask(tree, batch)

    dealt = rows.repartition(parts, "part").sortWithinPartitions("part", "asks")
    schema = f"anchor {anchors.schema['anchor'].dataType.simpleString()}, positive_id long, positive_score long, id long, score long"
    found = arrow_map(dealt, run, schema)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90),
    scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: `anchor_id`, `positive_id`, `rank`,
    `negative_id`, `positive_score` and `negative_score`.

    `anchors` picks the anchors among the rows. Components are multiplied by `scale` and rounded down, so that scores,
    the inner products with the anchor, are exact whole numbers. An anchor's positives are the `positives` best rows of its
    label. Negatives are rows of another label whose score lies between the two `shares`, in percent, of the positive's;
    the `negatives` best are returned. Ties go to the smaller id. Every row is searched, and every anchor.

    Rows without id or label, without vector, or with a component that is null or no finite number take no part, nor do
    vectors too long for whole scores (`NORM_LIMIT`). Where vectors differ in length, missing components are 0. Ids and
    labels must be whole numbers. An anchor is no positive of itself, nor are rows with its id; repeated rows are found
    as often as they are there. An anchor without positives or negatives gives no rows, and so does an empty table.
    Other columns play no part.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.floor(x.cast("double") * scale).cast("double") * F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite)
    rows = rows.where(square < NORM_LIMIT)
    n, least, most = rows.agg(F.count(F.lit(1)), F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        zero = F.lit(0).cast(embeddings.schema[vector_col].dataType.elementType)
        vector = F.concat(vector, F.array_repeat(zero, F.lit(most) - F.size(vector)))
    numbers = n * (most or 1)
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-numbers // MOST_NUMBERS), min(cores, numbers // LEAST_NUMBERS))
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), anchors.alias("asks"))
    asked = vectors.where("asks").drop("asks").distinct().withColumn("anchor", F.struct("id", "label", F.xxhash64("vector").alias("vector_hash")))
    asked, vectors = stored(asked, "anchors"), vectors.drop("asks")

    near = _search(vectors, asked, parts, True, positives, scale, shares)
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    asked = stored(asked.join(near, "anchor"), "anchors-with-positives")
    found = _search(vectors, asked, parts, False, negatives, scale, shares)
    return found.select(
        F.col("anchor.id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
