"""Mining hard negatives, against a search of all pairs on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from applens.llm import negatives


def clustered(n: int, seed: int = 0, spread: float = 0.02) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(40, 16))
    return centres[draw.integers(0, 40, n)] + draw.normal(scale=spread, size=(n, 16))


def plain(rows: list[tuple], every: int, shares: tuple[int, int]) -> list[tuple]:
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    width = max(len(r[1]) for r in rows)
    whole = np.array([[int(np.floor(256 * x)) for x in r[1]] + [0] * (width - len(r[1])) for r in rows])
    want = []
    for i in np.flatnonzero(ids % every == 0):
        score = whole @ whole[i]
        order = np.lexsort((ids, -score))
        others = order[labels[order] != labels[i]]
        for j in [j for j in order if labels[j] == labels[i] and ids[j] != ids[i]][:5]:
            fits = (shares[0] * score[j] <= 100 * score[others]) & (100 * score[others] <= shares[1] * score[j])
            want += [(ids[i], ids[j], rank, ids[k], score[j], score[k]) for rank, k in enumerate(others[fits][:10], 1)]
    return want


@pytest.mark.parametrize("shares", [(30, 90), (0, 200)])
def test_negatives_equal_a_search_of_all_pairs(spark, shares):
    draw = np.random.default_rng(1)
    rows = [(k, x.tolist(), int(draw.integers(0, 4))) for k, x in enumerate(clustered(3000))]
    rows += [(3000 + k, rows[10][1], k % 3) for k in range(300)]  # one vector very often
    rows += [(4000, [0.0] * 16, 1), (4010, [1e5] * 16, 2), (4011, [-1e5] * 16, 1), (4012, [0.5], 1), (4013, [], 2)]
    odd = [(5000, None, 1), (5010, [1.0, None], 1), (5020, [float("nan")], 1), (5030, [float("inf")], 1), (5040, [1.0], None), (None, [1.0], 1), (5050, [1e300], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, anchor string, score long")
    got = negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0, shares=shares)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 10, shares))
    assert negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_trees_skip_what_cannot_matter():
    vectors = np.floor(256 * clustered(20_000))
    tree = negatives.CoverTree(np.arange(20_000), np.arange(20_000) % 2, vectors)
    leaves = sorted((first, last) for _, _, first, last, below, *_ in tree.nodes if not below)
    assert leaves[0][0] == 0 and leaves[-1][1] == 20_000 and all(a[1] == b[0] for a, b in zip(leaves, leaves[1:], strict=False))
    looked, scores = [], negatives.scores
    negatives.scores = lambda a, b, bound: looked.append(len(b)) or scores(a, b, bound)
    try:
        best = tree.search(vectors[:1], np.array([0]), np.array([0]), True, 5, np.array([-np.inf]), np.array([np.inf]))
    finally:
        negatives.scores = scores
    assert sum(looked) < 4000  # of 20,000
    score = vectors[2::2] @ vectors[0]
    assert best.score.tolist() == sorted(score, reverse=True)[:5]
