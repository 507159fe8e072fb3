"""Removing lines that many documents share, against a plain restatement on made-up texts."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from applens.llm import lines

SPACE = " \t\n\x0b\x0c\r"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    draw = np.random.default_rng(8)
    pool = [f"  Shared line {k} " + "é" * (k % 9) + "\r" for k in range(30)]
    rows = [(int(k), "\n".join([pool[j] for j in draw.integers(0, 1 + k % 30, 6)] + [f"own {k}"])) for k in range(80)]
    rows += [(k, "a line that is in every third document\nmore") for k in range(100, 140)]
    return rows + [(200, ""), (201, None), (None, "shared LINE 1 é"), (None, None), (7, "same row"), (7, "same row"), (202, "x" * 50_000), (203, "\n\n")]


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


@pytest.mark.parametrize("min_chars,min_docs,batches", [(14, 5, 6), (1, 2, 10), (14, 3, 1)])
def test_shared_lines_stay_in_the_last_document(spark, min_chars, min_docs, batches):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, line string, key string").repartition(4)
    order = lambda k: -1 if k is None else k
    holders = defaultdict(list)
    for k, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(order(k))
    keeps = {line: max(ids) for line, ids in holders.items() if len(line) >= min_chars and len(ids) >= min_docs}
    assert keeps
    want = Counter()
    for k, text in rows:
        parts = (text or "").split("\n")
        left = [x for x in parts if keeps.get(key(x), order(k)) == order(k)]
        want[k, len(parts), len(parts) - len(left), "\n".join(left)] += 1
    got = lines.drop_shared_lines(docs, min_chars, min_docs, batches).select("doc.doc_id", "n_lines", "n_dropped", "kept").collect()
    assert Counter((*r[:3], bytes(r.kept).decode()) for r in got) == want
    assert lines.drop_shared_lines(docs.where("false")).count() == 0


def test_runs_are_merged_and_settled_lines_left_out(spark):
    runs = lines.LineRuns(spark, min_docs=2)
    for k in range(9, 0, -1):
        runs.add(spark.createDataFrame([(b"all", k), (b"all", k), (bytes([k]), k)], "line binary, id long"))
    assert [len(runs.levels[level]) for level in (0, 1, 2)] == [0, 0, 1]
    (name,) = runs.levels[2]
    held = {bytes(r.line): (r.n_docs, r.keep_id) for r in spark.table(name).collect()}
    assert held == {b"all": (2, 9)} | {bytes([k]): (1, k) for k in range(1, 10)}
    assert [tuple(r) for r in runs.frequent().collect()] == [(bytearray(b"all"), 9)] and not spark.catalog.tableExists(name)
