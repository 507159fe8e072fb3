"""Moving the middle of a text to its end, against a plain restatement on made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from applens.llm import middles

TEXTS = [
    (1, "one\ntwo\nthree\n"), (2, "no line feed"), (3, ""), (4, None), (5, "\n" * 70_000), (6, "é ü\n\r\n😀\n end"), (None, "a\nb\nc"), (7, "same\nrow"),
    (7, "same\nrow"), (8, "has a mark <S>\nand more"), (9, "ends like <\nS>\n<P"), (10, "word " * 40_000 + "\n" + "x\n" * 9_000),
] + [(100 + k, "".join(f"line {j}\n" for j in range(k % 17))) for k in range(60)]  # made up


def plain(doc_id: int | None, text: str, percent: int) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[x]) for x in (slice(0, a), slice(a, b), slice(b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_middles_move_and_come_back(spark, percent):
    docs = spark.createDataFrame([(*r, "x", "y") for r in TEXTS], "doc_id long, text string, form string, output string").repartition(3)
    rows = middles.fill_in_middle(docs, percent=percent)
    got = rows.select("doc.doc_id", "doc.text", "n", "form", "prefix_chars", "middle_chars", "output", middles.restored()).collect()
    assert len(got) == len(TEXTS) and {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        assert tuple(r[2:7]) == plain(r.doc_id, r.text or "", percent) and r[7] == (r.text or "")
    assert middles.fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.3, 0.9, 0.9999])
def test_boundary_set_finds_every_member(share):
    offsets = np.flatnonzero(np.random.default_rng(1).random(300_000) < share)
    places = middles.BoundarySet(offsets)
    assert len(places) == len(offsets) and (places.select(np.arange(len(offsets))) == offsets).all()
    kind = {0.001: "ListContainer", 0.3: "BitContainer", 0.9: "BitContainer", 0.9999: "RunContainer"}[share]
    assert {type(c).__name__ for c in places.containers} == {kind}
