"""Find runs of symbols (words or bytes) that occur more than once in a table of documents.

A window is a run of fixed length. Of the symbols that a window begins with, one is its anchor: that whose next few
symbols have the smallest hash. Equal windows have their anchor in the same place, and neighbouring windows mostly share
it. So windows are compared by anchor, a stretch of them at a time, and one by one only where stretches differ.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import Runs, arrow_map, doc_field, may_have_key, mix, row_key, stored, texts_of

#: Symbols that are hashed at a time at most, unless one text has more.
CHUNK = 1 << 18
PLACE_BITS = 30


@dataclass(frozen=True)
class Windows:
    """`length` symbols make a window; its anchor is one of the first `reach`, chosen by `gram` symbols.

    `symbols` turns a text into an array of 64-bit hashes. Every window holds the `core` symbols from its anchor on.
    """

    symbols: Callable[[bytes], np.ndarray]
    length: int
    reach: int
    gram: int

    @property
    def core(self) -> int:
        return self.length - self.reach + 1

    def stretches(self, runs: Runs, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, first start and last start of each stretch of windows; `ends` has where the texts end."""
        count = len(runs.levels[0]) - self.length + 1
        if count <= 0:
            return (np.empty(0, np.int64),) * 3
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = runs.at(np.arange(len(runs.levels[0]) - self.gram + 1), self.gram)
        least = least & ~low | np.arange(len(least), dtype=np.uint64)
        size = 1
        while size * 2 <= self.reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        anchor = (np.minimum(least[:count], least[self.reach - size :][:count]) & low).astype(np.int64)
        sizes = np.diff(ends, prepend=0)
        inside = np.flatnonzero(np.arange(count) + self.length <= np.repeat(ends, sizes)[:count])
        anchor = anchor[inside]
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.empty(0, np.int64)
        return anchor[new], inside[new], inside[np.append(new[1:], len(inside)) - 1] if len(new) else new


def symbol_chunks(batch, windows: Windows, text: str = "text"):
    """For groups of rows of a batch: the first row, the runs of their joint symbols, and where each row's symbols end."""
    held, size, first = [], 0, 0
    for row, value in enumerate(texts_of(batch.column(text))):
        held.append(windows.symbols(value))
        size += len(held[-1])
        if size >= CHUNK:
            yield first, Runs(np.concatenate(held)), np.cumsum([len(h) for h in held])
            held, size, first = [], 0, row + 1
    if held:
        yield first, Runs(np.concatenate(held)), np.cumsum([len(h) for h in held])


def stretch_rows(docs: DataFrame, windows: Windows, wanted: Callable[[np.ndarray], np.ndarray] | None = None, parts: int = 1) -> DataFrame:
    """A row for each stretch of windows: `key`, `start`, `windows`, the hash `span` of all its symbols, and its core.

    The hash of the core comes in as many equal parts as asked for, `part0` and so on. With `wanted`, there are rows only
    for cores that it picks by the hash of the first part.
    """

    def run(batches):
        for batch in batches:
            keys = batch.column("key")
            for first, runs, ends in symbol_chunks(batch, windows):
                anchor, start, last = windows.stretches(runs, ends)
                if wanted is not None:
                    picked = wanted(runs.at(anchor, windows.core // parts))
                    anchor, start, last = anchor[picked], start[picked], last[picked]
                shape = ((last - start) << 32 | (anchor - start)).astype(np.uint64)
                span = mix(mix(runs.at(start, windows.length), runs.at(last, windows.length)), shape)
                row = np.searchsorted(ends, start, side="right")
                cuts = [windows.core * k // parts for k in range(parts + 1)]
                core = {f"part{k}": runs.at(anchor + cuts[k], cuts[k + 1] - cuts[k]).view(np.int64) for k in range(parts)}
                begin = np.append(0, ends)[row]
                yield {"key": keys.take(row + first), "start": start - begin, "windows": last - start + 1, "span": span.view(np.int64), **core}

    rows = docs.select(row_key().alias("key"), "text")
    core = "".join(f", part{k} long" for k in range(parts))
    return arrow_map(rows, run, f"key {rows.schema['key'].dataType.simpleString()}, start int, windows int, span long{core}")


def repeated_spans(docs: DataFrame, stretches: DataFrame, windows: Windows) -> DataFrame:
    """The repeated windows of each document, as `key` and `spans`, an array of the first and last start of windows.

    `stretches` has the columns of `stretch_rows`, with the hash of the whole core as `core`. It must hold all stretches
    whose core occurs twice or more; others do no harm. Stretches that are equal as a whole repeat as a whole. Where the
    stretches with one core differ, one of each kind is taken apart into its windows, which are then counted. Counts are
    summed before each shuffle, and no step needs all stretches of a core together. Rows that are equal in id and text
    share one entry, whose spans are distinct.
    """
    place = F.struct("key", "start", "windows")
    kinds = stored(stretches.groupBy("core", "span").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "stretch-kinds")
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    apart = kinds.join(mixed, "core").select("one.key", F.struct("core", "one.start", "one.windows", (F.col("n") == 1).alias("lone")).alias("stretch"))
    whole = stretches.join(kinds.where("n > 1").select("core", "span"), ["core", "span"]).select("key", "start", (F.col("start") + F.col("windows") - 1).alias("last"))

    def take_apart(batches):
        for batch in batches:
            stretches = batch.column("stretches").to_pylist()
            for first, runs, ends in symbol_chunks(batch, windows):
                out = {"row": [], "start": [], "core": [], "window": [], "lone": []}
                for row, begin in enumerate(np.append(0, ends[:-1]).tolist(), first):
                    for s in stretches[row]:
                        starts = np.arange(s["start"], s["start"] + s["windows"])
                        for name, value in (("row", row), ("start", starts), ("core", s["core"]), ("lone", s["lone"]), ("window", runs.at(begin + starts, windows.length).view(np.int64))):
                            out[name].append(np.broadcast_to(value, len(starts)))
                columns = {k: np.concatenate(v) for k, v in out.items()}
                yield {"key": batch.column("key").take(columns.pop("row"))} | columns

    asked = stored(apart.groupBy("key").agg(F.collect_list("stretch").alias("stretches")), "mixed-stretches")
    texts, _ = may_have_key(docs.select(row_key().alias("key"), "text"), asked)
    single = arrow_map(texts.dropDuplicates(["key"]).join(asked, "key"), take_apart, f"key {asked.schema['key'].dataType.simpleString()}, start int, core long, window long, lone boolean")
    single = stored(single, "single-windows")
    twice = single.groupBy("core", "window").count().where("count > 1").select("core", "window")
    alone = single.where("lone").join(twice, ["core", "window"]).select("key", "start", F.col("start").alias("last"))
    return whole.unionByName(alone).groupBy("key").agg(F.collect_set(F.struct("start", "last")).alias("spans"))


def cut(docs: DataFrame, spans: DataFrame, length: int, parts: Callable[[bytes], list[bytes]], joint: bytes) -> DataFrame:
    """All columns of `docs` as the struct `doc`, and what is left of its text without the windows in `spans`.

    `parts` turns a text into its symbols; those that remain are put together with `joint` between them, as `kept`.
    `n_symbols`, `n_removed` and `n_spans` count all symbols, the removed ones and their unbroken runs.
    """
    schema = f"doc {docs.schema.simpleString()}, n_symbols long, n_removed long, n_spans long, kept binary"

    def run(batches):
        for batch in batches:
            out = {"n_symbols": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, spans in zip(texts_of(doc_field(batch)), batch.column("spans").to_pylist(), strict=True):
                symbols = parts(text)
                edges = np.zeros(len(symbols) + 1, np.int64)
                np.add.at(edges, [s["start"] for s in spans or []], 1)
                np.add.at(edges, [s["last"] + length for s in spans or []], -1)
                gone = edges.cumsum()[:-1] > 0
                kept = text if parts is bytes and not spans else (
                    np.frombuffer(text, np.uint8)[~gone].tobytes() if parts is bytes else joint.join(compress(symbols, ~gone)))
                row = len(symbols), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), kept
                for name, value in zip(out, row, strict=True):
                    out[name].append(value)
            yield {"doc": batch.column("doc")} | out

    rows = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    spans = stored(spans, "repeated-spans")
    touched, rest = may_have_key(rows, spans)
    whole = rest.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return arrow_map(touched.join(spans, "key", "left").unionByName(whole).select("doc", "spans"), run, schema)
