"""Rearrange documents so that a model learns to fill in a missing middle from the text on both sides.

Texts are cut between lines. The places where a text may be cut form a set of offsets, held in containers of 65,536
places each, like a compressed bitmap: as a list, as bits or as runs, whichever is smallest. Running totals of the
containers' sizes lead to the container that holds the k-th place, and a look within it gives the offset.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.llm.common import arrow_map, doc_field, slices, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text whose places are held in one set, unless one text has more.
CHUNK = 1 << 22


class ListContainer:
    """Few places: each as a 16-bit number."""

    def __init__(self, low: np.ndarray):
        self.low = low

    @staticmethod
    def cost(low: np.ndarray) -> int:
        return 2 * len(low)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.low[k]


class RunContainer:
    """Places in unbroken runs, as in blank lines: the first of each run, and how many places come before it."""

    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
        self.start, self.before = low[first], first.astype(np.uint16)

    @staticmethod
    def cost(low: np.ndarray) -> int:
        return 4 * int(np.count_nonzero(np.diff(low.astype(np.int64), prepend=-2) != 1))

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, side="right") - 1
        return self.start[run] + (k - self.before[run])


class BitContainer:
    """Many places: one bit each, with the number of places before every group of 512 bits."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        self.bits = np.packbits(bits).reshape(128, 64)
        self.before = np.append(0, bits.reshape(128, 512).sum(axis=1, dtype=np.int64).cumsum()[:-1])

    @staticmethod
    def cost(low: np.ndarray) -> int:
        return 8192

    def select(self, k: np.ndarray) -> np.ndarray:
        group = np.searchsorted(self.before, k, side="right") - 1
        seen = np.unpackbits(self.bits[group], axis=1).cumsum(axis=1, dtype=np.int64)
        return group * 512 + (seen <= (k - self.before[group])[:, None]).sum(axis=1)


class BoundarySet:
    """A set of offsets that finds its k-th member, and the number of members before an offset, in two short steps."""

    def __init__(self, offsets: np.ndarray):
        """`offsets` must ascend without repeats."""
        high = offsets >> 16
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.high, self.before = high[first], np.append(first, len(offsets))
        low = (offsets & 0xFFFF).astype(np.uint16)
        self.containers = []
        for a, b in zip(self.before[:-1], self.before[1:], strict=True):
            kind = min((ListContainer, RunContainer, BitContainer), key=lambda kind: kind.cost(low[a:b]))
            self.containers.append(kind(low[a:b]))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The member that so many others lie before, for each of `ranks`."""
        at = np.searchsorted(self.before, ranks, side="right") - 1
        found = np.empty(len(ranks), np.int64)
        for c in np.unique(at):
            mine = at == c
            found[mine] = (self.high[c] << 16) + self.containers[c].select(ranks[mine] - self.before[c]).astype(np.int64)
        return found


def line_places(data: np.ndarray, ends: np.ndarray) -> tuple[BoundarySet, np.ndarray]:
    """The places between lines in texts that lie one behind the other, and the rank of each text's start and of the last end."""
    edges = np.append(0, ends)
    places = np.union1d(edges, np.flatnonzero(data == ord("\n")) + 1)
    return BoundarySet(places), np.searchsorted(places, edges)


def draws(id_col: str, seed: int) -> list[Column]:
    """Four whole numbers that depend on a document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document with its lines parted into prefix, middle and suffix, and the middle moved to the end.

    Returns the columns of `docs` as the struct `doc`, `n` lines, `form`, `prefix_chars` and `middle_chars` (characters)
    and `output`. A line ends behind its line feed. Both cuts are drawn from the document's id and `seed`, so repeated
    rows give the same output. `percent` of the documents are rearranged, and `suffix_first` percent of these begin with
    the suffix (form 'spm'), the others with the prefix ('psm'). The rest stay as they are ('plain', no counts of characters), as do
    empty texts and those that hold a mark. A null text counts as empty, and a null id as an empty one. An empty table
    gives an empty result; other columns are only passed on. `restored` gives the text back.
    """
    h1, h2, h3, h4 = draws(id_col, seed)
    form = F.when(h3 % 100 >= percent, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(F.struct("*").alias("doc"), h1.alias("h1"), h2.alias("h2"), form.alias("form"))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches):
        for whole in batches:
            for batch in slices(whole, pc.binary_length(doc_field(whole, text_col)), CHUNK):
                texts = texts_of(doc_field(batch, text_col))
                data = np.frombuffer(b"".join(texts), np.uint8)
                ends = np.cumsum([len(t) for t in texts])
                places, rank = line_places(data, ends)
                n = np.diff(rank)
                h1, h2 = (batch.column(h).to_numpy() % (n + 1) for h in ("h1", "h2"))
                starts = np.append(0, ends[:-1])
                first = places.select(rank[:-1] + np.minimum(h1, h2)) - starts
                second = places.select(rank[:-1] + np.maximum(h1, h2)) - starts
                out = {"form": [], "prefix_chars": [], "middle_chars": [], "output": []}
                for text, a, b, form in zip(texts, first.tolist(), second.tolist(), batch.column("form").to_pylist(), strict=True):
                    if not text or form == "plain" or any(m in text for m in marks):
                        row = "plain", None, None, text
                    else:
                        prefix, middle, suffix = text[:a], text[a:b], text[b:]
                        front = (marks[0], prefix, marks[1], suffix) if form == "psm" else (marks[1], suffix, marks[0], prefix)
                        row = form, len(prefix.decode()), len(middle.decode()), b"".join((*front, marks[2], middle))
                    for name, value in zip(out, row, strict=True):
                        out[name].append(value)
                yield {"doc": batch.column("doc"), "n": n} | out

    schema = f"doc {docs.schema.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return arrow_map(rows, run, schema)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that `fill_in_middle` was given, put together again from its output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    joined = lambda *order: F.concat(*[F.get(part, F.lit(k)) for k in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
