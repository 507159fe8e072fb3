"""Remove byte strings that occur more than once, by ranking text positions by ever longer strings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applens.llm.common import stored
from applens.llm.repeats import Windows, cut, repeated_spans, stretch_rows

#: A fixed random 64-bit number for each byte.
BYTE_HASHES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def byte_hashes(text: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


def byte_windows(length: int) -> Windows:
    reach = max(1, length // 3)
    return Windows(byte_hashes, length, reach, min(24, length - reach + 1))


#: Strings, one behind the other, that each position is first named by.
PARTS = 2
#: The leading bits of a rank tell the range of names that is sorted apart from the others.
RANGE_BITS = 48


def rank_repeated(positions: DataFrame, parts: int) -> DataFrame:
    """Ranks text positions by prefix doubling, and drops those that turn out to be unique.

    At first a position's rank (`part0`) names the string that begins there. Each round pairs it with the name of the string
    behind (`part1` and so on), at an offset as long as all strings compared so far. The pairs are sorted, each
    gets its place as its new rank, and positions whose pair no other has are dropped. The last rank is returned as
    `core`. Only one row for each pair that occurs twice or more is sorted, however many positions share it.
    """
    ranked = positions.withColumnRenamed("part0", "core")
    for k in range(parts):
        pair = ["core", f"part{k}"] if k else ["core"]
        again = ranked.groupBy(*pair).count().where("count > 1")
        names = F.shiftright("core", RANGE_BITS)
        rank = F.shiftleft(names, RANGE_BITS) + F.dense_rank().over(Window.partitionBy(names).orderBy(*pair))
        # Stored, so that the join deals both sides itself and can split the positions of a very frequent string.
        ranks = stored(again.select(*pair, rank.alias("rank")), f"position-ranks-{k}")
        ranked = ranked.join(ranks, pair).drop(*pair).withColumnRenamed("rank", "core")
    return stored(ranked, "repeated-positions")


def remove_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes of any string of `length` bytes that also starts anywhere else.

    The other place may be in the same document. Texts are taken as UTF-8, strings don't cross documents, and all are
    judged on the texts as given. Returns the columns of `docs` as the struct `doc`, `n_symbols` and `n_removed` bytes,
    `n_spans` removed runs, and as `kept` the other bytes, which may end within a character. A null text counts as
    empty; rows that are equal in id and text repeat each other like any others. An empty table gives an empty result.
    Columns besides `doc_id` and `text` are only passed on.

    Only one position of a stretch of neighbouring strings is ranked, chosen by the text itself, so that equal strings
    have it in the same place.
    """
    windows = byte_windows(length)
    parts = min(PARTS, windows.core)
    positions = stored(stretch_rows(docs, windows, parts=parts), "text-positions")
    return cut(docs, repeated_spans(docs, rank_repeated(positions, parts), windows), length, bytes, b"")
