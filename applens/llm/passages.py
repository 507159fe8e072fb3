"""Remove word passages that occur more than once, by counts of which a small sketch leaves only the likely repeats."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applens.llm.common import BLOCKS, arrow_map, merged_blocks, row_key, stored
from applens.llm.repeats import Windows, cut, repeated_spans, stretch_rows, symbol_chunks

#: Rows of a sketch, and the smallest and largest number of its counters in a row, as powers of two.
ROWS, LEAST_BITS, MOST_BITS = 2, 16, 27
#: Odd factors that spread a hash over the counters of each row.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BLOCK = 1 << 18


def word_hashes(text: bytes) -> np.ndarray:
    return np.array(list(map(xxhash.xxh3_64_intdigest, text.split())), np.uint64)


def word_windows(length: int) -> Windows:
    """Windows of words; anchors lie in the first half, so that neighbours share one and the rest is long enough."""
    reach = max(1, length // 2 - 1)
    return Windows(word_hashes, length, reach, min(4, length - reach + 1))


def counters(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes * np.uint64(FACTORS[row]) >> np.uint64(64 - bits)).astype(np.int64)


def add_up(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of counters that stop at 2, four of two bits in each byte."""
    ones, twos = np.uint8(0b01010101), np.uint8(0b10101010)
    two = (a | b) & twos | ((a & b & ones) << np.uint8(1))
    return two | (a | b) & ones & ~(two >> np.uint8(1))


def sketch(docs: DataFrame, windows: Windows, bits: int) -> np.ndarray:
    """Counts, up to 2, of all stretches of windows by their core hash: never too low, now and then too high.

    Every partition fills a sketch of its own. These are cut into blocks, which meet sorted by place and are added up one
    after the other, so that no task holds more than a few blocks. The sum has a fixed size and goes to the driver.
    """

    def fill(batches):
        packed = np.zeros((ROWS, 1 << bits - 2), np.uint8)
        for batch in batches:
            for _, runs, ends in symbol_chunks(batch, windows):
                core = runs.at(windows.stretches(runs, ends)[0], windows.core)
                for row in range(ROWS):
                    cell, times = np.unique(counters(core, row, bits), return_counts=True)
                    mine, at = np.minimum(times, 2).astype(np.uint8) << (2 * (cell & 3)).astype(np.uint8), cell >> 2
                    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
                    packed[row, at[starts]] = add_up(packed[row, at[starts]], np.bitwise_or.reduceat(mine, starts) if len(at) else mine)
        flat = packed.reshape(-1)
        for first in range(0, len(flat), BLOCK):
            if flat[first : first + BLOCK].any():
                yield {"block": [first], "data": [flat[first : first + BLOCK].tobytes()]}

    parts = arrow_map(docs.select(row_key().alias("key"), "text"), fill, BLOCKS)
    flat = np.zeros(ROWS << bits - 2, np.uint8)
    for first, counts in merged_blocks(parts, add_up, np.uint8):
        flat[first : first + len(counts)] = counts
    return flat.reshape(ROWS, -1)


def remove_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Each document without the words of any run of `length` words that also starts anywhere else.

    The other place may be in the same document. Words end at ASCII white space, runs don't cross documents, and all are
    judged on the texts as given. Returns the columns of `docs` as the struct `doc`, `n_symbols` and `n_removed` words,
    `n_spans` removed passages, and as `kept` the other words, joined by one space, in UTF-8. A null or empty text has
    no words; rows that are equal in id and text repeat each other like any others. An empty table gives an empty result.
    Columns besides `doc_id` and `text` are only passed on.

    A first pass over the texts fills the sketch. The second counts exactly, by a shuffle, what the sketch holds for
    repeated. The sketch grows with the texts up to a fixed size; beyond it, it lets more through, and loses nothing.
    """
    windows = word_windows(length)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stretches = size / 6 / ((windows.reach + 1) / 2)  # a word has about six bytes
    bits = min(MOST_BITS, max(LEAST_BITS, int(np.log2(stretches + 1)) + 3))
    shared = docs.sparkSession.sparkContext.broadcast(sketch(docs, windows, bits))

    def repeated(core: np.ndarray) -> np.ndarray:
        seen = np.ones(len(core), bool)
        for row in range(ROWS):
            cell = counters(core, row, bits)
            seen &= shared.value[row, cell >> 2] >> (2 * (cell & 3)).astype(np.uint8) & 3 >= 2
        return seen

    likely = stored(stretch_rows(docs, windows, repeated).withColumnRenamed("part0", "core"), "likely-repeats")
    return cut(docs, repeated_spans(docs, likely, windows), length, bytes.split, b" ")
