"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.session import run_folder

#: Words are the longest runs of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared checkpoint storage and read it back.

    Later steps then read the table instead of computing `df` again, also after an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def arrow_map(df: DataFrame, make_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """`mapInArrow` for a function that yields dicts of columns (arrays or lists), typed by `schema`."""
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(types)
        typed = lambda x, kind: x.cast(kind) if isinstance(x, pa.Array) else pa.array(x, type=kind)
        for columns in make_rows(batches):
            yield pa.RecordBatch.from_arrays([typed(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, types)


#: Parts of arrays from many partitions: where a part begins, and its bytes.
BLOCKS = "block long, data binary"


def merged_blocks(parts: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type) -> Iterator[tuple[int, np.ndarray]]:
    """The sum, by `add`, of all parts with the same place, for arrays whose size doesn't depend on the data.

    Parts meet sorted by place and are added up one after the other, so a task holds few of them at a time.
    """

    def merge(batches):
        at, total = None, None
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data").to_pylist(), strict=True):
                data = np.frombuffer(data, kind)
                if block != at and total is not None:
                    yield {"block": [at], "data": [total.tobytes()]}
                at, total = block, data if block != at else add(total, data)
        if total is not None:
            yield {"block": [at], "data": [total.tobytes()]}

    for row in arrow_map(parts.repartition("block").sortWithinPartitions("block"), merge, BLOCKS).toLocalIterator():
        yield row["block"], np.frombuffer(row["data"], kind)


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def doc_field(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A column within the struct `doc`."""
    return batch.column("doc").field(name)


def slices(batch: pa.RecordBatch, size_of: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose rows add up to about `most`, at least one row each."""
    ends, first = np.cumsum(size_of.fill_null(0).to_numpy()), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, after - first)
        first = after


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Names a row by its id and a hash of its text, so that repeated or missing ids are told apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))


#: Groups of keys by a part of their hash; a broadcast of one row for each stays small whatever the tables hold.
KEY_GROUPS = 1 << 20


def may_have_key(docs: DataFrame, keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts `docs` into rows whose `key` may be in `keyed`, and rows whose key certainly isn't.

    A join of the first part moves few of the other rows, unless `keyed` has a great many keys.
    """
    group = F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS))
    groups = F.broadcast(keyed.select(group.alias("key_group")).distinct())
    return tuple(docs.withColumn("key_group", group).join(groups, "key_group", how).drop("key_group") for how in ("left_semi", "left_anti"))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An order-dependent 64-bit hash of two 64-bit hashes, element by element."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= b + np.uint64(0x7F4A7C15F39CC060)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    return x


class Runs:
    """Hashes of runs of consecutive symbols; those of long runs are made from those of runs half as long."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [symbols]

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The hash of the run of `length` symbols from each of `starts`, which must all lie within the symbols."""
        if not len(starts):
            return np.empty(0, np.uint64)
        result, done = None, 0
        for level in range(length.bit_length()):
            if level == len(self.levels):
                half, size = self.levels[-1], 1 << level - 1
                self.levels.append(mix(half[:-size], half[size:]))
            if length >> level & 1:
                part = self.levels[level][starts + done]
                result = part if result is None else mix(result, part)
                done += 1 << level
        return mix(result, np.uint64(length))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive symbols."""
    return Runs(symbols).at(np.arange(len(symbols) - length + 1), length)
