"""Shared pieces of the streaming jobs.

Every stream writes what it takes from a micro-batch to folders named
after the stream and the batch. A batch that is run again after a crash
replaces its own folders and touches nothing else, and a published table
is the sum of its parts, so readers never find it missing. `compact` puts
the parts of many small batches together; a manifest tells readers which
parts count.

Landed copies count once however late they arrive: a batch is compared
with the keys taken before, on the days that the batch itself holds.
Copies are whole-row equal and so fall on the same day; keys are stored by
day, and a batch reads only the days it needs. No row is ever too late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from applens.operators.cleaning import repeated_slots, split_by_slots

DAY_MICROS = 86_400_000_000
# Folder levels of a table written by a stream: the batch that wrote the rows, and the day of their key.
PART, DAY = "part", "key_day"


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process all input available now, in as many micro-batches as the source limits ask for, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run(writer: DataStreamWriter, every_seconds: int | None = None) -> StreamingQuery:
    """Run to the end of the available input (every_seconds None), or keep running with a
    micro-batch every `every_seconds` seconds and return the running query."""
    if every_seconds is None:
        return run_available(writer)
    return writer.trigger(processingTime=f"{int(every_seconds)} seconds").start()


def part_name(spark: SparkSession, batch_id: int) -> str:
    """A name for the running micro-batch, the same when it is run again and unlike that of any other stream.

    Spark keeps the stream's id in its checkpoint, so a new checkpoint starts new names.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:09d}"


def _read_or_empty(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(empty.schema).parquet(path)
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return empty
        raise


MERGED = "merged-"
MANIFEST_SCHEMA = "merged string, replaced array<string>"


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, f"{path}-manifest", spark.createDataFrame([], MANIFEST_SCHEMA))


def written(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The rows that streams have written under `path`, with their part and day; empty before the first batch.

    Of parts that `compact` has put together, only the merged one counts, and that only once the manifest names it.
    """
    merges = _manifest(spark, path).collect()  # one row per compaction
    rows = _read_or_empty(spark, path, spark.createDataFrame([], schema).select("*", F.lit("").alias(PART), F.lit(0).alias(DAY)))
    replaced = {part for m in merges for part in m.replaced}
    current = [m.merged for m in merges if m.merged not in replaced]
    return rows.where((~F.col(PART).startswith(MERGED) & ~F.col(PART).isin(list(replaced))) | F.col(PART).isin(current))


def compact(spark: SparkSession, path: str, schema: str | T.StructType, by_day: bool) -> int:
    """Put the parts under `path` together in fewer, larger files; returns how many were merged.

    `by_day` tells whether the parts are laid out by day. A stream may go on meanwhile: its latest part is left alone, as
    a restart could write it again. Readers see every row once at any time, since they change over when the manifest gets
    its new row. The merged parts' files are no longer read; they stay until the folder's owner removes them.
    """
    rows = written(spark, path, schema)
    parts = [r[0] for r in rows.select(PART).distinct().collect()]
    latest: dict[str, str] = {}
    for part in parts:
        stream = part.rpartition("-")[0]
        latest[stream] = max(part, latest.get(stream, ""))
    old = sorted(p for p in parts if p.startswith(MERGED) or latest[p.rpartition("-")[0]] != p)
    if len(old) < 2:
        return 0
    merged = f"{MERGED}{uuid.uuid4().hex}"
    kept = rows.where(F.col(PART).isin(old)).drop(PART)
    out = kept.hint("rebalance", DAY).write.partitionBy(DAY) if by_day else kept.drop(DAY).hint("rebalance").write
    out.parquet(f"{path}/{PART}={merged}")
    row = spark.createDataFrame([(merged, old)], MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{path}-manifest")
    return len(old)


def _day(at: str) -> Column:
    return F.coalesce(F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)), F.lit(-1)).cast("int")


def take_new(
    batch: DataFrame, path: str, part: str, key: list[str], at: str, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Write the rows of `batch` whose key no other part under `path` has, as `keep` gives them; return them.

    `at` is the timestamp that copies of a row share; `keep` must leave it and the key in place. Gives None for an
    empty batch. Only the batch's distinct days come to the driver, one small number for each calendar day.
    """
    spark = batch.sparkSession
    days = [r[0] for r in batch.select(_day(at)).distinct().collect()]
    if not days:
        return None
    taken = written(spark, path, T.StructType([batch.schema[name] for name in key]))
    taken = taken.where(F.col(DAY).isin(days) & (F.col(PART) != part)).select(DAY, *key)
    # Only rows whose key may occur again, here or among those taken, are compared; the others need no shuffle.
    slots = repeated_slots(key, batch, taken)
    once, several = split_by_slots(batch.withColumn(DAY, _day(at)), key, slots)
    fresh = keep(once.unionAll(several.distinct().join(split_by_slots(taken, key, slots)[1], [DAY, *key], "left_anti").select(*once.columns)))
    # Files follow the days; the hint splits a large day over tasks and joins small ones.
    out = fresh.withColumn(DAY, _day(at)).hint("rebalance", DAY)
    out.write.mode("overwrite").partitionBy(DAY).parquet(f"{path}/{PART}={part}")
    return spark.read.schema(out.schema).parquet(f"{path}/{PART}={part}").select(*fresh.columns)
