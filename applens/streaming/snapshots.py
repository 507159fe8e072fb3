"""Publish the newest CSV snapshot as the cleaned table, with its dashboard reports.

Snapshots replace each other; they are never appended. Each micro-batch
picks its newest file by (snapshot_at, path) and publishes it only if it
is newer than the one published now, so a late-arriving older export
never brings back old data. Every publication goes to its own new version
folder, with the quality counts of its listings and the status of its reports (rows written, or null for one that
failed); then one row naming it is appended to a small pointer table, whose
newest row names the current version. Appending never removes the row a
reader relies on, so readers never see a half-written or missing table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from applens.operators import filters as FL
from applens.operators import quality as QA
from applens.operators.cleaning import collapse_copies
from applens.plans.bundle import write_reports
from applens.schema import PAGE_MIN_INSTALLS, PAGE_MIN_RATING
from applens.sources import snapshots as SN
from applens.streaming.common import part_name, run

DROP_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def drop_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DROP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _pointer_path(out_dir: str) -> str:
    return f"{out_dir}/pointers"


def published(spark: SparkSession, out_dir: str) -> tuple[object, str, str] | None:
    """(snapshot_at, path, version folder) of the published snapshot, or None."""
    try:
        pointers = spark.read.parquet(_pointer_path(out_dir))
    except Exception as err:  # nothing published yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    rows = pointers.orderBy(F.desc("snapshot_at"), F.desc("path")).limit(1).collect()
    return (rows[0]["snapshot_at"], rows[0]["path"], rows[0]["version"]) if rows else None


def published_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    current = published(spark, out_dir)
    if current is None:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    return spark.read.parquet(f"{current[2]}/listings")


def published_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports published with the current snapshot: rows written, or null for a report that failed."""
    current = published(spark, out_dir)
    if current is None:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    return spark.read.parquet(f"{current[2]}/status")


def as_listings(landed: DataFrame) -> DataFrame:
    """Snapshot rows shaped like landed listings, so the dashboard reports apply unchanged."""
    return landed.select(
        F.col("path").alias("src_file"), F.col("record_no").alias("src_line"), F.col("snapshot_at").alias("loaded_at"),
        *[c for c in landed.columns if c not in ("path", "record_no", "snapshot_at")],
    )


def publish_newest(out_dir: str):
    """foreachBatch function: publish the batch's newest snapshot if it beats the published one."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.select("path", "snapshot_at").orderBy(F.desc("snapshot_at"), F.desc("path")).limit(1).collect()
        if not newest:
            return
        snap_at, path = newest[0]["snapshot_at"], newest[0]["path"]
        current = published(spark, out_dir)
        if current is not None and (snap_at, path) <= (current[0], current[1]):
            return
        version = f"{out_dir}/versions/{part_name(spark, batch_id)}-{uuid.uuid4().hex[:8]}"
        records = SN.split_snapshots(batch.where(F.col("path") == path))
        records.write.mode("overwrite").parquet(f"{version}/records")
        records = spark.read.parquet(f"{version}/records")
        SN.quarantine_records(records).write.mode("overwrite").parquet(f"{version}/quarantine")
        landed = QA.write_listings(records.where(F.col("status") == "ok"), SN.land_records, version)
        listings = as_listings(landed.withColumn("snapshot_at", F.lit(snap_at).cast("timestamp")))
        filtered = collapse_copies(FL.filter_minimums(listings, PAGE_MIN_RATING, PAGE_MIN_INSTALLS))
        write_reports(spark, filtered, version)
        pointer = spark.createDataFrame([(snap_at, path, version)], "snapshot_at timestamp, path string, version string")
        pointer.coalesce(1).write.mode("append").parquet(_pointer_path(out_dir))

    return publish


def refresh_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Publish newer snapshots as they land (every_seconds=300 keeps the dashboard within five minutes)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish_newest(out_dir))
    return run(writer, every_seconds)
