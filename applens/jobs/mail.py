"""Jobs over the exported mailbox (mail_messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators import quality as QA
from applens.session import run_folder
from applens.sources import mail as ML
from applens.sources.tables import read_table

DASHBOARD_FILE = "apps_data.csv"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_messages")


def mail_csv_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV attachment in the exported mail, with its decoded bytes."""
    return ML.csv_attachments(messages(spark, tables_dir))


def mail_latest_attachments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the landed attachments table (one row per file name) and return it."""
    out = out_dir or run_folder(spark, "attachments")
    ML.latest_attachments(ML.csv_attachments(messages(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def mail_attachment_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text listing records of the latest mailed attachment per file name; bad payloads are set aside.

    The attachments are split once and written; the records and a
    quarantine of undecodable payloads and malformed records are written
    beside them, so one bad attachment never stops the others and nothing
    is dropped silently.
    """
    out = out_dir or run_folder(spark, "attachment-rows")
    latest = ML.latest_attachments(ML.csv_attachments(messages(spark, tables_dir)))
    ML.attachment_records(latest).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    ML.attachment_quarantine(records).write.mode("overwrite").parquet(f"{out}/quarantine")
    ML.attachment_rows(records).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def mail_attachments_to_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the latest mailed apps_data.csv into listings; write them, their quality counts and a quarantine.

    The quarantine holds malformed records, an undecodable payload
    ('encoding') or, when no such attachment exists, one 'absent' row.
    """
    out = out_dir or run_folder(spark, "mailed-listings")
    latest = ML.latest_attachments(ML.csv_attachments(messages(spark, tables_dir)))
    chosen = latest.where(F.col("filename") == DASHBOARD_FILE)
    chosen.write.mode("overwrite").parquet(f"{out}/attachment")
    attachment = spark.read.parquet(f"{out}/attachment")
    records = ML.attachment_records(attachment)
    records.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    wanted = spark.createDataFrame([(DASHBOARD_FILE,)], "filename string")
    absent = wanted.join(attachment.select("filename"), "filename", "left_anti").select(
        "filename", F.lit(None).cast("int").alias("record_no"), F.lit("absent").alias("reason"),
        F.lit(None).cast("int").alias("n_fields"), F.lit(None).cast("int").alias("n_header"),
    )
    ML.attachment_quarantine(records).unionByName(absent).write.mode("overwrite").parquet(f"{out}/quarantine")
    return QA.write_listings(records.where(F.col("status") == "ok"), ML.attachment_listings, out)
