"""Land CSV attachments of unread mail as messages arrive.

Each micro-batch writes the latest attachment per file name among its own
messages; a reader takes the latest of those by (uid, part_no). So a batch
writes only names that its mail brought, and one that is run again after a
crash replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from applens.sources import mail as ML
from applens.streaming.common import PART, part_name, run, written

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("flags", T.ArrayType(T.StringType())),
        T.StructField("raw", T.BinaryType()),
    ]
)


def message_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def attachment_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Land the CSV attachments of unread messages."""

    def take(batch: DataFrame, batch_id: int) -> None:
        latest = ML.latest_attachments(ML.csv_attachments(ML.unread(batch)))
        latest.write.mode("overwrite").parquet(f"{out_dir}/{PART}={part_name(batch.sparkSession, batch_id)}")

    return run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take), every_seconds)


def landed_attachments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per file name, the attachment of the latest message landed so far."""
    return ML.latest_attachments(written(spark, out_dir, ML.ATTACHMENT_SCHEMA))
