"""Live traffic counts and late answers over the growing request and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from applens.functions import formatting as FMT
from applens.streaming.common import PART, part_name, run, take_new, written

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("front_end", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("min_rating", T.StringType()),
        T.StructField("min_installs", T.StringType()),
    ]
)


RESPONSE_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("served_at", T.TimestampType())])
# What a log says about a request; the other log's columns are null.
ANSWER_FACTS = "request_id bigint, requested_at timestamp, front_end string, session_id string, served_at timestamp"


def request_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def requests_by_hour_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, zone: str = FMT.INDIA_ZONE, every_seconds: int | None = None
) -> StreamingQuery:
    """Keep distinct requests per front end and local hour current; a request logged twice counts once."""

    def keep(new: DataFrame) -> DataFrame:
        return new.select("request_id", "requested_at", "front_end")

    def take(batch: DataFrame, batch_id: int) -> None:
        part = part_name(batch.sparkSession, batch_id)
        new = take_new(batch, f"{out_dir}/requests", part, ["request_id"], "requested_at", keep)
        if new is not None:
            hour = FMT.local_hour(F.col("requested_at"), zone).cast("int").alias("hour")
            counts = new.groupBy("front_end", hour).agg(F.count(F.lit(1)).alias("n_requests"))
            counts.write.mode("overwrite").parquet(f"{out_dir}/sums/{PART}={part}")

    return run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take), every_seconds)


def requests_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts that a `requests_by_hour_stream` keeps."""
    parts = written(spark, f"{out_dir}/sums", "front_end string, hour int, n_requests bigint")
    return parts.groupBy("front_end", "hour").agg(F.sum("n_requests").alias("n_requests"))


def response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def answer_log_stream(log: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None) -> StreamingQuery:
    """Note what a log tells about each request. Run it once for the requests and once for the responses, on one `out_dir`.

    Neither log waits for the other, so an answer may come in any batch before or after its request.
    """
    names = [f.split()[0] for f in ANSWER_FACTS.split(", ")]

    def take(batch: DataFrame, batch_id: int) -> None:
        facts = batch.select(*[c for c in names if c in batch.columns]).distinct()
        empty = batch.sparkSession.createDataFrame([], ANSWER_FACTS)
        rows = empty.unionByName(facts, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{out_dir}/answers/{PART}={part_name(batch.sparkSession, batch_id)}")

    return run(log.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take), every_seconds)


def unanswered_requests(spark: SparkSession, out_dir: str, limit_seconds: float = 10) -> DataFrame:
    """Requests without an answer ('none'), or with one after more than `limit_seconds` ('late'), as far as the logs go.

    A request leaves the report once its answer is in the log. Copies of a line are equal, so the largest value of each
    column puts a request together from whatever batches told about it.
    """
    facts = written(spark, f"{out_dir}/answers", ANSWER_FACTS)
    columns = ("requested_at", "front_end", "session_id", "served_at")
    known = facts.groupBy("request_id").agg(*[F.max(c).alias(c) for c in columns]).where(F.col("requested_at").isNotNull())
    micros = F.unix_micros("served_at") - F.unix_micros("requested_at")
    reason = F.when(micros.isNull(), "none").when(micros > int(limit_seconds * 1_000_000), "late")
    return known.select("request_id", *columns[:3], reason.alias("reason"), (micros / 1000).alias("wait_ms")).where("reason IS NOT NULL")
