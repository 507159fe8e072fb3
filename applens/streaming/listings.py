"""Streams over landed listing files: incremental cleaning and live measures.

Landed copies of a file line are whole-row equal and count once, in
whatever micro-batch they arrive. Live measures keep partial sums for each
micro-batch; a reader adds them up, which takes a few rows per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applens.operators import aggregates as AG
from applens.operators import cleaning as CL
from applens.operators import filters as FL
from applens.operators import quality as QA
from applens.operators import trends as TR
from applens.schema import CLEANED_LISTINGS_SCHEMA, LISTING_KEY, PAGE_MIN_INSTALLS, PAGE_MIN_RATING, RAW_LISTINGS_SCHEMA
from applens.streaming.common import PART, part_name, run, take_new, written

KPI_SUMS = ", ".join(f"{name} {kind}" for name, kind in AG.KPI_SUMS.items())
CATEGORY_SUMS = "category string, total_installs bigint, n_apps bigint"
MONTHLY_SUMS = "category string, month date, installs bigint"


def listing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_LISTINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def incremental_clean(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Append each new file line, cleaned, to the table that `cleaned_listings` reads.

    The field-quality counts of each micro-batch's new lines are observed in
    the same pass as the append and written beside them (`quality_counts`).
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        part, counts = part_name(batch.sparkSession, batch_id), Observation()

        def clean(new: DataFrame) -> DataFrame:
            return CL.clean_listings(new.observe(counts, *QA.quality_metrics()))

        new = take_new(batch, f"{out_dir}/listings", part, LISTING_KEY, "loaded_at", clean)
        if new is not None:
            observed = {} if new.isEmpty() else counts.get  # Spark may leave the counts of no rows out
            rows = batch.sparkSession.createDataFrame(QA.quality_rows(observed), QA.QUALITY_SCHEMA)
            rows.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/quality/{PART}={part}")

    return run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take), every_seconds)


def cleaned_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The listings that `incremental_clean` has written so far."""
    return written(spark, f"{out_dir}/listings", CLEANED_LISTINGS_SCHEMA).select(*CLEANED_LISTINGS_SCHEMA.names)


def quality_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per micro-batch and field: new lines, lines missing the field, lines whose text the cleaning cannot read."""
    rows = written(spark, f"{out_dir}/quality", QA.QUALITY_SCHEMA)
    return rows.select(PART, "field", "n_rows", "n_missing", "n_invalid")


def _sums_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None, columns: tuple[str, ...],
    sums: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Write `sums` of the new lines of each micro-batch; the lines keep their key and `columns`."""

    def take(batch: DataFrame, batch_id: int) -> None:
        part = part_name(batch.sparkSession, batch_id)

        def clean(new: DataFrame) -> DataFrame:
            return CL.clean_listings(new).select(*LISTING_KEY, "loaded_at", *columns)

        lines = take_new(batch, f"{out_dir}/lines", part, LISTING_KEY, "loaded_at", clean)
        if lines is not None:
            sums(lines).write.mode("overwrite").parquet(f"{out_dir}/sums/{PART}={part}")

    return run(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take), every_seconds)


def kpi_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Keep the four KPI tiles (page-default filter) current."""

    def sums(lines: DataFrame) -> DataFrame:
        return FL.filter_minimums(lines, PAGE_MIN_RATING, PAGE_MIN_INSTALLS).agg(*AG.kpi_columns())

    return _sums_stream(stream, out_dir, checkpoint_dir, every_seconds, ("rating", "installs", "reviews"), sums)


def kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tiles that a `kpi_stream` keeps (0s before any row passes)."""
    return AG.kpi_tiles(written(spark, f"{out_dir}/sums", KPI_SUMS).agg(*AG.kpi_sums()))


def category_installs_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Keep installs and file lines per non-null category current."""

    def sums(lines: DataFrame) -> DataFrame:
        return lines.where(F.col("category").isNotNull()).groupBy("category").agg(
            F.sum("installs").alias("total_installs"), F.count(F.lit(1)).alias("n_apps")
        )

    return _sums_stream(stream, out_dir, checkpoint_dir, every_seconds, ("category", "installs"), sums)


def category_installs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals that a `category_installs_stream` keeps."""
    return written(spark, f"{out_dir}/sums", CATEGORY_SUMS).groupBy("category").agg(
        F.sum("total_installs").alias("total_installs"), F.sum("n_apps").alias("n_apps")
    )


def monthly_totals_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Keep installs per category and update month current."""
    columns = ("category", "last_updated", "installs")
    return _sums_stream(stream, out_dir, checkpoint_dir, every_seconds, columns, TR.monthly_totals)


def monthly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The series that a `monthly_totals_stream` keeps."""
    return written(spark, f"{out_dir}/sums", MONTHLY_SUMS).groupBy("category", "month").agg(F.sum("installs").alias("installs"))
