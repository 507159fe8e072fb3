"""Jobs over all three ways that listings arrive: landed rows, snapshot files and mailed files."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.functions import formatting as FMT
from applens.jobs.catalogue import cleaned_rows, listings, raw_listings
from applens.jobs.mail import messages
from applens.jobs.snapshots import drops, land_snapshot_files
from applens.operators import filters as FL
from applens.operators import versions as VS
from applens.operators.cleaning import clean_listings, cleaned_fields
from applens.plans.bundle import REPORTS, bundle_measures, write_reports
from applens.schema import CLEANED_FIELDS, LISTING_KEY, PAGE_MIN_INSTALLS, PAGE_MIN_RATING
from applens.session import run_folder
from applens.sources import mail as ML
from applens.sources.csv_files import malformed_csv_rows, read_listing_csv
from applens.sources.csv_records import split_csv_files


def _day(arrived: str) -> Column:
    return FMT.wall_clock(F.col(arrived)).cast("date").alias("day")


def _file_counts(files: DataFrame, source: str) -> DataFrame:
    """Daily counts of files with name, content and arrived_at; a file without records counts too."""
    records = split_csv_files(files, "name", "content").groupBy(F.col("source").alias("name")).agg(
        F.count_if(F.col("status") == "ok").alias("good"),
        F.count_if(F.col("status").isin("short", "long")).alias("bad"),
        F.count_if(F.col("status") == "encoding").alias("unreadable"),
    )
    totals = [F.coalesce(F.sum(c), F.lit(0)) for c in ("good", "bad", "unreadable")]
    return files.select("name", _day("arrived_at")).join(records, "name", "left").groupBy(F.lit(source).alias("source"), "day").agg(
        F.count(F.lit(1)).alias("n_files"), totals[0].alias("n_records"), totals[1].alias("n_bad_records"),
        totals[2].alias("n_unreadable_files"),
    )


def daily_intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and records that arrived each India-time day by each way in, and how many could not be read."""
    lines = raw_listings(spark, tables_dir).select(_day("loaded_at"), *LISTING_KEY).distinct()
    landed = lines.groupBy("day", "src_file").agg(F.count(F.lit(1)).alias("n")).groupBy(F.lit("landed").alias("source"), "day").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_records"),
        F.lit(0).cast("long").alias("n_bad_records"), F.lit(0).cast("long").alias("n_unreadable_files"),
    )
    exports = drops(spark, tables_dir).select(F.col("path").alias("name"), "content", "arrived_at")
    mail, attachments = messages(spark, tables_dir), run_folder(spark, "intake-attachments")
    ML.csv_attachments(mail).write.parquet(attachments)  # read twice below
    attached = spark.read.parquet(attachments).join(mail.select("uid", F.col("received_at").alias("arrived_at")), "uid").select(
        F.concat_ws(":", "uid", "part_no").alias("name"), F.col("payload").alias("content"), "arrived_at"
    )
    return landed.unionByName(_file_counts(exports, "snapshot")).unionByName(_file_counts(attached, "mail"))


def _export_time() -> Column:
    """Midnight UTC of the first folder of src_file named by a real date, else the landing time."""
    dates = F.transform(F.split("src_file", "/"), lambda p: F.when(p.rlike(r"^\d{4}-\d{2}-\d{2}\z"), p.try_cast("date")))
    first = F.get(F.filter(dates, lambda d: d.isNotNull()), F.lit(0))
    return F.coalesce(F.timestamp_seconds(F.unix_date(first).cast("long") * 86400), F.col("loaded_at"))


def arrivals(spark: SparkSession, tables_dir: str, out: str, copies: bool = False) -> DataFrame:
    """Every cleaned listing with an app, from landed rows, snapshot files and the latest mailed files.

    Each has the time of its export and its place there. What could not be read is written to quarantines under `out`.
    With `copies`, landed copies of a line are left in, for jobs that pick one listing of several anyway.
    """

    def part(rows: DataFrame, source: str, file: str, record: str, at: Column) -> DataFrame:
        place = [F.lit(source).alias("source"), F.col(file).alias("file"), F.col(record).alias("record")]
        return rows.where(F.col("app").isNotNull()).select(at.alias("exported_at"), *place, *CLEANED_FIELDS)

    exports = land_snapshot_files(spark, tables_dir, f"{out}/snapshots", repeated=("snapshot_at",))
    mail = messages(spark, tables_dir)
    latest = ML.latest_attachments(ML.csv_attachments(mail)).join(mail.select("uid", "received_at"), "uid")
    latest.write.mode("overwrite").parquet(f"{out}/mail/attachments")
    latest = spark.read.parquet(f"{out}/mail/attachments")
    ML.attachment_records(latest).write.mode("overwrite").parquet(f"{out}/mail/records")
    records = spark.read.parquet(f"{out}/mail/records")
    ML.attachment_quarantine(records).write.mode("overwrite").parquet(f"{out}/mail/quarantine")
    good = records.where(F.col("status") == "ok").withColumn("src_line", F.col("record_no") + 1)
    mailed = good.select("filename", "record_no", *cleaned_fields(good, "filename", "src_line")).join(
        latest.select("filename", "received_at"), "filename"
    )
    return reduce(DataFrame.unionByName, [
        part((cleaned_rows if copies else listings)(spark, tables_dir), "landed", "src_file", "src_line", _export_time()),
        part(exports, "snapshot", "path", "record_no", F.col("snapshot_at")),
        part(mailed, "mail", "filename", "record_no", F.col("received_at")),
    ])


def current_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every app once, with its newest listing from landed rows, snapshot files or mailed files.

    The latest export wins, then the greatest source, file and record, so a late file never brings back older data.
    Writes the catalogue, and what could not be read beside it.
    """
    out = out_dir or run_folder(spark, "current-catalogue")
    VS.newest_listings(arrivals(spark, tables_dir, out, copies=True)).write.mode("overwrite").parquet(f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


def catalogue_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each app's listing with the time that it held, written as a table.

    Shows when category, type, price or audience changed, and how installs moved meanwhile.
    """
    out = out_dir or run_folder(spark, "catalogue-history")
    VS.listing_versions(arrivals(spark, tables_dir, out, copies=True)).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def app_name_spellings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main spelling of each app name, so that apps can be counted once whatever the case, spacing or Unicode form."""
    return VS.name_spellings(arrivals(spark, tables_dir, out_dir or run_folder(spark, "app-names")).select("app"))


# The dashboard's reports over one listing per app; a preview of single file lines has no place there.
CATALOGUE_REPORTS = {name: report for name, report in REPORTS.items() if name != "preview_rows"}


def write_dashboard(
    spark: SparkSession, catalogue: DataFrame, out: str, min_rating: float = PAGE_MIN_RATING, min_installs: int = PAGE_MIN_INSTALLS
) -> DataFrame:
    """Every report on a catalogue that holds each app once, as tables under `out`; returns their numbers in one table.

    `last_updated` is the time of this run on the India clock; it is written beside the reports too. The status table
    names reports that failed.
    """
    stamp = spark.range(1).select(FMT.local_stamp(F.lit(datetime.now(UTC))).alias("last_updated")).first()[0]
    spark.createDataFrame([(stamp,)], "last_updated string").coalesce(1).write.mode("overwrite").parquet(f"{out}/run")
    listed = catalogue.withColumnsRenamed({"file": "src_file", "record": "src_line", "exported_at": "loaded_at"})
    status = write_reports(spark, FL.filter_minimums(listed, min_rating, min_installs), out, reports=CATALOGUE_REPORTS)
    return bundle_measures(spark, status, out, listing=F.col("app")).withColumn("last_updated", F.lit(stamp))


def dashboard_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The finished dashboard from landed rows, CSV files and exported mail, counting each app once."""
    out = out_dir or run_folder(spark, "dashboard-from-files")
    return write_dashboard(spark, current_catalogue(spark, tables_dir, out), out)


def dashboard_from_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """The finished dashboard from a CSV file or a folder of them, counting each app once with its newest listing.

    Malformed records and files that are not UTF-8 are written to a quarantine.
    """
    out = out_dir or run_folder(spark, "dashboard-from-csv")
    malformed_csv_rows(spark, csv_path).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = clean_listings(read_listing_csv(spark, csv_path)).where(F.col("app").isNotNull()).select(
        _export_time().alias("exported_at"), F.lit("csv").alias("source"), F.col("src_file").alias("file"),
        F.col("src_line").alias("record"), *CLEANED_FIELDS,
    )
    VS.newest_listings(rows).write.mode("overwrite").parquet(f"{out}/catalogue")
    return write_dashboard(spark, spark.read.parquet(f"{out}/catalogue"), out)
