"""Jobs over CSV snapshot files (csv_drops)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.operators import aggregates as AG
from applens.operators import filters as FL
from applens.operators import quality as QA
from applens.operators import trends as TR
from applens.plans import reports as RP
from applens.plans.bundle import bundle_measures, write_reports
from applens.schema import PAGE_MIN_INSTALLS, PAGE_MIN_RATING
from applens.session import run_folder
from applens.sources import snapshots as SN
from applens.sources.tables import read_table


def drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_drops")


def scan_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed record of every CSV snapshot file, matched to columns by header name."""
    return SN.scan_records(SN.split_snapshots(drops(spark, tables_dir)))


def quarantine_malformed_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and return it."""
    out = out_dir or run_folder(spark, "quarantine")
    SN.quarantine_records(SN.split_snapshots(drops(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def land_snapshot_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, repeated: tuple[str, ...] = ()) -> DataFrame:
    """Split every file once, write cleaned listings, their quality counts and the quarantine side by side, return the listings.

    Listings also get the columns `repeated` of their file, such as its `snapshot_at`.

    The split records are written first, so the Python split runs once
    per file and both outputs read its result.
    """
    out = out_dir or run_folder(spark, "snapshots")
    SN.split_snapshots(drops(spark, tables_dir), *repeated).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    SN.quarantine_records(records).write.mode("overwrite").parquet(f"{out}/quarantine")
    return QA.write_listings(records.where(F.col("status") == "ok"), lambda good: SN.land_records(good, *repeated), out)


def snapshot_kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KPI tiles of every snapshot file under the page's default filter; 0s for empty files."""
    files = drops(spark, tables_dir)
    landed = SN.land_records(SN.split_snapshots(files))
    passing = FL.filter_minimums(landed, PAGE_MIN_RATING, PAGE_MIN_INSTALLS)
    per_file = passing.groupBy("path").agg(*AG.kpi_columns())
    joined = files.select("path", "snapshot_at").join(per_file, "path", "left")
    return AG.kpi_tiles(joined)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the catalogue changed between consecutive exports: listing records added and removed per snapshot file.

    The split records are written first, so the Python split runs once per file.
    """
    files, records = drops(spark, tables_dir), f"{run_folder(spark, 'snapshot-changes')}/records"
    SN.split_snapshots(files).write.parquet(records)
    return SN.snapshot_changes(files, spark.read.parquet(records))


# The dashboard's charts, each made from one file's listings alone.
FILE_KEY = ("path", "snapshot_at")
CHARTS = {
    chart.__name__: partial(chart, by=FILE_KEY)
    for chart in (
        RP.category_performance, RP.free_vs_paid_share, RP.free_vs_paid_top_categories, RP.installs_by_country,
        RP.cumulative_installs, RP.size_vs_rating, RP.growth_trends,
    )
}


def reports_per_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chart tables of every snapshot file, so that exports can be compared: one table per chart for all files.

    Returns their numbers in one long table. A single listing is named by its record number.
    """
    out = out_dir or run_folder(spark, "snapshot-reports")
    landed = land_snapshot_files(spark, tables_dir, out, repeated=("snapshot_at",))
    filtered = FL.filter_minimums(landed, PAGE_MIN_RATING, PAGE_MIN_INSTALLS).select(
        "*", F.col("path").alias("src_file"), F.col("record_no").alias("src_line")
    )
    status = write_reports(spark, filtered, out, reports=CHARTS)
    return bundle_measures(spark, status, out, FILE_KEY, F.col("src_line").cast("string"))


def app_install_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps whose installs changed since the last export that listed them."""
    landed = SN.land_records(SN.split_snapshots(drops(spark, tables_dir), "snapshot_at"), "snapshot_at")
    return TR.changes_between_exports(landed.select(*FILE_KEY, "app", "installs"))
