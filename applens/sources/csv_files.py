"""Listing CSV files on a file system, such as the dashboard's `apps_data.csv`.

Exports with different column orders can lie in one folder: a first pass
finds each file's header, and files with the same one are read together by
Spark's CSV reader, many tasks to a large file. Only files with line breaks
within fields, which can't be read from the middle, are split whole, one
task to a file.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applens.functions.parsing import missing_to_null
from applens.schema import LISTING_TEXT_FIELDS, OPTIONAL_TEXT_FIELDS
from applens.sources.csv_records import BOM, RECORD_FIELDS, RECORD_SCHEMA, column_positions, parse_rows, split_csv_files

# Quoted fields, each closed in its line, and fields without quotes.
PLAIN_LINE = r'^(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+\r?$'


def _file_columns() -> list[Column]:
    """The file's path and the time it was changed."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return [path.alias("source"), F.col("_metadata.file_modification_time").alias("loaded_at")]


def _outline(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its header line, whether all of it is UTF-8, and whether every line is a record of its own."""
    line, blank = F.col("value"), F.col("value").rlike(r"^[ \t\r]*$")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"), "value"
    )
    odd = (line.contains('"') & ~line.rlike(PLAIN_LINE)) | line.contains('\r"') | (line == BOM) | (line == f"{BOM}\r")
    return lines.groupBy("file").agg(
        F.min_by(F.when(~blank, line), F.when(~blank, F.col("place"))).alias("header"),
        F.bool_and(F.is_valid_utf8(line)).alias("valid"), F.bool_and(~odd).alias("plain"),
    )


def _as_paths(files: list[str]) -> list[str]:
    return [re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(f)) for f in files]


def _plain_records(spark: SparkSession, files: list[str], header: list[str]) -> DataFrame:
    """The records of files with one header, in the columns of `split_csv_files`, with loaded_at.

    A record's number follows from its place in its block and the sizes of the blocks before it.
    """
    names = [f"c{i}" for i in range(len(header))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in [*names, "malformed"])).options(
        header=True, lineSep="\n", quote='"', escape='"', emptyValue="", nullValue="\0", columnNameOfCorruptRecord="malformed",
        columnPruning=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    rows = reader.csv(_as_paths(files)).select(
        "*", *_file_columns(), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    )
    blocks = rows.groupBy("source", "block").agg(F.min("place").alias("first"), F.count("place").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(blocks.select("source", "block", "first", before.alias("before")), ["source", "block"])
    # Spark gives the text of malformed records only with another column, so the first one is always looked at.
    good = F.col("malformed").isNull() & ~F.coalesce(F.length(names[0]) < 0, F.lit(False))
    n_fields = F.when(good, len(header)).otherwise(F.size(F.split(F.regexp_replace("malformed", '"[^"]*"', ""), ",")))
    text = lambda i: F.regexp_replace(F.coalesce(names[i], F.lit("")), r"\r\z", "") if i == len(names) - 1 else F.coalesce(names[i], F.lit(""))
    position = column_positions(header)
    fields = [F.when(good, text(position[c])).alias(c) if c in position else F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS]
    return rows.select(
        "source", (F.col("place") - F.col("first") + F.col("before") + 1).cast("int").alias("record_no"),
        F.when(good, "ok").when(n_fields < len(header), "short").otherwise("long").alias("status"),
        n_fields.alias("n_fields"), F.lit(len(header)).alias("n_header"), *fields, "loaded_at",
    )


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files at `path`. Only one row per file comes to the driver, which lists the files anyway."""
    by_header, whole = defaultdict(list), []
    for row in _outline(spark, path).collect():
        if row.plain and row.valid and row.header is not None:
            by_header[row.header.removeprefix(BOM).removesuffix("\r")].append(row.file)
        elif row.header is not None or not row.valid:
            whole.append(row.file)
    parts = [_plain_records(spark, files, parse_rows(header)[0]) for header, files in by_header.items()]
    if whole:
        files = spark.read.format("binaryFile").load(_as_paths(whole)).select(*_file_columns(), "content")
        parts.append(split_csv_files(files, "source", "content").join(files.drop("content"), "source"))
    nothing = spark.createDataFrame([], RECORD_SCHEMA).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    return reduce(DataFrame.unionByName, parts or [nothing])


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Text listings of the CSV file or folder at `path`, in the form that cleaning takes; missing tokens are null.

    src_line counts the file's records, the header being 1; loaded_at is the file's modification time. An optional
    column that the header lacks is null, so cleaning synthesizes it. `malformed_csv_rows` lists what is left out.
    A file with line breaks within fields must fit in a task's memory; others can have any size.
    """
    return _records(spark, path).where(F.col("status") == "ok").select(
        F.col("source").alias("src_file"), (F.col("record_no") + 1).alias("src_line"), "loaded_at",
        *[missing_to_null(c).alias(c) for c in LISTING_TEXT_FIELDS], *OPTIONAL_TEXT_FIELDS,
    )


def malformed_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Records with another number of fields than their file's header ('short', 'long'), and files that are not UTF-8."""
    return _records(spark, path).where(F.col("status") != "ok").select(
        F.col("source").alias("src_file"), (F.col("record_no") + 1).alias("src_line"), F.col("status").alias("reason"),
        "n_fields", "n_header",
    )
