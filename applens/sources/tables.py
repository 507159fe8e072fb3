"""Read the landed applens tables by name from a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from applens.operators.cleaning import listings_table
from applens.schema import CLEANED_LISTINGS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def scan_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned listings of the landed table at `path`, or an empty table of the same shape.

    Only a missing input is turned into an empty table; any other load
    error is raised.
    """
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], CLEANED_LISTINGS_SCHEMA)
        raise
    return listings_table(raw)
