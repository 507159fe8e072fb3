"""Temporary views for SQL users, over the same cleaning rules as the jobs.

    register_views(spark, "/data/catalogue")
    spark.sql("SELECT category, count(*) FROM listings GROUP BY category")

The views are lazy: each query plans them from the landed tables, so
Catalyst prunes columns and pushes filters exactly as for the jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from applens.jobs import catalogue
from applens.jobs import requests as request_jobs
from applens.operators import requests as RQ


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Create temp views `listings` (L), `filtered_listings` (U) and `request_params`; return their names."""
    views = {
        f"{prefix}listings": catalogue.listings(spark, tables_dir),
        f"{prefix}filtered_listings": catalogue.user_filtered(spark, tables_dir),
        f"{prefix}request_params": RQ.parse_request_params(request_jobs.raw_requests(spark, tables_dir)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
