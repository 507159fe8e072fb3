"""Values the dashboard page needs before any filter is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_init(df: DataFrame, default_max: int = 1_000_000_000) -> DataFrame:
    """One row: sorted distinct non-null categories and the largest installs value.

    Both come from one aggregate pass; the category set is built partially
    per task, so only distinct categories move.
    """
    return df.agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.coalesce(F.max("installs"), F.lit(default_max)).cast("long").alias("max_installs"),
    )
