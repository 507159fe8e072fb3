"""Repair landed lines that lost their category, so that all later fields moved one column to the left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.functions import parsing as P
from applens.operators.cleaning import clean_listings
from applens.schema import LISTING_TEXT_FIELDS


def is_shifted() -> Column:
    """Whether a text listing has a number for its category and nothing in its last field."""
    return P.num("category").isNotNull() & P.missing_to_null("android_ver").isNull()


def repaired_listings(lines: DataFrame) -> DataFrame:
    """All distinct text `lines`, cleaned, with shifted ones moved back; `repaired` tells these apart.

    A repaired line gets the category that most of the app's other lines have, the smallest of several equally frequent
    ones. Categories are counted before they are joined, and only repaired lines take part in the join.
    """
    moved = LISTING_TEXT_FIELDS[LISTING_TEXT_FIELDS.index("rating"):]
    before = dict(zip(moved, ["category", *moved], strict=False))
    shifted = F.col("repaired")
    marked = lines.withColumn("repaired", is_shifted())
    fixed = {c: F.when(shifted, F.col(before[c])).otherwise(F.col(c)) for c in moved}
    fixed["category"] = F.when(~shifted, F.col("category"))
    raw = marked.select(*[fixed.get(c, F.col(c)).alias(c) for c in marked.columns])

    known = raw.where(~shifted).select(P.missing_to_null("app").alias("app"), P.missing_to_null("category").alias("category")).dropna()
    most = known.groupBy("app", "category").count().groupBy("app").agg(F.min(F.struct(-F.col("count"), "category")).alias("most"))
    moved_back = clean_listings(raw.where(shifted))
    recovered = moved_back.drop("category").join(most, "app", "left").select(
        *[F.col("most.category").alias(c) if c == "category" else F.col(c) for c in moved_back.columns], F.lit(True).alias("repaired")
    )
    return clean_listings(raw.where(~shifted)).withColumn("repaired", F.lit(False)).unionByName(recovered)
