"""Grouped measures: KPI tiles, per-group sums and means, top-k groups.

All aggregates are declarative, so Spark runs them as partial (map-side)
then final aggregation: a hot category or country is pre-aggregated in
every task before the shuffle, and only one row per group and task moves.
Grouping drops null keys, as the dashboard does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applens.functions import exact as EX
from applens.functions import formatting as FMT


def _long_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


# Partial sums behind the KPI tiles, with their types. Install and review totals may exceed the range of BIGINT.
KPI_SUMS = {
    "total_apps": "bigint", "total_installs": "decimal(38,0)", "total_reviews": "decimal(38,0)", "rated_rows": "bigint", **EX.RATING_SUMS,
}


def kpi_columns(rating: str = "rating") -> list[Column]:
    """Partial KPI state: rows, installs, reviews, rated rows and the parts of the exact rating sum."""
    return [
        F.count(F.lit(1)).alias("total_apps"),
        *[F.coalesce(F.sum(F.col(c).cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,0)").alias(f"total_{c}") for c in ("installs", "reviews")],
        F.count(rating).alias("rated_rows"),
        *EX.rating_sums(F.col(rating)),
    ]


def kpi_sums(add: Callable[[Column], Column] = F.sum) -> list[Column]:
    """The KPI state of rows that hold KPI states."""
    return [add(F.col(name)).cast(kind).alias(name) for name, kind in KPI_SUMS.items()]


def kpi_tiles(df: DataFrame, totals: str = "bigint") -> DataFrame:
    """Turn partial KPI state into the four tiles (avg_rating half-even to 2 places); missing state counts as none.

    Totals have the type `totals`, and are null where it can't hold them.
    """
    total = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,0)")).try_cast(totals).alias(c)
    return df.select(
        *[c for c in df.columns if c not in KPI_SUMS],
        F.coalesce("total_apps", F.lit(0)).cast("long").alias("total_apps"),
        total("total_installs"),
        F.coalesce(EX.rounded_mean(F.col("rated_rows")), F.lit(0.0)).alias("avg_rating"),
        total("total_reviews"),
    )


def kpi_summary(df: DataFrame) -> DataFrame:
    """One row: row count, summed installs, mean rating (half-even, 2 places), summed reviews; 0s when empty."""
    return kpi_tiles(df.agg(*kpi_columns()), "decimal(38,0)")


def kpi_by(df: DataFrame, *keys: str) -> DataFrame:
    """The four KPI tiles per group of non-null keys."""
    kept = df.where(_all_not_null(keys))
    return kpi_tiles(kept.groupBy(*keys).agg(*kpi_columns()))


def _all_not_null(keys: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def category_domain(df: DataFrame, key: str = "category") -> DataFrame:
    """Distinct non-null values numbered from 1 in code-point order."""
    values = df.select(key).where(F.col(key).isNotNull()).distinct()
    return values.select(key, F.row_number().over(Window.orderBy(key)).cast("int").alias("position"))


def installs_upper_bound(df: DataFrame, default: int = 1_000_000_000) -> DataFrame:
    """Largest installs value, or `default` when the table is empty."""
    return df.agg(F.coalesce(F.max("installs"), F.lit(default)).cast("long").alias("max_installs"))


def group_sum(
    df: DataFrame, key: str, measure: str = "installs", alias: str = "total_installs", by: tuple[str, ...] = ()
) -> DataFrame:
    """Sum of `measure` per non-null key, apart for each value of `by`."""
    return df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(_long_sum(measure).alias(alias))


def group_totals(df: DataFrame, key: str, measure: str = "installs") -> DataFrame:
    return group_sum(df, key, measure, "total")


def top_groups(df: DataFrame, key: str = "category", measure: str = "installs", k: int = 10) -> DataFrame:
    """The k non-null keys with the largest summed measure; ties by key ascending; (key, total, rank).

    The ordering and limit run as TakeOrderedAndProject over the per-key
    totals, so at most k rows ever leave the aggregation.
    """
    top = group_totals(df, key, measure).orderBy(F.desc("total"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc(key))).cast("int")
    return top.select(key, F.col("total"), rank.alias("rank"))


def keep_top_groups(df: DataFrame, key: str = "category", measure: str = "installs", k: int = 3) -> DataFrame:
    """Rows whose key is among the top k; a semi join against at most k broadcast keys."""
    top = top_groups(df, key, measure, k).select(key)
    return df.join(F.broadcast(top), on=key, how="left_semi")


def keep_top_cells(cells: DataFrame, key: str, measure: str, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Of a table already summed by `key` and maybe another column, the rows of the top k non-null keys.

    With `by`, each of its values has its own top k.

    Ranks as `top_groups` does, but in one pass: the windows only see one row for each pair of values.
    """
    total = F.coalesce(F.sum(measure).over(Window.partitionBy(*by, key)), F.lit(0))
    ranked = cells.where(F.col(key).isNotNull()).withColumn("key_total", total)
    ranked = ranked.withColumn("key_rank", F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc("key_total"), F.asc(key))))
    return ranked.where(F.col("key_rank") <= k).drop("key_total", "key_rank")


def share_of_total(df: DataFrame, key: str, measure: str = "installs") -> DataFrame:
    """Per non-null key: total and its share of the sum over all keys (null when that sum is 0).

    The grand total is a window over the per-key totals, which hold one row
    per key, so no row-level data is gathered into one task.
    """
    totals = group_sum(df, key, measure, "total_installs")
    grand = F.sum("total_installs").over(Window.partitionBy())
    return totals.select(
        key, "total_installs", F.when(grand != 0, F.col("total_installs") / grand).alias("install_share")
    )


def exact_double_sum(c: str, dtype: str = "decimal(38,6)") -> Column:
    """Sum of a double column through exact decimals, so the result does not depend on row order."""
    return F.coalesce(F.sum(F.col(c).cast(dtype)), F.lit(0)).cast("double")


def with_mean_rating(sums: DataFrame, *columns: str) -> DataFrame:
    """`columns` of a table with rated_rows and the parts of their sum; the column avg_rating is their plain mean."""
    mean = EX.plain_mean(F.col("rated_rows")).alias("avg_rating")
    return sums.select(*[mean if c == "avg_rating" else F.col(c) for c in columns])


def category_measures(df: DataFrame) -> DataFrame:
    """Per non-null category: rows, installs sum and mean, mean rating, reviews and revenue sums."""
    sums = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_apps"),
            _long_sum("installs").alias("total_installs"),
            F.avg("installs").alias("avg_installs"),
            _long_sum("reviews").alias("total_reviews"),
            exact_double_sum("revenue").alias("total_revenue"),
            F.count("rating").alias("rated_rows"),
            *EX.rating_sums(F.col("rating")),
        )
    )
    return with_mean_rating(sums, "category", "n_apps", "total_installs", "avg_installs", "avg_rating", "total_reviews", "total_revenue")


def format_counts(df: DataFrame) -> DataFrame:
    """Per non-null category: summed installs as '1,234,567' and summed reviews as '1,234 Reviews'."""
    totals = df.where(F.col("category").isNotNull()).groupBy("category").agg(
        _long_sum("installs").alias("i"), _long_sum("reviews").alias("r")
    )
    return totals.select("category", FMT.thousands(F.col("i")).alias("installs_text"), FMT.reviews_label(F.col("r")).alias("reviews_label"))


def round_rating(df: DataFrame) -> DataFrame:
    """Per non-null category with a rating: mean rating, exact, half-even to 2 places."""
    sums = (
        df.where(F.col("category").isNotNull() & F.col("rating").isNotNull())
        .groupBy("category")
        .agg(F.count("rating").alias("n"), *EX.rating_sums(F.col("rating")))
    )
    return sums.select("category", EX.rounded_mean(F.col("n")).alias("avg_rating"))


def rating_histogram(df: DataFrame, step: float = 0.5) -> DataFrame:
    """Listings per non-null category and rating bucket [b, b + step); unrated listings are left out."""
    bucket = (F.floor(F.col("rating") / step) * step).cast("double")
    return (
        df.where(F.col("category").isNotNull() & F.col("rating").isNotNull())
        .groupBy("category", bucket.alias("rating_bucket"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )
