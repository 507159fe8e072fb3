"""The dashboard's chart tables.

Each report takes U, the cleaned listings after the user filter (one row
per file line), and returns the table behind one chart. The chart's own
filters come first so Catalyst can push them to the scan; ranked top-k
subsets rank the summed categories, never single listings. With `by`, a
report is made apart for each value of those columns, which lead its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from applens.functions import exact as EX
from applens.functions import formatting as FMT
from applens.functions import labels as LB
from applens.functions import text as TX
from applens.operators import aggregates as AG
from applens.operators import filters as FL
from applens.operators import trends as TR


# Cleaned columns each chart reads from U.
CATEGORY_PERFORMANCE_COLUMNS = ("category", "rating", "size_mb", "last_updated", "installs", "reviews")
FREE_VS_PAID_COLUMNS = ("type", "installs", "revenue", "android_ver", "size_mb", "content_rating")
CUMULATIVE_COLUMNS = ("app", "category", "rating", "reviews", "size_mb", "last_updated", "installs")
SIZE_VS_RATING_COLUMNS = ("app", "category", "rating", "reviews", "sentiment_subjectivity", "installs", "size_mb")
GROWTH_TRENDS_COLUMNS = ("app", "category", "reviews", "last_updated", "installs")


def in_category_performance() -> Column:
    return FL.thresholds(("rating", ">=", 4.0), ("size_mb", ">=", 10.0)) & (F.month("last_updated") == 1)


def category_performance(u: DataFrame, k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 1: top k categories by installs among rating >= 4.0, size >= 10 MB, updated in January.

    One aggregate gives installs (for ranking), mean rating and reviews.
    """
    kept = u.where(in_category_performance()).where(F.col("category").isNotNull())
    per_cat = kept.groupBy(*by, "category").agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("long").alias("total"),
        F.count("rating").alias("rated_rows"),
        *EX.rating_sums(F.col("rating")),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("total_reviews"),
    )
    return performance_of_categories(per_cat, k, by)


def performance_of_categories(per_cat: DataFrame, k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 1 from one row per category."""
    if by:
        top = AG.keep_top_cells(per_cat, "category", "total", k, by)
    else:
        top = per_cat.orderBy(F.desc("total"), F.asc("category")).limit(k)
    return AG.with_mean_rating(top, *by, "category", "avg_rating", "total_reviews").select(
        "*", FMT.reviews_label(F.col("total_reviews")).alias("reviews_label")
    )


def sort_report(report: DataFrame, by: str = "avg_rating", key: str = "category") -> DataFrame:
    """The report's rows ordered by `by` then `key`, numbered from 1 (the report holds at most k rows)."""
    pos = F.row_number().over(Window.orderBy(F.asc_nulls_last(by), F.asc(key))).cast("int")
    return report.select(key, by, pos.alias("position"))


def in_free_vs_paid() -> Column:
    return (
        FL.installs_or_revenue(10000)
        & TX.android_4_to_9(F.col("android_ver"))
        & FL.thresholds(("size_mb", ">", 15.0), ("content_rating", "==", "Everyone"))
    )


def free_vs_paid_share(u: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 2, page version: installs, revenue and install share per type."""
    kept = u.where(in_free_vs_paid()).where(F.col("type").isNotNull())
    totals = kept.groupBy(*by, "type").agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("long").alias("total_installs"),
        AG.exact_double_sum("revenue").alias("total_revenue"),
    )
    return shares_of_types(totals, by)


def shares_of_types(totals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 2, page version, from one row per type."""
    grand = F.sum("total_installs").over(Window.partitionBy(*by))
    return totals.select(
        *by, "type", "total_installs", "total_revenue",
        F.when(grand != 0, F.col("total_installs") / grand).alias("install_share"),
    )


def free_vs_paid_top_categories(u: DataFrame, k: int = 3, max_name: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 2, app version: mean installs and revenue per type within the top k categories."""
    kept = FL.filter_name_length(u.where(in_free_vs_paid()), max_name)
    cells = kept.groupBy(*by, "category", "type").agg(
        F.sum("installs").alias("installs"), F.count("installs").alias("n"), F.sum(F.col("revenue").cast("decimal(38,6)")).alias("revenue")
    )
    return means_of_types(cells, k, by)


def means_of_types(cells: DataFrame, k: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 2, app version, from one row per category and type."""
    in_top = AG.keep_top_cells(cells, "category", "installs", k, by).where(F.col("type").isNotNull())
    return in_top.groupBy(*by, "type").agg(
        F.try_divide(F.sum("installs"), F.sum("n")).alias("avg_installs"), AG.exact_double_sum("revenue").alias("total_revenue")
    )


def installs_by_country(
    u: DataFrame, k: int = 5, excluded_prefixes: tuple[str, ...] = ("A", "C", "G", "S"), by: tuple[str, ...] = ()
) -> DataFrame:
    """Chart 3: installs per country for the top k categories not starting with the excluded letters."""
    kept = FL.filter_not_prefix(u, "category", list(excluded_prefixes))
    cells = kept.groupBy(*by, "category", "country").agg(F.sum("installs").alias("installs"))
    return AG.group_sum(AG.keep_top_cells(cells, "category", "installs", k, by), "country", "installs", "total_installs", by)


def installs_by_country_all(u: DataFrame) -> DataFrame:
    return AG.group_sum(u, "country", "installs", "total_installs")


def in_cumulative_installs() -> Column:
    return (
        FL.thresholds(("rating", ">=", 4.2), ("reviews", ">", 1000)) & F.col("size_mb").between(20.0, 80.0)
        & TX.has_no_digit(F.col("app"))
        & F.coalesce(TX.starts_with_any(F.col("category"), ["T", "P"]), F.lit(False))
    )


def cumulative_installs(u: DataFrame, threshold: float = 0.25, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 4: monthly installs, running total and growth for T and P categories."""
    kept = u.where(in_cumulative_installs()).withColumn("category", LB.translate(F.col("category"), LB.TREND_LABELS))
    return running_series(TR.monthly_totals(kept, by=by), threshold, by)


def running_series(series: DataFrame, threshold: float = 0.25, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 4 from one row per category and month."""
    growth = TR.growth_column(by=by)
    return series.select(
        *by, "category", "month", "installs", TR.running_column(by=by).alias("cumulative_installs"), growth.alias("growth")
    ).withColumn("high_growth", F.col("growth") > threshold)


def size_vs_rating(u: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 5: one row per well-rated popular app in the nine bubble categories; not aggregated."""
    kept = (
        u.where(
            FL.thresholds(("rating", ">", 3.5), ("reviews", ">", 500), ("sentiment_subjectivity", ">", 0.5), ("installs", ">", 50000))
        )
        .where(F.col("category").isin(LB.BUBBLE_CATEGORIES))
        .where(TX.has_no_letter_s(F.col("app")))
    )
    return kept.select(
        *by, "src_file", "src_line", "app", "category",
        LB.translate(F.col("category"), LB.BUBBLE_LABELS).alias("label_category"),
        "size_mb", "rating", "installs",
        (F.col("category") == "GAME").alias("highlight"),
    )


def in_growth_trends() -> Column:
    return (
        F.coalesce(F.col("reviews") > 500, F.lit(False))
        & TX.not_starting_with_any(F.col("app"), ["x", "y", "z", "X", "Y", "Z"])
        & TX.has_no_letter_s(F.col("app"))
        & F.coalesce(TX.starts_with_any(F.col("category"), ["E", "C", "B"]), F.lit(False))
    )


def growth_trends(u: DataFrame, threshold: float = 0.20, days: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 6: monthly installs of E, C and B categories, growth and 30-day high-growth intervals."""
    kept = u.where(in_growth_trends()).withColumn("category", LB.translate(F.col("category"), LB.BUBBLE_LABELS))
    return growth_series(TR.monthly_totals(kept, by=by), threshold, days, by)


def growth_series(series: DataFrame, threshold: float = 0.20, days: int = 30, by: tuple[str, ...] = ()) -> DataFrame:
    """Chart 6 from one row per category and month."""
    marked = series.select(*by, "category", "month", "installs", TR.growth_column(by=by).alias("growth")).withColumn(
        "high_growth", F.col("growth") > threshold
    )
    return marked.withColumn("interval_end", F.when(F.col("high_growth"), F.date_add("month", days)))


PREVIEW_COLUMNS = ["src_file", "src_line", "app", "category", "rating", "reviews", "size_mb", "installs", "type", "price", "last_updated"]


def preview_rows(u: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in file order (loaded_at, src_file, src_line), numbered from 1.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its
    own top n, so only n rows per task reach the final merge.
    """
    order = [F.asc_nulls_last("loaded_at"), F.asc("src_file"), F.asc("src_line")]
    first = u.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.select(pos.alias("position"), *PREVIEW_COLUMNS)


def measures(report: DataFrame, name: str, by: tuple[str, ...] = (), listing: Column | None = None) -> DataFrame:
    """A report in long form: one row for each of its rows and numeric columns, so that all reports fit one table.

    `item` names the row: its category, type or country, or `listing` for reports of single listings
    (by default the file and line).
    """
    kinds = dict(report.dtypes)
    if "src_file" in kinds:
        item = F.concat_ws(":", "src_file", "src_line") if listing is None else listing
    else:
        item = next((F.col(c) for c in ("category", "type", "country") if c in kinds), F.lit(None).cast("string"))
    month = F.col("month") if "month" in kinds else F.lit(None).cast("date")
    numbers = [c for c, kind in kinds.items() if kind in ("bigint", "double", "decimal(38,0)")]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return report.select(*by, F.lit(name).alias("report"), item.alias("item"), month.alias("month"), F.inline(values))
