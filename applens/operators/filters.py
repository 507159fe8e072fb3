"""Row filters of the dashboard and its charts.

Each takes and returns a DataFrame of cleaned listings, so filters chain
with `DataFrame.transform` and Catalyst fuses them into one predicate.
Null handling follows the dashboard: a comparison with a null fails, a
negated text match keeps nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.functions import formatting as FMT
from applens.functions import text as TX
from applens.functions.labels import BUBBLE_CATEGORIES


def filter_categories(df: DataFrame, categories: list[str] | None) -> DataFrame:
    """Rows whose category is exactly one of `categories`; an empty pick keeps all rows."""
    if not categories:
        return df
    return df.where(F.col("category").isin(list(categories)))


def filter_minimums(df: DataFrame, min_rating: float = 0.0, min_installs: int = 0) -> DataFrame:
    """The user filter: rating >= min_rating and installs >= min_installs; a null rating fails."""
    return df.where((F.col("rating") >= F.lit(float(min_rating))) & (F.col("installs") >= F.lit(int(min_installs))))


_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "==": lambda c, v: c == v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


def thresholds(*comparisons: tuple[str, str, object]) -> Column:
    """AND of (column, operator, constant) comparisons; a null value fails its comparison."""
    conds = [_OPS[op](F.col(name), F.lit(value)) for name, op, value in comparisons]
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def filter_thresholds(df: DataFrame, *comparisons: tuple[str, str, object]) -> DataFrame:
    return df.where(thresholds(*comparisons))


def installs_or_revenue(n: float = 10000) -> Column:
    return (F.col("installs") >= F.lit(n)) | (F.col("revenue") >= F.lit(float(n)))


def filter_installs_or_revenue(df: DataFrame, n: float = 10000) -> DataFrame:
    return df.where(installs_or_revenue(n))


def filter_size_between(df: DataFrame, lo: float = 20, hi: float = 80) -> DataFrame:
    """lo <= size_mb <= hi; a null size fails."""
    return df.where(F.col("size_mb").between(float(lo), float(hi)))


def filter_update_month(df: DataFrame, month: int = 1) -> DataFrame:
    """Last updated in calendar month `month` of any year; a null date fails."""
    return df.where(F.month("last_updated") == month)


def filter_android_version(df: DataFrame) -> DataFrame:
    """android_ver starts with 4 to 9 ('10 and up' and 'nan' fail)."""
    return df.where(TX.android_4_to_9(F.col("android_ver")))


def filter_prefix(df: DataFrame, column: str, prefixes: list[str]) -> DataFrame:
    """Starts with one of the prefixes, case-sensitive; null fails."""
    return df.where(F.coalesce(TX.starts_with_any(F.col(column), prefixes), F.lit(False)))


def filter_not_prefix(df: DataFrame, column: str, prefixes: list[str]) -> DataFrame:
    """Starts with none of the prefixes; null passes."""
    return df.where(TX.not_starting_with_any(F.col(column), prefixes))


def filter_no_digits(df: DataFrame, column: str = "app") -> DataFrame:
    """No decimal digit of any script; null passes."""
    return df.where(TX.has_no_digit(F.col(column)))


def filter_not_contains_s(df: DataFrame, column: str = "app") -> DataFrame:
    """No 's', 'S' or 'ſ'; null passes."""
    return df.where(TX.has_no_letter_s(F.col(column)))


def filter_name_length(df: DataFrame, max_len: int = 30, column: str = "app") -> DataFrame:
    """At most `max_len` code points; null fails."""
    return df.where(F.length(F.col(column)) <= max_len)


def filter_target_categories(df: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Category exactly one of the bubble chart's nine."""
    return df.where(F.col("category").isin(categories or BUBBLE_CATEGORIES))


def filter_local_hours(
    df: DataFrame, ts_column: str, start: int = 9, end: int = 17, zone: str = FMT.INDIA_ZONE
) -> DataFrame:
    """start <= local hour < end on `zone`'s clock; the range does not wrap past midnight."""
    h = FMT.local_hour(F.col(ts_column), zone)
    return df.where((h >= start) & (h < end))
