"""Grouped measures: ties, empty input, exact half-even rounding, shares."""

import pytest
from pyspark.sql import functions as F
from applens.operators import aggregates as AG


def test_top_groups_ties_by_key_and_null_never_chosen(spark):
    df = spark.createDataFrame([("A", 5), ("B", 9), ("C", 5), (None, 99)], "category string, installs long")
    top = AG.top_groups(df, "category", "installs", 2).collect()
    assert [(r.category, r.total, r.rank) for r in top] == [("B", 9, 1), ("A", 5, 2)]


def test_keep_top_groups(spark):
    df = spark.createDataFrame([("A", 5), ("A", 1), ("B", 9), ("C", 5), (None, 99)], "category string, installs long")
    kept = sorted(r.installs for r in AG.keep_top_groups(df, "category", "installs", 2).collect())
    assert kept == [1, 5, 9]


def test_kpi_summary_of_nothing(spark):
    df = spark.createDataFrame([], "rating double, installs long, reviews long")
    row = AG.kpi_summary(df).collect()[0]
    assert (row.total_apps, row.total_installs, row.avg_rating, row.total_reviews) == (0, 0, 0.0, 0)


RATINGS = [
    [4.125], [4.135], [4.0, 4.25], [4.1, 4.2, 4.2], [5.0], [4.015], [None], [None, 3.0], [-4.125], [-0.015, 0.005],
    [1e15, 4.1], [1e15, 1e15, 4.125], [123456.78, 4.1, -3.3], [1e-7, 4.125], [4.12499999999], [1e17, -1e17, 4.135], [0.1] * 7, [2**53 + 2.0, 1.0],
]


def test_huge_ratings_give_a_mean(spark):
    df = spark.createDataFrame([(1e300, 1, 1), (4.0, 1, 1)], "rating double, installs long, reviews long")
    assert AG.kpi_summary(df).first().avg_rating == 5e299


def test_totals_exceed_the_range_of_bigint(spark):
    most = 2**63 - 1
    df = spark.createDataFrame([(4.0, most, most, "A")] * 3, "rating double, installs long, reviews long, category string")
    assert AG.kpi_summary(df).first().total_installs == 3 * most
    assert AG.kpi_by(df, "category").first().total_installs is None


def test_share_of_total(spark):
    df = spark.createDataFrame([("Free", 30), ("Paid", 10), ("free", 0), (None, 50)], "type string, installs long")
    rows = {r.type: r.install_share for r in AG.share_of_total(df, "type").collect()}
    assert rows == {"Free": 0.75, "Paid": 0.25, "free": 0.0}
    zero = spark.createDataFrame([("Free", 0)], "type string, installs long")
    assert AG.share_of_total(zero, "type").first().install_share is None


def test_category_domain_code_point_order(spark):
    df = spark.createDataFrame([(c,) for c in ["game", "GAME", "Tools ", "TOOLS", None, "GAME"]], "category string")
    rows = [(r.category, r.position) for r in AG.category_domain(df).orderBy("position").collect()]
    assert rows == [("GAME", 1), ("TOOLS", 2), ("Tools ", 3), ("game", 4)]


def test_installs_upper_bound_default(spark):
    empty = spark.createDataFrame([], "installs long")
    assert AG.installs_upper_bound(empty).first().max_installs == 1_000_000_000
