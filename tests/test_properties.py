"""Properties that must hold whatever the data: sums, monotone filters, partitioning independence."""

import pytest
from pyspark.sql import functions as F

from applens.jobs import catalogue
from applens.operators import aggregates as AG
from applens.operators import cleaning as CL
from applens.operators import filters as FL
from applens.plans import reports as RP
from tests.compare import rows_of_spark
from tests.conftest import tables


def test_type_shares_sum_to_one(spark):
    shares = [r.install_share for r in catalogue.type_install_share(spark, tables("sf0.01")).collect()]
    assert abs(sum(shares) - 1.0) < 1e-12


def test_tighter_filter_never_adds_rows(spark):
    cleaned = catalogue.cleaned_rows(spark, tables("odd"))
    loose = set(map(tuple, CL.distinct_keys(FL.filter_minimums(cleaned, 0, 0)).collect()))
    tight = set(map(tuple, CL.distinct_keys(FL.filter_minimums(cleaned, 4.2, 100000)).collect()))
    assert tight <= loose and len(tight) < len(loose)


@pytest.mark.parametrize("report", [AG.kpi_summary, RP.category_performance, RP.cumulative_installs, RP.installs_by_country])
def test_partitioning_changes_nothing(spark, report):
    raw = catalogue.raw_listings(spark, tables("odd"))

    def run(parts):
        u = CL.collapse_copies(FL.filter_minimums(CL.clean_listings(raw.repartition(parts)), 3.5, 10000))
        return rows_of_spark(report(u))

    assert run(1) == run(13) == run(64)


def test_a_line_copied_into_a_third_of_all_rows(spark):
    from applens.schema import RAW_LISTINGS_SCHEMA
    import datetime as dt

    t = dt.datetime(2024, 1, 1)

    def row(line, installs):
        return ("f.csv", line, t, "App", "GAME", "4.5", "10", "1M", installs, "Free", "0", "Everyone", "Game",
                "May 1, 2023", "1", "4.1 and up", None, None)

    rows = [row(1, "1,000,000+")] * 1000 + [row(i, "10,000+") for i in range(2, 2002)]
    raw = spark.createDataFrame(rows, RAW_LISTINGS_SCHEMA).repartition(16)
    u = CL.collapse_copies(FL.filter_minimums(CL.clean_listings(raw), 3.5, 10000), catalogue.KPI_COLUMNS)
    got = AG.kpi_summary(u).first()
    assert (got.total_apps, got.total_installs, got.avg_rating, got.total_reviews) == (2001, 1_000_000 + 2000 * 10_000, 4.5, 20010)
