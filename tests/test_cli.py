"""The job registry and the command line."""

from applens.__main__ import main
from applens.jobs import catalogue
from tests.conftest import tables


def test_command_line_writes_a_result(spark, scratch):
    assert main(["kpi_summary", tables("sf0.001"), "--out", f"{scratch}/kpis"]) == 0
    assert spark.read.parquet(f"{scratch}/kpis").count() == 1


def test_command_line_takes_the_user_filter(spark, scratch):
    options = ["--categories", "GAME,TOOLS", "--min-rating", "4.5", "--min-installs", "0"]
    assert main(["kpi_summary", tables("sf0.001"), "--out", f"{scratch}/kpis", *options]) == 0
    kept = catalogue.listings(spark, tables("sf0.001")).where("category IN ('GAME', 'TOOLS') AND rating >= 4.5")
    assert spark.read.parquet(f"{scratch}/kpis").first()["total_apps"] == kept.count() > 0


def test_sql_views_match_the_jobs(spark):
    from applens.jobs.views import register_views

    d = tables("sf0.001")
    assert register_views(spark, d, "t_") == ["t_listings", "t_filtered_listings", "t_request_params"]
    got = spark.sql("SELECT count(*) AS n, sum(installs) AS i FROM t_filtered_listings").first()
    want = catalogue.kpi_summary(spark, d).first()
    assert (got.n, got.i) == (want.total_apps, want.total_installs)
    assert spark.sql("SELECT count(*) FROM t_listings").first()[0] == catalogue.listings(spark, d).count()
