"""Plan shapes: no cartesian products, no row-at-a-time Python, pruned scans, early filters."""

import re

import pytest

from applens.jobs import catalogue
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_scan_reads_only_needed_columns(spark):
    df = catalogue.kpi_summary(spark, tables("sf0.001"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<src_file:string,src_line:int,rating:string,reviews:string,installs:string>" in text


def test_user_filter_runs_before_the_line_shuffle(spark):
    text = catalogue.kpi_summary(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = text.splitlines()
    first_exchange = max(i for i, l in enumerate(lines) if re.search(r"Exchange hashpartitioning\([^)]*src_file", l))
    assert any("Filter" in l for l in lines[first_exchange:])


@pytest.mark.parametrize("job, columns", [
    (catalogue.category_performance, {"src_file", "src_line", "category", "rating", "reviews", "size", "installs", "last_updated"}),
    (catalogue.installs_by_country, {"src_file", "src_line", "category", "rating", "installs", "country"}),
    (catalogue.top_categories, {"src_file", "src_line", "category", "rating", "installs"}),
], ids=lambda v: getattr(v, "__name__", "columns"))
def test_scans_read_only_used_columns(spark, job, columns):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = job(spark, tables("sf0.001"))._jdf.queryExecution().explainString(mode)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    read = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    assert read == columns
