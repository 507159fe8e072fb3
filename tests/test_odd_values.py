"""Values that a shifted row, a changing clock or an unusual file can bring."""

import datetime as dt
from email.message import EmailMessage

from pyspark.sql import functions as F
from applens.operators import aggregates as AG
from applens.plans import reports
from applens.sources.csv_records import split_file
from applens.sources.mail import csv_parts


def test_a_review_count_in_the_rating_field(spark):
    rows = [("A", 159000000.0, 10, 5), ("A", 4.0, 20, 6), ("B", 4.125, 1, 1), ("B", 1e35, None, None)]
    df = spark.createDataFrame(rows, "category string, rating double, installs long, reviews long")
    assert AG.kpi_summary(df.limit(2)).first()["avg_rating"] == 79500002.0
    assert {r["category"]: r["avg_rating"] for r in AG.round_rating(df.where("rating < 1e30")).collect()} == {"A": 79500002.0, "B": 4.12}
    assert AG.kpi_summary(df).count() == 1


def test_a_lone_carriage_return_is_data():
    content = b'App,Category\r\na\rb,GAME\n"c\rd\r\ne",TOOLS\r\n'  # made up for the test
    assert [(r["app"], r["category"]) for r in split_file("f", content)] == [("a\rb", "GAME"), ("c\rd\r\ne", "TOOLS")]


def test_attachment_names_are_not_trimmed():
    mail = EmailMessage()
    mail.set_content("text")
    for name in (" pad.csv ", " pad.csv", "plain.csv"):
        mail.add_attachment(b"x", maintype="text", subtype="csv", filename=name)
    assert [name for _, name, _ in csv_parts(mail.as_bytes())] == [" pad.csv", "plain.csv"]


def test_top_category_charts_read_the_table_once(spark, tmp_path):
    schema = "app string, category string, type string, country string, rating double, installs long, size_mb double, revenue double, android_ver string, content_rating string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "t"))
    plan = reports.installs_by_country(spark.read.parquet(str(tmp_path / "t")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
