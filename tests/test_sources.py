"""Readers: CSV files round trip, and scan_or_empty on a missing table."""

import pytest
from pyspark.errors import AnalysisException

from applens.operators.cleaning import listings_table
from applens.plans.reports import category_performance
from applens.schema import CLEANED_LISTINGS_SCHEMA
from applens.sources.csv_files import malformed_csv_rows, read_listing_csv
from applens.sources.csv_records import split_file
from applens.sources.tables import scan_or_empty

HEADER = ["App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price", "Content Rating", "Genres",
          "Last Updated", "Current Ver", "Android Ver"]
ROWS = [
    ('Note, "Pro"', "PRODUCTIVITY", "4.2", "1001", "512k", "5,000+", "Paid", "$4.99", "Everyone", "Tools", "March 1, 2018", "2.0", "5.0 and up"),
    ("写真 Ünïcode ٣", "PHOTOGRAPHY", "NaN", "3.0M", "Varies with device", "Free", "", "Free", "", "", "1.0.19", "", ""),
    ("Two\nlines", "TOOLS", "4.1", "159", "19M", "10,000+", "Free", "0", "Teen", "Tools;Education", "January 7, 2018", "1.2", "4.1 and up"),
]


def test_csv_round_trip(spark, scratch):
    src = spark.createDataFrame(ROWS, HEADER)
    src.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"').csv(f"{scratch}/csv")
    got = read_listing_csv(spark, f"{scratch}/csv")
    rows = sorted((r.app, r.category, r.rating, r.reviews, r.installs, r.type, r.genres) for r in got.collect())
    assert rows == sorted([
        ('Note, "Pro"', "PRODUCTIVITY", "4.2", "1001", "5,000+", "Paid", "Tools"),
        ("写真 Ünïcode ٣", "PHOTOGRAPHY", None, "3.0M", "Free", None, None),
        ("Two\nlines", "TOOLS", "4.1", "159", "10,000+", "Free", "Tools;Education"),
    ])
    assert got.where("sentiment_subjectivity is not null or country is not null").count() == 0
    assert got.where("src_file is null or loaded_at is null").count() == 0


def test_csv_malformed_rows_are_set_aside(spark, scratch):
    folder = f"{scratch}/bad"
    import os

    os.makedirs(folder)
    with open(f"{folder}/apps.csv", "w") as f:
        f.write(",".join(HEADER) + "\n")
        f.write("Good,GAME,4.5,10,1M,100+,Free,0,Everyone,Game,\"May 1, 2023\",1,4.1 and up\n")
        f.write("Short,GAME,4.5\n")
        f.write("Long,GAME,4.5,10,1M,100+,Free,0,Everyone,Game,\"May 1, 2023\",1,4.1 and up,extra\n")
    assert [r.app for r in read_listing_csv(spark, folder).collect()] == ["Good"]
    bad = malformed_csv_rows(spark, folder).collect()
    assert sorted((r.src_line, r.reason, r.n_fields, r.n_header) for r in bad) == [(3, "short", 3, 13), (4, "long", 14, 13)]


def test_csv_folder_with_two_header_orders_reaches_the_charts(spark, scratch):
    row = {"App": "Good", "Category": "GAME", "Rating": "4.5", "Reviews": "10", "Size": "20M", "Installs": "10000+", "Type": "Free",
           "Price": "0", "Content Rating": "Everyone", "Genres": "Game", "Last Updated": "2018-01-07", "Current Ver": "1", "Android Ver": "4.1"}
    for name, order in [("a", HEADER), ("b", HEADER[::-1])]:
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("\n".join([",".join(order), ",".join(row[c] for c in order), "Short,GAME", ""]))
    raw = read_listing_csv(spark, scratch)
    assert raw.count() == raw.select("app").count() == raw.groupBy("category").count().first()["count"] == 2
    assert {(r.app, r.category) for r in raw.collect()} == {("Good", "GAME")}
    chart = category_performance(listings_table(raw)).collect()
    assert [(r.category, r.avg_rating, r.total_reviews) for r in chart] == [("GAME", 4.5, 20)]


def test_large_csv_files_are_split_over_tasks(spark, scratch):
    files = {
        "a.csv": "\ufeff" + "App,Category,Genres\r\n" + "".join(f'"A{k}, ""x""","G{k}\nmore\n\nlines",5" wide\r\n' for k in range(300)) + "short,1\n\nlast,2,3\n\n\n",
        "b.csv": "Category,App\n" + "".join(f"C{k},plain\rtext {k}\n" for k in range(300)) + "no,end",
        "c.csv": 'App,Category\nx,y\n"' + "never closed\n" * 200,
        "d e.csv": "App,Category\nx,\udcff\n",  # deliberately not UTF-8, for the test
        "e.csv": "",
        "f.csv": "\r\n \t\nApp,Category,Genres\r\n\r\n" + "".join(f'"A {k}",x, y\r\n \t\r\n"",,""\r\n\n' for k in range(100)) + 'a,"b,c"\r\n1,2,3,"4,5"\n',
        "g+h [1].csv": "App\n\n \none\n\ntwo",
        "i.csv": " \n\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(text.encode("utf-8", "surrogateescape"))
    want = {name: split_file(name, text.encode("utf-8", "surrogateescape")) for name, text in files.items()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        good, bad = read_listing_csv(spark, scratch), malformed_csv_rows(spark, scratch)
        assert good.rdd.getNumPartitions() > len(files)
        good, bad = good.collect(), bad.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    name = lambda r: r.src_file.rsplit("/", 1)[1]
    got = sorted((name(r), r.src_line, r.app or "", r.category or "", r.genres or "") for r in good)
    assert got == sorted((n, r["record_no"] + 1, r["app"], r["category"] or "", r["genres"] or "") for n, rows in want.items() for r in rows if r["status"] == "ok")
    got = sorted((name(r), r.src_line or 0, r.reason, r.n_fields or 0) for r in bad)
    assert got == sorted((n, (r["record_no"] or -1) + 1, r["status"], r["n_fields"] or 0) for n, rows in want.items() for r in rows if r["status"] != "ok")


def test_files_without_line_breaks_in_fields_need_no_python(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('App,Category,Genres\n"A, ""b""",GAME,"x, y"\n')
    plan = read_listing_csv(spark, scratch)._jdf.queryExecution().toString()
    assert "FileScan csv" in plan and "MapInArrow" not in plan


def test_scan_or_empty_on_missing_path(spark, scratch):
    empty = scan_or_empty(spark, f"{scratch}/no-such-table.parquet")
    assert empty.count() == 0 and empty.schema == CLEANED_LISTINGS_SCHEMA


def test_scan_or_empty_raises_other_errors(spark, scratch):
    with open(f"{scratch}/not-parquet.parquet", "w") as f:
        f.write("this is not parquet")
    with pytest.raises(Exception) as err:
        scan_or_empty(spark, f"{scratch}/not-parquet.parquet").count()
    assert not isinstance(err.value, AssertionError)
