"""Jobs that follow apps over many exports, and the dashboard made from files, against plain walks over the same rows."""

import csv
import os
from collections import Counter, defaultdict

import pytest

from applens.__main__ import main
from applens.jobs import catalogue, intake
from applens.operators import versions as VS
from applens.schema import RAW_LISTINGS_SCHEMA
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import tables

FIELDS = "app string, exported_at timestamp, source string, file string, record int, category string, type string, price double, content_rating string, installs long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_a_walk_over_the_exports(spark, scratch, folder):
    rows = intake.arrivals(spark, tables(folder), scratch).select(*[c.split()[0] for c in FIELDS.split(", ")]).collect()
    chosen = defaultdict(dict)
    for r in rows:
        best = chosen[r.app].get(r.exported_at)
        if best is None or (r.source, r.file.encode(), r.record) > (best.source, best.file.encode(), best.record):
            chosen[r.app][r.exported_at] = r
    want = []
    for app, by_time in chosen.items():
        runs = []
        for at in sorted(by_time):
            r = by_time[at]
            state = (r.category, r.type, r.price, r.content_rating)
            if not runs or runs[-1][1] != state:
                runs.append([at, state, []])
            runs[-1][2].append(r.installs)
        ends = [run[0] for run in runs[1:]] + [None]
        want += [(app, at, end, *state, len(n), n[0], n[-1]) for (at, state, n), end in zip(runs, ends, strict=True)]
    got = intake.catalogue_history(spark, tables(folder))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    now = intake.current_catalogue(spark, tables(folder)).select("app", "category", "type", "price", "content_rating")
    assert rows_of_spark(got.where("valid_to IS NULL").select(*now.columns)) == rows_of_spark(now)


def test_a_value_that_returns_starts_a_new_version(spark):
    at = ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-03", "2024-01-05"]
    kinds = [("Free", "b"), ("Paid", "a"), (None, "b"), (None, "a"), ("Free", "a")]
    rows = spark.createDataFrame([("A", t, "landed", f, 1, "GAME", kind, 0.0, "x", k) for k, (t, (kind, f)) in enumerate(zip(at, kinds, strict=True))],
                                 FIELDS.replace("timestamp", "string")).withColumn("exported_at", VS.F.col("exported_at").cast("timestamp"))
    got = VS.listing_versions(rows).orderBy("valid_from").collect()
    assert [(str(r.valid_from)[:10], str(r.valid_to)[:10], r.type, r.n_listings, r.first_installs, r.last_installs) for r in got] == [
        ("2024-01-01", "2024-01-02", "Free", 1, 0, 0), ("2024-01-02", "2024-01-05", None, 2, 2, 3), ("2024-01-05", "None", "Free", 1, 4, 4),
    ]


def test_only_listings_of_the_latest_exports_are_compared_whole(spark):
    """Made-up listings of 50 apps: 40 exports each, the last in three files; one app has no export time, one has it once."""
    rows = spark.range(50).crossJoin(spark.range(42).withColumnRenamed("id", "n")).selectExpr(
        "concat('App ', id) AS app", "CASE WHEN id > 0 AND (id > 1 OR n = 5) THEN timestamp_seconds(86400 * least(n, 39)) END AS exported_at",
        "'landed' AS source", "concat('f', n % 10) AS file", "CAST(n AS int) AS record", "'GAME' AS category", "'Free' AS type", "0.0D AS price",
        "'x' AS content_rating", "n AS installs",
    )
    compared = VS.of_latest_exports(rows)
    assert 48 * 3 + 42 + 1 <= compared.count() <= 200  # all of the latest exports, and few others by chance
    first = VS.Window.partitionBy("app").orderBy(*[VS.F.desc_nulls_last(c) for c in VS.PRECEDENCE])
    want = rows.withColumn("place", VS.F.row_number().over(first)).where("place = 1").drop("place")
    assert rows_of_spark(VS.newest_listings(rows).select(*rows.columns)) == rows_of_spark(want)
    assert {r.record for r in VS.newest_listings(rows).where("app > 'App 1'").collect()} == {39}


def test_listings_of_exports_have_their_time_without_a_join(spark, scratch):
    """Two made-up exports that both list app A; nothing was landed or mailed."""
    exports = [("new.csv", "2024-02-01", b"App,Installs\nA,50+\nA,70+\n"), ("old.csv", "2024-01-01", b"Installs,App\n5+,B\n10+,A\n")]
    spark.createDataFrame(exports, "path string, day string, content binary").selectExpr(
        "path", "CAST(day AS timestamp) AS snapshot_at", "CAST(day AS timestamp) AS arrived_at", "content"
    ).write.parquet(f"{scratch}/csv_drops.parquet")
    spark.createDataFrame([], RAW_LISTINGS_SCHEMA).write.parquet(f"{scratch}/app_listings.parquet")
    mail = "uid long, mailbox string, received_at timestamp, flags array<string>, raw binary"
    spark.createDataFrame([], mail).write.parquet(f"{scratch}/mail_messages.parquet")
    rows = intake.arrivals(spark, scratch, f"{scratch}/out", copies=True)
    got = rows.where("source = 'snapshot'")
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.file, r.record, str(r.exported_at)[:10], r.app, r.installs) for r in got.collect()) == [
        ("new.csv", 1, "2024-02-01", "A", 50), ("new.csv", 2, "2024-02-01", "A", 70),
        ("old.csv", 1, "2024-01-01", "B", 5), ("old.csv", 2, "2024-01-01", "A", 10),
    ]
    newest = intake.current_catalogue(spark, scratch).collect()
    assert {r.app: (r.file, r.record, r.installs) for r in newest} == {"A": ("new.csv", 2, 70), "B": ("old.csv", 1, 5)}


def test_spellings_of_a_name_share_the_most_frequent_one(spark):
    names = ["Photo Editor"] * 2 + ["photo editor "] * 3 + ["Photo  Editor", "Photo Editor 2", "Fuß Tracker", "FUSS TRACKER", "ﬁx", "FIX", "fix", " \t", None, "x\x1cy", "x y"]
    got = {r.app: (r.main_app, r.n_listings, r.n_spellings) for r in VS.name_spellings(spark.createDataFrame([(n,) for n in names], "app string")).collect()}
    assert got == {
        "Photo Editor": ("photo editor ", 2, 3), "photo editor ": ("photo editor ", 3, 3), "Photo  Editor": ("photo editor ", 1, 3),
        "Photo Editor 2": ("Photo Editor 2", 1, 1), "Fuß Tracker": ("FUSS TRACKER", 1, 2), "FUSS TRACKER": ("FUSS TRACKER", 1, 2),
        "ﬁx": ("FIX", 1, 3), "FIX": ("FIX", 1, 3), "fix": ("FIX", 1, 3), "x\x1cy": ("x\x1cy", 1, 1), "x y": ("x y", 1, 1),
    }


def test_spellings_count_every_listing(spark, scratch):
    apps = Counter(r.app for r in intake.arrivals(spark, tables("odd"), scratch).select("app").collect())
    got = intake.app_name_spellings(spark, tables("odd")).collect()
    assert {r.app: r.n_listings for r in got} == {app: n for app, n in apps.items() if VS.name_form(app)}
    main_of = {r.app: r.main_app for r in got}
    assert all(main_of[name] == name for name in main_of.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_lines_equal_sql_and_the_rest_stays(spark, scratch, folder):
    repaired = catalogue.repair_shifted_listings(spark, tables(folder), scratch)
    assert_same(repaired, duck(tables(folder)), catalogue.REPAIR_SHIFTED_LISTINGS_SQL)
    whole = spark.read.parquet(f"{scratch}/listings")
    before = catalogue.listings(spark, tables(folder))
    keys = repaired.select("src_file", "src_line")
    assert repaired.count() > 0 and whole.count() == before.count()
    rest = whole.where("NOT repaired").select(*before.columns)
    assert rows_of_spark(rest) == rows_of_spark(before.join(keys, ["src_file", "src_line"], "left_anti").select(*before.columns))


def test_reports_read_the_laid_out_table(spark, scratch):
    laid_out = catalogue.listings_by_category(spark, tables("sf0.01"), scratch)
    assert laid_out.count() == catalogue.listings(spark, tables("sf0.01")).count()
    pick = {"categories": ["GAME", "TOOLS"], "min_rating": 4.0, "min_installs": 50_000}
    for job in (catalogue.kpi_summary, catalogue.category_performance, catalogue.growth_trends, catalogue.preview_rows):
        fast = job(spark, tables("sf0.01"), cleaned=f"{scratch}/by_category", **pick)
        assert rows_of_spark(fast) == rows_of_spark(job(spark, tables("sf0.01"), **pick)), job.__name__
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = catalogue.kpi_summary(spark, "", cleaned=f"{scratch}/by_category", **pick)._jdf.queryExecution().explainString(mode)
    for pushed in ("In(category, [GAME,TOOLS])", "GreaterThanOrEqual(rating,4.0)", "GreaterThanOrEqual(installs,50000)"):
        assert pushed in plan.split("PushedFilters")[1]
    assert "Exchange hashpartitioning" not in plan


def test_command_goes_from_csv_files_to_the_dashboard(spark, scratch):
    header = ["App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price", "Content Rating", "Genres", "Last Updated", "Current Ver", "Android Ver"]
    row = lambda app, installs, rating="4.5": [app, "GAME", rating, "600", "20M", installs, "Free", "0", "Everyone", "Game", "January 7, 2018", "1", "4.1 and up"]
    exports = {"2024-01-01": [row("A", "10,000+"), row("B", "50,000+")], "2024-02-01": [row("A", "100,000+"), row("C", "5+"), ["short"]]}
    for day, rows in exports.items():
        os.makedirs(f"{scratch}/in/{day}")
        with open(f"{scratch}/in/{day}/apps.csv", "w", newline="") as f:
            csv.writer(f).writerows([header, *rows])
    assert main(["dashboard_from_csv", f"{scratch}/in/*", "--out", f"{scratch}/numbers"]) == 0
    got = {(r.report, r.item, r.measure): r.value for r in spark.read.parquet(f"{scratch}/numbers").collect()}
    assert got["kpi_summary", None, "total_apps"] == 2 and got["kpi_summary", None, "total_installs"] == 150_000
    assert got["category_performance", "GAME", "total_reviews"] == 1200
    assert spark.read.parquet(f"{scratch}/numbers").select("last_updated").distinct().count() == 1


def test_a_failed_report_is_noted_and_the_others_go_on(spark, scratch, monkeypatch):
    def broken(u):
        raise ValueError("made up for the test")

    monkeypatch.setitem(intake.CATALOGUE_REPORTS, "growth_trends", broken)
    numbers = intake.write_dashboard(spark, intake.current_catalogue(spark, tables("sf0.001")), scratch)
    assert "growth_trends" not in {r.report for r in numbers.select("report").distinct().collect()}
    status = {r.report: r.n_rows for r in spark.read.parquet(f"{scratch}/status").collect()}
    assert status["growth_trends"] is None and status["kpi_summary"] == 1
    for name in list(intake.CATALOGUE_REPORTS):
        monkeypatch.setitem(intake.CATALOGUE_REPORTS, name, broken)
    assert intake.write_dashboard(spark, intake.current_catalogue(spark, tables("sf0.001")), scratch).count() == 0
