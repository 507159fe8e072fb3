"""Reports over exports and arrivals, against plain Python over the same listings and against single-file runs."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from applens.jobs import catalogue, intake, mail, snapshots
from applens.schema import CLEANED_FIELDS
from tests.compare import duck, rows_of_duck, rows_of_spark
from tests.conftest import tables


def test_picked_dashboard_equals_filtered_listings(spark):
    folder, pick = tables("sf0.001"), {"categories": ["GAME", "TOOLS"], "min_rating": 4.2, "min_installs": 1000}
    long = intake_rows(catalogue.dashboard_for_filter(spark, folder, **pick))
    listings = [r for r in catalogue.listings(spark, folder).collect()
                if r.category in pick["categories"] and (r.rating or 0) >= 4.2 and r.installs >= 1000]
    assert long["kpi_summary", None, None, "total_apps"] == len(listings) > 0
    assert long["kpi_summary", None, None, "total_installs"] == sum(r.installs for r in listings)
    first = min(listings, key=lambda r: (r.loaded_at, r.src_file, r.src_line))
    assert long["preview_rows", f"{first.src_file}:{first.src_line}", None, "installs"] == first.installs
    for chart in (catalogue.category_performance, catalogue.cumulative_installs, catalogue.installs_by_country):
        for row in chart(spark, folder, **pick).collect():
            row = row.asDict()
            item = row.get("category") or row.get("country")
            for name in ("total_reviews", "installs", "total_installs"):
                if name in row:
                    assert long[chart.__name__, item, row.get("month"), name] == row[name]


def intake_rows(df):
    return {(r.report, r.item, r.month, r.measure): r.value for r in df.collect()}


def test_reports_of_a_file_depend_on_that_file_alone(spark, scratch):
    together = snapshots.reports_per_snapshot(spark, tables("sf0.01"))
    paths = [r.path for r in together.groupBy("path").count().orderBy("count", ascending=False).limit(2).collect()]
    for i, path in enumerate(paths):
        one = snapshots.drops(spark, tables("sf0.01")).where(f"path = '{path}'")
        one.write.parquet(f"{scratch}/{i}/csv_drops.parquet")
        alone = snapshots.reports_per_snapshot(spark, f"{scratch}/{i}")
        assert rows_of_spark(alone) == rows_of_spark(together.where(f"path = '{path}'"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_install_growth_equals_walk_over_exports(spark, folder):
    times = {r.path: r.snapshot_at for r in snapshots.drops(spark, tables(folder)).select("path", "snapshot_at").collect()}
    seen = defaultdict(dict)
    for r in snapshots.land_snapshot_files(spark, tables(folder)).select("path", "app", "installs").collect():
        if r.app is not None:
            seen[r.path][r.app] = max(seen[r.path].get(r.app, 0), r.installs)
    last, want = {}, set()
    for path in sorted(seen, key=lambda p: (times[p], p.encode())):
        for app, installs in seen[path].items():
            if last.get(app, installs) != installs:
                want.add((app, path, last[app], installs))
            last[app] = installs
    got = snapshots.app_install_growth(spark, tables(folder)).collect()
    assert {(r.app, r.path, r.prev_installs, r.installs) for r in got} == want and len(got) == len(want)
    assert all(r.growth == (r.installs / r.prev_installs - 1 if r.prev_installs else float("inf")) for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_holds_the_newest_listing_of_each_app(spark, folder):
    times = {r.path: r.snapshot_at for r in snapshots.drops(spark, tables(folder)).select("path", "snapshot_at").collect()}
    got = {r.app: r for r in intake.current_catalogue(spark, tables(folder)).collect()}
    landed = catalogue.listings(spark, tables(folder)).collect()
    exported = snapshots.land_snapshot_files(spark, tables(folder)).collect()
    mailed = mail.mail_attachment_rows(spark, tables(folder)).collect()
    assert set(got) == {r.app for r in landed + exported + mailed} - {None}
    values = {("landed", r.src_file, r.src_line): r for r in landed} | {("snapshot", r.path, r.record_no): r for r in exported}
    for r in got.values():
        if r.source != "mail":  # whole listings, never a mix
            assert all(r[c] == values[r.source, r.file, r.record][c] for c in CLEANED_FIELDS)
    for r in exported:
        if r.app is not None:
            best = got[r.app]
            assert (best.exported_at, best.source, best.file, best.record) >= (times[r.path], "snapshot", r.path, r.record_no)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_intake_counts_everything_once(spark, folder):
    rows = intake.daily_intake_report(spark, tables(folder)).collect()
    total = Counter()
    for r in rows:
        total.update({(r.source, c): r[c] for c in ("n_files", "n_records", "n_bad_records", "n_unreadable_files")})
    assert len({(r.source, r.day) for r in rows}) == len(rows)
    bad = snapshots.quarantine_malformed_rows(spark, tables(folder)).count()
    assert total["snapshot", "n_bad_records"] + total["snapshot", "n_unreadable_files"] == bad
    assert total["snapshot", "n_records"] == snapshots.scan_snapshot_csv(spark, tables(folder)).count()
    assert total["snapshot", "n_files"] == snapshots.drops(spark, tables(folder)).count()
    assert total["mail", "n_files"] == mail.mail_csv_attachments(spark, tables(folder)).count()
    lines = rows_of_duck(duck(tables(folder)), "SELECT count(DISTINCT (src_file, src_line)), count(DISTINCT src_file) FROM app_listings")
    assert [(total["landed", "n_records"], total["landed", "n_files"])] == lines


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kpi_history_equals_sums_over_each_file(spark, folder):
    want = {r.path: [0, 0, 0, []] for r in snapshots.drops(spark, tables(folder)).select("path").collect()}
    for r in snapshots.land_snapshot_files(spark, tables(folder)).collect():
        if r.rating is not None and r.rating >= 3.5 and r.installs >= 10000:
            sums = want[r.path]
            sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + r.installs, sums[2] + r.reviews
            sums[3].append(Decimal(str(r.rating)))
    for r in snapshots.snapshot_kpi_history(spark, tables(folder)).collect():
        apps, installs, reviews, ratings = want.pop(r.path)
        mean = (sum(ratings) / len(ratings)).quantize(Decimal("0.01"), ROUND_HALF_EVEN) if ratings else 0
        assert (r.total_apps, r.total_installs, r.total_reviews, r.avg_rating) == (apps, installs, reviews, float(mean))
    assert not want


def test_missing_dashboard_attachment_is_noted(spark, scratch):
    messages = mail.messages(spark, tables("sf0.001"))
    messages.limit(0).write.parquet(f"{scratch}/mail_messages.parquet")
    assert mail.mail_attachments_to_listings(spark, scratch, f"{scratch}/out").count() == 0
    noted = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r.filename, r.record_no, r.reason) for r in noted] == [("apps_data.csv", None, "absent")]
