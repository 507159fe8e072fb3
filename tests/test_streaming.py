"""Streaming jobs on small landing folders: copies across batches, restarts, snapshot order."""

import datetime as dt
import os

from applens.operators import aggregates as AG
from applens.operators import cleaning as CL
from applens.schema import CLEANED_LISTINGS_SCHEMA, RAW_LISTINGS_SCHEMA
from applens.streaming import common
from applens.streaming import listings as SL
from applens.streaming import requests as SR
from applens.streaming import snapshots as SS
from tests.compare import rows_of_spark

T0 = dt.datetime(2024, 1, 1, 0, 0)


def listing(file, line, loaded, app="A", rating="4.5", installs="10,000+"):
    return (file, line, loaded, app, "GAME", rating, "600", "20M", installs, "Free", "0", "Everyone", "Game",
            "January 7, 2018", "1", "4.1 and up", None, None)


def land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_LISTINGS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_incremental_clean_with_copy_in_later_batch_and_restart(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    first = [listing("f1", 2, T0), listing("f1", 3, T0), listing("f1", 3, T0)]
    second = [listing("f1", 2, T0), listing("f2", 2, T0 + dt.timedelta(hours=1), rating="NaN")]
    land(spark, f"{landing}/b0", first)
    SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)
    assert SL.cleaned_listings(spark, out).count() == 2
    land(spark, f"{landing}/b1", second)
    SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)
    SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)  # nothing new: no rows repeated
    got = SL.cleaned_listings(spark, out)
    want = CL.listings_table(spark.createDataFrame(first + second, RAW_LISTINGS_SCHEMA))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_kpi_stream_equals_batch(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    b0 = [listing("f1", i, T0, rating=r) for i, r in enumerate(["4.5", "3.4", "NaN", "5.0"], start=2)]
    b1 = [listing("f1", 2, T0, rating="4.5"), listing("f2", 2, T0 + dt.timedelta(days=2), rating="4.125", installs="1,000,000+")]
    land(spark, f"{landing}/b0", b0)
    SL.kpi_stream(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)
    land(spark, f"{landing}/b1", b1)
    SL.kpi_stream(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)
    got = SL.kpis(spark, out)
    u = CL.collapse_copies(CL.clean_listings(spark.createDataFrame(b0 + b1, RAW_LISTINGS_SCHEMA)))
    want = AG.kpi_summary(u.where("rating >= 3.5 and installs >= 10000"))
    assert rows_of_spark(got) == rows_of_spark(want)


def drop(path, snap_hours, arrive_hours, app):
    header = "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver"
    body = f"{app},GAME,4.5,600,20M,\"10,000+\",Free,0,Everyone,Game,\"January 7, 2018\",1,4.1 and up\n"
    return (path, T0 + dt.timedelta(hours=snap_hours), T0 + dt.timedelta(hours=arrive_hours), bytearray((header + "\n" + body).encode()))


def test_snapshot_refresh_ignores_late_older_files(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    batches = [[drop("s1.csv", 1, 1, "One")], [drop("s3.csv", 3, 3, "Three")], [drop("s2.csv", 2, 4, "Two")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SS.DROP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{landing}/b{i}")
        SS.refresh_stream(SS.drop_stream(spark, f"{landing}/*", 1), out, ck)
    published = SS.published_listings(spark, out).collect()
    assert [(r.path, r.app) for r in published] == [("s3.csv", "Three")]
    current = SS.published(spark, out)
    assert os.path.exists(f"{current[2]}/reports/kpi_summary".replace("file:", ""))


def test_continuous_trigger_picks_up_new_files(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land(spark, f"{landing}/b0", [listing("f1", 2, T0)])
    query = SL.category_installs_stream(SL.listing_stream(spark, f"{landing}/*"), out, ck, every_seconds=1)
    try:
        query.processAllAvailable()
        land(spark, f"{landing}/b1", [listing("f2", 2, T0 + dt.timedelta(hours=1)), listing("f1", 2, T0)])
        query.processAllAvailable()
    finally:
        query.stop()
    rows = [(r.category, r.total_installs, r.n_apps) for r in SL.category_installs(spark, out).collect()]
    assert rows == [("GAME", 20000, 2)]


def test_requests_stream_counts_late_requests_once(spark, scratch):
    from applens.streaming import requests as SR

    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    utc = dt.timezone.utc

    def req(rid, when):
        return (rid, when, "api", "s-1", None, None, None)

    newer = dt.datetime(2024, 3, 11, 4, 0, tzinfo=utc)   # 09:30 in India
    older = dt.datetime(2024, 3, 1, 4, 0, tzinfo=utc)    # ten days earlier, arrives later
    for i, rows in enumerate([[req(1, newer)], [req(2, older)], [req(2, older)]]):
        spark.createDataFrame(rows, SR.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i}")
    SR.requests_by_hour_stream(SR.request_stream(spark, f"{landing}/*", 1), out, ck)
    assert [tuple(r) for r in SR.requests_by_hour(spark, out).collect()] == [("api", 9, 2)]


def test_lines_a_year_late_count_once_after_a_restart(spark, scratch):
    landing, out, ck, clean, clean_ck = (f"{scratch}/{name}" for name in ("landing", "out", "ck", "clean", "clean-ck"))
    late = listing("old", 2, T0 - dt.timedelta(days=400))
    for i, rows in enumerate([[listing("f1", 2, T0)], [late, late], [late, listing("f1", 2, T0)]]):
        land(spark, f"{landing}/b{i}", rows)
        SL.kpi_stream(SL.listing_stream(spark, f"{landing}/*"), out, ck)
        SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*"), clean, clean_ck)
    assert SL.kpis(spark, out).first()["total_apps"] == 2
    assert sorted(r.src_file for r in SL.cleaned_listings(spark, clean).collect()) == ["f1", "old"]


def test_new_checkpoint_on_existing_output_repeats_no_line(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, f"{landing}/b0", [listing("f1", 2, T0), listing("f1", 3, T0)])
    for run in range(2):
        SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*"), out, f"{scratch}/ck{run}")
    assert SL.cleaned_listings(spark, out).count() == 2


def test_readers_see_every_row_once_around_a_compaction(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for k in range(4):
        land(spark, f"{landing}/b{k}", [listing("f1", 10 * k + i, T0 + dt.timedelta(days=k)) for i in range(3)])
    SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)
    before = SL.cleaned_listings(spark, out)
    want = rows_of_spark(before)
    assert len(want) == 12
    merged = common.compact(spark, f"{out}/listings", CLEANED_LISTINGS_SCHEMA, by_day=True)
    assert merged == 3  # the latest part stays
    assert rows_of_spark(before) == rows_of_spark(SL.cleaned_listings(spark, out)) == want
    land(spark, f"{landing}/b9", [listing("f1", 0, T0), listing("f1", 99, T0)])  # one line is an old copy
    SL.incremental_clean(SL.listing_stream(spark, f"{landing}/*", 1), out, ck)
    assert common.compact(spark, f"{out}/listings", CLEANED_LISTINGS_SCHEMA, by_day=True) == 2
    assert SL.cleaned_listings(spark, out).count() == 13
    SL.cleaned_listings(spark, out).limit(1).write.parquet(f"{out}/listings/part=merged-unfinished/key_day=0")  # a compaction that was stopped
    assert SL.cleaned_listings(spark, out).count() == 13


def test_late_answers_leave_the_report_when_they_come(spark, scratch):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    asked = [(1, at(0), "api", "s", None, None, None), (2, at(0), "api", "s", None, None, None), (3, at(5), "page", "t", None, None, None)]
    answers = [[(1, at(10)), (9, at(1))], [(2, at(10.5)), (1, at(10)), (3, None)], [(3, at(4))]]
    spark.createDataFrame(asked + asked[:1], SR.REQUEST_SCHEMA).write.parquet(f"{scratch}/requests/0")
    seen = []
    for k, rows in enumerate(answers):
        spark.createDataFrame(rows, SR.RESPONSE_SCHEMA).write.parquet(f"{scratch}/responses/{k}")
        SR.answer_log_stream(SR.response_stream(spark, f"{scratch}/responses/*"), f"{scratch}/out", f"{scratch}/ck-responses")
        SR.answer_log_stream(SR.request_stream(spark, f"{scratch}/requests/*"), f"{scratch}/out", f"{scratch}/ck-requests")
        seen.append({r.request_id: (r.reason, r.wait_ms) for r in SR.unanswered_requests(spark, f"{scratch}/out").collect()})
    assert seen == [{2: ("none", None), 3: ("none", None)}, {2: ("late", 10500.0), 3: ("none", None)}, {2: ("late", 10500.0)}]
