"""Row filters: null handling and Unicode rules."""

from pyspark.sql import functions as F

from applens.operators import filters as FL


def names(df):
    return sorted((r[0] for r in df.select("app").collect()), key=lambda x: (x is None, x))


def apps(spark, values):
    return spark.createDataFrame([(v,) for v in values], "app string")


def test_no_digits_any_script(spark):
    kept = FL.filter_no_digits(apps(spark, ["Map", "Map 2", "Map ٣", None]))
    assert names(kept) == ["Map", None]


def test_not_contains_s(spark):
    kept = FL.filter_not_contains_s(apps(spark, ["Map", "Maps", "Sky", "Fuß", "ſun", None]))
    assert names(kept) == ["Fuß", "Map", None]


def test_name_length_counts_code_points(spark):
    combining = "e" + "́" * 29  # 30 code points
    kept = FL.filter_name_length(apps(spark, ["a" * 30, "a" * 31, combining, combining + "x", None]), 30)
    assert sorted(names(kept)) == sorted(["a" * 30, combining])


def test_android_version(spark):
    df = spark.createDataFrame([(v,) for v in ["4.0.3 and up", "9", "10 and up", "2.3 and up", "Varies with device", "nan"]], "android_ver string")
    assert [r[0] for r in FL.filter_android_version(df).collect()] == ["4.0.3 and up", "9"]


def test_prefix_and_not_prefix_on_null(spark):
    df = spark.createDataFrame([(v,) for v in ["TOOLS", "tools", "PHOTOGRAPHY", "GAME", "game", None]], "category string")
    assert sorted(r[0] for r in FL.filter_prefix(df, "category", ["T", "P"]).collect()) == ["PHOTOGRAPHY", "TOOLS"]
    kept = [r[0] for r in FL.filter_not_prefix(df, "category", ["A", "C", "G", "S"]).collect()]
    assert sorted(kept, key=lambda x: (x is None, x)) == ["PHOTOGRAPHY", "TOOLS", "game", "tools", None]


def test_minimums_drop_null_rating_even_at_zero(spark):
    df = spark.createDataFrame([(None, 5), (0.0, 0), (3.5, 10000), (3.49, 10000), (4.0, 9999)], "rating double, installs long")
    assert FL.filter_minimums(df, 0, 0).count() == 4
    assert FL.filter_minimums(df, 3.5, 10000).count() == 1


def test_categories_empty_pick_keeps_nulls(spark):
    df = spark.createDataFrame([("GAME",), ("game",), ("Tools ",), (None,)], "category string")
    assert FL.filter_categories(df, []).count() == 4
    assert [r[0] for r in FL.filter_categories(df, ["GAME", "TOOLS"]).collect()] == ["GAME"]


def test_thresholds_null_fails(spark):
    df = spark.createDataFrame([(4.0, 600), (None, 600), (4.0, None)], "rating double, reviews long")
    assert FL.filter_thresholds(df, ("rating", ">", 3.5), ("reviews", ">", 500)).count() == 1


def test_update_month_and_size(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2018, 1, 31), 20.0), (dt.date(2019, 2, 1), 80.0), (None, 80.01), (dt.date(2020, 1, 1), None)],
                               "last_updated date, size_mb double")
    assert FL.filter_update_month(df, 1).count() == 2
    assert FL.filter_size_between(df, 20, 80).count() == 2


def test_local_hours(spark):
    import datetime as dt

    utc = dt.timezone.utc
    # 03:29 UTC is 08:59 in India; 03:30 is 09:00; 11:29 is 16:59; 11:30 is 17:00
    times = [dt.datetime(2024, 1, 1, 3, 29, tzinfo=utc), dt.datetime(2024, 1, 1, 3, 30, tzinfo=utc),
             dt.datetime(2024, 1, 1, 11, 29, tzinfo=utc), dt.datetime(2024, 1, 1, 11, 30, tzinfo=utc)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "request_id long, requested_at timestamp")
    kept = sorted(r[0] for r in FL.filter_local_hours(df, "requested_at", 9, 17).select("request_id").collect())
    assert kept == [1, 2]
