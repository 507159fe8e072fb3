"""Monthly series: gaps, zeros and infinite growth."""

import datetime as dt
from applens.plans import reports as RP

SERIES = [
    (dt.date(2018, 1, 1), 100), (dt.date(2018, 2, 1), 125), (dt.date(2018, 5, 1), 150), (dt.date(2018, 6, 1), 0),
    (dt.date(2018, 7, 1), 0), (dt.date(2018, 8, 1), 50), (dt.date(2018, 9, 1), 100),
]


def series(spark):
    return spark.createDataFrame([("X", m, i) for m, i in SERIES], "category string, month date, installs long")


def test_growth_trends_relabels_and_marks(spark):
    rows = [
        ("src", i, "Bob", "BEAUTY", 4.0, 600, dt.date(2018, m, 1), inst)
        for i, (m, inst) in enumerate([(1, 100), (2, 125), (3, 100)])
    ]
    u = spark.createDataFrame(rows, "src_file string, src_line int, app string, category string, rating double, reviews long, last_updated date, installs long")
    got = sorted((r.category, r.month, r.high_growth, r.interval_end) for r in RP.growth_trends(u).collect())
    assert got == [
        ("सुंदरता", dt.date(2018, 1, 1), False, None),
        ("सुंदरता", dt.date(2018, 2, 1), True, dt.date(2018, 3, 3)),
        ("सुंदरता", dt.date(2018, 3, 1), False, None),
    ]
