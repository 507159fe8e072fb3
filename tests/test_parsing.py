"""Field parsers on hand-picked dirty values, both sides of every rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from applens.functions import parsing as P


def parse(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_installs(spark):
    got = parse(spark, P.parse_installs, ["10,000+", "1,000,000,000+", "0+", "Free", None, "12.7", "1.5e6", "5d", "NaN", " 7 "])
    assert got == [10000, 1000000000, 0, 0, 0, 12, 1500000, 0, 0, 7]


def test_size(spark):
    got = parse(spark, P.parse_size_mb, ["19M", " 19M", "19 M", "512k", "42", "Varies with device", "1,000+", "12MB", "Unknown", "1.2G", None, ""])
    assert got == [19.0, 19.0, 19.0, 0.5, 42.0, None, None, None, None, None, None, None]


def test_rating(spark):
    got = parse(spark, P.parse_rating, ["4.1", "4.5 ", "19", "NaN", "4,5", "N/A", "x", "inf", None, "-nan"])
    assert got == [4.1, 4.5, 19.0, None, None, None, None, None, None, None]


def test_reviews(spark):
    got = parse(spark, P.parse_reviews, ["159", "12.7", "3.0M", "1,234", "2.5k", None, "nan", "-3.9"])
    assert got == [159, 12, 0, 0, 0, 0, 0, -3]


def test_price(spark):
    got = parse(spark, P.parse_price, ["$4.99", "4.99", "0", "Free", "$1,000.00", "Everyone", None, ""])
    assert got == [4.99, 4.99, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_last_updated(spark):
    got = parse(spark, P.parse_last_updated, [
        "January 7, 2018", "january 07, 2018", "JANUARY 7, 2018", "2018-01-07", "February 30, 2018",
        "Jan 7, 2018", "1.0.19", "7/1/2018", "2018-1-7", "January 7, 18", None, "NaN",
    ])
    d = dt.date(2018, 1, 7)
    assert got == [d, d, d, d, None, None, None, None, None, None, None, None]


def test_text_or_nan(spark):
    got = parse(spark, P.text_or_nan, ["4.0.3 and up", "everyone", None, "", "NaN", "N/A", " x "])
    assert got == ["4.0.3 and up", "everyone", "nan", "nan", "nan", "nan", " x "]


@pytest.mark.parametrize("token", ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                                   "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])
def test_every_missing_token_is_null(spark, token):
    assert parse(spark, P.missing_to_null, [token]) == [None]


def test_near_tokens_are_kept(spark):
    assert parse(spark, P.missing_to_null, ["none", "Null", " NaN", "N/a"]) == ["none", "Null", " NaN", "N/a"]


def test_num_agrees_with_a_plain_statement_of_the_rule(spark):
    """Random texts over digits, signs, points, exponents, spaces and letters, checked in one Spark job."""
    import random
    import re

    rule = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")

    def expected(text):
        stripped = text.strip(" \t")
        return float(stripped) if rule.fullmatch(stripped) else None

    rnd = random.Random(11)
    alphabet = "0123456789+-.eE \tdfx,"
    texts = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 7))) for _ in range(3000)})
    got = dict(spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", P.num(F.col("raw"))).collect())
    wrong = [(t, got[t], expected(t)) for t in texts if got[t] != expected(t)]
    assert not wrong, wrong[:10]


def test_field_parsers_agree_with_plain_statements(spark):
    import random
    import re

    from applens.schema import MISSING_TOKENS

    rule = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")

    def num(text):
        s = text.strip(" \t")
        return float(s) if rule.fullmatch(s) else None

    def size(text):
        if text is None or text in MISSING_TOKENS:
            return None
        u = text.upper()
        if "M" in u:
            return num(u.replace("M", ""))
        if "K" in u:
            v = num(u.replace("K", ""))
            return None if v is None else v / 1024
        return None if "VARIES WITH DEVICE" in u else num(u)

    def installs(text):
        # a count beyond the BIGINT range is unreadable as a whole number, like any junk text
        v = None if text is None or text in MISSING_TOKENS else num(text.replace("+", "").replace(",", ""))
        return 0 if v is None or not -(2**63) <= int(v) < 2**63 else int(v)

    def price(text):
        v = None if text is None or text in MISSING_TOKENS else num(text.replace("$", ""))
        return 0.0 if v is None else v

    rnd = random.Random(5)
    pieces = ["1", "9", "0", ",", "+", ".", "5", "M", "m", "k", "K", "$", " ", "Free", "Varies with device", "e3", "G", "NaN"]
    texts = sorted({"".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5))) for _ in range(3000)})
    df = spark.createDataFrame([(t,) for t in texts], "raw string").select(
        "raw", P.parse_size_mb(F.col("raw")).alias("s"), P.parse_installs(F.col("raw")).alias("i"), P.parse_price(F.col("raw")).alias("p")
    )
    wrong = [(r.raw, (r.s, r.i, r.p), (size(r.raw), installs(r.raw), price(r.raw)))
             for r in df.collect() if (r.s, r.i, r.p) != (size(r.raw), installs(r.raw), price(r.raw))]
    assert not wrong, wrong[:10]


def test_dates_agree_with_python_strptime(spark):
    import random
    import re

    long_form, iso_form = re.compile(r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}"), re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

    def expected(text):
        try:
            if long_form.fullmatch(text):
                return dt.datetime.strptime(text, "%B %d, %Y").date()
            if iso_form.fullmatch(text):
                return dt.datetime.strptime(text, "%Y-%m-%d").date()
        except ValueError:
            return None
        return None

    rnd = random.Random(3)
    months = ["January", "february", "MARCH", "Apr", "May", "June", "Sept", "December", "Decembe"]
    texts = set()
    for _ in range(3000):
        if rnd.random() < 0.6:
            texts.add(f"{rnd.choice(months)} {rnd.randint(0, 35)}, {rnd.randint(1, 2999):04d}")
        else:
            texts.add(f"{rnd.randint(0, 2999):04d}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}")
    texts = sorted(texts)
    got = dict(spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", P.parse_last_updated(F.col("raw"))).collect())
    wrong = [(t, got[t], expected(t)) for t in texts if got[t] != expected(t)]
    assert not wrong, wrong[:10]
