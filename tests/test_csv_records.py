"""Splitting whole CSV files into records, and the snapshot scan built on it."""

import datetime as dt

from pyspark.sql import functions as F
from applens.sources.csv_records import split_file

HEADER13 = "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver"


def test_quotes_newlines_bom_and_crlf():
    text = "﻿" + HEADER13 + "\r\n" + '"Note, ""Pro""",TOOLS,4.2,10,1M,"1,000+",Free,0,Everyone,"Tools\nMore","March 1, 2018",1,4.1 and up\r\n'
    recs = split_file("f.csv", text.encode("utf-8"))
    assert len(recs) == 1
    r = recs[0]
    assert (r["status"], r["record_no"], r["app"], r["genres"], r["installs"]) == ("ok", 1, 'Note, "Pro"', "Tools\nMore", "1,000+")
    assert r["sentiment_subjectivity"] is None and r["country"] is None


def test_header_order_extra_column_and_field_counts():
    text = "Country,App,Extra,Category\nUSA,A,x,GAME\n,B,y\nIndia,C,z,TOOLS,more\n\n"
    recs = split_file("g.csv", text.encode())
    assert [(r["record_no"], r["status"], r["n_fields"], r["n_header"]) for r in recs] == [
        (1, "ok", 4, 4), (2, "short", 3, 4), (3, "long", 5, 4)
    ]
    assert (recs[0]["app"], recs[0]["category"], recs[0]["country"], recs[0]["rating"]) == ("A", "GAME", "USA", None)
    # a country column that is present keeps its empty text: only an absent column gives None
    assert split_file("h.csv", b"App,Country\nA,\n")[0]["country"] == ""


def test_blank_lines_outside_quotes_are_no_records():
    text = " \t\r\n\nApp,Genres\n\nA,x\n \t\nB,\"one\n\n \nfour\"\r\n\r\nC\n\" \"\n\n"
    recs = split_file("f.csv", text.encode())
    assert [(r["record_no"], r["status"], r.get("app"), r.get("genres")) for r in recs] == [
        (1, "ok", "A", "x"), (2, "ok", "B", "one\n\n \nfour"), (3, "short", None, None), (4, "short", None, None),
    ]
    assert split_file("g.csv", b"\n \n") == []


def test_invalid_utf8_is_one_encoding_row():
    recs = split_file("bad.csv", (HEADER13 + "\nA\xff\n").encode("latin-1"))
    assert recs == [{"source": "bad.csv", "record_no": None, "status": "encoding", "n_fields": None, "n_header": None}]
