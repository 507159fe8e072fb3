"""Split whole CSV files, held as binary cells, into listing records.

Splitting a file needs its header (column order varies between exports)
and a quote-aware tokenizer (quoted fields hold commas, doubled quotes and
line breaks), so it runs as a small per-file Python step in
`mapInArrow`. Files are spread over tasks by Spark; everything after the
split (missing tokens, cleaning, quarantine, aggregation) is built-in
Spark expressions.
"""

from __future__ import annotations

import csv
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from applens.schema import HEADER_TO_COLUMN, LISTING_TEXT_FIELDS, OPTIONAL_TEXT_FIELDS

RECORD_FIELDS = LISTING_TEXT_FIELDS + OPTIONAL_TEXT_FIELDS

# Status of a record: 'ok', 'short' / 'long' (field count differs from the header's),
# or 'encoding' for a file that is not valid UTF-8 (one row, no record number).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("n_header", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in RECORD_FIELDS]
)

# The largest field size that the parser can be told.
MAX_FIELD = 2 ** (8 * struct.calcsize("l") - 1) - 1
BOM = "﻿"


def parse_rows(text: str) -> list[list[str]]:
    """The fields of each record. Records end at a line feed; a carriage return elsewhere is data.

    A line outside quotes that is empty or holds only spaces and tabs is no record.
    """
    # The parser sees a carriage return within a line as an unused character.
    mark = next(chr(c) for c in range(0xFDD0, 0xFDF0) if chr(c) not in text)
    lines, rows, begins = io.StringIO(re.sub(r"\r(?!\n)", mark, text), newline="\n"), [], True

    def filled():
        nonlocal begins
        for line in lines:
            if not begins or line.strip(" \t\r\n"):
                begins = False
                yield line

    for row in csv.reader(filled()):
        rows.append([field.replace(mark, "\r") for field in row])
        begins = True  # the next line that the parser takes begins a record
    return rows


def column_positions(header: list[str]) -> dict[str, int]:
    position: dict[str, int] = {}
    for i, name in enumerate(header):
        col = HEADER_TO_COLUMN.get(name)
        if col is not None and col not in position:
            position[col] = i
    return position


def to_record(source: str, no: int, fields: list[str], n_header: int, position: dict[str, int]) -> dict:
    n = len(fields)
    rec = {"source": source, "record_no": no, "n_fields": n, "n_header": n_header}
    if n == n_header:
        rec["status"] = "ok"
        for col in RECORD_FIELDS:
            i = position.get(col)
            rec[col] = fields[i] if i is not None else None
    else:
        rec["status"] = "short" if n < n_header else "long"
    return rec


def split_file(source: str, content: bytes) -> list[dict]:
    """Records of one headed CSV file, numbered from 1, with raw (untouched) text values.

    A field is None only when the header lacks its column.
    """
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return [{"source": source, "record_no": None, "status": "encoding", "n_fields": None, "n_header": None}]
    if text.startswith(BOM):
        text = text[1:]
    rows = parse_rows(text)
    if not rows:
        return []
    position = column_positions(rows[0])
    return [to_record(source, no, fields, len(rows[0]), position) for no, fields in enumerate(rows[1:], start=1)]


ARROW_SCHEMA = pa.schema(
    [pa.field(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string()) for f in RECORD_SCHEMA.fields]
)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(MAX_FIELD)
    for batch in batches:
        sources, repeated = batch.column("source").to_pylist(), batch.schema.names[2:]
        contents = batch.column("content")
        for i, source in enumerate(sources):
            recs = split_file(source, contents[i].as_py())
            if recs:
                records = pa.RecordBatch.from_pylist(recs, schema=ARROW_SCHEMA)
                for name in repeated:
                    records = records.append_column(batch.schema.field(name), pa.repeat(batch.column(name)[i], len(recs)))
                yield records


def split_csv_files(files: DataFrame, source_col: str, content_col: str, *repeated: str) -> DataFrame:
    """One row per record (or per undecodable file) of each (source, content) file row.

    The columns `repeated` of a file are given to each of its records, so that these need no join to get them.
    """
    rows = files.select(files[source_col].alias("source"), files[content_col].alias("content"), *repeated)
    return rows.mapInArrow(_split_batches, T.StructType(RECORD_SCHEMA.fields + [rows.schema[name] for name in repeated]))
