"""CSV attachments in exported mail (mail_messages).

Walking a MIME tree is per-message Python (the standard `email` package)
run in `mapInArrow`, so messages are parsed in parallel across tasks.
Choosing the latest attachment per file name, splitting it into records
and cleaning them are Spark operators. Attachment names are only data:
no file path is ever built from one.
"""

from __future__ import annotations

import email
import email.utils
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from applens.functions.parsing import missing_to_null
from applens.operators.cleaning import cleaned_fields
from applens.schema import LISTING_TEXT_FIELDS
from applens.sources.csv_records import split_csv_files

ATTACHMENT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("filename", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [pa.field("uid", pa.int64()), pa.field("part_no", pa.int32()), pa.field("filename", pa.string()), pa.field("payload", pa.binary())]
)


def csv_parts(raw: bytes) -> list[tuple[int, str, bytes]]:
    """(part_no, filename, decoded payload) of every leaf part whose file name ends with '.csv'.

    Leaf parts are numbered from 1 in depth-first order. The name comes from
    Content-Disposition, else the Content-Type name parameter, with RFC 2231
    encoding decoded; the match is case-sensitive.
    """
    msg = email.message_from_bytes(bytes(raw))
    out = []
    leaf_no = 0
    for part in msg.walk():
        if part.is_multipart():
            continue
        leaf_no += 1
        # get_filename() would trim the name
        name = part.get_param("filename", part.get_param("name"), "content-disposition")
        if name is not None and (name := email.utils.collapse_rfc2231_value(name)).endswith(".csv"):
            payload = part.get_payload(decode=True)
            out.append((leaf_no, name, payload if isinstance(payload, bytes) else b""))
    return out


# Decoded payloads are handed back to Spark once this many bytes have gathered.
FLUSH_BYTES = 64 << 20


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: dict[str, list] = {"uid": [], "part_no": [], "filename": [], "payload": []}
    held = 0
    for batch in batches:
        uids = batch.column("uid").to_pylist()
        raws = batch.column("raw")
        for i, uid in enumerate(uids):
            for part_no, name, payload in csv_parts(raws[i].as_py()):
                rows["uid"].append(uid)
                rows["part_no"].append(part_no)
                rows["filename"].append(name)
                rows["payload"].append(payload)
                held += len(payload)
            if held >= FLUSH_BYTES:
                yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)
                rows = {k: [] for k in rows}
                held = 0
    if rows["uid"]:
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def csv_attachments(messages: DataFrame) -> DataFrame:
    """One row per CSV attachment: (uid, part_no, filename, payload)."""
    return messages.select("uid", "raw").mapInArrow(_extract, ATTACHMENT_SCHEMA)


def unread(messages: DataFrame) -> DataFrame:
    """Messages whose flags lack '\\Seen'."""
    return messages.where(~F.array_contains(F.col("flags"), "\\Seen"))


def latest_attachments(attachments: DataFrame) -> DataFrame:
    """Per file name, the attachment of the highest uid, then the highest part_no.

    max_by aggregates partially in every task, so a file name sent in many
    messages never gathers its payloads in one place.
    """
    best = F.max_by(F.struct("uid", "part_no", "payload"), F.struct("uid", "part_no"))
    return attachments.groupBy("filename").agg(best.alias("b")).select(
        "filename", F.col("b.uid").alias("uid"), F.col("b.part_no").alias("part_no"), F.col("b.payload").alias("payload")
    )


def attachment_records(attachments: DataFrame) -> DataFrame:
    """Records of each attachment's CSV payload with status, keyed by (filename, record_no)."""
    return split_csv_files(attachments, "filename", "payload").withColumnRenamed("source", "filename")


def attachment_rows(records: DataFrame) -> DataFrame:
    """Well-formed records as text listing fields, missing tokens as null."""
    good = records.where(F.col("status") == "ok")
    return good.select("filename", "record_no", *[missing_to_null(c).alias(c) for c in LISTING_TEXT_FIELDS])


def attachment_quarantine(records: DataFrame) -> DataFrame:
    bad = records.where(F.col("status") != "ok")
    return bad.select("filename", "record_no", F.col("status").alias("reason"), "n_fields", "n_header")


def attachment_listings(records: DataFrame) -> DataFrame:
    """Cleaned listings of one attachment's records: src_file is the name, src_line is record_no + 1.

    Mailed exports carry no optional columns, so subjectivity and country
    are always synthesized from (filename, record_no + 1).
    """
    good = records.where(F.col("status") == "ok").select(
        "filename", "record_no", (F.col("record_no") + 1).alias("src_line"), *LISTING_TEXT_FIELDS
    )
    return good.select("record_no", *cleaned_fields(good, "filename", "src_line"))
