"""CSV attachments in exported mail. All messages here are made up for the tests."""

from email.message import EmailMessage
from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText

from applens.sources import mail as ML

CSV = b"App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver\nA,GAME,4.5,1,1M,10+,Free,0,Everyone,Game,\"May 1, 2023\",1,4.1 and up\n"


def attachment(name, data, encoding="base64"):
    part = MIMEApplication(data, _subtype="csv")
    if encoding == "quoted-printable":
        from email import encoders

        part = MIMEApplication(data, _subtype="csv", _encoder=encoders.encode_quopri)
    part.add_header("Content-Disposition", "attachment", filename=name)
    return part


def message(*parts):
    msg = MIMEMultipart()
    msg["From"] = "reports@example.com"
    msg["Subject"] = "made-up export"
    msg.attach(MIMEText("see attached"))
    for p in parts:
        msg.attach(p)
    return msg.as_bytes()


def test_csv_parts_numbering_decoys_and_encodings():
    nested = MIMEMultipart()
    nested.attach(attachment("apps_1.csv", CSV, "quoted-printable"))
    raw = message(attachment("apps_data.csv", CSV), attachment("notes.txt", b"x"), attachment("UPPER.CSV", CSV),
                  attachment("apps_data.csv.txt", CSV), nested, attachment("../apps_0.csv", CSV))
    parts = ML.csv_parts(raw)
    assert [(n, name) for n, name, _ in parts] == [(2, "apps_data.csv"), (6, "apps_1.csv"), (7, "../apps_0.csv")]
    assert all(payload == CSV for _, _, payload in parts)


def test_rfc2231_name_and_no_attachment():
    part = MIMEApplication(CSV, _subtype="csv")
    part.add_header("Content-Disposition", "attachment", filename=("utf-8", "", "données.csv"))
    assert [name for _, name, _ in ML.csv_parts(message(part))] == ["données.csv"]
    assert ML.csv_parts(message()) == []
    plain = EmailMessage()
    plain.set_content("no parts at all")
    assert ML.csv_parts(plain.as_bytes()) == []


def test_latest_per_name_and_unread(spark):
    msgs = [
        (1, ["\\Seen"], message(attachment("apps_data.csv", b"old"))),
        (2, [], message(attachment("apps_data.csv", b"first"), attachment("apps_data.csv", b"second"))),
        (3, ["\\Flagged"], message(attachment("apps_0.csv", b"zero"))),
    ]
    df = spark.createDataFrame([(u, "INBOX", f, bytearray(r)) for u, f, r in msgs], "uid long, mailbox string, flags array<string>, raw binary")
    latest = {r.filename: (r.uid, r.part_no, bytes(r.payload)) for r in ML.latest_attachments(ML.csv_attachments(df)).collect()}
    assert latest == {"apps_data.csv": (2, 3, b"second"), "apps_0.csv": (3, 2, b"zero")}
    unread = {r.filename for r in ML.latest_attachments(ML.csv_attachments(ML.unread(df))).collect()}
    assert unread == {"apps_data.csv", "apps_0.csv"}


def test_attachment_listings_synthesize_optional_fields(spark):
    df = spark.createDataFrame([("apps_data.csv", 9, 2, bytearray(CSV)), ("bad.csv", 9, 3, bytearray(b"\xff"))],
                               "filename string, uid long, part_no int, payload binary")
    records = ML.attachment_records(df)
    rows = ML.attachment_listings(records.where("filename = 'apps_data.csv'")).collect()
    assert len(rows) == 1 and rows[0].record_no == 1 and rows[0].country is not None
    assert [(r.filename, r.reason) for r in ML.attachment_quarantine(records).collect()] == [("bad.csv", "encoding")]


def test_attachments_match_an_independent_parse_of_the_export(spark):
    """The exported mailbox, walked again with the standard library's modern API, gives the same attachments."""
    import email
    from email import policy

    from tests.conftest import tables

    messages = spark.read.parquet(f"{tables('sf0.01')}/mail_messages.parquet").select("uid", "raw").collect()
    want = set()
    for m in messages:
        msg = email.message_from_bytes(bytes(m.raw), policy=policy.default)
        leaves = [p for p in msg.walk() if not p.is_multipart()]
        for no, part in enumerate(leaves, start=1):
            name = part.get_filename()
            if name and name.endswith(".csv"):
                want.add((m.uid, no, name, part.get_payload(decode=True)))
    got = {(r.uid, r.part_no, r.filename, bytes(r.payload))
           for r in ML.csv_attachments(spark.read.parquet(f"{tables('sf0.01')}/mail_messages.parquet")).collect()}
    assert got == want and len(got) > 0
