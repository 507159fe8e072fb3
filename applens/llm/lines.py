"""Remove lines that many documents share, except from the last document that holds them.

Documents are taken in batches, the largest ids first. What is known of their lines lies in sorted runs: tables with one
row for each line, bucketed and sorted by its hash. A new batch leaves out the lines that a run already knows to be
frequent, and adds a run with the rest. Runs of one level are merged into a run of the next as soon as there are enough
of them, so a line lies in few runs however many batches have come.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.llm.common import arrow_map, doc_field, may_have_key, row_key, stored, texts_of
from applens.session import run_folder

#: Batches that a table is taken in, and runs of one level that are merged into one.
BATCHES, FAN_IN = 6, 3


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line without white space at its ends and with small letters, if it has `min_chars` characters."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """How many documents hold each line, and the last of them, in sorted runs on the shared storage.

    Batches must come in descending order of their ids. A line that enough documents of earlier batches hold is settled:
    the one that keeps it is known, and later batches add nothing about it.
    """

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.levels: dict[int, list[str]] = defaultdict(list)
        self.files: dict[str, str] = {}

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        self.files[name] = run_folder(self.spark, f"line-run-{level}")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        lines.write.bucketBy(buckets, "line").sortBy("line").option("path", self.files[name]).format("parquet").saveAsTable(name)
        self.levels[level].append(name)

    def _runs(self, names: list[str]) -> DataFrame:
        # Spark 4.1 takes a union of bucketed tables for one dealt by bucket, which it isn't, so the plain files are read.
        merged = self.spark.read.schema(self.spark.table(names[0]).schema).parquet(*[self.files[name] for name in names])
        return merged.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id"))

    def add(self, lines: DataFrame) -> None:
        """Take in a batch with a row of `line` and `id` for each document and line."""
        new = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keep_id"))
        for name in (n for names in self.levels.values() for n in names):
            new = new.join(self.spark.table(name).where(F.col("n_docs") >= self.min_docs), "line", "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            full = self.levels.pop(level)
            self._write(self._runs(full), level + 1)
            self._forget(full)
            level += 1

    def frequent(self) -> DataFrame:
        """`line` and `keep_id` of all lines that enough documents hold, as a table of its own; the runs are given up."""
        names = [n for names in self.levels.values() for n in names]
        found = stored(self._runs(names).where(F.col("n_docs") >= self.min_docs).select("line", "keep_id"), "frequent-lines")
        self._forget(names)
        self.levels.clear()
        return found

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")  # the catalogue's entry; the files stay with the rest of the run


def _batch(docs: DataFrame, id_col: str, batches: int) -> Column:
    """The batch of a document: about equal numbers of ids in each, the largest in batch 0 and nulls in the last."""
    shares = [k / batches for k in range(1, batches)]
    edges = docs.agg(F.percentile_approx(id_col, shares, 1000)).first()[0] or []
    return sum((F.coalesce(F.col(id_col) < edge, F.lit(True)).cast("int") for edge in sorted(set(edges))), F.lit(0))


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the lines that `min_docs` documents or more hold; the largest id keeps them.

    Lines are compared without ASCII white space at their ends and with A-Z as small letters; those of fewer than
    `min_chars` characters always stay. Returns the columns of `docs` as the struct `doc`, `n_lines` (before dropping),
    `n_dropped` and as `kept` the other lines, joined by line feeds. A document loses a line everywhere it has it. A null
    or empty text is one empty line. Ids must be numbers; a null one is smaller than any other. Each row counts as a
    document, and rows that share the largest id all keep the line. An empty table gives an empty result. Other columns
    are only passed on.
    """
    key = row_key(id_col, text_col).alias("key")

    def hashes(rows):
        for batch in rows:
            row, line = [], []
            for i, text in enumerate(texts_of(batch.column("text"))):
                own = {h for part in text.split(b"\n") if (h := line_hash(part, min_chars))}
                row += [i] * len(own)
                line += own
            yield {"key": batch.column("key").take(row), "line": line, "batch": batch.column("batch").take(row)}

    rows = docs.select(key, F.col(text_col).alias("text"), _batch(docs, id_col, batches).alias("batch"))
    found = stored(arrow_map(rows, hashes, f"key {rows.schema['key'].dataType.simpleString()}, line binary, batch int"), "document-lines")
    runs = LineRuns(docs.sparkSession, min_docs)
    for k in range(batches):
        runs.add(found.where(F.col("batch") == k).select("line", F.col("key.id").alias("id")))
    shared = found.join(runs.frequent(), "line").where(~F.col("key.id").eqNullSafe(F.col("keep_id")))
    gone = stored(shared.select("key", "line").distinct().groupBy("key").agg(F.collect_list("line").alias("gone")), "dropped-lines")

    def cut(rows):
        for batch in rows:
            out = {"n_lines": [], "n_dropped": [], "kept": []}
            for text, gone in zip(texts_of(doc_field(batch, text_col)), batch.column("gone").to_pylist(), strict=True):
                n, left = text.count(b"\n") + 1, text
                if gone:
                    gone = set(gone)
                    lines = [x for x in text.split(b"\n") if line_hash(x, min_chars) not in gone]
                    left = b"\n".join(lines)
                for name, value in zip(out, (n, n - len(lines) if gone else 0, left), strict=True):
                    out[name].append(value)
            yield {"doc": batch.column("doc")} | out

    touched, rest = may_have_key(docs.select(key, F.struct("*").alias("doc")), gone)
    whole = rest.withColumn("gone", F.lit(None).cast("array<binary>"))
    schema = f"doc {docs.schema.simpleString()}, n_lines long, n_dropped long, kept binary"
    return arrow_map(touched.join(gone, "key", "left").unionByName(whole).select("doc", "gone"), cut, schema)
