"""Turn text listings into the typed, cleaned listings table.

`clean_listings` is one narrow projection (no shuffle). `collapse_copies`
removes landed copies of a file line. Copies are whole-row equal, so
cleaning commutes with collapsing and a plain `distinct` over the line key
plus any other columns collapses them. `distinct` runs as a hash
aggregate with map-side dedup, whereas `dropDuplicates(key)` keeps the
other columns with `first()`, which over strings forces a sort-based
aggregate. Queries therefore filter, then project the line key and the
columns they need, then collapse: only those rows and columns shuffle.
Whole rows are wide and most of them have no copy, so `distinct_lines`
first finds out, by hashes of the keys, which rows could have one; only
these shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applens.functions import parsing as P
from applens.functions import synthetic as S
from applens.schema import LISTING_KEY


# Cleaning expressions by input shape. Columns are unresolved, name-based and
# immutable, so one list serves every DataFrame of that shape; building it
# costs about a thousand JVM calls, which would otherwise be paid per query.
_FIELDS_BY_SHAPE: dict[tuple[bool, bool, str, str], list[Column]] = {}


def cleaned_fields(raw: DataFrame, file_col: str = "src_file", line_col: str = "src_line") -> list[Column]:
    """Cleaned listing columns of text listings keyed by the columns named file_col and line_col.

    A null raw sentiment_subjectivity or country means the file had no such
    column, so a seeded value is synthesized; a missing token in a file that
    has the column stays null.
    """
    shape = ("sentiment_subjectivity" in raw.columns, "country" in raw.columns, file_col, line_col)
    if shape not in _FIELDS_BY_SHAPE:
        _FIELDS_BY_SHAPE[shape] = _build_fields(*shape)
    return list(_FIELDS_BY_SHAPE[shape])


def _build_fields(has_subj: bool, has_country: bool, file_name: str, line_name: str) -> list[Column]:
    file_col, line_col = F.col(file_name), F.col(line_name)
    subj = F.col("sentiment_subjectivity") if has_subj else F.lit(None).cast("string")
    country = F.col("country") if has_country else F.lit(None).cast("string")
    installs = P.parse_installs("installs")
    price = P.parse_price("price")
    return [
        P.missing_to_null("app").alias("app"),
        P.missing_to_null("category").alias("category"),
        P.parse_rating("rating").alias("rating"),
        P.parse_reviews("reviews").alias("reviews"),
        P.parse_size_mb("size").alias("size_mb"),
        installs.alias("installs"),
        P.missing_to_null("type").alias("type"),
        price.alias("price"),
        P.text_or_nan("content_rating").alias("content_rating"),
        P.missing_to_null("genres").alias("genres"),
        P.parse_last_updated("last_updated").alias("last_updated"),
        P.missing_to_null("current_ver").alias("current_ver"),
        P.text_or_nan("android_ver").alias("android_ver"),
        (price * installs).alias("revenue"),
        F.when(subj.isNull(), S.seeded_unit("subjectivity", file_col, line_col))
        .otherwise(P.num(P.missing_to_null(subj)))
        .alias("sentiment_subjectivity"),
        F.when(country.isNull(), S.seeded_country(file_col, line_col))
        .otherwise(P.missing_to_null(country))
        .alias("country"),
    ]


def clean_listings(raw: DataFrame) -> DataFrame:
    """Clean landed text listings row by row; keeps every row, copies included."""
    return raw.select("src_file", "src_line", "loaded_at", *cleaned_fields(raw, "src_file", "src_line"))


# Hashes of keys fall into slots, one bit each: 64 in a number, up to 64 numbers in a block, and at most 131,072 blocks
# for any input. These are 537 million slots in about 80 MB.
_BLOCK_BITS = 17


def _slot(hashed: Column) -> tuple[Column, Column, Column]:
    """The block of a hash's slot, the number in the block that holds it, and the slot's bit in that."""
    six_bits = lambda start: F.shiftrightunsigned(hashed, start).bitwiseAND(63)
    return hashed.bitwiseAND((1 << _BLOCK_BITS) - 1), six_bits(_BLOCK_BITS).cast("tinyint"), six_bits(_BLOCK_BITS + 6).cast("int")


def _slots(hashes: DataFrame) -> DataFrame:
    block, number, bit = _slot(F.col("hash"))
    slots = hashes.select(block.alias("block"), number.alias("number"), bit.alias("bit"))
    numbers = slots.groupBy("block", "number").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    return numbers.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("numbers"))


def key_slots(key: list[str], rows: DataFrame) -> DataFrame:
    """The slots of all keys in `rows`."""
    return _slots(rows.select(F.xxhash64(*key).alias("hash")))


def repeated_slots(key: list[str], *tables: DataFrame) -> DataFrame:
    """The slots of all keys that occur more than once in `tables` taken together. Only a hash of each key is shuffled."""
    hashes = reduce(DataFrame.unionAll, [t.select(F.xxhash64(*key).alias("hash")) for t in tables])
    return _slots(hashes.groupBy("hash").count().where("count > 1"))


def split_by_slots(rows: DataFrame, key: list[str], slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` whose key is certainly in none of `slots`, and the others, which any other key of the same slot joins.

    The slots have a bounded size, so every task gets them all and no row is shuffled. The more keys repeat, the more
    rows are among the others.
    """
    block, number, bit = _slot(F.xxhash64(*key))
    looked_up = rows.withColumns({"_block": block, "_number": number, "_bit": bit}).join(
        F.broadcast(slots.select(F.col("block").alias("_block"), F.col("numbers").alias("_numbers"))), "_block", "left"
    )
    hit = F.coalesce(F.getbit(F.col("_numbers")[F.col("_number")], F.col("_bit")), F.lit(0)) == 1
    return looked_up.where(~hit).select(*rows.columns), looked_up.where(hit).select(*rows.columns)


def distinct_lines(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The distinct `rows`; equal rows have equal keys, so only rows that may share theirs are compared and shuffled."""
    key = key or LISTING_KEY
    once, several = split_by_slots(rows, key, repeated_slots(key, rows))
    return once.unionAll(several.distinct())


def collapse_copies(df: DataFrame, columns: list[str] | tuple[str, ...] = (), key: list[str] | None = None) -> DataFrame:
    """One row per file line, keeping the line key and `columns` (all columns when empty).

    Landed copies of a line are whole-row equal, so the distinct rows of
    (key, columns) are exactly one per line.
    """
    if not columns:
        return distinct_lines(df, key)
    keep = list(key or LISTING_KEY) + [c for c in columns if c not in (key or LISTING_KEY)]
    return df.select(*keep).distinct()


def listings_table(raw: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The cleaned listings table: one row per distinct (src_file, src_line)."""
    return collapse_copies(clean_listings(raw), columns)


def distinct_keys(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Distinct line keys of (possibly copied) rows; shuffles only the key columns."""
    return df.select(*(key or LISTING_KEY)).distinct()
