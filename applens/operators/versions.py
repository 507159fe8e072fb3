"""What listings from many exports say about one app: its newest listing, its versions over time, its spellings."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from applens.operators.cleaning import key_slots, split_by_slots

# Of listings of one app, the later export counts; then the greatest source, file and record.
PRECEDENCE = ("exported_at", "source", "file", "record")
VERSION_FIELDS = ("category", "type", "price", "content_rating")
# Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def of_latest_exports(arrivals: DataFrame) -> DataFrame:
    """All `arrivals` from the latest export of their app, and by chance a few older ones. Only names and times are shuffled."""
    key = ["app", "exported_at"]
    latest = arrivals.groupBy("app").agg(F.max("exported_at").alias("exported_at"))
    return split_by_slots(arrivals, key, key_slots(key, latest))[1]


def newest_listings(arrivals: DataFrame) -> DataFrame:
    """One row per app: its listing that takes precedence, whole. `arrivals` has app, the columns of PRECEDENCE and any others.

    Whole listings are sorted to compare them, so older exports are left out first.
    """
    rest = [c for c in arrivals.columns if c not in ("app", *PRECEDENCE)]
    newest = of_latest_exports(arrivals).groupBy("app").agg(F.max(F.struct(*PRECEDENCE, *rest)).alias("listing"))
    return newest.select("app", *[f"listing.{c}" for c in ("source", "file", "record", "exported_at", *rest)])


def listing_versions(arrivals: DataFrame) -> DataFrame:
    """Unbroken runs of an app's exports that agree in VERSION_FIELDS, with the time that each held.

    Every task first reduces its rows to one per app and export time, so a window holds one row for each time that an
    app was exported, however many files list it.
    """
    fields = F.struct(*PRECEDENCE[1:], *VERSION_FIELDS, "installs")
    seen = arrivals.groupBy("app", "exported_at").agg(F.max(fields).alias("x")).select("app", "exported_at", "x.*")
    ordered = Window.partitionBy("app").orderBy("exported_at")
    state = F.struct(*VERSION_FIELDS)
    starts = ~F.lag(state).over(ordered).eqNullSafe(state)
    numbered = seen.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(ordered))
    runs = numbered.groupBy("app", "version").agg(
        F.min("exported_at").alias("valid_from"),
        *[F.min_by(c, "exported_at").alias(c) for c in VERSION_FIELDS],
        F.count(F.lit(1)).alias("n_listings"),
        F.min_by("installs", "exported_at").alias("first_installs"),
        F.max_by("installs", "exported_at").alias("last_installs"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("app").orderBy("version"))
    return runs.withColumn("valid_to", until).select(
        "app", "valid_from", "valid_to", *VERSION_FIELDS, "n_listings", "first_installs", "last_installs"
    )


def name_form(name: str) -> str:
    """A name without differences of Unicode form, case and white space."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", name).casefold()).strip(" ")


@F.pandas_udf(T.StringType())
def _name_forms(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in names:
        yield part.map(name_form)


def name_spellings(apps: DataFrame) -> DataFrame:
    """Each distinct name in the column `app` with its listings and the most frequent name of the same form.

    Names are counted before their form is taken, so Python sees each name once.
    """
    counts = apps.where(F.col("app").isNotNull()).groupBy("app").agg(F.count(F.lit(1)).alias("n_listings"))
    formed = counts.withColumn("form", _name_forms("app")).where(F.col("form") != "")
    groups = formed.groupBy("form").agg(
        F.min(F.struct(-F.col("n_listings"), "app")).alias("main"), F.count(F.lit(1)).alias("n_spellings")
    )
    return formed.join(groups, "form").select("app", F.col("main.app").alias("main_app"), "n_listings", "n_spellings")
