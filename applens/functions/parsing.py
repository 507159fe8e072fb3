"""Parsers that turn the free-text listing fields into typed values.

Each parser is a pure Column expression, so it runs inside whole-stage
codegen and applies to a whole column at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from applens.schema import MISSING_TOKENS

# A plain decimal number, optionally signed, with an optional exponent, between white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# 'January 7, 2018': full month name, day of one or two digits, four-digit year.
LONG_DATE_PATTERN = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null for a missing-value token such as '' or 'NaN'; other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def num(c: Column | str) -> Column:
    """The number a plain decimal text spells, else null ('inf', 'NaN', '4,5' are not numbers)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def whole(c: Column | str) -> Column:
    """num truncated toward zero as a whole number, 0 when unreadable or beyond the BIGINT range."""
    return F.coalesce(num(c).try_cast("long"), F.lit(0).cast("long"))


def parse_installs(raw: Column | str) -> Column:
    """'10,000+' -> 10000; 'Free', missing and junk -> 0; fractions truncate."""
    return whole(F.translate(missing_to_null(raw), "+,", ""))


def parse_size_mb(raw: Column | str) -> Column:
    """'19M' -> 19.0, '512k' -> 0.5, bare numbers as MB; 'Varies with device' and junk -> null."""
    u = F.upper(missing_to_null(raw))
    return (
        F.when(u.contains("M"), num(F.replace(u, F.lit("M"), F.lit(""))))
        .when(u.contains("K"), num(F.replace(u, F.lit("K"), F.lit(""))) / 1024.0)
        .when(u.contains("VARIES WITH DEVICE"), F.lit(None).cast("double"))
        .otherwise(num(u))
    )


def parse_rating(raw: Column | str) -> Column:
    """A number or null, with no range check."""
    return num(missing_to_null(raw))


def parse_reviews(raw: Column | str) -> Column:
    """A whole number, 0 for anything unreadable; nothing is stripped ('3.0M' -> 0)."""
    return whole(missing_to_null(raw))


def parse_price(raw: Column | str) -> Column:
    """Dollars with '$' removed; 'Free', missing and junk -> 0.0."""
    return F.coalesce(num(F.replace(missing_to_null(raw), F.lit("$"), F.lit(""))), F.lit(0.0))


def parse_last_updated(raw: Column | str) -> Column:
    """'January 7, 2018' (month name in any case) or '2018-01-07' as a date; else null."""
    c = missing_to_null(raw)
    return F.when(c.rlike(LONG_DATE_PATTERN), F.try_to_date(c, "MMMM d, yyyy")).when(
        c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")
    )


def text_or_nan(raw: Column | str) -> Column:
    """The text unchanged, or the text 'nan' when missing."""
    return F.coalesce(missing_to_null(raw), F.lit("nan"))
