"""Text predicates on whole columns, Unicode-aware like Python's string methods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any decimal digit of any script (Unicode category Nd).
ANY_DIGIT = r"\p{Nd}"
# The letter s in either case, and the long s that case-folds to it.
LETTER_S = "[sSſ]"


def starts_with_any(c: Column, prefixes: list[str] | tuple[str, ...]) -> Column:
    """True when the text starts with one of the prefixes (case-sensitive); null stays null."""
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def not_starting_with_any(c: Column, prefixes: list[str] | tuple[str, ...]) -> Column:
    """True when the text starts with none of the prefixes; a null text passes."""
    return ~F.coalesce(starts_with_any(c, prefixes), F.lit(False))


def has_no_digit(c: Column) -> Column:
    """True when no character is a decimal digit of any script; a null text passes."""
    return ~F.coalesce(c.rlike(ANY_DIGIT), F.lit(False))


def has_no_letter_s(c: Column) -> Column:
    """True when the text holds no 's', 'S' or 'ſ'; a null text passes."""
    return ~F.coalesce(c.rlike(LETTER_S), F.lit(False))


def android_4_to_9(c: Column) -> Column:
    """True when the version text starts with 4 to 9 ('10 and up' fails)."""
    return F.coalesce(c.rlike("^[4-9]"), F.lit(False))
