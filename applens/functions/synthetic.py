"""Seeded pseudo-random values for listings whose file lacks an optional column.

A value depends only on the listing's key, never on row order or
partitioning, so reruns, retries and streams reproduce it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
# Countries a listing without a country column is assigned to, uniformly.
COUNTRIES = ["USA", "India", "China", "Germany", "France", "Brazil", "Japan", "UK", "Canada", "Australia"]


def seeded_hash(salt: str, file_col: Column, line_col: Column) -> Column:
    """First 8 hex digits of md5('42:<salt>:<file>:<line>') as a non-negative integer."""
    text = F.concat(F.lit(f"{SEED}:{salt}:"), file_col, F.lit(":"), line_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_unit(salt: str, file_col: Column, line_col: Column) -> Column:
    """A value in [0, 1) derived from the key."""
    return seeded_hash(salt, file_col, line_col) / float(2**32)


def seeded_country(file_col: Column, line_col: Column) -> Column:
    """One of COUNTRIES, chosen by the key."""
    idx = (seeded_hash("country", file_col, line_col) % len(COUNTRIES)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(c) for c in COUNTRIES]), idx)
