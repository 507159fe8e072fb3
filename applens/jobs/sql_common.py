"""DuckDB SQL fragments shared by the SQL restatements of the jobs.

They restate the cleaning rules in SQL so that tests can check the Spark
plans against an independent engine. Nothing here runs on Spark.
"""

from __future__ import annotations

from applens.functions.synthetic import COUNTRIES, SEED
from applens.schema import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_COUNTRY_LIST = "[" + ", ".join(f"'{c}'" for c in COUNTRIES) + "]"


def missing(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def num(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
    )


def whole(x: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({num(x)}) AS BIGINT), 0)"


def installs(x: str) -> str:
    return whole(f"replace(replace({missing(x)}, '+', ''), ',', '')")


def size_mb(x: str) -> str:
    u = f"upper({missing(x)})"
    no_m = "replace(" + u + ", 'M', '')"
    no_k = "replace(" + u + ", 'K', '')"
    return (
        f"(CASE WHEN {u} LIKE '%M%' THEN {num(no_m)} "
        f"WHEN {u} LIKE '%K%' THEN {num(no_k)} / 1024.0 "
        f"WHEN {u} LIKE '%VARIES WITH DEVICE%' THEN NULL ELSE {num(u)} END)"
    )


def rating(x: str) -> str:
    return num(missing(x))


def reviews(x: str) -> str:
    return whole(missing(x))


def price(x: str) -> str:
    no_dollar = "replace(" + missing(x) + ", '$', '')"
    return f"COALESCE({num(no_dollar)}, 0.0)"


def last_updated(x: str) -> str:
    m = missing(x)
    return (
        f"(CASE WHEN regexp_full_match({m}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN CAST(try_strptime(lower({m}), '%B %d, %Y') AS DATE) "
        f"WHEN regexp_full_match({m}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({m}, '%Y-%m-%d') AS DATE) END)"
    )


def text_or_nan(x: str) -> str:
    return f"COALESCE({missing(x)}, 'nan')"


def seeded_hash(salt: str, file_expr: str, line_expr: str) -> str:
    return (
        f"CAST('0x' || substr(md5('{SEED}:{salt}:' || {file_expr} || ':' || CAST({line_expr} AS VARCHAR)), 1, 8) AS BIGINT)"
    )


def subjectivity(x: str, file_expr: str, line_expr: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN {seeded_hash('subjectivity', file_expr, line_expr)} / 4294967296.0 "
        f"ELSE {num(missing(x))} END)"
    )


def country(x: str, file_expr: str, line_expr: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN {_COUNTRY_LIST}[{seeded_hash('country', file_expr, line_expr)} % 10 + 1] "
        f"ELSE {missing(x)} END)"
    )


def cleaned_select(file_expr: str = "src_file", line_expr: str = "src_line", subj: str = "sentiment_subjectivity", ctry: str = "country") -> str:
    """SELECT list of the cleaned listing fields over a relation of text listings."""
    return f"""
    {missing('app')} AS app,
    {missing('category')} AS category,
    {rating('rating')} AS rating,
    {reviews('reviews')} AS reviews,
    {size_mb('size')} AS size_mb,
    {installs('installs')} AS installs,
    {missing('type')} AS type,
    {price('price')} AS price,
    {text_or_nan('content_rating')} AS content_rating,
    {missing('genres')} AS genres,
    {last_updated('last_updated')} AS last_updated,
    {missing('current_ver')} AS current_ver,
    {text_or_nan('android_ver')} AS android_ver,
    {price('price')} * {installs('installs')} AS revenue,
    {subjectivity(subj, file_expr, line_expr)} AS sentiment_subjectivity,
    {country(ctry, file_expr, line_expr)} AS country"""


# L: the cleaned listings table, one row per file line (copies are whole-row equal).
LISTINGS_CTE = f"""L AS (
  SELECT src_file, src_line, loaded_at, {cleaned_select()}
  FROM (SELECT DISTINCT * FROM app_listings) raw
)"""

# U: L under the page's default user filter.
FILTERED_CTE = LISTINGS_CTE + """,
U AS (SELECT * FROM L WHERE rating >= 3.5 AND installs >= 10000)"""


def half_even_mean(sum_expr: str, n_expr: str) -> str:
    """Exact half-even mean to 2 places of ratings summed as DECIMAL(18,4) (non-negative)."""
    units = f"CAST(({sum_expr}) * 10000 AS HUGEINT)"
    d = f"(CAST({n_expr} AS HUGEINT) * 100)"
    q = f"({units} // {d})"
    r = f"({units} % {d})"
    return (
        f"(CASE WHEN {n_expr} = 0 THEN 0.0 ELSE CAST({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END)"
    )


def rating_sum() -> str:
    return "SUM(CAST(rating AS DECIMAL(18,4)))"
