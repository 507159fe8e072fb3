"""Jobs over the landed listings (app_listings): cleaning, filters, measures and charts.

Every job reads app_listings from `tables_dir`. L is the cleaned table
(one row per file line); U is L under the user filter, by default the
page's (rating >= 3.5, installs >= 10000). Jobs over U take `categories`,
`min_rating` and `min_installs` by name, and `cleaned`, a table to read L from. Jobs filter and project before they
collapse landed copies, so the one shuffle on the line key carries only
the rows and columns the job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applens.functions import labels as LB
from applens.functions import parsing as P
from applens.operators import aggregates as AG
from applens.operators import cleaning as CL
from applens.operators import filters as FL
from applens.operators import trends as TR
from applens.operators import quality as QA
from applens.operators import sketches as SK
from applens.operators.repair import repaired_listings
from applens.plans import reports as RP
from applens.plans.bundle import COLUMNS, bundle_measures, bundle_status, write_reports
from applens.schema import CLEANED_LISTINGS_SCHEMA, LISTING_KEY, PAGE_MIN_INSTALLS, PAGE_MIN_RATING
from applens.session import run_folder
from applens.sources.tables import read_table, scan_or_empty as _scan_or_empty, table_path
from applens.jobs.sql_common import FILTERED_CTE, LISTINGS_CTE, half_even_mean, rating_sum
from applens.jobs import sql_common as Q


# Cleaned columns some jobs need, besides the line key.
KPI_COLUMNS = ("rating", "installs", "reviews")
SERIES_COLUMNS = ("category", "last_updated", "installs")


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_listings")


def cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings with landed copies still present (a narrow projection)."""
    return CL.clean_listings(raw_listings(spark, tables_dir))


def listings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """L: one cleaned row per file line, with the line key and `columns` (all when none are named)."""
    return CL.listings_table(raw_listings(spark, tables_dir), columns)


def user_filtered(
    spark: SparkSession, tables_dir: str, *columns: str, categories: Sequence[str] = (),
    min_rating: float = PAGE_MIN_RATING, min_installs: int = PAGE_MIN_INSTALLS, cleaned: str | None = None,
) -> DataFrame:
    """U: the user filter applied before copies are collapsed, so only passing rows are shuffled.

    `columns` names the cleaned columns the caller needs (all when none are
    named); only they and the line key take part in the shuffle. `cleaned`
    is the path of a table that `listings_by_category` wrote. Reading it
    takes no parsing and no shuffle, and the filter skips what can't pass.
    """
    rows = spark.read.parquet(cleaned) if cleaned else cleaned_rows(spark, tables_dir)
    passing = FL.filter_minimums(FL.filter_categories(rows, list(categories)), min_rating, min_installs)
    if cleaned:  # one row per line already
        return passing.select(*LISTING_KEY, *[c for c in columns if c not in LISTING_KEY]) if columns else passing
    return CL.collapse_copies(passing, columns)


def _passing_keys(spark: SparkSession, tables_dir: str, keep) -> DataFrame:
    return CL.distinct_keys(keep(cleaned_rows(spark, tables_dir)))


# ---------------------------------------------------------------- cleaning


def clean_listings_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write L and, from the same pass, its field-quality counts beside it; return the written table.

    Copies are collapsed on the raw text (whole rows are compared).
    """
    lines = CL.distinct_lines(raw_listings(spark, tables_dir))
    return QA.write_listings(lines, CL.clean_listings, out_dir or run_folder(spark, "listings"))


CLEAN_LISTINGS_TABLE_SQL = f"WITH {LISTINGS_CTE} SELECT * FROM L"


def listings_by_category(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write L once for many reports: sorted by category and installs, so that their filters skip files and row groups.

    Jobs over the user filter read it when given its path as `cleaned`. A category with very many listings is spread over
    several files. Returns the written table; its path is `<out_dir>/by_category`.
    """
    out = out_dir or run_folder(spark, "listings-by-category")
    order = ["category", "installs", F.xxhash64(*LISTING_KEY)]
    table = clean_listings_table(spark, tables_dir, out).repartitionByRange(*order).sortWithinPartitions(*order)
    table.write.mode("overwrite").parquet(f"{out}/by_category")
    return spark.read.parquet(f"{out}/by_category")


def repair_shifted_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that lost their category, moved back and with the category recovered from the app's other lines.

    Writes the whole cleaned table with these lines in place, those that were repaired in files of their own.
    """
    out = out_dir or run_folder(spark, "repaired-listings")
    lines = repaired_listings(CL.distinct_lines(raw_listings(spark, tables_dir)))
    for repaired in (False, True):  # one write by partition would sort all rows first
        part = lines.where(F.col("repaired") == repaired).drop("repaired")
        part.write.mode("overwrite").parquet(f"{out}/listings/repaired={str(repaired).lower()}")
    table = spark.read.schema(CLEANED_LISTINGS_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", repaired boolean").parquet(f"{out}/listings")
    return table.where("repaired").drop("repaired")


_MOVED_BACK = dict(zip(
    ("rating", "reviews", "size", "installs", "type", "price", "content_rating", "genres", "last_updated", "current_ver", "android_ver"),
    ("category", "rating", "reviews", "size", "installs", "type", "price", "content_rating", "genres", "last_updated", "current_ver"), strict=True,
))
REPAIR_SHIFTED_LISTINGS_SQL = f"""WITH R AS (SELECT DISTINCT * FROM app_listings),
S AS (SELECT *, {Q.num('category')} IS NOT NULL AND {Q.missing('android_ver')} IS NULL AS shifted FROM R),
C AS (SELECT {Q.missing('app')} AS app, {Q.missing('category')} AS category, count(*) AS n FROM S WHERE NOT shifted GROUP BY ALL),
M AS (SELECT DISTINCT ON (app) app, category FROM C WHERE app IS NOT NULL AND category IS NOT NULL ORDER BY app, n DESC, category),
B AS (SELECT * REPLACE ({', '.join(f'{old} AS {new}' for new, old in _MOVED_BACK.items())}) FROM S WHERE shifted),
L AS (SELECT src_file, src_line, loaded_at, {Q.cleaned_select()} FROM B)
SELECT L.* REPLACE (M.category AS category) FROM L LEFT JOIN M USING (app)"""


def scan_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listings, or an empty table of the same shape when the landed table is missing."""
    return _scan_or_empty(spark, table_path(tables_dir, "app_listings"))


SCAN_OR_EMPTY_SQL = CLEAN_LISTINGS_TABLE_SQL


def _distinct_raw(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return raw_listings(spark, tables_dir).select(F.col(column).alias("raw")).distinct()


def clean_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct install text is read: the bucket as a whole number, 0 when unreadable."""
    return _distinct_raw(spark, tables_dir, "installs").select("raw", P.parse_installs("raw").alias("installs"))


CLEAN_INSTALLS_SQL = f"SELECT raw, {Q.installs('raw')} AS installs FROM (SELECT DISTINCT installs AS raw FROM app_listings)"


def clean_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct size text is read in megabytes (M, k or bare numbers), null otherwise."""
    return _distinct_raw(spark, tables_dir, "size").select("raw", P.parse_size_mb("raw").alias("size_mb"))


CLEAN_SIZE_SQL = f"SELECT raw, {Q.size_mb('raw')} AS size_mb FROM (SELECT DISTINCT size AS raw FROM app_listings)"


def clean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct rating text is read as a number, with no range check."""
    return _distinct_raw(spark, tables_dir, "rating").select("raw", P.parse_rating("raw").alias("rating"))


CLEAN_RATING_SQL = f"SELECT raw, {Q.rating('raw')} AS rating FROM (SELECT DISTINCT rating AS raw FROM app_listings)"


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct review-count text is read as a whole number, 0 when unreadable."""
    return _distinct_raw(spark, tables_dir, "reviews").select("raw", P.parse_reviews("raw").alias("reviews"))


CLEAN_REVIEWS_SQL = f"SELECT raw, {Q.reviews('raw')} AS reviews FROM (SELECT DISTINCT reviews AS raw FROM app_listings)"


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct price text is read in dollars, 0.0 for free or unreadable prices."""
    return _distinct_raw(spark, tables_dir, "price").select("raw", P.parse_price("raw").alias("price"))


CLEAN_PRICE_SQL = f"SELECT raw, {Q.price('raw')} AS price FROM (SELECT DISTINCT price AS raw FROM app_listings)"


def clean_last_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct last-update text is read as a date (long English form or ISO), null otherwise."""
    return _distinct_raw(spark, tables_dir, "last_updated").select(
        "raw", P.parse_last_updated("raw").alias("last_updated")
    )


CLEAN_LAST_UPDATED_SQL = (
    f"SELECT raw, {Q.last_updated('raw')} AS last_updated FROM (SELECT DISTINCT last_updated AS raw FROM app_listings)"
)


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Android-version and content-rating texts as stored, with missing values written as nan."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw")) for c in ("android_ver", "content_rating")])
    texts = raw_listings(spark, tables_dir).select(F.inline(fields)).distinct()
    return texts.select("field", "raw", P.text_or_nan("raw").alias("cleaned"))


CLEAN_TEXT_FIELDS_SQL = f"""
SELECT field, raw, {Q.text_or_nan('raw')} AS cleaned FROM (
  SELECT DISTINCT 'android_ver' AS field, android_ver AS raw FROM app_listings
  UNION ALL
  SELECT DISTINCT 'content_rating' AS field, content_rating AS raw FROM app_listings)"""


def derive_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (price, installs) pairs of L with revenue = price * installs; copies do not change the set."""
    return cleaned_rows(spark, tables_dir).select("price", "installs", "revenue").distinct()


DERIVE_REVENUE_SQL = f"WITH {LISTINGS_CTE} SELECT DISTINCT price, installs, revenue FROM L"


def fill_subjectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment subjectivity of every file line, seeded from the line key where its file had none."""
    return cleaned_rows(spark, tables_dir).select("src_file", "src_line", "sentiment_subjectivity").distinct()


FILL_SUBJECTIVITY_SQL = f"WITH {LISTINGS_CTE} SELECT src_file, src_line, sentiment_subjectivity FROM L"


def fill_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country of every file line, seeded from the line key where its file had no country column."""
    return cleaned_rows(spark, tables_dir).select("src_file", "src_line", "country").distinct()


FILL_COUNTRY_SQL = f"WITH {LISTINGS_CTE} SELECT src_file, src_line, country FROM L"


def listing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed field: lines, lines missing the field, and lines whose text cannot be read."""
    return QA.listing_quality_report(raw_listings(spark, tables_dir))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines landed more than once, with their number of copies."""
    return QA.duplicate_listings(raw_listings(spark, tables_dir))


DUPLICATE_LISTINGS_SQL = """
SELECT src_file, src_line, count(*) AS copies FROM app_listings
GROUP BY src_file, src_line HAVING count(*) > 1"""


# ---------------------------------------------------------------- filters


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines in the categories GAME, FAMILY or TOOLS, matched exactly."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_categories(d, ["GAME", "FAMILY", "TOOLS"]))


def _keys_sql(where: str) -> str:
    return f"WITH {LISTINGS_CTE} SELECT src_file, src_line FROM L WHERE {where}"


FILTER_CATEGORIES_SQL = _keys_sql("category IN ('GAME', 'FAMILY', 'TOOLS')")


def filter_minimums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines passing the page-default user filter (rating >= 3.5, installs >= 10,000)."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_minimums(d, PAGE_MIN_RATING, PAGE_MIN_INSTALLS))


FILTER_MINIMUMS_SQL = _keys_sql("rating >= 3.5 AND installs >= 10000")


def filter_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines with rating above 3.5, over 500 reviews and over 50,000 installs."""
    return _passing_keys(
        spark, tables_dir,
        lambda d: FL.filter_thresholds(d, ("rating", ">", 3.5), ("reviews", ">", 500), ("installs", ">", 50000)),
    )


FILTER_THRESHOLDS_SQL = _keys_sql("rating > 3.5 AND reviews > 500 AND installs > 50000")


def filter_installs_or_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines with at least 10,000 installs or 10,000 in revenue."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_installs_or_revenue(d, 10000))


FILTER_INSTALLS_OR_REVENUE_SQL = _keys_sql("installs >= 10000 OR revenue >= 10000")


def filter_size_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines between 20 and 80 MB, both ends included."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_size_between(d, 20, 80))


FILTER_SIZE_BETWEEN_SQL = _keys_sql("size_mb BETWEEN 20 AND 80")


def filter_update_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines last updated in January of any year."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_update_month(d, 1))


FILTER_UPDATE_MONTH_SQL = _keys_sql("month(last_updated) = 1")


def filter_android_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines whose minimum Android version starts with 4 to 9."""
    return _passing_keys(spark, tables_dir, FL.filter_android_version)


FILTER_ANDROID_VERSION_SQL = _keys_sql("regexp_matches(android_ver, '^[4-9]')")


def filter_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines whose category starts with T or P."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_prefix(d, "category", ["T", "P"]))


FILTER_PREFIX_SQL = _keys_sql("(starts_with(category, 'T') OR starts_with(category, 'P'))")


def filter_not_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines whose category starts with none of A, C, G and S (no category passes)."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_not_prefix(d, "category", ["A", "C", "G", "S"]))


FILTER_NOT_PREFIX_SQL = _keys_sql("category IS NULL OR NOT regexp_matches(category, '^[ACGS]')")


def filter_no_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines whose app name holds no digit of any script."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_no_digits(d, "app"))


FILTER_NO_DIGITS_SQL = _keys_sql("app IS NULL OR NOT regexp_matches(app, '\\p{Nd}')")


def filter_not_contains_s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines whose app name holds no letter s in either case."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_not_contains_s(d, "app"))


FILTER_NOT_CONTAINS_S_SQL = _keys_sql("app IS NULL OR NOT regexp_matches(app, '[sSſ]')")


def filter_name_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines whose app name has at most 30 code points."""
    return _passing_keys(spark, tables_dir, lambda d: FL.filter_name_length(d, 30))


FILTER_NAME_LENGTH_SQL = _keys_sql("length(app) <= 30")


def filter_target_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines in the nine categories of the size-versus-rating chart."""
    return _passing_keys(spark, tables_dir, FL.filter_target_categories)


FILTER_TARGET_CATEGORIES_SQL = _keys_sql(
    "category IN (" + ", ".join(f"'{c}'" for c in LB.BUBBLE_CATEGORIES) + ")"
)


# ---------------------------------------------------------------- measures over U


def kpi_summary(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """The four KPI tiles (apps, installs, mean rating, reviews) under the page-default user filter."""
    return AG.kpi_summary(user_filtered(spark, tables_dir, *KPI_COLUMNS, **picked))


KPI_SUMMARY_SQL = f"""WITH {FILTERED_CTE}
SELECT count(*) AS total_apps, CAST(COALESCE(sum(installs), 0) AS BIGINT) AS total_installs,
  {half_even_mean(rating_sum(), 'count(rating)')} AS avg_rating,
  CAST(COALESCE(sum(reviews), 0) AS BIGINT) AS total_reviews
FROM U"""


def kpi_by_category_country(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """The four KPI tiles per category and country, for drill-down."""
    return AG.kpi_by(user_filtered(spark, tables_dir, "category", "country", *KPI_COLUMNS, **picked), "category", "country")


KPI_BY_CATEGORY_COUNTRY_SQL = f"""WITH {FILTERED_CTE}
SELECT category, country, count(*) AS total_apps, CAST(sum(installs) AS BIGINT) AS total_installs,
  {half_even_mean(rating_sum(), 'count(rating)')} AS avg_rating, CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM U WHERE category IS NOT NULL AND country IS NOT NULL GROUP BY category, country"""


def top_categories(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """The ten categories of U with most installs, ranked."""
    top = AG.top_groups(user_filtered(spark, tables_dir, "category", "installs", **picked), "category", "installs", 10)
    return top.select("category", F.col("total").alias("total_installs"), "rank")


TOP_CATEGORIES_SQL = f"""WITH {FILTERED_CTE}, T AS (
  SELECT category, CAST(sum(installs) AS BIGINT) AS total_installs FROM U WHERE category IS NOT NULL GROUP BY category)
SELECT category, total_installs, CAST(row_number() OVER (ORDER BY total_installs DESC, category) AS INTEGER) AS rank
FROM T ORDER BY total_installs DESC, category LIMIT 10"""


def keep_top_groups(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """File lines of U in the three categories with most installs."""
    u = user_filtered(spark, tables_dir, "category", "installs", **picked)
    return AG.keep_top_groups(u, "category", "installs", 3).select("src_file", "src_line")


KEEP_TOP_GROUPS_SQL = f"""WITH {FILTERED_CTE}, T AS (
  SELECT category FROM U WHERE category IS NOT NULL GROUP BY category
  ORDER BY sum(installs) DESC, category LIMIT 3)
SELECT src_file, src_line FROM U WHERE category IN (SELECT category FROM T)"""


def installs_by_country_all(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Installs per country over U."""
    return RP.installs_by_country_all(user_filtered(spark, tables_dir, "country", "installs", **picked))


INSTALLS_BY_COUNTRY_ALL_SQL = f"""WITH {FILTERED_CTE}
SELECT country, CAST(sum(installs) AS BIGINT) AS total_installs FROM U WHERE country IS NOT NULL GROUP BY country"""


def category_measures(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Per category of U: listings, installs sum and mean, mean rating, review and revenue sums."""
    return AG.category_measures(user_filtered(spark, tables_dir, "category", "installs", "rating", "reviews", "revenue", **picked))


CATEGORY_MEASURES_SQL = f"""WITH {FILTERED_CTE}
SELECT category, count(*) AS n_apps, CAST(sum(installs) AS BIGINT) AS total_installs, avg(installs) AS avg_installs,
  CAST(sum(CAST(rating AS DECIMAL(18,10))) / count(rating) AS DOUBLE) AS avg_rating,
  CAST(sum(reviews) AS BIGINT) AS total_reviews, CAST(sum(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM U WHERE category IS NOT NULL GROUP BY category"""


def type_install_share(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Installs and install share per app type over U."""
    return AG.share_of_total(user_filtered(spark, tables_dir, "type", "installs", **picked), "type", "installs")


TYPE_INSTALL_SHARE_SQL = f"""WITH {FILTERED_CTE}, T AS (
  SELECT type, CAST(sum(installs) AS BIGINT) AS total_installs FROM U WHERE type IS NOT NULL GROUP BY type)
SELECT type, total_installs,
  CASE WHEN sum(total_installs) OVER () <> 0 THEN total_installs / sum(total_installs) OVER () END AS install_share
FROM T"""


def preview_rows(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """The first twenty rows of U in file order, as the dashboard preview shows them."""
    return RP.preview_rows(user_filtered(spark, tables_dir, "loaded_at", *RP.PREVIEW_COLUMNS, **picked), 20)


PREVIEW_ROWS_SQL = f"""WITH {FILTERED_CTE}
SELECT CAST(row_number() OVER (ORDER BY loaded_at, src_file, src_line) AS INTEGER) AS position,
  src_file, src_line, app, category, rating, reviews, size_mb, installs, type, price, last_updated
FROM U ORDER BY loaded_at, src_file, src_line LIMIT 20"""


# ---------------------------------------------------------------- measures over L


def category_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values do not depend on copies, so no line-key shuffle is needed."""
    return AG.category_domain(cleaned_rows(spark, tables_dir), "category")


CATEGORY_DOMAIN_SQL = f"""WITH {LISTINGS_CTE}
SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "binary") AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM L WHERE category IS NOT NULL)"""


def installs_upper_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest installs value, which bounds the installs slider."""
    return AG.installs_upper_bound(cleaned_rows(spark, tables_dir))


INSTALLS_UPPER_BOUND_SQL = f"WITH {LISTINGS_CTE} SELECT CAST(COALESCE(max(installs), 1000000000) AS BIGINT) AS max_installs FROM L"


def dashboard_page_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the page needs before any filter: the category choices and the top of the installs slider."""
    from applens.plans.page import page_init

    return page_init(cleaned_rows(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs per category and month of last update, the series behind the trend charts."""
    return TR.monthly_totals(listings(spark, tables_dir, *SERIES_COLUMNS))


def _series_sql(kept_select: str) -> str:
    return f"""S AS (
  SELECT category, CAST(date_trunc('month', last_updated) AS DATE) AS month, CAST(sum(installs) AS BIGINT) AS installs
  FROM ({kept_select}) WHERE last_updated IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
G AS (
  SELECT *, lag(installs) OVER (PARTITION BY category ORDER BY month) AS prev,
    CAST(sum(installs) OVER (PARTITION BY category ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_installs
  FROM S),
GR AS (
  SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN (CASE WHEN installs = 0 THEN 0.0 ELSE 'infinity'::DOUBLE END)
    ELSE installs::DOUBLE / prev::DOUBLE - 1.0 END AS growth FROM G)"""


_SERIES_CTE = f"""{LISTINGS_CTE}, {_series_sql("SELECT category, last_updated, installs FROM L")}"""

MONTHLY_TOTALS_SQL = f"WITH {_SERIES_CTE} SELECT category, month, installs FROM S"


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative installs per category across update months."""
    return TR.running_total(TR.monthly_totals(listings(spark, tables_dir, *SERIES_COLUMNS)))


RUNNING_TOTAL_SQL = f"WITH {_SERIES_CTE} SELECT category, month, installs, cumulative_installs FROM GR"


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month install growth per category, against the previous month with data."""
    return TR.period_growth(TR.monthly_totals(listings(spark, tables_dir, *SERIES_COLUMNS)))


PERIOD_GROWTH_SQL = f"WITH {_SERIES_CTE} SELECT category, month, installs, growth FROM GR"


def high_growth_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose installs grew more than 25%, with the running total at that month."""
    return TR.high_growth_points(TR.monthly_totals(listings(spark, tables_dir, *SERIES_COLUMNS)), 0.25)


HIGH_GROWTH_POINTS_SQL = f"WITH {_SERIES_CTE} SELECT category, month, cumulative_installs FROM GR WHERE growth > 0.25"


def high_growth_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day intervals starting at months whose installs grew more than 20%."""
    return TR.high_growth_intervals(TR.monthly_totals(listings(spark, tables_dir, *SERIES_COLUMNS)), 0.20, 30)


HIGH_GROWTH_INTERVALS_SQL = f"""WITH {_SERIES_CTE}
SELECT category, month AS start_date, CAST(month + INTERVAL 30 DAY AS DATE) AS end_date FROM GR WHERE growth > 0.20"""


def translate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every category under the trend and bubble charts' label maps."""
    cats = cleaned_rows(spark, tables_dir).select("category").distinct()
    return cats.select(
        "category",
        LB.translate(F.col("category"), LB.TREND_LABELS).alias("label_a"),
        LB.translate(F.col("category"), LB.BUBBLE_LABELS).alias("label_b"),
    )


def _case_sql(col: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE {col} END"


TRANSLATE_LABELS_SQL = f"""WITH {LISTINGS_CTE}
SELECT category, {_case_sql('category', LB.TREND_LABELS)} AS label_a, {_case_sql('category', LB.BUBBLE_LABELS)} AS label_b
FROM (SELECT DISTINCT category FROM L)"""


def month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct update date with the first day of its month."""
    dates = cleaned_rows(spark, tables_dir).select("last_updated").where(F.col("last_updated").isNotNull()).distinct()
    return dates.select("last_updated", TR.month_start(F.col("last_updated")).alias("month"))


MONTH_START_SQL = f"""WITH {LISTINGS_CTE}
SELECT last_updated, CAST(date_trunc('month', last_updated) AS DATE) AS month
FROM (SELECT DISTINCT last_updated FROM L WHERE last_updated IS NOT NULL)"""


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: summed installs and reviews as the dashboard prints them (1,234,567 and 1,234 Reviews)."""
    return AG.format_counts(listings(spark, tables_dir, "category", "installs", "reviews"))


FORMAT_COUNTS_SQL = f"""WITH {LISTINGS_CTE}
SELECT category, format('{{:,}}', CAST(sum(installs) AS BIGINT)) AS installs_text,
  format('{{:,}}', CAST(sum(reviews) AS BIGINT)) || ' Reviews' AS reviews_label
FROM L WHERE category IS NOT NULL GROUP BY category"""


def round_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per category, exact and rounded half to even to two places."""
    return AG.round_rating(listings(spark, tables_dir, "category", "rating"))


ROUND_RATING_SQL = f"""WITH {LISTINGS_CTE}
SELECT category, {half_even_mean(rating_sum(), 'count(rating)')} AS avg_rating
FROM L WHERE category IS NOT NULL AND rating IS NOT NULL GROUP BY category"""


# ---------------------------------------------------------------- charts


def category_performance(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 1: mean rating and reviews of the ten categories with most installs among well-rated, larger apps updated in January."""
    return RP.category_performance(user_filtered(spark, tables_dir, *RP.CATEGORY_PERFORMANCE_COLUMNS, **picked), 10)


_C1_CTE = f"""{FILTERED_CTE}, K AS (
  SELECT * FROM U WHERE rating >= 4.0 AND size_mb >= 10 AND month(last_updated) = 1 AND category IS NOT NULL),
C AS (
  SELECT category, sum(installs) AS total, CAST(sum(CAST(rating AS DECIMAL(18,10))) / count(rating) AS DOUBLE) AS avg_rating,
    CAST(sum(reviews) AS BIGINT) AS total_reviews
  FROM K GROUP BY category ORDER BY total DESC, category LIMIT 10)"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {_C1_CTE}
SELECT category, avg_rating, total_reviews, format('{{:,}}', total_reviews) || ' Reviews' AS reviews_label FROM C"""


def sort_report(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 1 ordered by mean rating, numbered, as the bar chart draws it."""
    return RP.sort_report(category_performance(spark, tables_dir, **picked), "avg_rating", "category")


SORT_REPORT_SQL = f"""WITH {_C1_CTE}
SELECT category, avg_rating, CAST(row_number() OVER (ORDER BY avg_rating, category) AS INTEGER) AS position FROM C"""


def free_vs_paid_share(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 2 (page): installs, revenue and install share of free versus paid apps among larger, broadly rated apps."""
    return RP.free_vs_paid_share(user_filtered(spark, tables_dir, *RP.FREE_VS_PAID_COLUMNS, **picked))


_C2_WHERE = (
    "(installs >= 10000 OR revenue >= 10000) AND regexp_matches(android_ver, '^[4-9]') "
    "AND size_mb > 15 AND content_rating = 'Everyone'"
)

FREE_VS_PAID_SHARE_SQL = f"""WITH {FILTERED_CTE}, T AS (
  SELECT type, CAST(sum(installs) AS BIGINT) AS total_installs, CAST(sum(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
  FROM U WHERE {_C2_WHERE} AND type IS NOT NULL GROUP BY type)
SELECT type, total_installs, total_revenue,
  CASE WHEN sum(total_installs) OVER () <> 0 THEN total_installs / sum(total_installs) OVER () END AS install_share
FROM T"""


def free_vs_paid_top_categories(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 2 (app): mean installs and revenue of free versus paid apps within the three leading categories."""
    return RP.free_vs_paid_top_categories(user_filtered(spark, tables_dir, "app", "category", *RP.FREE_VS_PAID_COLUMNS, **picked), 3, 30)


FREE_VS_PAID_TOP_CATEGORIES_SQL = f"""WITH {FILTERED_CTE}, K AS (SELECT * FROM U WHERE {_C2_WHERE} AND length(app) <= 30),
T AS (SELECT category FROM K WHERE category IS NOT NULL GROUP BY category ORDER BY sum(installs) DESC, category LIMIT 3)
SELECT type, avg(installs) AS avg_installs, CAST(sum(CAST(revenue AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM K WHERE category IN (SELECT category FROM T) AND type IS NOT NULL GROUP BY type"""


def installs_by_country(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 3: installs per country for the five leading categories not starting with A, C, G or S."""
    return RP.installs_by_country(user_filtered(spark, tables_dir, "category", "country", "installs", **picked), 5)


INSTALLS_BY_COUNTRY_SQL = f"""WITH {FILTERED_CTE}, K AS (
  SELECT * FROM U WHERE category IS NULL OR NOT regexp_matches(category, '^[ACGS]')),
T AS (SELECT category FROM K WHERE category IS NOT NULL GROUP BY category ORDER BY sum(installs) DESC, category LIMIT 5)
SELECT country, CAST(sum(installs) AS BIGINT) AS total_installs
FROM K WHERE category IN (SELECT category FROM T) AND country IS NOT NULL GROUP BY country"""


def cumulative_installs(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 4: monthly installs, running totals and growth of T and P categories, with high-growth months flagged."""
    return RP.cumulative_installs(user_filtered(spark, tables_dir, *RP.CUMULATIVE_COLUMNS, **picked), 0.25)


CUMULATIVE_INSTALLS_SQL = f"""WITH {FILTERED_CTE}, {_series_sql(
    "SELECT " + _case_sql('category', LB.TREND_LABELS) + " AS category, last_updated, installs FROM U "
    "WHERE rating >= 4.2 AND reviews > 1000 AND size_mb BETWEEN 20 AND 80 "
    "AND (app IS NULL OR NOT regexp_matches(app, '\\p{Nd}')) AND regexp_matches(category, '^[TP]')")}
SELECT category, month, installs, cumulative_installs, growth, growth > 0.25 AS high_growth FROM GR"""


def size_vs_rating(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 5: size, rating and installs of well-rated, popular apps in nine categories, one row per app line."""
    return RP.size_vs_rating(user_filtered(spark, tables_dir, *RP.SIZE_VS_RATING_COLUMNS, **picked))


SIZE_VS_RATING_SQL = f"""WITH {FILTERED_CTE}
SELECT src_file, src_line, app, category, {_case_sql('category', LB.BUBBLE_LABELS)} AS label_category,
  size_mb, rating, installs, category = 'GAME' AS highlight
FROM U WHERE rating > 3.5 AND reviews > 500 AND sentiment_subjectivity > 0.5 AND installs > 50000
  AND category IN ({", ".join(f"'{c}'" for c in LB.BUBBLE_CATEGORIES)})
  AND (app IS NULL OR NOT regexp_matches(app, '[sSſ]'))"""


def growth_trends(spark: SparkSession, tables_dir: str, **picked) -> DataFrame:
    """Chart 6: monthly installs of E, C and B categories, growth, and 30-day intervals where growth tops 20%."""
    return RP.growth_trends(user_filtered(spark, tables_dir, *RP.GROWTH_TRENDS_COLUMNS, **picked), 0.20, 30)


GROWTH_TRENDS_SQL = f"""WITH {FILTERED_CTE}, {_series_sql(
    "SELECT " + _case_sql('category', LB.BUBBLE_LABELS) + " AS category, last_updated, installs FROM U "
    "WHERE reviews > 500 AND (app IS NULL OR NOT regexp_matches(app, '^[xyzXYZ]')) "
    "AND (app IS NULL OR NOT regexp_matches(app, '[sSſ]')) AND regexp_matches(category, '^[ECB]')")}
SELECT category, month, installs, growth, growth > 0.20 AS high_growth,
  CASE WHEN growth > 0.20 THEN CAST(month + INTERVAL 30 DAY AS DATE) END AS interval_end FROM GR"""


# ---------------------------------------------------------------- estimates


def approx_distinct_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different app names per category (HyperLogLog++, about 1% error)."""
    return SK.approx_distinct_per_group(cleaned_rows(spark, tables_dir), "category", "app")


def approx_install_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: listings, and the approximate median and 90th percentile of installs."""
    return SK.approx_quantiles_per_group(listings(spark, tables_dir, "category", "installs"), "category", "installs")


def approx_top_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent app names over the cleaned listings, with their line counts."""
    return SK.approx_top_values(listings(spark, tables_dir, "app"), "app", 20)


DASHBOARD_PAGE_INIT_SQL = f"""WITH {LISTINGS_CTE}
SELECT COALESCE(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
  CAST(COALESCE(max(installs), 1000000000) AS BIGINT) AS max_installs FROM L"""

EXACT_DISTINCT_APPS_SQL = f"""WITH {LISTINGS_CTE}
SELECT category, CAST(count(DISTINCT app) AS DOUBLE) AS approx_apps FROM L WHERE category IS NOT NULL GROUP BY category"""

APPROX_TOP_APPS_SQL = f"""WITH {LISTINGS_CTE}
SELECT app, count(*) AS approx_rows FROM L WHERE app IS NOT NULL GROUP BY app ORDER BY approx_rows DESC, app LIMIT 20"""

LISTING_QUALITY_REPORT_SQL = f"""WITH D AS (SELECT DISTINCT src_file, src_line, rating, reviews, size, installs, price, last_updated FROM app_listings),
M AS (SELECT *,
  {Q.missing('rating')} IS NULL AS m_rating, {Q.missing('reviews')} IS NULL AS m_reviews, {Q.missing('size')} IS NULL AS m_size,
  {Q.missing('installs')} IS NULL AS m_installs, {Q.missing('price')} IS NULL AS m_price, {Q.missing('last_updated')} IS NULL AS m_last_updated
  FROM D)
SELECT 'rating' AS field, count(*) AS n_rows, count(*) FILTER (WHERE m_rating) AS n_missing,
  count(*) FILTER (WHERE NOT m_rating AND {Q.num('rating')} IS NULL) AS n_invalid FROM M
UNION ALL SELECT 'reviews', count(*), count(*) FILTER (WHERE m_reviews),
  count(*) FILTER (WHERE NOT m_reviews AND {Q.num('reviews')} IS NULL) FROM M
UNION ALL SELECT 'size', count(*), count(*) FILTER (WHERE m_size),
  count(*) FILTER (WHERE NOT m_size AND {Q.size_mb('size')} IS NULL AND upper(size) NOT LIKE '%VARIES WITH DEVICE%') FROM M
UNION ALL SELECT 'installs', count(*), count(*) FILTER (WHERE m_installs),
  count(*) FILTER (WHERE NOT m_installs AND {Q.num("replace(replace(installs, '+', ''), ',', '')")} IS NULL AND installs <> 'Free') FROM M
UNION ALL SELECT 'price', count(*), count(*) FILTER (WHERE m_price),
  count(*) FILTER (WHERE NOT m_price AND {Q.num("replace(price, '$', '')")} IS NULL AND price <> 'Free') FROM M
UNION ALL SELECT 'last_updated', count(*), count(*) FILTER (WHERE m_last_updated),
  count(*) FILTER (WHERE NOT m_last_updated AND {Q.last_updated('last_updated')} IS NULL) FROM M"""


def dashboard_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **picked) -> DataFrame:
    """Filter once, write every report table, return (report, n_rows)."""
    out = out_dir or run_folder(spark, "dashboard")
    return bundle_status(spark, write_reports(spark, user_filtered(spark, tables_dir, *COLUMNS, **picked), out))


def dashboard_for_filter(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    categories: Sequence[str] = ("GAME", "FAMILY", "TOOLS", "BUSINESS", "PHOTOGRAPHY", "EDUCATION", "MEDICAL"),
    min_rating: float = 4.0, min_installs: int = 50000,
) -> DataFrame:
    """The whole dashboard for a user's pick: writes every report and returns their numbers in one long table."""
    out = out_dir or run_folder(spark, "picked-dashboard")
    picked = {"categories": categories, "min_rating": min_rating, "min_installs": min_installs}
    status = write_reports(spark, user_filtered(spark, tables_dir, *COLUMNS, **picked), out)
    return bundle_measures(spark, status, out)


def category_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How ratings spread within each category: the distribution behind the mean-rating tile."""
    return AG.rating_histogram(listings(spark, tables_dir, "category", "rating"), 0.5)


CATEGORY_RATING_HISTOGRAM_SQL = f"""WITH {LISTINGS_CTE}
SELECT category, CAST(floor(rating / 0.5) * 0.5 AS DOUBLE) AS rating_bucket, count(*) AS n_listings
FROM L WHERE category IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2"""


# The bundle's row counts: each report's restatement, counted.
DASHBOARD_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql})"
    for name, sql in [
        ("kpi_summary", KPI_SUMMARY_SQL),
        ("category_performance", CATEGORY_PERFORMANCE_SQL),
        ("free_vs_paid_share", FREE_VS_PAID_SHARE_SQL),
        ("free_vs_paid_top_categories", FREE_VS_PAID_TOP_CATEGORIES_SQL),
        ("installs_by_country", INSTALLS_BY_COUNTRY_SQL),
        ("cumulative_installs", CUMULATIVE_INSTALLS_SQL),
        ("size_vs_rating", SIZE_VS_RATING_SQL),
        ("growth_trends", GROWTH_TRENDS_SQL),
        ("preview_rows", PREVIEW_ROWS_SQL),
    ]
)
