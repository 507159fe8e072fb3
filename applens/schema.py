"""Column names, types and constants shared by every applens module."""

from __future__ import annotations

from pyspark.sql import types as T

# Listing fields of a CSV export, as snake_case column names.
LISTING_TEXT_FIELDS = [
    "app", "category", "rating", "reviews", "size", "installs", "type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]
# Fields only some exports carry; a null raw value means the file lacked the column.
OPTIONAL_TEXT_FIELDS = ["sentiment_subjectivity", "country"]

# CSV header names of a listing export mapped to our column names.
HEADER_TO_COLUMN = {
    "App": "app",
    "Category": "category",
    "Rating": "rating",
    "Reviews": "reviews",
    "Size": "size",
    "Installs": "installs",
    "Type": "type",
    "Price": "price",
    "Content Rating": "content_rating",
    "Genres": "genres",
    "Last Updated": "last_updated",
    "Current Ver": "current_ver",
    "Android Ver": "android_ver",
    "Sentiment_Subjectivity": "sentiment_subjectivity",
    "Country": "country",
}

# Texts that pandas' CSV reader reads as a missing value (exact, case-sensitive).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Columns of the cleaned listing fields, after the key columns.
CLEANED_FIELD_TYPES = [
    ("app", T.StringType()),
    ("category", T.StringType()),
    ("rating", T.DoubleType()),
    ("reviews", T.LongType()),
    ("size_mb", T.DoubleType()),
    ("installs", T.LongType()),
    ("type", T.StringType()),
    ("price", T.DoubleType()),
    ("content_rating", T.StringType()),
    ("genres", T.StringType()),
    ("last_updated", T.DateType()),
    ("current_ver", T.StringType()),
    ("android_ver", T.StringType()),
    ("revenue", T.DoubleType()),
    ("sentiment_subjectivity", T.DoubleType()),
    ("country", T.StringType()),
]
CLEANED_FIELDS = [name for name, _ in CLEANED_FIELD_TYPES]

# Key of a landed listing: the file it came from and its line in that file.
LISTING_KEY = ["src_file", "src_line"]

CLEANED_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in CLEANED_FIELD_TYPES]
)

RAW_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in LISTING_TEXT_FIELDS + OPTIONAL_TEXT_FIELDS]
)

# Dashboard defaults of the user filter, as the page sends them.
PAGE_MIN_RATING = 3.5
PAGE_MIN_INSTALLS = 10000
