"""Schemas of the source and stored tables.

Declared once and applied on every read, so no reader infers types and a
drifted file fails loudly instead of silently changing a report.
"""

from pyspark.sql import types as T

# One row per review as it reaches the store; a review sent again keeps its
# review_id and carries a later loaded_at.
APP_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("translated_review", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_polarity", T.DoubleType()),
    T.StructField("sentiment_subjectivity", T.DoubleType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# One row per store listing; an app may be listed again in later snapshots.
APP_CATALOG = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviews_count", T.LongType()),
    T.StructField("installs", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("content_rating", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("last_updated", T.DateType()),
    T.StructField("current_version", T.StringType()),
    T.StructField("android_ver", T.StringType()),
])

# Review lines of uploaded CSV files, every field still text.
REVIEW_IMPORT_ROWS = T.StructType([
    T.StructField("import_line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("translated_review", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_polarity", T.StringType()),
    T.StructField("sentiment_subjectivity", T.StringType()),
    T.StructField("review_date", T.StringType()),
])

# One row per released version of an app.
APP_RELEASES = T.StructType([
    T.StructField("app_name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("version_name", T.StringType()),
    T.StructField("release_notes", T.StringType()),
])

# Which user wrote each review.
REVIEW_AUTHORS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

# One row per installation of an app by a user.
APP_INSTALLS = T.StructType([
    T.StructField("install_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("removed_on", T.DateType()),
])

# The stored review table: the review columns plus the derived stars.
STORED_REVIEW_COLUMNS = [
    "review_id", "app_name", "translated_review", "sentiment",
    "sentiment_polarity", "sentiment_subjectivity", "derived_rating", "review_date",
]

CATALOG_COLUMNS = [f.name for f in APP_CATALOG.fields]

TABLE_SCHEMAS = {
    "app_reviews": APP_REVIEWS,
    "app_catalog": APP_CATALOG,
    "review_import_rows": REVIEW_IMPORT_ROWS,
    "app_releases": APP_RELEASES,
    "review_authors": REVIEW_AUTHORS,
    "app_installs": APP_INSTALLS,
}
