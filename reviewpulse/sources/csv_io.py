"""CSV exports of the store as uploaded by users: header line, RFC 4180 quoting.

Every field is read as text with a declared schema (no inference) and typed
afterwards with ``try_cast`` / ``try_to_date``, so one bad value becomes NULL
instead of failing the load.  Quotes are escaped by doubling them, which
keeps fields holding commas and quotes intact.  Set ``multi_line`` when
fields may hold line breaks; Spark then reads each file in one task, so
large uploads should be split into many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from reviewpulse import schema
from reviewpulse.functions import scoring, text

CSV_OPTIONS = {"header": "true", "quote": "\"", "escape": "\"", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

REVIEW_CSV_COLUMNS = ["review_id", "app_name", "translated_review", "sentiment",
                      "sentiment_polarity", "sentiment_subjectivity", "review_date"]


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Marker for NULL in exported files, so an empty text and a missing one stay
# apart (uploads from users use the default: an empty field is NULL).
EXPORT_NULL = "\\N"


def read_text_csv(spark: SparkSession, path: str, names: list[str], multi_line: bool = False,
                  null_value: str = "") -> DataFrame:
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("nullValue", null_value).schema(_text_schema(names)).csv(path))


def load_apps_csv(spark: SparkSession, path: str, multi_line: bool = False, null_value: str = "") -> DataFrame:
    """Catalog rows from CSV files, typed to the catalog schema."""
    raw = read_text_csv(spark, path, schema.CATALOG_COLUMNS, multi_line, null_value)
    typed = []
    for f in schema.APP_CATALOG.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.try_to_date(c, "yyyy-MM-dd")
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        typed.append(c.alias(f.name))
    return raw.select(*typed)


def load_reviews_csv(spark: SparkSession, path: str, multi_line: bool = True, null_value: str = "") -> DataFrame:
    """Review rows from CSV files, typed, NaN or junk polarity as NULL, with stars."""
    raw = read_text_csv(spark, path, REVIEW_CSV_COLUMNS, multi_line, null_value)
    polarity = scoring.clean_polarity(F.trim("sentiment_polarity").try_cast("double"))
    typed = raw.select(
        F.col("review_id").try_cast("long").alias("review_id"), "app_name", "translated_review", "sentiment",
        polarity.alias("sentiment_polarity"),
        scoring.clean_polarity(F.trim("sentiment_subjectivity").try_cast("double")).alias("sentiment_subjectivity"),
        text.parse_iso_date("review_date").alias("review_date"))
    return typed.withColumn("derived_rating", scoring.derive_rating("sentiment_polarity")) \
        .select(*schema.STORED_REVIEW_COLUMNS)


def write_csv(df: DataFrame, path: str, null_value: str = EXPORT_NULL) -> None:
    """Write CSV files with a header and doubled-quote escaping into a new folder."""
    df.write.options(**CSV_OPTIONS).option("nullValue", null_value).option("emptyValue", '""') \
        .mode("errorifexists").csv(path)


def review_csv_round_trip(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """Export stored reviews as CSV and load them back; must give the same rows."""
    out = stored.select(*[F.col(c).cast("string") if c != "sentiment_polarity"
                          else F.when(F.col(c).isNotNull(), F.format_string("%.17g", c)).alias(c)
                          for c in REVIEW_CSV_COLUMNS])
    write_csv(out, folder)
    return load_reviews_csv(spark, folder, multi_line=True, null_value=EXPORT_NULL)


def catalog_csv_round_trip(spark: SparkSession, catalog: DataFrame, folder: str) -> DataFrame:
    """Export catalog rows as CSV and load them back with ``load_apps_csv``."""
    out = catalog.select(*[F.col(f.name).cast("string").alias(f.name) if not isinstance(f.dataType, T.DoubleType)
                           else F.when(F.col(f.name).isNotNull(), F.format_string("%.17g", f.name)).alias(f.name)
                           for f in schema.APP_CATALOG.fields])
    write_csv(out, folder)
    return load_apps_csv(spark, folder, multi_line=True, null_value=EXPORT_NULL)
