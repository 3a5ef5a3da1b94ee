"""Typing uploaded CSV review lines and auditing the uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.functions import numbers, scoring, text
from reviewpulse.plans.loading import stored_reviews
from reviewpulse.plans.sql_common import RATED_CTE, with_ctes
from reviewpulse.sources.store import ReviewStore

STAGED_COLUMNS = ["source_file", "line_number", "review_id", "app_name", "translated_review", "sentiment",
                  "sentiment_polarity", "sentiment_subjectivity", "derived_rating", "review_date"]


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Lines that cannot become reviews: no app name (NULL or blank)."""
    return (raw.where(text.is_blank("app_name"))
            .select("source_file", "line_number", "import_line_id",
                    F.lit("missing app name").alias("reason")))


def stage_import_rows(raw: DataFrame, id_offset: int = 0) -> DataFrame:
    """Type the raw text fields of import lines that name an app.

    'nan' (any case) and empty review text and labels become NULL; scores are
    the trimmed text read as a decimal number (NaN and junk become NULL,
    out-of-range values are kept); dates must be valid yyyy-MM-dd days.
    Each line keeps its own row, repeats included, and gets the synthetic key
    ``id_offset + import_line_id`` - distinct because line ids are.
    """
    kept = raw.where(~text.is_blank("app_name"))
    polarity = scoring.clean_polarity(text.parse_decimal("sentiment_polarity"))
    typed = kept.select(
        "source_file", "line_number",
        (F.lit(id_offset).cast("long") + F.col("import_line_id")).alias("review_id"),
        "app_name",
        text.null_if_missing("translated_review").alias("translated_review"),
        text.null_if_missing("sentiment").alias("sentiment"),
        polarity.alias("sentiment_polarity"),
        scoring.clean_polarity(text.parse_decimal("sentiment_subjectivity")).alias("sentiment_subjectivity"),
        text.parse_iso_date("review_date").alias("review_date"),
    )
    return typed.withColumn("derived_rating", scoring.derive_rating("sentiment_polarity")).select(*STAGED_COLUMNS)


def take_in_lines(store: ReviewStore, raw: DataFrame) -> DataFrame:
    """Take upload lines into the review table; return them typed, under their stored keys.

    Lines without an app name go to ``import_quarantine``.  Every other line
    is logged in ``import_lines`` under a key past all stored ones and added
    to ``reviews``.  A line is known by its file, its place there and its
    content, so taking in the same files again adds nothing.  The log is
    written first and the review table gets what it lacks of it, so a run
    that broke off can simply be repeated.
    """
    store.publish("import_quarantine", store.write_files(quarantined_lines(raw), "import_quarantine"))
    place = ["source_file", "line_number", "content"]
    fields = [c for c in STAGED_COLUMNS if c not in ("source_file", "line_number", "review_id")]
    typed = stage_import_rows(raw).withColumn("content", F.xxhash64(*fields))
    new = typed
    taken = F.lit(0).cast("long")
    for table in ("reviews", "import_lines"):
        if store.exists(table):
            highest = store.table(table).agg(F.coalesce(F.max("review_id"), F.lit(0)).cast("long")).scalar()
            taken = F.greatest(taken, highest)
    if store.exists("import_lines"):
        new = typed.join(store.table("import_lines"), place, "left_anti")
    lowest = typed.agg(F.min("review_id")).scalar()
    keyed = new.withColumn("review_id", F.col("review_id") - lowest + taken + 1).select(*STAGED_COLUMNS, "content")
    if store.exists("import_lines"):
        keyed.write.mode("append").insertInto(store.name("import_lines"))
    else:
        store.publish("import_lines", store.write_files(keyed, "import_lines"))
    log = store.table("import_lines")
    missing = log
    if store.exists("reviews"):
        missing = log.join(store.table("reviews").select("review_id"), "review_id", "left_anti")
    store.append_reviews(missing)
    return (typed.drop("review_id").join(log.select(*place, "review_id"), place)
            .select(*STAGED_COLUMNS))


def upload_to_scores_run(store: ReviewStore, raw_reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the reviews, take in uploaded lines, and compare the NPS of each app they name before and after."""
    def app_counts(rows: DataFrame, suffix: str) -> DataFrame:
        stars = F.col("derived_rating")
        return rows.groupBy("app_name").agg(
            F.count(F.lit(1)).alias(f"n_{suffix}"), F.count_if(stars == 5).alias(f"p_{suffix}"),
            F.count_if(stars.isin(1, 2)).alias(f"d_{suffix}"))

    store.write_reviews(stored_reviews(raw_reviews))
    before = store.spark.read.parquet(
        store.write_files(app_counts(store.table("reviews"), "old"), "scores_before_upload"))
    both = app_counts(take_in_lines(store, lines), "new").join(before, "app_name", "left").fillna(0)
    return both.select(
        "app_name", F.col("n_new").alias("new_reviews"),
        F.col("n_old").alias("reviews_before"), numbers.nps("p_old", "d_old", "n_old").alias("nps_before"),
        (F.col("n_old") + F.col("n_new")).alias("reviews_after"),
        numbers.nps(F.col("p_old") + F.col("p_new"), F.col("d_old") + F.col("d_new"),
                    F.col("n_old") + F.col("n_new")).alias("nps_after"))


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_POL = f"CASE WHEN regexp_matches(trim(sentiment_polarity), {_NUM}) THEN TRY_CAST(trim(sentiment_polarity) AS DOUBLE) END"

IMPORT_STAGING_SQL = with_ctes(f"""
t AS (
    SELECT source_file, line_number, import_line_id AS review_id, app_name,
           CASE WHEN translated_review = '' OR lower(translated_review) = 'nan' THEN NULL ELSE translated_review END AS translated_review,
           CASE WHEN sentiment = '' OR lower(sentiment) = 'nan' THEN NULL ELSE sentiment END AS sentiment,
           {_POL} AS sentiment_polarity,
           CASE WHEN regexp_matches(trim(sentiment_subjectivity), {_NUM}) THEN TRY_CAST(trim(sentiment_subjectivity) AS DOUBLE) END AS sentiment_subjectivity,
           CASE WHEN regexp_matches(review_date, {_DATE}) THEN TRY_CAST(review_date AS DATE) END AS review_date
    FROM review_import_rows WHERE app_name IS NOT NULL AND trim(app_name) <> ''
)""") + """
SELECT source_file, line_number, review_id, app_name, translated_review, sentiment, sentiment_polarity,
       sentiment_subjectivity,
       CAST(CASE WHEN sentiment_polarity >= 0.5 THEN 5 WHEN sentiment_polarity >= 0.1 THEN 4
                 WHEN sentiment_polarity >= -0.1 THEN 3 WHEN sentiment_polarity >= -0.5 THEN 2 ELSE 1 END AS INTEGER)
           AS derived_rating, review_date
FROM t
"""


UPLOAD_TO_SCORES_RUN_SQL = with_ctes(RATED_CTE, f"""
s AS ({IMPORT_STAGING_SQL}),
r AS (
    SELECT app_name, derived_rating, true AS is_new FROM s
    UNION ALL SELECT app_name, derived_rating, false FROM rated
)""") + """
SELECT app_name, CAST(count_if(is_new) AS BIGINT) AS new_reviews, CAST(count_if(NOT is_new) AS BIGINT) AS reviews_before,
       round(100e0 * (count_if(NOT is_new AND derived_rating = 5) - count_if(NOT is_new AND derived_rating <= 2))
             / nullif(count_if(NOT is_new), 0), 1) + 0e0 AS nps_before,
       CAST(count(*) AS BIGINT) AS reviews_after,
       round(100e0 * (count_if(derived_rating = 5) - count_if(derived_rating <= 2)) / count(*), 1) + 0e0 AS nps_after
FROM r WHERE app_name IS NOT NULL GROUP BY app_name HAVING count_if(is_new) > 0
"""


def import_file_audit(raw: DataFrame) -> DataFrame:
    """Per uploaded file: lines, and lines with a missing app name, an
    unreadable polarity or an unreadable date; whether the file lacked a date column."""
    pol = F.col("sentiment_polarity")
    readable = text.parse_decimal(pol)
    bad_polarity = (pol.isNotNull() & (pol != "") & (F.lower(pol) != "nan")
                    & ~F.coalesce(readable.between(-1, 1), F.lit(False)))
    d = F.col("review_date")
    bad_date = d.isNotNull() & (d != "") & text.parse_iso_date(d).isNull()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text.is_blank("app_name")).alias("missing_app"),
        F.count_if(bad_polarity).alias("bad_polarity"),
        F.count_if(bad_date).alias("bad_date"),
        F.bool_and(d.isNull()).alias("no_date_column"),
    )


IMPORT_FILE_AUDIT_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(app_name IS NULL OR trim(app_name) = '') AS BIGINT) AS missing_app,
       CAST(count_if(sentiment_polarity IS NOT NULL AND sentiment_polarity <> '' AND lower(sentiment_polarity) <> 'nan'
                     AND NOT coalesce(({_POL}) BETWEEN -1 AND 1, false)) AS BIGINT) AS bad_polarity,
       CAST(count_if(review_date IS NOT NULL AND review_date <> ''
                     AND (NOT regexp_matches(review_date, {_DATE}) OR TRY_CAST(review_date AS DATE) IS NULL)) AS BIGINT) AS bad_date,
       bool_and(review_date IS NULL) AS no_date_column
FROM review_import_rows GROUP BY source_file
"""
