"""Loading jobs: the stored catalog and review tables, rebuilds and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from reviewpulse import schema
from reviewpulse.functions import periods, scoring
from reviewpulse.operators.dedup import current_listings, latest_reviews
from reviewpulse.plans.sql_common import APPS_CTE, RATED_CTE, with_ctes
from reviewpulse.sources.store import ReviewStore


def stored_reviews(raw: DataFrame) -> DataFrame:
    """Review rows as stored: latest version per id, NaN polarity as NULL,
    stars derived (out-of-range polarity keeps its band)."""
    latest = latest_reviews(raw).withColumn("sentiment_polarity", scoring.clean_polarity("sentiment_polarity"))
    return latest.withColumn("derived_rating", scoring.derive_rating("sentiment_polarity")) \
        .select(*schema.STORED_REVIEW_COLUMNS)


REVIEW_LOAD_SQL = with_ctes(RATED_CTE) + """
SELECT review_id, app_name, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity,
       CAST(derived_rating AS INTEGER) AS derived_rating, review_date
FROM rated
"""


def repeated_app_names(catalog: DataFrame) -> DataFrame:
    """App names the catalog source lists more than once, with the count."""
    return (catalog.groupBy("app_name").agg(F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") > 1))


def catalog_load(store: ReviewStore, catalog: DataFrame) -> DataFrame:
    """Store one catalog row per app name, replacing any earlier copy.

    Also stores the repeated source names as ``repeated_app_names``.
    """
    store.publish("repeated_app_names", store.write_files(repeated_app_names(catalog), "repeated_app_names"))
    return store.write_catalog(current_listings(catalog))


CATALOG_LOAD_SQL = with_ctes(APPS_CTE) + """
SELECT app_name, category, rating, reviews_count, installs, type, price, content_rating, genres,
       last_updated, current_version, android_ver
FROM apps
"""


def review_load(store: ReviewStore, raw_reviews: DataFrame) -> DataFrame:
    """Store the latest version of every review with its stars, replacing the table."""
    store.write_reviews(stored_reviews(raw_reviews))
    return store.reviews_out()


def review_store_rebuild(store: ReviewStore, catalog: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Drop and recreate both stored tables; return their row counts.

    New versions are written first; only then are the names dropped (reviews
    before apps) and recreated, so a failure at any point can simply be
    retried and never leaves half-written tables published.
    """
    apps_path = store.write_files(store.catalog_layout(current_listings(catalog)), "apps")
    reviews_path = store.write_files(store.review_layout(stored_reviews(raw_reviews)), "reviews", "review_month")
    store.drop("import_lines")
    store.drop("reviews")
    store.drop("apps")
    apps = store.publish("apps", apps_path)
    reviews = store.publish("reviews", reviews_path, partitioned=True)
    a = apps.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("apps").alias("tbl"), "rows")
    r = reviews.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("reviews").alias("tbl"), "rows")
    return a.union(r)


REVIEW_STORE_REBUILD_SQL = """
SELECT 'apps' AS tbl, CAST(count(DISTINCT app_name) AS BIGINT) AS rows FROM app_catalog
UNION ALL
SELECT 'reviews', CAST(count(DISTINCT review_id) AS BIGINT) FROM app_reviews
"""


def utc_timestamp(text: str):
    """A timestamp literal for a UTC wall-clock time, whatever the session zone."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def merge_arrivals(store: ReviewStore, arrivals: DataFrame) -> DataFrame:
    """Merge review rows that arrived after everything stored into the review table.

    The latest arriving version of a review replaces the stored one, in its
    new month if the date changed; new reviews are added.  Only the months
    that lose or gain a row are written again.  One row is returned: the
    review ids inserted, updated and unchanged, and their total.
    """
    stored = store.table("reviews")
    incoming = stored_reviews(arrivals).withColumn("review_month", periods.month_key("review_date"))
    held = stored.select("review_id", F.col("review_month").alias("held_in"), F.lit(True).alias("held"))
    incoming = store.spark.read.parquet(store.write_files(incoming.join(held, "review_id", "left"), "merge_arrivals"))
    touched = (incoming.select(F.col("review_month").alias("month"))
               .union(incoming.where("held").select("held_in")).distinct())
    kept = (stored.join(touched, F.col("review_month").eqNullSafe(F.col("month")), "left_semi")
            .join(incoming.select("review_id"), "review_id", "left_anti"))
    merged = kept.select(*schema.STORED_REVIEW_COLUMNS).union(incoming.select(*schema.STORED_REVIEW_COLUMNS))
    store.replace_partitions("reviews", store.review_layout(merged), "review_month", touched)
    total = store.table("reviews").agg(F.count(F.lit(1))).scalar()
    return (incoming.agg(F.count_if(F.col("held").isNull()).alias("inserted"), F.count("held").alias("updated"))
            .select("inserted", "updated", (total - F.col("inserted") - F.col("updated")).alias("unchanged"),
                    total.alias("total")))


def review_batch_merge(store: ReviewStore, raw_reviews: DataFrame, cutoff: str = "2019-01-01 00:00:00") -> DataFrame:
    """Store the reviews loaded before ``cutoff`` (UTC), then merge the later rows into them."""
    since = utc_timestamp(cutoff)
    store.write_reviews(stored_reviews(raw_reviews.where(F.col("loaded_at") < since)))
    return merge_arrivals(store, raw_reviews.where(F.col("loaded_at") >= since))


REVIEW_BATCH_MERGE_SQL = """
WITH s AS (
    SELECT review_id, max(CASE WHEN loaded_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN 1 ELSE 0 END) AS b,
           max(CASE WHEN loaded_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN 1 ELSE 0 END) AS a
    FROM app_reviews GROUP BY review_id
)
SELECT CAST(count_if(a = 1 AND b = 0) AS BIGINT) AS inserted, CAST(count_if(a = 1 AND b = 1) AS BIGINT) AS updated,
       CAST(count_if(a = 0 AND b = 1) AS BIGINT) AS unchanged, CAST(count(*) AS BIGINT) AS total
FROM s
"""
