"""Runs that set reviews apart or delete them: screening for manipulation, and purging inactive users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from reviewpulse.functions import numbers
from reviewpulse.operators.dedup import rated_reviews
from reviewpulse.plans.sql_common import NPS, RATED_CTE, with_ctes
from reviewpulse.session import computed_once
from reviewpulse.sources.store import ReviewStore

CLEAN, SUSPECT = "reviews_clean", "reviews_suspect"


def screened_reviews(reviews: DataFrame, authors: DataFrame, installs: DataFrame, min_chars: int = 50) -> DataFrame:
    """``reviews`` with ``user_id`` and two signs of manipulation.

    ``no_install``: the user didn't have the app on the day of the review.
    ``copied``: another user reviewed the app in the same words, of at least ``min_chars`` characters.
    Texts meet as 128-bit hashes per app, and a text used by thousands is one row.
    """
    known = reviews.join(authors.select("review_id", "user_id"), "review_id", "left")
    text = F.when(F.char_length("translated_review") >= min_chars, F.struct(
        F.xxhash64(F.lit(1), "translated_review").alias("a"), F.xxhash64(F.lit(2), "translated_review").alias("b")))
    rows = computed_once(known.withColumn("_text", text))

    asked = F.col("user_id").isNotNull() & F.col("app_name").isNotNull() & F.col("review_date").isNotNull()
    days = rows.where(asked).select("user_id", "app_name", "review_date").distinct()
    spans = installs.select("user_id", "app_name", "installed_on", "removed_on").distinct()
    held = (F.col("installed_on").isNull() | (F.col("installed_on") <= F.col("review_date"))) & (
        F.col("removed_on").isNull() | (F.col("removed_on") >= F.col("review_date")))
    installed = days.join(spans, ["user_id", "app_name"]).where(held).select(
        "user_id", "app_name", "review_date", F.lit(True).alias("_installed")).distinct()

    shared = (rows.where(F.col("_text").isNotNull() & F.col("user_id").isNotNull() & F.col("app_name").isNotNull())
              .groupBy("app_name", "_text").agg(F.min("user_id").alias("one"), F.max("user_id").alias("other"))
              .where("one < other").select("app_name", F.col("_text.a").alias("_a"), F.col("_text.b").alias("_b"),
                                           F.lit(True).alias("_shared")))
    marked = (rows.withColumns({"_a": F.col("_text.a"), "_b": F.col("_text.b")})
              .join(installed, ["user_id", "app_name", "review_date"], "left").join(shared, ["app_name", "_a", "_b"], "left"))
    return marked.select(*reviews.columns, "user_id", (asked & F.col("_installed").isNull()).alias("no_install"),
                         (F.col("user_id").isNotNull() & F.col("_shared").isNotNull()).alias("copied"))


def review_screening_run(store: ReviewStore, reviews: DataFrame, authors: DataFrame, installs: DataFrame) -> DataFrame:
    """Store clean and suspect reviews apart, and report each app's NPS with and without the suspect ones."""
    rows = computed_once(screened_reviews(reviews, authors, installs))
    suspect = F.col("no_install") | F.col("copied")
    store.publish(CLEAN, store.write_files(rows.where(~suspect).drop("no_install", "copied"), CLEAN))
    store.publish(SUSPECT, store.write_files(rows.where(suspect), SUSPECT))
    stars, clean = F.col("derived_rating"), ~suspect
    return rows.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("no_install").alias("no_install"), F.count_if("copied").alias("copied"),
        F.count_if(suspect).alias("suspect"),
        numbers.nps(F.count_if(stars == 5), F.count_if(stars <= 2), F.count(F.lit(1))).alias("nps_all"),
        numbers.nps(F.count_if(clean & (stars == 5)), F.count_if(clean & (stars <= 2)), F.count_if(clean)).alias("nps_clean"))


REVIEW_SCREENING_RUN_SQL = with_ctes(RATED_CTE, """
k AS (SELECT r.*, a.user_id FROM rated r LEFT JOIN review_authors a ON a.review_id = r.review_id),
t AS (
    SELECT app_name, translated_review FROM k WHERE user_id IS NOT NULL AND length(translated_review) >= 50
    GROUP BY ALL HAVING count(DISTINCT user_id) > 1
),
s AS (
    SELECT k.*, user_id IS NOT NULL AND app_name IS NOT NULL AND review_date IS NOT NULL AND NOT EXISTS (
               FROM app_installs i WHERE i.user_id = k.user_id AND i.app_name = k.app_name
               AND (installed_on IS NULL OR installed_on <= review_date) AND (removed_on IS NULL OR removed_on >= review_date)
           ) AS no_install,
           user_id IS NOT NULL AND EXISTS (
               FROM t WHERE t.app_name = k.app_name AND t.translated_review = k.translated_review) AS copied
    FROM k
)""") + f"""
SELECT app_name, CAST(count(*) AS BIGINT) AS reviews, CAST(count_if(no_install) AS BIGINT) AS no_install,
       CAST(count_if(copied) AS BIGINT) AS copied, CAST(count_if(no_install OR copied) AS BIGINT) AS suspect, {NPS} AS nps_all,
       round(100e0 * (count_if(derived_rating = 5 AND NOT (no_install OR copied))
                      - count_if(derived_rating <= 2 AND NOT (no_install OR copied)))
             / nullif(count_if(NOT (no_install OR copied)), 0), 1) + 0e0 AS nps_clean
FROM s GROUP BY app_name
"""


def inactive_users(raw: DataFrame, authors: DataFrame, installs: DataFrame, cutoff: dt.date) -> DataFrame:
    """Users with a date before ``cutoff``, none since, and no app still installed."""
    reviewed = raw.join(authors, "review_id").groupBy("user_id").agg(
        F.min("review_date").alias("first"), F.max("review_date").alias("last"), F.lit(False).alias("holds"))
    day = F.explode(F.array("installed_on", "removed_on"))
    held = installs.select("user_id", "removed_on", day.alias("day")).groupBy("user_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.bool_or(F.col("removed_on").isNull()).alias("holds"))
    return (reviewed.union(held).where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("holds").alias("holds"))
            .where((F.col("first") < F.lit(cutoff)) & (F.col("last") < F.lit(cutoff)) & ~F.col("holds")).select("user_id"))


PURGED = {"reviews": "purged_reviews", "authors": "purged_authors", "installs": "purged_installs"}


def inactive_user_purge_run(store: ReviewStore, raw: DataFrame, authors: DataFrame, installs: DataFrame,
                            cutoff: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """Store all three tables without the users inactive since ``cutoff``, and report what each app loses.

    Every row of their reviews goes, copies and earlier versions included.  Run on its own
    output with the same cutoff it deletes nothing.
    """
    gone = computed_once(inactive_users(raw, authors, installs, cutoff))
    their_reviews = computed_once(authors.join(gone, "user_id", "left_semi").select("review_id"))
    left = {"reviews": raw.join(their_reviews, "review_id", "left_anti"), "authors": authors.join(gone, "user_id", "left_anti"),
            "installs": installs.join(gone, "user_id", "left_anti")}
    for table, rows in left.items():
        store.publish(PURGED[table], store.write_files(rows, PURGED[table]))

    removed = installs.join(gone, "user_id", "left_semi").groupBy("app_name").agg(F.count(F.lit(1)).alias("installs_removed"))
    stays, stars = F.col("_gone").isNull(), F.col("derived_rating")
    before = (rated_reviews(raw).select("review_id", "app_name", "derived_rating")
              .join(their_reviews.withColumn("_gone", F.lit(True)), "review_id", "left").groupBy("app_name")
              .agg(F.count(F.lit(1)).alias("reviews_before"),
                   numbers.nps(F.count_if(stars == 5), F.count_if(stars <= 2), F.count(F.lit(1))).alias("nps_before"),
                   F.count_if(stays).alias("reviews_after"),
                   numbers.nps(F.count_if(stays & (stars == 5)), F.count_if(stays & (stars <= 2)), F.count_if(stays)).alias("nps_after")))
    count = lambda c: F.coalesce(F.max(c), F.lit(0)).alias(c)
    # One row per app on both sides, and one for reviews or installations without an app name.
    return (removed.unionByName(before, allowMissingColumns=True).groupBy("app_name")
            .agg(count("installs_removed"), count("reviews_before"), F.max("nps_before").alias("nps_before"),
                 count("reviews_after"), F.max("nps_after").alias("nps_after"))
            .where((F.col("installs_removed") > 0) | (F.col("reviews_after") < F.col("reviews_before"))))


INACTIVE_USER_PURGE_RUN_SQL = with_ctes(RATED_CTE, """
dates AS (
    SELECT user_id, review_date AS d FROM app_reviews JOIN review_authors USING (review_id)
    UNION ALL SELECT user_id, installed_on FROM app_installs UNION ALL SELECT user_id, removed_on FROM app_installs
),
gone AS (
    SELECT user_id FROM dates WHERE user_id IS NOT NULL AND user_id NOT IN (
        SELECT user_id FROM app_installs WHERE removed_on IS NULL AND user_id IS NOT NULL)
    GROUP BY user_id HAVING max(d) < DATE '2017-01-01'
),
i AS (SELECT app_name, count(*) AS n FROM app_installs WHERE user_id IN (FROM gone) GROUP BY app_name),
r AS (
    SELECT app_name, derived_rating AS s,
           coalesce(review_id IN (SELECT review_id FROM review_authors WHERE user_id IN (FROM gone)), false) AS lost
    FROM rated
),
b AS (
    SELECT app_name, count(*) AS n0, count_if(NOT lost) AS n1,
           round(100e0 * (count_if(s = 5) - count_if(s <= 2)) / count(*), 1) + 0e0 AS nps0,
           round(100e0 * (count_if(s = 5 AND NOT lost) - count_if(s <= 2 AND NOT lost)) / nullif(count_if(NOT lost), 0), 1) + 0e0 AS nps1
    FROM r GROUP BY app_name
)""") + """
SELECT coalesce(b.app_name, i.app_name) AS app_name, CAST(coalesce(n, 0) AS BIGINT) AS installs_removed,
       CAST(coalesce(n0, 0) AS BIGINT) AS reviews_before, nps0 AS nps_before,
       CAST(coalesce(n1, 0) AS BIGINT) AS reviews_after, nps1 AS nps_after
FROM b FULL JOIN i ON i.app_name IS NOT DISTINCT FROM b.app_name WHERE coalesce(n, 0) > 0 OR n1 < n0
"""
