"""Reports on users: who wrote a review, and when they installed and removed the app.

Authors and installations come as tables of their own.  Reviews are first
reduced to tallies per user, app and day, so an app or a user with very many
reviews meets the installations as a few rows per day and not as reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, scoring
from reviewpulse.plans.sql_common import APPS_CTE, NPS, N, RATED_CTE, with_ctes


def user_days(reviews: DataFrame, authors: DataFrame) -> DataFrame:
    """Per user, app and review day: reviews, promoters, passives and detractors.

    Reviews without a known user stay, with a NULL ``user_id``.
    """
    stars = F.col("derived_rating")
    return (reviews.select("review_id", "app_name", "review_date", "derived_rating")
            .join(authors.select("review_id", "user_id"), "review_id", "left")
            .groupBy("user_id", "app_name", "review_date")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(stars == 5).alias("promoters"),
                 F.count_if(stars.isin(3, 4)).alias("passives"), F.count_if(stars.isin(1, 2)).alias("detractors")))


def new_vs_longterm_users_nps(reviews: DataFrame, authors: DataFrame, installs: DataFrame,
                              new_days: int = 30) -> DataFrame:
    """NPS of users new to an app against that of long-term users.

    A user's tenure is the days from their first installation of the app to
    the review; below ``new_days`` they are 'new', else 'long-term'.  Reviews
    without a user, app, date or earlier installation form the group 'unknown'.
    """
    starts = (installs.where(F.col("installed_on").isNotNull()).groupBy("user_id", "app_name")
              .agg(F.min("installed_on").alias("started_on")))
    tenure = F.date_diff("review_date", "started_on")
    group = (F.when(tenure >= new_days, "long-term").when(tenure >= 0, "new").otherwise("unknown"))
    return (user_days(reviews, authors).join(starts, ["user_id", "app_name"], "left")
            .groupBy(group.alias("user_group"))
            .agg(F.sum("reviews").alias("reviews"), F.sum("promoters").alias("p"), F.sum("detractors").alias("d"))
            .select("user_group", "reviews", numbers.nps("p", "d", "reviews").alias("nps_score")))


NEW_VS_LONGTERM_USERS_NPS_SQL = with_ctes(RATED_CTE, """
starts AS (SELECT user_id, app_name, min(installed_on) AS started_on FROM app_installs GROUP BY ALL),
t AS (
    SELECT r.derived_rating, date_diff('day', s.started_on, r.review_date) AS tenure
    FROM rated r LEFT JOIN review_authors a ON a.review_id = r.review_id
    LEFT JOIN starts s ON s.user_id = a.user_id AND s.app_name = r.app_name
)""") + f"""
SELECT CASE WHEN tenure >= 30 THEN 'long-term' WHEN tenure >= 0 THEN 'new' ELSE 'unknown' END AS user_group,
       {N} AS reviews, {NPS} AS nps_score
FROM t GROUP BY 1
"""


def promoters_over_time(reviews: DataFrame, authors: DataFrame) -> DataFrame:
    """Every user and app with a promoter review: the first one's date, and that
    of the first detractor review on a later day (NULL if there is none)."""
    days = user_days(reviews, authors).where(
        F.col("user_id").isNotNull() & F.col("app_name").isNotNull() & F.col("review_date").isNotNull())
    pair = Window.partitionBy("user_id", "app_name")
    first_praise = F.min(F.when(F.col("promoters") > 0, F.col("review_date"))).over(pair)
    later_complaint = (F.col("detractors") > 0) & (F.col("review_date") > F.col("promoter_on"))
    return (days.withColumn("promoter_on", first_praise).where(F.col("promoter_on").isNotNull())
            .groupBy("user_id", "app_name", "promoter_on")
            .agg(F.min(F.when(later_complaint, F.col("review_date"))).alias("detractor_on")))


def shifted(promoters: DataFrame) -> DataFrame:
    """The users of ``promoters_over_time`` who became detractors, with the days it took."""
    return promoters.where(F.col("detractor_on").isNotNull()).select(
        "user_id", "app_name", "promoter_on", "detractor_on",
        F.date_diff("detractor_on", "promoter_on").cast("long").alias("days_between"))


def shift_share(promoters: DataFrame) -> DataFrame:
    """One row: promoters (user and app), those who shifted, and their share in percent."""
    return promoters.agg(F.count(F.lit(1)).alias("promoters"), F.count("detractor_on").alias("shifted")).select(
        "promoters", "shifted", numbers.share("shifted", "promoters").alias("pct_shifted"))


PROMOTER_TO_DETRACTOR_SHIFT_SQL = with_ctes(RATED_CTE, """
r AS (
    SELECT a.user_id, r.app_name, r.review_date, r.derived_rating
    FROM rated r JOIN review_authors a ON a.review_id = r.review_id
    WHERE a.user_id IS NOT NULL AND r.app_name IS NOT NULL AND r.review_date IS NOT NULL
),
p AS (SELECT user_id, app_name, min(review_date) AS promoter_on FROM r WHERE derived_rating = 5 GROUP BY ALL)
""") + """
SELECT p.user_id, p.app_name, promoter_on, min(r.review_date) AS detractor_on,
       CAST(date_diff('day', promoter_on, min(r.review_date)) AS BIGINT) AS days_between
FROM p JOIN r ON r.user_id = p.user_id AND r.app_name = p.app_name
WHERE r.derived_rating <= 2 AND r.review_date > promoter_on
GROUP BY p.user_id, p.app_name, promoter_on
"""


def removal_after_review(reviews: DataFrame, authors: DataFrame, installs: DataFrame, apps: DataFrame,
                         within_days: int = 30) -> DataFrame:
    """How often users remove an app within ``within_days`` of reviewing it,
    per app type (free or paid) and sentiment bucket.

    Only reviews written while the app was installed count.  A review is
    followed by removal when every installation live on its day (the day
    itself included) ends in time.
    """
    kinds = apps.where(F.col("type").isin("Free", "Paid")).select("app_name", F.col("type").alias("app_type"))
    days = user_days(reviews, authors).where(F.col("user_id").isNotNull()).join(kinds, "app_name")
    spans = installs.select("user_id", "app_name", "installed_on", "removed_on").distinct()
    live = (F.col("installed_on") <= F.col("review_date")) & (
        F.col("removed_on").isNull() | (F.col("removed_on") >= F.col("review_date")))
    in_time = F.coalesce(F.col("removed_on") <= F.date_add("review_date", within_days - 1), F.lit(False))
    buckets = {scoring.PROMOTER: "promoters", scoring.PASSIVE: "passives", scoring.DETRACTOR: "detractors"}
    judged = (days.join(spans, ["user_id", "app_name"]).where(live)
              .groupBy("user_id", "app_name", "review_date", "app_type", *buckets.values())
              .agg(F.bool_and(in_time).alias("gone")))
    per_bucket = F.explode(F.array(*[
        F.struct(F.lit(label).alias("sentiment_bucket"), F.col(count).alias("n")) for label, count in buckets.items()]))
    return (judged.select("app_type", "gone", per_bucket.alias("b")).select("app_type", "gone", "b.*")
            .groupBy("app_type", "sentiment_bucket")
            .agg(F.sum("n").alias("reviews"), F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("removed"))
            .where(F.col("reviews") > 0)
            .select("*", numbers.share("removed", "reviews").alias("pct_removed")))


REMOVAL_AFTER_REVIEW_SQL = with_ctes(RATED_CTE, APPS_CTE, """
j AS (
    SELECT r.review_id, apps.type AS app_type, r.derived_rating AS stars,
           bool_and(i.removed_on IS NOT NULL AND i.removed_on <= r.review_date + 29) AS gone
    FROM rated r JOIN apps ON apps.app_name = r.app_name AND apps.type IN ('Free', 'Paid')
    JOIN review_authors a ON a.review_id = r.review_id
    JOIN app_installs i ON i.user_id = a.user_id AND i.app_name = r.app_name
        AND i.installed_on <= r.review_date AND (i.removed_on IS NULL OR i.removed_on >= r.review_date)
    GROUP BY ALL
)""") + """
SELECT app_type, CASE WHEN stars = 5 THEN 'Promoter' WHEN stars >= 3 THEN 'Passive' ELSE 'Detractor' END AS sentiment_bucket,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count_if(gone) AS BIGINT) AS removed,
       round(100e0 * count_if(gone) / count(*), 1) + 0e0 AS pct_removed
FROM j GROUP BY 1, 2
"""


def rival_switching(reviews: DataFrame, authors: DataFrame, apps: DataFrame) -> DataFrame:
    """Ordered pairs of apps of one category, with the users who complained
    about the first and praised the second on a later day.

    A user's reviews of an app shrink to two dates, the first complaint and
    the last praise, before the apps of one user and category are matched.
    Each match is one user of one pair, so counting needs no distinct.
    """
    listed = apps.where(F.col("category").isNotNull()).select("app_name", "category")
    per_app = (user_days(reviews, authors).where(F.col("user_id").isNotNull() & F.col("review_date").isNotNull())
               .groupBy("user_id", "app_name")
               .agg(F.min(F.when(F.col("detractors") > 0, F.col("review_date"))).alias("complained_on"),
                    F.max(F.when(F.col("promoters") > 0, F.col("review_date"))).alias("praised_on"))
               .join(listed, "app_name"))
    left = per_app.where(F.col("complained_on").isNotNull()).select(
        "user_id", "category", F.col("app_name").alias("from_app"), "complained_on")
    right = per_app.where(F.col("praised_on").isNotNull()).select(
        "user_id", "category", F.col("app_name").alias("to_app"), "praised_on")
    return (left.join(right, ["user_id", "category"])
            .where((F.col("praised_on") > F.col("complained_on")) & (F.col("from_app") != F.col("to_app")))
            .groupBy("from_app", "to_app", "category").agg(F.count(F.lit(1)).alias("users")))


RIVAL_SWITCHING_SQL = with_ctes(RATED_CTE, APPS_CTE, """
r AS (
    SELECT a.user_id, r.app_name, apps.category, r.review_date, r.derived_rating
    FROM rated r JOIN review_authors a ON a.review_id = r.review_id JOIN apps ON apps.app_name = r.app_name
    WHERE a.user_id IS NOT NULL AND r.review_date IS NOT NULL AND apps.category IS NOT NULL
)""") + """
SELECT b.app_name AS from_app, g.app_name AS to_app, b.category, CAST(count(DISTINCT b.user_id) AS BIGINT) AS users
FROM r b JOIN r g ON g.user_id = b.user_id AND g.category = b.category AND g.app_name <> b.app_name
    AND g.review_date > b.review_date
WHERE b.derived_rating <= 2 AND g.derived_rating = 5
GROUP BY ALL
"""
