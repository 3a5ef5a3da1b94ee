"""Reports on installations: how long they last after a review, and which apps go together."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import scoring
from reviewpulse.plans.sql_common import RATED_CTE, with_ctes
from reviewpulse.session import computed_once


def first_reviews(reviews: DataFrame, authors: DataFrame, installs: DataFrame, as_of: dt.date) -> DataFrame:
    """Every installation during which its user reviewed the app: the day and stars of the first such review.

    Reviews shrink to one per user, app and day before they meet the installations.
    """
    days = (reviews.where(F.col("review_date") <= F.lit(as_of))
            .select("review_id", "app_name", "review_date", "derived_rating")
            .join(authors.select("review_id", "user_id"), "review_id")
            .groupBy("user_id", "app_name", "review_date")
            .agg(F.min(F.struct("review_id", "derived_rating")).alias("review")))
    spans = installs.where(F.col("installed_on").isNotNull()).select(
        "user_id", "app_name", "installed_on", "removed_on").distinct()
    held = (F.col("review_date") >= F.col("installed_on")) & (
        F.col("removed_on").isNull() | (F.col("review_date") <= F.col("removed_on")))
    return (spans.join(days, ["user_id", "app_name"]).where(held)
            .groupBy("user_id", "app_name", "installed_on", "removed_on")
            .agg(F.min(F.struct("review_date", "review")).alias("first"))
            .select("user_id", "app_name", "removed_on", F.col("first.review_date").alias("started_on"),
                    F.col("first.review.derived_rating").alias("derived_rating")))


def removal_survival(reviews: DataFrame, authors: DataFrame, installs: DataFrame,
                     as_of: dt.date = dt.date(2019, 6, 30)) -> DataFrame:
    """Share of installations still present n days after the user's first review, per sentiment bucket.

    Installations that are still there at ``as_of`` count for as long as they were
    watched: each day's removals are set against the installations watched that
    long, and the shares that stay multiply up (the Kaplan-Meier estimate).
    """
    removed = F.coalesce(F.col("removed_on") <= F.lit(as_of), F.lit(False))
    last_day = F.date_diff(F.when(removed, F.col("removed_on")).otherwise(F.lit(as_of)), F.col("started_on"))
    # One row per bucket and day from here on.
    days = (first_reviews(reviews, authors, installs, as_of)
            .groupBy(scoring.sentiment_bucket().alias("sentiment_bucket"), last_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count_if(removed).alias("removed")))
    later = Window.partitionBy("sentiment_bucket").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("sentiment_bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("at_risk", F.sum("ended").over(later)).where(F.col("removed") > 0)
            .select("sentiment_bucket", "day", "at_risk", "removed",
                    F.product(1 - F.col("removed") / F.col("at_risk")).over(so_far).alias("still_installed")))


REMOVAL_SURVIVAL_SQL = with_ctes(RATED_CTE, """
spans AS (SELECT DISTINCT user_id, app_name, installed_on, removed_on FROM app_installs WHERE installed_on IS NOT NULL),
held AS (
    SELECT s.*, r.review_date AS started_on, r.derived_rating
    FROM spans s JOIN review_authors a ON a.user_id = s.user_id
    JOIN rated r ON r.review_id = a.review_id AND r.app_name = s.app_name AND r.review_date >= s.installed_on
        AND r.review_date <= DATE '2019-06-30' AND (s.removed_on IS NULL OR r.review_date <= s.removed_on)
    QUALIFY row_number() OVER (PARTITION BY s.user_id, s.app_name, s.installed_on, s.removed_on
                               ORDER BY r.review_date, r.review_id) = 1
),
ends AS (
    SELECT CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating >= 3 THEN 'Passive' ELSE 'Detractor' END AS b,
           coalesce(removed_on <= DATE '2019-06-30', false) AS gone,
           least(coalesce(removed_on, DATE '2019-06-30'), DATE '2019-06-30') - started_on AS last_day
    FROM held
),
days AS (
    SELECT b, last_day, count_if(gone) AS removed,
           (SELECT count(*) FROM ends o WHERE o.b = e.b AND o.last_day >= e.last_day) AS at_risk
    FROM ends e GROUP BY b, last_day HAVING count_if(gone) > 0
)""") + """
SELECT b AS sentiment_bucket, CAST(last_day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(removed AS BIGINT) AS removed,
       product(1 - removed / at_risk) OVER (PARTITION BY b ORDER BY last_day) AS still_installed
FROM days
"""


def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """Sets of apps (``apps``, in order of name) that at least ``needed`` users have, with those ``users``.

    ``baskets`` has one row per user and app.  Sets grow by one app a round, and only
    sets that are frequent themselves grow on.  A user's row holds one such set
    and the later apps that may join it, so a user with thousands of apps is as
    many short rows.
    """
    alone = computed_once(baskets.groupBy("app_name").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= needed))
    found = alone.select(F.array("app_name").alias("apps"), "users")
    held = baskets.join(alone.select("app_name"), "app_name").select("user_id", F.array().cast("array<string>").alias("apps"), "app_name")
    while True:
        more = computed_once(held.groupBy("user_id", "apps").agg(F.array_sort(F.collect_list("app_name")).alias("more"))
                             .where(F.size("more") > 1))
        if more.isEmpty():
            return found
        # Every app joins the set in turn; those after it may join next.
        grown = (more.select("user_id", "apps", "more", F.posexplode("more").alias("at", "app"))
                 .select("user_id", F.concat("apps", F.array("app")).alias("apps"),
                         F.explode(F.slice("more", F.col("at") + 2, F.size("more"))).alias("app_name")))
        frequent = computed_once(grown.groupBy("apps", "app_name").agg(F.count(F.lit(1)).alias("users"))
                                 .where(F.col("users") >= needed))
        found = found.union(frequent.select(F.concat("apps", F.array("app_name")), "users"))
        held = grown.join(frequent.select("apps", "app_name"), ["apps", "app_name"])


def apps_installed_together(installs: DataFrame, min_users: int = 10, min_share: float = 0.00005) -> DataFrame:
    """Sets of two or more apps that many users have installed, with their lift over chance.

    Frequent sets grow from frequent parts, so no combination of apps is counted that
    too few users could have.  A set is listed from ``min_users`` users on who are at
    least ``min_share`` of all users with an app.
    """
    baskets = computed_once(installs.where(F.col("removed_on").isNull() & F.col("user_id").isNotNull()
                                           & F.col("app_name").isNotNull()).select("user_id", "app_name").distinct())
    n = baskets.agg(F.count_distinct("user_id")).first()[0]
    needed = max(min_users, math.ceil(round(min_share * n, 6)), 1)
    sets = frequent_sets(baskets, needed)
    alone = sets.where(F.size("apps") == 1).select(F.col("apps")[0].alias("app"), (F.col("users") / n).alias("chance"))
    return (sets.where(F.size("apps") > 1).withColumn("app", F.explode("apps")).join(alone, "app").groupBy("apps", "users")
            .agg((F.first("users") / n / F.product("chance")).alias("lift")))
