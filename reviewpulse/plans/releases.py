"""Reports that relate app releases to review sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers
from reviewpulse.operators.tally import nps_score, tally, with_min_volume
from reviewpulse.plans.sql_common import NPS, RATED_CTE, with_ctes


def release_gaps(releases: DataFrame) -> DataFrame:
    """Per app with two or more distinct release dates: the mean days between them.

    Repeated log lines count once.  (last - first) / (distinct dates - 1).
    """
    g = releases.groupBy("app_name").agg(
        F.min("release_date").alias("first"), F.max("release_date").alias("last"),
        F.count_distinct("release_date").alias("dates"))
    return (g.where(F.col("dates") >= 2)
            .select("app_name", (F.datediff("last", "first") / (F.col("dates") - 1)).alias("mean_gap")))


def app_nps(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Rounded NPS per app name at the floor, no catalog join."""
    return with_min_volume(tally(reviews, ["app_name"]), min_reviews).select("app_name", nps_score().alias("nps_score"))


_APP_NPS_CTE = f"""
s AS (SELECT app_name, {NPS} AS nps_score FROM rated GROUP BY app_name HAVING count(*) >= 50)"""
_GAPS_CTE = """
g AS (
    SELECT app_name, datediff('day', min(release_date), max(release_date)) / (count(DISTINCT release_date) - 1) AS mean_gap
    FROM app_releases GROUP BY app_name HAVING count(DISTINCT release_date) >= 2
)"""


def update_cadence_nps(reviews: DataFrame, releases: DataFrame, days: int = 30,
                       min_reviews: int = 50) -> DataFrame:
    """Mean NPS of apps releasing at least every ``days`` days on average
    against apps releasing less often; apps without two releases are ignored."""
    j = app_nps(reviews, min_reviews).join(release_gaps(releases), "app_name", "inner")
    frequent = F.col("mean_gap") <= days
    out = j.agg(F.count_if(frequent).alias("frequent_apps"),
                numbers.mean_of_rounded(F.when(frequent, F.col("nps_score"))).alias("frequent_nps"),
                F.count_if(~frequent).alias("other_apps"),
                numbers.mean_of_rounded(F.when(~frequent, F.col("nps_score"))).alias("other_nps"))
    return out.withColumn("nps_gap", F.round(F.col("frequent_nps") - F.col("other_nps"), 1))


UPDATE_CADENCE_NPS_SQL = with_ctes(RATED_CTE, _APP_NPS_CTE, _GAPS_CTE) + """
, j AS (SELECT s.nps_score, g.mean_gap <= 30 AS frequent FROM s JOIN g ON s.app_name = g.app_name)
, a AS (
    SELECT CAST(count_if(frequent) AS BIGINT) AS frequent_apps,
           round(CAST(sum(CASE WHEN frequent THEN CAST(round(nps_score * 10) AS BIGINT) END) AS DOUBLE)
                 / count_if(frequent)) / 10 + 0e0 AS frequent_nps,
           CAST(count_if(NOT frequent) AS BIGINT) AS other_apps,
           round(CAST(sum(CASE WHEN NOT frequent THEN CAST(round(nps_score * 10) AS BIGINT) END) AS DOUBLE)
                 / count_if(NOT frequent)) / 10 + 0e0 AS other_nps
    FROM j
)
SELECT *, round(frequent_nps - other_nps, 1) + 0e0 AS nps_gap FROM a
"""


def update_gap_nps_correlation(reviews: DataFrame, releases: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Pearson correlation across apps of mean days between releases and NPS.

    NULL with fewer than two apps or no variance.
    """
    j = app_nps(reviews, min_reviews).join(release_gaps(releases), "app_name", "inner")
    x, y = F.col("mean_gap"), F.col("nps_score")
    a = j.agg(F.count(F.lit(1)).alias("apps"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
              F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
              # Sums of squares keep rounding noise when all values are equal.
              ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"))
    n = F.col("apps")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    r = F.when(F.col("varies") & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return a.select("apps", r.alias("correlation"))


UPDATE_GAP_NPS_CORRELATION_SQL = with_ctes(RATED_CTE, _APP_NPS_CTE, _GAPS_CTE) + """
SELECT CAST(count(*) AS BIGINT) AS apps,
       CASE WHEN count(*) >= 2 AND var_pop(g.mean_gap) > 0 AND var_pop(s.nps_score) > 0
            THEN corr(g.mean_gap, s.nps_score) END AS correlation
FROM s JOIN g ON s.app_name = g.app_name
"""


def release_window_tallies(reviews: DataFrame, releases: DataFrame, days: int = 30) -> DataFrame:
    """Per distinct (app, release date): review counts, promoters and
    detractors in the ``days`` before and the ``days`` from the release.

    Reviews are first tallied per (app, day), which bounds the join input by
    apps x calendar days however many reviews there are.  Each daily tally
    is then sent to the windows it can fall into through a date-bucketed
    equi-join: a release's window of ``2 * days`` days spans at most three
    buckets of ``days`` days, so every (release, daily tally) candidate pair
    is found without comparing all days of an app with all its releases.
    """
    daily = (reviews.where(F.col("review_date").isNotNull() & F.col("app_name").isNotNull())
             .groupBy("app_name", "review_date")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("derived_rating") == 5).alias("p"),
                  F.count_if(F.col("derived_rating").isin(1, 2)).alias("d"))
             .withColumn("bucket", F.floor(F.unix_date("review_date") / days)))
    rel = releases.select("app_name", "release_date").distinct()
    start = F.unix_date("release_date") - days
    rel_b = rel.withColumn("bucket", F.explode(F.sequence(F.floor(start / days),
                                                          F.floor((start + 2 * days - 1) / days))))
    j = rel_b.join(daily, ["app_name", "bucket"], "inner")
    delta = F.datediff("review_date", "release_date")
    before = (delta >= -days) & (delta <= -1)
    after = (delta >= 0) & (delta <= days - 1)
    return (j.where(before | after).groupBy("app_name", "release_date").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("nb"),
        F.sum(F.when(before, F.col("p")).otherwise(0)).alias("pb"),
        F.sum(F.when(before, F.col("d")).otherwise(0)).alias("db"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).alias("na"),
        F.sum(F.when(after, F.col("p")).otherwise(0)).alias("pa"),
        F.sum(F.when(after, F.col("d")).otherwise(0)).alias("da")))


def release_window_nps(reviews: DataFrame, releases: DataFrame, days: int = 30) -> DataFrame:
    """For each release, NPS of the app's reviews in the ``days`` before it
    against the ``days`` from it (releases with no review in either window
    are left out)."""
    agg = release_window_tallies(reviews, releases, days)
    return agg.select("app_name", "release_date",
                      F.col("nb").alias("reviews_before"), numbers.nps("pb", "db", "nb").alias("nps_before"),
                      F.col("na").alias("reviews_after"), numbers.nps("pa", "da", "na").alias("nps_after"))


def release_note_nps(reviews: DataFrame, releases: DataFrame, days: int = 30) -> DataFrame:
    """Per release-note text: how NPS moved around releases carrying it.

    Windows are pooled over all releases with the note (each distinct app
    and date once per note); ``nps_change`` is after minus before.
    """
    windows = release_window_tallies(reviews, releases, days)
    notes = releases.where(F.col("release_notes").isNotNull()).select(
        "app_name", "release_date", "release_notes").distinct()
    j = notes.join(windows, ["app_name", "release_date"], "inner")
    g = j.groupBy("release_notes").agg(F.count(F.lit(1)).alias("releases"),
                                       *[F.sum(c).alias(c) for c in ("nb", "pb", "db", "na", "pa", "da")])
    out = g.select("release_notes", "releases", F.col("nb").alias("reviews_before"),
                   numbers.nps("pb", "db", "nb").alias("nps_before"), F.col("na").alias("reviews_after"),
                   numbers.nps("pa", "da", "na").alias("nps_after"))
    return out.withColumn("nps_change", F.round(F.col("nps_after") - F.col("nps_before"), 1))


RELEASE_WINDOW_NPS_SQL = with_ctes(RATED_CTE) + """
, rel AS (SELECT DISTINCT app_name, release_date FROM app_releases)
, j AS (
    SELECT rel.app_name, rel.release_date, r.derived_rating,
           datediff('day', rel.release_date, r.review_date) AS dd
    FROM rel JOIN rated r ON r.app_name = rel.app_name
    WHERE r.review_date BETWEEN rel.release_date - INTERVAL 30 DAY AND rel.release_date + INTERVAL 29 DAY
)
SELECT app_name, CAST(release_date AS DATE) AS release_date,
       CAST(count_if(dd < 0) AS BIGINT) AS reviews_before,
       round(100e0 * (count_if(dd < 0 AND derived_rating = 5) - count_if(dd < 0 AND derived_rating <= 2))
             / nullif(count_if(dd < 0), 0), 1) + 0e0 AS nps_before,
       CAST(count_if(dd >= 0) AS BIGINT) AS reviews_after,
       round(100e0 * (count_if(dd >= 0 AND derived_rating = 5) - count_if(dd >= 0 AND derived_rating <= 2))
             / nullif(count_if(dd >= 0), 0), 1) + 0e0 AS nps_after
FROM j GROUP BY app_name, release_date
"""


RELEASE_NOTE_NPS_SQL = with_ctes(RATED_CTE) + """
, rel AS (SELECT DISTINCT app_name, release_date FROM app_releases)
, j AS (
    SELECT rel.app_name, rel.release_date, r.derived_rating,
           datediff('day', rel.release_date, r.review_date) AS dd
    FROM rel JOIN rated r ON r.app_name = rel.app_name
    WHERE r.review_date BETWEEN rel.release_date - INTERVAL 30 DAY AND rel.release_date + INTERVAL 29 DAY
)
, w AS (
    SELECT app_name, release_date, count_if(dd < 0) AS nb,
           count_if(dd < 0 AND derived_rating = 5) AS pb, count_if(dd < 0 AND derived_rating <= 2) AS db,
           count_if(dd >= 0) AS na, count_if(dd >= 0 AND derived_rating = 5) AS pa,
           count_if(dd >= 0 AND derived_rating <= 2) AS da
    FROM j GROUP BY app_name, release_date
)
, n AS (SELECT DISTINCT app_name, release_date, release_notes FROM app_releases WHERE release_notes IS NOT NULL)
, g AS (
    SELECT n.release_notes, count(*) AS releases, sum(nb) AS nb, sum(pb) AS pb, sum(db) AS db,
           sum(na) AS na, sum(pa) AS pa, sum(da) AS da
    FROM n JOIN w ON n.app_name = w.app_name AND n.release_date = w.release_date GROUP BY n.release_notes
)
, o AS (
    SELECT release_notes, CAST(releases AS BIGINT) AS releases, CAST(nb AS BIGINT) AS reviews_before,
           round(100e0 * (pb - db) / nullif(nb, 0), 1) + 0e0 AS nps_before, CAST(na AS BIGINT) AS reviews_after,
           round(100e0 * (pa - da) / nullif(na, 0), 1) + 0e0 AS nps_after
    FROM g
)
SELECT *, round(nps_after - nps_before, 1) + 0e0 AS nps_change FROM o
"""


def version_nps(reviews: DataFrame, releases: DataFrame) -> DataFrame:
    """NPS per app version: each review counts toward the version in effect
    on its review date (the app's latest release on or before that day).

    An as-of join without pairs: reviews are tallied per app and day, the
    day rows and the (deduplicated) release rows of an app are put in one
    date order - a release before the reviews of its own day - and the
    last release seen is carried forward over the day rows.  Windows are
    partitioned by app over calendar days and releases, never over reviews.
    Releases logged twice count once; of several releases on one day the
    greatest version name (NULL lowest) is in effect.  Reviews before an
    app's first release form a row with NULL version and release date.
    ``prev_version_nps`` and ``nps_change`` compare with the app's previous
    reviewed version (a window over the app's version rows).
    """
    days = tally(reviews.where(F.col("review_date").isNotNull() & F.col("app_name").isNotNull()),
                 ["app_name", "review_date"])
    rel = (releases.where(F.col("app_name").isNotNull() & F.col("release_date").isNotNull())
           .groupBy("app_name", "release_date")
           .agg(F.max_by("version_name", F.struct(F.col("version_name").isNotNull(), "version_name"))
                .alias("version_name")))
    events = (days.select("app_name", F.col("review_date").alias("day"), F.lit(1).alias("kind"),
                          F.lit(None).cast("struct<release_date:date,version_name:string>").alias("release"),
                          "reviews", "promoters", "detractors")
              .unionByName(rel.select("app_name", F.col("release_date").alias("day"), F.lit(0).alias("kind"),
                                      F.struct("release_date", "version_name").alias("release"),
                                      F.lit(None).cast("long").alias("reviews"),
                                      F.lit(None).cast("long").alias("promoters"),
                                      F.lit(None).cast("long").alias("detractors"))))
    w = (Window.partitionBy("app_name").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_effect = (events.withColumn("current", F.last("release", ignorenulls=True).over(w))
                 .where(F.col("kind") == 1))
    per_version = (in_effect.groupBy("app_name", F.col("current.release_date").alias("release_date"),
                                     F.col("current.version_name").alias("version_name"))
                   .agg(F.sum("reviews").alias("reviews"), F.sum("promoters").alias("promoters"),
                        F.sum("detractors").alias("detractors")))
    scored = per_version.select("app_name", "version_name", "release_date",
                                F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"))
    # Change from the app's previous reviewed version (one row per version).
    prev = F.lag("nps_score").over(Window.partitionBy("app_name").orderBy(F.asc_nulls_first("release_date")))
    return (scored.withColumn("prev_version_nps", prev)
            .withColumn("nps_change", F.round(F.col("nps_score") - F.col("prev_version_nps"), 1)))


VERSION_NPS_SQL = with_ctes(RATED_CTE) + f"""
, rel AS (
    SELECT app_name, release_date,
           arg_max(version_name, (version_name IS NOT NULL, version_name)) AS version_name
    FROM app_releases WHERE app_name IS NOT NULL AND release_date IS NOT NULL
    GROUP BY app_name, release_date
), r AS (
    SELECT app_name, review_date, derived_rating FROM rated
    WHERE review_date IS NOT NULL AND app_name IS NOT NULL
), v AS (
    SELECT r.app_name, rel.version_name, rel.release_date, CAST(count(*) AS BIGINT) AS total_reviews,
           {NPS} AS nps_score
    FROM r ASOF LEFT JOIN rel ON r.app_name = rel.app_name AND r.review_date >= rel.release_date
    GROUP BY r.app_name, rel.version_name, rel.release_date
)
SELECT *, lag(nps_score) OVER (PARTITION BY app_name ORDER BY release_date NULLS FIRST) AS prev_version_nps,
       round(nps_score - lag(nps_score) OVER (PARTITION BY app_name ORDER BY release_date NULLS FIRST), 1) + 0e0
           AS nps_change
FROM v
"""
