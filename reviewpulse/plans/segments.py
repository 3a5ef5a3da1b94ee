"""Reports that join reviews to the app catalog.

Reviews are tallied per app (or per app and period) *before* the join, so
the join sees one row per app instead of one per review, and a hugely
popular app is already a single partial-aggregated row.  The catalog is cut
to one listing per app, which makes the join many-to-one and the roll-up
from apps to categories exact.  Join strategy is left to Spark: AQE turns a
shuffle join into a broadcast only when the measured catalog side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, periods, scoring
from reviewpulse.operators.tally import (avg_polarity, avg_stars, nps_score, pct,
                                         rollup, tally, with_min_volume)
from reviewpulse.operators.topk import bottom_k, rank_by, rank_within, top_k
from reviewpulse.plans.sql_common import (APPS_CTE, AVG_POLARITY, N, NPS,
                                          RATED_CTE, share, with_ctes)

_APP_ROWS_CTE = f"""
app_rows AS (
    SELECT r.app_name, a.category, a.type AS app_type, a.last_updated, {N} AS reviews,
           {share("derived_rating = 5")} AS pct_promoters,
           {share("derived_rating IN (3, 4)")} AS pct_passives,
           {share("derived_rating IN (1, 2)")} AS pct_detractors,
           {NPS} AS nps_score, {AVG_POLARITY} AS avg_polarity
    FROM rated r LEFT JOIN apps a ON r.app_name = a.app_name
    GROUP BY r.app_name, a.category, a.type, a.last_updated HAVING count(*) >= 50
)"""


def app_tally_with_listing(reviews: DataFrame, apps: DataFrame, how: str = "inner",
                           by: tuple = ()) -> DataFrame:
    """Tally per app (and ``by``), joined to the app's catalog listing."""
    t = tally(reviews, ["app_name", *by])
    return t.join(apps, "app_name", how)


def enriched_reviews(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Every review with its bucket plus its app's category and type.

    A left join, so reviews of apps missing from the catalog keep NULLs.
    """
    listing = apps.select("app_name", "category", F.col("type").alias("app_type"))
    j = reviews.join(listing, "app_name", "left")
    return j.select("review_id", "app_name", "category", "app_type", "derived_rating",
                    "review_date", "sentiment_polarity",
                    scoring.sentiment_bucket("derived_rating").alias("bucket"))


ENRICHED_REVIEWS_SQL = with_ctes(RATED_CTE, APPS_CTE) + """
SELECT r.review_id, r.app_name, a.category, a.type AS app_type, r.derived_rating, r.review_date,
       r.sentiment_polarity,
       CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating IN (3, 4) THEN 'Passive'
            ELSE 'Detractor' END AS bucket
FROM rated r LEFT JOIN apps a ON r.app_name = a.app_name
"""


def category_quarter_nps(reviews: DataFrame, apps: DataFrame, min_reviews: int = 20) -> DataFrame:
    """NPS and mean polarity per category and quarter; a NULL category is kept."""
    q = reviews.where(F.col("review_date").isNotNull()).withColumn("quarter", periods.quarter_key("review_date"))
    j = app_tally_with_listing(q, apps, "inner", ("quarter",))
    c = with_min_volume(rollup(j, ["category", "quarter"]), min_reviews)
    return (c.select("category", "quarter", F.col("reviews").alias("total_reviews"),
                     avg_polarity().alias("avg_polarity"), nps_score().alias("nps_score"))
            .orderBy(F.asc_nulls_first("category"), "quarter"))


CATEGORY_QUARTER_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
SELECT a.category,
       CAST(year(r.review_date) AS VARCHAR) || '-Q' || CAST(quarter(r.review_date) AS VARCHAR) AS quarter,
       {N} AS total_reviews, {AVG_POLARITY} AS avg_polarity, {NPS} AS nps_score
FROM rated r JOIN apps a ON r.app_name = a.app_name
WHERE r.review_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20 ORDER BY 1 NULLS FIRST, 2
"""


def ranked_catalog_apps(reviews: DataFrame, apps: DataFrame, min_reviews: int = 100) -> DataFrame:
    """Catalog apps at the volume floor with their tally and NPS."""
    j = with_min_volume(app_tally_with_listing(reviews, apps, "inner"), min_reviews)
    return j.withColumn("nps_score", nps_score())


def top_apps(reviews: DataFrame, apps: DataFrame, min_reviews: int = 100, k: int = 20) -> DataFrame:
    """The k catalog apps with the highest NPS at the floor, ranked.

    The cut is taken first (a top-k per partition, merged), then ranked: every
    better app is inside the cut, so ranks equal ranks over all kept apps.
    """
    j = ranked_catalog_apps(reviews, apps, min_reviews)
    best = rank_by(top_k(j, k, "nps_score"), "nps_score", descending=True)
    return (best.select(F.col("rank"), "app_name", "category", "installs",
                        F.col("reviews").alias("total_reviews"),
                        numbers.format_percent(pct("promoters")).alias("pct_promoters"),
                        numbers.format_percent(pct("detractors")).alias("pct_detractors"),
                        "nps_score")
            .orderBy(F.desc("nps_score"), "app_name"))


TOP_APPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, t AS (
    SELECT r.app_name, a.category, a.installs, {N} AS total_reviews,
           CAST({share("derived_rating = 5")} AS VARCHAR) || '%' AS pct_promoters,
           CAST({share("derived_rating IN (1, 2)")} AS VARCHAR) || '%' AS pct_detractors,
           {NPS} AS nps_score
    FROM rated r JOIN apps a ON r.app_name = a.app_name
    GROUP BY r.app_name, a.category, a.installs HAVING count(*) >= 100
)
SELECT CAST(rank() OVER (ORDER BY nps_score DESC) AS INTEGER) AS rank, * FROM t
ORDER BY nps_score DESC, app_name LIMIT 20
"""


def bottom_apps(reviews: DataFrame, apps: DataFrame, min_reviews: int = 100, k: int = 20) -> DataFrame:
    """The k catalog apps with the lowest NPS at the floor, ranked and flagged."""
    j = ranked_catalog_apps(reviews, apps, min_reviews)
    worst = rank_by(bottom_k(j, k, "nps_score"), "nps_score", descending=False)
    return (worst.select(F.col("rank"), "app_name", "category",
                         F.col("reviews").alias("total_reviews"), "nps_score",
                         avg_polarity().alias("avg_polarity"),
                         F.lit(scoring.HIGH_RISK_ALERT).alias("alert"))
            .orderBy(F.asc("nps_score"), "app_name"))


BOTTOM_APPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, t AS (
    SELECT r.app_name, a.category, {N} AS total_reviews, {NPS} AS nps_score, {AVG_POLARITY} AS avg_polarity
    FROM rated r JOIN apps a ON r.app_name = a.app_name
    GROUP BY r.app_name, a.category HAVING count(*) >= 100
)
SELECT CAST(rank() OVER (ORDER BY nps_score ASC) AS INTEGER) AS rank, app_name, category, total_reviews,
       nps_score, avg_polarity, '\U0001F6A8 High Risk' AS alert
FROM t ORDER BY nps_score ASC, app_name LIMIT 20
"""


def category_nps(reviews: DataFrame, apps: DataFrame, min_reviews: int = 200) -> DataFrame:
    """Pooled NPS over every review of each named category at the floor."""
    j = app_tally_with_listing(reviews, apps, "inner").where(F.col("category").isNotNull())
    c = with_min_volume(rollup(j, ["category"], extra=[F.count(F.lit(1)).alias("apps_in_category")]),
                        min_reviews)
    return (c.select("category", "apps_in_category", F.col("reviews").alias("total_reviews"),
                     avg_stars().alias("avg_rating"), pct("promoters").alias("pct_promoters"),
                     pct("detractors").alias("pct_detractors"), nps_score().alias("nps_score"))
            .orderBy(F.desc("nps_score"), "category"))


CATEGORY_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
SELECT a.category, CAST(count(DISTINCT r.app_name) AS BIGINT) AS apps_in_category, {N} AS total_reviews,
       round(avg(derived_rating), 2) + 0e0 AS avg_rating, {share("derived_rating = 5")} AS pct_promoters,
       {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS nps_score
FROM rated r JOIN apps a ON r.app_name = a.app_name
WHERE a.category IS NOT NULL
GROUP BY a.category HAVING count(*) >= 200 ORDER BY nps_score DESC
"""


def category_nps_significance(reviews: DataFrame, apps: DataFrame, min_reviews: int = 200,
                              z_crit: float = 1.96) -> DataFrame:
    """How far each named category's NPS sits from the all-category NPS, in standard errors.

    The baseline pools every review of a listed app with a named category;
    categories below the floor still count towards it.  ``z_score`` is the
    gap over the category's own standard error; ``significant`` marks
    ``|z| >= z_crit``.  Tallies go app -> category before any window, so the
    baseline window runs over one row per category.
    """
    j = app_tally_with_listing(reviews, apps, "inner").where(F.col("category").isNotNull())
    c = rollup(j, ["category"])
    everything = Window.partitionBy()
    c = (c.withColumn("_p", F.sum("promoters").over(everything))
         .withColumn("_d", F.sum("detractors").over(everything))
         .withColumn("_n", F.sum("reviews").over(everything)))
    c = with_min_volume(c, min_reviews)
    gap = (numbers.percent_of(F.col("promoters") - F.col("detractors"), "reviews")
           - numbers.percent_of(F.col("_p") - F.col("_d"), "_n"))
    se = numbers.nps_standard_error("promoters", "detractors", "reviews")
    z = F.when(se > 0, gap / se)
    return (c.select("category", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"),
                     numbers.nps("_p", "_d", "_n").alias("overall_nps"),
                     F.round(gap, 1).alias("nps_gap"), F.round(se, 2).alias("std_error"),
                     F.round(z, 2).alias("z_score"), (F.abs(z) >= z_crit).alias("significant"))
            .orderBy(F.desc_nulls_last("z_score"), "category"))


CATEGORY_NPS_SIGNIFICANCE_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, c AS (
    SELECT a.category, count(*) AS n, count_if(derived_rating = 5) AS p,
           count_if(derived_rating IN (1, 2)) AS d
    FROM rated r JOIN apps a ON r.app_name = a.app_name
    WHERE a.category IS NOT NULL GROUP BY a.category
), o AS (SELECT sum(n) AS n_all, sum(p) AS p_all, sum(d) AS d_all FROM c),
s AS (
    SELECT c.*, o.*, 100e0 * (p - d) / n - 100e0 * (p_all - d_all) / n_all AS gap,
           100e0 * sqrt(((p + d) * 1e0 / n - ((p - d) * 1e0 / n) * ((p - d) * 1e0 / n)) / n) AS se
    FROM c, o WHERE n >= 200
)
SELECT category, CAST(n AS BIGINT) AS total_reviews, round(100e0 * (p - d) / n, 1) + 0e0 AS nps_score,
       round(100e0 * (p_all - d_all) / n_all, 1) + 0e0 AS overall_nps, round(gap, 1) + 0e0 AS nps_gap,
       round(se, 2) + 0e0 AS std_error,
       CASE WHEN se > 0 THEN round(gap / se, 2) + 0e0 END AS z_score,
       CASE WHEN se > 0 THEN abs(gap / se) >= 1.96 END AS significant
FROM s ORDER BY z_score DESC NULLS LAST, category
"""


def free_vs_paid(reviews: DataFrame, apps: DataFrame, types: tuple = ("Free", "Paid")) -> DataFrame:
    """NPS of reviews of free apps against paid apps (exact, case-sensitive types)."""
    j = app_tally_with_listing(reviews, apps, "inner").where(F.col("type").isin(*types))
    c = rollup(j, ["type"], extra=[F.count(F.lit(1)).alias("total_apps")])
    return (c.select(F.col("type").alias("app_type"), "total_apps", F.col("reviews").alias("total_reviews"),
                     nps_score().alias("nps_score"))
            .orderBy(F.desc("nps_score")))


FREE_VS_PAID_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
SELECT a.type AS app_type, CAST(count(DISTINCT r.app_name) AS BIGINT) AS total_apps, {N} AS total_reviews,
       {NPS} AS nps_score
FROM rated r JOIN apps a ON r.app_name = a.app_name
WHERE a.type IN ('Free', 'Paid') GROUP BY a.type ORDER BY nps_score DESC
"""


def profile_rows(tallied: DataFrame) -> DataFrame:
    """App profile columns from a tally that carries category and type."""
    return tallied.select("app_name", "category", F.col("type").alias("app_type"), "reviews",
                          pct("promoters").alias("pct_promoters"), pct("passives").alias("pct_passives"),
                          pct("detractors").alias("pct_detractors"), nps_score().alias("nps_score"),
                          avg_polarity().alias("avg_polarity"))


def app_profile(reviews: DataFrame, apps: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Per app at the floor, catalog apps or not: category, type, shares, NPS, polarity."""
    return profile_rows(with_min_volume(app_tally_with_listing(reviews, apps, "left"), min_reviews))


def profiles_from_enriched(enriched: DataFrame, min_reviews: int = 50) -> DataFrame:
    """App profiles from reviews already joined to their listing (category, type)."""
    return profile_rows(with_min_volume(tally(enriched, ["app_name", "category", "type"]), min_reviews))


PROFILE_COLUMNS = ("app_name, category, app_type, reviews, pct_promoters, pct_passives, "
                   "pct_detractors, nps_score, avg_polarity")

APP_PROFILE_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE) + f"""
SELECT {PROFILE_COLUMNS} FROM app_rows
"""


def top_app_profiles(reviews: DataFrame, apps: DataFrame, k: int = 10) -> DataFrame:
    """The k best app profiles by NPS, no rank column."""
    return best_profiles(app_profile(reviews, apps), k)


def best_profiles(profiles: DataFrame, k: int = 10) -> DataFrame:
    return top_k(profiles, k, "nps_score").orderBy(F.desc("nps_score"), "app_name")


def worst_profiles(profiles: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(profiles, k, "nps_score").orderBy(F.asc("nps_score"), "app_name")


TOP_APP_PROFILES_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE) + f"""
SELECT {PROFILE_COLUMNS} FROM app_rows ORDER BY nps_score DESC, app_name LIMIT 10
"""


def bottom_app_profiles(reviews: DataFrame, apps: DataFrame, k: int = 10) -> DataFrame:
    """The k worst app profiles by NPS, no rank column."""
    return worst_profiles(app_profile(reviews, apps), k)


BOTTOM_APP_PROFILES_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE) + f"""
SELECT {PROFILE_COLUMNS} FROM app_rows ORDER BY nps_score ASC, app_name LIMIT 10
"""


def category_app_means(reviews: DataFrame, apps: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Per category (unknown and uncategorized apps share NULL): app count and
    the unweighted mean of rounded app scores."""
    return category_means_of(app_profile(reviews, apps, min_reviews))


def category_means_of(prof: DataFrame) -> DataFrame:
    """Per category of app profiles: app count and mean of rounded app scores."""
    return prof.groupBy("category").agg(F.count(F.lit(1)).alias("apps"),
                                        numbers.mean_of_rounded("nps_score").alias("avg_nps"))


def category_mean_app_nps(reviews: DataFrame, apps: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Mean of per-app NPS within each category, best first.

    Unlike ``category_nps`` every app weighs the same, however many reviews.
    """
    return category_app_means(reviews, apps, min_reviews).orderBy(F.desc("avg_nps"), F.asc_nulls_first("category"))


_CATEGORY_MEANS_CTE = """
cm AS (
    SELECT category, CAST(count(*) AS BIGINT) AS apps,
           round(CAST(sum(CAST(round(nps_score * 10) AS BIGINT)) AS DOUBLE) / count(*)) / 10 + 0e0 AS avg_nps
    FROM app_rows GROUP BY category
)"""

CATEGORY_MEAN_APP_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE, _CATEGORY_MEANS_CTE) + """
SELECT category, apps, avg_nps FROM cm ORDER BY avg_nps DESC
"""


def category_extremes(reviews: DataFrame, apps: DataFrame, k: int = 5) -> DataFrame:
    """The k best and k worst named categories by mean app NPS."""
    cm = category_app_means(reviews, apps).where(F.col("category").isNotNull())
    best = top_k(cm, k, "avg_nps", tie="category").select(F.lit("best").alias("side"), "category", "avg_nps")
    worst = bottom_k(cm, k, "avg_nps", tie="category").select(F.lit("worst").alias("side"), "category", "avg_nps")
    return best.unionByName(worst)


CATEGORY_EXTREMES_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE, _CATEGORY_MEANS_CTE) + """
SELECT * FROM (SELECT 'best' AS side, category, avg_nps FROM cm WHERE category IS NOT NULL
               ORDER BY avg_nps DESC, category LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'worst' AS side, category, avg_nps FROM cm WHERE category IS NOT NULL
               ORDER BY avg_nps ASC, category LIMIT 5)
"""


def category_bands(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Named categories by mean app NPS, lowest first, with a dashboard band."""
    cm = category_app_means(reviews, apps).where(F.col("category").isNotNull())
    return (cm.select("category", "avg_nps", scoring.dashboard_band("avg_nps").alias("band"))
            .orderBy("avg_nps", "category"))


CATEGORY_BANDS_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE, _CATEGORY_MEANS_CTE) + """
SELECT category, avg_nps,
       CASE WHEN avg_nps < 0 THEN 'bad' WHEN avg_nps >= 30 THEN 'good' ELSE 'warn' END AS band
FROM cm WHERE category IS NOT NULL ORDER BY avg_nps
"""


def app_badges(reviews: DataFrame, apps: DataFrame, k: int = 5) -> DataFrame:
    """The k best app profiles with a good / warn / bad badge."""
    best = top_k(app_profile(reviews, apps), k, "nps_score")
    return (best.select("app_name", "category", "nps_score",
                        scoring.dashboard_band("nps_score").alias("badge"))
            .orderBy(F.desc("nps_score"), "app_name"))


APP_BADGES_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE) + """
SELECT app_name, category, nps_score,
       CASE WHEN nps_score < 0 THEN 'bad' WHEN nps_score >= 30 THEN 'good' ELSE 'warn' END AS badge
FROM app_rows ORDER BY nps_score DESC, app_name LIMIT 5
"""


def update_recency_nps(reviews: DataFrame, apps: DataFrame, as_of=None, days: int = 30,
                       min_reviews: int = 50) -> DataFrame:
    """Mean app NPS of apps updated within ``days`` before ``as_of`` against
    other dated apps.  ``as_of`` defaults to the latest catalog update."""
    j = with_min_volume(app_tally_with_listing(reviews, apps, "left"), min_reviews)
    j = j.withColumn("nps_score", nps_score())
    ref = F.lit(as_of).cast("date") if as_of is not None else apps.agg(F.max("last_updated")).scalar()
    age = F.datediff(ref, F.col("last_updated"))
    recent = (age >= 0) & (age <= days)
    flagged = j.where(F.col("last_updated").isNotNull()).withColumn("recent", recent)
    recent_score = F.when(F.col("recent"), F.col("nps_score"))
    other_score = F.when(~F.col("recent"), F.col("nps_score"))
    out = flagged.agg(F.count_if("recent").alias("recent_apps"),
                      numbers.mean_of_rounded(recent_score).alias("recent_nps"),
                      F.count_if(~F.col("recent")).alias("other_apps"),
                      numbers.mean_of_rounded(other_score).alias("other_nps"))
    return out.withColumn("nps_gap", F.round(F.col("recent_nps") - F.col("other_nps"), 1))


UPDATE_RECENCY_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE, _APP_ROWS_CTE) + """
, f AS (
    SELECT nps_score, datediff('day', last_updated, (SELECT max(last_updated) FROM apps)) BETWEEN 0 AND 30 AS recent
    FROM app_rows WHERE last_updated IS NOT NULL
)
, s AS (
    SELECT CAST(count_if(recent) AS BIGINT) AS recent_apps,
           round(CAST(sum(CASE WHEN recent THEN CAST(round(nps_score * 10) AS BIGINT) END) AS DOUBLE)
                 / count_if(recent)) / 10 + 0e0 AS recent_nps,
           CAST(count_if(NOT recent) AS BIGINT) AS other_apps,
           round(CAST(sum(CASE WHEN NOT recent THEN CAST(round(nps_score * 10) AS BIGINT) END) AS DOUBLE)
                 / count_if(NOT recent)) / 10 + 0e0 AS other_nps
    FROM f
)
SELECT *, round(recent_nps - other_nps, 1) + 0e0 AS nps_gap FROM s
"""


def category_monthly_nps(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """NPS and volume per category (NULL kept) and month, catalog apps only."""
    m = reviews.where(F.col("review_date").isNotNull()).withColumn("month", periods.month_key("review_date"))
    c = rollup(app_tally_with_listing(m, apps, "inner", ("month",)), ["category", "month"])
    return c.select("category", "month", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"))


CATEGORY_MONTHLY_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
SELECT a.category, strftime(r.review_date, '%Y-%m') AS month, {N} AS total_reviews, {NPS} AS nps_score
FROM rated r JOIN apps a ON r.app_name = a.app_name
WHERE r.review_date IS NOT NULL GROUP BY 1, 2
"""


def category_app_ranks(reviews: DataFrame, apps: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Rank apps by NPS within their (named) category, apps at the floor only.

    Ranks come from a per-category histogram of scores (``rank_within``),
    so a category holding most of the apps is no larger a window.
    """
    j = with_min_volume(app_tally_with_listing(reviews, apps, "inner"), min_reviews)
    j = j.where(F.col("category").isNotNull()).select(
        "category", "app_name", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"))
    ranked = rank_within(j, ["category"], "nps_score", name="category_rank")
    return ranked.select("category", "app_name", "total_reviews", "nps_score",
                         F.col("category_rank").cast("int").alias("category_rank"))


CATEGORY_APP_RANKS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, t AS (
    SELECT a.category, r.app_name, {N} AS total_reviews, {NPS} AS nps_score
    FROM rated r JOIN apps a ON r.app_name = a.app_name
    WHERE a.category IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 50
)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY nps_score DESC) AS INTEGER) AS category_rank FROM t
"""


def category_rank_movement(reviews: DataFrame, apps: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Each app's NPS rank within its category per quarter, and how it moved.

    Apps of a named category with at least ``min_reviews`` reviews in the
    quarter are ranked (competition rank, best first).  ``prev_rank`` is
    the rank in the immediately preceding quarter when the app was ranked
    then; ``rank_change`` is positive when the app climbed.
    """
    q = (reviews.where(F.col("review_date").isNotNull())
         .withColumn("qi", periods.quarter_index("review_date"))
         .withColumn("quarter", periods.quarter_key("review_date")))
    j = with_min_volume(app_tally_with_listing(q, apps, "inner", ("qi", "quarter")), min_reviews)
    j = j.where(F.col("category").isNotNull()).select("category", "qi", "quarter", "app_name",
                                                      nps_score().alias("nps_score"))
    ranked = rank_within(j, ["category", "qi"], "nps_score", name="category_rank", count_name="apps_ranked")
    prev = ranked.select("app_name", "category", (F.col("qi") + 1).alias("qi"),
                         F.col("category_rank").alias("prev_rank"))
    out = ranked.join(prev, ["app_name", "category", "qi"], "left")
    return out.select("category", "quarter", "app_name", "nps_score", "apps_ranked", "category_rank",
                      "prev_rank", (F.col("prev_rank") - F.col("category_rank")).alias("rank_change"))


CATEGORY_RANK_MOVEMENT_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, q AS (
    SELECT r.app_name, a.category, year(r.review_date) * 4 + quarter(r.review_date) - 1 AS qi,
           CAST(year(r.review_date) AS VARCHAR) || '-Q' || CAST(quarter(r.review_date) AS VARCHAR) AS quarter,
           r.derived_rating
    FROM rated r JOIN apps a ON r.app_name = a.app_name
    WHERE r.review_date IS NOT NULL AND a.category IS NOT NULL
)
, t AS (SELECT category, qi, quarter, app_name, {NPS} AS nps_score FROM q GROUP BY ALL HAVING count(*) >= 20)
, k AS (
    SELECT *, rank() OVER (PARTITION BY category, qi ORDER BY nps_score DESC) AS category_rank,
           count(*) OVER (PARTITION BY category, qi) AS apps_ranked
    FROM t
)
SELECT a.category, a.quarter, a.app_name, a.nps_score, CAST(a.apps_ranked AS BIGINT) AS apps_ranked,
       CAST(a.category_rank AS BIGINT) AS category_rank, CAST(b.category_rank AS BIGINT) AS prev_rank,
       CAST(b.category_rank - a.category_rank AS BIGINT) AS rank_change
FROM k a LEFT JOIN k b ON a.app_name = b.app_name AND a.category = b.category AND b.qi = a.qi - 1
"""


def category_sentiment_correlation(reviews: DataFrame, apps: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per named category: Pearson correlation of review polarity with subjectivity.

    Pairs count when polarity lies in [-1, 1] and subjectivity in [0, 1]
    (NaN and out-of-range scores are left out).  The sums behind the
    correlation are additive, so they are taken per app before the catalog
    join and summed per category afterwards; categories need ``min_pairs``.
    """
    x, y = F.col("sentiment_polarity"), F.col("sentiment_subjectivity")
    pairs = reviews.where(x.isNotNull() & ~F.isnan(x) & (x >= -1) & (x <= 1)
                          & y.isNotNull() & ~F.isnan(y) & (y >= 0) & (y <= 1))
    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    per_app = pairs.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))
    c = (per_app.join(apps, "app_name").where(F.col("category").isNotNull())
         .groupBy("category").agg(*[F.sum(k).alias(k) for k in sums]).where(F.col("n") >= min_pairs))
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    corr = F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return (c.select("category", F.col("n").alias("pairs"),
                     F.round(F.col("sx") / n, 3).alias("mean_polarity"),
                     F.round(F.col("sy") / n, 3).alias("mean_subjectivity"),
                     F.round(corr, 3).alias("correlation"))
            .orderBy(F.desc_nulls_last("correlation"), "category"))


CATEGORY_SENTIMENT_CORRELATION_SQL = with_ctes(RATED_CTE, APPS_CTE) + """
, p AS (
    SELECT r.app_name, r.sentiment_polarity AS x, r.sentiment_subjectivity AS y
    FROM rated r
    WHERE r.sentiment_polarity BETWEEN -1 AND 1
      AND r.sentiment_subjectivity BETWEEN 0 AND 1 AND NOT isnan(r.sentiment_subjectivity)
), c AS (
    SELECT a.category, count(*) AS n, sum(x) AS sx, sum(y) AS sy
    , sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
    FROM p JOIN apps a ON p.app_name = a.app_name
    WHERE a.category IS NOT NULL GROUP BY a.category HAVING count(*) >= 30
)
SELECT category, CAST(n AS BIGINT) AS pairs, round(sx / n, 3) + 0e0 AS mean_polarity,
       round(sy / n, 3) + 0e0 AS mean_subjectivity,
       CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
            THEN round((n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)), 3) + 0e0
       END AS correlation
FROM c ORDER BY correlation DESC NULLS LAST, category
"""


def category_review_concentration(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """How concentrated each named category's reviews are on few apps.

    Per category: listed apps with reviews, total reviews, the app with the
    most reviews (ties: least name) and its share, and the
    Herfindahl-Hirschman index of review shares (10000 when one app holds
    every review).  The index is ``10000 * sum(n_i^2) / N^2``, summed from
    per-app counts, so no category's apps are ever sorted or gathered.
    """
    per_app = app_tally_with_listing(reviews, apps, "inner").where(F.col("category").isNotNull())
    n = F.col("reviews")
    c = per_app.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"), F.sum(n).alias("total_reviews"),
        F.sum(n * n).alias("_sq"),
        F.min_by("app_name", F.struct((-n).alias("k"), F.col("app_name").alias("name"))).alias("top_app"),
        F.max(n).alias("_top"))
    total = F.col("total_reviews").cast("double")
    return (c.select("category", "apps", "total_reviews", "top_app",
                     numbers.share("_top", "total_reviews").alias("top_app_share_pct"),
                     F.round(F.lit(10000.0) * F.col("_sq") / (total * total), 1).alias("hhi"))
            .orderBy(F.desc("hhi"), "category"))


CATEGORY_REVIEW_CONCENTRATION_SQL = with_ctes(RATED_CTE, APPS_CTE) + """
, t AS (
    SELECT a.category, r.app_name, count(*) AS n
    FROM rated r JOIN apps a ON r.app_name = a.app_name
    WHERE a.category IS NOT NULL GROUP BY a.category, r.app_name
), top AS (
    SELECT category, app_name AS top_app FROM t
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, app_name) = 1
)
SELECT t.category, CAST(count(*) AS BIGINT) AS apps, CAST(sum(n) AS BIGINT) AS total_reviews, top.top_app,
       round(100e0 * max(n) / sum(n), 1) + 0e0 AS top_app_share_pct,
       round(10000e0 * sum(n * n) / (CAST(sum(n) AS DOUBLE) * CAST(sum(n) AS DOUBLE)), 1) + 0e0 AS hhi
FROM t JOIN top ON t.category = top.category
GROUP BY t.category, top.top_app ORDER BY hhi DESC, t.category
"""


# Price bands of a listing, cheapest first: free (price 0), under $2,
# $2 to $4.99, $5 and up; a price that is not a plain amount is unknown.
PRICE_BANDS = ("Free", "Under $2", "$2 to $4.99", "$5 and up", "Unknown")


def price_band(price: str = "price"):
    amount = F.nullif(F.regexp_extract(F.trim(F.col(price)), r"^\$?([0-9]+(\.[0-9]+)?)$", 1), F.lit(""))
    p = amount.try_cast("decimal(12,2)")
    return (F.when(p.isNull(), F.lit("Unknown")).when(p == 0, F.lit("Free"))
            .when(p < 2, F.lit("Under $2")).when(p < 5, F.lit("$2 to $4.99")).otherwise(F.lit("$5 and up")))


def price_band_nps(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """NPS of reviews of listed apps per price band, with the apps in each band."""
    j = app_tally_with_listing(reviews, apps, "inner").withColumn("price_band", price_band())
    c = rollup(j, ["price_band"], extra=[F.count(F.lit(1)).alias("apps")])
    order = F.array_position(F.array(*[F.lit(b) for b in PRICE_BANDS]), F.col("price_band"))
    return (c.select("price_band", "apps", F.col("reviews").alias("total_reviews"),
                     pct("promoters").alias("pct_promoters"), pct("detractors").alias("pct_detractors"),
                     nps_score().alias("nps_score"))
            .orderBy(order))


PRICE_BAND_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, priced AS (
    SELECT app_name, TRY_CAST(NULLIF(regexp_extract(trim(price), '^\\$?([0-9]+(\\.[0-9]+)?)$', 1), '')
                              AS DECIMAL(12, 2)) AS p
    FROM apps
), b AS (
    SELECT app_name, CASE WHEN p IS NULL THEN 'Unknown' WHEN p = 0 THEN 'Free' WHEN p < 2 THEN 'Under $2'
                          WHEN p < 5 THEN '$2 to $4.99' ELSE '$5 and up' END AS price_band
    FROM priced
)
SELECT b.price_band, CAST(count(DISTINCT r.app_name) AS BIGINT) AS apps, {N} AS total_reviews,
       {share("derived_rating = 5")} AS pct_promoters, {share("derived_rating IN (1, 2)")} AS pct_detractors,
       {NPS} AS nps_score
FROM rated r JOIN b ON r.app_name = b.app_name
GROUP BY b.price_band
ORDER BY list_position(['Free', 'Under $2', '$2 to $4.99', '$5 and up', 'Unknown'], b.price_band)
"""


def genre_nps(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """NPS per genre; an app listing several genres counts toward each once."""
    j = app_tally_with_listing(reviews, apps, "inner")
    parts = F.array_distinct(F.filter(F.transform(F.split("genres", ";"), lambda g: F.trim(g)),
                                      lambda g: g != ""))
    g = j.withColumn("genre", F.explode(parts))
    c = rollup(g, ["genre"], extra=[F.count(F.lit(1)).alias("apps")])
    return c.select("genre", "apps", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"))


GENRE_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
, ag AS (
    SELECT DISTINCT app_name, trim(g) AS genre
    FROM (SELECT app_name, unnest(string_split(genres, ';')) AS g FROM apps WHERE genres IS NOT NULL)
    WHERE trim(g) <> ''
)
SELECT ag.genre, CAST(count(DISTINCT r.app_name) AS BIGINT) AS apps, {N} AS total_reviews, {NPS} AS nps_score
FROM rated r JOIN ag ON r.app_name = ag.app_name GROUP BY ag.genre
"""


def content_rating_nps(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """NPS per audience content rating (NULL is one group)."""
    j = app_tally_with_listing(reviews, apps, "inner")
    c = rollup(j, ["content_rating"], extra=[F.count(F.lit(1)).alias("apps")])
    return c.select("content_rating", "apps", F.col("reviews").alias("total_reviews"),
                    nps_score().alias("nps_score"))


CONTENT_RATING_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
SELECT a.content_rating, CAST(count(DISTINCT r.app_name) AS BIGINT) AS apps, {N} AS total_reviews,
       {NPS} AS nps_score
FROM rated r JOIN apps a ON r.app_name = a.app_name GROUP BY a.content_rating
"""


def installs_lower_bound(installs="installs"):
    """'10,000+' -> 10000: commas and one trailing '+' removed; NULL when not a count."""
    col = F.col(installs) if isinstance(installs, str) else installs
    digits = F.regexp_replace(F.regexp_replace(col, ",", ""), r"\+$", "")
    return digits.try_cast("bigint")


def install_band_nps(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """NPS per install band, with the band's numeric lower bound for ordering."""
    j = app_tally_with_listing(reviews, apps, "inner")
    c = rollup(j, ["installs"], extra=[F.count(F.lit(1)).alias("apps")])
    return (c.select("installs", installs_lower_bound("installs").alias("installs_min"), "apps",
                     F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"))
            .orderBy(F.asc_nulls_first("installs_min")))


INSTALL_BAND_NPS_SQL = with_ctes(RATED_CTE, APPS_CTE) + f"""
SELECT a.installs,
       TRY_CAST(CASE WHEN replace(a.installs, ',', '') LIKE '%+'
                     THEN left(replace(a.installs, ',', ''), length(replace(a.installs, ',', '')) - 1)
                     ELSE replace(a.installs, ',', '') END AS BIGINT) AS installs_min,
       CAST(count(DISTINCT r.app_name) AS BIGINT) AS apps, {N} AS total_reviews, {NPS} AS nps_score
FROM rated r JOIN apps a ON r.app_name = a.app_name GROUP BY a.installs
"""


def category_share_of_voice(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Per category (NULL kept) and month: its share of the month's catalog-app
    reviews and the change from the category's previous month with reviews.

    Month totals come from the same per-(app, month) tallies, so no second
    pass over reviews; the change is a window per category over month rows.
    """
    m = reviews.where(F.col("review_date").isNotNull()).withColumn("month", periods.month_key("review_date"))
    t = app_tally_with_listing(m, apps, "inner", ("month",)).select("category", "month", "reviews")
    per_cat = t.groupBy("category", "month").agg(F.sum("reviews").alias("reviews"))
    totals = per_cat.groupBy("month").agg(F.sum("reviews").alias("month_reviews"))
    shares = per_cat.join(totals, "month").withColumn(
        "share_pct", numbers.share("reviews", "month_reviews"))
    w = Window.partitionBy("category").orderBy("month")
    out = shares.withColumn("prev_share_pct", F.lag("share_pct").over(w))
    return out.select("category", "month", "reviews", "share_pct", "prev_share_pct",
                      F.round(F.col("share_pct") - F.col("prev_share_pct"), 1).alias("share_change"))


CATEGORY_SHARE_OF_VOICE_SQL = with_ctes(RATED_CTE, APPS_CTE) + """
, c AS (
    SELECT a.category, strftime(r.review_date, '%Y-%m') AS month, count(*) AS reviews
    FROM rated r JOIN apps a ON r.app_name = a.app_name WHERE r.review_date IS NOT NULL GROUP BY 1, 2
)
, s AS (SELECT *, round(100e0 * reviews / sum(reviews) OVER (PARTITION BY month), 1) + 0e0 AS share_pct FROM c)
, l AS (SELECT *, lag(share_pct) OVER (PARTITION BY category ORDER BY month) AS prev_share_pct FROM s)
SELECT category, month, CAST(reviews AS BIGINT) AS reviews, share_pct, prev_share_pct,
       round(share_pct - prev_share_pct, 1) + 0e0 AS share_change
FROM l
"""
