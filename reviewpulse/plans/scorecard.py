"""Per-app scorecards and overall NPS over all reviews (no catalog needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, scoring
from reviewpulse.operators.tally import (avg_polarity, nps_score, pct, tally,
                                         with_min_volume)
from reviewpulse.plans.sql_common import (AVG_POLARITY, D, N, NPS, P, PAS,
                                          RATED_CTE, is_nan, share, with_ctes)


def bucketed_reviews(reviews: DataFrame) -> DataFrame:
    """Every review with its stars, bucket and bucket score."""
    return reviews.select(
        "review_id", "app_name", "derived_rating", "review_date", "sentiment_polarity",
        scoring.sentiment_bucket("derived_rating").alias("sentiment_bucket"),
        scoring.bucket_score("derived_rating").alias("bucket_score"),
    )


BUCKETED_REVIEWS_SQL = with_ctes(RATED_CTE) + """
SELECT review_id, app_name, derived_rating, review_date, sentiment_polarity,
       CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating IN (3, 4) THEN 'Passive'
            ELSE 'Detractor' END AS sentiment_bucket,
       CASE WHEN derived_rating = 5 THEN 1 WHEN derived_rating IN (3, 4) THEN 0 ELSE -1 END AS bucket_score
FROM rated
"""


def app_scores(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Tally per app_name (NULL name is one group) kept at the volume floor."""
    return with_min_volume(tally(reviews, ["app_name"]), min_reviews)


def app_scorecard(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Per app with enough reviews: counts, text shares, NPS, mean polarity, tier.

    Sorted by NPS, best first.  No catalog join, so reviews of apps missing
    from the catalog are scored too.
    """
    t = app_scores(reviews, min_reviews)
    scored = t.select(
        "app_name",
        F.col("reviews").alias("total_reviews"),
        F.col("promoters").alias("promoter_count"),
        F.col("passives").alias("passive_count"),
        F.col("detractors").alias("detractor_count"),
        numbers.format_percent(pct("promoters")).alias("pct_promoters"),
        numbers.format_percent(pct("passives")).alias("pct_passives"),
        numbers.format_percent(pct("detractors")).alias("pct_detractors"),
        nps_score().alias("nps_score"),
        avg_polarity().alias("avg_polarity"),
    )
    return (scored.withColumn("nps_tier", scoring.nps_tier("nps_score"))
            .orderBy(F.desc("nps_score"), F.asc_nulls_last("app_name")))


APP_SCORECARD_SQL = with_ctes(RATED_CTE) + f"""
SELECT app_name, {N} AS total_reviews, {P} AS promoter_count, {PAS} AS passive_count,
       {D} AS detractor_count,
       CAST({share("derived_rating = 5")} AS VARCHAR) || '%' AS pct_promoters,
       CAST({share("derived_rating IN (3, 4)")} AS VARCHAR) || '%' AS pct_passives,
       CAST({share("derived_rating IN (1, 2)")} AS VARCHAR) || '%' AS pct_detractors,
       {NPS} AS nps_score, {AVG_POLARITY} AS avg_polarity,
       CASE WHEN {NPS} >= 50 THEN '\U0001F31F Excellent' WHEN {NPS} >= 20 THEN '✅ Good'
            WHEN {NPS} >= 0 THEN '⚠️  Needs Work' ELSE '\U0001F6A8 Critical' END AS nps_tier
FROM rated GROUP BY app_name HAVING count(*) >= 50
ORDER BY nps_score DESC
"""


def overall_nps(reviews: DataFrame) -> DataFrame:
    """One row: all reviews, the three shares and the NPS.

    With no reviews the count is 0 and every other column NULL.
    """
    t = tally(reviews)
    return t.select(
        F.col("reviews").alias("total_reviews"),
        pct("promoters").alias("pct_promoters"),
        pct("passives").alias("pct_passives"),
        pct("detractors").alias("pct_detractors"),
        nps_score().alias("overall_nps"),
    )


OVERALL_NPS_SQL = with_ctes(RATED_CTE) + f"""
SELECT {N} AS total_reviews, {share("derived_rating = 5")} AS pct_promoters,
       {share("derived_rating IN (3, 4)")} AS pct_passives,
       {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS overall_nps
FROM rated
"""


def overall_summary(reviews: DataFrame) -> DataFrame:
    """One labelled row of overall counts, promoter/detractor shares and NPS."""
    t = tally(reviews)
    return t.select(
        F.lit(scoring.OVERALL_SECTION).alias("section"),
        F.col("reviews").alias("total"),
        "promoters", "passives", "detractors",
        pct("promoters").alias("pct_p"),
        pct("detractors").alias("pct_d"),
        nps_score().alias("nps"),
    )


OVERALL_SUMMARY_SQL = with_ctes(RATED_CTE) + f"""
SELECT 'OVERALL NPS' AS section, {N} AS total, {P} AS promoters, {PAS} AS passives,
       {D} AS detractors, {share("derived_rating = 5")} AS pct_p,
       {share("derived_rating IN (1, 2)")} AS pct_d, {NPS} AS nps
FROM rated
"""


def headline_kpis(reviews: DataFrame, benchmark: float = 20.0) -> DataFrame:
    """Overall NPS and shares against a benchmark score, with a benchmark tier."""
    base = overall_nps(reviews)
    return base.select(
        "*",
        F.round(F.col("overall_nps") - F.lit(float(benchmark)), 1).alias("benchmark_gap"),
        scoring.benchmark_tier("overall_nps").alias("benchmark_tier"),
    )


HEADLINE_KPIS_SQL = with_ctes(RATED_CTE) + f"""
, o AS (
    SELECT {N} AS total_reviews, {share("derived_rating = 5")} AS pct_promoters,
           {share("derived_rating IN (3, 4)")} AS pct_passives,
           {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS overall_nps
    FROM rated
)
SELECT *, round(overall_nps - 20e0, 1) + 0e0 AS benchmark_gap,
       CASE WHEN overall_nps >= 70 THEN 'Excellent' WHEN overall_nps >= 30 THEN 'Great'
            WHEN overall_nps >= 0 THEN 'Good' WHEN overall_nps IS NOT NULL THEN 'Poor' END AS benchmark_tier
FROM o
"""


def app_nps_from_stars(reviews: DataFrame, rating_col: str = "derived_rating",
                       min_reviews: int = 50) -> DataFrame:
    """Per app, NPS and numeric shares straight from a star column."""
    t = tally(reviews.withColumn("derived_rating", F.col(rating_col)), ["app_name"])
    t = with_min_volume(t, min_reviews)
    return (t.select(
        "app_name",
        F.col("reviews").alias("total_reviews"),
        pct("promoters").alias("pct_promoters"),
        pct("detractors").alias("pct_detractors"),
        nps_score().alias("nps_score"),
    ).orderBy(F.desc("nps_score"), F.asc_nulls_last("app_name")))


APP_NPS_FROM_STARS_SQL = with_ctes(RATED_CTE) + f"""
SELECT app_name, {N} AS total_reviews, {share("derived_rating = 5")} AS pct_promoters,
       {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS nps_score
FROM rated GROUP BY app_name HAVING count(*) >= 50
ORDER BY nps_score DESC
"""


def app_score_counts(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """How many apps at the floor score strictly above 50, and below 0."""
    scores = app_scores(reviews, min_reviews).select(nps_score().alias("s"))
    return scores.agg(F.count_if(F.col("s") > 50).alias("apps_above_50"),
                      F.count_if(F.col("s") < 0).alias("apps_negative"))


APP_SCORE_COUNTS_SQL = with_ctes(RATED_CTE) + f"""
, s AS (SELECT {NPS} AS s FROM rated GROUP BY app_name HAVING count(*) >= 50)
SELECT CAST(count_if(s > 50) AS BIGINT) AS apps_above_50,
       CAST(count_if(s < 0) AS BIGINT) AS apps_negative FROM s
"""


def bucket_distribution(reviews: DataFrame) -> DataFrame:
    """One row per bucket that occurs: count and share of all reviews."""
    t = tally(reviews)
    long = t.select("reviews", F.explode(F.array(
        F.struct(F.lit(scoring.PROMOTER).alias("bucket"), F.col("promoters").alias("n")),
        F.struct(F.lit(scoring.PASSIVE).alias("bucket"), F.col("passives").alias("n")),
        F.struct(F.lit(scoring.DETRACTOR).alias("bucket"), F.col("detractors").alias("n")),
    )).alias("b"))
    return (long.where(F.col("b.n") > 0)
            .select(F.col("b.bucket").alias("bucket"), F.col("b.n").alias("review_count"),
                    numbers.share(F.col("b.n"), F.col("reviews")).alias("pct_of_total")))


BUCKET_DISTRIBUTION_SQL = with_ctes(RATED_CTE) + """
, b AS (
    SELECT CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating IN (3, 4) THEN 'Passive'
                ELSE 'Detractor' END AS bucket
    FROM rated
)
SELECT bucket, CAST(count(*) AS BIGINT) AS review_count,
       round(100e0 * count(*) / (SELECT count(*) FROM b), 1) + 0e0 AS pct_of_total
FROM b GROUP BY bucket
"""


def review_length_by_bucket(reviews: DataFrame) -> DataFrame:
    """Per bucket: reviews, those with text, mean and longest text length."""
    b = reviews.select(scoring.sentiment_bucket("derived_rating").alias("bucket"),
                       F.char_length("translated_review").alias("chars"))
    return b.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("chars").alias("with_text"),
        F.round(F.try_divide(F.sum(F.col("chars").cast("long")), F.count("chars")), 1).alias("avg_chars"),
        F.max("chars").cast("int").alias("max_chars"),
    )


REVIEW_LENGTH_BY_BUCKET_SQL = with_ctes(RATED_CTE) + """
, b AS (
    SELECT CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating IN (3, 4) THEN 'Passive'
                ELSE 'Detractor' END AS bucket, length(translated_review) AS chars
    FROM rated
)
SELECT bucket, CAST(count(*) AS BIGINT) AS reviews, CAST(count(chars) AS BIGINT) AS with_text,
       round(sum(chars) / count(chars), 1) + 0e0 AS avg_chars, CAST(max(chars) AS INTEGER) AS max_chars
FROM b GROUP BY bucket
"""


def polarity_histogram(reviews: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of in-range polarity in ``bins`` equal bins over [-1, 1].

    Polarity exactly 1 falls in the last bin.
    """
    p = F.col("sentiment_polarity")
    width = 2.0 / bins
    in_range = reviews.where(p.isNotNull() & (p >= -1) & (p <= 1))
    binned = in_range.select(
        F.least(F.floor((p + 1) * (bins / 2.0)), F.lit(bins - 1)).cast("int").alias("bin"))
    return (binned.groupBy("bin").agg(F.count(F.lit(1)).alias("reviews"))
            .select("bin", F.round(F.lit(-1.0) + F.col("bin") * width, 10).alias("bin_low"), "reviews"))


POLARITY_HISTOGRAM_SQL = with_ctes(RATED_CTE) + """
, b AS (
    SELECT CAST(least(floor((sentiment_polarity + 1) * 10), 19) AS INTEGER) AS bin
    FROM rated WHERE sentiment_polarity BETWEEN -1 AND 1
)
SELECT bin, round(-1 + bin / 10e0, 10) AS bin_low, CAST(count(*) AS BIGINT) AS reviews
FROM b GROUP BY bin
"""


# Subjectivity bands, lowest first: [0, 0.4) objective, [0.4, 0.6) mixed,
# [0.6, 1] subjective; NULL, NaN or out-of-range scores are unscored.
SUBJECTIVITY_BANDS = ("Objective", "Mixed", "Subjective", "Unscored")


def subjectivity_band(col: str = "sentiment_subjectivity"):
    s = F.col(col)
    return (F.when(s.isNull() | F.isnan(s) | (s < 0) | (s > 1), F.lit("Unscored"))
            .when(s < 0.4, F.lit("Objective"))
            .when(s < 0.6, F.lit("Mixed"))
            .otherwise(F.lit("Subjective")))


def subjectivity_band_nps(reviews: DataFrame) -> DataFrame:
    """NPS per band of how opinionated a review is (its subjectivity score).

    Shows whether the score is carried by opinion-heavy reviews or by
    factual ones.  One partial-aggregated tally per band, in band order.
    """
    order = F.array_position(F.array(*[F.lit(b) for b in SUBJECTIVITY_BANDS]), F.col("subjectivity_band"))
    t = tally(reviews.withColumn("subjectivity_band", subjectivity_band()), ["subjectivity_band"])
    return (t.select("subjectivity_band", F.col("reviews").alias("total_reviews"),
                     pct("promoters").alias("pct_promoters"), pct("detractors").alias("pct_detractors"),
                     nps_score().alias("nps_score"), avg_polarity().alias("avg_polarity"))
            .orderBy(order))


SUBJECTIVITY_BAND_NPS_SQL = with_ctes(RATED_CTE) + f"""
, b AS (
    SELECT *, CASE WHEN sentiment_subjectivity IS NULL OR {is_nan("sentiment_subjectivity")}
                        OR sentiment_subjectivity < 0 OR sentiment_subjectivity > 1 THEN 'Unscored'
                   WHEN sentiment_subjectivity < 0.4 THEN 'Objective'
                   WHEN sentiment_subjectivity < 0.6 THEN 'Mixed'
                   ELSE 'Subjective' END AS subjectivity_band
    FROM rated
)
SELECT subjectivity_band, {N} AS total_reviews, {share("derived_rating = 5")} AS pct_promoters,
       {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS nps_score,
       {AVG_POLARITY} AS avg_polarity
FROM b GROUP BY subjectivity_band
ORDER BY list_position(['Objective', 'Mixed', 'Subjective', 'Unscored'], subjectivity_band)
"""


def app_nps_percentiles(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Each app at the floor with the percentile of its NPS among those apps.

    ``percentile`` is ``100 * (apps scoring strictly lower) / (apps - 1)``
    (0 for the lowest, 100 for the highest; 0 when only one app qualifies).
    NPS is rounded to one decimal, so there are at most 2001 distinct
    scores: apps are counted per score, the running count is taken over
    that small histogram and broadcast back - no window ever holds the apps.
    """
    scores = app_scores(reviews, min_reviews).select("app_name", F.col("reviews").alias("total_reviews"),
                                                     nps_score().alias("nps_score"))
    counts = scores.groupBy(F.col("nps_score").alias("_score")).agg(F.count(F.lit(1)).alias("_n"))
    lower = Window.orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    hist = counts.select("_score", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_below"),
                         F.sum("_n").over(every).alias("_apps"))
    pctl = F.when(F.col("_apps") > 1, F.round(100.0 * F.col("_below") / (F.col("_apps") - 1), 1)).otherwise(0.0)
    return (scores.join(F.broadcast(hist), F.col("nps_score") == F.col("_score"))
            .select("app_name", "total_reviews", "nps_score", F.col("_apps").alias("apps_ranked"),
                    pctl.alias("percentile")))


APP_NPS_PERCENTILES_SQL = with_ctes(RATED_CTE) + f"""
, s AS (SELECT app_name, {N} AS total_reviews, {NPS} AS nps_score FROM rated
        GROUP BY app_name HAVING count(*) >= 50)
SELECT app_name, total_reviews, nps_score, CAST(count(*) OVER () AS BIGINT) AS apps_ranked,
       CASE WHEN count(*) OVER () > 1
            THEN round(100e0 * (rank() OVER (ORDER BY nps_score) - 1) / (count(*) OVER () - 1), 1) + 0e0
            ELSE 0e0 END AS percentile
FROM s
"""


# Review text length bands in characters, shortest first: under 50 short,
# 50 to 199 medium, 200 or more long; a review without text is its own band.
LENGTH_BANDS = ("Short", "Medium", "Long", "No text")


def review_length_band_nps(reviews: DataFrame) -> DataFrame:
    """NPS per band of review text length, whole texts counted in characters."""
    n = F.char_length("translated_review")
    band = (F.when(n.isNull(), F.lit("No text")).when(n < 50, F.lit("Short"))
            .when(n < 200, F.lit("Medium")).otherwise(F.lit("Long")))
    order = F.array_position(F.array(*[F.lit(b) for b in LENGTH_BANDS]), F.col("length_band"))
    t = tally(reviews.withColumn("length_band", band), ["length_band"])
    return (t.select("length_band", F.col("reviews").alias("total_reviews"),
                     pct("promoters").alias("pct_promoters"), pct("detractors").alias("pct_detractors"),
                     nps_score().alias("nps_score"), avg_polarity().alias("avg_polarity"))
            .orderBy(order))


REVIEW_LENGTH_BAND_NPS_SQL = with_ctes(RATED_CTE) + f"""
, b AS (
    SELECT *, CASE WHEN translated_review IS NULL THEN 'No text'
                   WHEN length(translated_review) < 50 THEN 'Short'
                   WHEN length(translated_review) < 200 THEN 'Medium'
                   ELSE 'Long' END AS length_band
    FROM rated
)
SELECT length_band, {N} AS total_reviews, {share("derived_rating = 5")} AS pct_promoters,
       {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS nps_score,
       {AVG_POLARITY} AS avg_polarity
FROM b GROUP BY length_band
ORDER BY list_position(['Short', 'Medium', 'Long', 'No text'], length_band)
"""


def app_nps_confidence(reviews: DataFrame, min_reviews: int = 50, z: float = 1.96) -> DataFrame:
    """Per app at the floor: NPS with a normal-approximation interval.

    The interval is ``nps +/- z * standard error`` from the app's bucket
    counts, clipped to [-100, 100] - a closed-form companion to the
    bootstrap intervals, computed from the same one-row-per-app tally.
    """
    t = app_scores(reviews, min_reviews)
    raw = numbers.percent_of(F.col("promoters") - F.col("detractors"), "reviews")
    se = numbers.nps_standard_error("promoters", "detractors", "reviews")
    return t.select("app_name", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"),
                    F.round(se, 2).alias("std_error"),
                    F.round(F.greatest(raw - z * se, F.lit(-100.0)), 1).alias("nps_low"),
                    F.round(F.least(raw + z * se, F.lit(100.0)), 1).alias("nps_high"))


APP_NPS_CONFIDENCE_SQL = with_ctes(RATED_CTE) + f"""
, t AS (
    SELECT app_name, count(*) AS n, count_if(derived_rating = 5) AS p, count_if(derived_rating IN (1, 2)) AS d
    FROM rated GROUP BY app_name HAVING count(*) >= 50
), s AS (
    SELECT *, 100e0 * (p - d) / n AS raw,
           100e0 * sqrt(((p + d) * 1e0 / n - ((p - d) * 1e0 / n) * ((p - d) * 1e0 / n)) / n) AS se
    FROM t
)
SELECT app_name, CAST(n AS BIGINT) AS total_reviews, round(raw, 1) + 0e0 AS nps_score,
       round(se, 2) + 0e0 AS std_error, round(greatest(raw - 1.96 * se, -100e0), 1) + 0e0 AS nps_low,
       round(least(raw + 1.96 * se, 100e0), 1) + 0e0 AS nps_high
FROM s
"""
