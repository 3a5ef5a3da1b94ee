"""Approximate, sampled and resampled NPS estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.functions import numbers
from reviewpulse.operators import sketches
from reviewpulse.operators.dedup import rated_reviews
from reviewpulse.operators.tally import nps_score, tally, with_min_volume
from reviewpulse.plans.sql_common import RATED_CTE, with_ctes


def approx_polarity_quantiles(reviews: DataFrame, apps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of polarity per category of catalog apps (NULL is a group)."""
    j = (reviews.where(F.col("sentiment_polarity").isNotNull()).select("app_name", "sentiment_polarity")
         .join(apps.select("app_name", "category"), "app_name", "inner"))
    q = sketches.approx_quantiles(j, ["category"], "sentiment_polarity", (0.25, 0.5, 0.75), accuracy)
    return q.where(F.col("values") > 0).select(
        "category", "values", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def heavy_hitter_apps(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Apps holding at least ``share`` of all named reviews, with their counts.

    Counts are exact: a partially aggregated count per app is one small row
    per app, cheaper than a sketch and never wrong.  The total is summed from
    those per-app rows, so the reviews are read once.
    """
    named = reviews.where(F.col("app_name").isNotNull())
    counts = named.groupBy("app_name").agg(F.count(F.lit(1)).alias("reviews"))
    total = counts.agg(F.sum("reviews")).scalar()
    return counts.where(F.col("reviews") >= total * F.lit(share))


HEAVY_HITTER_APPS_SQL = with_ctes(RATED_CTE) + """
SELECT app_name, CAST(count(*) AS BIGINT) AS reviews FROM rated WHERE app_name IS NOT NULL
GROUP BY app_name HAVING count(*) >= 0.01 * (SELECT count(*) FROM rated WHERE app_name IS NOT NULL)
"""


def sampled_nps_estimate(raw_reviews: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Overall NPS estimated from an independent per-review sample.

    A review is drawn when a hash of its id (uniform in [0, 1)) falls below
    ``fraction``, so all its versions are drawn together, before the latest
    is picked, and reruns draw the same reviews.  If none is drawn, the one
    with the smallest hash is taken.
    """
    drawn = raw_reviews.withColumn("u", sketches.uniform_hash(["review_id"], seed))
    smallest = drawn.agg(F.min("u")).scalar()
    sample = rated_reviews(drawn.where((F.col("u") < fraction) | ((F.col("u") == smallest) & (smallest >= fraction))))
    return tally(sample).select(F.col("reviews").alias("sample_reviews"), nps_score().alias("nps_estimate"))


def nps_bootstrap_intervals(reviews: DataFrame, min_reviews: int = 100, resamples: int = 200,
                            seed: int = 7) -> DataFrame:
    """Per app at the floor: NPS with a 95% bootstrap confidence interval."""
    t = with_min_volume(tally(reviews, ["app_name"]), min_reviews)
    ci = sketches.multinomial_bootstrap(t, "app_name", resamples, seed)
    return ci.select("app_name", "reviews", nps_score().alias("nps_score"),
                     F.round("ci_low_raw", 1).alias("ci_low"), F.round("ci_high_raw", 1).alias("ci_high"))
