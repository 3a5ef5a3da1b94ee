"""The scoring model: polarity -> stars -> bucket -> score, and the labels.

Polarity bands (lower bounds inclusive):

    p >= 0.5          5 stars   Promoter    +1
    0.1 <= p < 0.5    4 stars   Passive      0
    -0.1 <= p < 0.1   3 stars   Passive      0
    -0.5 <= p < -0.1  2 stars   Detractor   -1
    p < -0.5 or NULL  1 star    Detractor   -1

A missing polarity fails every comparison and falls through to one star, so
an unscored review counts as a detractor.  NaN is turned into NULL first:
in Spark ``NaN >= 0.5`` is true and would make it a promoter.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PROMOTER = "Promoter"
PASSIVE = "Passive"
DETRACTOR = "Detractor"
UNKNOWN = "Unknown"
BUCKETS = (PROMOTER, PASSIVE, DETRACTOR)

# NPS tier labels, from the rounded score: >= 50, >= 20, >= 0, below 0.
# The third label holds U+FE0F followed by two spaces.
TIER_EXCELLENT = "\U0001F31F Excellent"
TIER_GOOD = "✅ Good"
TIER_NEEDS_WORK = "⚠️  Needs Work"
TIER_CRITICAL = "\U0001F6A8 Critical"

# Month-over-month direction labels; Flat holds U+FE0F and two spaces.
TREND_UP = "\U0001F4C8 Up"
TREND_DOWN = "\U0001F4C9 Down"
TREND_FLAT = "➡️  Flat"

# Best / worst month labels; Bottom holds U+FE0F and two spaces.
LABEL_TOP = "\U0001F947 Top 3 Month"
LABEL_BOTTOM = "⚠️  Bottom 3 Month"
LABEL_AVERAGE = "Average"

# Alert printed on every row of the bottom-apps ranking.
HIGH_RISK_ALERT = "\U0001F6A8 High Risk"

# Label of the one-row overall summary.
OVERALL_SECTION = "OVERALL NPS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_polarity(polarity="sentiment_polarity") -> Column:
    """Polarity with NaN made NULL; every other value unchanged."""
    p = _col(polarity)
    return F.when(~F.isnan(p), p)


def derive_rating(polarity="sentiment_polarity", missing: int | None = 1) -> Column:
    """Stars 1-5 from polarity; NULL or NaN polarity gives ``missing``."""
    p = clean_polarity(polarity)
    stars = (F.when(p >= 0.5, 5).when(p >= 0.1, 4).when(p >= -0.1, 3)
             .when(p >= -0.5, 2).when(p.isNotNull(), 1))
    if missing is not None:
        stars = stars.otherwise(F.lit(missing))
    return stars.cast("int")


def sentiment_bucket(stars="derived_rating", other: str | None = UNKNOWN) -> Column:
    """Promoter for 5 stars, Passive for 3-4, Detractor for 1-2."""
    s = _col(stars)
    bucket = (F.when(s == 5, F.lit(PROMOTER)).when(s.isin(3, 4), F.lit(PASSIVE))
              .when(s.isin(1, 2), F.lit(DETRACTOR)))
    return bucket.otherwise(F.lit(other)) if other is not None else bucket


def bucket_score(stars="derived_rating") -> Column:
    """+1 for promoters, -1 for detractors, 0 otherwise."""
    s = _col(stars)
    return F.when(s == 5, 1).when(s.isin(1, 2), -1).otherwise(0).cast("int")


def nps_tier(score="nps_score") -> Column:
    """Tier of a rounded NPS: Excellent from 50, Good from 20, Needs Work from 0."""
    s = _col(score)
    return (F.when(s >= 50, F.lit(TIER_EXCELLENT)).when(s >= 20, F.lit(TIER_GOOD))
            .when(s >= 0, F.lit(TIER_NEEDS_WORK)).otherwise(F.lit(TIER_CRITICAL)))


def trend_label(score="nps_score", prev="prev_month_nps") -> Column:
    """Up, Down or Flat against the previous score; no previous score is Flat."""
    s, p = _col(score), _col(prev)
    return (F.when(s > p, F.lit(TREND_UP)).when(s < p, F.lit(TREND_DOWN))
            .otherwise(F.lit(TREND_FLAT)))


def performance_label(rank_best="rank_best", rank_worst="rank_worst", k: int = 3) -> Column:
    """Top-k, bottom-k or average; a row in both top and bottom is Top."""
    return (F.when(_col(rank_best) <= k, F.lit(LABEL_TOP))
            .when(_col(rank_worst) <= k, F.lit(LABEL_BOTTOM))
            .otherwise(F.lit(LABEL_AVERAGE)))


def benchmark_tier(score="overall_nps") -> Column:
    """Industry-benchmark tier: Excellent from 70, Great from 30, Good from 0, else Poor."""
    s = _col(score)
    return (F.when(s >= 70, F.lit("Excellent")).when(s >= 30, F.lit("Great"))
            .when(s >= 0, F.lit("Good")).when(s.isNotNull(), F.lit("Poor")))


def dashboard_band(score) -> Column:
    """Dashboard colour band: bad below 0, good from 30, otherwise warn."""
    s = _col(score)
    return (F.when(s < 0, F.lit("bad")).when(s >= 30, F.lit("good"))
            .when(s.isNotNull(), F.lit("warn")))
