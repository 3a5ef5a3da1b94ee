"""The one core aggregate: an additive tally of buckets, stars and polarity.

``tally(df, by)`` returns, per group, integer counts and sums that add up
exactly across groups: reviews, promoters, passives, detractors, the sum of
stars, and the sum and count of (non-NULL) polarity.  Shares, scores and
means are projections of a tally, and tallies roll up (app -> category,
month -> year) without rescanning reviews.  Spark aggregates them partially
on the map side, so a very popular app never reaches one reducer as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reviewpulse.functions import numbers

# Polarity is summed as a decimal so a mean does not depend on the order in
# which partitions are added (a double sum can flip a rounded half).
POLARITY_SUM_TYPE = "decimal(38,18)"

TALLY_COLUMNS = ["reviews", "promoters", "passives", "detractors",
                 "stars_sum", "polarity_sum", "polarity_n"]


def tally_aggregates(stars: str = "derived_rating",
                     polarity: str = "sentiment_polarity") -> list[Column]:
    s = F.col(stars)
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == 5).alias("promoters"),
        F.count_if(s.isin(3, 4)).alias("passives"),
        F.count_if(s.isin(1, 2)).alias("detractors"),
        F.sum(s.cast("long")).alias("stars_sum"),
        F.sum(F.col(polarity).try_cast(POLARITY_SUM_TYPE)).alias("polarity_sum"),
        F.count(F.col(polarity)).alias("polarity_n"),
    ]


def tally(df: DataFrame, by: list | tuple = ()) -> DataFrame:
    """Additive tally per group (one row overall when ``by`` is empty)."""
    aggs = tally_aggregates()
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rollup(tallied: DataFrame, by: list | tuple = (), extra: list[Column] | None = None) -> DataFrame:
    """Sum tallies up to coarser keys."""
    aggs = [F.sum(c).alias(c) for c in TALLY_COLUMNS] + list(extra or [])
    return tallied.groupBy(*by).agg(*aggs) if by else tallied.agg(*aggs)


def nps_score(total: str = "reviews") -> Column:
    return numbers.nps("promoters", "detractors", total)


def pct(bucket_count: str, total: str = "reviews") -> Column:
    return numbers.share(bucket_count, total)


def avg_polarity(places: int = 3) -> Column:
    """Mean of non-NULL polarity; NULL when none."""
    return numbers.mean_rounded("polarity_sum", "polarity_n", places).cast("double")


def avg_stars(total: str = "reviews", places: int = 2) -> Column:
    return numbers.mean_rounded(F.col("stars_sum").cast("double"), total, places)


def with_min_volume(tallied: DataFrame, min_reviews: int, total: str = "reviews") -> DataFrame:
    """Drop groups below the volume floor (inclusive bound)."""
    return tallied.where(F.col(total) >= min_reviews)
