"""How many different users wrote reviews in any span of months, from stored monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.sources.store import ReviewStore

PRECISION = 14
"""log2 of a sketch's registers: a standard error of 0.8%, in at most 16 kB a month."""
TABLE = "monthly_reviewers"


def monthly_reviewers(reviews: DataFrame, authors: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Per month of review, a mergeable sketch of the users who wrote one."""
    return (reviews.where(F.col("review_date").isNotNull()).select("review_id", "review_date")
            .join(authors.where(F.col("user_id").isNotNull()).select("review_id", "user_id"), "review_id")
            .groupBy(F.date_format("review_date", "yyyy-MM").alias("month"))
            .agg(F.hll_sketch_agg("user_id", precision).alias("reviewers")))


def distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Distinct reviewers of every span of months, both ends included.

    Each first month merges the following ones into its sketch one by one, so a span
    costs one merge.  There are as many rows as pairs of months, whatever the number of reviews.
    """
    spans = sketches.select(F.col("month").alias("from_month")).join(sketches, F.col("from_month") <= F.col("month"))
    onwards = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("from_month", F.col("month").alias("to_month"),
                        F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(onwards)).alias("reviewers"))


def distinct_reviewers_any_period(store: ReviewStore, reviews: DataFrame, authors: DataFrame) -> DataFrame:
    """Store the monthly sketches and answer every span of months from them."""
    stored = store.publish(TABLE, store.write_files(monthly_reviewers(reviews, authors), TABLE))
    return distinct_reviewers(stored)
