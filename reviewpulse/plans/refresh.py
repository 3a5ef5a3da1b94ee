"""A stored table of monthly app scores, kept up to date as reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.functions import numbers, periods, scoring
from reviewpulse.plans.loading import utc_timestamp
from reviewpulse.plans.sql_common import is_nan
from reviewpulse.sources.store import ReviewStore

BUCKET_COUNTS = ["promoters", "passives", "detractors"]
TABLE = "app_month_scores"


def month_tallies(raw_reviews: DataFrame, cutoff: str) -> DataFrame:
    """Bucket counts per app and month, before the cutoff and with everything since.

    One pass keeps the latest version of each review in both states; a review
    sent again under another name or date leaves one group for another.
    """
    arrived = F.col("loaded_at")
    early = F.when(arrived < utc_timestamp(cutoff), arrived)
    version = F.struct("app_name", periods.month_key("review_date").alias("month"),
                       scoring.sentiment_bucket(scoring.derive_rating("sentiment_polarity")).alias("bucket"))
    states = raw_reviews.select("review_id", "loaded_at", version.alias("v")).groupBy("review_id").agg(
        F.max_by("v", early).alias("before"), F.max_by("v", arrived).alias("after"))
    rows = states.select(F.explode(F.array(
        F.struct(F.lit("before").alias("state"), F.col("before").alias("v")),
        F.struct(F.lit("after").alias("state"), F.col("after").alias("v")))).alias("r")).select("r.state", "r.v.*")
    counts = [F.count_if((F.col("state") == state) & (F.col("bucket") == bucket)).alias(f"{name}_{state}")
              for state in ("before", "after") for name, bucket in zip(BUCKET_COUNTS, scoring.BUCKETS)]
    total = sum(F.col(f"{name}_{state}") for state in ("before", "after") for name in BUCKET_COUNTS)
    return rows.where(F.col("bucket").isNotNull()).groupBy("app_name", "month").agg(*counts).where(total > 0)


def in_state(tallies: DataFrame, state: str) -> DataFrame:
    """The groups of ``month_tallies`` that hold reviews in one state, as the score table stores them."""
    counts = [F.col(f"{name}_{state}") for name in BUCKET_COUNTS]
    return tallies.where(sum(counts) > 0).select(
        "app_name", *[c.alias(name) for c, name in zip(counts, BUCKET_COUNTS)], "month")


def app_month_scores_refresh(store: ReviewStore, raw_reviews: DataFrame,
                             cutoff: str = "2019-01-01 00:00:00") -> DataFrame:
    """Bring the stored ``app_month_scores`` up to date; return the scores revised or added since ``cutoff`` (UTC).

    Only months whose stored tallies differ are written again, so a run
    without new arrivals writes nothing.  A missing table is first built as
    of the cutoff.
    """
    tallies = raw_reviews.sparkSession.read.parquet(
        store.write_files(month_tallies(raw_reviews, cutoff), f"{TABLE}_states"))
    if not store.exists(TABLE):
        store.publish(TABLE, store.write_files(in_state(tallies, "before"), TABLE, "month"), partitioned=True)
    current = in_state(tallies, "after")
    stored = store.table(TABLE).select(*current.columns)
    stale = stored.exceptAll(current).union(current.exceptAll(stored)).select(F.col("month").alias("stale")).distinct()
    fresh = current.join(stale, F.col("month").eqNullSafe(F.col("stale")), "left_semi")
    store.replace_partitions(TABLE, fresh, "month", stale)

    n_before, n_after = (sum(F.col(f"{name}_{s}") for name in BUCKET_COUNTS) for s in ("before", "after"))
    moved = F.lit(False)
    for name in BUCKET_COUNTS:
        moved = moved | (F.col(f"{name}_before") != F.col(f"{name}_after"))
    return tallies.where(moved).select(
        "app_name", "month",
        n_before.alias("reviews_before"), numbers.nps("promoters_before", "detractors_before", n_before).alias("nps_before"),
        n_after.alias("reviews_after"), numbers.nps("promoters_after", "detractors_after", n_after).alias("nps_after"))


def _state_sql(condition: str) -> str:
    return f"""
    SELECT app_name, strftime(review_date, '%Y-%m') AS month, count(*) AS n,
           count(*) FILTER (p >= 0.5) AS pro, count(*) FILTER (p IS NULL OR p < -0.1) AS det
    FROM (SELECT *, CASE WHEN NOT {is_nan('sentiment_polarity')} THEN sentiment_polarity END AS p
          FROM app_reviews WHERE {condition}
          QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
    GROUP BY ALL"""


APP_MONTH_SCORES_REFRESH_SQL = f"""
WITH b AS ({_state_sql("loaded_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'")}),
a AS ({_state_sql("true")})
SELECT coalesce(a.app_name, b.app_name) AS app_name, coalesce(a.month, b.month) AS month,
       CAST(coalesce(b.n, 0) AS BIGINT) AS reviews_before, round(100e0 * (b.pro - b.det) / b.n, 1) + 0e0 AS nps_before,
       CAST(coalesce(a.n, 0) AS BIGINT) AS reviews_after, round(100e0 * (a.pro - a.det) / a.n, 1) + 0e0 AS nps_after
FROM a FULL JOIN b ON a.app_name IS NOT DISTINCT FROM b.app_name AND a.month IS NOT DISTINCT FROM b.month
WHERE (a.n, a.pro, a.det) IS DISTINCT FROM (b.n, b.pro, b.det)
"""
