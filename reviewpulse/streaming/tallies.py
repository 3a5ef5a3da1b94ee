"""Running figures over a review stream, with re-sent reviews replacing old versions.

Each stream appends a few columns of every arriving review version to an
arrival log.  What a batch adds to the log depends only on the batch, so one
that is processed again after a failure repeats rows and never changes them;
readers take equal rows once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reviewpulse.functions import numbers, periods, scoring
from reviewpulse.plans.sql_common import D, N, NPS, P, RATED_CTE, with_ctes
from reviewpulse.streaming.runner import run_available

VERSION_SCHEMA = "review_id long, app_name string, review_date date, stars int, loaded_at timestamp"
TALLY_SCHEMA = "app_name string, reviews long, promoters long, detractors long, batch long"


def versions(reviews: DataFrame) -> DataFrame:
    """The columns of a review version that scores depend on."""
    return reviews.select("review_id", "app_name", "review_date",
                          scoring.derive_rating("sentiment_polarity").alias("stars"), "loaded_at")


def log_arrivals(reviews: DataFrame, root: str) -> DataFrame:
    """Append the available review versions to ``<root>/arrivals``; return the log, copies taken once."""
    run_available(versions(reviews).writeStream.format("parquet").outputMode("append")
                  .option("path", f"{root}/arrivals").option("checkpointLocation", f"{root}/_checkpoint_arrivals")
                  .trigger(availableNow=True).start())
    log = reviews.sparkSession.read.schema(VERSION_SCHEMA).parquet(f"{root}/arrivals")
    return log.dropDuplicates(["review_id", "loaded_at"])


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys ``path`` does not hold yet; return all it holds."""
    spark = rows.sparkSession
    try:
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(*keys), keys, "left_anti")
    except AnalysisException:  # nothing was written there yet
        pass
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def tally_changes(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per app, what newly arrived versions add to its counts, less the versions they replace.

    Only the latest version of a review counts; one older than a version
    already counted changes nothing.
    """
    def latest(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("review_id").agg(F.max(F.struct("loaded_at", "app_name", "stars")).alias(name))

    both = latest(arrived, "new").join(
        latest(earlier.join(arrived.select("review_id").distinct(), "review_id", "left_semi"), "old"), "review_id", "left")
    newer = both.where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))
    signed = newer.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")),
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))).alias("c")).select("c.sign", "c.v.*")
    sign = F.col("sign").cast("long")
    return signed.where(F.col("stars").isNotNull()).groupBy("app_name").agg(
        F.sum(sign).alias("reviews"),
        F.sum(F.when(F.col("stars") == 5, sign).otherwise(0)).alias("promoters"),
        F.sum(F.when(F.col("stars").isin(1, 2), sign).otherwise(0)).alias("detractors"))


def stream_app_tally(spark: SparkSession, reviews: DataFrame, root: str) -> DataFrame:
    """Running per-app tally and NPS, re-sent reviews replacing earlier versions.

    Every batch joins its review ids with the versions logged before it and
    stores the change of each app's counts; the tally is the sum of changes.
    """
    arrivals, changes = f"{root}/versions", f"{root}/tally_changes"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(arrivals)
        log = spark.read.schema(VERSION_SCHEMA + ", batch long").parquet(arrivals)
        changed = tally_changes(log.where(F.col("batch") == batch_id), log.where(F.col("batch") < batch_id))
        changed.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(changes)

    run_available(versions(reviews).writeStream.foreachBatch(count_batch)
                  .option("checkpointLocation", f"{root}/_checkpoint_tally").trigger(availableNow=True).start())
    counts = ["reviews", "promoters", "detractors"]
    tally = (spark.read.schema(TALLY_SCHEMA).parquet(changes).dropDuplicates(["batch", "app_name"])
             .groupBy("app_name").agg(*[F.sum(c).alias(c) for c in counts]).where(F.col("reviews") > 0))
    return tally.select("app_name", *counts, numbers.nps("promoters", "detractors", "reviews").alias("nps_score"))


def closing_time(month_start="month_start", grace_days: int = 60):
    """When a month closes: ``grace_days`` after the first day of the next month, 00:00 UTC."""
    closing_day = F.date_add(F.add_months(month_start, 1), grace_days)
    return F.timestamp_seconds(F.unix_date(closing_day).cast("long") * 86_400)


def month_scores(log: DataFrame, grace_days: int = 60) -> DataFrame:
    """Every month as it stood at its closing, or stands now, and its late reviews.

    A version counts for its month if it came before the closing and no
    newer version of the review did.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("review_id").orderBy("loaded_at"))
    dated = (log.withColumn("replaced_at", following).where(F.col("review_date").isNotNull())
             .withColumn("month_start", F.trunc("review_date", "month"))
             .withColumn("closes_at", closing_time(grace_days=grace_days)))
    late = F.col("loaded_at") >= F.col("closes_at")
    counted = ~late & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.col("closes_at")))
    # Per review and month first: late versions of one review are one late review.
    per_review = dated.groupBy("month_start", "closes_at", "review_id").agg(
        F.max(F.when(counted, F.col("stars"))).alias("stars"), F.bool_or(late).alias("late"))
    return per_review.groupBy("month_start", "closes_at").agg(
        F.count("stars").alias("reviews"), F.count_if(F.col("stars") == 5).alias("promoters"),
        F.count_if(F.col("stars").isin(1, 2)).alias("detractors"), F.count_if("late").alias("late_dropped"))


def stream_monthly_nps(spark: SparkSession, reviews: DataFrame, root: str, grace_days: int = 60) -> DataFrame:
    """Monthly NPS from a review stream, each month scored once, when it closes.

    Scores of closed months are kept in ``<root>/closed_months`` and stay as
    they are; reviews that arrive for them later are counted in
    ``late_dropped``.  Months still open are scored as they stand.
    """
    log = log_arrivals(reviews, root)
    months = month_scores(log, grace_days)
    now = log.agg(F.max("loaded_at")).scalar()
    score = ["month_start", "reviews", "promoters", "detractors"]
    closed = append_new(months.where(F.col("closes_at") <= now).select(*score), f"{root}/closed_months", ["month_start"])
    current = months.where(F.col("closes_at") > now).select(*score)
    scored = closed.union(current).join(months.select("month_start", "late_dropped"), "month_start")
    return scored.where((F.col("reviews") > 0) | (F.col("late_dropped") > 0)).select(
        periods.month_key("month_start").alias("month"), "reviews",
        numbers.nps("promoters", "detractors", "reviews").alias("nps_score"), "late_dropped")


def stream_detractor_alerts(spark: SparkSession, reviews: DataFrame, root: str, min_reviews: int = 20) -> DataFrame:
    """Alerts for app-days of arrivals with at least ``min_reviews`` reviews
    of which at least half are detractors.

    A re-sent review counts again on its own arrival day.  Days are judged
    once the available input is logged; each alert is written to
    ``<root>/alerts`` once, and a later run adds only alerts for other app-days.
    """
    log = log_arrivals(reviews, root).where(F.col("app_name").isNotNull())
    days = log.groupBy("app_name", periods.utc_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("stars").isin(1, 2)).alias("detractors"))
    alerts = days.where((F.col("reviews") >= min_reviews) & (F.col("detractors") * 2 >= F.col("reviews")))
    return append_new(alerts, f"{root}/alerts", ["app_name", "day"])


STREAM_APP_TALLY_SQL = with_ctes(RATED_CTE) + f"""
SELECT app_name, {N} AS reviews, {P} AS promoters, {D} AS detractors, {NPS} AS nps_score
FROM rated GROUP BY app_name
"""

STREAM_MONTHLY_NPS_SQL = """
WITH v AS (
    SELECT DISTINCT ON (review_id, loaded_at) review_id, loaded_at, review_date,
           CASE WHEN lower(CAST(sentiment_polarity AS VARCHAR)) NOT LIKE '%nan' THEN sentiment_polarity END AS p
    FROM app_reviews
), m AS (
    SELECT DISTINCT date_trunc('month', review_date) AS m,
           CAST(date_trunc('month', review_date) + INTERVAL 1 MONTH + INTERVAL 60 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closes_at
    FROM v WHERE review_date IS NOT NULL
), standing AS (
    SELECT m.m, arg_max_null(date_trunc('month', v.review_date), v.loaded_at) AS in_month, arg_max_null(v.p, v.loaded_at) AS p
    FROM m JOIN v ON v.loaded_at < m.closes_at GROUP BY m.m, v.review_id
), s AS (
    SELECT m, count(*) AS n, count(*) FILTER (p >= 0.5) AS pro, count(*) FILTER (p IS NULL OR p < -0.1) AS det
    FROM standing WHERE in_month = m GROUP BY m
), l AS (
    SELECT m.m, count(DISTINCT review_id) AS late
    FROM m JOIN v ON date_trunc('month', v.review_date) = m.m AND v.loaded_at >= m.closes_at GROUP BY m.m
)
SELECT strftime(m, '%Y-%m') AS month, CAST(coalesce(n, 0) AS BIGINT) AS reviews,
       round(100e0 * (pro - det) / n, 1) + 0e0 AS nps_score, CAST(coalesce(late, 0) AS BIGINT) AS late_dropped
FROM s FULL JOIN l USING (m)
"""

STREAM_DETRACTOR_ALERTS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (review_id, loaded_at) review_id, loaded_at, app_name, sentiment_polarity
    FROM app_reviews WHERE app_name IS NOT NULL
), s AS (
    SELECT app_name, CAST(timezone('UTC', loaded_at) AS DATE) AS day,
           CASE WHEN sentiment_polarity IS NULL OR (lower(CAST(sentiment_polarity AS VARCHAR)) LIKE '%nan') THEN 1
                WHEN sentiment_polarity >= 0.5 THEN 5 WHEN sentiment_polarity >= 0.1 THEN 4
                WHEN sentiment_polarity >= -0.1 THEN 3 WHEN sentiment_polarity >= -0.5 THEN 2 ELSE 1 END AS stars
    FROM r
)
SELECT app_name, day, CAST(count(*) AS BIGINT) AS reviews, CAST(count_if(stars <= 2) AS BIGINT) AS detractors
FROM s GROUP BY app_name, day HAVING count(*) >= 20 AND count_if(stars <= 2) * 2 >= count(*)
"""
