"""Reports over calendar periods: months, quarters, years and days.

All period reports leave undated reviews out, except ``monthly_bucket_long``
which keeps them as a NULL month.  Reviews are tallied per period first, so
every window below runs over one row per period (bounded by the calendar),
never over review rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, periods, scoring
from reviewpulse.operators.dedup import keep_first
from reviewpulse.operators.tally import (avg_polarity, nps_score,
                                         rollup, tally, with_min_volume)
from reviewpulse.plans.sql_common import (AVG_POLARITY, D, N, NPS, P, PAS,
                                          RATED_CTE, share, with_ctes)

_MONTH_CTE = """
m AS (
    SELECT strftime(review_date, '%Y-%m') AS month, derived_rating, sentiment_polarity, app_name
    FROM rated WHERE review_date IS NOT NULL
)"""


def dated(reviews: DataFrame) -> DataFrame:
    """Reviews that have a review date."""
    return reviews.where(F.col("review_date").isNotNull())


def monthly_tally(reviews: DataFrame) -> DataFrame:
    """Tally per 'yyyy-MM' month of dated reviews."""
    return tally(dated(reviews).withColumn("month", periods.month_key("review_date")), ["month"])


def monthly_bucket_counts(reviews: DataFrame) -> DataFrame:
    """Per month: promoters, passives, detractors and total, in month order."""
    return (monthly_tally(reviews)
            .select("month", "promoters", "passives", "detractors",
                    F.col("reviews").alias("total_reviews"))
            .orderBy("month"))


MONTHLY_BUCKET_COUNTS_SQL = with_ctes(RATED_CTE, _MONTH_CTE) + f"""
SELECT month, {P} AS promoters, {PAS} AS passives, {D} AS detractors, {N} AS total_reviews
FROM m GROUP BY month ORDER BY month
"""


def monthly_nps(reviews: DataFrame) -> DataFrame:
    """Per month: reviews and NPS."""
    return monthly_tally(reviews).select("month", "reviews", nps_score().alias("nps_score"))


def with_previous(df: DataFrame, order: str, score: str = "nps_score",
                  prev: str = "prev_nps", delta: str = "delta") -> DataFrame:
    """Previous row's score (gaps skipped) and the rounded change.

    The frame is the period rows of one report - one row per month - so a
    single ordered window is cheap here.
    """
    w = Window.orderBy(order)
    return (df.withColumn(prev, F.lag(score).over(w))
            .withColumn(delta, F.round(F.col(score) - F.col(prev), 1)))


def monthly_nps_trend(reviews: DataFrame) -> DataFrame:
    """Monthly NPS, the previous month's score, the change and a direction."""
    m = with_previous(monthly_nps(reviews), "month", prev="prev_month_nps", delta="nps_delta")
    return (m.select("month", F.col("reviews").alias("total_reviews"), "nps_score",
                     "prev_month_nps", "nps_delta",
                     scoring.trend_label("nps_score", "prev_month_nps").alias("trend"))
            .orderBy("month"))


MONTHLY_NPS_TREND_SQL = with_ctes(RATED_CTE, _MONTH_CTE) + f"""
, mn AS (SELECT month, {N} AS total_reviews, {NPS} AS nps_score FROM m GROUP BY month)
, l AS (SELECT *, lag(nps_score) OVER (ORDER BY month) AS prev_month_nps FROM mn)
SELECT month, total_reviews, nps_score, prev_month_nps,
       round(nps_score - prev_month_nps, 1) + 0e0 AS nps_delta,
       CASE WHEN nps_score > prev_month_nps THEN '\U0001F4C8 Up'
            WHEN nps_score < prev_month_nps THEN '\U0001F4C9 Down' ELSE '➡️  Flat' END AS trend
FROM l ORDER BY month
"""


def monthly_nps_delta(reviews: DataFrame) -> DataFrame:
    """Monthly NPS with the previous month's score and the change."""
    m = with_previous(monthly_nps(reviews), "month", prev="prev_nps", delta="mom_delta")
    return m.select("month", "reviews", "nps_score", "prev_nps", "mom_delta").orderBy("month")


MONTHLY_NPS_DELTA_SQL = with_ctes(RATED_CTE, _MONTH_CTE) + f"""
, mn AS (SELECT month, {N} AS reviews, {NPS} AS nps_score FROM m GROUP BY month)
, l AS (SELECT *, lag(nps_score) OVER (ORDER BY month) AS prev_nps FROM mn)
SELECT month, reviews, nps_score, prev_nps, round(nps_score - prev_nps, 1) + 0e0 AS mom_delta
FROM l ORDER BY month
"""


def best_worst_months(reviews: DataFrame, min_reviews: int = 100, k: int = 3) -> DataFrame:
    """Label every month at the volume floor as top-k, bottom-k or average.

    Ranks are taken after the floor and ties share a rank, so more than k
    months can carry a label.
    """
    m = with_min_volume(monthly_nps(reviews), min_reviews)
    ranked = (m.withColumn("rank_best", F.rank().over(Window.orderBy(F.desc("nps_score"))))
              .withColumn("rank_worst", F.rank().over(Window.orderBy(F.asc("nps_score")))))
    return (ranked.select("month", F.col("reviews").alias("total_reviews"), "nps_score",
                          scoring.performance_label("rank_best", "rank_worst", k).alias("performance_label"))
            .orderBy(F.desc("nps_score"), "month"))


BEST_WORST_MONTHS_SQL = with_ctes(RATED_CTE, _MONTH_CTE) + f"""
, mn AS (SELECT month, {N} AS total_reviews, {NPS} AS nps_score FROM m GROUP BY month HAVING count(*) >= 100)
, r AS (SELECT *, rank() OVER (ORDER BY nps_score DESC) AS rb, rank() OVER (ORDER BY nps_score ASC) AS rw FROM mn)
SELECT month, total_reviews, nps_score,
       CASE WHEN rb <= 3 THEN '\U0001F947 Top 3 Month' WHEN rw <= 3 THEN '⚠️  Bottom 3 Month'
            ELSE 'Average' END AS performance_label
FROM r ORDER BY nps_score DESC
"""


def monthly_bucket_long(reviews: DataFrame) -> DataFrame:
    """Counts per month and bucket in long form; undated reviews form a NULL month."""
    b = reviews.select(periods.month_key("review_date").alias("month"),
                       scoring.sentiment_bucket("derived_rating").alias("sentiment_bucket"))
    return (b.groupBy("month", "sentiment_bucket").agg(F.count(F.lit(1)).alias("review_count"))
            .orderBy(F.asc_nulls_first("month"), "sentiment_bucket"))


MONTHLY_BUCKET_LONG_SQL = with_ctes(RATED_CTE) + """
SELECT strftime(review_date, '%Y-%m') AS month,
       CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating IN (3, 4) THEN 'Passive'
            ELSE 'Detractor' END AS sentiment_bucket,
       CAST(count(*) AS BIGINT) AS review_count
FROM rated GROUP BY ALL ORDER BY month NULLS FIRST
"""


def yearly_nps(reviews: DataFrame) -> DataFrame:
    """Per year: pooled NPS and the mean of that year's monthly scores."""
    m = (monthly_tally(reviews)
         .withColumn("year", F.substring("month", 1, 4).cast("int"))
         .withColumn("month_nps", nps_score()))
    y = rollup(m, ["year"], extra=[numbers.mean_of_rounded("month_nps").alias("avg_monthly_nps")])
    return (y.select("year", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score"),
                     "avg_monthly_nps")
            .orderBy("year"))


YEARLY_NPS_SQL = with_ctes(RATED_CTE, _MONTH_CTE) + f"""
, mn AS (SELECT month, count(*) AS n, count_if(derived_rating = 5) AS p,
                count_if(derived_rating IN (1, 2)) AS d, {NPS} AS s FROM m GROUP BY month)
SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS total_reviews,
       round(100e0 * (sum(p) - sum(d)) / sum(n), 1) + 0e0 AS nps_score,
       round(CAST(sum(CAST(round(s * 10) AS BIGINT)) AS DOUBLE) / count(*)) / 10 + 0e0 AS avg_monthly_nps
FROM mn GROUP BY 1 ORDER BY 1
"""


def rolling_quarter_nps(reviews: DataFrame, months: int = 3) -> DataFrame:
    """Per month with reviews, NPS pooled over it and the months before it.

    Each month's tally is sent to itself and the next ``months - 1``
    calendar months, then summed per target month; only months that have
    reviews of their own are reported.
    """
    m = (dated(reviews).withColumn("mi", periods.month_index("review_date"))
         .groupBy("mi").agg(F.count(F.lit(1)).alias("reviews"),
                            F.count_if(F.col("derived_rating") == 5).alias("promoters"),
                            F.count_if(F.col("derived_rating").isin(1, 2)).alias("detractors")))
    spread = m.withColumn("target", F.explode(F.sequence(F.col("mi"), F.col("mi") + (months - 1))))
    window = (spread.groupBy("target")
              .agg(F.sum("reviews").alias("window_reviews"),
                   F.sum("promoters").alias("promoters"),
                   F.sum("detractors").alias("detractors"),
                   F.max(F.col("mi") == F.col("target")).alias("has_own")))
    return (window.where("has_own")
            .select(F.format_string("%04d-%02d", F.floor(F.col("target") / 12).cast("int"),
                                    (F.col("target") % 12 + 1).cast("int")).alias("month"),
                    "window_reviews",
                    numbers.nps("promoters", "detractors", "window_reviews").alias("rolling_nps"))
            .orderBy("month"))


ROLLING_QUARTER_NPS_SQL = with_ctes(RATED_CTE) + """
, m AS (
    SELECT date_trunc('month', review_date) AS ms, count(*) AS n,
           count_if(derived_rating = 5) AS p, count_if(derived_rating IN (1, 2)) AS d
    FROM rated WHERE review_date IS NOT NULL GROUP BY 1
)
SELECT strftime(a.ms, '%Y-%m') AS month, CAST(sum(b.n) AS BIGINT) AS window_reviews,
       round(100e0 * (sum(b.p) - sum(b.d)) / sum(b.n), 1) + 0e0 AS rolling_nps
FROM m a JOIN m b ON b.ms BETWEEN a.ms - INTERVAL 2 MONTH AND a.ms
GROUP BY a.ms ORDER BY 1
"""


def trend_series(reviews: DataFrame, start: str | None = None, end: str | None = None,
                 step_months: int = 2) -> DataFrame:
    """NPS and volume for every ``step_months``-th month from ``start`` to ``end``.

    ``start`` and ``end`` are 'yyyy-MM' months, by default the first and last
    month with dated reviews.  Labels such as 'Jan 16' suit a chart axis.
    """
    m = (dated(reviews).withColumn("mi", periods.month_index("review_date"))
         .withColumn("month", periods.month_key("review_date")))
    t = tally(m, ["mi", "month"])
    # Range bounds from the month rows themselves (one row per month, so a
    # global window is small) - the reviews are read once.
    everything = Window.partitionBy()
    lo = F.lit(_month_index_of(start)) if start else F.min("mi").over(everything)
    hi = F.lit(_month_index_of(end)) if end else F.max("mi").over(everything)
    kept = (t.withColumn("lo", lo).withColumn("hi", hi)
            .where((F.col("mi") >= F.col("lo")) & (F.col("mi") <= F.col("hi"))
                   & (((F.col("mi") - F.col("lo")) % step_months) == 0)))
    return (kept.select("month",
                        periods.short_month_label(periods.month_start_from_key("month")).alias("label"),
                        nps_score().alias("nps_score"), F.col("reviews").alias("volume"))
            .orderBy("month"))


def _month_index_of(key: str) -> int:
    """Month index of a 'yyyy-MM' key, matching ``periods.month_index``."""
    return int(key[:4]) * 12 + int(key[5:7]) - 1


TREND_SERIES_SQL = with_ctes(RATED_CTE) + f"""
, m AS (SELECT year(review_date) * 12 + month(review_date) - 1 AS mi, derived_rating
        FROM rated WHERE review_date IS NOT NULL)
, t AS (SELECT mi, {N} AS volume, {NPS} AS nps_score FROM m GROUP BY mi)
, b AS (SELECT min(mi) AS lo, max(mi) AS hi FROM t)
SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS month,
       strftime(make_date(CAST(mi // 12 AS INTEGER), CAST(mi % 12 + 1 AS INTEGER), 1), '%b %y') AS label,
       nps_score, volume
FROM t, b WHERE mi BETWEEN lo AND hi AND (mi - lo) % 2 = 0 ORDER BY 1
"""


def daily_review_volume(reviews: DataFrame) -> DataFrame:
    """Per review day: reviews, promoters, detractors and distinct apps.

    Counted per (day, app) first, so distinct apps are an exact count of
    the per-day rows rather than a second distinct aggregation.
    """
    per_app = (dated(reviews).groupBy("review_date", "app_name")
               .agg(F.count(F.lit(1)).alias("reviews"),
                    F.count_if(F.col("derived_rating") == 5).alias("promoters"),
                    F.count_if(F.col("derived_rating").isin(1, 2)).alias("detractors")))
    return (per_app.groupBy("review_date")
            .agg(F.sum("reviews").alias("reviews"), F.sum("promoters").alias("promoters"),
                 F.sum("detractors").alias("detractors"), F.count("app_name").alias("apps"))
            .orderBy("review_date"))


DAILY_REVIEW_VOLUME_SQL = with_ctes(RATED_CTE) + f"""
SELECT review_date, {N} AS reviews, {P} AS promoters, {D} AS detractors,
       CAST(count(DISTINCT app_name) AS BIGINT) AS apps
FROM rated WHERE review_date IS NOT NULL GROUP BY review_date ORDER BY review_date
"""


def weekday_nps(reviews: DataFrame) -> DataFrame:
    """NPS per day of the week a review was written, Monday (1) to Sunday (7).

    Dated reviews only; seven partial-aggregated groups, so the shuffle
    carries seven rows per map task.
    """
    d = dated(reviews).withColumn("weekday_index", (F.weekday("review_date") + 1).cast("int"))
    t = tally(d, ["weekday_index"])
    return (t.select("weekday_index",
                     F.element_at(F.array(*[F.lit(n) for n in periods.WEEKDAY_NAMES]),
                                  F.col("weekday_index")).alias("weekday"),
                     F.col("reviews").alias("total_reviews"),
                     numbers.share("promoters", "reviews").alias("pct_promoters"),
                     numbers.share("detractors", "reviews").alias("pct_detractors"),
                     nps_score().alias("nps_score"), avg_polarity().alias("avg_polarity"))
            .orderBy("weekday_index"))


WEEKDAY_NPS_SQL = with_ctes(RATED_CTE) + f"""
SELECT CAST(isodow(review_date) AS INTEGER) AS weekday_index, strftime(review_date, '%a') AS weekday,
       {N} AS total_reviews, {share("derived_rating = 5")} AS pct_promoters,
       {share("derived_rating IN (1, 2)")} AS pct_detractors, {NPS} AS nps_score,
       {AVG_POLARITY} AS avg_polarity
FROM rated WHERE review_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def app_monthly_nps(reviews: DataFrame) -> DataFrame:
    """NPS, volume and mean polarity per app and month (NULL name is one app)."""
    t = tally(dated(reviews).withColumn("month", periods.month_key("review_date")), ["app_name", "month"])
    return t.select("app_name", "month", F.col("reviews").alias("total_reviews"),
                    nps_score().alias("nps_score"), avg_polarity().alias("avg_polarity"))


APP_MONTHLY_NPS_SQL = with_ctes(RATED_CTE, _MONTH_CTE) + f"""
SELECT app_name, month, {N} AS total_reviews, {NPS} AS nps_score, {AVG_POLARITY} AS avg_polarity
FROM m GROUP BY app_name, month
"""


def app_quarter_nps_change(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Per app and quarter at the floor: NPS and change from the previous quarter.

    The previous score is only used when it belongs to the immediately
    preceding calendar quarter and that quarter is itself kept.
    """
    q = (dated(reviews).withColumn("qi", periods.quarter_index("review_date"))
         .withColumn("quarter", periods.quarter_key("review_date")))
    t = with_min_volume(tally(q, ["app_name", "qi", "quarter"]), min_reviews)
    t = t.withColumn("nps_score", nps_score())
    w = Window.partitionBy("app_name").orderBy("qi")
    prev = F.when(F.lag("qi").over(w) == F.col("qi") - 1, F.lag("nps_score").over(w))
    out = t.withColumn("prev_nps", prev)
    return out.select("app_name", "quarter", F.col("reviews").alias("total_reviews"), "nps_score",
                      "prev_nps", F.round(F.col("nps_score") - F.col("prev_nps"), 1).alias("nps_change"))


APP_QUARTER_NPS_CHANGE_SQL = with_ctes(RATED_CTE) + f"""
, q AS (
    SELECT app_name, year(review_date) * 4 + quarter(review_date) - 1 AS qi,
           CAST(year(review_date) AS VARCHAR) || '-Q' || CAST(quarter(review_date) AS VARCHAR) AS quarter,
           derived_rating
    FROM rated WHERE review_date IS NOT NULL
)
, t AS (SELECT app_name, qi, quarter, {N} AS total_reviews, {NPS} AS nps_score
        FROM q GROUP BY ALL HAVING count(*) >= 20)
SELECT a.app_name, a.quarter, a.total_reviews, a.nps_score, b.nps_score AS prev_nps,
       round(a.nps_score - b.nps_score, 1) + 0e0 AS nps_change
FROM t a LEFT JOIN t b ON a.app_name IS NOT DISTINCT FROM b.app_name AND b.qi = a.qi - 1
"""


def app_decline_streaks(reviews: DataFrame, min_reviews: int = 20, min_streak: int = 2) -> DataFrame:
    """Each app's longest run of months in which NPS fell below the month before.

    Only months with at least ``min_reviews`` reviews of the app count, and
    a run follows those months in order (months below the floor are
    skipped, not breaks).  Runs are found as islands: a running count of
    non-falling months labels each run, so every window is partitioned by
    app over its month rows.  Among equally long runs the latest is kept;
    apps whose longest run is shorter than ``min_streak`` are left out.
    """
    m = (dated(reviews).where(F.col("app_name").isNotNull())
         .withColumn("mi", periods.month_index("review_date"))
         .withColumn("month", periods.month_key("review_date")))
    t = with_min_volume(tally(m, ["app_name", "mi", "month"]), min_reviews).withColumn("nps_score", nps_score())
    w = Window.partitionBy("app_name").orderBy("mi")
    t = (t.withColumn("prev_nps", F.lag("nps_score").over(w))
         .withColumn("declined", F.coalesce(F.col("nps_score") < F.col("prev_nps"), F.lit(False)))
         .withColumn("run", F.sum((~F.col("declined")).cast("int")).over(w)))
    runs = (t.where("declined").groupBy("app_name", "run")
            .agg(F.count(F.lit(1)).alias("streak_months"), F.max("mi").alias("end_mi"),
                 F.min_by("month", "mi").alias("first_month"), F.max_by("month", "mi").alias("last_month"),
                 F.min_by("prev_nps", "mi").alias("nps_before"), F.max_by("nps_score", "mi").alias("nps_after")))
    longest = keep_first(runs, ["app_name"], [F.desc("streak_months"), F.desc("end_mi")])
    return (longest.where(F.col("streak_months") >= min_streak)
            .select("app_name", "streak_months", "first_month", "last_month", "nps_before", "nps_after",
                    F.round(F.col("nps_after") - F.col("nps_before"), 1).alias("nps_change")))


APP_DECLINE_STREAKS_SQL = with_ctes(RATED_CTE) + f"""
, m AS (
    SELECT app_name, year(review_date) * 12 + month(review_date) - 1 AS mi,
           strftime(review_date, '%Y-%m') AS month, derived_rating
    FROM rated WHERE review_date IS NOT NULL AND app_name IS NOT NULL
)
, t AS (SELECT app_name, mi, month, {NPS} AS nps_score FROM m GROUP BY ALL HAVING count(*) >= 20)
, l AS (SELECT *, lag(nps_score) OVER (PARTITION BY app_name ORDER BY mi) AS prev_nps FROM t)
, f AS (SELECT *, coalesce(nps_score < prev_nps, false) AS declined FROM l)
, g AS (SELECT *, sum(CASE WHEN declined THEN 0 ELSE 1 END) OVER (PARTITION BY app_name ORDER BY mi) AS run FROM f)
, s AS (
    SELECT app_name, run, count(*) AS streak_months, max(mi) AS end_mi,
           arg_min(month, mi) AS first_month, arg_max(month, mi) AS last_month,
           arg_min(prev_nps, mi) AS nps_before, arg_max(nps_score, mi) AS nps_after
    FROM g WHERE declined GROUP BY app_name, run
)
, b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY streak_months DESC, end_mi DESC) = 1)
SELECT app_name, CAST(streak_months AS BIGINT) AS streak_months, first_month, last_month, nps_before, nps_after,
       round(nps_after - nps_before, 1) + 0e0 AS nps_change
FROM b WHERE streak_months >= 2
"""


def approx_distinct_apps_by_month(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact review count and a HyperLogLog++ count of distinct apps.

    The sketch merges across partitions, so no app list is ever gathered.
    """
    m = dated(reviews).withColumn("month", periods.month_key("review_date"))
    return m.groupBy("month").agg(F.count(F.lit(1)).alias("reviews"),
                                  F.approx_count_distinct("app_name", rsd).alias("apps"))


def late_arrivals(reviews: DataFrame, late_days: int = 30) -> DataFrame:
    """Per review month: reviews, those loaded more than ``late_days`` after
    they were written, and the longest delay in days (UTC)."""
    m = (dated(reviews)
         .withColumn("month", periods.month_key("review_date"))
         .withColumn("lag_days", F.datediff(periods.utc_date("loaded_at"), F.col("review_date"))))
    return (m.groupBy("month")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("lag_days") > late_days).alias("late_reviews"),
                 F.max("lag_days").cast("int").alias("max_lag_days"))
            .orderBy("month"))


LATE_ARRIVALS_SQL = with_ctes(RATED_CTE) + """
, m AS (
    SELECT strftime(review_date, '%Y-%m') AS month,
           datediff('day', review_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag_days
    FROM rated WHERE review_date IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS reviews, CAST(count_if(lag_days > 30) AS BIGINT) AS late_reviews,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM m GROUP BY month ORDER BY month
"""


def app_nps_anomalies(reviews: DataFrame, trailing_months: int = 6, min_reviews: int = 20,
                      min_baseline: int = 50, z_limit: float = 3.0) -> DataFrame:
    """App-months whose NPS departs from the app's own trailing baseline.

    The baseline pools the app's reviews of the ``trailing_months`` calendar
    months before (each month's tally is sent forward to the months it is a
    baseline for, then summed - no window over review rows).  The standard
    error uses the baseline's bucket-score variance and the month's count;
    rows with |z| above ``z_limit`` are reported.
    """
    m = (dated(reviews).where(F.col("app_name").isNotNull())
         .withColumn("mi", periods.month_index("review_date"))
         .groupBy("app_name", "mi").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col("derived_rating") == 5).alias("p"),
                                        F.count_if(F.col("derived_rating").isin(1, 2)).alias("d")))
    base = (m.withColumn("target", F.explode(F.sequence(F.col("mi") + 1, F.col("mi") + trailing_months)))
            .groupBy("app_name", "target").agg(F.sum("n").alias("bn"), F.sum("p").alias("bp"), F.sum("d").alias("bd")))
    j = m.where(F.col("n") >= min_reviews).join(
        base.where(F.col("bn") >= min_baseline).withColumnRenamed("target", "mi"), ["app_name", "mi"])
    mean = (F.col("bp") - F.col("bd")) / F.col("bn")
    var = (F.col("bp") + F.col("bd")) / F.col("bn") - mean * mean
    score = 100.0 * (F.col("p") - F.col("d")) / F.col("n")
    se = 100.0 * F.sqrt(var / F.col("n"))
    z = F.when(se > 0, (score - 100.0 * mean) / se)
    out = j.withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
    return out.select("app_name",
                      F.format_string("%04d-%02d", F.floor(F.col("mi") / 12).cast("int"),
                                      (F.col("mi") % 12 + 1).cast("int")).alias("month"),
                      F.col("n").alias("reviews"), numbers.nps("p", "d", "n").alias("nps_score"),
                      numbers.nps("bp", "bd", "bn").alias("baseline_nps"), F.round("z", 2).alias("z_score"))


APP_NPS_ANOMALIES_SQL = with_ctes(RATED_CTE) + """
, m AS (
    SELECT app_name, year(review_date) * 12 + month(review_date) - 1 AS mi, count(*) AS n,
           count_if(derived_rating = 5) AS p, count_if(derived_rating <= 2) AS d
    FROM rated WHERE review_date IS NOT NULL AND app_name IS NOT NULL GROUP BY 1, 2
)
, b AS (
    SELECT a.app_name, a.mi, sum(b.n) AS bn, sum(b.p) AS bp, sum(b.d) AS bd
    FROM m a JOIN m b ON a.app_name = b.app_name AND b.mi BETWEEN a.mi - 6 AND a.mi - 1
    GROUP BY 1, 2
)
, j AS (
    SELECT m.*, b.bn, b.bp, b.bd, (b.bp - b.bd) / b.bn AS mu,
           (b.bp + b.bd) / b.bn - ((b.bp - b.bd) / b.bn) ** 2 AS v
    FROM m JOIN b ON m.app_name = b.app_name AND m.mi = b.mi WHERE m.n >= 20 AND b.bn >= 50
)
, z AS (
    SELECT *, CASE WHEN v > 0 THEN (100e0 * (p - d) / n - 100e0 * mu) / (100e0 * sqrt(v / n)) END AS z FROM j
)
SELECT app_name, printf('%04d-%02d', mi // 12, mi % 12 + 1) AS month, CAST(n AS BIGINT) AS reviews,
       round(100e0 * (p - d) / n, 1) + 0e0 AS nps_score, round(100e0 * (bp - bd) / bn, 1) + 0e0 AS baseline_nps,
       round(z, 2) + 0e0 AS z_score
FROM z WHERE abs(z) > 3
"""
