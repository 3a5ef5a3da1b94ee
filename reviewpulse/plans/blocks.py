"""The building blocks of the reports, each run on its own across whole tables.

Every report is assembled from a small set of blocks: the star, bucket and
label expressions, row filters, the two catalog joins, the aggregates,
ordered windows, sorts and cuts, a union and the calendar keys.  Each
function here applies one block to the latest reviews (``reviews``, from
``rated_reviews``), the raw review rows or the current listings (``apps``),
so a block can be checked against its SQL and timed at full size.

Scale: row-level blocks are narrow projections over the deduplicated
reviews (one shuffle, on review_id).  Aggregating blocks tally first, so a
hot app is combined on the map side.  Windows without a partition key run
only over calendar periods (one row per month); ranks over apps, whose
number grows with the data, are taken from a histogram of scores instead
(``score_rank``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, periods, scoring
from reviewpulse.operators import filters, topk
from reviewpulse.operators.tally import avg_polarity, avg_stars, nps_score, pct, tally, with_min_volume
from reviewpulse.plans.imports import IMPORT_STAGING_SQL, stage_import_rows
from reviewpulse.plans.sql_common import (APPS_CTE, AVG_POLARITY, D, N, NPS, P, PAS, RATED_CTE, is_nan,
                                          share, with_ctes)
from reviewpulse.plans.trends import dated, monthly_nps

_R = with_ctes(RATED_CTE)
_RA = with_ctes(RATED_CTE, APPS_CTE)
_MONTHS = with_ctes(RATED_CTE) + f"""
, mn AS (
    SELECT strftime(review_date, '%Y-%m') AS month, {N} AS reviews, {NPS} AS nps_score
    FROM rated WHERE review_date IS NOT NULL GROUP BY 1
)"""


def score_rank(df: DataFrame, score: str = "nps_score", descending: bool = True,
               name: str = "rank") -> DataFrame:
    """Competition rank (1 + rows strictly better) over any number of rows.

    NPS is rounded to one decimal between -100 and 100, so it takes at most
    2001 values.  Rows are counted per score (a partial aggregate), a
    running sum over that bounded frame gives each score its rank, and the
    ranks are broadcast back - no window ever holds the rows themselves.
    """
    counts = df.groupBy(F.col(score).alias("_score")).agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc_nulls_last("_score") if descending else F.asc_nulls_last("_score")
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("_score", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias(name))
    return (df.join(F.broadcast(ranks), F.col(score).eqNullSafe(F.col("_score")), "left")
            .drop("_score"))


def _app_tally(reviews: DataFrame) -> DataFrame:
    return tally(reviews, ["app_name"])


# Scans, sources and table upkeep ----------------------------------------------------------

CATALOG_COLUMNS_SQL = ("app_name, category, rating, reviews_count, installs, type, price, content_rating, genres, "
                       "last_updated, current_version, android_ver")

# Catalog rows read back from a CSV export: every source row, repeats kept.
LOAD_APPS_CSV_SQL = f"SELECT {CATALOG_COLUMNS_SQL} FROM app_catalog"

# Review rows read back from a CSV export: every row as loaded, NaN scores as
# NULL, with stars.
LOAD_REVIEWS_CSV_SQL = f"""
SELECT review_id, app_name, translated_review, sentiment,
       CASE WHEN {is_nan("sentiment_polarity")} THEN NULL ELSE sentiment_polarity END AS sentiment_polarity,
       CASE WHEN {is_nan("sentiment_subjectivity")} THEN NULL ELSE sentiment_subjectivity END
           AS sentiment_subjectivity,
       CAST(CASE WHEN {is_nan("sentiment_polarity")} OR sentiment_polarity IS NULL THEN 1
            WHEN sentiment_polarity >= 0.5 THEN 5 WHEN sentiment_polarity >= 0.1 THEN 4
            WHEN sentiment_polarity >= -0.1 THEN 3 WHEN sentiment_polarity >= -0.5 THEN 2
            ELSE 1 END AS INTEGER) AS derived_rating,
       review_date
FROM app_reviews
"""

# The catalog as stored, read back by name.
SCAN_TABLE_SQL = with_ctes(APPS_CTE) + f"SELECT {CATALOG_COLUMNS_SQL} FROM apps"


def stage_raw_reviews(raw_lines: DataFrame, stored_raw: DataFrame) -> DataFrame:
    """Typed import lines keyed after the largest stored review id.

    ``raw_lines`` are the uploaded text lines, ``stored_raw`` the review rows
    already in the store; new keys are ``max(review_id) + import_line_id``,
    so they never collide with stored ones.  The largest id is a scalar
    subquery, not a join.
    """
    offset = stored_raw.agg(F.coalesce(F.max("review_id"), F.lit(0)).cast("long")).scalar()
    return stage_import_rows(raw_lines).withColumn("review_id", F.col("review_id") + offset)


STAGE_RAW_REVIEWS_SQL = IMPORT_STAGING_SQL.replace(
    "import_line_id AS review_id",
    "import_line_id + (SELECT coalesce(max(review_id), 0) FROM app_reviews) AS review_id")


def partition_rows(stored: DataFrame) -> DataFrame:
    """Rows per month partition of the stored review table (NULL: undated)."""
    return stored.groupBy("review_month").agg(F.count(F.lit(1)).alias("reviews"))


LAYOUT_TABLES_SQL = _R + f"""
SELECT strftime(review_date, '%Y-%m') AS review_month, {N} AS reviews FROM rated GROUP BY 1
"""


def scan_table(spark, store, name: str, alias: str | None = None) -> DataFrame:
    """A stored table by name, optionally under an alias for self-joins."""
    df = store.table(name)
    return df.alias(alias) if alias else df


# Projections, filters and predicates --------------------------------------------------------

def derive_rating(reviews: DataFrame) -> DataFrame:
    """Each review's polarity (NaN as NULL) and its stars."""
    return reviews.select("review_id", "sentiment_polarity",
                          scoring.derive_rating("sentiment_polarity").alias("derived_rating"))


DERIVE_RATING_SQL = _R + "SELECT review_id, sentiment_polarity, derived_rating FROM rated"


def sentiment_bucket(reviews: DataFrame) -> DataFrame:
    """Each review's stars and bucket (Unknown when stars are missing)."""
    return reviews.select("review_id", "derived_rating",
                          scoring.sentiment_bucket("derived_rating").alias("sentiment_bucket"))


SENTIMENT_BUCKET_SQL = _R + """
SELECT review_id, derived_rating,
       CASE WHEN derived_rating = 5 THEN 'Promoter' WHEN derived_rating IN (3, 4) THEN 'Passive'
            WHEN derived_rating IN (1, 2) THEN 'Detractor' ELSE 'Unknown' END AS sentiment_bucket
FROM rated
"""


def bucket_score(reviews: DataFrame) -> DataFrame:
    """Each review's stars and score: +1 promoter, 0 passive, -1 detractor."""
    return reviews.select("review_id", "derived_rating",
                          scoring.bucket_score("derived_rating").alias("bucket_score"))


BUCKET_SCORE_SQL = _R + """
SELECT review_id, derived_rating,
       CAST(CASE WHEN derived_rating = 5 THEN 1 WHEN derived_rating IN (1, 2) THEN -1 ELSE 0 END AS INTEGER)
           AS bucket_score
FROM rated
"""


def filter_rated(reviews: DataFrame) -> DataFrame:
    """Reviews that carry stars."""
    return filters.filter_rated(reviews).select("review_id", "app_name", "derived_rating")


FILTER_RATED_SQL = _R + "SELECT review_id, app_name, derived_rating FROM rated WHERE derived_rating IS NOT NULL"


def filter_dated(reviews: DataFrame) -> DataFrame:
    """Reviews that have a review date."""
    return filters.filter_dated(reviews).select("review_id", "app_name", "review_date")


FILTER_DATED_SQL = _R + "SELECT review_id, app_name, review_date FROM rated WHERE review_date IS NOT NULL"


def filter_categorized(apps: DataFrame) -> DataFrame:
    """Listed apps that have a category."""
    return filters.filter_categorized(apps).select("app_name", "category")


FILTER_CATEGORIZED_SQL = with_ctes(APPS_CTE) + "SELECT app_name, category FROM apps WHERE category IS NOT NULL"


def filter_app_type(apps: DataFrame, types=("Free", "Paid")) -> DataFrame:
    """Listed apps whose type is exactly Free or Paid."""
    return filters.filter_app_type(apps, types).select("app_name", "type")


FILTER_APP_TYPE_SQL = with_ctes(APPS_CTE) + "SELECT app_name, type FROM apps WHERE type IN ('Free', 'Paid')"


def nps_tier(reviews: DataFrame) -> DataFrame:
    """Every app's NPS and its tier."""
    t = _app_tally(reviews)
    return t.select("app_name", F.col("reviews").alias("total_reviews"), nps_score().alias("nps_score")) \
        .withColumn("nps_tier", scoring.nps_tier("nps_score"))


NPS_TIER_SQL = _R + f"""
SELECT app_name, {N} AS total_reviews, {NPS} AS nps_score,
       CASE WHEN {NPS} >= 50 THEN '\U0001F31F Excellent' WHEN {NPS} >= 20 THEN '✅ Good'
            WHEN {NPS} >= 0 THEN '⚠️  Needs Work' ELSE '\U0001F6A8 Critical' END AS nps_tier
FROM rated GROUP BY app_name
"""


def trend_label(reviews: DataFrame) -> DataFrame:
    """Each month's NPS, the previous month's and the direction label."""
    m = monthly_nps(reviews)
    w = Window.orderBy("month")
    m = m.select("month", "nps_score", F.lag("nps_score").over(w).alias("prev_month_nps"))
    return m.withColumn("trend", scoring.trend_label("nps_score", "prev_month_nps"))


TREND_LABEL_SQL = _MONTHS + """
, l AS (SELECT month, nps_score, lag(nps_score) OVER (ORDER BY month) AS prev_month_nps FROM mn)
SELECT month, nps_score, prev_month_nps,
       CASE WHEN nps_score > prev_month_nps THEN '\U0001F4C8 Up'
            WHEN nps_score < prev_month_nps THEN '\U0001F4C9 Down' ELSE '➡️  Flat' END AS trend
FROM l
"""


def performance_label(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Every dated month ranked from the best and the worst NPS, and labelled."""
    m = monthly_nps(reviews)
    m = m.select("month", "nps_score",
                 F.rank().over(Window.orderBy(F.desc("nps_score"))).alias("rank_best"),
                 F.rank().over(Window.orderBy(F.asc("nps_score"))).alias("rank_worst"))
    return m.withColumn("performance_label", scoring.performance_label("rank_best", "rank_worst", k))


PERFORMANCE_LABEL_SQL = _MONTHS + """
, rk AS (SELECT month, nps_score, CAST(rank() OVER (ORDER BY nps_score DESC) AS INTEGER) AS rank_best,
                CAST(rank() OVER (ORDER BY nps_score ASC) AS INTEGER) AS rank_worst FROM mn)
SELECT month, nps_score, rank_best, rank_worst,
       CASE WHEN rank_best <= 3 THEN '\U0001F947 Top 3 Month' WHEN rank_worst <= 3 THEN '⚠️  Bottom 3 Month'
            ELSE 'Average' END AS performance_label
FROM rk
"""


def project_columns(reviews: DataFrame) -> DataFrame:
    """Picks columns, expands ``*``, renames one and adds a constant column."""
    picked = reviews.select("review_id", "app_name", "derived_rating")
    return picked.select("*", F.lit("app_reviews").alias("source_table")) \
        .withColumnRenamed("derived_rating", "stars")


PROJECT_COLUMNS_SQL = _R + "SELECT review_id, app_name, derived_rating AS stars, 'app_reviews' AS source_table FROM rated"


def chain_steps(reviews: DataFrame) -> DataFrame:
    """Named steps fed one into the next: bucket, tally per app, score."""
    def bucketed(df):
        return df.withColumn("bucket", scoring.sentiment_bucket("derived_rating"))

    def per_app(df):
        return df.groupBy("app_name").agg(F.count(F.lit(1)).alias("reviews"),
                                          F.count_if(F.col("bucket") == scoring.PROMOTER).alias("promoters"),
                                          F.count_if(F.col("bucket") == scoring.DETRACTOR).alias("detractors"))

    def scored(df):
        return df.withColumn("nps_score", nps_score())

    return reviews.transform(bucketed).transform(per_app).transform(scored)


CHAIN_STEPS_SQL = _R + f"""
SELECT app_name, {N} AS reviews, {P} AS promoters, {D} AS detractors, {NPS} AS nps_score
FROM rated GROUP BY app_name
"""


# Joins and subqueries -------------------------------------------------------------------------

def join_apps_inner(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Reviews of listed apps with the listing's category and type.

    Spark broadcasts the listings when they are small and otherwise sorts
    and merges both sides; AQE splits the partitions of a hot app.
    """
    return reviews.select("review_id", "app_name").join(apps.select("app_name", "category", "type"),
                                                        "app_name", "inner") \
        .select("review_id", "app_name", "category", "type")


JOIN_APPS_INNER_SQL = _RA + """
SELECT r.review_id, r.app_name, a.category, a.type FROM rated r JOIN apps a ON r.app_name = a.app_name
"""


def join_apps_left(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Every review, with its listing's category and type when listed."""
    return reviews.select("review_id", "app_name").join(apps.select("app_name", "category", "type"),
                                                        "app_name", "left") \
        .select("review_id", "app_name", "category", "type")


JOIN_APPS_LEFT_SQL = _RA + """
SELECT r.review_id, r.app_name, a.category, a.type FROM rated r LEFT JOIN apps a ON r.app_name = a.app_name
"""


def scalar_subqueries(raw_reviews: DataFrame, catalog: DataFrame, import_lines: DataFrame,
                      releases: DataFrame) -> DataFrame:
    """One row: row counts of the four source tables, side by side.

    Each count is an uncorrelated scalar subquery; no table is joined.
    """
    def count_of(df):
        return df.agg(F.count(F.lit(1))).scalar()

    return raw_reviews.agg(F.count(F.lit(1)).alias("review_rows")).select(
        "review_rows", count_of(catalog).alias("catalog_rows"),
        count_of(import_lines).alias("import_lines"), count_of(releases).alias("release_rows"))


SCALAR_SUBQUERIES_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM app_reviews) AS review_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM app_catalog) AS catalog_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM review_import_rows) AS import_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM app_releases) AS release_rows
"""


# Aggregations -----------------------------------------------------------------------------------

def count_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Per app name, raw rows as loaded and rows with a review id."""
    return raw_reviews.groupBy("app_name").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count("review_id").alias("review_ids"))


COUNT_REVIEWS_SQL = """
SELECT app_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(review_id) AS BIGINT) AS review_ids
FROM app_reviews GROUP BY app_name
"""


def bucket_counts(reviews: DataFrame) -> DataFrame:
    """Per app, the count of each bucket."""
    return _app_tally(reviews).select("app_name", "promoters", "passives", "detractors")


BUCKET_COUNTS_SQL = _R + f"SELECT app_name, {P} AS promoters, {PAS} AS passives, {D} AS detractors FROM rated GROUP BY app_name"


def bucket_shares(reviews: DataFrame) -> DataFrame:
    """Per app, each bucket's percentage to one decimal."""
    return _app_tally(reviews).select("app_name", pct("promoters").alias("pct_promoters"),
                                      pct("passives").alias("pct_passives"),
                                      pct("detractors").alias("pct_detractors"))


BUCKET_SHARES_SQL = _R + f"""
SELECT app_name, {share("derived_rating = 5")} AS pct_promoters, {share("derived_rating IN (3, 4)")} AS pct_passives,
       {share("derived_rating IN (1, 2)")} AS pct_detractors
FROM rated GROUP BY app_name
"""


def nps_by(reviews: DataFrame) -> DataFrame:
    """NPS per app and review year (undated reviews form a NULL year)."""
    t = tally(reviews.withColumn("year", periods.year_part("review_date")), ["app_name", "year"])
    return t.select("app_name", "year", "reviews", nps_score().alias("nps_score"))


NPS_BY_SQL = _R + f"""
SELECT app_name, strftime(review_date, '%Y') AS year, {N} AS reviews, {NPS} AS nps_score
FROM rated GROUP BY 1, 2
"""


def mean_scores(reviews: DataFrame) -> DataFrame:
    """Per app, mean polarity (3 decimals, NULLs skipped) and mean stars (2 decimals)."""
    return _app_tally(reviews).select("app_name", avg_polarity().alias("avg_polarity"),
                                      avg_stars().alias("avg_rating"))


MEAN_SCORES_SQL = _R + f"""
SELECT app_name, {AVG_POLARITY} AS avg_polarity,
       round(CAST(sum(derived_rating) AS DOUBLE) / count(*), 2) + 0e0 AS avg_rating
FROM rated GROUP BY app_name
"""


def count_distinct(reviews: DataFrame) -> DataFrame:
    """Per month, the exact number of distinct reviewed apps."""
    return (dated(reviews).groupBy(periods.month_key("review_date").alias("month"))
            .agg(F.count_distinct("app_name").alias("distinct_apps")))


COUNT_DISTINCT_SQL = _R + """
SELECT strftime(review_date, '%Y-%m') AS month, CAST(count(DISTINCT app_name) AS BIGINT) AS distinct_apps
FROM rated WHERE review_date IS NOT NULL GROUP BY 1
"""


def date_bounds(reviews: DataFrame) -> DataFrame:
    """One row: the earliest and latest review date."""
    return reviews.agg(F.min("review_date").alias("earliest_review"), F.max("review_date").alias("latest_review"))


DATE_BOUNDS_SQL = _R + "SELECT min(review_date) AS earliest_review, max(review_date) AS latest_review FROM rated"


def group_by_keys(reviews: DataFrame) -> DataFrame:
    """Reviews grouped by an expression (the year) under an alias and by a column (stars)."""
    return reviews.groupBy(F.year("review_date").alias("year"), "derived_rating") \
        .agg(F.count(F.lit(1)).alias("reviews"))


GROUP_BY_KEYS_SQL = _R + f"""
SELECT CAST(year(review_date) AS INTEGER) AS year, derived_rating, {N} AS reviews FROM rated GROUP BY 1, 2
"""


def min_volume(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Apps with at least ``min_reviews`` reviews (inclusive bound)."""
    return with_min_volume(_app_tally(reviews), min_reviews).select("app_name", "reviews")


MIN_VOLUME_SQL = _R + f"SELECT app_name, {N} AS reviews FROM rated GROUP BY app_name HAVING count(*) >= 50"


def mean_of_group_scores(reviews: DataFrame) -> DataFrame:
    """Per app, the unweighted mean of its rounded monthly NPS scores."""
    t = tally(dated(reviews).withColumn("month", periods.month_key("review_date")), ["app_name", "month"])
    monthly = t.select("app_name", nps_score().alias("nps_score"))
    return monthly.groupBy("app_name").agg(F.count(F.lit(1)).alias("months"),
                                           numbers.mean_of_rounded("nps_score").alias("avg_monthly_nps"))


MEAN_OF_GROUP_SCORES_SQL = _R + f"""
, am AS (
    SELECT app_name, strftime(review_date, '%Y-%m') AS month, {NPS} AS nps_score
    FROM rated WHERE review_date IS NOT NULL GROUP BY 1, 2
)
SELECT app_name, CAST(count(*) AS BIGINT) AS months,
       round(CAST(sum(CAST(round(nps_score * 10) AS BIGINT)) AS DOUBLE) / count(*)) / 10 + 0e0 AS avg_monthly_nps
FROM am GROUP BY app_name
"""


# Windows ------------------------------------------------------------------------------------------

def lag_score(reviews: DataFrame) -> DataFrame:
    """Each month's NPS next to the previous month's (NULL for the first)."""
    m = monthly_nps(reviews)
    return m.select("month", "nps_score", F.lag("nps_score").over(Window.orderBy("month")).alias("prev_nps"))


LAG_SCORE_SQL = _MONTHS + "SELECT month, nps_score, lag(nps_score) OVER (ORDER BY month) AS prev_nps FROM mn"


def score_delta(reviews: DataFrame) -> DataFrame:
    """Each month's NPS minus the previous month's, rounded again."""
    m = monthly_nps(reviews)
    prev = F.lag("nps_score").over(Window.orderBy("month"))
    return m.select("month", "nps_score", F.round(F.col("nps_score") - prev, 1).alias("nps_delta"))


SCORE_DELTA_SQL = _MONTHS + """
SELECT month, nps_score, round(nps_score - lag(nps_score) OVER (ORDER BY month), 1) + 0e0 AS nps_delta FROM mn
"""


def _app_nps(reviews: DataFrame) -> DataFrame:
    return _app_tally(reviews).select("app_name", nps_score().alias("nps_score"))


def rank_best(reviews: DataFrame) -> DataFrame:
    """Every app ranked from the highest NPS; ties share a rank and leave gaps."""
    return score_rank(_app_nps(reviews), descending=True)


RANK_BEST_SQL = _R + f"""
, s AS (SELECT app_name, {NPS} AS nps_score FROM rated GROUP BY app_name)
SELECT app_name, nps_score, rank() OVER (ORDER BY nps_score DESC) AS rank FROM s
"""


def rank_worst(reviews: DataFrame) -> DataFrame:
    """Every app ranked from the lowest NPS."""
    return score_rank(_app_nps(reviews), descending=False)


RANK_WORST_SQL = _R + f"""
, s AS (SELECT app_name, {NPS} AS nps_score FROM rated GROUP BY app_name)
SELECT app_name, nps_score, rank() OVER (ORDER BY nps_score ASC) AS rank FROM s
"""


# Sorts, limits and top-k ---------------------------------------------------------------------------

def sort_by_key(reviews: DataFrame) -> DataFrame:
    """Monthly volume and NPS in month order."""
    return monthly_nps(reviews).orderBy("month")


SORT_BY_KEY_SQL = _MONTHS + "SELECT month, reviews, nps_score FROM mn ORDER BY month"


def sort_by_keys(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Reviews of listed apps per category and quarter, by category (NULL first) then quarter.

    Reviews are counted per app and quarter before the catalog join, so the
    join sees one row per app-quarter.
    """
    per_app = (dated(reviews).groupBy("app_name", periods.quarter_key("review_date").alias("quarter"))
               .agg(F.count(F.lit(1)).alias("reviews")))
    joined = per_app.join(apps.select("app_name", "category"), "app_name", "inner")
    return (joined.groupBy("category", "quarter").agg(F.sum("reviews").alias("reviews"))
            .orderBy(F.asc_nulls_first("category"), "quarter"))


SORT_BY_KEYS_SQL = _RA + """
SELECT a.category, strftime(r.review_date, '%Y') || '-Q' || CAST(quarter(r.review_date) AS VARCHAR) AS quarter,
       CAST(count(*) AS BIGINT) AS reviews
FROM rated r JOIN apps a ON r.app_name = a.app_name WHERE r.review_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def top_k(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with the highest NPS (ties cut by name)."""
    t = _app_tally(reviews).select("app_name", "reviews", nps_score().alias("nps_score"))
    return topk.top_k(t, k, "nps_score")


TOP_K_SQL = _R + f"""
SELECT app_name, {N} AS reviews, {NPS} AS nps_score FROM rated GROUP BY app_name
ORDER BY nps_score DESC NULLS LAST, app_name ASC NULLS LAST LIMIT 10
"""


def bottom_k(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with the lowest NPS (ties cut by name)."""
    t = _app_tally(reviews).select("app_name", "reviews", nps_score().alias("nps_score"))
    return topk.bottom_k(t, k, "nps_score")


BOTTOM_K_SQL = _R + f"""
SELECT app_name, {N} AS reviews, {NPS} AS nps_score FROM rated GROUP BY app_name
ORDER BY nps_score ASC NULLS LAST, app_name ASC NULLS LAST LIMIT 10
"""


# Set operations -------------------------------------------------------------------------------------

def union_all(catalog: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Rows per app name in each source table, appended by position (repeats kept)."""
    a = catalog.groupBy("app_name").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("apps").alias("tbl"), "app_name", "rows")
    r = raw_reviews.groupBy("app_name").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("reviews").alias("tbl"), "app_name", "rows")
    return a.union(r)


UNION_ALL_SQL = """
SELECT 'apps' AS tbl, app_name, CAST(count(*) AS BIGINT) AS rows FROM app_catalog GROUP BY app_name
UNION ALL
SELECT 'reviews', app_name, CAST(count(*) AS BIGINT) FROM app_reviews GROUP BY app_name
"""


# Scalar functions -----------------------------------------------------------------------------------

def month_key(reviews: DataFrame) -> DataFrame:
    """Each review's date and its 'yyyy-MM' month."""
    return reviews.select("review_id", "review_date", periods.month_key("review_date").alias("month"))


MONTH_KEY_SQL = _R + "SELECT review_id, review_date, strftime(review_date, '%Y-%m') AS month FROM rated"


def date_parts(reviews: DataFrame) -> DataFrame:
    """Each review's four-digit year and zero-padded month, as text."""
    return reviews.select("review_id", periods.year_part("review_date").alias("year"),
                          periods.month_part("review_date").alias("month_number"))


DATE_PARTS_SQL = _R + """
SELECT review_id, strftime(review_date, '%Y') AS year, strftime(review_date, '%m') AS month_number FROM rated
"""


def quarter_key(reviews: DataFrame) -> DataFrame:
    """Each review's calendar quarter, such as '2017-Q3'."""
    return reviews.select("review_id", periods.quarter_key("review_date").alias("quarter"))


QUARTER_KEY_SQL = _R + """
SELECT review_id, strftime(review_date, '%Y') || '-Q' || CAST(quarter(review_date) AS VARCHAR) AS quarter FROM rated
"""


def truncate_date(reviews: DataFrame) -> DataFrame:
    """Each review's first day of month and of quarter."""
    return reviews.select("review_id", periods.truncate_date("review_date", "month").alias("month_start"),
                          periods.truncate_date("review_date", "quarter").alias("quarter_start"))


TRUNCATE_DATE_SQL = _R + """
SELECT review_id, CAST(date_trunc('month', review_date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', review_date) AS DATE) AS quarter_start
FROM rated
"""


def round_score(reviews: DataFrame) -> DataFrame:
    """Per app, the promoter share rounded to 1, 2 and 3 decimals (halves away from zero)."""
    t = _app_tally(reviews)
    raw = numbers.percent_of("promoters", "reviews")
    return t.select("app_name", *[numbers.round_score(raw, p).alias(f"pct_promoters_{p}") for p in (1, 2, 3)])


def _sql_round(expr: str, places: int) -> str:
    # Round the shortest decimal spelling of the double, as Spark does.
    return f"(CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE) + 0e0)"


ROUND_SCORE_SQL = _R + f"""
SELECT app_name, {', '.join(_sql_round('100e0 * count_if(derived_rating = 5) / count(*)', p) + f' AS pct_promoters_{p}'
                            for p in (1, 2, 3))}
FROM rated GROUP BY app_name
"""


def format_percent(reviews: DataFrame) -> DataFrame:
    """Per app, the promoter share as text such as '61.0%'."""
    return _app_tally(reviews).select("app_name", numbers.format_percent(pct("promoters")).alias("pct_promoters"))


FORMAT_PERCENT_SQL = _R + f"""
SELECT app_name, CAST({share("derived_rating = 5")} AS VARCHAR) || '%' AS pct_promoters FROM rated GROUP BY app_name
"""


def percent_of(reviews: DataFrame) -> DataFrame:
    """Per app, promoters as an unrounded percentage of reviews."""
    return _app_tally(reviews).select("app_name", "promoters", "reviews",
                                      numbers.percent_of("promoters", "reviews").alias("pct_promoters"))


PERCENT_OF_SQL = _R + f"""
SELECT app_name, {P} AS promoters, {N} AS reviews, 100e0 * count_if(derived_rating = 5) / count(*) AS pct_promoters
FROM rated GROUP BY app_name
"""
