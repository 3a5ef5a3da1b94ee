"""Words of review texts: NPS of chosen keywords, and the words of complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, text
from reviewpulse.operators.tally import nps_score, tally
from reviewpulse.plans.sql_common import NPS, RATED_CTE, with_ctes
from reviewpulse.session import computed_once

# Default topics to watch in review texts.
DEFAULT_KEYWORDS = ("ads", "update", "battery", "login", "support", "refund", "crashes")

PARTS = 64
"""Parts of an app's reviews whose words are counted apart first."""
TASK_REVIEWS = 200_000
"""Reviews whose words one task counts, about."""


def keyword_nps(reviews: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per keyword with at least one mention: reviews mentioning it and their NPS.

    A review counts once for every keyword it holds as a whole word, ignoring
    case.  The whole text is searched once for all keywords; each review
    expands to at most ``len(keywords)`` rows before a partial aggregation.
    """
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    hits = F.array_intersect(text.words_mentioned("translated_review", keywords), wanted)
    exploded = reviews.select("derived_rating", "sentiment_polarity", F.explode(hits).alias("keyword"))
    t = tally(exploded, ["keyword"])
    return t.select("keyword", "reviews", nps_score().alias("nps_score"))


def keyword_nps_sql(keywords=DEFAULT_KEYWORDS) -> str:
    """DuckDB reference SQL for ``keyword_nps``."""
    values = ", ".join(f"('{k}')" for k in keywords)
    return with_ctes(RATED_CTE) + f"""
, k(keyword) AS (VALUES {values})
, m AS (
    SELECT k.keyword, r.derived_rating FROM rated r
    JOIN k ON regexp_matches(r.translated_review, '(?i)(^|[^\\p{{L}}\\p{{Nd}}])' || k.keyword || '([^\\p{{L}}\\p{{Nd}}]|$)')
)
SELECT keyword, CAST(count(*) AS BIGINT) AS reviews, {NPS} AS nps_score FROM m GROUP BY keyword
"""


KEYWORD_NPS_SQL = keyword_nps_sql()


def complaint_terms(reviews: DataFrame, k: int = 10, min_reviews: int = 100) -> DataFrame:
    """The words that set each app's detractor reviews apart from its others.

    ``lift`` is the share of detractor reviews holding a word minus that of
    the other reviews, in points.  Every word of the whole text counts once
    per review.  Per app with at least ``min_reviews`` texts of both kinds, the
    words with a positive lift and one of the ``k`` best ranks are returned,
    ties included.  Only words of such apps are counted, and they are counted before
    they are ranked: each task ranks the words it has counted and passes on its best.
    """
    with_text = reviews.where(F.col("app_name").isNotNull() & F.col("translated_review").isNotNull())
    bad = F.col("derived_rating").isin(1, 2)
    counts = [F.count_if(bad), F.count_if(~bad)]
    totals = computed_once(with_text.groupBy("app_name").agg(counts[0].alias("d_all"), counts[1].alias("o_all"))
                           .where((F.col("d_all") + F.col("o_all") >= min_reviews) & (F.col("d_all") > 0) & (F.col("o_all") > 0)))
    words = F.array_distinct(F.transform(
        F.regexp_extract_all("translated_review", F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda w: F.lower(w)))
    # Tasks grow in number and not in size, and a popular app is dealt to as many as it has parts.
    tasks = max(int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                (totals.agg(F.sum(F.col("d_all") + F.col("o_all"))).first()[0] or 0) // TASK_REVIEWS)
    part = F.pmod(F.xxhash64("review_id"), F.lit(PARTS)).cast("int")
    per_word = (with_text.withColumn("part", part).repartition(tasks, "app_name", "part")
                .join(totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["app_name", "part"])
                .select("app_name", "d_all", "o_all", "derived_rating", F.explode(words).alias("term"))
                .groupBy("app_name", "term", "d_all", "o_all")
                .agg(counts[0].alias("detractor_reviews"), counts[1].alias("other_reviews")))
    gap = (F.col("detractor_reviews") * F.col("o_all") - F.col("other_reviews") * F.col("d_all"))
    scored = per_word.withColumn("lift", numbers.share(gap, F.col("d_all") * F.col("o_all"))).where(F.col("lift") > 0)
    best_first = Window.partitionBy("app_name").orderBy(F.desc("lift"))
    return (scored.withColumn("rank", F.rank().over(best_first)).where(F.col("rank") <= k)
            .select("app_name", "term", "rank", "detractor_reviews", "other_reviews", "lift"))


COMPLAINT_TERMS_SQL = with_ctes(RATED_CTE, r"""
r AS (
    SELECT review_id, app_name, derived_rating <= 2 AS bad, translated_review AS body
    FROM rated WHERE app_name IS NOT NULL AND translated_review IS NOT NULL
),
t AS (
    SELECT app_name, count_if(bad) AS d_all, count_if(NOT bad) AS o_all FROM r GROUP BY app_name
    HAVING count(*) >= 100 AND count_if(bad) > 0 AND count_if(NOT bad) > 0
),
w AS (
    SELECT DISTINCT review_id, app_name, bad, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+'))) AS term FROM r
),
c AS (SELECT app_name, term, count_if(bad) AS d, count_if(NOT bad) AS o FROM w GROUP BY ALL),
s AS (
    SELECT app_name, term, d, o, round(100e0 * (d * o_all - o * d_all) / (d_all * o_all), 1) AS lift
    FROM c JOIN t USING (app_name)
)""") + """
SELECT app_name, term, CAST(rank() OVER (PARTITION BY app_name ORDER BY lift DESC) AS INTEGER) AS rank,
       CAST(d AS BIGINT) AS detractor_reviews, CAST(o AS BIGINT) AS other_reviews, lift
FROM s QUALIFY lift > 0 AND rank() OVER (PARTITION BY app_name ORDER BY lift DESC) <= 10
"""
