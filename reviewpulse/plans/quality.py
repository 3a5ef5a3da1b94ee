"""Data-quality audits: keys, references, domains and load anomalies.

The store does not enforce keys or references, so these reports list what
would break them.  Each is a single aggregation or anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.plans.sql_common import RATED_CTE, with_ctes

# Documented domains of the categorical columns.
APP_TYPES = ("Free", "Paid")
SENTIMENT_LABELS = ("Positive", "Negative", "Neutral")


def check_primary_keys(catalog: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Key values that break uniqueness: repeated or NULL app names in the
    catalog, repeated or NULL review ids in the raw reviews."""
    def offenders(df: DataFrame, key: str, tbl: str) -> DataFrame:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return (counted.where((F.col("n") > 1) | F.col(key).isNull())
                .select(F.lit(tbl).alias("tbl"), F.col(key).cast("string").alias("key"), "n"))
    return offenders(catalog, "app_name", "apps").union(offenders(raw_reviews, "review_id", "reviews"))


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'apps' AS tbl, app_name AS key, CAST(count(*) AS BIGINT) AS n FROM app_catalog
GROUP BY app_name HAVING count(*) > 1 OR app_name IS NULL
UNION ALL
SELECT 'reviews', CAST(review_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM app_reviews
GROUP BY review_id HAVING count(*) > 1 OR review_id IS NULL
"""


def check_not_null(reviews: DataFrame) -> DataFrame:
    """Reviews with no app name (an empty or blank name is not NULL)."""
    return reviews.where(F.col("app_name").isNull()).select("review_id", "loaded_at")


CHECK_NOT_NULL_SQL = with_ctes(RATED_CTE) + """
SELECT review_id, loaded_at FROM rated WHERE app_name IS NULL
"""


def check_foreign_key(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews naming an app that no catalog row has (exact match)."""
    names = catalog.select("app_name").where(F.col("app_name").isNotNull())
    return (reviews.where(F.col("app_name").isNotNull())
            .join(names, "app_name", "left_anti")
            .select("review_id", "app_name"))


CHECK_FOREIGN_KEY_SQL = with_ctes(RATED_CTE) + """
SELECT review_id, app_name FROM rated r
WHERE app_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_catalog a WHERE a.app_name = r.app_name)
"""


def check_domains(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count non-NULL values outside the documented domains, one row per rule."""
    t = F.col("type")
    type_rule = catalog.agg(F.count_if(t.isNotNull() & ~t.isin(*APP_TYPES)).alias("type"))
    s, p, q = F.col("sentiment"), F.col("sentiment_polarity"), F.col("sentiment_subjectivity")
    review_rules = reviews.agg(
        F.count_if(s.isNotNull() & ~s.isin(*SENTIMENT_LABELS)).alias("sentiment"),
        F.count_if(p.isNotNull() & (F.isnan(p) | (p < -1) | (p > 1))).alias("polarity"),
        F.count_if(q.isNotNull() & (F.isnan(q) | (q < 0) | (q > 1))).alias("subjectivity"),
    )
    # Two single-row aggregates, each unpivoted and appended: one pass per table.
    types = type_rule.unpivot([], ["type"], "rule", "violations")
    review_long = review_rules.unpivot([], ["sentiment", "polarity", "subjectivity"], "rule", "violations")
    return types.unionByName(review_long)


CHECK_DOMAINS_SQL = """
WITH latest AS (
    SELECT * FROM app_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT 'type' AS rule, CAST(count_if(type IS NOT NULL AND type NOT IN ('Free', 'Paid')) AS BIGINT) AS violations
FROM app_catalog
UNION ALL
SELECT 'sentiment', CAST(count_if(sentiment IS NOT NULL AND sentiment NOT IN ('Positive', 'Negative', 'Neutral')) AS BIGINT) FROM latest
UNION ALL
SELECT 'polarity', CAST(count_if(sentiment_polarity IS NOT NULL AND ((lower(CAST(sentiment_polarity AS VARCHAR)) LIKE '%nan')
       OR sentiment_polarity < -1 OR sentiment_polarity > 1)) AS BIGINT) FROM latest
UNION ALL
SELECT 'subjectivity', CAST(count_if(sentiment_subjectivity IS NOT NULL AND ((lower(CAST(sentiment_subjectivity AS VARCHAR)) LIKE '%nan')
       OR sentiment_subjectivity < 0 OR sentiment_subjectivity > 1)) AS BIGINT) FROM latest
"""


def label_polarity_mismatch(reviews: DataFrame) -> DataFrame:
    """Per normalised label, scored reviews whose label contradicts the polarity sign."""
    p = F.col("sentiment_polarity")
    scored = reviews.where(p.isNotNull() & F.col("sentiment").isNotNull())
    labelled = scored.withColumn("label", F.lower(F.trim("sentiment")))
    lab = F.col("label")
    mismatch = ((lab == "positive") & (p <= 0)) | ((lab == "negative") & (p >= 0)) | \
        ((lab == "neutral") & (p != 0)) | ~lab.isin("positive", "negative", "neutral")
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.count_if(mismatch).alias("mismatched"))


LABEL_POLARITY_MISMATCH_SQL = with_ctes(RATED_CTE) + """
, l AS (SELECT lower(trim(sentiment)) AS label, sentiment_polarity AS p FROM rated
        WHERE sentiment_polarity IS NOT NULL AND sentiment IS NOT NULL)
SELECT label, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count_if((label = 'positive' AND p <= 0) OR (label = 'negative' AND p >= 0)
            OR (label = 'neutral' AND p <> 0) OR label NOT IN ('positive', 'negative', 'neutral')) AS BIGINT) AS mismatched
FROM l GROUP BY label
"""


def duplicate_review_report(raw_reviews: DataFrame) -> DataFrame:
    """Per app name (NULL is one group): rows, exact repeated rows beyond the
    first, and review ids sent more than once with changes.

    Rows equal in review_id and loaded_at are copies of one another, so
    whole-row equality is decided on those two keys (plus the app name the
    row is grouped under) without hashing review texts.  Three aggregations
    with partial combining at each step; a hot copy group collapses map-side.
    """
    copies = raw_reviews.groupBy("app_name", "review_id", "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    per_review = (copies.groupBy("app_name", "review_id")
                  .agg(F.sum("c").alias("rows"), F.sum(F.col("c") - 1).alias("repeated"),
                       F.count_distinct("loaded_at").alias("versions")))
    per_app = (per_review.groupBy("app_name")
               .agg(F.sum("rows").alias("rows"), F.sum("repeated").alias("repeated_rows"),
                    F.count_if(F.col("versions") >= 2).alias("resent_reviews")))
    return per_app.where((F.col("repeated_rows") > 0) | (F.col("resent_reviews") > 0))


DUPLICATE_REVIEW_REPORT_SQL = """
WITH c AS (SELECT app_name, review_id, loaded_at, count(*) AS c FROM app_reviews GROUP BY ALL),
pr AS (SELECT app_name, review_id, sum(c) AS rows, sum(c - 1) AS repeated,
              count(DISTINCT loaded_at) AS versions FROM c GROUP BY ALL),
pa AS (SELECT app_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(repeated) AS BIGINT) AS repeated_rows,
              CAST(count_if(versions >= 2) AS BIGINT) AS resent_reviews FROM pr GROUP BY app_name)
SELECT * FROM pa WHERE repeated_rows > 0 OR resent_reviews > 0
"""


def catalog_listing_history(catalog: DataFrame) -> DataFrame:
    """For app names listed two or more times: how the listings differ."""
    r = F.col("rating")
    g = catalog.where(F.col("app_name").isNotNull()).groupBy("app_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("reviews_count").alias("min_reviews_count"),
        F.max("reviews_count").alias("max_reviews_count"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct(F.when(~F.isnan(r), r)).alias("ratings"),
    )
    return g.where(F.col("listings") >= 2)


CATALOG_LISTING_HISTORY_SQL = """
SELECT app_name, CAST(count(*) AS BIGINT) AS listings, min(reviews_count) AS min_reviews_count,
       max(reviews_count) AS max_reviews_count, CAST(count(DISTINCT category) AS BIGINT) AS categories,
       CAST(count(DISTINCT CASE WHEN lower(CAST(rating AS VARCHAR)) NOT LIKE '%nan' THEN rating END) AS BIGINT) AS ratings
FROM app_catalog WHERE app_name IS NOT NULL GROUP BY app_name HAVING count(*) >= 2
"""
