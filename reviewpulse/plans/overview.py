"""Size and span of the data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reviewpulse.plans.sql_common import RATED_CTE, with_ctes


def dataset_snapshot(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: reviews, reviewed apps, catalog categories, first and last review date.

    Categories are counted over every catalog row; the catalog count is a
    scalar subquery next to the review aggregate, not a join.
    """
    categories = catalog.agg(F.count_distinct("category")).scalar()
    return reviews.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_distinct("app_name").alias("unique_apps"),
        F.min("review_date").alias("earliest_review"),
        F.max("review_date").alias("latest_review"),
    ).select("total_reviews", "unique_apps", categories.alias("unique_categories"),
             "earliest_review", "latest_review")


DATASET_SNAPSHOT_SQL = with_ctes(RATED_CTE) + """
SELECT CAST(count(*) AS BIGINT) AS total_reviews, CAST(count(DISTINCT app_name) AS BIGINT) AS unique_apps,
       (SELECT CAST(count(DISTINCT category) AS BIGINT) FROM app_catalog) AS unique_categories,
       min(review_date) AS earliest_review, max(review_date) AS latest_review
FROM rated
"""


def table_row_counts(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Row count of the catalog and review tables as loaded, repeats included."""
    apps = catalog.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("apps").alias("tbl"), "rows")
    revs = reviews.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("reviews").alias("tbl"), "rows")
    return apps.union(revs)


TABLE_ROW_COUNTS_SQL = """
SELECT 'apps' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM app_catalog
UNION ALL
SELECT 'reviews', CAST(count(*) AS BIGINT) FROM app_reviews
"""
