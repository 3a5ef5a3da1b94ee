"""Repair of review app names that miss the catalog by case or white space only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reviewpulse import schema
from reviewpulse.plans.loading import stored_reviews
from reviewpulse.plans.sql_common import RATED_CTE, with_ctes
from reviewpulse.sources.store import ReviewStore


def name_key(name: str = "app_name") -> Column:
    """The name in lower case, with single spaces inside and none at its ends.

    Spaces, tabs, line breaks and no-break spaces count as white space.
    """
    return F.lower(F.trim(F.regexp_replace(F.col(name), r"[ \t\r\n\x{00A0}]+", " ")))


def stray_names(raw_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review app names that the catalog lacks, with the catalog names alike to them.

    ``catalog_name`` is set only where exactly one catalog name is alike.
    """
    listed = catalog.select("app_name").distinct()
    alike = (listed.groupBy(name_key().alias("name_key")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("app_name").alias("catalog_name")).where(F.col("name_key") != ""))
    strays = (raw_reviews.select("app_name").where(F.col("app_name").isNotNull()).distinct()
              .join(listed, "app_name", "left_anti"))
    return (strays.withColumn("name_key", name_key()).join(alike, "name_key", "left")
            .select("app_name", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("catalog_name")).alias("catalog_name")))


def app_name_repair_run(store: ReviewStore, raw_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store all reviews as ``repaired_reviews`` under their catalog names; report every stray name.

    ``app_name_given`` keeps the name as it came.  Names with no or several
    candidates stay as they are.
    """
    strays = store.publish("stray_app_names", store.write_files(stray_names(raw_reviews, catalog), "stray_app_names"))
    fixes = strays.where(F.col("catalog_name").isNotNull()).select(
        F.col("app_name").alias("app_name_given"), "catalog_name")
    repaired = (stored_reviews(raw_reviews).withColumnRenamed("app_name", "app_name_given")
                .join(fixes, "app_name_given", "left")
                .withColumn("app_name", F.coalesce("catalog_name", "app_name_given"))
                .select(*schema.STORED_REVIEW_COLUMNS, "app_name_given"))
    stored = store.publish("repaired_reviews", store.write_files(repaired, "repaired_reviews"))
    carried = stored.groupBy(F.col("app_name_given").alias("app_name")).agg(F.count(F.lit(1)).alias("reviews"))
    return carried.join(strays, "app_name").select("app_name", "reviews", "candidates", "catalog_name")


_KEY = r"lower(trim(regexp_replace(app_name, '[ \t\r\n\x{00A0}]+', ' ', 'g')))"

APP_NAME_REPAIR_RUN_SQL = with_ctes(RATED_CTE, f"""
listed AS (SELECT DISTINCT app_name, {_KEY} AS k FROM app_catalog),
strays AS (
    SELECT app_name, {_KEY} AS k, CAST(count(*) AS BIGINT) AS reviews FROM rated
    WHERE app_name IS NOT NULL AND app_name NOT IN (SELECT app_name FROM listed) GROUP BY app_name
)""") + """
SELECT s.app_name, reviews, CAST(count(l.app_name) AS BIGINT) AS candidates,
       CASE WHEN count(l.app_name) = 1 THEN min(l.app_name) END AS catalog_name
FROM strays s LEFT JOIN listed l ON l.k = s.k AND s.k <> '' GROUP BY ALL
"""
