"""Latest-version selection for reviews and catalog listings.

Both use ``row_number() = 1`` over a key window.  Catalyst turns that filter
into a partial ``WindowGroupLimit`` before the shuffle, so a key repeated a
huge number of times (exact copies, re-sent reviews, repeated listings) is
cut to one row per map task before it is exchanged, and only the columns a
report needs are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import scoring


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per ``keys``: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_reviews(raw: DataFrame) -> DataFrame:
    """One row per review_id: the version with the latest ``loaded_at``.

    Rows equal in review_id and loaded_at are copies, so any of them will do.
    """
    return keep_first(raw, ["review_id"], [F.col("loaded_at").desc()])


def rated_reviews(raw: DataFrame, missing: int | None = 1) -> DataFrame:
    """Latest reviews with NaN polarity made NULL and the derived stars."""
    latest = latest_reviews(raw)
    return (latest
            .withColumn("sentiment_polarity", scoring.clean_polarity("sentiment_polarity"))
            .withColumn("derived_rating", scoring.derive_rating("sentiment_polarity", missing)))


# Columns that pick one listing per app, in order: the most ratings (NULL
# lowest), then the least category, then the least type (NULLs last); the
# remaining columns only make the pick deterministic.
LISTING_ORDER = [
    ("reviews_count", "desc"), ("category", "asc"), ("type", "asc"),
    ("last_updated", "desc"), ("rating", "desc"), ("installs", "asc"), ("price", "asc"),
    ("content_rating", "asc"), ("genres", "asc"), ("current_version", "asc"), ("android_ver", "asc"),
]


def listing_order() -> list:
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in LISTING_ORDER]


def current_listings(catalog: DataFrame) -> DataFrame:
    """One catalog row per exact app_name (names are not trimmed or folded)."""
    return keep_first(catalog.where(F.col("app_name").isNotNull()), ["app_name"], listing_order())
