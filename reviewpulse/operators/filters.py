"""Row filters shared by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def filter_rated(df: DataFrame, stars: str = "derived_rating") -> DataFrame:
    """Rows that carry stars (only drops rows when stars may be NULL)."""
    return df.where(F.col(stars).isNotNull())


def filter_dated(df: DataFrame, date: str = "review_date") -> DataFrame:
    """Rows that have a review date."""
    return df.where(F.col(date).isNotNull())


def filter_categorized(df: DataFrame, category: str = "category") -> DataFrame:
    """Rows whose app has a category."""
    return df.where(F.col(category).isNotNull())


def filter_app_type(df: DataFrame, types=("Free", "Paid"), column: str = "type") -> DataFrame:
    """Rows whose app type is exactly one of ``types`` (case counts; NULL drops)."""
    return df.where(F.col(column).isin(*types))
