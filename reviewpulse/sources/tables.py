"""Readers for the source tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse import schema


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema (no inference)."""
    return spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw review rows, every version and copy included."""
    return read_table(spark, source_dir, "app_reviews")


def read_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw catalog listings, repeated listings included."""
    return read_table(spark, source_dir, "app_catalog")


def read_import_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw uploaded review lines, all fields text."""
    return read_table(spark, source_dir, "review_import_rows")


def read_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release log of catalog apps."""
    return read_table(spark, source_dir, "app_releases")


def read_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user behind each review."""
    return read_table(spark, source_dir, "review_authors")


def read_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installations of apps by users."""
    return read_table(spark, source_dir, "app_installs")
