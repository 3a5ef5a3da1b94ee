"""The review store: catalog and review tables kept as Parquet under a root.

Each write lands in a new version folder ``<root>/<table>/<version>`` and the
table name in the Spark catalog is then pointed at it (an external table).
Replacing a table therefore never deletes data another reader may still be
scanning, a failed write leaves the published table untouched, and running a
load again simply publishes a newer version.  Old versions are left for the
operator's retention policy.

Layout for lookups: reviews are partitioned by ``review_month`` and sorted
inside each file by app, stars and id, so Parquet min/max statistics skip
files for app or star filters and month filters prune whole folders.  Rows
are range-partitioned on (month, app, stars, review_id) before the write, so
a month or app holding a third of all rows is split across many tasks
instead of landing in one.  The catalog is sorted by category.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewpulse import schema
from reviewpulse.functions import periods
from reviewpulse.session import warehouse_root

DEFAULT_DATABASE = "review_store"

# The folder name Spark gives the partition of NULL keys.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_version() -> str:
    """A unique, time-ordered folder name for one write."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class ReviewStore:
    """Versioned catalog and review tables registered in a Spark database."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str = DEFAULT_DATABASE, partitions: int | None = None):
        self.spark = spark
        self.root = (root or f"{warehouse_root(spark)}/{database}").rstrip("/")
        self.database = database
        self.partitions = partitions
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    # -- names and locations ------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}/{new_version()}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    # -- writers ---------------------------------------------------------------
    def write_files(self, df: DataFrame, table: str, partition_by: str | None = None) -> str:
        """Write a new version folder and return its path (not yet published)."""
        path = self.location(table)
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(path)
        return path

    def drop(self, table: str) -> None:
        """Unregister a table; its files stay (external table)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def publish(self, table: str, path: str, partitioned: bool = False) -> DataFrame:
        """Point the table name at a written version folder."""
        self.drop(table)
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")
        if partitioned:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")
        return self.table(table)

    def replace_partitions(self, table: str, rows: DataFrame, key: str, touched: DataFrame) -> None:
        """Give the partitions named in ``touched`` the content of ``rows``.

        Only these partitions are written, to a new folder that the table's
        partitions are then pointed at; all others keep their files.
        ``touched`` is one text column of partition values, a few per table.
        Partitions without rows any more leave the table.
        """
        values = [r[0] for r in touched.distinct().collect()]
        if not values:
            return
        path = self.write_files(rows, table, key)
        written = self.spark.read.schema(rows.schema).parquet(path)
        filled = {r[0] for r in written.select(key).distinct().collect()}
        for value in values:
            folder = NULL_PARTITION if value is None else value
            part = f"PARTITION ({key} = '{folder}')"
            name = self.name(table)
            if value in filled:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part}")
                self.spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{path}/{key}={folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
        self.spark.catalog.refreshTable(self.name(table))

    # -- layouts ---------------------------------------------------------------
    def review_layout(self, reviews: DataFrame) -> DataFrame:
        """Stored review rows: the review columns, stars and the month partition key."""
        rows = reviews.select(*schema.STORED_REVIEW_COLUMNS).withColumn(
            "review_month", periods.month_key("review_date"))
        keys = ["review_month", "app_name", "derived_rating", "review_id"]
        # Without an explicit count, AQE sizes the range partitions from the data.
        ranged = (rows.repartitionByRange(self.partitions, *keys) if self.partitions
                  else rows.repartitionByRange(*keys))
        return (ranged
                .sortWithinPartitions("review_month", "app_name", "derived_rating", "review_id"))

    def catalog_layout(self, apps: DataFrame) -> DataFrame:
        """Stored catalog rows sorted by category (then name)."""
        return apps.select(*schema.CATALOG_COLUMNS).orderBy(F.asc_nulls_first("category"), "app_name")

    def write_reviews(self, reviews: DataFrame) -> DataFrame:
        """Replace the review table; the log of upload lines it held starts anew."""
        path = self.write_files(self.review_layout(reviews), "reviews", "review_month")
        self.drop("import_lines")
        return self.publish("reviews", path, partitioned=True)

    def write_catalog(self, apps: DataFrame) -> DataFrame:
        path = self.write_files(self.catalog_layout(apps), "apps")
        return self.publish("apps", path)

    def append_reviews(self, reviews: DataFrame) -> None:
        """Add rows to the published review table (creating it if absent)."""
        if not self.exists("reviews"):
            path = self.write_files(self.review_layout(reviews), "reviews", "review_month")
            self.publish("reviews", path, partitioned=True)
            return
        rows = self.review_layout(reviews)
        rows.write.mode("append").insertInto(self.name("reviews"))

    def reviews_out(self) -> DataFrame:
        """The stored review table with its contract columns."""
        return self.table("reviews").select(*schema.STORED_REVIEW_COLUMNS)
