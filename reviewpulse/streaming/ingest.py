"""Streaming ingest of reviews and upload lines.

Every sink here is Spark's file sink, whose commit log makes each micro-batch
visible exactly once: after a stop, a restart with the same checkpoint
resumes from the first uncommitted batch and readers never see a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse import schema
from reviewpulse.functions import periods, scoring
from reviewpulse.operators.dedup import latest_reviews
from reviewpulse.plans import imports
from reviewpulse.streaming.runner import run_available


def scored_stream(reviews: DataFrame) -> DataFrame:
    """Arriving review rows with NaN polarity made NULL and stars derived (stateless)."""
    return (reviews.withColumn("sentiment_polarity", scoring.clean_polarity("sentiment_polarity"))
            .withColumn("derived_rating", scoring.derive_rating("sentiment_polarity"))
            .withColumn("review_month", periods.month_key("review_date")))


def start_review_ingest(reviews: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append every arriving review version to the review log at ``sink``."""
    writer = (scored_stream(reviews).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .partitionBy("review_month").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_reviews(spark: SparkSession, sink: str) -> DataFrame:
    """The review table as of the log: per review_id the latest version.

    Later versions win by ``loaded_at``, exact repeats collapse, so the
    result does not depend on how arrivals were split into batches.
    """
    log = spark.read.parquet(sink)
    return latest_reviews(log).select(*schema.STORED_REVIEW_COLUMNS)


def review_stream_ingest(spark: SparkSession, reviews: DataFrame, root: str) -> DataFrame:
    """Ingest a review stream into the review log and return the upserted table."""
    run_available(start_review_ingest(reviews, f"{root}/log", f"{root}/_checkpoint"))
    return current_reviews(spark, f"{root}/log")


def stream_import_staging(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Type upload lines as their files arrive; quarantine lines without an app name.

    Two file-sink queries over the same source, each with its own checkpoint:
    typed rows and quarantined lines.  Each new file is processed once.
    """
    typed = (imports.stage_import_rows(lines).writeStream.format("parquet")
             .option("path", f"{root}/typed").option("checkpointLocation", f"{root}/_checkpoint_typed")
             .trigger(availableNow=True).start())
    quarantine = (imports.quarantined_lines(lines).writeStream.format("parquet")
                  .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_checkpoint_quarantine")
                  .trigger(availableNow=True).start())
    run_available(typed)
    run_available(quarantine)
    return spark.read.parquet(f"{root}/typed").select(*imports.STAGED_COLUMNS)
