"""Small helpers shared by the streaming jobs: sources, locations, triggers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewpulse import schema
from reviewpulse.session import checkpoint_root


def stream_key(*parts: str) -> str:
    """Stable short name for a stream's checkpoint and sink folders."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """Folder for one stream's checkpoints and sinks, stable across restarts.

    It lives in the shared checkpoint folder and is keyed by the source, so
    a restarted job resumes where it stopped and two sources never mix.
    """
    return f"{checkpoint_root(spark)}/streams/{name}-{stream_key(source_dir)}"


def read_table_stream(spark: SparkSession, source_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of one source table arriving in ``source_dir``, as a stream.

    A name that starts with the table's may be a single file or a folder of part files.
    """
    reader = spark.readStream.schema(schema.TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
