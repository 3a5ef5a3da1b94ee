"""Tables written once to the cluster's shared folder and read from there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from reviewpulse.session import checkpoint_root


def new_folder(spark, label: str) -> str:
    """A folder name in the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Cuts the lineage: later jobs read files that every executor sees, so a lost
    executor costs a reread and never a recomputation of what came before.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
