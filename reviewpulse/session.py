"""Session helpers: a tuned local session and the shared storage roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every reviewpulse session wants: UTC so calendar dates of arrival
# times do not move with the host, AQE so joins and partition counts are
# re-planned from runtime sizes, and skew-join splitting for hot apps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "reviewpulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    ``master=None`` leaves the master to ``spark-submit`` (a cluster run), and
    without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset -
    a bare local session in tests - does it fall back to a folder under the
    warehouse directory, which is shared storage on a cluster, and register
    it on the context so ``DataFrame.checkpoint()`` works.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, for several outputs to read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    """Root of managed tables (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
