"""SparkSession setup with the recommended configuration for the jobs.

The jobs work with any session: they change no setting that affects results and do not depend on its time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints from earlier iterations once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings let loop iterations and streaming micro-batches reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a cluster, streaming state may outgrow the executor heap, so store it on disk in RocksDB.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "gaugeworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not is_local_mode(spark):
        for key, default in CLUSTER_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, default))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
