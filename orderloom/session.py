"""A Spark session tuned for this library. The settings affect only performance and memory use, never results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before Spark starts.
STARTUP_SETTINGS = {
    # Clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Skip capturing the Python call site of each expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs wait for metrics sent as listener events, which must not be dropped when many tasks finish at once.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Compile generated code once, and reuse it across a job's queries and a stream's micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# These apply unless the cluster or the caller sets them.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join if all partitions on one side are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A merge writes four partitions; concurrent writers avoid sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # Streams keep state for every key, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in a local mode, where all tasks share the same filesystem."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def build_session(
    app_name: str = "orderloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint folder come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    defaults = dict(DEFAULT_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, defaults[key])
    return spark
