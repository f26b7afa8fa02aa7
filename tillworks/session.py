"""Spark session configuration tuned for the jobs. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Let Spark clean up unreferenced checkpoints; streaming jobs create new ones every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterative jobs repeatedly build the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that spark-submit and spark-defaults.conf can override.
TUNING_CONFIG = {
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by country or by category and day: too few groups to justify sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Use RocksDB because streaming state keyed by line or IP address outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tillworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` overrides all other configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(settings or {})}
    for key in TUNING_CONFIG.keys() - configured_keys:
        spark.conf.set(key, TUNING_CONFIG[key])
    return spark
