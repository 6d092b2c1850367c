"""Required and recommended Spark settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings can be changed at runtime, so they can also be applied to an externally created session.
SQL_DEFAULTS = {
    # Duplicate object keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike legacy INT96, this encoding has statistics for data skipping and is readable by every engine.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on hot keys rely on AQE to split skewed partitions, so lower the thresholds that trigger it.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM does not JIT-compile methods above this size, which wide payload projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The JVM and Python workers each buffer a few batches off-heap, so long strings require a byte limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# In local mode, list files without launching a Spark job, and use all cores even for small inputs.
LOCAL_SQL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
# On a cluster, use RocksDB because per-entity streaming state is too large for the executor heap.
CLUSTER_SQL_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Merges and micro-batches reuse the same few hundred plan fragments, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream gets its own session, and an isolated class loader would force it to recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default SQL settings without overriding any that are already set on the session."""
    for name, value in (
        SQL_DEFAULTS | (LOCAL_SQL_DEFAULTS if is_local(spark) else CLUSTER_SQL_DEFAULTS)
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("wayledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())
