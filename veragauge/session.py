"""SparkSession builder with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Tables can be heavily skewed by model, area or movie, so optimize skewed joins even when
    # that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries accept arbitrarily late data, so they need a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and fitting iterations repeat the same plans. These two settings avoid
    # recompilation: the default codegen cache is too small for one batch and isolated per session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession, using the master set by ``spark-submit`` by default."""
    config = {**_DEFAULT_SPARK_CONFIG, **(config_overrides or {})}
    builder = SparkSession.builder.appName("veragauge").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()
