"""Spark session configuration for the CLI. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-member streaming state never expires, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session. With isolation, executors would request them whenever they compile a plan.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative and streaming jobs rerun the same plans and would thrash the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "cellarbook", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Configure the master and resources via ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
