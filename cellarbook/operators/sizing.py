"""Size-based tuning helpers. DataFrame sizes come from file statistics and don't trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Maximum size on disk for a table to be broadcast or processed by a single task.
SMALL_TABLE_BYTES = 8 << 20

# The minimum split size of Spark's file scans, and the minimum input size that justifies a task.
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 128 << 10

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def size_in_bytes(df: DataFrame) -> int:
    """Return the total file size for a scan, or the optimizer's estimate for a derived plan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    return size_in_bytes(df) <= SMALL_TABLE_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table within the size limit. Larger tables use a shuffle join."""
    return broadcast(table) if is_small(table) else table


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def set_default_arrow_batch_size(spark: SparkSession, megabytes: int = 8) -> None:
    """Set the size of the Arrow batches sent to Python, unless the session already configures it.

    Several copies of a batch are held off-heap, which at Spark's default size exceeds the executor memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, f"{megabytes}m")


def cap_arrow_batch_size(spark: SparkSession, megabytes: int) -> None:
    """Cap the size of the Arrow batches sent to Python, overriding a larger session setting but not a smaller one.

    Spark reads the setting at execution time, so it stays set after the plan is built. No row is truncated or dropped.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > megabytes << 20
    ):
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, f"{megabytes}m")


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to parallelize expensive per-row work when the input has fewer splits than there are cores.

    Rows with equal ``keys`` share a partition. Larger inputs are left unchanged, so raw text is never shuffled in bulk.
    """
    if df.isStreaming:
        return df
    size_bytes = size_in_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    return df.repartition(num_tasks, *keys) if num_tasks > num_splits else df
