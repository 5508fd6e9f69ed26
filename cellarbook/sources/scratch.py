"""Storage for intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

No data is stored solely on an executor, so jobs tolerate executor loss.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources import filesystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cellarbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` (if any) or the application exits."""
    folder = filesystem.TemporaryFolder(spark, checkpoint_dir(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they don't accumulate in long-running streams."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it when it is read multiple times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the result has accurate size statistics. These are needed for broadcast candidates
    and in iterative algorithms, where size estimates multiply with every join.
    """
    spark = df.sparkSession
    path = filesystem.join(scratch_folder(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for steps that write their results to storage.

    Otherwise, shuffle files from every step stay on executor disks until garbage collection triggers cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
