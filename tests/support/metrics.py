"""Helpers for collecting Spark task metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics for the tasks run in the block, populated only after the block exits.

    ``shuffled_bytes`` is the shuffle write size; ``memory_bytes`` is peak execution memory (sorts and hash tables).
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(job_tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(job_tag)
    scala_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        totals.update(
            shuffled_bytes=stage.shuffleWriteBytes(),
            memory_bytes=stage.peakExecutionMemory(),
        )
