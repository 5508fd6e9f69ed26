"""Write streams to a store with exactly-once semantics.

None of these streams uses a watermark, because late data must never be dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cellarbook.sources import filesystem
from cellarbook.sources.scratch import scratch_scope
from cellarbook.sources.store import KeyedTable, Store


def run_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], object],
    watch_seconds: int | None,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` for each micro-batch not yet committed to the store.

    ``process_batch`` must commit at most once, using the batch ID as the commit number. The checkpoint is kept
    inside the store's location so that it stays with the data, and a restart resumes where the last run stopped.
    Without ``watch_seconds``, the query stops after processing all available files.
    """

    def process_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= store.next_number():
            with scratch_scope():
                process_batch(batch, batch_id)
        else:
            # This replayed batch was committed just before an interruption. Evaluate it anyway to rebuild its state.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_idempotently)
    if watch_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{watch_seconds} seconds")
    query = writer.start(
        checkpointLocation=filesystem.join(store.location, "_progress")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: str | None,
    dataset: str,
    watch_seconds: int | None,
) -> DataFrame:
    """Upsert the rows of a streaming aggregate as they change, and return the table once the stream ends."""
    table = KeyedTable(
        Store(aggregate.sparkSession, output), dataset, aggregate.schema, keys
    )
    run_stream(aggregate, table.store, table.upsert, watch_seconds, mode="update")
    return table.read()
