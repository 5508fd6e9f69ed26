"""Streaming jobs for download listings and receipt requests."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from cellarbook.functions.shop import (
    DOCUMENTS_FOLDER,
    ORDER_PREFIX,
    WAIT_SECONDS,
    NamingConfig,
)
from cellarbook.operators.joins import lookup
from cellarbook.plans.documents.filing import DOCUMENT_KEY, get_latest_files
from cellarbook.plans.documents.receipts import (
    CONFIRMATION_WINDOW,
    build_receipt_events,
    confirm_requests,
)
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import KeyedTable, Store
from cellarbook.sources.tables import DOWNLOADS, RECEIPT_REQUESTS
from cellarbook.streaming.runner import upsert_streaming_aggregate, run_stream


def _apply_events(
    table: KeyedTable, wait: timedelta, batch: DataFrame, number: int
) -> None:
    """Recompute the outcome of every request that the batch's request and file events may affect.

    A stream-stream outer join can report a missing file only by dropping late data. Here ``missing`` is
    upserted like any other outcome, so a later batch can correct it.
    """
    new_events = events = stage(batch.distinct())
    if not table.store.is_empty():
        earliest, latest = _get_time_bounds(new_events)
        time = col("time")
        candidates = table.store.read("events").filter(
            time.between(earliest - CONFIRMATION_WINDOW, latest + CONFIRMATION_WINDOW)
            & ((time <= latest) | isnull("request_id"))
        )
        orders = stage(new_events.select("order_number").distinct())
        history = lookup(
            candidates,
            orders,
            ["order_number"],
            spread_by=["request_id", "file_path"],
            how="left_semi",
        )
        events = new_events.unionByName(history)
    table.upsert(confirm_requests(events, wait), number, events=new_events)


def _get_time_bounds(events: DataFrame) -> tuple[Column, Column]:
    """Return the minimum and maximum event times as literals, so predicate pushdown can skip out-of-range files."""
    earliest, latest = events.agg(
        F.min("time").cast("string"), F.max("time").cast("string")
    ).first()
    return lit(earliest).cast("timestamp_ntz"), lit(latest).cast("timestamp_ntz")


def stream_receipt_confirmation(
    spark: SparkSession,
    data_dir: str,
    *,
    order_prefix: str = ORDER_PREFIX,
    wait_seconds: float = WAIT_SECONDS,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Match receipt requests to incoming files and classify each receipt as on time, late or missing."""
    events = build_receipt_events(
        RECEIPT_REQUESTS.read_stream(spark, data_dir, files_per_batch),
        DOWNLOADS.read_stream(spark, data_dir, files_per_batch),
        NamingConfig(order_prefix),
    )
    wait = timedelta(seconds=wait_seconds)
    table = KeyedTable(
        Store(spark, output),
        "outcomes",
        confirm_requests(events, wait).schema,
        ["request_id"],
    )
    run_stream(events, table.store, partial(_apply_events, table, wait), watch_seconds)
    return table.read()


def stream_document_filing(
    spark: SparkSession,
    data_dir: str,
    *,
    order_prefix: str = ORDER_PREFIX,
    documents_folder: str = DOCUMENTS_FOLDER,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Stream download listings and keep the latest PDF and its archive name for each order and document kind."""
    naming = NamingConfig(order_prefix, documents_folder=documents_folder)
    manifest = get_latest_files(
        DOWNLOADS.read_stream(spark, data_dir, files_per_batch), naming
    )
    return upsert_streaming_aggregate(
        manifest, DOCUMENT_KEY, output, "manifest", watch_seconds
    )
