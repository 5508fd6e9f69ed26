"""Streaming jobs for crawled pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cellarbook.functions.dates import start_of_hour
from cellarbook.functions.shop import (
    ACCOUNT_PATH,
    PAGES_FOLDER,
    NamingConfig,
    is_login_attempt,
    is_signed_in,
)
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.plans.crawl.pages import FETCH_ORDER, filter_order_pages
from cellarbook.plans.orders.extraction import (
    HEADER_FIELDS,
    extract_order_fields,
    has_order_label,
    find_pages_without_order,
)
from cellarbook.plans.orders.records import ORDER_KEY
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import KeyedTable, Store
from cellarbook.sources.tables import CRAWLED_PAGES
from cellarbook.streaming.runner import upsert_streaming_aggregate, run_stream

_ORDER_COLUMNS = (*ORDER_KEY, "fetch_id", "fetched_at", *HEADER_FIELDS)
_FAULTS = ("errors", "failed_logins", "lost_sessions")


def flag_fetches(pages: DataFrame) -> DataFrame:
    """Return deduplicated fetches with their hour and failure flags. Streaming keeps every fetch ID in state."""
    status = col("http_status")
    is_signed_out = ~is_signed_in(col("html"))
    return pages.select(
        "fetch_id",
        start_of_hour(col("fetched_at")).alias("hour_start"),
        (status.isNull() | (status >= 400)).alias("errors"),
        (is_login_attempt(col("http_method"), col("url")) & is_signed_out).alias(
            "failed_logins"
        ),
        (
            status.eqNullSafe(200) & col("url").contains(ACCOUNT_PATH) & is_signed_out
        ).alias("lost_sessions"),
    ).dropDuplicates(["fetch_id"])


def count_by_hour(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("hour_start").agg(
        count("*").alias("fetches"),
        *(count_if(fault).alias(fault) for fault in _FAULTS),
    )


def _upsert_order_pages(
    table: KeyedTable, naming: NamingConfig, pages: DataFrame, number: int
) -> None:
    """Upsert the batch's latest record for each order and quarantine order pages that yield no record."""
    fetches = stage(
        extract_order_fields(filter_order_pages(pages), naming).select(
            *_ORDER_COLUMNS, "http_status"
        )
    )
    latest_orders = keep_max_per_key(
        fetches.filter(has_order_label()), table.keys, table.recency
    )
    table.upsert(latest_orders, number, set_aside=find_pages_without_order(fetches))


def stream_order_store(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_folder: str = PAGES_FOLDER,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Extract order records from incoming pages and keep the latest record for each order."""
    pages = CRAWLED_PAGES.read_stream(spark, data_dir, files_per_batch)
    schema = extract_order_fields(pages).select(*_ORDER_COLUMNS).schema
    table = KeyedTable(
        Store(spark, output), "orders", schema, ORDER_KEY, recency=FETCH_ORDER
    )
    run_stream(
        pages,
        table.store,
        partial(_upsert_order_pages, table, NamingConfig(pages_folder=pages_folder)),
        watch_seconds,
    )
    return table.read()


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Maintain hourly crawl metrics: fetches, errors, failed logins and lost sessions."""
    pages = CRAWLED_PAGES.read_stream(spark, data_dir, files_per_batch)
    return upsert_streaming_aggregate(
        count_by_hour(flag_fetches(pages)),
        ["hour_start"],
        output,
        "hours",
        watch_seconds,
    )
