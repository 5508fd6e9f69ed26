"""Streaming jobs for exports and purchase lines."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cellarbook.functions.money import total_price
from cellarbook.plans.dashboard.startup import build_member_cards
from cellarbook.plans.exports.loading import append_exports
from cellarbook.plans.purchases.cleaning import (
    clean_purchases,
    filter_dated,
    parse_purchases,
)
from cellarbook.sources.exports import (
    find_export_folder,
    get_valid_records,
    split_lines,
)
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.store import Store
from cellarbook.sources.tables import EXPORT_FILES, PURCHASES, stream_reader
from cellarbook.streaming.runner import upsert_streaming_aggregate, run_stream

log = logging.getLogger(__name__)

DAILY_TOTAL_KEY = ("purchase_date", "product_type")


def aggregate_daily_totals(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count, total spend and latest load time per purchase date and product type."""
    return (
        filter_dated(purchases)
        .groupBy(*DAILY_TOTAL_KEY)
        .agg(
            count("*").alias("purchases"),
            total_price(col("purchase_price")).alias("spend"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Load, validate and clean each incoming export, appending it to the cleaned table exactly once."""
    store = Store(spark, output)
    folder = find_export_folder(spark, data_dir, csv_dir, member_id)
    if folder:
        files = folder.contents(stream_reader(spark, files_per_batch))
    else:
        files = EXPORT_FILES.read_stream(spark, data_dir, files_per_batch)
    clean = partial(clean_purchases, type_labels=read_type_labels(spark, data_dir))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        exports = folder.identify(batch) if folder else batch
        log.info(
            "Batch %d: %s", batch_id, append_exports(exports, store, clean, batch_id)
        )

    run_stream(files, store, ingest_batch, watch_seconds)
    return store.read(
        "purchases",
        clean(get_valid_records(split_lines(EXPORT_FILES.empty(spark)))).schema,
    )


def stream_chart_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily spend and purchase counts per product type. Late-arriving rows update earlier days."""
    purchases = PURCHASES.read_stream(spark, data_dir, files_per_batch)
    totals = aggregate_daily_totals(
        clean_purchases(purchases, read_type_labels(spark, data_dir))
    )
    return upsert_streaming_aggregate(
        totals, DAILY_TOTAL_KEY, output, "totals", watch_seconds
    )


def stream_member_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    watch_seconds: int | None = None,
) -> DataFrame:
    """Update each member's dashboard cards as purchase lines arrive."""
    cards = build_member_cards(
        parse_purchases(PURCHASES.read_stream(spark, data_dir, files_per_batch))
    )
    return upsert_streaming_aggregate(
        cards, ["member_id"], output, "cards", watch_seconds
    )
