"""Pending downloads and arrival latency for requested receipts."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, lit, struct, when

from cellarbook.functions.dates import start_of_minute
from cellarbook.functions.shop import (
    ORDER_PREFIX,
    RECEIPT,
    RECEIPT_ENDPOINT,
    NamingConfig,
    receipt_url,
)
from cellarbook.functions.text import is_non_empty
from cellarbook.operators.ranking import aggregate_preceding
from cellarbook.plans.documents.filing import filter_received_files
from cellarbook.sources.downloads import read_downloads
from cellarbook.sources.store import Store
from cellarbook.sources.tables import RECEIPT_REQUESTS

log = logging.getLogger(__name__)

# A file only matches a request if it arrives within this interval after the request.
CONFIRMATION_WINDOW = timedelta(hours=1)


def filter_received_receipts(downloads: DataFrame, naming: NamingConfig) -> DataFrame:
    """Filter the listings to non-empty receipt PDFs, adding their ``order_number``."""
    order_number = concat(lit(naming.order_prefix), "order_digits").alias(
        "order_number"
    )
    return filter_received_files(downloads, RECEIPT, naming).select(
        order_number, "file_path", "modified_at"
    )


def plan_downloads(
    requests: DataFrame, downloads: DataFrame, naming: NamingConfig, endpoint: str
) -> DataFrame:
    """Return one row per requested order number, with its receipt URL and download status."""
    orders = (
        requests.filter(is_non_empty(col("order_number")))
        .groupBy("order_number")
        .agg(
            count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    downloaded = (
        filter_received_receipts(downloads, naming).select("order_number").distinct()
    )
    return orders.join(
        downloaded.withColumn("downloaded", lit(True)), "order_number", "left"
    ).select(
        "order_number",
        receipt_url(col("order_number"), endpoint).alias("receipt_url"),
        "requests",
        "first_requested_at",
        col("downloaded").isNotNull().alias("downloaded"),
    )


def build_receipt_events(
    requests: DataFrame, downloads: DataFrame, naming: NamingConfig
) -> DataFrame:
    """Union requests and received receipts into one event table. Each row has a ``request_id`` or a ``file_path``."""
    request_events = requests.select(
        "order_number", col("requested_at").alias("time"), "request_id"
    )
    file_events = filter_received_receipts(downloads, naming).withColumnRenamed(
        "modified_at", "time"
    )
    return request_events.unionByName(file_events, allowMissingColumns=True)


def confirm_requests(events: DataFrame, on_time_threshold: timedelta) -> DataFrame:
    """Match each request to its order's first file at or after the request time (a forward as-of join).

    Uses a running minimum over events in descending time order. This avoids a many-to-many join, so the
    rows processed per order are the sum of its requests and files rather than their product.
    """
    arrival = when(col("file_path").isNotNull(), struct("time", "file_path"))
    with_next_file = aggregate_preceding(
        events.distinct(),
        "next_file",
        F.min,
        arrival,
        keys=["order_number"],
        order=["time", "file_path"],
        chunk=start_of_minute(col("time")),
        descending=True,
    )
    delay = col("next_file.time") - col("time")
    matched_file = when(delay <= CONFIRMATION_WINDOW, col("next_file"))
    status = (
        when(matched_file.isNull(), "missing")
        .when(delay <= on_time_threshold, "on_time")
        .otherwise("slow")
    )
    return with_next_file.filter(col("request_id").isNotNull()).select(
        "request_id",
        status.alias("status"),
        matched_file["file_path"].alias("file_path"),
        matched_file["time"].alias("arrived_at"),
    )


def receipt_download_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str = RECEIPT_ENDPOINT,
    order_prefix: str = ORDER_PREFIX,
    download_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Plan one download per requested order, write the pending URLs, and return the plan."""
    requests = RECEIPT_REQUESTS.read(spark, data_dir)
    downloads = read_downloads(spark, data_dir, download_dir)
    with Store(spark, output).commit() as commit:
        plan = commit.write_and_read(
            "plan",
            plan_downloads(requests, downloads, NamingConfig(order_prefix), endpoint),
        )
        counts = commit.write_all(
            work_list=plan.filter(~col("downloaded")).select(
                "order_number", "receipt_url"
            ),
            unnumbered_requests=requests.filter(
                ~is_non_empty(col("order_number"))
            ).distinct(),
        )
    log.info("Wrote %s", counts)
    return plan
