"""Plan one wine-notes download per order and identify those the crawler has yet to fetch."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct

from cellarbook.functions.shop import (
    ORDER_PREFIX,
    WINE_NOTES,
    NamingConfig,
    order_digits_in_link,
)
from cellarbook.plans.crawl.pages import filter_order_pages
from cellarbook.plans.documents.filing import filter_received_files
from cellarbook.plans.orders.extraction import extract_order_fields
from cellarbook.sources.downloads import read_downloads
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES, ORDER_RECORDS

log = logging.getLogger(__name__)


def find_notes_links(
    order_records: DataFrame, pages: DataFrame, naming: NamingConfig = NamingConfig()
) -> DataFrame:
    """Extract wine-notes links from records and order pages as ``notes_url``, ``seen_at`` and nullable ``order_digits``."""
    record_links = order_records.select(
        col("scraped_at").alias("seen_at"), "wine_notes"
    )
    page_links = extract_order_fields(filter_order_pages(pages)).select(
        "fetched_at", "wine_notes"
    )
    links = record_links.union(page_links).select(
        explode("wine_notes").alias("notes_url"), "seen_at"
    )
    return links.dropna(subset="notes_url").withColumn(
        "order_digits", order_digits_in_link(col("notes_url"), naming)
    )


def plan_notes_downloads(
    links: DataFrame, downloads: DataFrame, naming: NamingConfig = NamingConfig()
) -> DataFrame:
    """Return each order's latest link, the time any link was first seen, and the download status.

    Ties for the latest link are broken by the smallest URL.
    """
    recency_sort_key = lit("1970-01-01").cast("timestamp_ntz") - col("seen_at")
    orders = (
        links.dropna(subset="order_digits")
        .groupBy("order_digits")
        .agg(
            F.min(struct(recency_sort_key, "notes_url"))["notes_url"].alias(
                "notes_url"
            ),
            F.min("seen_at").alias("first_linked_at"),
        )
    )
    downloaded = (
        filter_received_files(downloads, WINE_NOTES, naming)
        .select("order_digits")
        .distinct()
    )
    plan = orders.join(
        downloaded.withColumn("downloaded", lit(True)), "order_digits", "left"
    )
    return plan.fillna({"downloaded": False})


def wine_notes_download_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    order_prefix: str = ORDER_PREFIX,
    download_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Plan one wine-notes download per order, write the pending URLs, and return the plan."""
    naming = NamingConfig(order_prefix)
    downloads = read_downloads(spark, data_dir, download_dir)
    links = stage(
        find_notes_links(
            ORDER_RECORDS.read(spark, data_dir),
            CRAWLED_PAGES.read(spark, data_dir),
            naming,
        )
    )
    with Store(spark, output).commit() as commit:
        plan = commit.write_and_read(
            "plan", plan_notes_downloads(links, downloads, naming)
        )
        counts = commit.write_all(
            work_list=plan.filter(~col("downloaded")).select(
                "order_digits", "notes_url"
            ),
            unnumbered_links=links.filter(isnull("order_digits"))
            .drop("order_digits")
            .distinct(),
        )
    log.info("Wrote %s", counts)
    return plan
