"""End-to-end order archive job: upsert orders from saved pages and match them to their downloaded documents."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    create_map,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from cellarbook.functions.shop import (
    DOCUMENTS_FOLDER,
    ORDER_PREFIX,
    PAGES_FOLDER,
    RECEIPT,
    WAIT_SECONDS,
    WINE_NOTES,
    NamingConfig,
    order_digits_in_link,
)
from cellarbook.operators.joins import salted_join
from cellarbook.plans.crawl.pages import filter_order_pages
from cellarbook.plans.documents.filing import DOCUMENT_KEY, get_latest_files
from cellarbook.plans.orders.extraction import (
    extract_order_fields,
    find_pages_without_order,
)
from cellarbook.plans.orders.records import ORDER_KEY, order_table, upsert_orders
from cellarbook.sources.downloads import read_downloads
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES, ORDER_RECORDS

log = logging.getLogger(__name__)


def audit_order_documents(
    orders: DataFrame, downloads: DataFrame, naming: NamingConfig, timeout: timedelta
) -> DataFrame:
    """Return the file to archive and its ``status`` for each order and document kind.

    The status is ``no_link``, ``no_number`` if no link has an order number, ``missing``, ``late`` if the first file
    arrived more than ``timeout`` after the page was scraped, or otherwise ``on_time``.
    """
    links_by_kind = create_map(lit(RECEIPT), "receipts", lit(WINE_NOTES), "wine_notes")
    digits = array_compact(
        transform("links", lambda link: order_digits_in_link(link, naming))
    )
    base_cols = [*ORDER_KEY, "kind", "order_number", "pdf_path"]
    expected_documents = orders.select(
        "*", explode(links_by_kind).alias("kind", "links")
    ).select(
        *base_cols,
        "scraped_at",
        get(digits, 0).alias("order_digits"),
        exists("links", isnotnull).alias("linked"),
    )
    files = get_latest_files(downloads, naming, F.min("modified_at").alias("first_at"))
    status = (
        when(~col("linked"), "no_link")
        .when(isnull("order_digits"), "no_number")
        .when(isnull("source_path"), "missing")
        .when(col("first_at") - col("scraped_at") > timeout, "late")
        .otherwise("on_time")
    )
    joined = salted_join(
        stage(expected_documents), files, DOCUMENT_KEY, spread_by=ORDER_KEY, how="left"
    )
    return joined.select(
        *base_cols, "order_digits", status.alias("status"), "source_path", "target_path"
    )


def order_archive_run(
    spark: SparkSession,
    data_dir: str,
    *,
    order_prefix: str = ORDER_PREFIX,
    pages_folder: str = PAGES_FOLDER,
    documents_folder: str = DOCUMENTS_FOLDER,
    wait_seconds: float = WAIT_SECONDS,
    download_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert orders from the saved pages, and report whether each order's documents were downloaded.

    Orders are stored under ``orders`` in the output. No files are moved.
    """
    naming = NamingConfig(order_prefix, pages_folder, documents_folder)
    store = Store(spark, output)
    extracted = stage(
        extract_order_fields(
            filter_order_pages(CRAWLED_PAGES.read(spark, data_dir)), naming
        )
    )
    log.info(
        "%s",
        upsert_orders(
            ORDER_RECORDS.read(spark, data_dir), extracted, store.within("orders")
        ),
    )
    orders = order_table(store.within("orders")).read()
    downloads = read_downloads(spark, data_dir, download_dir)
    documents = audit_order_documents(
        orders, downloads, naming, timedelta(seconds=wait_seconds)
    )
    log.info(
        "Wrote %s",
        store.replace(
            documents=documents, set_aside=find_pages_without_order(extracted)
        ),
    )
    return store.read("documents")
