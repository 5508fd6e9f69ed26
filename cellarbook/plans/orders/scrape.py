"""End-to-end order scrape: resolve each history page's View links to one order record per link."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, when
from pyspark.sql.types import StructType

from cellarbook.functions.elements import parse_page
from cellarbook.functions.shop import DOCUMENTS_FOLDER, PAGES_FOLDER, NamingConfig
from cellarbook.operators.joins import salted_join
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.crawl.links import is_styled_link, link_targets
from cellarbook.plans.crawl.pages import (
    FETCH_ORDER,
    filter_history_pages,
    is_order_page,
    filter_order_pages,
    prepare_for_parsing,
)
from cellarbook.plans.orders.extraction import (
    RECORD_FIELDS,
    RECORD_SCHEMA,
    extract_order_fields,
    has_order_label,
)
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES

log = logging.getLogger(__name__)

SCRAPED_ORDER_SCHEMA = f"history_fetch_id BIGINT, link_no INT, member_id BIGINT, url STRING, {RECORD_SCHEMA}"
_TARGET_KEY = ["run_id", "url"]


def scrape_orders(
    pages: DataFrame, naming: NamingConfig = NamingConfig()
) -> dict[str, DataFrame]:
    """Return ``orders``, ``unresolved_links`` (links with no order record) and ``links_per_page``.

    Each link resolves to the latest fetch of its URL in the same run. Links are extracted first, then orders from
    the candidate target pages, so the joins shuffle only extracted values.
    """
    view_links = link_targets(F.filter("page.elements", is_styled_link)).alias("links")
    history_pages = stage(
        prepare_for_parsing(filter_history_pages(pages))
        .withColumn("page", parse_page(col("html"), {"a"}))
        .select(
            col("fetch_id").alias("history_fetch_id"), "run_id", "member_id", view_links
        )
        .distinct()
    )
    links = history_pages.select(
        "history_fetch_id",
        "run_id",
        "member_id",
        posexplode("links").alias("link_no", "url"),
    ).withColumn("link_no", col("link_no") + 1)
    extracted = extract_order_fields(_find_candidate_pages(pages, links), naming)
    latest = keep_max_per_key(
        extracted.select(*_TARGET_KEY, *FETCH_ORDER, *RECORD_FIELDS),
        _TARGET_KEY,
        FETCH_ORDER,
    )
    joined = stage(
        salted_join(
            links, latest, _TARGET_KEY, spread_by=["history_fetch_id"], how="left"
        )
    )

    reason = (
        when(col("fetch_id").isNull(), "not_fetched")
        .otherwise("no_order_label")
        .alias("reason")
    )
    return {
        "orders": joined.filter(has_order_label()).to(
            StructType.fromDDL(SCRAPED_ORDER_SCHEMA)
        ),
        "unresolved_links": joined.filter(~has_order_label()).select(
            *links.columns, reason
        ),
        "links_per_page": history_pages.withColumn("links", size("links")),
    }


def _find_candidate_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return all order pages, plus the few non-order pages that are link targets."""
    non_order_targets = links.filter(~is_order_page()).select(*_TARGET_KEY)
    if non_order_targets.isEmpty():
        return filter_order_pages(pages)
    linked_pages = pages.filter(~is_order_page()).join(
        broadcast_if_small(stage(non_order_targets.distinct())),
        _TARGET_KEY,
        "left_semi",
    )
    return filter_order_pages(pages).unionByName(linked_pages)


def order_scrape(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_folder: str = PAGES_FOLDER,
    documents_folder: str = DOCUMENTS_FOLDER,
    output: str | None = None,
) -> DataFrame:
    """Follow each saved history page's View links, write one order record per link and return the records."""
    store = Store(spark, output)
    naming = NamingConfig(pages_folder=pages_folder, documents_folder=documents_folder)
    log.info(
        "Wrote %s",
        store.replace(**scrape_orders(CRAWLED_PAGES.read(spark, data_dir), naming)),
    )
    return store.read("orders")
