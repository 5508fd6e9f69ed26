"""Crawl coverage and the backlog of pages still to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    struct,
)

from cellarbook.functions.shop import ORDER_PATH, PRODUCT_PATH
from cellarbook.operators.joins import salted_join
from cellarbook.operators.paths import EDGES_PER_BLOCK, compute_shortest_depths
from cellarbook.plans.crawl.pages import (
    FETCH_ORDER,
    filter_history_pages,
    explode_links,
    filter_order_pages,
    prepare_for_parsing,
    with_hrefs,
)
from cellarbook.plans.orders.extraction import shows_order
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import publish
from cellarbook.sources.tables import CRAWLED_PAGES, ORDER_RECORDS


def find_backlog(pages: DataFrame, order_records: DataFrame) -> DataFrame:
    """Return the order URLs linked from a member's history that have neither an order record nor a readable page."""
    join_keys = ["member_id", "url"]
    linked_orders = (
        explode_links(with_hrefs(filter_history_pages(pages), ORDER_PATH))
        .groupBy("member_id", col("link_url").alias("url"))
        .agg(F.min("fetched_at").alias("first_linked_at"))
    )
    fetch_attempts = (
        prepare_for_parsing(filter_order_pages(pages))
        .select(
            *join_keys,
            "fetch_id",
            "fetched_at",
            "http_status",
            shows_order(col("html")).alias("captured")
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
            bool_or("captured").alias("captured"),
        )
    )
    return (
        linked_orders.join(fetch_attempts, join_keys, "left")
        .fillna({"attempts": 0, "captured": False})
        .filter(~col("captured"))
        .join(order_records.select(*join_keys).distinct(), join_keys, "left_anti")
        .select(
            "member_id",
            col("url").alias("order_url"),
            "first_linked_at",
            "attempts",
            "last_status",
        )
    )


def compute_product_page_coverage(pages: DataFrame) -> DataFrame:
    """Return each product URL on the order pages, with its count of linking pages and last successful fetch time."""
    linked_products = (
        explode_links(with_hrefs(filter_order_pages(pages), PRODUCT_PATH))
        .groupBy(col("link_url").alias("product_url"))
        .agg(count_distinct("fetch_id").alias("order_pages"))
    )
    fetched_products = (
        pages.filter(col("url").contains(PRODUCT_PATH) & (col("http_status") == 200))
        .groupBy(col("url").alias("product_url"))
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    return linked_products.join(fetched_products, "product_url", "left")


def compute_link_depths(
    pages: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Compute each URL's shortest link distance from its run's first history page, or null if unreachable."""
    nodes = pages.select(
        col("run_id").alias("graph"), col("url").alias("node")
    ).distinct()
    roots = (
        filter_history_pages(pages)
        .groupBy(col("run_id").alias("graph"))
        .agg(min_by("url", struct(*FETCH_ORDER)).alias("node"))
    )
    depths = compute_shortest_depths(
        _followed_links(pages, nodes), roots, edges_per_block
    )
    return nodes.join(depths, ["graph", "node"], "left").toDF("run_id", "url", "depth")


def _followed_links(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct links between URLs fetched in the same run.

    Edges use the fetch time as ``time``, since a crawler fetches a page soon after the page that links to it.
    """
    links = stage(
        explode_links(with_hrefs(pages))
        .groupBy(
            col("run_id").alias("graph"),
            col("url").alias("source"),
            col("link_url").alias("node"),
        )
        .agg(F.min("fetched_at").alias("time"))
    )
    edges = salted_join(links, nodes, ["graph", "node"], spread_by=["source"])
    return stage(edges.withColumnRenamed("node", "target"))


def crawl_backlog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the work list of order pages that a restarted crawl still needs to fetch."""
    backlog = find_backlog(
        CRAWLED_PAGES.read(spark, data_dir), ORDER_RECORDS.read(spark, data_dir)
    )
    return publish(backlog, output, "work_list")


def product_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product pages linked from orders, so the crawler visits each once instead of once per order."""
    return compute_product_page_coverage(CRAWLED_PAGES.read(spark, data_dir))


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link depth of each fetched URL from its run's first history page."""
    return compute_link_depths(CRAWLED_PAGES.read(spark, data_dir))
