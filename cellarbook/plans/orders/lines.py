"""Extract line items from the HTML table on each saved order page. Does not require a purchase export."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
)

from cellarbook.functions.dates import parse_display_date
from cellarbook.functions.elements import (
    get_attribute,
    descendants,
    find_first,
    matches_element,
    is_descendant,
    visible_text,
)
from cellarbook.functions.money import parse_display_total
from cellarbook.functions.shop import PRODUCT_PATH, extract_product_code
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.plans.crawl.pages import FETCH_ORDER, filter_order_pages
from cellarbook.plans.orders.extraction import has_order_label, parse_order_pages
from cellarbook.plans.orders.records import ORDER_KEY
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES

log = logging.getLogger(__name__)


def extract_order_contents(pages: DataFrame) -> DataFrame:
    """Extract each order's ``placed_on`` date and ``lines`` from its latest fetch that has an order label.

    A line item is an innermost table row that links to a product. Its name and code come from the link, and its
    price from the row's last cell. Unparseable dates and prices become null.
    """
    page = col("page")
    parsed = parse_order_pages(
        filter_order_pages(pages), more_tags={"tr", "td", "a"}
    ).filter(has_order_label())
    fetches = parsed.withColumn(
        "rows",
        F.filter(page["elements"], lambda element: matches_element(element, "tr")),
    ).select(
        *ORDER_KEY,
        *FETCH_ORDER,
        "order_date",
        _extract_lines(page, col("rows")).alias("lines"),
    )
    latest = keep_max_per_key(fetches, ORDER_KEY, FETCH_ORDER)
    return latest.select(
        *ORDER_KEY,
        "fetch_id",
        parse_display_date(col("order_date")).alias("placed_on"),
        "lines",
    )


def list_order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into line items, numbered from 1 in page order. Duplicate lines are separate purchases."""
    return orders.select("*", posexplode("lines").alias("index", "line")).select(
        *ORDER_KEY,
        (col("index") + 1).alias("line_no"),
        "fetch_id",
        "placed_on",
        col("line.name").alias("product_name"),
        extract_product_code(col("line.href")).alias("product_code"),
        parse_display_total(col("line.price")).alias("price"),
    )


def _extract_lines(page: Column, rows: Column) -> Column:
    def is_innermost(row: Column, index: Column) -> Column:
        return ~coalesce(is_descendant(get(rows, index + 1), row), lit(False))

    def is_product_link(element: Column) -> Column:
        return matches_element(element, "a") & get_attribute(element, "href").contains(
            PRODUCT_PATH
        )

    def find_link_and_last_cell(elements: Column) -> Column:
        link = find_first(elements, is_product_link)
        cell = try_element_at(
            F.filter(elements, lambda element: matches_element(element, "td")), lit(-1)
        )
        return struct(link.alias("link"), cell.alias("cell"))

    def extract_line_fields(line: Column) -> Column:
        name = visible_text(page, line["link"])
        price = visible_text(page, line["cell"])
        return struct(
            name.alias("name"),
            get_attribute(line["link"], "href").alias("href"),
            price.alias("price"),
        )

    row_descendants = transform(
        F.filter(rows, is_innermost), lambda row: descendants(page, row)
    )
    lines = F.filter(
        transform(row_descendants, find_link_and_last_cell),
        lambda line: line["link"].isNotNull(),
    )
    return transform(lines, extract_line_fields)


def order_line_scrape(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Scrape each order's line items from its saved page, then write and return them."""
    orders = stage(extract_order_contents(CRAWLED_PAGES.read(spark, data_dir)))
    store = Store(spark, output)
    empty_orders = orders.filter(size("lines") == 0).drop("lines")
    log.info(
        "Wrote %s",
        store.replace(
            lines=list_order_lines(orders), orders_without_lines=empty_orders
        ),
    )
    return store.read("lines")
