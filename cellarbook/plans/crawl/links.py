"""Link extraction from crawled pages, mainly order links on history pages.

Three rules detect order links, and they don't always agree: the href contains the order path, the link text is
exactly ``View``, or an anchor styled as a button has the text ``View``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from cellarbook.functions.elements import (
    get_attribute,
    has_text,
    matches_element,
    parse_page,
)
from cellarbook.functions.shop import ORDER_PATH, PRODUCT_PATH
from cellarbook.functions.text import is_non_empty, trim_whitespace
from cellarbook.functions.urls import absolute_url
from cellarbook.operators.joins import lookup
from cellarbook.plans.crawl.pages import (
    distinct_links,
    filter_history_pages,
    is_history_page,
    explode_links,
    filter_order_pages,
    prepare_for_parsing,
    with_hrefs,
)
from cellarbook.plans.crawl.sessions import sign_in_succeeded, summarise_runs
from cellarbook.sources.scratch import checkpoint, stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES

log = logging.getLogger(__name__)

VIEW_CAPTION = "View"


def is_path_link(element: Column) -> Column:
    return matches_element(element, "a") & get_attribute(element, "href").contains(
        ORDER_PATH
    )


def is_view_link(element: Column) -> Column:
    return (
        matches_element(element, "a")
        & has_text(element, VIEW_CAPTION)
        & get_attribute(element, "href").isNotNull()
    )


def is_view_button(element: Column) -> Column:
    return matches_element(element, "button") & has_text(element, VIEW_CAPTION)


def is_styled_link(element: Column) -> Column:
    has_caption = trim_whitespace(element["own_text"]) == VIEW_CAPTION
    return (
        matches_element(element, "a", "btn")
        & is_non_empty(get_attribute(element, "href"))
        & has_caption
    )


def link_targets(anchors: Column) -> Column:
    """Resolve an array of anchors to absolute URLs, using the ``url`` column as the base."""
    return transform(
        anchors, lambda anchor: absolute_url(get_attribute(anchor, "href"), col("url"))
    )


def count_order_links(pages: DataFrame) -> DataFrame:
    """Count the links matched by each rule, and the ``View`` buttons, on each history page."""
    rules = {
        "path_links": is_path_link,
        "view_links": is_view_link,
        "view_buttons": is_view_button,
        "styled_links": is_styled_link,
    }
    counts = (
        size(F.filter("controls", rule)).alias(name) for name, rule in rules.items()
    )
    return _parse_history_controls(pages).select("fetch_id", *counts).distinct()


def extract_view_targets(pages: DataFrame) -> DataFrame:
    """Return ``targets`` for each history page: its View link URLs, followed by a null for each View button."""
    button_placeholders = array_repeat(
        lit(None).cast("string"), size(F.filter("controls", is_view_button))
    )
    targets = concat(
        link_targets(F.filter("controls", is_view_link)), button_placeholders
    )
    return (
        _parse_history_controls(pages)
        .select("fetch_id", targets.alias("targets"))
        .distinct()
    )


def extract_order_links(pages: DataFrame, store: Store) -> DataFrame:
    """Write and return the order ``links`` of signed-in runs. Also write ``links_per_run`` and ``failed_runs``.

    Sign-in status and links are extracted in a single scan of the HTML.
    """
    history_html = when(is_history_page(), col("html")).alias("html")
    projected = pages.select(
        "fetch_id", "run_id", "fetched_at", "url", sign_in_succeeded(), history_html
    )
    fetches = checkpoint(with_hrefs(projected, ORDER_PATH).distinct())
    runs = stage(summarise_runs(fetches))
    signed_in_runs = runs.filter("signed_in").select("run_id")
    order_links = explode_links(
        lookup(
            fetches, signed_in_runs, ["run_id"], spread_by=["fetch_id"], how="left_semi"
        )
    )
    order_links = order_links.select(
        "fetch_id", "link_no", "run_id", col("link_url").alias("order_url")
    )
    with store.commit() as commit:
        links = commit.write_and_read("links", order_links)
        links_per_run = signed_in_runs.join(
            links.groupBy("run_id").agg(count("*").alias("links")), "run_id", "left"
        )
        row_counts = commit.write_all(
            links_per_run=links_per_run.fillna(0),
            failed_runs=runs.filter(~col("signed_in")),
        )
    log.info(
        "%d runs signed in and %d did not",
        row_counts["links_per_run"],
        row_counts["failed_runs"],
    )
    return links


def _parse_history_controls(pages: DataFrame) -> DataFrame:
    controls = parse_page(col("html"), {"a", "button"})["elements"]
    return prepare_for_parsing(filter_history_pages(pages)).select(
        "fetch_id", "url", controls.alias("controls")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table for the whole crawl: every anchor on every page, with its absolute URL."""
    return distinct_links(CRAWLED_PAGES.read(spark, data_dir))


def order_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product links on every saved order page, as absolute URLs."""
    return distinct_links(
        filter_order_pages(CRAWLED_PAGES.read(spark, data_dir)), PRODUCT_PATH
    ).drop("href")


def history_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that each link rule finds on every history page, to show where the rules disagree."""
    return count_order_links(CRAWLED_PAGES.read(spark, data_dir))


def view_link_listing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each history page's View targets, flagging the buttons that only a browser can follow."""
    page_targets = checkpoint(extract_view_targets(CRAWLED_PAGES.read(spark, data_dir)))
    targets = page_targets.select(
        "fetch_id", posexplode("targets").alias("index", "target_url")
    ).select(
        "fetch_id",
        (col("index") + 1).alias("link_no"),
        isnull("target_url").alias("needs_browser"),
        "target_url",
    )
    store = Store(spark, output)
    row_counts = store.replace(
        targets=targets,
        targets_per_page=page_targets.withColumn("targets", size("targets")),
    )
    log.info(
        "Found %d targets on %d history pages",
        row_counts["targets"],
        row_counts["targets_per_page"],
    )
    return store.read("targets")


def order_link_harvest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract the order links from the history pages of every signed-in run."""
    return extract_order_links(
        CRAWLED_PAGES.read(spark, data_dir), Store(spark, output)
    )
