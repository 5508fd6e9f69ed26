"""Build a product table from the wine product pages saved by the crawler."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, transform, when

from cellarbook.functions.elements import (
    get_attribute,
    find_first,
    matches_element,
    parse_page,
    visible_text,
)
from cellarbook.functions.shop import PRODUCT_PATH, extract_product_code
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.plans.crawl.pages import (
    FETCH_ORDER,
    fetch_failure_reason,
    product_links,
    prepare_for_parsing,
)
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES

log = logging.getLogger(__name__)


def scrape_product_pages(pages: DataFrame) -> DataFrame:
    """Return product details from each URL's latest usable fetch, falling back to its latest fetch and ``problem``.

    A fetch is usable if it succeeded and has a heading. The description is the first paragraph after the heading.
    """
    page, heading = col("page"), col("heading")
    elements = page["elements"]
    paragraph = find_first(
        elements,
        lambda element: matches_element(element, "p")
        & (element["position"] > heading["position"]),
    )
    anchors = F.filter(elements, lambda element: matches_element(element, "a"))
    fetches = (
        prepare_for_parsing(pages.filter(col("url").contains(PRODUCT_PATH)))
        .withColumn(
            "page",
            parse_page(
                when(fetch_failure_reason().isNull(), col("html")), {"h1", "p", "a"}
            ),
        )
        .withColumn(
            "heading",
            find_first(elements, lambda element: matches_element(element, "h1")),
        )
        .select(
            "url",
            *FETCH_ORDER,
            extract_product_code(col("url")).alias("product_code"),
            visible_text(page, heading).alias("product_name"),
            visible_text(page, paragraph).alias("description"),
            product_links(
                transform(anchors, lambda anchor: get_attribute(anchor, "href"))
            ).alias("related_urls"),
            heading.isNotNull().alias("usable"),
            when(
                heading.isNull(), coalesce(fetch_failure_reason(), lit("no_heading"))
            ).alias("problem"),
        )
    )
    return keep_max_per_key(fetches, ["url"], ["usable", *FETCH_ORDER]).drop(
        "usable", "fetched_at"
    )


def product_page_scrape(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Scrape name, description and related products from the saved product pages, then write and return them."""
    scraped = stage(scrape_product_pages(CRAWLED_PAGES.read(spark, data_dir)))
    store = Store(spark, output)
    row_counts = store.replace(
        products=scraped.filter(isnull("problem")).drop("problem"),
        unusable_urls=scraped.dropna(subset="problem").select(
            "url", "fetch_id", "problem"
        ),
    )
    log.info("Wrote %s", row_counts)
    return store.read("products")
