"""Page type filters and link extraction for crawled pages.

A fetch may be delivered twice. Jobs deduplicate after extraction, on the small extracted values, so
that the raw HTML is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, transform, when

from cellarbook.functions.markup import decode_attributes, extract_raw_hrefs
from cellarbook.functions.shop import HISTORY_PATH, ORDER_PATH, PRODUCT_PATH
from cellarbook.functions.urls import absolute_url
from cellarbook.operators.sizing import cap_arrow_batch_size, repartition_if_small

# Sort key that orders fetches from earliest to latest.
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_history_page() -> Column:
    return col("url").contains(HISTORY_PATH)


def is_order_page() -> Column:
    return col("url").contains(ORDER_PATH)


def filter_history_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(is_history_page())


def filter_order_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(is_order_page())


def prepare_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition small inputs across the cores and cap Arrow batches at 1 MB.

    The cap is set on the DataFrame's own session, which executes the plan and may not be the active session.
    """
    cap_arrow_batch_size(pages.sparkSession, megabytes=1)
    return repartition_if_small(pages)


def fetch_failure_reason() -> Column:
    """Return the reason a fetch failed, or null if it succeeded."""
    status = col("http_status")
    return when(status.isNull(), "no_answer").when(status >= 400, "error_status")


def product_links(hrefs: Column) -> Column:
    """Filter a page's hrefs to product links and resolve them to absolute URLs."""
    product_hrefs = F.filter(hrefs, lambda href: href.contains(PRODUCT_PATH))
    return transform(product_hrefs, lambda href: absolute_url(href, col("url")))


def with_hrefs(pages: DataFrame, substring: str | None = None) -> DataFrame:
    """Replace ``html`` with its anchors' decoded ``hrefs``, optionally keeping only those containing ``substring``."""
    extracted = (
        prepare_for_parsing(pages)
        .withColumn("hrefs", extract_raw_hrefs(col("html")))
        .drop("html")
    )
    extracted = extracted.withColumn("hrefs", decode_attributes(col("hrefs")))
    if substring is None:
        return extracted
    return extracted.withColumn(
        "hrefs", F.filter("hrefs", lambda href: href.contains(substring))
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode ``hrefs`` into rows with a 1-based ``link_no``, the ``href`` and the absolute ``link_url``."""
    return (
        pages.select("*", posexplode("hrefs").alias("link_no", "href"))
        .withColumns(
            {
                "link_no": col("link_no") + 1,
                "link_url": absolute_url(col("href"), col("url")),
            }
        )
        .drop("hrefs")
    )


def distinct_links(pages: DataFrame, substring: str | None = None) -> DataFrame:
    """Deduplicate fetches and return one row per link."""
    return explode_links(
        with_hrefs(pages.select("fetch_id", "url", "html"), substring).distinct()
    ).drop("url")
