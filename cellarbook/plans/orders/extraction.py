"""Extract the order number, date, total, and document and product links from order pages.

Each page is parsed once into an array of elements, and toolbar fields are column expressions over that array.
A field with no match is null or an empty array and does not affect the other fields.
"""

from collections.abc import Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exists,
    explode,
    lit,
    posexplode,
    regexp_replace,
    size,
    split_part,
    transform,
)

from cellarbook.functions.elements import (
    get_attribute,
    find_first,
    matches_element,
    is_descendant,
    parse_page,
    visible_text,
)
from cellarbook.functions.markup import decode_attributes, extract_raw_hrefs
from cellarbook.functions.shop import (
    ORDER_PREFIX,
    PAGES_FOLDER,
    RECEIPT,
    WINE_NOTES,
    NamingConfig,
    order_digits_in_link,
    printed_page_path,
)
from cellarbook.functions.text import (
    contains_ignore_case,
    first_capture,
    is_non_empty,
    trim_whitespace,
)
from cellarbook.functions.urls import absolute_url
from cellarbook.plans.crawl.pages import (
    fetch_failure_reason,
    filter_order_pages,
    product_links,
    prepare_for_parsing,
)
from cellarbook.sources.tables import CRAWLED_PAGES

HEADER_FIELDS = ("order_number", "order_date", "order_total", "pdf_path")
RECORD_FIELDS = (*HEADER_FIELDS, "receipts", "wine_notes", "wine_links", "download_dir")
RECORD_SCHEMA = (
    "order_number STRING, order_date STRING, order_total STRING, pdf_path STRING, "
    "receipts ARRAY<STRING>, wine_notes ARRAY<STRING>, wine_links ARRAY<STRING>, download_dir STRING"
)

# Known variants of the label that precedes the order number.
ORDER_LABELS = (
    "Order No",
    "Order number",
    "Order #",
    "Order no",
    "OrderNo",
    "OrderNumber",
)

# CSS classes, captions and script fragments used to locate fields in the order toolbar.
ROW_CLASS = "order-toolbar__row"
COLUMN_CLASS = "order-toolbar__text-column"
TITLE_CLASS = "order-toolbar__text-column-title"
ACTIONS_CLASSES = ("order-toolbar__group--pull-right", "order-toolbar__actions")
DATE_TITLE = "Date placed"
TOTAL_TITLE = "Order total"
RECEIPT_CAPTION = "download receipt"
WINE_NOTES_ENDPOINT = "DownloadWineNotesPdf"
NAVIGATION = "location.href="
QUOTED_NAVIGATION = r"""(?U)location\.href\s*=\s*['"]([^'"]+)['"]"""

_ORDER_LABEL_PATTERN = "|".join(ORDER_LABELS)


def extract_order_fields(
    pages: DataFrame, naming: NamingConfig = NamingConfig()
) -> DataFrame:
    """Replace ``html`` with the order record fields. ``order_number`` is null iff the page has no order label."""
    return parse_order_pages(pages, naming).drop("html", "page")


def parse_order_pages(
    pages: DataFrame,
    naming: NamingConfig = NamingConfig(),
    more_tags: Set[str] = frozenset(),
) -> DataFrame:
    """Add the order record fields and the parsed ``page``, which also includes elements matching ``more_tags``."""
    html = col("html")
    elements = col("page.elements")
    parsed_columns = {
        "page": parse_page(
            html,
            {"h3", "p", "button", "div", *more_tags},
            marked_by=_ORDER_LABEL_PATTERN,
        ),
        "hrefs": decode_attributes(col("hrefs")),
    }
    toolbar_elements = {
        "date_title": find_first(
            elements, lambda element: _is_title(element, DATE_TITLE)
        ),
        "total_titles": F.filter(
            elements, lambda element: _is_title(element, TOTAL_TITLE)
        ),
        "toolbar_rows": F.filter(
            elements, lambda element: matches_element(element, "div", ROW_CLASS)
        ),
        "actions": find_first(
            elements, lambda element: matches_element(element, "div", *ACTIONS_CLASSES)
        ),
    }
    containers = {
        "date_box": find_first(elements, _is_date_box),
        "total_box": find_first(elements, _is_total_box),
    }
    fields = {
        "order_number": _order_number(elements),
        "order_date": _first_paragraph(elements, col("date_box")),
        "order_total": _first_paragraph(elements, col("total_box")),
        "receipts": transform(F.filter(elements, _is_receipt_button), _receipt_link),
        "wine_notes": array_compact(
            transform(F.filter(elements, _is_wine_notes_button), _wine_notes_link)
        ),
        "wine_links": product_links(col("hrefs")),
        "download_dir": lit(naming.documents_folder),
    }
    return (
        prepare_for_parsing(pages)
        .withColumn("hrefs", extract_raw_hrefs(html))
        .withColumns(parsed_columns)
        .withColumns(toolbar_elements)
        .withColumns(containers)
        .withColumns(fields)
        .withColumn("pdf_path", printed_page_path(col("order_number"), naming))
        .drop("hrefs", *toolbar_elements, *containers)
    )


def find_pages_without_order(extracted: DataFrame) -> DataFrame:
    """Return the distinct fetches for which ``extract_order_fields`` found no order, with the failure reason."""
    reason = coalesce(fetch_failure_reason(), lit("no_order_label")).alias("reason")
    fetch_columns = ["member_id", "url", "fetch_id", "fetched_at", "http_status"]
    return (
        extracted.filter(~has_order_label()).select(*fetch_columns, reason).distinct()
    )


def has_order_label() -> Column:
    """Check whether a row from ``extract_order_fields`` is an order rather than a login form or error page."""
    return col("order_number").isNotNull()


def shows_order(html: Column) -> Column:
    """Check whether the HTML contains an order label, for jobs that don't need the extracted fields."""
    return (
        size(parse_page(html, tags=(), marked_by=_ORDER_LABEL_PATTERN)["elements"]) > 0
    )


def strip_order_label(text: Column) -> Column:
    """Strip a leading order label and colon. Text without that prefix is unchanged."""
    return regexp_replace(text, rf"\A(?:{_ORDER_LABEL_PATTERN}): ?", "")


def list_document_links(
    pages: DataFrame, naming: NamingConfig = NamingConfig()
) -> DataFrame:
    """Return one row per receipt or wine-notes link on an order page, with the order digits parsed from the link."""
    links_by_kind = create_map(lit(RECEIPT), "receipts", lit(WINE_NOTES), "wine_notes")
    return (
        extract_order_fields(filter_order_pages(pages))
        .select("fetch_id", "receipts", "wine_notes")
        .distinct()
        .select("fetch_id", explode(links_by_kind).alias("kind", "links"))
        .select("fetch_id", "kind", posexplode("links").alias("link_no", "link_url"))
        .withColumn("link_no", col("link_no") + 1)
        .withColumn("order_digits", order_digits_in_link(col("link_url"), naming))
    )


def count_extraction_gaps(pages: DataFrame) -> DataFrame:
    """Return daily counts of order pages, pages with no order record, and orders missing each field or link."""
    missing_checks = {
        "no_number": ~is_non_empty(col("order_number")),
        "no_date": ~is_non_empty(col("order_date")),
        "no_total": ~is_non_empty(col("order_total")),
        "no_receipt": size("receipts") == 0,
        "no_wine_notes": size("wine_notes") == 0,
    }
    flags = {
        "no_record": ~has_order_label(),
        **{name: has_order_label() & check for name, check in missing_checks.items()},
    }
    return (
        extract_order_fields(filter_order_pages(pages))
        .withColumns({"fetch_date": col("fetched_at").cast("date"), **flags})
        .select("fetch_id", "fetch_date", *flags)
        .distinct()
        .groupBy("fetch_date")
        .agg(
            count("*").alias("order_pages"),
            *(count_if(name).alias(name) for name in flags),
        )
    )


def _order_number(elements: Column) -> Column:
    label = find_first(
        elements, lambda element: element["own_text"].rlike(_ORDER_LABEL_PATTERN)
    )
    return strip_order_label(visible_text(col("page"), label))


def _is_title(element: Column, caption: str) -> Column:
    return matches_element(element, "h3", TITLE_CLASS) & visible_text(
        col("page"), element
    ).contains(caption)


def _is_date_box(element: Column) -> Column:
    return matches_element(element, "div") & (
        element["position"] == col("date_title.parent")
    )


def _is_total_box(element: Column) -> Column:
    return matches_element(element, "div", COLUMN_CLASS) & exists(
        "total_titles", lambda title: is_descendant(title, element)
    )


def _first_paragraph(elements: Column, container: Column) -> Column:
    paragraph = find_first(
        elements,
        lambda element: matches_element(element, "p")
        & is_descendant(element, container),
    )
    return visible_text(col("page"), paragraph)


def _is_receipt_button(element: Column) -> Column:
    return (
        matches_element(element, "button", "btn")
        & contains_ignore_case(element["own_text"], RECEIPT_CAPTION)
        & get_attribute(element, "onclick").contains(NAVIGATION)
        & exists("toolbar_rows", lambda row: is_descendant(element, row))
    )


def _receipt_link(button: Column) -> Column:
    """Extract the URL assigned to ``location.href``, without outer quotes. Trailing script text is not removed."""
    raw_href = trim_whitespace(
        split_part(get_attribute(button, "onclick"), lit(NAVIGATION), lit(2))
    )
    return absolute_url(btrim(raw_href, lit("'\";")), col("url"))


def _is_wine_notes_button(element: Column) -> Column:
    calls_endpoint = get_attribute(element, "onclick").contains(WINE_NOTES_ENDPOINT)
    return (
        matches_element(element, "button")
        & calls_endpoint
        & is_descendant(element, col("actions"))
    )


def _wine_notes_link(button: Column) -> Column:
    href = first_capture(get_attribute(button, "onclick"), QUOTED_NAVIGATION)
    return absolute_url(href, col("url"))


def order_header_fields(
    spark: SparkSession, data_dir: str, *, pages_folder: str = PAGES_FOLDER
) -> DataFrame:
    """Extract the order number, date and total from every saved order page, and derive its PDF archive path."""
    pages = filter_order_pages(CRAWLED_PAGES.read(spark, data_dir))
    extracted = extract_order_fields(pages, NamingConfig(pages_folder=pages_folder))
    return (
        extracted.filter(has_order_label())
        .select("fetch_id", *HEADER_FIELDS)
        .distinct()
    )


def order_document_links(
    spark: SparkSession, data_dir: str, *, order_prefix: str = ORDER_PREFIX
) -> DataFrame:
    """Extract the receipt and wine-notes links from the toolbar of every saved order page."""
    return list_document_links(
        CRAWLED_PAGES.read(spark, data_dir), NamingConfig(order_prefix)
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order pages with missing fields or links per day, to detect site layout changes."""
    return count_extraction_gaps(CRAWLED_PAGES.read(spark, data_dir))
