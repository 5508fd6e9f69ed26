"""Site-specific conventions for the shop's URLs, order numbers and document names."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    map_from_arrays,
    nullif,
    substring_index,
    try_element_at,
    when,
)

from cellarbook.functions.text import (
    ascii_upper,
    contains_ignore_case,
    first_capture,
    is_non_empty,
)

LOGIN_PATH = "/login"
ACCOUNT_PATH = "/my-account/"
HISTORY_PATH = "/my-account/order-history/"
ORDER_PATH = "/my-account/order-details/"
PRODUCT_PATH = "/product/"
RECEIPT_ENDPOINT = "https://www.shop.example/CustomFileDownload/DownloadInvoice"
ORDER_PREFIX = "WEB-"
SIGNED_IN_MARKER = "logout"

RECEIPT = "receipt"
WINE_NOTES = "wine_notes"

# Archive directories for order page PDFs and each type of downloaded document.
PAGES_FOLDER = "order_details"
DOCUMENTS_FOLDER = "Data"
DOCUMENT_DIRS = {RECEIPT: "receipts", WINE_NOTES: "wine_notes"}

# How long the crawler waits for a download.
WAIT_SECONDS = 5.0


@dataclass(frozen=True)
class NamingConfig:
    """Settings that vary by site and archive: the order number prefix and the document directories."""

    order_prefix: str = ORDER_PREFIX
    pages_folder: str = PAGES_FOLDER
    documents_folder: str = DOCUMENTS_FOLDER


def is_login_attempt(http_method: Column, url: Column) -> Column:
    return (http_method == "POST") & url.endswith(LOGIN_PATH)


def is_signed_in(html: Column) -> Column:
    """Check for the logout marker, which only authenticated pages contain. A null response counts as signed out."""
    return contains_ignore_case(html, SIGNED_IN_MARKER)


def order_digits_in_link(link: Column, naming: NamingConfig = NamingConfig()) -> Column:
    """Extract the digits of the first order number in a download link as a string, or null if there is none."""
    return first_capture(link, f"orderNumber={re.escape(naming.order_prefix)}([0-9]++)")


def order_digits_in_file_name(
    file_path: Column, naming: NamingConfig = NamingConfig()
) -> Column:
    """The digits of an order PDF such as ``WEB-123 (1).pdf``, as text; null for any other file."""
    file_name = substring_index(file_path, "/", -1)
    return first_capture(
        file_name, rf"(?s)\A{re.escape(naming.order_prefix)}([0-9]++).*\.pdf\z"
    )


def extract_product_code(link: Column) -> Column:
    """Extract and uppercase the code at the end of a product link. Return null if the code is missing."""
    return nullif(ascii_upper(substring_index(link, PRODUCT_PATH, -1)), lit(""))


def receipt_url(order_number: Column, endpoint: str = RECEIPT_ENDPOINT) -> Column:
    """Build the URL of an order's receipt. The order number is not URL-encoded."""
    return concat(lit(f"{endpoint}?orderNumber="), order_number)


def printed_page_path(
    order_number: Column, naming: NamingConfig = NamingConfig()
) -> Column:
    """Build the archive path for an order page PDF."""
    file_stem = when(is_non_empty(order_number), order_number).otherwise(
        "unknown_order"
    )
    return concat(lit(f"{naming.pages_folder}/"), file_stem, lit(".pdf"))


def document_path(
    doc_type: Column, order_digits: Column, naming: NamingConfig = NamingConfig()
) -> Column:
    """Build the archive path for a receipt or wine notes. Return null for any other document type."""
    folder_by_type = map_from_arrays(
        lit(list(DOCUMENT_DIRS)), lit(list(DOCUMENT_DIRS.values()))
    )
    folder = concat(
        lit(f"{naming.documents_folder}/"), try_element_at(folder_by_type, doc_type)
    )
    return concat(folder, lit("/"), doc_type, lit("_"), order_digits, lit(".pdf"))
