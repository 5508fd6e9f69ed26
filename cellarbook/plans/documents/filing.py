"""Match downloaded PDFs to the orders that link to them.

These jobs read file listings and write manifests. They never open, move or delete a downloaded file. A
document is keyed by its kind (receipt or wine notes) and the digits of its order number.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from cellarbook.functions.shop import (
    DOCUMENTS_FOLDER,
    ORDER_PREFIX,
    RECEIPT,
    WINE_NOTES,
    NamingConfig,
    document_path,
    order_digits_in_file_name,
    order_digits_in_link,
)
from cellarbook.operators.joins import salted_join
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.sources.downloads import read_downloads
from cellarbook.sources.store import Store
from cellarbook.sources.tables import ORDER_RECORDS

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["kind", "order_digits"]


def extract_document_links(order_records: DataFrame, naming: NamingConfig) -> DataFrame:
    """Explode records into one row per receipt or wine-notes link, with its ``order_digits`` (null if absent)."""
    links_by_kind = create_map(lit(RECEIPT), "receipts", lit(WINE_NOTES), "wine_notes")
    return (
        order_records.select("record_id", explode(links_by_kind).alias("kind", "links"))
        .select("record_id", "kind", explode("links").alias("link_url"))
        .dropna(subset="link_url")
        .withColumn("order_digits", order_digits_in_link(col("link_url"), naming))
    )


def get_linked_documents(order_records: DataFrame, naming: NamingConfig) -> DataFrame:
    """Return the distinct keys of the documents that order records link to."""
    return (
        extract_document_links(order_records, naming)
        .select(*DOCUMENT_KEY)
        .dropna()
        .distinct()
    )


def with_order_digits(downloads: DataFrame, naming: NamingConfig) -> DataFrame:
    """Add ``order_digits`` parsed from the file name; null if the file is not an order PDF."""
    return downloads.withColumn(
        "order_digits", order_digits_in_file_name(col("file_path"), naming)
    )


def filter_received_files(
    downloads: DataFrame, kind: str, naming: NamingConfig
) -> DataFrame:
    """Filter the listings to non-empty order PDFs of the given kind, adding their ``order_digits``."""
    non_empty_files = downloads.filter((col("kind") == kind) & (col("size_bytes") > 0))
    return with_order_digits(non_empty_files, naming).dropna(subset="order_digits")


def get_latest_files(
    downloads: DataFrame, naming: NamingConfig, *aggregates: Column
) -> DataFrame:
    """Return each document's latest PDF and archive path, plus any ``aggregates`` over all its PDFs.

    Ties on modification time are broken by the greatest file path.
    """
    order_pdfs = (
        with_order_digits(downloads, naming)
        .filter(col("kind").isin(RECEIPT, WINE_NOTES))
        .dropna()
    )
    latest_file = F.max(
        struct("modified_at", col("file_path").alias("source_path"))
    ).alias("newest")
    file_columns = {
        "source_path": col("newest.source_path"),
        "modified_at": col("newest.modified_at"),
        "target_path": document_path(col("kind"), col("order_digits"), naming),
    }
    return (
        order_pdfs.groupBy(*DOCUMENT_KEY)
        .agg(latest_file, *aggregates)
        .withColumns(file_columns)
        .drop("newest")
    )


def write_manifest(
    order_records: DataFrame, downloads: DataFrame, store: Store, naming: NamingConfig
) -> DataFrame:
    """Write the ``manifest``, ``missing_documents`` and ``unnumbered_links`` datasets, and return the manifest."""
    document_files = get_linked_documents(order_records, naming).join(
        get_latest_files(downloads, naming), DOCUMENT_KEY, "left"
    )
    with store.commit() as commit:
        manifest = commit.write_and_read("manifest", document_files)
        counts = commit.write_all(
            missing_documents=manifest.filter(col("source_path").isNull()).select(
                *DOCUMENT_KEY
            ),
            unnumbered_links=extract_document_links(order_records, naming)
            .filter(isnull("order_digits"))
            .drop("order_digits"),
        )
    log.info("Could not file: %s", counts)
    return manifest


def find_unfiled_files(
    order_records: DataFrame, downloads: DataFrame, naming: NamingConfig
) -> DataFrame:
    """Return the files excluded from the manifest, with the reason for each."""
    distinct_files = downloads.groupBy("kind", "file_path").agg(
        F.max("modified_at").alias("modified_at")
    )
    matched_files = get_latest_files(downloads, naming).join(
        get_linked_documents(order_records, naming), DOCUMENT_KEY
    )
    reason = (
        when(col("order_digits").isNull(), "not_order_pdf")
        .when(col("source_path").isNull(), "unclaimed")
        .otherwise("superseded")
    )
    matched_paths = matched_files.select(*DOCUMENT_KEY, "source_path")
    return (
        salted_join(
            with_order_digits(distinct_files, naming),
            matched_paths,
            DOCUMENT_KEY,
            spread_by=["file_path"],
            how="left",
        )
        .filter(~col("file_path").eqNullSafe(col("source_path")))
        .select("kind", "file_path", "modified_at", reason.alias("reason"))
    )


def summarise_folders(downloads: DataFrame) -> DataFrame:
    """Return each folder's PDF counts, total size and latest PDF, using the latest listing of each path."""
    listings = downloads.filter(col("file_path").endswith(".pdf")).select(
        "file_path", "modified_at", "size_bytes"
    )
    return (
        keep_max_per_key(listings, ["file_path"], ["modified_at", "size_bytes"])
        .groupBy(regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"))
        .agg(
            count("*").alias("pdf_files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            max_by("file_path", struct("modified_at", "file_path")).alias(
                "newest_path"
            ),
            F.max("modified_at").alias("newest_at"),
        )
    )


def order_document_filing(
    spark: SparkSession,
    data_dir: str,
    *,
    order_prefix: str = ORDER_PREFIX,
    documents_folder: str = DOCUMENTS_FOLDER,
    download_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Match each order's receipt and wine notes to the latest downloaded PDF, and return the manifest."""
    naming = NamingConfig(order_prefix, documents_folder=documents_folder)
    downloads = read_downloads(spark, data_dir, download_dir)
    return write_manifest(
        ORDER_RECORDS.read(spark, data_dir), downloads, Store(spark, output), naming
    )


def download_leftovers(
    spark: SparkSession,
    data_dir: str,
    *,
    order_prefix: str = ORDER_PREFIX,
    download_dir: str | None = None,
) -> DataFrame:
    """List the downloaded files excluded from the manifest: superseded, unreferenced, or not an order PDF."""
    downloads = read_downloads(spark, data_dir, download_dir)
    return find_unfiled_files(
        ORDER_RECORDS.read(spark, data_dir), downloads, NamingConfig(order_prefix)
    )


def download_folder_inventory(
    spark: SparkSession, data_dir: str, *, download_dir: str | None = None
) -> DataFrame:
    """Summarise each download folder's PDFs: file count, total size, empty file count and latest file."""
    return summarise_folders(read_downloads(spark, data_dir, download_dir))
