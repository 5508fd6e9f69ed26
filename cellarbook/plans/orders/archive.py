"""Archive every saved order page as a PDF.

The archive is a table with one PDF per fetch, because billions of small files would overwhelm a file system.
``unpack_archive`` exports any subset of it as individual files, one per order.
"""

import logging
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    struct,
)

from cellarbook.functions.pdf import render_pdf
from cellarbook.functions.shop import PAGES_FOLDER, NamingConfig
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.crawl.pages import FETCH_ORDER, filter_order_pages
from cellarbook.plans.orders.extraction import has_order_label, parse_order_pages
from cellarbook.plans.orders.records import ORDER_KEY
from cellarbook.sources import filesystem
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES

log = logging.getLogger(__name__)


def render_order_pdfs(
    pages: DataFrame, naming: NamingConfig = NamingConfig()
) -> DataFrame:
    """Return one row per fetch containing an order, with its file names, rendered ``pdf`` and PDF checksum.

    ``pdf_path`` is the archive name and can collide across orders. ``file_name`` is unique per order.
    """
    orders = parse_order_pages(
        filter_order_pages(pages).dropDuplicates(["fetch_id"]), naming
    ).filter(has_order_label())
    file_name = _file_name(naming).alias("file_name")
    pdf = render_pdf(col("html")).alias("pdf")
    rendered = orders.select(
        "fetch_id", *ORDER_KEY, "fetched_at", "pdf_path", file_name, pdf
    )
    return rendered.withColumns(
        {"size_bytes": length("pdf").cast("long"), "sha256": sha2("pdf", 256)}
    )


def unpack_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Write each order's latest PDF to a file under a new directory, and return its ``fetch_id`` and ``file_path``.

    Files are written on the executors. Writes are idempotent, so failed tasks can be retried safely.
    """
    spark = archive.sparkSession
    output_uri = filesystem.to_arrow_uri(spark, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                file_system.create_dir(parent)
            for path, pdf in zip(paths, batch["pdf"]):
                with file_system.open_output_stream(path) as file:
                    file.write(pdf.as_buffer())
            yield batch.select(["fetch_id", "file_name"])

    latest_ids = (
        archive.groupBy(*ORDER_KEY)
        .agg(F.max(struct(*FETCH_ORDER)).alias("newest"))
        .select("newest.fetch_id")
    )
    latest = archive.join(
        broadcast_if_small(stage(latest_ids)), "fetch_id", "left_semi"
    )
    written = latest.select("fetch_id", "file_name", "pdf").mapInArrow(
        write_files, "fetch_id LONG, file_name STRING"
    )
    file_path = concat(
        lit(f"{filesystem.qualify_path(spark, output_dir)}/"), "file_name"
    )
    return stage(written.select("fetch_id", file_path.alias("file_path")))


def _file_name(naming: NamingConfig) -> Column:
    """Build a file name, unique by member ID and URL hash. Sanitise and truncate the order number, as it is scraped."""
    sanitised = left(regexp_replace("order_number", r"[^\w-]++", "_"), lit(100))
    order_number = coalesce(nullif(sanitised, lit("")), lit("unknown_order"))
    url_hash = left(sha2("url", 256), lit(16))
    return format_string(
        "%s/%d/%s_%s.pdf", lit(naming.pages_folder), "member_id", order_number, url_hash
    )


def order_page_pdf_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    unpack: bool = False,
    pages_folder: str = PAGES_FOLDER,
    output: str | None = None,
) -> DataFrame:
    """Render every saved order page to a PDF under its archive name, and return the archive.

    With ``unpack``, the result also includes the ``file_path`` of each PDF that was written to a file.
    """
    rendered = render_order_pdfs(
        CRAWLED_PAGES.read(spark, data_dir), NamingConfig(pages_folder=pages_folder)
    )
    with Store(spark, output).commit() as commit:
        archive = commit.write_and_read("archive", rendered)
        if not unpack:
            return archive
        files = unpack_archive(archive, commit.path("files"))
    log.info("Wrote %d files to %s", files.count(), commit.path("files"))
    return archive.join(broadcast_if_small(files), "fetch_id", "left")
