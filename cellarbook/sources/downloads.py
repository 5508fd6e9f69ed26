"""File listings for the crawler's browser download folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cellarbook.functions.shop import RECEIPT, WINE_NOTES
from cellarbook.sources import filesystem
from cellarbook.sources.listing import list_files
from cellarbook.sources.tables import DOWNLOADS


def read_downloads(
    spark: SparkSession, data_dir: str, download_dir: str | None = None
) -> DataFrame:
    """Return one row per file, from ``download_dir`` if given, otherwise from the ``downloads`` table."""
    return (
        DOWNLOADS.read(spark, data_dir)
        if download_dir is None
        else list_download_folder(spark, download_dir)
    )


def list_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files using the ``downloads`` schema, without opening them.

    Files directly in a folder named ``wine_notes`` are classified as wine notes, and all others as receipts.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no download folder {folder}")
    kind = when(
        col("file_path").rlike(rf"/{WINE_NOTES}/[^/]*+\z"), WINE_NOTES
    ).otherwise(RECEIPT)
    return list_files(spark, folder).select(
        "file_path", kind.alias("kind"), "modified_at", "size_bytes"
    )
