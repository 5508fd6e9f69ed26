"""Build a purchase report for each export file: load, clean and summarise in one job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, format_string, lit

from cellarbook.plans.purchases.cleaning import clean_purchases
from cellarbook.plans.purchases.summary import build_report, report_lines
from cellarbook.sources.exports import (
    FILE_OK,
    read_exports,
    get_valid_records,
    get_rejects,
    split_lines,
)
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.scratch import scratch_scope, stage
from cellarbook.sources.store import Store

log = logging.getLogger(__name__)


def write_reports(files: DataFrame, type_labels: DataFrame, store: Store) -> None:
    """Write the cleaned ``purchases``, the ``reports``, their ``text`` rendering, and the ``quarantine``."""
    with scratch_scope(), store.commit() as commit:
        lines = stage(split_lines(files))
        cleaned = commit.write_and_read(
            "purchases", clean_purchases(get_valid_records(lines), type_labels)
        )
        accepted_ids = (
            lines.filter(col("status") == FILE_OK).select("export_id").distinct()
        )
        reports = commit.write_and_read("reports", build_report(cleaned, accepted_ids))
        text = array_join(report_lines(format_string("Export %d", "export_id")), "\n")
        num_reports = commit.write(
            "text",
            reports.select(concat(text, lit("\n")).alias("value")),
            file_format="text",
        )
        num_quarantined = commit.write("quarantine", get_rejects(lines))
    log.info(
        "Reported on %d files; set aside %d files and records",
        num_reports,
        num_quarantined,
    )


def export_report(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report on every accepted export: totals, ranges, and counts by type, band and region."""
    store = Store(spark, output)
    write_reports(
        read_exports(spark, data_dir, csv_dir, member_id),
        read_type_labels(spark, data_dir),
        store,
    )
    return store.read("reports")
