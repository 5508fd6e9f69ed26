"""Incrementally load exports into a purchase table, processing each file exactly once.

Three output datasets are committed together: ``purchases``, ``quarantine`` for rejected files and records,
and ``files``, an audit log of processed files that lets a rerun skip them.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cellarbook.operators.joins import prefilter
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.sources.exports import (
    read_exports,
    get_valid_records,
    get_rejects,
    split_lines,
)
from cellarbook.sources.scratch import scratch_scope, stage
from cellarbook.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of one run: the number of rows loaded and of files or records quarantined."""

    rows: int
    quarantined: int
    columns: list[str]


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's status and its counts of valid records, malformed records and missing product names."""
    return lines.groupBy("export_id", "member_id", "status", "download_date").agg(
        count_if("is_record").alias("records"),
        count("text").alias("malformed"),
        count_if(col("is_record") & col("product_name").isNull()).alias("nameless"),
    )


def append_exports(
    files: DataFrame,
    store: Store,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    commit_number: int | None = None,
) -> LoadReport:
    """Apply ``transform`` to the records of unprocessed files and append them to the store."""
    with scratch_scope():
        if not store.is_empty():
            # Compare IDs first to avoid shuffling the audit log or the contents of already processed files.
            incoming_ids = stage(files.select("export_id"))
            processed_files = prefilter(
                store.read("files"), incoming_ids, ["export_id"]
            )
            new_ids = stage(
                incoming_ids.join(processed_files, "export_id", "left_anti")
            )
            if new_ids.isEmpty():
                return LoadReport(0, 0, store.read("purchases").columns)
            files = files.join(broadcast_if_small(new_ids), "export_id", "left_semi")

        lines = stage(split_lines(files))
        datasets = {
            "purchases": transform(get_valid_records(lines)),
            "quarantine": get_rejects(lines),
            "files": audit_files(lines),
        }
        with store.commit(number=commit_number) as commit:
            counts = commit.side_by_side(commit.append, datasets)
    return LoadReport(
        counts["purchases"], counts["quarantine"], datasets["purchases"].columns
    )


def export_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load members' exports into one raw purchase table, quarantining invalid data, and return the table."""
    store = Store(spark, output)
    log.info(
        "%s", append_exports(read_exports(spark, data_dir, csv_dir, member_id), store)
    )
    return store.read("purchases")


def export_file_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None,
) -> DataFrame:
    """Validate each export, reporting its download date, header status and number of valid records."""
    return audit_files(split_lines(read_exports(spark, data_dir, csv_dir, member_id)))
