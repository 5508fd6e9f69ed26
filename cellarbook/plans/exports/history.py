"""Stored purchase history. Each export is a full snapshot of a member's history and replaces their existing rows.

The store contains the history ``rows`` and their source files, ``current_files``. A merge appends rows only for
members with a newer export. Superseded rows are filtered out on read and removed when their part is compacted.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cellarbook.operators.joins import filter_newer_records, lookup
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.sources.exports import (
    RECENCY_COLUMNS,
    get_accepted_files,
    read_exports,
    get_valid_records,
    split_lines,
)
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import KeyedTable, Store
from cellarbook.sources.tables import EXPORT_FIELDS, PURCHASES

log = logging.getLogger(__name__)

HISTORY_COLUMNS = ("member_id", "export_id", *EXPORT_FIELDS)
_FILE_SCHEMA = (
    "member_id BIGINT, download_date DATE, landed_at TIMESTAMP_NTZ, export_id BIGINT"
)
_SALT_COLUMNS = ("product_code", "purchase_date")


def current_files(store: Store) -> KeyedTable:
    """Return the table that tracks each member's current export."""
    return KeyedTable(
        store, "current_files", StructType.fromDDL(_FILE_SCHEMA), ["member_id"]
    )


def read_history(store: Store) -> DataFrame:
    """Read each member's current rows. ``export_id`` is null for rows that predate all exports."""
    rows = store.read("rows")
    parts = store.parts("rows")
    if not parts or parts[0].number + 1 == store.next_number():
        return rows
    return _drop_superseded_rows(
        rows, current_files(store).versions(), since=parts[0].number
    )


def merge_exports(purchases: DataFrame, files: DataFrame, store: Store) -> int:
    """Replace each member's rows with their latest accepted export, and return the number of members changed.

    ``purchases`` seeds the history and is read only when the store is empty.
    """
    file_table = current_files(store)
    is_first_run = store.is_empty()
    updates = stage(
        keep_max_per_key(get_accepted_files(files), ["member_id"], RECENCY_COLUMNS)
    )
    if not is_first_run:
        updates = stage(
            filter_newer_records(
                updates, file_table.versions(), ["member_id"], RECENCY_COLUMNS
            ).drop("replaces")
        )
    num_changed_members = updates.count()
    if num_changed_members == 0 and not is_first_run:
        return 0

    rows = get_valid_records(
        split_lines(files.join(broadcast_if_small(updates), "export_id", "left_semi"))
    )
    if is_first_run:
        seed_rows = lookup(
            purchases,
            updates.select("member_id"),
            ["member_id"],
            spread_by=_SALT_COLUMNS,
            how="left_anti",
        )
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)
    with store.commit() as commit:

        def compact(existing: DataFrame) -> DataFrame:
            return _drop_superseded_rows(
                existing,
                commit.read(file_table.dataset),
                since=store.parts("rows")[0].number,
            )

        file_table.add(commit, updates)
        commit.append("rows", rows.select(*HISTORY_COLUMNS), compact)
    return num_changed_members


def _drop_superseded_rows(
    rows: DataFrame, file_versions: DataFrame, since: int
) -> DataFrame:
    """Drop rows from superseded exports. Only members with a file committed after the oldest part can have any."""
    latest_files = keep_max_per_key(
        file_versions.filter(col("commit_no") > since), ["member_id"], ["commit_no"]
    )
    current_ids = stage(
        latest_files.select("member_id", col("export_id").alias("current_id"))
    )
    return (
        lookup(rows, current_ids, ["member_id"], spread_by=_SALT_COLUMNS, how="left")
        .filter(col("current_id").isNull() | (col("export_id") == col("current_id")))
        .select(*HISTORY_COLUMNS)
    )


def export_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge newly landed exports into the stored purchase history, and return the history."""
    store = Store(spark, output)
    files = read_exports(spark, data_dir, csv_dir, member_id)
    num_changed_members = merge_exports(
        PURCHASES.read_if_present(spark, data_dir), files, store
    )
    log.info("Replaced or added the history of %d members", num_changed_members)
    return read_history(store)
