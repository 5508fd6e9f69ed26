"""Read raw purchase records from the ``purchases`` table or directly from a folder of exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.sources.exports import (
    RECENCY_COLUMNS,
    ExportFolder,
    get_accepted_files,
    split_lines,
)
from cellarbook.sources.scratch import stage
from cellarbook.sources.tables import EXPORT_FIELDS, PURCHASES


def read_purchases(
    spark: SparkSession, data_dir: str, member_id: int | None = None
) -> DataFrame:
    """Read the ``purchases`` table, falling back to each member's latest CSV export in ``data_dir``.

    If ``member_id`` is not given, a single export with no member ID is assigned to member 0. Multiple such
    exports raise ``ValueError``, since they may belong to different members.
    """
    if PURCHASES.exists(spark, data_dir):
        return PURCHASES.read(spark, data_dir)
    if (
        member_id is None
        and ExportFolder(spark, data_dir).read().filter(isnull("member_id")).count() > 1
    ):
        raise ValueError(
            f"{data_dir} has several exports without an owner. Add a manifest, or, if they are one member's, "
            "run purchase_clean_table with a member id and use its output as the data folder"
        )
    files = ExportFolder(spark, data_dir, member_id or 0).read()
    latest_exports = stage(
        keep_max_per_key(
            get_accepted_files(files), ["member_id"], RECENCY_COLUMNS
        ).select("export_id")
    )
    if latest_exports.isEmpty():
        raise FileNotFoundError(
            f"{data_dir} has neither a {PURCHASES.name} table nor a CSV export"
        )
    lines = split_lines(
        files.join(broadcast_if_small(latest_exports), "export_id", "left_semi")
    )
    return lines.filter("is_record").select(
        "member_id", *EXPORT_FIELDS, col("landed_at").alias("loaded_at")
    )
