"""Change detection between a member's consecutive exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    struct,
)

from cellarbook.functions.dates import start_of_minute
from cellarbook.operators.ranking import aggregate_preceding
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.sources.exports import (
    RECENCY_COLUMNS,
    get_accepted_files,
    read_exports,
    split_lines,
)
from cellarbook.sources.scratch import checkpoint, stage
from cellarbook.sources.tables import EXPORT_FIELDS


def pair_successive_files(files: DataFrame) -> DataFrame:
    """Pair each accepted file with its ``previous_export_id``, excluding each member's first file."""
    with_previous = aggregate_preceding(
        checkpoint(get_accepted_files(files)),
        "previous",
        F.max,
        struct(*RECENCY_COLUMNS),
        keys=["member_id"],
        order=RECENCY_COLUMNS,
        chunk=struct(
            "download_date", start_of_minute(col("landed_at")).alias("landed_at")
        ),
    )
    return with_previous.select(
        "export_id", col("previous.export_id").alias("previous_export_id")
    ).dropna()


def compare_exports(files: DataFrame) -> DataFrame:
    """Return the distinct records whose occurrence count differs between a file and the previous one.

    Each file is used in at most two comparisons and is parsed only once. Files not used in any
    comparison aren't parsed.
    """
    comparison_keys = ["export_id", "previous_export_id"]
    comparisons_by_file = stage(
        pair_successive_files(files)
        .select(
            struct(*comparison_keys).alias("comparison"),
            explode(array(*comparison_keys)).alias("file_id"),
        )
        .groupBy(col("file_id").alias("export_id"))
        .agg(collect_list("comparison").alias("comparisons"))
    )
    is_later_file = col("file_id") == col("export_id")
    return (
        split_lines(files.join(broadcast_if_small(comparisons_by_file), "export_id"))
        .filter("is_record")
        .select(
            col("export_id").alias("file_id"), inline("comparisons"), *EXPORT_FIELDS
        )
        .groupBy(*comparison_keys, *EXPORT_FIELDS)
        .agg(
            count_if(~is_later_file).alias("copies_before"),
            count_if(is_later_file).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def export_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None
) -> DataFrame:
    """Return the records that were added, removed or modified between each member's consecutive exports."""
    return compare_exports(read_exports(spark, data_dir, csv_dir, member_id))
