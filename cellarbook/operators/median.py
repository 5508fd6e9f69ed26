"""Exact medians computed without sorting or collecting an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, floor


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Compute the median per key from a frequency table of values and their counts.

    Counts are first aggregated into narrow value buckets to locate the one or two buckets that contain each
    group's median, and only those are sorted. Groups with no non-null values are omitted.
    """
    value = col(value_col)
    bucketed = df.filter(value.isNotNull()).select(
        *keys, value_col, count_col, floor(64 * asinh(value)).alias("_range")
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "_range")
        .agg(F.sum(count_col).alias(count_col))
        .withColumn("_total", F.sum(count_col).over(group_window))
        .withColumn(
            "_below",
            F.sum(count_col).over(group_window.orderBy("_range")) - col(count_col),
        )
        .filter(_contains_median_rank(count_col))
        .drop(count_col)
    )
    bucket_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(median_buckets, [*keys, "_range"])
        .withColumn(
            "_below",
            col("_below") + F.sum(count_col).over(bucket_window) - col(count_col),
        )
        .filter(_contains_median_rank(count_col))
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _contains_median_rank(count_col: str) -> Column:
    """Check whether a row's rank range, which starts after ``_below``, includes one of the group's two middle ranks."""
    count_below = col("_below")
    total = col("_total")
    return (2 * count_below <= total) & (2 * (count_below + col(count_col)) >= total)
