"""Per-member purchase reports.

To mitigate skew from high-volume trade accounts, each report pre-aggregates by member and a second column.
The remaining rows per member are bounded by the number of distinct dates, types or regions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, struct, when

from cellarbook.functions.wine import drink_end_year
from cellarbook.operators.ranking import most_frequent, top_per_group
from cellarbook.plans.purchases.cleaning import read_cleaned, read_parsed
from cellarbook.plans.purchases.summary import (
    TOP_REGIONS,
    final_aggregates,
    partial_aggregates,
)


def summarise_members(purchases: DataFrame) -> DataFrame:
    """Summarise purchases per member, including distinct purchase days and the most frequent product type."""
    # Grouping sets aggregate by type and by day in one scan. The per-day rows are only used to count days.
    grouped = (
        purchases.withColumn("day", col("purchase_date"))
        .groupingSets(
            [["member_id", "product_type"], ["member_id", "day"]],
            "member_id",
            "product_type",
            "day",
        )
        .agg(
            when(grouping("product_type") == 0, struct(*partial_aggregates())).alias(
                "of_type"
            )
        )
    )
    return (
        grouped.select("*", "of_type.*")
        .groupBy("member_id")
        .agg(
            *final_aggregates(),
            count("day").alias("purchase_days"),
            most_frequent("product_type", "purchases").alias("top_type"),
        )
    )


def rank_member_regions(purchases: DataFrame, top: int = TOP_REGIONS) -> DataFrame:
    """Return each member's top regions by purchase count. Shares exclude purchases with no region."""
    counts = (
        purchases.filter(col("region_code").isNotNull())
        .groupBy("member_id", "region_code")
        .agg(count("*").alias("purchases"))
        .withColumn(
            "share",
            col("purchases") / F.sum("purchases").over(Window.partitionBy("member_id")),
        )
    )
    ranked = top_per_group(
        counts, ["member_id"], [desc("purchases"), "region_code"], top
    )
    return ranked.select("member_id", "position", "region_code", "purchases", "share")


def count_readiness(purchases: DataFrame, year: int) -> DataFrame:
    """Count each member's wines that are before, within or past their drinking window in the given year."""
    start = col("drink_start_year")
    end = col("drink_end_year")
    return (
        purchases.withColumn("drink_end_year", drink_end_year(col("drink_date")))
        .groupBy("member_id")
        .agg(
            count_if(start > year).alias("too_young"),
            count_if((start <= year) & (end >= year)).alias("ready"),
            count_if((start <= year) & (end < year)).alias("past"),
            count_if(start.isNull()).alias("no_window"),
            F.min(when(start > year, start)).alias("next_start_year"),
        )
    )


def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a purchase summary per member: count, total, mean, ranges and most frequent product type."""
    return summarise_members(read_cleaned(spark, data_dir))


def member_top_regions(
    spark: SparkSession, data_dir: str, *, top: int = TOP_REGIONS
) -> DataFrame:
    """Return each member's top regions by purchase count."""
    return rank_member_regions(read_parsed(spark, data_dir), top)


def member_drink_readiness(
    spark: SparkSession, data_dir: str, *, year: int = 2026
) -> DataFrame:
    """Count each member's wines that are too young, ready to drink or past their drinking window."""
    return count_readiness(read_parsed(spark, data_dir), year)
