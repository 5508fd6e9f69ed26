"""Data quality reports: raw column profiles, data lost during cleaning and unmapped region codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    trunc,
    when,
)

from cellarbook.functions import wine
from cellarbook.functions.dates import parse_export_date
from cellarbook.functions.money import parse_price, total_price
from cellarbook.functions.text import ascii_upper, is_non_empty
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.purchases.cleaning import filter_with_product_code, read_parsed
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.purchases import read_purchases
from cellarbook.sources.tables import EXPORT_FIELDS


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the row, null, empty and distinct counts and the maximum length of each export column."""
    value_counts = (
        raw_df.unpivot([], list(EXPORT_FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count for each column so that it still appears when the input is empty.
    zero_counts = raw_df.sparkSession.range(1).select(
        explode(lit(list(EXPORT_FIELDS))).alias("column_name"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def count_cleaning_losses(raw_df: DataFrame) -> DataFrame:
    """Count rows dropped by cleaning, and missing or invalid values in the remaining rows, per load month."""
    name = col("product_name")
    raw_date = col("purchase_date")
    raw_price = col("purchase_price")
    loss_conditions = {
        "missing_dates": ~is_non_empty(raw_date),
        "bad_dates": is_non_empty(raw_date) & parse_export_date(raw_date).isNull(),
        "missing_prices": ~is_non_empty(raw_price),
        "bad_prices": is_non_empty(raw_price) & col("price").isNull(),
        "unbanded": col("price") <= 0,
        "missing_codes": ~is_non_empty(col("product_code")),
        "no_vintage": wine.vintage(name).isNull(),
        "no_drink_start": wine.drink_start_year(col("drink_date")).isNull(),
    }
    has_name = is_non_empty(name)
    return (
        raw_df.withColumn("price", parse_price(raw_price))
        .groupBy(trunc(col("loaded_at").cast("date"), "month").alias("load_month"))
        .agg(
            F.count("*").alias("loaded"),
            count_if(~has_name).alias("dropped"),
            *(
                count_if(has_name & condition).alias(metric)
                for metric, condition in loss_conditions.items()
            ),
        )
    )


def find_unmapped_regions(purchases: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Return unmapped region codes with purchase metrics and a label suggested from the upper-cased code."""
    labels = broadcast_if_small(type_labels)
    unmapped = (
        filter_with_product_code(purchases)
        .join(labels, "region_code", "left_anti")
        .groupBy("region_code")
        .agg(
            F.count("*").alias("purchases"),
            count_distinct("product_code").alias("products"),
            count_distinct("member_id").alias("buyers"),
            total_price(col("purchase_price")).alias("spend"),
        )
    )
    suggestions = labels.select(
        col("region_code").alias("upper_code"), col("label").alias("suggested_label")
    )
    with_upper_code = unmapped.withColumn("upper_code", ascii_upper(col("region_code")))
    return with_upper_code.join(suggestions, "upper_code", "left").drop("upper_code")


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five raw export columns before cleaning."""
    return profile_columns(read_purchases(spark, data_dir))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows cleaning drops and how many values it sets to null, per load month."""
    return count_cleaning_losses(read_purchases(spark, data_dir))


def unmapped_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the region codes missing from the product type lookup table, so that they can be added."""
    return find_unmapped_regions(
        read_parsed(spark, data_dir), read_type_labels(spark, data_dir)
    )
