"""Spending trends over time.

Window functions run on daily, monthly or quarterly totals, so partition size is bounded by the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    try_divide,
    when,
)

from cellarbook.functions.money import to_pence, round_to_pence, total_price
from cellarbook.plans.purchases.cleaning import filter_dated, read_cleaned, read_parsed


def build_spend_timeline(purchases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute purchase count, spend, running spend and days since the previous purchase, per key and date."""
    daily_totals = (
        filter_dated(purchases)
        .groupBy(*keys, "purchase_date")
        .agg(
            count("*").alias("purchases"),
            total_price(col("purchase_price")).alias("spend"),
        )
    )
    date_window = Window.partitionBy(*keys).orderBy("purchase_date")
    return daily_totals.withColumns(
        {
            "running_spend": F.sum(to_pence(col("spend"))).over(date_window) / 100,
            "days_since_previous": datediff(
                "purchase_date", lag("purchase_date").over(date_window)
            ),
        }
    )


def compute_seasonality(purchases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum spend per key and calendar month across years, with its share of the key's total if that is positive."""
    monthly_totals = (
        filter_dated(purchases)
        .groupBy(*keys, "purchase_month")
        .agg(total_price(col("purchase_price")).alias("spend"))
    )
    return monthly_totals.withColumn(
        "share",
        _safe_ratio(col("spend"), F.sum("spend").over(Window.partitionBy(*keys))),
    )


def compare_quarters(purchases: DataFrame) -> DataFrame:
    """Compute buyers and spend per product type and quarter, with a year-over-year spend comparison."""
    quarterly_totals = (
        filter_dated(purchases)
        .groupBy("product_type", "purchase_year", "purchase_quarter")
        .agg(
            count_distinct("member_id").alias("buyers"),
            total_price(col("purchase_price")).alias("spend"),
        )
    )
    prior_year_window = (
        Window.partitionBy("product_type", "purchase_quarter")
        .orderBy("purchase_year")
        .rangeBetween(-1, -1)
    )
    with_prior_spend = quarterly_totals.withColumn(
        "prior_spend", F.max("spend").over(prior_year_window)
    )
    return with_prior_spend.withColumn(
        "spend_ratio", _safe_ratio(col("spend"), col("prior_spend"))
    )


def _safe_ratio(spend: Column, base: Column) -> Column:
    """Divide spend by base, or return null if base rounds to zero pence or is negative (net refunds)."""
    return when(round_to_pence(base) > 0, try_divide(spend, base))


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend and running total for each purchase date."""
    return build_spend_timeline(read_parsed(spark, data_dir)).select(
        "purchase_date", "spend", "running_spend"
    )


def member_spend_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's spend per purchase date, running total and days between purchases."""
    return build_spend_timeline(read_parsed(spark, data_dir), ["member_id"])


def monthly_pattern_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product type's spend per calendar month and the month's share of the type's total."""
    return compute_seasonality(read_cleaned(spark, data_dir), ["product_type"])


def quarterly_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product type's quarterly spend with the same quarter of the previous year."""
    return compare_quarters(read_cleaned(spark, data_dir))
