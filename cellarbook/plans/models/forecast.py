"""Forecast monthly spend per product type.

The forecast is the shop's projected annual spend, times the type's share of recent spend, times the month's
seasonal share. Seasonality is noisy for low-volume types, so it is shrunk towards the shop-wide seasonality.
Window functions only run on aggregated data, with one row per type and month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_intercept,
    sequence,
    try_divide,
    zeroifnull,
)

from cellarbook.functions.money import total_price
from cellarbook.plans.purchases.cleaning import read_cleaned
from cellarbook.sources.scratch import checkpoint

# Number of most recent years used to fit the linear trend in total annual spend.
TREND_YEARS = 4

# Exponential decay factor per year, applied to spend when computing a type's share.
YEARLY_DECAY = 0.5

# Purchase count at which a type's own seasonality and the shop-wide seasonality are weighted equally.
PRIOR_PURCHASES = 20_000


def forecast_spend(purchases: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual spend for all twelve months of ``year``, for each type purchased before that year."""
    monthly_totals = checkpoint(
        purchases.groupBy("product_type", "purchase_year", "purchase_month").agg(
            count("*").alias("purchases"),
            total_price(col("purchase_price")).alias("spend"),
        )
    )
    history = monthly_totals.filter(col("purchase_year") < year).withColumns(
        {
            "spend": greatest("spend", lit(0.0)),
            "years_back": F.max("purchase_year").over(Window.partitionBy())
            - col("purchase_year"),
        }
    )
    keys = ["product_type", "purchase_month"]
    actuals = monthly_totals.filter(col("purchase_year") == year).select(
        *keys, col("spend").alias("actual_spend")
    )
    forecast = (
        _projected_total(history, year) * col("type_share") * col("month_share")
    ).alias("forecast_spend")
    return (
        _compute_shares(history)
        .join(actuals, keys, "left")
        .select(*keys, "actual_spend", forecast)
        .fillna(0.0)
    )


def _projected_total(history: DataFrame, year: int) -> Column:
    totals = (
        history.filter(col("years_back") < TREND_YEARS)
        .groupBy("purchase_year")
        .agg(F.sum("spend").alias("spend"))
    )
    trend_estimate = regr_intercept("spend", col("purchase_year") - year)
    return totals.select(
        greatest(coalesce(trend_estimate, avg("spend")), lit(0.0))
    ).scalar()


def _compute_shares(history: DataFrame) -> DataFrame:
    """Compute each type's share of total spend and its seasonal share for each of the twelve months."""
    month_spine = history.select(
        "product_type", explode(sequence(lit(1), lit(12))).alias("purchase_month")
    )
    monthly_totals = (
        history.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("product_type", "purchase_month")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("spend").alias("spend"),
            F.sum(col("spend") * F.pow(YEARLY_DECAY, "years_back")).alias(
                "recent_spend"
            ),
        )
    )

    def sum_over(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    type_seasonality = safe_divide(col("spend"), sum_over("spend", "product_type"))
    shop_seasonality = safe_divide(
        sum_over("spend", "purchase_month"), sum_over("spend")
    )
    type_weight = sum_over("purchases", "product_type") / (
        sum_over("purchases", "product_type") + PRIOR_PURCHASES
    )
    return monthly_totals.select(
        "product_type",
        "purchase_month",
        safe_divide(
            sum_over("recent_spend", "product_type"), sum_over("recent_spend")
        ).alias("type_share"),
        (type_weight * type_seasonality + (1 - type_weight) * shop_seasonality).alias(
            "month_share"
        ),
    )


def monthly_spend_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Forecast each product type's monthly spend for a year from earlier years, alongside the actual spend."""
    return forecast_spend(read_cleaned(spark, data_dir), year)
