"""Price and age distributions. Purchases are pre-aggregated into counts per distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from cellarbook.functions.money import to_pence
from cellarbook.operators.histogram import MAX_BINS, price_bins
from cellarbook.operators.median import compute_medians
from cellarbook.plans.purchases.cleaning import read_cleaned, read_parsed
from cellarbook.sources.scratch import checkpoint

PERCENTS = (5, 25, 50, 75, 95, 99)

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_price_histogram(
    purchases: DataFrame, keys: Sequence[str] = (), max_bins: int = MAX_BINS
) -> DataFrame:
    """Count purchases by price, in bins fitted to each key's own price range."""
    return price_bins(_count_by_price(purchases, keys), keys, max_bins)


def compare_vintages(purchases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the purchase count, mean price and exact median price per key and vintage."""
    group_keys = [*keys, "vintage"]
    counts = _count_by_price(purchases, group_keys).filter(col("vintage").isNotNull())
    price = col("purchase_price")
    frequency = col("purchases")
    means = counts.groupBy(*group_keys).agg(
        F.sum(frequency).alias("purchases"),
        (
            F.sum(to_pence(price) * frequency)
            / (F.sum(when(price.isNotNull(), frequency)) * 100)
        ).alias("avg_price"),
    )
    return means.join(
        compute_medians(
            counts, group_keys, "purchase_price", "purchases", "median_price"
        ),
        group_keys,
        "left",
    )


def profile_ages(purchases: DataFrame) -> DataFrame:
    """Summarise wine age at purchase and count purchases before the drinking window, per type and price band."""
    group_keys = ["product_type", "price_band"]
    counts = checkpoint(
        purchases.groupBy(*group_keys, "age_at_purchase").agg(
            count("*").alias("purchases"),
            count_if(col("drink_start_year") > col("purchase_year")).alias(
                "bought_early"
            ),
        )
    ).dropna(subset=["price_band", "age_at_purchase"])
    age = col("age_at_purchase")
    frequency = col("purchases")
    totals = counts.groupBy(*group_keys).agg(
        F.sum(frequency).alias("purchases"),
        (F.sum(age * frequency) / F.sum(frequency)).alias("avg_age"),
        F.sum(when(age < 0, frequency).otherwise(0)).alias("negative_ages"),
        F.sum("bought_early").alias("bought_early"),
    )
    with_median = totals.join(
        compute_medians(
            counts, group_keys, "age_at_purchase", "purchases", "median_age"
        ),
        group_keys,
    )
    return with_median.select(
        *group_keys,
        "purchases",
        "avg_age",
        "median_age",
        "negative_ages",
        "bought_early"
    )


def estimate_price_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate price percentiles per type with one fixed-size, mergeable sketch. Each result is an observed price."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = purchases.groupBy("product_type").agg(
        count("purchase_price").alias("priced"),
        percentile_approx("purchase_price", quantiles, QUANTILE_ACCURACY).alias(
            "prices"
        ),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "prices")).alias(
        "percent", "price"
    )
    return estimates.select("product_type", "priced", by_percentile).select(
        "product_type", "percent", "priced", "price"
    )


def _count_by_price(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    return checkpoint(
        purchases.groupBy(*keys, "purchase_price").agg(count("*").alias("purchases"))
    )


def price_histogram(
    spark: SparkSession, data_dir: str, *, max_bins: int = MAX_BINS
) -> DataFrame:
    """Build a price histogram of all purchases, using a round-number bin width."""
    return build_price_histogram(read_parsed(spark, data_dir), max_bins=max_bins)


def member_price_histograms(
    spark: SparkSession, data_dir: str, *, max_bins: int = MAX_BINS
) -> DataFrame:
    """Build a price histogram per member, with bins fitted to that member's price range."""
    return build_price_histogram(read_parsed(spark, data_dir), ["member_id"], max_bins)


def vintage_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vintages of each product type by mean and median price."""
    return compare_vintages(read_cleaned(spark, data_dir), ["product_type"])


def age_at_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wine age at purchase by product type and price band."""
    return profile_ages(read_cleaned(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per product type, giving a summary that is robust to outliers."""
    return estimate_price_quantiles(read_cleaned(spark, data_dir))
