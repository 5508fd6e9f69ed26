"""Product-level purchase metrics. Products are identified by an exact match on product code."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lag,
    lead,
    row_number,
    when,
)

from cellarbook.functions.money import total_price
from cellarbook.operators.ranking import most_frequent, top_per_group
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.purchases.cleaning import (
    filter_with_product_code,
    filter_dated,
    read_cleaned,
    read_parsed,
)
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import publish


def build_catalogue(purchases: DataFrame) -> DataFrame:
    """Return each product's most frequent name and drinking window, sales counts and purchase date range."""
    dimensions = ("product_name", "drink_date", "member_id")
    # Grouping sets count all three dimensions in one scan. In each result row, the other two dimensions are null.
    counts = (
        filter_with_product_code(purchases)
        .groupingSets(
            [["product_code", dimension] for dimension in dimensions],
            "product_code",
            *dimensions,
        )
        .agg(
            count("*").alias("rows"),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
        )
    )
    return counts.groupBy("product_code").agg(
        most_frequent("product_name", "rows").alias("product_name"),
        most_frequent("drink_date", "rows").alias("drink_date"),
        count("product_name").alias("name_count"),
        F.sum(when(col("product_name").isNotNull(), col("rows"))).alias("purchases"),
        count("member_id").alias("buyers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def rank_products(purchases: DataFrame, top: int) -> DataFrame:
    """Return the top products by purchase count per type and year, breaking ties by the smallest product code.

    A distinct buyer count shuffles nearly every input row, so it is computed only for the top products.
    """
    group_keys = ["product_type", "purchase_year"]
    join_keys = ["purchase_year", "product_code"]
    sales = (
        filter_with_product_code(filter_dated(purchases))
        .groupBy(*group_keys, "product_code")
        .agg(
            count("*").alias("purchases"),
            total_price(col("purchase_price")).alias("spend"),
        )
    )
    top_products = broadcast_if_small(
        stage(
            top_per_group(sales, group_keys, [desc("purchases"), "product_code"], top)
        )
    )
    buyers = count_distinct("member_id").alias("buyers")
    buyer_counts = (
        purchases.join(top_products, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(buyers)
    )
    return buyer_counts.join(top_products, join_keys).select(
        *group_keys, "position", "product_code", "purchases", "buyers", "spend"
    )


def find_best_sellers(purchases: DataFrame, min_share: float) -> DataFrame:
    """Find products with roughly ``min_share`` or more of a year's purchases, using a frequent-items sketch.

    Each task emits one sketch per year, regardless of product cardinality. The sketch tracks enough items
    to bound the count error at a tenth of ``min_share`` times the year's purchases. As a result, every
    product at or above ``min_share`` is reported, and none below 80% of it.
    """
    share_threshold = 0.9 * min_share
    num_candidates = math.ceil(1.25 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    yearly_top_k = (
        filter_with_product_code(filter_dated(purchases))
        .groupBy("purchase_year")
        .agg(
            count("*").alias("year_purchases"),
            expr(
                f"approx_top_k(product_code, {num_candidates}, {max_items_tracked})"
            ).alias("products"),
        )
    )
    return (
        yearly_top_k.select(
            "purchase_year",
            inline("products").alias("product_code", "purchases"),
            "year_purchases",
        )
    ).filter(col("purchases") >= share_threshold * col("year_purchases"))


def build_price_history(purchases: DataFrame) -> DataFrame:
    """Build each product's price history as validity periods, using the most frequent price paid each day.

    The window input has one row per product and day, so partitions stay small even for best sellers.
    """
    daily_prices = (
        filter_with_product_code(filter_dated(purchases))
        .filter(col("purchase_price") > 0)
        .groupBy("product_code", "purchase_date", "purchase_price")
        .count()
        .groupBy("product_code", "purchase_date")
        .agg(most_frequent("purchase_price", "count").alias("price"))
    )
    product_window = Window.partitionBy("product_code")
    date_window = product_window.orderBy("purchase_date")
    price_changes = daily_prices.withColumns(
        {
            "previous_price": lag("price").over(date_window),
            "day_no": row_number().over(date_window),
            "days": count("*").over(product_window),
        }
    ).filter(~col("price").eqNullSafe(col("previous_price")))
    return price_changes.select(
        "product_code",
        col("purchase_date").alias("valid_from"),
        lead("purchase_date").over(date_window).alias("valid_to"),
        "price",
        "previous_price",
        (
            coalesce(lead("day_no").over(date_window), col("days") + 1) - col("day_no")
        ).alias("purchase_days"),
    )


def product_catalogue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Derive a product table from the purchases, write it and return it."""
    return publish(
        build_catalogue(read_parsed(spark, data_dir, only_coded=True)),
        output,
        "catalogue",
    )


def top_products_by_type_year(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the most purchased products for each product type and year."""
    return rank_products(read_cleaned(spark, data_dir, only_coded=True), top)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find each year's best sellers, with approximate counts."""
    return find_best_sellers(read_parsed(spark, data_dir, only_coded=True), min_share)


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from purchase prices."""
    return build_price_history(read_parsed(spark, data_dir, only_coded=True))
