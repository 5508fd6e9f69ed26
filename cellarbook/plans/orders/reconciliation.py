"""Reconcile scraped orders against exported purchases by member and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    substring_index,
    transform,
    when,
)

from cellarbook.functions.evaluation import evaluate_once
from cellarbook.functions.money import round_to_pence, total_price
from cellarbook.functions.shop import PRODUCT_PATH
from cellarbook.functions.text import ascii_upper
from cellarbook.operators.joins import prefilter, salted_join
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.plans.orders.records import ORDER_KEY, with_typed_values
from cellarbook.plans.purchases.cleaning import read_parsed
from cellarbook.sources.scratch import stage
from cellarbook.sources.tables import ORDER_RECORDS


def get_latest_dated_orders(order_records: DataFrame) -> DataFrame:
    """Return the latest record for each order with typed values, dropping those with an unparseable date."""
    latest = keep_max_per_key(order_records, ORDER_KEY, ["scraped_at", "record_id"])
    return with_typed_values(latest).filter(col("placed_on").isNotNull())


def reconcile_totals(orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the order total, purchase total and match status for each member and order date."""
    order_totals = orders.groupBy("member_id", "placed_on").agg(
        count("*").alias("orders"),
        when(count("total") == count("*"), F.sum("total"))
        .cast("double")
        .alias("order_total"),
    )
    purchase_totals = purchases.groupBy(
        "member_id", col("purchase_date").alias("placed_on")
    ).agg(
        count("*").alias("purchases"),
        total_price(col("purchase_price")).alias("purchase_total"),
    )
    status = (
        when(col("purchases") == 0, "no_purchases")
        .when(col("order_total").isNull(), "no_total")
        .when(col("order_total") == col("purchase_total"), "match")
        .otherwise("differs")
    )
    return (
        order_totals.join(purchase_totals, ["member_id", "placed_on"], "left")
        .fillna(0, ["purchases", "purchase_total"])
        .withColumn("purchase_total", round_to_pence(col("purchase_total")))
        .withColumn("status", status)
    )


def find_missing_products(orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find products linked from an order with no purchase by that member on that date. Codes are case-insensitive."""
    links = F.filter("wine_links", lambda link: link.contains(PRODUCT_PATH))
    codes = transform(
        links, lambda link: ascii_upper(substring_index(link, PRODUCT_PATH, -1))
    )
    product_code = explode(array_remove(array_distinct(codes), "")).alias(
        "product_code"
    )
    order_products = stage(
        orders.select("record_id", product_code, "member_id", "placed_on")
    )

    # collect_set is bounded by the number of distinct dates, regardless of how often a member bought the product.
    join_keys = ["member_id", "product_code"]
    normalized_purchases = purchases.withColumn(
        "product_code", evaluate_once(ascii_upper(col("product_code")))
    )
    dates = collect_set("purchase_date").alias("dates")
    purchase_dates = (
        prefilter(normalized_purchases, order_products, join_keys)
        .groupBy(*join_keys)
        .agg(dates)
    )
    return (
        salted_join(
            order_products,
            purchase_dates,
            join_keys,
            spread_by=["record_id"],
            how="left",
        )
        .filter(col("dates").isNull() | ~array_contains("dates", col("placed_on")))
        .select(
            *order_products.columns, col("dates").isNotNull().alias("bought_otherwise")
        )
    )


def _read_orders_and_purchases(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read dated orders and purchases. Select columns early, as Spark can't prune through the deduplication."""
    columns = [
        *ORDER_KEY,
        "record_id",
        "scraped_at",
        "order_date",
        "order_total",
        *extra_columns,
    ]
    records = ORDER_RECORDS.read(spark, data_dir)
    return get_latest_dated_orders(records.select(*columns)), read_parsed(
        spark, data_dir, needed_for=records
    )


def order_purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scraped order totals against purchases by member and date."""
    return reconcile_totals(*_read_orders_and_purchases(spark, data_dir))


def order_products_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products linked from an order page that are missing from the member's export for that date."""
    return find_missing_products(
        *_read_orders_and_purchases(spark, data_dir, "wine_links")
    )
