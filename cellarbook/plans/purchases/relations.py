"""Product relationships: basket co-occurrence and product codes that refer to the same wine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from cellarbook.functions.wine import name_stem
from cellarbook.operators.components import connected_components
from cellarbook.operators.cooccurrence import find_frequent_pairs
from cellarbook.operators.joins import lookup, salted_join
from cellarbook.plans.purchases.cleaning import (
    filter_with_product_code,
    filter_dated,
    read_parsed,
)
from cellarbook.sources.scratch import checkpoint, stage

MIN_SHARED_BASKETS = 3


def find_companions(
    purchases: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find product pairs that co-occur in baskets. A basket is one member's purchases on one day.

    ``lift`` is the ratio of observed co-occurrences to the number expected if the products were independent.
    """
    basket = struct("member_id", "purchase_date").alias("basket")
    basket_items = checkpoint(
        filter_with_product_code(filter_dated(purchases)).select(
            basket, col("product_code").alias("item")
        )
    )
    total_baskets = basket_items.select(
        count_distinct("basket.member_id", "basket.purchase_date")
    ).scalar()
    lift = (
        col("baskets").cast("double")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    pairs = find_frequent_pairs(basket_items, min_baskets).withColumnsRenamed(
        {"item_a": "code_a", "item_b": "code_b"}
    )
    return pairs.withColumn("lift", lift)


def group_families(purchases: DataFrame) -> DataFrame:
    """Assign each product code to a family: a connected component of codes linked by shared name stems.

    Each stem is represented by its smallest code (``hub``), and each code by its smallest hub (``home``). Only
    codes with multiple stems create edges between hubs, so the graph is much smaller than the catalogue.
    """
    code_hubs = stage(_link_to_hubs(purchases))
    min_hubs = stage(
        code_hubs.groupBy("product_code").agg(
            F.min("hub").alias("home"), F.sum("purchases").alias("purchases")
        )
    )
    edges = lookup(code_hubs, min_hubs, ["product_code"], spread_by=["hub"]).select(
        "hub", "home"
    )
    components = connected_components(edges).toDF("home", "family_code")
    codes = lookup(
        min_hubs, components, ["home"], spread_by=["product_code"], how="left"
    )
    codes = stage(codes.withColumn("family_code", coalesce("family_code", "home")))
    family_stats = codes.groupBy("family_code").agg(
        count("*").alias("family_size"), F.sum("purchases").alias("family_purchases")
    )
    enriched = salted_join(
        codes, family_stats, ["family_code"], spread_by=["product_code"]
    )
    return enriched.select(
        "product_code", "family_code", "family_size", "family_purchases"
    )


def _link_to_hubs(purchases: DataFrame) -> DataFrame:
    """Map each (code, name) pair to its stem's hub, or to the code itself if the name has no stem."""
    name_counts = (
        filter_with_product_code(purchases)
        .groupBy("product_code", "product_name")
        .agg(count("*").alias("purchases"))
    )
    stems = stage(
        name_counts.select(
            "product_code", name_stem(col("product_name")).alias("stem"), "purchases"
        )
    )
    hubs = (
        stems.filter(col("stem") != "")
        .groupBy("stem")
        .agg(F.min("product_code").alias("hub"))
    )
    with_hubs = salted_join(
        stems, hubs, ["stem"], spread_by=["product_code"], how="left"
    )
    return with_hubs.select(
        "product_code", coalesce("hub", "product_code").alias("hub"), "purchases"
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find pairs of products that members buy on the same day, as candidates for mixed cases."""
    return find_companions(read_parsed(spark, data_dir, only_coded=True), min_baskets)


def wine_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product codes that refer to the same wine across vintages and name changes."""
    return group_families(read_parsed(spark, data_dir, only_coded=True))
