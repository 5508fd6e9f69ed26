"""Aggregates, sketches and samples that let the dashboard apply filters without scanning the purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
)

from cellarbook.functions.money import combined_total, price_sums
from cellarbook.functions.wine import region_code
from cellarbook.operators.sampling import stratified_sample
from cellarbook.plans.dashboard.filters import CELL_KEY, join_views, explode_choices
from cellarbook.plans.purchases.cleaning import (
    filter_dated,
    filter_named,
    parse_purchases,
    read_cleaned,
    with_product_type,
)
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.purchases import read_purchases
from cellarbook.sources.store import publish
from cellarbook.sources.tables import EXPORT_FIELDS, SAVED_VIEWS

# 2**14 buckets give the distinct-count sketches a standard error of 0.8%.
SKETCH_BITS = 14


def build_cube(purchases: DataFrame) -> DataFrame:
    """Aggregate yearly totals for every combination of type and band, including ``All``.

    The choices are exploded after the first aggregation, so each purchase is processed once.
    """
    min_max_aggs = [
        F.min("purchase_price").alias("min_price"),
        F.max("purchase_price").alias("max_price"),
    ]
    partial_totals = (
        filter_dated(purchases).groupBy(*CELL_KEY).agg(*price_sums(), *min_max_aggs)
    )
    return (
        explode_choices(partial_totals)
        .groupBy(
            "purchase_year",
            col("type_choice").alias("product_type"),
            col("band_choice").alias("price_band"),
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("priced").alias("priced"),
            combined_total().alias("spend"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def build_reach_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the exact purchase count and HyperLogLog sketches of buyers and products per type, band and year."""
    return (
        filter_dated(purchases)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("member_id", SKETCH_BITS).alias("buyers"),
            hll_sketch_agg(nullif("product_code", lit("")), SKETCH_BITS).alias(
                "products"
            ),
        )
    )


def estimate_reach(sketches: DataFrame, views: DataFrame) -> DataFrame:
    """Merge each view's matching sketches to estimate distinct counts. A member in several sketches is counted once."""
    estimates = (
        join_views(sketches, views)
        .groupBy("view_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            *(
                hll_sketch_estimate(hll_union_agg(column)).alias(column)
                for column in ("buyers", "products")
            ),
        )
    )
    return views.select("view_id").join(estimates, "view_id", "left").fillna(0)


def sample_purchases_by_type(
    raw_purchases: DataFrame, type_labels: DataFrame, rows_per_type: int, seed: int
) -> DataFrame:
    """Return a random sample stratified by product type, with weights that scale it to the full population.

    Rows are sampled before parsing, so only the sample has to be parsed.
    """
    labelled = with_product_type(
        filter_named(raw_purchases).withColumn(
            "region_code", region_code(col("product_code"))
        ),
        type_labels,
    )
    population = labelled.select("product_type", "member_id", *EXPORT_FIELDS)
    sample = parse_purchases(
        stratified_sample(population, "product_type", rows_per_type, seed)
    )
    return sample.select(
        "product_type", "sample_no", "weight", "member_id", *EXPORT_FIELDS
    ).drop("drink_date")


def dashboard_cube(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Precompute, write and return the totals for every combination of type, band and year."""
    return publish(build_cube(read_cleaned(spark, data_dir)), output, "cube")


def approx_view_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write buyer and product sketches, and use them to estimate distinct counts for each saved view."""
    sketches = publish(
        build_reach_sketches(read_cleaned(spark, data_dir)), output, "sketches"
    )
    return estimate_reach(sketches, SAVED_VIEWS.read(spark, data_dir))


def dashboard_preview_sample(
    spark: SparkSession, data_dir: str, *, rows_per_type: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of purchases that is small enough for an interactive dashboard."""
    return sample_purchases_by_type(
        read_purchases(spark, data_dir),
        read_type_labels(spark, data_dir),
        rows_per_type,
        seed,
    )
