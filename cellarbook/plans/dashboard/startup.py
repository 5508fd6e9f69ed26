"""The dashboard's initial state, before any filters are applied."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    collect_set,
    count,
    format_string,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from cellarbook.functions.money import (
    combined_mean,
    combined_total,
    format_pounds,
    mean_price,
    price_sums,
    total_price,
)
from cellarbook.plans.dashboard.filters import ALL
from cellarbook.plans.purchases.cleaning import read_cleaned

YEARS_BETWEEN_MARKS = 2


def build_controls(purchases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build labels for the four cards, two dropdowns and year slider per key, in a single scan."""
    partial_totals = purchases.groupBy(*keys, "product_type", "price_band").agg(
        *price_sums(),
        F.min("purchase_year").alias("first_year"),
        F.max("purchase_year").alias("last_year")
    )
    summary = partial_totals.groupBy(*keys).agg(
        zeroifnull(F.sum("purchases")).alias("purchases"),
        combined_total().alias("total"),
        combined_mean().alias("mean"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        _dropdown_options("product_type").alias("types"),
        _dropdown_options("price_band").alias("bands"),
    )
    first_year = col("first_year")
    last_year = col("last_year")
    controls = {
        "card": array(
            format_string("%,d", "purchases"),
            format_pounds(col("total"), 0, thousands=True),
            format_pounds(col("mean"), 1),
            when(
                first_year.isNotNull(),
                format_string("%04d - %04d", first_year, last_year),
            ),
        ),
        "type": col("types"),
        "band": col("bands"),
        "year_bound": array_compact(array(first_year, last_year)).cast("array<string>"),
        "year_mark": sequence(first_year, last_year, lit(YEARS_BETWEEN_MARKS)).cast(
            "array<string>"
        ),
    }
    labels = summary.withColumns(controls).unpivot(
        list(keys), list(controls), "control", "labels"
    )
    return labels.select(
        *keys, "control", posexplode("labels").alias("position", "label")
    )


def build_member_cards(purchases: DataFrame) -> DataFrame:
    """Compute the metrics for each member's four cards. Streaming state is limited to a few numbers per member."""
    price = col("purchase_price")
    return purchases.groupBy("member_id").agg(
        count("*").alias("purchases"),
        total_price(price).alias("total_spent"),
        mean_price(price).alias("avg_price"),
        F.min("purchase_year").alias("first_year"),
        F.max("purchase_year").alias("last_year"),
    )


def _dropdown_options(column: str) -> Column:
    return array_prepend(sort_array(collect_set(column)), ALL)


def dashboard_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the dashboard's summary cards, filter options and year slider."""
    return build_controls(read_cleaned(spark, data_dir))


def member_dashboard_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the summary cards, filter options and year slider for each member."""
    return build_controls(read_cleaned(spark, data_dir), ["member_id"])
