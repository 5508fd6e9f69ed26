"""Batch processing of dashboard requests, each of which filters a single member's purchases.

Results are computed from aggregates once per distinct filter setting, then joined back to the requests.
This avoids a Cartesian product for members with many purchases and many requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from cellarbook.functions.money import (
    combined_mean,
    combined_sums,
    combined_total,
    price_sums,
)
from cellarbook.operators.joins import salted_join
from cellarbook.operators.ranking import most_frequent
from cellarbook.plans.dashboard.charts import charts_to_points, build_filtered_charts
from cellarbook.plans.dashboard.detail import PAGE_SIZE, build_detail_pages
from cellarbook.plans.dashboard.filters import (
    CELL_KEY,
    FILTER_COLUMNS,
    rename_filters_to_choices,
    join_filters,
)
from cellarbook.plans.purchases.cleaning import read_cleaned
from cellarbook.sources.tables import MEMBER_REQUESTS

_SETTING_KEY = ("member_id", *FILTER_COLUMNS)


def build_request_totals(
    purchases: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute summary metrics for every request, including those that match no purchases."""
    partial_totals = purchases.groupBy("member_id", *CELL_KEY, "region_code").agg(
        *price_sums()
    )
    metrics = (
        join_filters(partial_totals, _distinct_settings(requests), ["member_id"])
        .groupBy(*_SETTING_KEY, "region_code")
        .agg(*combined_sums())
        .groupBy(*_SETTING_KEY)
        .agg(
            F.sum("purchases").alias("purchases"),
            combined_total().alias("total_spent"),
            combined_mean().alias("avg_price"),
            most_frequent("region_code", "purchases").alias("top_region"),
        )
    )
    request_metrics = _join_to_requests(metrics, requests, "left").fillna(
        0, ["purchases", "total_spent"]
    )
    return request_metrics.withColumn("pages", ceil(col("purchases") / page_size))


def build_request_charts(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the six charts' data points for every request that matches at least one purchase."""
    charts = build_filtered_charts(
        purchases, _distinct_settings(requests), _SETTING_KEY, scope=["member_id"]
    )
    return _join_to_requests(charts_to_points(charts, _SETTING_KEY), requests, "inner")


def _distinct_settings(requests: DataFrame) -> DataFrame:
    return rename_filters_to_choices(requests).select(*_SETTING_KEY).distinct()


def _join_to_requests(results: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    request_settings = rename_filters_to_choices(requests).select(
        "request_id", *_SETTING_KEY
    )
    return salted_join(
        request_settings, results, _SETTING_KEY, spread_by=["request_id"], how=how
    ).drop(*_SETTING_KEY)


def _read_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the purchases that the requests could match, and the deduplicated requests."""
    requests = MEMBER_REQUESTS.read(spark, data_dir)
    return (
        read_cleaned(spark, data_dir, needed_for=requests),
        requests.drop("requested_at").distinct(),
    )


def member_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count, total spend, mean price, top region and page count for each dashboard request."""
    return build_request_totals(*_read_batch(spark, data_dir))


def member_request_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six charts' data for each dashboard request."""
    return build_request_charts(*_read_batch(spark, data_dir))


def member_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table page specified by each dashboard request."""
    return build_detail_pages(
        *_read_batch(spark, data_dir), "request_id", ["member_id"]
    )
