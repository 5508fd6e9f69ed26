"""Estimate a yearly like-for-like price index using least squares with product and year fixed effects.

Demeaning log prices within each product removes the product effects, leaving one normal equation per year.
Spark aggregates these equations across products, and only the year-by-year system is solved on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    log,
    size,
    sort_array,
)

from cellarbook.plans.purchases.cleaning import (
    filter_with_product_code,
    filter_dated,
    read_parsed,
)


def estimate_price_index(purchases: DataFrame) -> DataFrame:
    """Return the distinct product count and price index per year, with the earliest year as the base (100).

    The index is null for years not connected to the base year through a chain of shared products.
    """
    product_year_prices = (
        filter_with_product_code(filter_dated(purchases))
        .filter(col("purchase_price") > 0)
        .groupBy("product_code", "purchase_year")
        .agg(avg(log("purchase_price")).alias("log_price"))
    )
    return purchases.sparkSession.createDataFrame(
        _solve_normal_equations(_build_normal_equations(product_year_prices).collect())
    )


def _build_normal_equations(product_year_prices: DataFrame) -> DataFrame:
    """Return one row per pair of years that share a product. Diagonal entries hold each year's totals."""
    product_window = Window.partitionBy("product_code")
    demeaned = product_year_prices.withColumns(
        {
            "deviation": col("log_price") - avg("log_price").over(product_window),
            "years": sort_array(collect_list("purchase_year").over(product_window)),
        }
    )
    # Products sold in the same set of years have identical coefficients, so aggregate them before exploding.
    year_set_totals = demeaned.groupBy("years", "purchase_year").agg(
        count("*").alias("products"), F.sum("deviation").alias("deviation")
    )
    return (
        year_set_totals.withColumn("other_year", explode("years"))
        .groupBy("purchase_year", "other_year")
        .agg(
            F.sum("products").alias("products"),
            F.sum("deviation").alias("deviation"),
            F.sum(col("products") / size("years")).alias("coupling"),
        )
    )


def _solve_normal_equations(equations: list[Row]) -> pa.Table:
    totals = sorted(row for row in equations if row.purchase_year == row.other_year)
    year_to_index = {row.purchase_year: index for index, row in enumerate(totals)}
    matrix = np.diag([float(row.products) for row in totals])
    for row in equations:
        matrix[
            year_to_index[row.purchase_year], year_to_index[row.other_year]
        ] -= row.coupling

    connected = np.arange(len(totals)) == 0
    while (
        reachable := connected | matrix[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable

    # Fix the base year's effect at zero so the system for its connected component is non-singular.
    free_indices = np.flatnonzero(connected)[1:]
    deviations = np.array([row.deviation for row in totals])
    effects = np.zeros(len(totals))
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return pa.table(
        {
            "purchase_year": pa.array(list(year_to_index), pa.int32()),
            "products": pa.array([row.products for row in totals], pa.int64()),
            "price_index": pa.array(100 * np.exp(effects), mask=~connected),
        }
    )


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly price inflation, controlling for changes in product mix."""
    return estimate_price_index(read_parsed(spark, data_dir, only_coded=True))
