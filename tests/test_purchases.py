"""Tests for purchase cleaning and for reports that have no exact SQL equivalent."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from cellarbook.definitions import load_sql
from cellarbook.plans.purchases.cleaning import (
    purchase_clean_table,
    read_clean_table,
    write_clean_table,
)
from cellarbook.plans.purchases.distributions import approx_price_quantiles
from cellarbook.plans.purchases.price_index import like_for_like_price_index
from cellarbook.plans.purchases.products import (
    approx_frequent_products,
    find_best_sellers,
)
from cellarbook.plans.purchases.summary import purchase_report_text
from cellarbook.sources.store import Store
from cellarbook.sources.tables import PURCHASES, TYPE_LABELS
from tests.support.compare import assert_rows_equal, rows
from tests.support.metrics import task_metrics
from tests.support.tables import make_purchase, run_sql


def get_cleaned_purchases(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, load_sql("purchase_clean_table")).to_pandas()


def test_cleaning_derives_columns_and_reports_row_counts(spark, data, output):
    valid_row = make_purchase(
        "Alder, Hill 2016", "AA100", "03/07/2019", "9.95", "2018 - 2021"
    )
    malformed_row = make_purchase(
        "Gamma 2001 2002", "QQ3", "13/01/2019", "£12.5", "0 - 0"
    )
    purchases = [
        valid_row,
        valid_row,
        malformed_row,
        make_purchase(" ", "", "12/31/2021", "0"),
        make_purchase(""),
        make_purchase(None),
    ]
    data.add(
        purchases=purchases, type_labels=[{"region_code": "AA", "label": "Aldshire"}]
    )
    store = Store(spark, output)
    report = write_clean_table(
        PURCHASES.read(spark, data.path), TYPE_LABELS.read(spark, data.path), store
    )
    assert (report.rows_read, report.rows_dropped, report.rows_written) == (6, 2, 4)
    assert report.column_types["purchase_date"] == "date"
    expected = [
        *[
            (
                date(2019, 3, 7),
                9.95,
                2016,
                "AA",
                "Aldshire",
                "Under £10",
                2019,
                3,
                1,
                2018,
                3,
            )
        ]
        * 2,
        (None, None, 2001, "QQ", "QQ", None, None, None, None, None, None),
        (date(2021, 12, 31), 0.0, None, None, "Other", None, 2021, 12, 4, None, None),
    ]
    passthrough_columns = [
        "member_id",
        "loaded_at",
        "product_name",
        "product_code",
        "drink_date",
    ]
    assert_rows_equal(read_clean_table(store).drop(*passthrough_columns), expected)


def test_cleaning_writes_many_year_partitions_without_sorting(spark, data, output):
    years = list(range(1990, 2026)) * 3
    data.add(purchases=[make_purchase(date=f"3/7/{year}") for year in years])
    with task_metrics(spark) as metrics:
        table = purchase_clean_table(spark, data.path, output=output)
    assert metrics["memory_bytes"] < 4 << 20
    assert_rows_equal(table.select("purchase_year"), [(year,) for year in years])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_cleaning_raises_on_missing_export_column(spark, data, tmp_path):
    PURCHASES.read(spark, data.path).drop("drink_date").write.parquet(
        PURCHASES.path(tmp_path)
    )
    with pytest.raises(ValueError, match="drink_date"):
        purchase_clean_table(spark, str(tmp_path))


def test_text_report_shows_placeholder_for_missing_values(spark, data):
    report = purchase_report_text(
        spark, data.add(purchases=[make_purchase("Alder NV", price="POA")] * 1200)
    )
    lines = [line for _, line in rows(report)]
    assert lines[:5] == [
        "All purchases",
        "Summary",
        "  Purchases: 1,200",
        "  Spent: £0.00",
        "  Mean price: none",
    ]
    assert lines[-2:] == ["Top regions", "  AA: 1,200"]


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, any_dir):
    prices_by_type = dict(
        list(
            get_cleaned_purchases(any_dir)
            .dropna(subset="purchase_price")
            .groupby("product_type")
            .purchase_price
        )
    )
    estimates = rows(approx_price_quantiles(spark, any_dir))
    assert [row[:2] for row in estimates] == [
        (name, percentile)
        for name in prices_by_type
        for percentile in (5, 25, 50, 75, 95, 99)
    ]
    for product_type, percentile, price_count, price in estimates:
        prices = prices_by_type[product_type]
        assert price_count == len(prices) and price in prices.values
        assert (
            100 * (prices <= price).mean() >= percentile - 1
            and 100 * (prices < price).mean() <= percentile + 1
        )


def test_all_best_sellers_are_found_with_counts_within_tolerance(spark, any_dir):
    sales = (
        get_cleaned_purchases(any_dir)
        .dropna(subset="region_code")
        .groupby(["purchase_year", "product_code"])
        .size()
    )
    totals = sales.groupby("purchase_year").transform("sum")
    estimates = {
        (year, code): counts
        for year, code, *counts in rows(approx_frequent_products(spark, any_dir))
    }
    assert (
        set(sales[sales >= 0.005 * totals].index)
        <= set(estimates)
        <= set(sales[sales >= 0.004 * totals].index)
    )
    for product, (estimate, total) in estimates.items():
        assert (
            total == totals[product] and abs(estimate - sales[product]) <= 0.001 * total
        )


def test_best_seller_at_threshold_is_found_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    bucket = col("id") % 10_000
    code = (
        when(bucket < 50, "AT")
        .when(bucket < 89, "BELOW")
        .otherwise(col("id").cast("string"))
    )
    columns = {
        "product_code": code,
        "purchase_date": lit(date(2020, 1, 1)),
        "purchase_year": lit(2020),
    }
    ((_, product, estimate, total),) = rows(
        find_best_sellers(spark.range(600_000).withColumns(columns), 0.005)
    )
    assert (product, total) == ("AT", 600_000)
    assert abs(estimate - 3000) <= 600


def test_price_index_matches_dense_least_squares_fit(spark, awkward_dir):
    purchases = (
        get_cleaned_purchases(awkward_dir)
        .dropna(subset="region_code")
        .query("purchase_price > 0")
    )
    mean_log_prices = (
        np.log(purchases.purchase_price)
        .groupby([purchases.purchase_year, purchases.product_code])
        .mean()
        .reset_index()
    )
    product_counts = mean_log_prices.groupby("purchase_year").size()
    design_matrix = np.hstack(
        [
            pd.get_dummies(mean_log_prices[column], dtype=float)
            for column in ("purchase_year", "product_code")
        ]
    )
    effects = np.linalg.lstsq(design_matrix, mean_log_prices.purchase_price)[0]
    expected = zip(
        product_counts.index.astype(int),
        product_counts,
        100 * np.exp(effects - effects[0]),
    )
    assert_rows_equal(like_for_like_price_index(spark, awkward_dir), expected)


def test_price_index_links_years_by_shared_products_and_is_null_for_disconnected_years(
    spark, data
):
    assert like_for_like_price_index(spark, data.path).isEmpty()
    sales = [
        ("A", 2018, "10"),
        ("A", 2021, "11"),
        ("B", 2021, "50"),
        ("B", 2019, "100"),
    ]
    sales += [("C", 2020, "5"), ("C", 2022, "6")]
    data.add(
        purchases=[
            make_purchase(code=code, date=f"1/1/{year}", price=price)
            for code, year, price in sales
        ]
    )
    expected = [
        (2018, 1, 100.0),
        (2019, 1, 220.0),
        (2020, 1, None),
        (2021, 2, 110.0),
        (2022, 1, None),
    ]
    assert_rows_equal(like_for_like_price_index(spark, data.path), expected)
