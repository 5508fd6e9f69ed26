"""Tests for column functions against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cellarbook.functions import dates, money, shop, urls, wine
from cellarbook.plans.orders.extraction import ORDER_LABELS, strip_order_label
from tests.support.compare import assert_column_values


def test_parse_export_date_requires_valid_month_day_year(spark):
    valid = {
        "3/7/2019": date(2019, 3, 7),
        "03/07/2019": date(2019, 3, 7),
        "2/29/2020": date(2020, 2, 29),
    }
    invalid = [
        "2/29/2019",
        "13/01/2019",
        "2019-03-07",
        "3/7/19",
        " 3/7/2019",
        "3/7/2019 00:00",
        "3/7/2019\n",
    ]
    assert_column_values(
        spark, dates.parse_export_date, valid | dict.fromkeys([*invalid, "", None])
    )


def test_parse_display_date_accepts_long_and_iso_formats(spark):
    valid = dict.fromkeys(
        ["7 March 2024", "07 March 2024", "2024-03-07"], date(2024, 3, 7)
    )
    invalid = [
        "30 February 2024",
        "7 Mar 2024",
        "7 march 2024",
        "2024-3-7",
        "7 March 2024 ",
        "Yesterday",
        None,
    ]
    assert_column_values(
        spark, dates.parse_display_date, valid | dict.fromkeys(invalid)
    )


def test_parse_price_requires_finite_decimal_number(spark):
    valid = {
        "9.95": 9.95,
        " 5 ": 5.0,
        "+7": 7.0,
        ".5": 0.5,
        "7.": 7.0,
        "1e1": 10.0,
        "-2.5E-1": -0.25,
    }
    valid["1e300"] = 1e300
    invalid = [
        "£9",
        "1,200",
        "1.0d",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "0x10",
        "1-2",
        "e",
        ".",
        " ",
        "\t5",
        "",
        None,
    ]
    assert_column_values(spark, money.parse_price, valid | dict.fromkeys(invalid))


def test_parse_display_total(spark):
    valid = {
        "£1,234.50": Decimal("1234.50"),
        "-£5": Decimal(-5),
        "£999999999999.99": Decimal("999999999999.99"),
    }
    invalid = ["£9.5", "£9.50 inc. VAT", "9.50", "£-5", "£1000000000000", "", None]
    assert_column_values(
        spark, money.parse_display_total, valid | dict.fromkeys(invalid)
    )


def test_price_band_upper_bound_is_inclusive(spark):
    bands = {
        0.01: "Under £10",
        10.0: "Under £10",
        10.01: "£10-20",
        50.0: "£20-50",
        100.0: "£50-100",
        1e9: "Over £100",
    }
    assert_column_values(
        spark, money.price_band, bands | dict.fromkeys([0.0, -5.0, None]), "DOUBLE"
    )


def test_format_pounds_rounds_half_to_even(spark):
    expected = {1234.5: "£1,234", 1235.5: "£1,236", -5.0: "£-5", None: None}
    assert_column_values(
        spark,
        lambda amount: money.format_pounds(amount, 0, thousands=True),
        expected,
        "DOUBLE",
    )
    assert_column_values(
        spark,
        lambda amount: money.format_pounds(amount, 1),
        {0.15: "£0.2", 1000.25: "£1000.2"},
        "DOUBLE",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_price_is_exact_regardless_of_partitioning(spark, partitions):
    prices = spark.range(100_000, numPartitions=partitions).select(
        (col("id") / 100).alias("price")
    )
    assert prices.agg(money.total_price(col("price"))).first()[0] == 49_999_500.0


def test_vintage_is_the_first_four_ascii_digits(spark):
    vintages = {
        "Red 2016": 2016,
        "Red 20156": 2015,
        "Lot 0042 2019": 42,
        "No 123 NV": None,
        "Fir ２０１８": None,
    }
    assert_column_values(spark, wine.vintage, vintages)


def test_drinking_window_requires_start_and_end_years(spark):
    windows = ["2018 - 2021", "2030–2020", "2017 - 2021 - 2030", "2018", "0 - 0", None]
    assert_column_values(
        spark,
        wine.drink_start_year,
        dict(zip(windows, [2018, 2030, 2017, None, None, None])),
    )
    assert_column_values(
        spark,
        wine.drink_end_year,
        dict(zip(windows, [2021, 2020, 2021, None, None, None])),
    )


def test_region_code_and_name_stem(spark):
    assert_column_values(
        spark,
        wine.region_code,
        {"RH100": "RH", "r": "r", " RH1": " R", "": None, None: None},
    )
    assert_column_values(
        spark,
        wine.name_stem,
        {" ÉTÉ  Red 2016 ": "ÉtÉ red", "A1B\n2": "ab\n", "2019": ""},
    )


def test_strip_order_label_removes_only_prefixes(spark):
    labelled = {f"{label}: 12345": "12345" for label in ORDER_LABELS}
    unchanged = {
        text: text for text in ["order no: 1", "Your Order No: 1", "Order No 1"]
    }
    assert_column_values(spark, strip_order_label, labelled | unchanged)


def test_only_links_with_a_leading_slash_are_resolved(spark):
    links = {
        "/a": "http://shop.test:8080/a",
        "//cdn.test/a": "http://cdn.test/a",
        "a/b": "a/b",
        "#x": "#x",
        "": "",
    }
    assert_column_values(
        spark,
        lambda link: urls.absolute_url(link, lit("http://shop.test:8080?next=/x")),
        links,
    )
    assert_column_values(
        spark,
        lambda link: urls.absolute_url(link, lit("/login")),
        {link: link for link in links},
    )


def test_query_parameter_matches_exact_name(spark):
    values = {
        "/?epmonths=6&months=19&months=2": "19",
        "/?months=": "",
        "/?a=1#&months=2": None,
        "/months=1": None,
    }
    assert_column_values(spark, lambda url: urls.query_parameter(url, "months"), values)


def test_order_digit_extraction_and_archive_paths(spark):
    files = {"a/WEB-012 (1).pdf": "012", "WEB-1_notes.pdf": "1"}
    files |= dict.fromkeys(["WEB-1/x.pdf", "WEB-1.PDF", "WEB-.pdf"])
    assert_column_values(spark, shop.order_digits_in_file_name, files)
    assert_column_values(
        spark,
        shop.order_digits_in_link,
        {"/d?orderNumber=WEB-12'; x": "12", "/d?orderNumber=12": None},
    )
    fallback_paths = dict.fromkeys(["", None], "order_details/unknown_order.pdf")
    assert_column_values(
        spark,
        shop.printed_page_path,
        {"WEB-1": "order_details/WEB-1.pdf"} | fallback_paths,
    )
