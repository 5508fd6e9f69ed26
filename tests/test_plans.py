"""Tests for physical plans: scans, shuffles and Python UDF evaluation."""

import re

import pytest

from cellarbook.jobs import JOBS
from cellarbook.plans.dashboard.filters import filter_purchases
from cellarbook.sources.downloads import list_download_folder
from tests.support.plans import find_plan_nodes, get_query_plan
from tests.support.tables import make_purchase


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("dashboard_detail_rows", 0),
        ("purchase_summary", 1),
        ("member_drink_readiness", 1),
        ("approx_price_quantiles", 1),
        ("approx_frequent_products", 1),
        ("cleaning_loss_report", 1),
        ("dashboard_startup", 2),
        ("member_summary", 2),
        ("member_spend_timeline", 2),
    ],
)
def test_reports_scan_once_without_python_udfs(spark, awkward_dir, job, shuffles):
    plan = get_query_plan(JOBS[job](spark, awkward_dir))
    assert (
        len([scan for scan in find_plan_nodes(plan, "Scan") if "product_name" in scan])
        == 1
    )
    assert len(find_plan_nodes(plan, "Exchange")) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_report_prunes_columns_and_parses_date_once(spark, awkward_dir):
    plan = get_query_plan(JOBS["cumulative_spend"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<product_name:string,purchase_date:string,purchase_price:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(product_name)" in plan
    assert plan.count("RLIKE(purchase_date") == 1


def test_filters_are_pushed_down_to_cleaned_table_scan(spark, awkward_dir):
    cleaned = JOBS["purchase_clean_table"](spark, awkward_dir)
    plan = get_query_plan(filter_purchases(cleaned, "Aldshire", "All", 2019, 2020))
    assert "EqualTo(product_type,Aldshire)" in plan
    assert re.search(r"PartitionFilters: .*purchase_year#\d+ <= 2020", plan)


def test_product_code_filter_is_pushed_down_to_raw_table_scan(spark, awkward_dir):
    assert "Not(EqualTo(product_code,))" in get_query_plan(
        JOBS["product_price_periods"](spark, awkward_dir)
    )


def test_jobs_reuse_cleaned_table_until_input_changes(spark, data):
    JOBS["purchase_clean_table"](
        spark, data.add(purchases=[make_purchase()]), output=f"{data.path}/cleaned"
    )
    assert "RLIKE" not in get_query_plan(JOBS["purchase_summary"](spark, data.path))
    assert "RLIKE" in get_query_plan(
        JOBS["purchase_summary"](spark, data.add(purchases=[make_purchase()]))
    )


@pytest.mark.parametrize(
    "job",
    ["page_links", "history_link_counts", "order_header_fields", "extraction_health"],
)
def test_html_is_parsed_once_and_never_shuffled(spark, awkward_dir, job):
    plan = get_query_plan(JOBS[job](spark, awkward_dir))
    assert len(find_plan_nodes(plan, "ArrowEvalPython")) == 1
    assert not any(
        "html" in shuffle or "elements" in shuffle
        for shuffle in find_plan_nodes(plan, "Exchange")
    )


def test_folder_listing_does_not_read_file_contents(spark, tmp_path):
    assert "content" not in get_query_plan(list_download_folder(spark, str(tmp_path)))
