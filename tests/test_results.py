"""Tests that compare every job with an exact result against an independent reference implementation."""

import shutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from cellarbook.definitions import load_sql, find_sql_files
from cellarbook.jobs import JOBS
from tests.support import page_rules
from tests.support.compare import assert_rows_equal, assert_table_equal
from tests.support.tables import run_sql

EXACT_MATCH_JOBS = [
    name for name in JOBS if name in find_sql_files() or hasattr(page_rules, name)
]

# Jobs that choose between a broadcast join and a salted or shuffle join for tables other than the type labels.
SIZE_DEPENDENT_JOBS = """
    export_history_merge export_changes member_price_histograms products_bought_together wine_families
    dashboard_refresh purchase_detail_page member_request_totals member_request_pages order_link_harvest
    crawl_link_depth order_scrape order_products_missing download_leftovers dashboard_detail_rows order_archive_run
""".split()


def check(spark: SparkSession, data_dir: str, job: str) -> None:
    """Assert that the job's output matches its SQL definition or, for HTML jobs, a tree-traversal reference."""
    if job in find_sql_files():
        assert_table_equal(JOBS[job](spark, data_dir), run_sql(data_dir, load_sql(job)))
    else:
        assert_rows_equal(
            JOBS[job](spark, data_dir), getattr(page_rules, job)(data_dir)
        )


@pytest.fixture(scope="session")
def outcomes(
    request: pytest.FixtureRequest, spark: SparkSession, any_dir: str
) -> dict[str, Future]:
    """Return a future for each selected job's check, run concurrently because one small job leaves most cores idle."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is test_result
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(check, spark, any_dir, job)
            for job in EXACT_MATCH_JOBS
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", EXACT_MATCH_JOBS)
def test_result(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_result_with_broadcast_disabled(spark, awkward_dir, as_if_large, job):
    check(spark, awkward_dir, job)


def test_results_from_cleaned_table_match_reference(spark, awkward_dir, tmp_path):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "data"))
    JOBS["purchase_clean_table"](spark, data_dir, output=f"{data_dir}/cleaned")
    jobs = "dashboard_refresh member_request_pages member_summary product_price_periods unmapped_region_codes".split()
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: check(spark, data_dir, job), jobs))
