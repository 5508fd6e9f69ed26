"""Tests that Python worker memory stays bounded regardless of a task's page count. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellarbook.jobs import JOBS
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    SITE,
    make_crawled_page,
    build_history_page_html,
    build_order_page_html,
    build_order_url,
)

ORDER_NUMBERS = range(1, 121)
FOOTER_HTML = f"<p class='small print'>{'terms ' * 170}</p>" * 100


@pytest.fixture(autouse=True)
def little_memory(spark, monkeypatch):
    """Unset the Arrow batch size and fail any UDF task that exceeds 9 MiB per batch or 4 MiB of peak allocations."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    arrow_udf = F.arrow_udf

    def memory_limited_udf(func, return_type):
        def wrapper(batch: pa.Array) -> pa.Array:
            func(batch[:1])
            tracemalloc.start()
            result = func(batch)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            if batch.nbytes > 9 << 20 or peak_bytes > 4 << 20:
                raise MemoryError(
                    f"{batch.nbytes} bytes of pages took {peak_bytes} bytes of objects"
                )
            return result

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", memory_limited_udf)


@pytest.fixture
def small_batches(little_memory, monkeypatch):
    """Also fail any UDF task whose batch exceeds 1 MiB, plus an allowance for the page that crosses the limit."""
    arrow_udf = F.arrow_udf
    max_batch_bytes = (1 << 20) + 2 * len(FOOTER_HTML)

    def batch_limited_udf(func, return_type):
        def wrapper(batch: pa.Array) -> pa.Array:
            if batch.nbytes > max_batch_bytes:
                raise MemoryError(f"{batch.nbytes} bytes of pages came at once")
            return func(batch)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", batch_limited_udf)


def make_large_order_pages() -> list[dict]:
    return [
        make_crawled_page(
            order, build_order_url(order), FOOTER_HTML + build_order_page_html(order)
        )
        for order in ORDER_NUMBERS
    ]


def test_wine_notes_download_plan_handles_many_large_pages(spark, data):
    plan = JOBS["wine_notes_download_plan"](
        spark, data.add(crawled_pages=make_large_order_pages())
    )
    assert_rows_equal(
        plan.select("order_digits"), [(str(order),) for order in ORDER_NUMBERS]
    )


def test_order_scrape_handles_many_large_history_and_order_pages(spark, data):
    url = f"{SITE}/my-account/order-history/"
    history_pages = [
        make_crawled_page(
            1000 + order,
            f"{url}?page={order}",
            FOOTER_HTML + build_history_page_html(order),
        )
        for order in ORDER_NUMBERS
    ]
    orders = JOBS["order_scrape"](
        spark, data.add(crawled_pages=history_pages + make_large_order_pages())
    )
    assert_rows_equal(
        orders.select("history_fetch_id", "order_number"),
        [(1000 + order, f"WEB-{order}") for order in ORDER_NUMBERS],
    )


def test_document_links_map_to_source_page_across_many_large_pages(spark, data):
    pages = make_large_order_pages()
    pages.insert(50, make_crawled_page(1000, build_order_url(1000), None))
    links = JOBS["order_document_links"](spark, data.add(crawled_pages=pages))
    expected = [
        (order, kind, str(order))
        for order in ORDER_NUMBERS
        for kind in ("receipt", "wine_notes")
    ]
    assert_rows_equal(links.select("fetch_id", "kind", "order_digits"), expected)


def test_order_scrape_uses_small_batches_despite_large_session_limit(
    spark, data, small_batches
):
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    url = f"{SITE}/my-account/order-history/"
    history_pages = [
        make_crawled_page(
            1000 + order,
            f"{url}?page={order}",
            FOOTER_HTML + build_history_page_html(order),
        )
        for order in ORDER_NUMBERS
    ]
    orders = JOBS["order_scrape"](
        spark, data.add(crawled_pages=history_pages + make_large_order_pages())
    )
    assert_rows_equal(
        orders.select("history_fetch_id", "order_number"),
        [(1000 + order, f"WEB-{order}") for order in ORDER_NUMBERS],
    )


def test_smaller_batch_limit_is_preserved_and_oversized_page_is_not_truncated(
    spark, data, request
):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    )
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64k")
    pages = [
        make_crawled_page(
            1000, f"{SITE}/my-account/order-history/", build_history_page_html(1)
        ),
        make_large_order_pages()[0],
    ]
    assert_rows_equal(
        JOBS["order_scrape"](spark, data.add(crawled_pages=pages)).select(
            "order_number"
        ),
        [("WEB-1",)],
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64k"


def test_document_links_use_small_batches_in_non_active_session(
    spark, data, small_batches
):
    links = JOBS["order_document_links"](
        spark.newSession(), data.add(crawled_pages=make_large_order_pages())
    )
    expected = [
        (order, kind, str(order))
        for order in ORDER_NUMBERS
        for kind in ("receipt", "wine_notes")
    ]
    assert_rows_equal(links.select("fetch_id", "kind", "order_digits"), expected)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
