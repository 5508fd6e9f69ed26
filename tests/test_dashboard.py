"""Tests for dashboard options, output datasets and estimates."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from cellarbook.definitions import load_sql
from cellarbook.plans.dashboard import detail
from cellarbook.plans.dashboard.charts import dashboard_selection
from cellarbook.plans.dashboard.detail import purchase_detail_page
from cellarbook.plans.dashboard.requests import member_request_pages
from cellarbook.plans.dashboard.summaries import (
    approx_view_reach,
    dashboard_preview_sample,
    estimate_reach,
)
from cellarbook.sources.store import Store
from cellarbook.sources.tables import SAVED_VIEWS
from tests.support.compare import assert_rows_equal, assert_table_equal, rows
from tests.support.tables import (
    make_member_request,
    make_purchase,
    run_sql,
    make_saved_view,
)

CHARTS = ("timeline", "types", "prices", "regions", "vintages", "months")


def test_selection_writes_typed_datasets(spark, data, output):
    matching_purchases = [
        make_purchase(price="9"),
        make_purchase(price="8", date="3/1/2020"),
    ]
    data.add(
        purchases=[
            *matching_purchases,
            make_purchase(code="BB1"),
            make_purchase(price="11"),
            make_purchase(date="1/1/2021"),
        ]
    )
    filters = {
        "product_type": "AA",
        "price_band": "Under £10",
        "year_from": 2019,
        "year_to": 2020,
    }
    dashboard_selection(spark, data.path, output=output, **filters)
    store = Store(spark, output)
    assert {chart: rows(store.read(chart)) for chart in CHARTS} == {
        "timeline": [(date(2019, 3, 7), 9.0), (date(2020, 3, 1), 8.0)],
        "types": [("AA", 2)],
        "prices": [(0, 8.0, 0.1, 1), (10, 9.0, 0.1, 1)],
        "regions": [("AA", 2, 1)],
        "vintages": [(2016, 8.5)],
        "months": [(3, 17.0)],
    }
    assert_rows_equal(store.read("detail").select("purchase_price"), [(8.0,), (9.0,)])


def test_selection_writes_rows_in_display_order(spark, awkward_dir, output):
    dashboard_selection(spark, awkward_dir, output=output)
    timeline, types = (
        Store(spark, output).read(chart).collect() for chart in ("timeline", "types")
    )
    assert timeline == sorted(timeline)
    assert types == sorted(types, key=lambda row: (-row.purchases, row.product_type))


def test_empty_selection_writes_empty_datasets(spark, data, output):
    assert dashboard_selection(
        spark, data.add(purchases=[make_purchase()]), price_band="£5-10", output=output
    ).isEmpty()
    assert all(
        Store(spark, output).read(dataset).isEmpty() for dataset in (*CHARTS, "detail")
    )


@pytest.mark.parametrize(
    ("page_no", "page_size"), [(0, 1), (5, 97), (0, 5000), (-1, 10)]
)
def test_pagination_matches_reference_sql(spark, awkward_dir, page_no, page_size):
    row_range = f"{page_no * page_size + 1} AND {(page_no + 1) * page_size}"
    expected = run_sql(
        awkward_dir, load_sql("purchase_detail_page").replace("21 AND 30", row_range)
    )
    assert_table_equal(
        purchase_detail_page(spark, awkward_dir, page_no=page_no, page_size=page_size),
        expected,
    )


@pytest.mark.parametrize("reach", [0, 12])
def test_deep_pagination_within_day_numbers_rows_across_partitions(
    spark, awkward_dir, monkeypatch, reach
):
    monkeypatch.setattr(detail, "_SHALLOW_REACH", reach)
    assert_table_equal(
        member_request_pages(spark, awkward_dir),
        run_sql(awkward_dir, load_sql("member_request_pages")),
    )


def test_salted_join_distributes_skewed_member_across_partitions(
    spark, data, as_if_large, monkeypatch
):
    data.add(
        purchases=[
            make_purchase(date=f"{month}/{day}/2020")
            for month in range(1, 13)
            for day in range(1, 26)
        ],
        member_requests=[make_member_request(page, page=page) for page in range(200)],
    )
    salted_join = detail.salted_join
    partition_sizes = []

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        partition_sizes.append(
            [
                count
                for _, count in joined_df.groupBy(spark_partition_id())
                .count()
                .collect()
            ]
        )
        return joined_df

    monkeypatch.setattr(detail, "salted_join", salted_join_spy)
    assert member_request_pages(spark, data.path).count() == 300
    assert sum(partition_sizes[0]) == 200 * 300 > 3 * max(partition_sizes[0])


def test_preview_is_unchanged_with_broadcast_disabled(spark, awkward_dir, request):
    expected = rows(dashboard_preview_sample(spark, awkward_dir, rows_per_type=5))
    request.getfixturevalue("as_if_large")
    assert_rows_equal(
        dashboard_preview_sample(spark, awkward_dir, rows_per_type=5), expected
    )


def test_reach_is_estimated_within_five_percent(spark, any_dir):
    exact_sql = f"""
        SELECT view_id, count(member_id), count(DISTINCT member_id), count(DISTINCT nullif(product_code, ''))
        FROM saved_views LEFT JOIN ({load_sql("view_purchases")}) USING (view_id) GROUP BY view_id
    """
    for estimated, exact in zip(
        rows(approx_view_reach(spark, any_dir)),
        rows(run_sql(any_dir, exact_sql)),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_estimates_new_view_reach_from_stored_sketches(spark, data, output):
    data.add(
        purchases=[
            make_purchase(),
            make_purchase(code="BB1", date="1/1/2020", price="70"),
            make_purchase(member=2),
        ]
    )
    approx_view_reach(spark, data.path, output=output)
    views_df = SAVED_VIEWS.read(
        spark,
        data.add(
            saved_views=[make_saved_view(1), make_saved_view(2, years=(2020, 2020))]
        ),
    )
    assert_rows_equal(
        estimate_reach(Store(spark, output).read("sketches"), views_df),
        [(1, 3, 2, 2), (2, 1, 1, 1)],
    )


def test_preview_is_weighted_sample_stratified_by_product_type(spark, any_dir):
    columns = "product_type, member_id, product_name, product_code, purchase_date, purchase_price"
    population = rows(
        run_sql(any_dir, f"SELECT {columns} FROM ({load_sql('cleaned_purchases')})")
    )
    sample = rows(dashboard_preview_sample(spark, any_dir))
    stratum_sizes = Counter(row[0] for row in population)
    expected_ranks_and_weights = [
        (product_type, i + 1, n / min(n, 1000))
        for product_type, n in stratum_sizes.items()
        for i in range(min(n, 1000))
    ]
    assert [row[:3] for row in sample] == expected_ranks_and_weights
    assert Counter((row[0], *row[3:]) for row in sample) <= Counter(population)
    total_spend = sum(row[-1] or 0 for row in population)
    assert sum(row[2] * (row[-1] or 0) for row in sample) == pytest.approx(
        total_spend, rel=0.05
    )
