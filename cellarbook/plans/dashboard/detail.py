"""The dashboard's detail table, in full or paginated.

Pagination avoids sorting the full result set. The table is ordered by date descending, so daily row counts
identify the few dates a page spans. Only purchases on those dates are sorted, so a page at a large offset
costs no more than the first page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from cellarbook.operators.joins import salted_join
from cellarbook.operators.ranking import aggregate_preceding, top_per_group
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.dashboard.filters import (
    CHOICES,
    FILTER_COLUMNS,
    rename_filters_to_choices,
    join_views,
    explode_choices,
    within_years,
)
from cellarbook.plans.purchases.cleaning import read_cleaned
from cellarbook.sources.scratch import stage
from cellarbook.sources.tables import SAVED_VIEWS

PAGE_SIZE = 10
DETAIL_COLUMNS = (
    "product_name",
    "product_code",
    "purchase_date",
    "purchase_price",
    "product_type",
    "vintage",
    "region_code",
)
_ORDER_WITHIN_DAY = ("product_code", "product_name", "purchase_price")

# Largest per-group top-N limit for which Spark drops the remaining rows before the shuffle.
_SHALLOW_REACH = 1000


def build_detail_rows(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Build the detail table for every view. No shuffle is needed when ``views`` is small enough to broadcast."""
    return join_views(purchases, views, spread_by=DETAIL_COLUMNS).select(
        "view_id", *DETAIL_COLUMNS
    )


def build_detail_pages(
    purchases: DataFrame,
    requests: DataFrame,
    request_key: str,
    scope: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the rows of each requested page, with their ``row_no`` in the full result set.

    ``requests`` has one row per ``request_key``, with the filters, a zero-based ``page_no``, and the ``scope``
    columns used as additional join keys to purchases. Each distinct page is computed only once.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    page_keys = [*scope, *FILTER_COLUMNS, "page_no"]
    requests = (
        rename_filters_to_choices(requests)
        .filter(col("page_no") >= 0)
        .select(request_key, *page_keys)
    )
    days = stage(
        _find_page_days(
            purchases, requests.select(*page_keys).distinct(), scope, page_size
        )
    )
    page_rows = _number_rows_for_days(purchases, days, scope, page_keys)
    return salted_join(requests, page_rows, page_keys, spread_by=[request_key]).select(
        request_key, "row_no", *DETAIL_COLUMNS
    )


def _find_page_days(
    purchases: DataFrame, pages: DataFrame, scope: Sequence[str], page_size: int
) -> DataFrame:
    """Return the dates each page spans, with the page's first and last row numbers and the row count of later dates."""
    join_keys = [*scope, *CHOICES]
    daily_counts = (
        explode_choices(
            purchases.groupBy(
                *scope, "product_type", "price_band", "purchase_date"
            ).count()
        )
        .join(pages.select(*join_keys).distinct(), join_keys)
        .groupBy(*join_keys, "purchase_date")
        .agg(F.sum("count").alias("rows"))
    )
    date_desc_window = Window.partitionBy(*pages.columns).orderBy(desc("purchase_date"))
    offset = col("page_no").cast("long") * page_size
    rows_before = col("rows_before")
    row_count = col("rows")
    return (
        salted_join(
            pages,
            daily_counts,
            join_keys,
            spread_by=["page_no", "year_from", "year_to"],
        )
        .filter(within_years(year("purchase_date")))
        .withColumns(
            {
                "rows_before": F.sum(row_count).over(date_desc_window) - row_count,
                "first_row": offset + 1,
                "last_row": offset + page_size,
            }
        )
        .filter(
            (rows_before < col("last_row"))
            & (rows_before + row_count >= col("first_row"))
        )
        .drop("rows")
    )


def _number_rows_for_days(
    purchases: DataFrame, days: DataFrame, scope: Sequence[str], page: Sequence[str]
) -> DataFrame:
    """Assign row numbers to purchases on the given dates. Duplicates are processed as one row with a count."""
    day_keys = [*scope, "purchase_date"]
    lines = (
        purchases.join(
            broadcast_if_small(days).select(*day_keys), day_keys, "left_semi"
        )
        .groupBy(*scope, "price_band", *DETAIL_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    row_limit = col("last_row") - col("rows_before")
    partition_keys = [*page, "purchase_date"]
    use_top_n = row_limit <= _SHALLOW_REACH
    top_n_limit, needs_full_sort = days.agg(
        F.max(when(use_top_n, row_limit)), bool_or(~use_top_n)
    ).first()

    def join_days(condition: Column) -> DataFrame:
        return explode_choices(lines).join(
            broadcast_if_small(days).filter(condition), [*day_keys, *CHOICES]
        )

    numbered = _number_first_lines(
        join_days(use_top_n), partition_keys, top_n_limit or 0
    )
    if needs_full_sort:
        numbered = numbered.unionByName(
            _number_all_lines(stage(join_days(~use_top_n)), partition_keys)
        )
    offset = col("rows_before") + coalesce("ahead", lit(0))
    start_row = greatest("first_row", offset + 1)
    end_row = least("last_row", offset + col("copies"))
    row_no = explode(sequence(start_row, end_row).cast("array<int>")).alias("row_no")
    return numbered.filter(start_row <= end_row).select(*page, row_no, *DETAIL_COLUMNS)


def _number_first_lines(lines: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Keep the first ``count`` rows per day and add ``ahead``, the number of preceding purchases that day."""
    order = [asc_nulls_last(column) for column in _ORDER_WITHIN_DAY]
    preceding_count = F.sum("copies").over(
        Window.partitionBy(*keys).orderBy(*order)
    ) - col("copies")
    return (
        top_per_group(lines, keys, order, count)
        .drop("position")
        .withColumn("ahead", preceding_count)
    )


def _number_all_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``ahead`` to all rows, for pages at a large offset within a day. The sort is partitioned by product."""
    order = [
        struct(isnull(column).alias("missing"), column) for column in _ORDER_WITHIN_DAY
    ]
    return aggregate_preceding(
        lines, "ahead", F.sum, col("copies"), keys=keys, order=order, chunk=order[0]
    )


def dashboard_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for every saved view: the purchases that match its filters."""
    return build_detail_rows(
        read_cleaned(spark, data_dir), SAVED_VIEWS.read(spark, data_dir)
    )


def purchase_detail_page(
    spark: SparkSession, data_dir: str, *, page_no: int = 2, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of every saved view's detail table, newest purchases first. ``page_no`` is zero-based."""
    requests = SAVED_VIEWS.read(spark, data_dir).withColumn("page_no", lit(page_no))
    return build_detail_pages(
        read_cleaned(spark, data_dir), requests, "view_id", page_size=page_size
    )
