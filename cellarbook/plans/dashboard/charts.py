"""Data for the six dashboard charts, computed for any number of filter settings in one scan of the purchases.

Purchases are pre-aggregated before the join with the filters, so each additional view only processes aggregates.
All charts are derived from the same materialized rows and therefore always show the same selection.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    grouping,
    lit,
    month,
    when,
)

from cellarbook.functions.money import (
    combined_mean,
    combined_sums,
    combined_total,
    price_sums,
    single_purchase_sums,
)
from cellarbook.operators.histogram import price_bins
from cellarbook.operators.ranking import top_per_group
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.dashboard.detail import DETAIL_COLUMNS
from cellarbook.plans.dashboard.filters import (
    ALL,
    CELL_KEY,
    join_filters,
    filter_purchases,
)
from cellarbook.plans.purchases.cleaning import read_cleaned
from cellarbook.plans.purchases.summary import TOP_REGIONS
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store
from cellarbook.sources.tables import SAVED_VIEWS

Charts = dict[str, DataFrame]

# These three grouping sets cover all six charts.
_FACETS = {
    "date": ["purchase_date"],
    "price": ["purchase_price"],
    "origin": ["wine_type", "region_code", "vintage"],
}
_FACET_COLUMNS = [column for columns in _FACETS.values() for column in columns]


def build_charts(purchases: DataFrame) -> Charts:
    """Build one typed DataFrame per chart, in display order, from already filtered purchases with non-null dates."""
    charts = _build_charts_from_facets(
        _materialize_facets(_aggregate_facet_totals(purchases, [])), []
    )
    for name, chart in charts.items():
        count_order = [desc("purchases")] if name in ("types", "regions") else []
        # One partition is enough: a chart has a few thousand points regardless of the number of purchases.
        charts[name] = chart.coalesce(1).sortWithinPartitions(
            *count_order, chart.columns[0]
        )
    return charts


def build_charts_by(purchases: DataFrame, keys: Sequence[str]) -> Charts:
    """Build charts for each group of dated purchases. Each chart scans ``purchases``, so it should be materialized.

    Small groups have more facet aggregates than purchases, so pre-aggregation is skipped and each chart
    shuffles only the columns it needs.
    """
    facet_rows = purchases.withColumns(
        {
            "wine_type": col("product_type"),
            **single_purchase_sums(col("purchase_price")),
        }
    )
    return _build_charts_from_facets(dict.fromkeys(_FACETS, facet_rows), keys)


def build_filtered_charts(
    purchases: DataFrame,
    filters: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = (),
) -> Charts:
    """Build charts for each row of ``filters``, identified by ``keys``. Filters with no matches produce no rows."""
    matched = join_filters(
        _aggregate_facet_totals(purchases, [*scope, *CELL_KEY]), filters, scope
    )
    return _build_charts_from_facets(
        _materialize_facets(
            matched.groupBy(*keys, "facet", *_FACET_COLUMNS).agg(*combined_sums())
        ),
        keys,
    )


def charts_to_points(charts: Charts, keys: Sequence[str] = ()) -> DataFrame:
    """Union the six charts into one long-format table with the key columns, ``chart``, ``item`` and ``value``."""
    axes: dict[str, tuple[Column, str]] = {
        "timeline": (col("purchase_date"), "spend"),
        "types": (col("product_type"), "purchases"),
        "prices": (format_string("%.2f", "bin_start"), "purchases"),
        "regions": (col("region_code"), "purchases"),
        "vintages": (col("vintage"), "avg_price"),
        "months": (col("purchase_month"), "spend"),
    }
    points = (
        charts[chart].select(
            *keys, lit(chart), item.cast("string"), col(value).cast("double")
        )
        for chart, (item, value) in axes.items()
    )
    return reduce(DataFrame.union, points).toDF(*keys, "chart", "item", "value")


def _aggregate_facet_totals(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate counts and sums per key and facet. Columns that belong to other facets are null."""
    facet = coalesce(
        *(when(grouping(columns[0]) == 0, name) for name, columns in _FACETS.items())
    )
    return (
        purchases.withColumns(
            {"wine_type": col("product_type"), "price": col("purchase_price")}
        )
        .groupingSets(
            [[*keys, *columns] for columns in _FACETS.values()], *keys, *_FACET_COLUMNS
        )
        .agg(facet.alias("facet"), *price_sums("price"))
    )


def _materialize_facets(totals: DataFrame) -> dict[str, DataFrame]:
    """Materialize the totals once and split them by facet. Other facets' nulls take no space in columnar storage."""
    staged = stage(totals)
    return {facet: staged.filter(col("facet") == facet) for facet in _FACETS}


def _build_charts_from_facets(
    facets: dict[str, DataFrame], keys: Sequence[str]
) -> Charts:
    by_date, by_price, by_origin = (facets[facet] for facet in _FACETS)
    spend = combined_total().alias("spend")
    count = F.sum("purchases").alias("purchases")
    regions = (
        by_origin.dropna(subset="region_code").groupBy(*keys, "region_code").agg(count)
    )
    vintages = by_origin.dropna(subset="vintage").groupBy(*keys, "vintage")
    return {
        "timeline": by_date.groupBy(*keys, "purchase_date").agg(spend),
        "types": by_origin.groupBy(*keys, col("wine_type").alias("product_type")).agg(
            count
        ),
        "prices": price_bins(by_price, keys),
        "regions": top_per_group(
            regions, keys, [desc("purchases"), "region_code"], TOP_REGIONS
        ),
        "vintages": vintages.agg(combined_mean().alias("avg_price")),
        "months": by_date.groupBy(
            *keys, month("purchase_date").alias("purchase_month")
        ).agg(spend),
    }


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the six charts for every saved view, one dataset per chart, and return their data points.

    For filters that aren't saved as a view, use ``dashboard_selection``.
    """
    views = broadcast_if_small(SAVED_VIEWS.read(spark, data_dir))
    charts = build_filtered_charts(read_cleaned(spark, data_dir), views, ["view_id"])
    with Store(spark, output).commit() as commit:
        commit.write_all(**charts)
    return charts_to_points({name: commit.read(name) for name in charts}, ["view_id"])


def dashboard_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    product_type: str = ALL,
    price_band: str = ALL,
    year_from: int = 1,
    year_to: int = 9999,
    output: str | None = None,
) -> DataFrame:
    """Write the detail table and the six charts for one filter setting, and return the charts' data points."""
    filtered = filter_purchases(
        read_cleaned(spark, data_dir), product_type, price_band, year_from, year_to
    )
    with Store(spark, output).commit() as commit:
        charts = build_charts(
            commit.write_and_read("detail", filtered.select(*DETAIL_COLUMNS))
        )
        commit.write_all(**charts)
    return charts_to_points({name: commit.read(name) for name in charts})
