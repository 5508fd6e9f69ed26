"""The dashboard's three filters: product type, price band and year range.

Type and band require an exact match, with ``All`` as a wildcard. Null filter values and purchases
without a date never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from cellarbook.operators.joins import lookup, salted_join

ALL = "All"
CHOICES = ("type_choice", "band_choice")
FILTER_COLUMNS = (*CHOICES, "year_from", "year_to")

# Filters depend only on these columns, so any filter can be applied to aggregates at this grain.
CELL_KEY = ("product_type", "price_band", "purchase_year")


def filter_purchases(
    purchases: DataFrame,
    product_type: str,
    price_band: str,
    year_from: int,
    year_to: int,
) -> DataFrame:
    """Apply one filter setting. The predicates are pushed down to the scan when ``purchases`` is a stored table."""
    filtered = purchases.filter(col("purchase_year").between(year_from, year_to))
    for column, choice in (("product_type", product_type), ("price_band", price_band)):
        if choice != ALL:
            filtered = filtered.filter(col(column) == choice)
    return filtered


def rename_filters_to_choices(filters: DataFrame) -> DataFrame:
    """Rename the type and band filter columns to avoid name collisions with the purchase columns."""
    return filters.withColumnsRenamed(
        {"product_type": "type_choice", "price_band": "band_choice"}
    )


def explode_choices(df: DataFrame) -> DataFrame:
    """Explode each row into its matching combinations of type and band choices, up to four.

    This turns the ``All`` wildcard into ordinary join and grouping keys.
    """

    def explode_with_wildcard(column: str) -> Column:
        return explode(array(lit(ALL), when(col(column) != ALL, col(column))))

    by_type = df.withColumn("type_choice", explode_with_wildcard("product_type"))
    return by_type.withColumn(
        "band_choice", explode_with_wildcard("price_band")
    ).dropna(subset=list(CHOICES))


def within_years(year: Column) -> Column:
    return year.between(col("year_from"), col("year_to"))


def join_filters(
    totals: DataFrame, filters: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Equi-join totals to their matching filters, using ``scope`` as additional join keys.

    The join is salted by year range to avoid skew when many filters differ only in their years.
    """
    join_keys = [*scope, *CHOICES]
    year_columns = ["year_from", "year_to"]
    joined = salted_join(
        rename_filters_to_choices(filters),
        explode_choices(totals),
        join_keys,
        spread_by=year_columns,
    )
    return joined.filter(within_years(col("purchase_year")))


def join_views(
    df: DataFrame, views: DataFrame, spread_by: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Return each row once per matching saved view, with the ``view_id`` added.

    If ``views`` is too large to broadcast, the join is salted by ``spread_by`` to avoid skew on common choices.
    """
    joined = lookup(
        explode_choices(df),
        rename_filters_to_choices(views),
        CHOICES,
        spread_by=spread_by,
    )
    return joined.filter(within_years(col("purchase_year"))).select(
        "view_id", *df.columns
    )
