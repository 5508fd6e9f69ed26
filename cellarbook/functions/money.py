"""Price parsing, aggregation and formatting.

Amounts are summed in pence. A double represents integers exactly up to 2**53, about ninety trillion
pounds, so totals don't depend on partitioning or row order. Unlike a DECIMAL, it also accepts any
parseable price regardless of magnitude or scale, and keeps the aggregation on primitive types.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    format_string,
    lit,
    nanvl,
    replace,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from cellarbook.functions.text import is_full_match

# Restricting input to these characters ensures the cast to DOUBLE accepts only decimal numbers.
_NUMBER_CHARACTERS = "[-+0-9.eE ]++"
_DISPLAYED_AMOUNT = r"-?£[0-9]{1,12}(?:\.[0-9]{2})?"

# Price band labels and their inclusive upper bounds in pounds. The first band starts at zero, exclusive.
PRICE_BANDS = {
    "Under £10": 10.0,
    "£10-20": 20.0,
    "£20-50": 50.0,
    "£50-100": 100.0,
    "Over £100": math.inf,
}


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number. Values such as ``£9``, ``1,200`` and ``NaN`` become null."""
    number = when(is_full_match(text, _NUMBER_CHARACTERS), text).try_cast("double")
    # Modulo infinity preserves finite values and turns overflow into NaN. Adding zero drops the sign of ``-0``.
    return nanvl(number % math.inf + 0.0, lit(None))


def parse_display_total(text: Column) -> Column:
    """Parse an amount in the order page format, such as ``£1,234.50``; anything else becomes null."""
    without_commas = replace(text, lit(","))
    return when(
        is_full_match(without_commas, _DISPLAYED_AMOUNT),
        replace(without_commas, lit("£")),
    ).cast("decimal(18,2)")


def price_band(price: Column) -> Column:
    """Return the price band label, or null for a null, zero or negative price."""
    band = when(price <= 0, lit(None))
    for label, upper_bound in PRICE_BANDS.items():
        band = band.when(price <= upper_bound, label)
    return band


def to_pence(price: Column) -> Column:
    """Convert pounds to pence. The result is an exact whole number if the price has at most two decimal places."""
    scaled = price * 100
    rounded = rint(scaled)
    return when(rounded / 100 == price, rounded).otherwise(scaled)


def total_price(price: Column) -> Column:
    """Aggregate prices to their sum, or 0 if there are none."""
    return zeroifnull(F.sum(to_pence(price))) / 100


def mean_price(price: Column) -> Column:
    """Aggregate prices to their mean, or null if there are none."""
    return try_divide(F.sum(to_pence(price)), count(price) * 100)


def price_sums(price: str = "purchase_price") -> list[Column]:
    """Return additive aggregates: row count (``purchases``), non-null price count (``priced``) and total ``pence``."""
    return [
        count("*").alias("purchases"),
        count(price).alias("priced"),
        F.sum(to_pence(col(price))).alias("pence"),
    ]


def single_purchase_sums(price: Column) -> dict[str, Column]:
    """Return the ``price_sums`` columns for a single purchase."""
    return {
        "purchases": lit(1),
        "priced": price.isNotNull().cast("int"),
        "pence": to_pence(price),
    }


def combined_sums() -> list[Column]:
    """Return aggregates that roll up ``price_sums`` to a coarser grain."""
    return [F.sum(column).alias(column) for column in ("purchases", "priced", "pence")]


def combined_total() -> Column:
    """Roll up ``price_sums`` to a total in pounds, or 0 if there are no prices."""
    return zeroifnull(F.sum("pence")) / 100


def combined_mean() -> Column:
    """Roll up ``price_sums`` to a mean price, or null if there are no prices."""
    return try_divide(F.sum("pence"), F.sum("priced") * 100)


def round_to_pence(amount: Column) -> Column:
    """Round half up to two decimal places, after removing floating-point error from summing fractional pence."""
    return F.round(F.round(amount, 9), 2)


def format_pounds(amount: Column, decimals: int, *, thousands: bool = False) -> Column:
    """Format an amount like ``£1,234.50``, rounding half to even. Null amounts stay null."""
    number_format = f"%{',' if thousands else ''}.{decimals}f"
    return when(
        amount.isNotNull(), format_string(f"£{number_format}", bround(amount, decimals))
    )
