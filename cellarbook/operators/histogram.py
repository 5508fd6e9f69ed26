"""Price histograms with a round bin width chosen from the range of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    lit,
    log10,
    struct,
    transform,
    when,
)

from cellarbook.functions.money import to_pence
from cellarbook.operators.joins import salted_join

MAX_BINS = 20

# Candidate bin widths, as multiples of a power of ten that is a lower bound on the required width.
_ROUND_STEPS = (1, 2, 5, 10, 20)


def price_bins(
    counts: DataFrame, keys: Sequence[str] = (), max_bins: int = MAX_BINS
) -> DataFrame:
    """Build a histogram of ``purchase_price`` for each key, weighted by ``purchases``.

    Bins are half-open and start at multiples of their width. The width is the smallest of 0.01, 0.02,
    0.05, 0.1 and so on that covers the key's prices with at most ``max_bins`` bins, or 1 if all prices are
    equal. Null prices and empty bins are omitted.
    """
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2, since no single bin spans zero")
    prices = counts.filter(col("purchase_price").isNotNull()).withColumn(
        "_pence", to_pence(col("purchase_price"))
    )
    scales = (
        prices.groupBy(*keys)
        .agg(F.min("_pence").alias("lowest"), F.max("_pence").alias("highest"))
        .select(
            *keys,
            struct("lowest", _bin_width(col("lowest"), col("highest"), max_bins)).alias(
                "_scale"
            ),
        )
    )
    if keys:
        prices_with_scale = salted_join(prices, scales, keys, spread_by=["_pence"])
    else:
        prices_with_scale = prices.withColumn("_scale", scales.scalar())

    width = col("_scale.width")
    bin_index = floor(col("_pence") / width)
    return prices_with_scale.groupBy(
        *keys,
        (bin_index - floor(col("_scale.lowest") / width)).cast("int").alias("bin_no"),
        (bin_index * width / 100).alias("bin_start"),
        (width / 100).alias("bin_width"),
    ).agg(F.sum("purchases").alias("purchases"))


def _bin_width(min_pence: Column, max_pence: Column, max_bins: int) -> Column:
    """Return the bin width in pence. Widths and bin edges are whole numbers of pence, so comparisons are exact."""
    magnitude = F.pow(
        10.0, floor(log10(greatest((max_pence - min_pence) / max_bins, lit(1.0))))
    )
    widths = transform(lit(list(_ROUND_STEPS)), lambda step: step * magnitude)
    valid_widths = F.filter(
        widths,
        lambda width: floor(max_pence / width) - floor(min_pence / width) < max_bins,
    )
    return (
        when(min_pence == max_pence, 100.0)
        .otherwise(get(valid_widths, 0))
        .alias("width")
    )
