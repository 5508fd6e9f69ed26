"""Summary statistics and value counts, for all purchases or grouped by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from cellarbook.functions.money import (
    PRICE_BANDS,
    combined_mean,
    combined_sums,
    combined_total,
    format_pounds,
    mean_price,
    price_sums,
    total_price,
)
from cellarbook.plans.purchases.cleaning import read_cleaned, read_parsed

TOP_REGIONS = 10

# Maps each source column to the output column names for its minimum and maximum.
_RANGES = {
    "purchase_price": ("min_price", "max_price"),
    "purchase_date": ("first_date", "last_date"),
    "vintage": ("min_vintage", "max_vintage"),
}


def partial_aggregates() -> list[Column]:
    """Return partial aggregates over purchases that ``final_aggregates`` can merge across groups."""
    return price_sums() + _range_aggregates()


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll ``partial_aggregates`` up to a coarser grain."""
    return combined_sums() + _range_rollup_aggregates()


def final_aggregates() -> list[Column]:
    """Return aggregates that merge ``partial_aggregates`` into the same columns as ``summarise``."""
    return [
        zeroifnull(F.sum("purchases")).alias("purchases"),
        combined_total().alias("total_spent"),
        combined_mean().alias("avg_price"),
        *_range_rollup_aggregates(),
    ]


def summarise(purchases: DataFrame) -> DataFrame:
    """Return one row with the purchase count, total spend, mean price, and price, date and vintage ranges."""
    price = col("purchase_price")
    return purchases.agg(
        count("*").alias("purchases"),
        total_price(price).alias("total_spent"),
        mean_price(price).alias("avg_price"),
        *_range_aggregates(),
    )


def build_report(purchases: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
    """Build the summary with value counts for types, price bands and top regions, sorted by descending count.

    If ``keys_df`` is given, return one report per key, including keys with no purchases. Otherwise return
    a single overall report. The purchases are scanned once.
    """
    keys = keys_df.columns if keys_df is not None else []
    bands = {f"band_{index}": band for index, band in enumerate(PRICE_BANDS)}
    region_stats = purchases.groupBy(*keys, "product_type", "region_code").agg(
        *partial_aggregates(),
        *(
            count_if(col("price_band") == band).alias(name)
            for name, band in bands.items()
        ),
    )
    # Each report now has one row per two-character region code, regardless of purchase volume.
    if keys_df is not None:
        region_stats = region_stats.unionByName(
            keys_df, allowMissingColumns=True
        ).repartition(*keys)
    type_stats = region_stats.groupBy(*keys, "product_type").agg(
        *rollup_aggregates(),
        *(F.sum(name).alias(name) for name in bands),
        _collect_value_counts("region_code").alias("regions"),
    )
    band_counts = [
        struct(lit(band).alias("name"), zeroifnull(F.sum(name)).alias("n"))
        for name, band in bands.items()
    ]
    return type_stats.groupBy(*keys).agg(
        *final_aggregates(),
        _sort_by_count_desc(_collect_value_counts("product_type")).alias("type_counts"),
        _sort_by_count_desc(array(*band_counts)).alias("band_counts"),
        F.slice(
            _sort_by_count_desc(flatten(collect_list("regions"))), 1, TOP_REGIONS
        ).alias("top_regions"),
    )


def count_values(purchases: DataFrame) -> DataFrame:
    """Explode the report's three value count arrays into rows of dimension, item, count and position."""
    count_cols = {"type": "type_counts", "band": "band_counts", "region": "top_regions"}
    counts_by_dimension = map_from_arrays(
        lit(list(count_cols)), array(*count_cols.values())
    )
    return (
        build_report(purchases)
        .select(explode(counts_by_dimension).alias("dimension", "counts"))
        .select("dimension", posexplode("counts").alias("index", "entry"))
        .select(
            "dimension",
            col("entry.name").alias("item"),
            col("entry.n").alias("purchases"),
            (col("index") + 1).alias("position"),
        )
    )


def report_lines(title: Column) -> Column:
    """Format a ``build_report`` row as an array of human-readable text lines."""

    def format_amount(column: str) -> Column:
        return format_pounds(col(column), 2, thousands=True)

    def format_range(min_value: Column, max_value: Column) -> Column:
        return concat(min_value.cast("string"), lit(" to "), max_value.cast("string"))

    def format_section(heading: str, counts_col: str) -> Column:
        entries = transform(
            counts_col,
            lambda entry: format_string("  %s: %,d", entry["name"], entry["n"]),
        )
        return array_prepend(entries, heading)

    metrics = {
        "Purchases": format_string("%,d", "purchases"),
        "Spent": format_amount("total_spent"),
        "Mean price": format_amount("avg_price"),
        "Prices": format_range(format_amount("min_price"), format_amount("max_price")),
        "Dates": format_range(col("first_date"), col("last_date")),
        "Vintages": format_range(col("min_vintage"), col("max_vintage")),
    }
    summary = [
        concat(lit(f"  {label}: "), coalesce(value, lit("none")))
        for label, value in metrics.items()
    ]
    return concat(
        array(title, lit("Summary"), *summary),
        format_section("Product types", "type_counts"),
        format_section("Price bands", "band_counts"),
        format_section("Top regions", "top_regions"),
    )


def _range_aggregates() -> list[Column]:
    return [
        agg_func(column).alias(name)
        for column, names in _RANGES.items()
        for agg_func, name in zip((F.min, F.max), names)
    ]


def _range_rollup_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name)
        for names in _RANGES.values()
        for agg_func, name in zip((F.min, F.max), names)
    ]


def _collect_value_counts(column: str) -> Column:
    """Aggregate the column's non-null values and their counts into an array."""
    entry = struct(col(column).alias("name"), col("purchases").alias("n"))
    return collect_list(when(col(column).isNotNull(), entry))


def _sort_by_count_desc(counts: Column) -> Column:
    sortable = transform(
        counts, lambda entry: struct((-entry["n"]).alias("rank"), entry.alias("entry"))
    )
    return sort_array(sortable)["entry"]


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all purchases in one row: count, total, mean, and the ranges of price, date and vintage."""
    return summarise(read_parsed(spark, data_dir))


def purchase_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all purchases by product type, by price band and for the top ten regions."""
    return count_values(read_cleaned(spark, data_dir))


def purchase_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary and value counts of all purchases as numbered lines of text."""
    lines = build_report(read_cleaned(spark, data_dir)).select(
        posexplode(report_lines(lit("All purchases")))
    )
    return lines.select((col("pos") + 1).alias("line_no"), col("col").alias("line"))
