"""Transform raw purchase rows into the typed table used by all downstream analysis.

Every transformation is a filter or projection, except for the product type lookup. Reports read the
materialized table if their data directory has one. Otherwise they call these functions directly, and Spark
prunes the derived and input columns that a report doesn't use.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, month, quarter, year

from cellarbook.functions import wine
from cellarbook.functions.dates import parse_export_date
from cellarbook.functions.evaluation import evaluate_once
from cellarbook.functions.money import parse_price, price_band
from cellarbook.functions.text import is_non_empty
from cellarbook.operators.joins import prefilter
from cellarbook.operators.sizing import broadcast_if_small, repartition_if_small
from cellarbook.sources import filesystem
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.purchases import read_purchases
from cellarbook.sources.store import Store, writing_unsorted
from cellarbook.sources.tables import EXPORT_FIELDS, PURCHASES, TYPE_LABELS

log = logging.getLogger(__name__)

CLEANED_FOLDER = "cleaned"
UNKNOWN_TYPE = "Other"
CLEAN_COLUMNS = (
    *EXPORT_FIELDS,
    "vintage",
    "region_code",
    "product_type",
    "price_band",
    "purchase_year",
    "purchase_month",
    "purchase_quarter",
    "drink_start_year",
    "age_at_purchase",
)

# Limit heap usage: each task buffers one open row group per year partition it writes.
_SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20}


@dataclass(frozen=True)
class CleaningReport:
    rows_read: int
    rows_dropped: int
    rows_written: int
    column_types: dict[str, str]


def require_export_fields(raw: DataFrame) -> None:
    missing = [field for field in EXPORT_FIELDS if field not in raw.columns]
    if missing:
        raise ValueError(f"The purchases lack the export columns {missing}")


def filter_named(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-empty product name. Whitespace-only names count as valid purchases."""
    return raw.filter(is_non_empty(col("product_name")))


def parse_purchases(raw: DataFrame) -> DataFrame:
    """Drop rows with no product name, parse the five export fields and add all derived columns except product type.

    Unparseable values become null. Duplicate rows are kept as separate purchases. Other columns pass through.
    """
    require_export_fields(raw)
    date = col("purchase_date")
    return (
        filter_named(raw)
        .withColumns(
            {
                "purchase_date": evaluate_once(parse_export_date(date)),
                "purchase_price": parse_price(col("purchase_price")),
                "vintage": wine.vintage(col("product_name")),
                "region_code": wine.region_code(col("product_code")),
                "drink_start_year": wine.drink_start_year(col("drink_date")),
            }
        )
        .withColumns(
            {
                "price_band": price_band(col("purchase_price")),
                "purchase_year": year(date),
                "purchase_month": month(date),
                "purchase_quarter": quarter(date),
                "age_at_purchase": year(date) - col("vintage"),
            }
        )
    )


def with_label(df: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Add ``label`` from the lookup table by ``region_code``. Unmatched rows get null."""
    return df.join(broadcast_if_small(type_labels), "region_code", "left")


def with_product_type(df: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Add ``product_type`` from the region's label, falling back to the region code and then ``Other``."""
    product_type = coalesce("label", "region_code", lit(UNKNOWN_TYPE))
    return (
        with_label(df, type_labels)
        .withColumn("product_type", product_type)
        .drop("label")
    )


def clean_purchases(raw: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Clean raw purchases, returning any passthrough columns followed by ``CLEAN_COLUMNS``."""
    passthrough_columns = [
        column for column in raw.columns if column not in CLEAN_COLUMNS
    ]
    return with_product_type(parse_purchases(raw), type_labels).select(
        *passthrough_columns, *CLEAN_COLUMNS
    )


def filter_dated(purchases: DataFrame) -> DataFrame:
    """Keep purchases whose date was parsed successfully."""
    return purchases.filter(col("purchase_date").isNotNull())


def filter_with_product_code(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-empty product code."""
    return purchases.filter(is_non_empty(col("product_code")))


def read_parsed(
    spark: SparkSession,
    data_dir: str,
    needed_for: DataFrame | None = None,
    *,
    only_coded: bool = False,
) -> DataFrame:
    """Read purchases without ``product_type`` from the cleaned table, falling back to parsing the raw rows.

    Members absent from the materialized table ``needed_for`` may be filtered out. ``only_coded`` drops rows with no
    product code at scan time; the same filter on the result would not be pushed down.
    """
    return _read_cleaned_or_parse_raw(spark, data_dir, needed_for, only_coded).drop(
        "product_type"
    )


def read_cleaned(
    spark: SparkSession,
    data_dir: str,
    needed_for: DataFrame | None = None,
    *,
    only_coded: bool = False,
) -> DataFrame:
    """Read purchases as in ``read_parsed``, but include ``product_type``."""
    purchases = _read_cleaned_or_parse_raw(spark, data_dir, needed_for, only_coded)
    if "product_type" in purchases.columns:
        return purchases
    return with_product_type(purchases, read_type_labels(spark, data_dir))


def _read_cleaned_or_parse_raw(
    spark: SparkSession, data_dir: str, needed_for: DataFrame | None, only_coded: bool
) -> DataFrame:
    cleaned = _find_clean_table(spark, data_dir)
    df = read_purchases(spark, data_dir) if cleaned is None else cleaned
    df = filter_with_product_code(df) if only_coded else df
    df = df if needed_for is None else prefilter(df, needed_for, ["member_id"])
    return parse_purchases(df) if cleaned is None else df


def _find_clean_table(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the cleaned table from ``data_dir`` or its ``cleaned`` subdirectory, or None if missing or stale."""
    for store in (
        Store(spark, data_dir),
        Store(spark, data_dir).within(CLEANED_FOLDER),
    ):
        if (fingerprints := store.facts().get("cleaned_from")) is None:
            continue
        if not PURCHASES.exists(spark, data_dir) or fingerprints == _fingerprint_inputs(
            spark, data_dir
        ):
            return read_clean_table(store)
        log.warning(
            "The cleaned table in %s is out of date; parsing the raw purchases",
            store.location,
        )
    return None


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> list:
    return [
        filesystem.fingerprint_path(spark, table.path(data_dir))
        for table in (PURCHASES, TYPE_LABELS)
    ]


def read_clean_table(store: Store) -> DataFrame:
    table = store.read("purchases")
    return table.select(
        *(column for column in table.columns if column not in CLEAN_COLUMNS),
        *CLEAN_COLUMNS,
    )


def write_clean_table(
    raw: DataFrame, type_labels: DataFrame, store: Store, fingerprints: Sequence = ()
) -> CleaningReport:
    """Overwrite ``purchases`` with the cleaned rows, partitioned by year, collecting row counts in the same pass."""
    observation = Observation()
    cleaned = clean_purchases(
        raw.observe(observation, count("*").alias("rows")), type_labels
    )
    with writing_unsorted(store.spark), store.commit() as commit:
        rows_written = commit.write(
            "purchases", cleaned, partitionBy="purchase_year", **_SMALL_ROW_GROUPS
        )
        commit.facts["cleaned_from"] = fingerprints
    rows_read = observation.get["rows"]
    return CleaningReport(
        rows_read, rows_read - rows_written, rows_written, dict(cleaned.dtypes)
    )


def purchase_clean_table(
    spark: SparkSession,
    data_dir: str,
    *,
    member_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Clean all purchases, write them as a table and return that table."""
    if PURCHASES.exists(spark, data_dir):
        # Validate the files' own schema, since the declared schema would fill missing columns with nulls.
        require_export_fields(spark.read.parquet(PURCHASES.path(data_dir)))
    store = Store(spark, output)
    fingerprints = _fingerprint_inputs(spark, data_dir)
    raw = repartition_if_small(
        read_purchases(spark, data_dir, member_id), "loaded_at"
    ).drop("loaded_at")
    log.info(
        "%s",
        write_clean_table(raw, read_type_labels(spark, data_dir), store, fingerprints),
    )
    return read_clean_table(store)
