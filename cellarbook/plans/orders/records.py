"""Maintain the latest record per order in the order store, and convert records to typed values or JSON.

Orders are keyed by member ID and page URL.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, max_by, struct, to_json
from pyspark.sql.types import StructType

from cellarbook.functions.dates import parse_display_date
from cellarbook.functions.money import parse_display_total
from cellarbook.functions.shop import DOCUMENTS_FOLDER, PAGES_FOLDER, NamingConfig
from cellarbook.operators.joins import filter_newer_records
from cellarbook.operators.ranking import keep_max_per_key
from cellarbook.plans.crawl.pages import filter_order_pages
from cellarbook.plans.orders.extraction import (
    RECORD_SCHEMA,
    extract_order_fields,
    has_order_label,
)
from cellarbook.sources import filesystem
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import KeyedTable, Store
from cellarbook.sources.tables import CRAWLED_PAGES, ORDER_RECORDS

log = logging.getLogger(__name__)

ORDER_KEY = ("member_id", "url")

# ``precedence`` ranks records of the same order: latest timestamp, then crawled over stored, then highest ID.
STORED_ORDER_SCHEMA = (
    f"member_id BIGINT, url STRING, source STRING, scraped_at TIMESTAMP_NTZ, {RECORD_SCHEMA}, "
    "precedence STRUCT<scraped_at: TIMESTAMP_NTZ, crawled: BOOLEAN, id: BIGINT>"
)

# Fields of an exported JSON document, in output order.
DOCUMENT_MEMBERS = (
    "order_number",
    "order_date",
    "order_total",
    "url",
    "pdf_path",
    "receipts",
    "wine_notes",
    "wine_links",
    "download_dir",
)
DOCUMENTS_MANIFEST = "documents.manifest"


@dataclass(frozen=True)
class UpsertReport:
    """Counts of orders inserted, updated and left unchanged by an upsert."""

    inserted: int
    updated: int
    unchanged: int


def order_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store, "orders", StructType.fromDDL(STORED_ORDER_SCHEMA), ORDER_KEY
    )


def upsert_orders(
    order_records: DataFrame, extracted: DataFrame, store: Store
) -> UpsertReport:
    """Upsert ``extract_order_fields`` output into the store, seeding it from ``order_records`` if it is empty."""
    orders = extracted.filter(has_order_label()).withColumnRenamed(
        "fetched_at", "scraped_at"
    )
    crawled = _to_stored_schema(orders, "crawled", "fetch_id")
    if store.is_empty():
        return _initialize_store(
            _to_stored_schema(order_records, "stored", "record_id").unionByName(
                crawled
            ),
            store,
        )

    table = order_table(store)
    batch = stage(keep_max_per_key(crawled, ORDER_KEY, ["precedence"]))
    changes = stage(
        filter_newer_records(batch, table.versions(), ORDER_KEY, ["precedence"])
    )
    inserted, updated = changes.agg(
        count_if(~col("replaces")), count_if("replaces")
    ).first()
    existing_count = store.facts()["orders"]
    if inserted or updated:
        with store.commit() as commit:
            table.add(commit, changes)
            commit.facts["orders"] = existing_count + inserted
    return UpsertReport(inserted, updated, existing_count - updated)


def _initialize_store(candidates: DataFrame, store: Store) -> UpsertReport:
    """Deduplicate stored and crawled records by precedence and write them, collecting counts in the same pass."""
    was_stored = col("source") == "stored"
    existed = col("existed")
    observation = Observation()
    latest_record = max_by(struct(*candidates.columns), "precedence").alias("winner")
    deduplicated = candidates.groupBy(*ORDER_KEY).agg(
        latest_record, bool_or(was_stored).alias("existed")
    )
    conditions = {
        "inserted": ~existed,
        "updated": existed & ~was_stored,
        "unchanged": was_stored,
    }
    observed = deduplicated.select("winner.*", existed).observe(
        observation, *(count_if(conditions[n]).alias(n) for n in conditions)
    )
    with store.commit() as commit:
        commit.facts["orders"] = order_table(store).add(commit, observed)
    return UpsertReport(**observation.get)


def with_typed_values(records: DataFrame) -> DataFrame:
    """Add ``placed_on`` and ``total``, parsed from the display text. Unparseable values become null."""
    return records.withColumns(
        {
            "placed_on": parse_display_date(col("order_date")),
            "total": parse_display_total(col("order_total")),
        }
    )


def to_json_documents(order_records: DataFrame) -> DataFrame:
    """Serialize each record as one line of JSON, preserving null fields."""
    document = to_json(struct(*DOCUMENT_MEMBERS), {"ignoreNullFields": "false"})
    return order_records.select("record_id", document.alias("document"))


def _to_stored_schema(records: DataFrame, source: str, id_column: str) -> DataFrame:
    precedence = struct(
        "scraped_at",
        lit(source == "crawled").alias("crawled"),
        col(id_column).alias("id"),
    )
    with_metadata = records.withColumns(
        {"source": lit(source), "precedence": precedence}
    )
    return with_metadata.to(StructType.fromDDL(STORED_ORDER_SCHEMA))


def order_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    pages_folder: str = PAGES_FOLDER,
    documents_folder: str = DOCUMENTS_FOLDER,
    output: str | None = None,
) -> DataFrame:
    """Upsert newly scraped orders into the order store and return its contents."""
    store = Store(spark, output)
    naming = NamingConfig(pages_folder=pages_folder, documents_folder=documents_folder)
    extracted = extract_order_fields(
        filter_order_pages(CRAWLED_PAGES.read(spark, data_dir)), naming
    )
    log.info("%s", upsert_orders(ORDER_RECORDS.read(spark, data_dir), extracted, store))
    return order_table(store).read().drop("precedence")


def order_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's date and total into typed columns, keeping the original display text."""
    return with_typed_values(
        ORDER_RECORDS.read(spark, data_dir).select(
            "record_id", "order_date", "order_total"
        )
    )


def order_json_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the order records as JSON Lines for a document store, and return the documents.

    ``documents.manifest`` in the output directory lists the current files as relative paths, one per line. A rerun
    overwrites it, so consumers that use the manifest read each document exactly once.
    """
    records = ORDER_RECORDS.read(spark, data_dir)
    store = Store(spark, output)
    with store.commit() as commit:
        documents = records.select(*DOCUMENT_MEMBERS)
        rows_written = commit.write(
            "documents", documents, file_format="json", ignoreNullFields=False
        )
    file_names = filesystem.list_names(spark, commit.path("documents"))
    manifest = "".join(
        f"{commit.run}/documents/{name}\n"
        for name in file_names
        if name.endswith(".json")
    )
    filesystem.write_text(
        spark, filesystem.join(store.location, DOCUMENTS_MANIFEST), manifest
    )
    log.info("Wrote %d documents to %s", rows_written, commit.path("documents"))
    return to_json_documents(records)
