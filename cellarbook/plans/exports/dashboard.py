"""End-to-end dashboard job: build each member's initial cards and charts from landed exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellarbook.operators.joins import lookup
from cellarbook.operators.sizing import repartition_if_small
from cellarbook.plans.dashboard.charts import charts_to_points, build_charts_by
from cellarbook.plans.dashboard.startup import build_member_cards
from cellarbook.plans.exports.history import current_files, merge_exports, read_history
from cellarbook.plans.purchases.cleaning import (
    filter_dated,
    read_clean_table,
    write_clean_table,
)
from cellarbook.sources.exports import read_exports, rejected_files
from cellarbook.sources.labels import read_type_labels
from cellarbook.sources.store import Store
from cellarbook.sources.tables import PURCHASES

log = logging.getLogger(__name__)


def build_panels(purchases: DataFrame) -> DataFrame:
    """Return a ``value`` per member, ``panel`` and ``item``. Cards use all rows; the six charts use only dated rows."""
    cards = build_member_cards(purchases)
    metrics = [
        col(name).cast("double") for name in cards.columns if name != "member_id"
    ]
    card_items = cards.unpivot("member_id", metrics, "item", "value").withColumn(
        "panel", lit("cards")
    )
    points = charts_to_points(
        build_charts_by(filter_dated(purchases), ["member_id"]), ["member_id"]
    )
    return points.withColumnRenamed("chart", "panel").unionByName(card_items)


def export_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    member_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge landed exports into the history, clean it once, and build each member's cards and charts.

    The history is stored under ``history`` in the output. The output also contains the cleaned table, so
    ``dashboard_selection`` or any other report can use it as its data directory and skip loading and cleaning.
    """
    store = Store(spark, output)
    files = read_exports(spark, data_dir, csv_dir, member_id)
    history_store = store.within("history")
    merge_exports(PURCHASES.read_if_present(spark, data_dir), files, history_store)
    purchases = repartition_if_small(read_history(history_store), "member_id")
    log.info(
        "%s", write_clean_table(purchases, read_type_labels(spark, data_dir), store)
    )

    export_ids = current_files(history_store).read().select("member_id", "export_id")
    panels = lookup(
        build_panels(read_clean_table(store)),
        export_ids,
        ["member_id"],
        spread_by=["item"],
        how="left",
    )
    panels = panels.select("member_id", "export_id", "panel", "item", "value")
    log.info(
        "Wrote %s", store.replace(panels=panels, rejected_files=rejected_files(files))
    )
    return store.read("panels")
