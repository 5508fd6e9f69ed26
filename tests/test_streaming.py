"""Test that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from cellarbook.jobs import JOBS
from cellarbook.sources import store as stores
from cellarbook.sources.store import Store
from cellarbook.streaming.crawl import stream_order_store
from cellarbook.streaming.documents import stream_receipt_confirmation
from cellarbook.streaming.purchases import stream_export_ingest
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import (
    timestamp_at,
    make_download,
    build_export_csv,
    make_crawled_page,
    build_order_page_html,
    build_order_url,
    read_rows,
    make_receipt_request,
)

STREAMED_TABLES = {
    "stream_export_ingest": ["export_files"],
    "stream_chart_totals": ["purchases"],
    "stream_member_cards": ["purchases"],
    "stream_order_store": ["crawled_pages"],
    "stream_crawl_health": ["crawled_pages"],
    "stream_receipt_confirmation": ["receipt_requests", "downloads"],
    "stream_document_filing": ["downloads"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_output_is_unaffected_by_arrival_order_and_restarts(
    spark, awkward_dir, data, output, stopping, monkeypatch, job
):
    monkeypatch.setattr(stores, "COMPACT_AFTER", 2)
    rows_by_table = {
        table: read_rows(awkward_dir, table) for table in STREAMED_TABLES[job]
    }
    for table_rows in rows_by_table.values():
        random.Random(0).shuffle(table_rows)

    def append_batch(batch_index: int) -> None:
        data.add(
            **{
                table: table_rows[batch_index::5]
                for table, table_rows in rows_by_table.items()
            }
        )

    run = partial(
        JOBS[job],
        spark,
        data.add(type_labels=read_rows(awkward_dir, "type_labels")),
        output=output,
    )
    append_batch(0)
    run()
    append_batch(1)
    with stopping(after_commit=True):
        run()
    append_batch(2)
    with stopping(after_commit=False):
        run()
    append_batch(3)
    append_batch(4)
    assert_rows_equal(run(files_per_batch=1), rows(JOBS[job](spark, awkward_dir)))


def test_late_arriving_file_corrects_receipt_outcome(spark, data, output):
    def ingest_and_collect(**rows_by_table) -> list[tuple]:
        return rows(
            stream_receipt_confirmation(spark, data.add(**rows_by_table), output=output)
        )

    assert ingest_and_collect(receipt_requests=[make_receipt_request(1, "WEB-1")]) == [
        (1, "missing", None, None)
    ]
    assert ingest_and_collect(downloads=[make_download("b/WEB-1.pdf", 3600)]) == [
        (1, "slow", "b/WEB-1.pdf", timestamp_at(3600))
    ]
    assert ingest_and_collect(downloads=[make_download("a/WEB-1.pdf", 5)]) == [
        (1, "on_time", "a/WEB-1.pdf", timestamp_at(5))
    ]
    assert ingest_and_collect(downloads=[make_download("c/WEB-1.pdf", 3599)]) == [
        (1, "on_time", "a/WEB-1.pdf", timestamp_at(5))
    ]


def test_error_page_is_quarantined_without_overwriting_order(spark, data, output):
    stream_order_store(
        spark,
        data.add(
            crawled_pages=[
                make_crawled_page(1, build_order_url(1), build_order_page_html(1))
            ]
        ),
        output=output,
    )
    orders_df = stream_order_store(
        spark,
        data.add(
            crawled_pages=[make_crawled_page(2, build_order_url(1), "", status=500)]
        ),
        output=output,
    )
    assert_rows_equal(orders_df.select("fetch_id", "order_number"), [(1, "WEB-1")])
    assert_rows_equal(
        Store(spark, output).read("set_aside").select("fetch_id", "http_status"),
        [(2, 500)],
    )


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    assert (
        stream_export_ingest(spark, str(tmp_path))
        .select("export_id", "price_band")
        .isEmpty()
    )


def test_infers_member_id_from_partition_path(spark, tmp_path, output):
    for member_id in (4, 5):
        partition_dir = tmp_path / "exports" / f"member_id={member_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "wines.csv").write_bytes(
            build_export_csv("Alder 2016").encode()
        )
        ingested_df = stream_export_ingest(
            spark, str(partition_dir.parent), output=output
        )
    assert_rows_equal(
        ingested_df.select("member_id", "vintage"), [(4, 2016), (5, 2016)]
    )


def test_watch_mode_ingests_files_on_arrival(spark, tmp_path, output):
    source_dir = tmp_path / "exports"
    store = Store(spark, output)
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            stream_export_ingest,
            spark,
            str(source_dir),
            member_id=1,
            output=output,
            watch_seconds=1,
        )
        for file_index, content in enumerate(
            [build_export_csv("Alder 2016,RH1"), "not an export"]
        ):
            (tmp_path / "partial").write_bytes(content.encode())
            (tmp_path / "partial").rename(source_dir / f"{file_index}.csv")
            deadline = time.monotonic() + 60
            while (
                store.next_number() <= file_index
                and time.monotonic() < deadline
                and not ingest_future.done()
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(
            ingest_future.result().select("vintage", "product_type"), [(2016, "Rhône")]
        )
    assert_rows_equal(store.read("quarantine").select("reason"), [("bad_header",)])
