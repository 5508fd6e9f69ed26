"""Tests for document filing manifests and download plans."""

import os
from datetime import datetime

from cellarbook.plans.documents.filing import (
    download_folder_inventory,
    order_document_filing,
)
from cellarbook.plans.documents.receipts import receipt_download_plan
from cellarbook.plans.documents.wine_notes import wine_notes_download_plan
from cellarbook.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    make_download,
    make_order_record,
    build_order_url,
    make_receipt_request,
)


def test_filing_from_directory_reports_missing_documents_without_moving_files(
    spark, data, tmp_path, output
):
    download_dir = tmp_path / "downloads"
    mtimes = {
        "WEB-123.pdf": 10,
        "WEB-123 (1).pdf": 20,
        "WEB-1234.pdf": 30,
        "wine_notes/WEB-123.pdf": 40,
    }
    for name, mtime in mtimes.items():
        (download_dir / name).parent.mkdir(exist_ok=True)
        (download_dir / name).write_text("stands for a PDF")
        os.utime(download_dir / name, (mtime, mtime))
    receipts = ["/d?orderNumber=WEB-123", "/d?orderNumber=WEB-12"]
    notes = ["/n?orderNumber=WEB-123", "/n"]
    data.add(
        order_records=[
            make_order_record(
                1, build_order_url(123), receipts=receipts, wine_notes=notes
            )
        ]
    )

    manifest = order_document_filing(
        spark, data.path, download_dir=str(download_dir), output=output
    )

    def make_manifest_row(kind: str, name: str, target: str) -> tuple:
        return (
            kind,
            "123",
            f"file:{download_dir / name}",
            datetime(1970, 1, 1, second=mtimes[name]),
            f"Data/{target}",
        )

    expected = [
        make_manifest_row("receipt", "WEB-123 (1).pdf", "receipts/receipt_123.pdf"),
        make_manifest_row(
            "wine_notes", "wine_notes/WEB-123.pdf", "wine_notes/wine_notes_123.pdf"
        ),
        ("receipt", "12", None, None, None),
    ]
    assert_rows_equal(manifest, expected)
    assert_rows_equal(
        Store(spark, output).read("missing_documents"), [("receipt", "12")]
    )
    assert_rows_equal(
        Store(spark, output).read("unnumbered_links"), [(1, "wine_notes", "/n")]
    )
    assert all((download_dir / name).exists() for name in mtimes)


def test_receipt_plan_skips_downloaded_receipts(spark, data, output):
    data.add(
        receipt_requests=[
            make_receipt_request(*request)
            for request in enumerate(["WEB-1", "WEB-2", "WEB-2", "", None])
        ],
        downloads=[make_download("WEB-1.pdf"), make_download("WEB-2.pdf", size=0)],
    )
    receipt_download_plan(
        spark, data.path, endpoint="https://shop.test/invoice", output=output
    )
    assert_rows_equal(
        Store(spark, output).read("work_list"),
        [("WEB-2", "https://shop.test/invoice?orderNumber=WEB-2")],
    )
    assert_rows_equal(
        Store(spark, output).read("unnumbered_requests").select("request_id"),
        [(3,), (4,)],
    )


def test_directory_inventory_counts_empty_pdfs(spark, data, tmp_path):
    download_dir = tmp_path / "my downloads"
    download_dir.mkdir()
    (download_dir / "WEB-1.pdf").write_text("")
    (download_dir / "WEB-2.pdf").write_text("four")
    inventory = download_folder_inventory(
        spark, data.path, download_dir=str(download_dir)
    )
    assert_rows_equal(
        inventory.select("pdf_files", "total_bytes", "empty_files"), [(2, 4, 1)]
    )


def test_wine_notes_plan_lists_urls_not_yet_downloaded(spark, data, output):
    links = [f"/notes?orderNumber=X.{digits}" for digits in (1, 2, 3)] + [
        "/notes?orderNumber=XY4"
    ]
    data.add(
        order_records=[make_order_record(1, build_order_url(1), wine_notes=links)],
        downloads=[
            make_download("X.1.pdf", 0, "wine_notes"),
            make_download("X.2.pdf", 0, "wine_notes", 0),
            make_download("X.3.pdf"),
        ],
    )
    wine_notes_download_plan(spark, data.path, order_prefix="X.", output=output)
    assert_rows_equal(
        Store(spark, output).read("work_list"), [("2", links[1]), ("3", links[2])]
    )
    assert_rows_equal(
        Store(spark, output).read("unnumbered_links").select("notes_url"), [(links[3],)]
    )
