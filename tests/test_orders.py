"""Tests for order scraping, upserts, JSON export and PDF archiving."""

import json
import re
import zlib
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cellarbook.jobs import JOBS
from cellarbook.plans.orders.archive import order_page_pdf_archive
from cellarbook.plans.orders.archive_run import order_archive_run
from cellarbook.plans.orders.extraction import extract_order_fields
from cellarbook.plans.orders.lines import order_line_scrape
from cellarbook.plans.orders.records import (
    UpsertReport,
    order_json_export,
    order_store_upsert,
    order_table,
    upsert_orders,
)
from cellarbook.plans.orders.scrape import order_scrape
from cellarbook.sources.store import Store
from cellarbook.sources.tables import CRAWLED_PAGES, ORDER_RECORDS
from tests.support import page_rules
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import (
    HISTORY_URL,
    SITE,
    make_download,
    make_crawled_page,
    build_history_page_html,
    build_order_page_html,
    make_order_record,
    build_order_url,
    read_rows,
)


def test_scrape_writes_records_and_reports_unresolved_links(spark, data, output):
    pages = [
        make_crawled_page(1, HISTORY_URL, build_history_page_html(1, 2, 3)),
        make_crawled_page(2, build_order_url(1), build_order_page_html(1)),
        make_crawled_page(3, build_order_url(2), build_order_page_html(2)),
        make_crawled_page(4, build_order_url(2), None, status=None),
        make_crawled_page(5, build_order_url(3), build_order_page_html(3), run=2),
        make_crawled_page(6, HISTORY_URL, None),
    ]
    data.add(crawled_pages=pages)
    header = ("WEB-1", "7 March 2019", "£9.95", "order_details/WEB-1.pdf")
    links = [
        [f"{SITE}/{endpoint}?orderNumber=WEB-1"]
        for endpoint in ("receipt", "DownloadWineNotesPdf")
    ]
    for _ in range(2):
        records = order_scrape(spark, data.path, output=output)
        assert_rows_equal(
            records,
            [
                (
                    1,
                    1,
                    1,
                    build_order_url(1),
                    *header,
                    *links,
                    [f"{SITE}/product/aa1"],
                    "Data",
                )
            ],
        )
    store = Store(spark, output)
    assert_rows_equal(
        store.read("unresolved_links").select("link_no", "reason"),
        [(2, "no_order_label"), (3, "not_fetched")],
    )
    assert_rows_equal(
        store.read("links_per_page").select("history_fetch_id", "links"),
        [(1, 3), (6, 0)],
    )


def test_upsert_reports_counts_and_recovers_from_interruption(
    spark, data, output, stopping
):
    store = Store(spark, output)

    def upsert() -> UpsertReport:
        extracted = extract_order_fields(CRAWLED_PAGES.read(spark, data.path))
        return upsert_orders(ORDER_RECORDS.read(spark, data.path), extracted, store)

    data.add(
        order_records=[
            make_order_record(digits, build_order_url(digits), time=10)
            for digits in (1, 2)
        ]
    )
    assert upsert() == UpsertReport(inserted=0, updated=0, unchanged=2)
    fetch_times = {1: 9, 2: 10, 3: 0}
    data.add(
        crawled_pages=[
            make_crawled_page(
                n, build_order_url(n), build_order_page_html(n), time=time
            )
            for n, time in fetch_times.items()
        ]
    )
    with stopping():
        upsert()
    assert_rows_equal(
        order_table(store).read().select("source"), [("stored",), ("stored",)]
    )
    assert upsert() == UpsertReport(inserted=1, updated=1, unchanged=1)
    assert upsert() == UpsertReport(inserted=0, updated=0, unchanged=3)
    assert store.next_number() == 2


def test_batched_upserts_match_single_upsert(spark, awkward_dir, data, output):
    data.add(order_records=read_rows(awkward_dir, "order_records"))
    pages = read_rows(awkward_dir, "crawled_pages")
    for batch in (pages[300:], pages[:100], pages[100:300]):
        orders = order_store_upsert(spark, data.add(crawled_pages=batch), output=output)
    assert_rows_equal(orders, page_rules.order_store_upsert(awkward_dir))


def test_json_export_round_trips_records(spark, any_dir, output):
    fields = "order_number order_date order_total url pdf_path receipts wine_notes wine_links download_dir".split()
    for _ in range(2):
        documents = dict(rows(order_json_export(spark, any_dir, output=output)))
    records = {
        row["record_id"]: [(name, row[name]) for name in fields]
        for row in read_rows(any_dir, "order_records")
    }
    assert {
        record_id: list(json.loads(text).items())
        for record_id, text in documents.items()
    } == records
    manifest_files = Path(output, "documents.manifest").read_text().splitlines()
    lines = b"".join(
        Path(output, name).read_bytes() for name in manifest_files
    ).splitlines()
    assert sorted(line.decode() for line in lines) == sorted(documents.values())


def parse_pdf(pdf: bytes) -> tuple[str, list[str]]:
    """Return the attached HTML source and rendered text lines, using the xref table as a PDF viewer would."""
    assert pdf.startswith(b"%PDF-") and pdf.endswith(b"%%EOF\n")
    offsets = re.findall(rb"(\d{10}) 00000 n \n", pdf[int(pdf.split()[-2]) :])
    streams = []
    for object_number, offset in enumerate(map(int, offsets), start=1):
        assert pdf.startswith(b"%d 0 obj\n" % object_number, offset)
        if header := re.compile(rb"\d+ 0 obj\n.*/Length (\d+)>>\nstream\n").match(
            pdf, offset
        ):
            streams.append(
                zlib.decompress(
                    pdf[header.end() : header.end() + int(header[1])]
                ).decode()
            )
    source, *page_streams = streams
    assert b"/Count %d/" % len(page_streams) in pdf
    return source, [
        bytes.fromhex(line).decode("cp1252")
        for line in re.findall("<(.*)>'", "".join(page_streams))
    ]


def test_every_order_page_is_rendered_to_pdf_with_source_attached(spark, any_dir):
    archive = rows(
        order_page_pdf_archive(spark, any_dir).select("fetch_id", "pdf_path", "pdf")
    )
    expected = sorted(
        (page.fetch_id, page.header()[-1], page.html)
        for page in page_rules.orders(any_dir)
    )
    assert [
        (fetch_id, path, parse_pdf(pdf)[0]) for fetch_id, path, pdf in archive
    ] == expected


def test_unpack_writes_latest_pdf_per_order_with_full_text(spark, data, output):
    wines = [f"Wine number {number}" for number in range(200)]
    pages = [
        make_crawled_page(1, build_order_url(1), build_order_page_html(1, "£1")),
        make_crawled_page(
            2,
            build_order_url(1),
            build_order_page_html(1, "&pound;2")
            + "".join(f"<li>{wine}" for wine in wines),
        ),
        make_crawled_page(3, build_order_url(2), "<p>Order No: ../../outside"),
        *(
            make_crawled_page(
                4 + n, build_order_url(3 + n // 2), "<p>Order No:", member=n % 2
            )
            for n in range(4)
        ),
    ]
    archive = order_page_pdf_archive(
        spark, data.add(crawled_pages=pages), unpack=True, output=output
    )
    written_rows = archive.dropna(subset="file_path").collect()
    files = {
        row.fetch_id: Path(row.file_path.removeprefix("file:")) for row in written_rows
    }
    assert sorted(files) == [2, 3, 4, 5, 6, 7] and sorted(files.values()) == sorted(
        Path(output).parent.rglob("*.pdf")
    )
    assert all(files[row.fetch_id].read_bytes() == row.pdf for row in written_rows)
    assert {file.parent.parent.name for file in files.values()} == {"order_details"}
    _, lines = parse_pdf(files[2].read_bytes())
    assert lines[:5] == [
        "Order No: WEB-1",
        "Date placed",
        "7 March 2019",
        "Order total",
        "£2",
    ]
    assert lines[-200:] == wines


@pytest.mark.parametrize(
    "job",
    ["order_scrape", "page_links", "order_page_pdf_archive", "stream_order_store"],
)
def test_oversized_html_entity_does_not_fail_job(spark, data, job):
    # The malformed markup is synthetic.
    entity = f"&#{'1' * 5000};"
    malformed_html = f"{build_order_page_html(2)}<a href='{entity}'>{entity}"
    pages = [
        make_crawled_page(1, HISTORY_URL, build_history_page_html(1, 2)),
        make_crawled_page(2, build_order_url(1), build_order_page_html(1)),
    ]
    assert (
        len(
            JOBS[job](
                spark,
                data.add(
                    crawled_pages=[
                        *pages,
                        make_crawled_page(3, build_order_url(2), malformed_html),
                    ]
                ),
            ).collect()
        )
        >= 2
    )


def test_scrape_follows_view_link_to_non_order_url(spark, data):
    pages = [
        make_crawled_page(1, HISTORY_URL, '<a class="btn" href="/offer">View</a>'),
        make_crawled_page(2, f"{SITE}/offer", build_order_page_html(7)),
    ]
    assert_rows_equal(
        order_scrape(spark, data.add(crawled_pages=pages)).select("order_number"),
        [("WEB-7",)],
    )


def test_line_scrape_uses_latest_order_page_and_reports_orders_without_lines(
    spark, data, output
):
    line_html = '<tr><td><a href="/product/aa1">Alder &amp;\n Co</a></td><td>£1,009.95</td></tr>'
    pages = [
        make_crawled_page(
            1,
            build_order_url(1),
            f"{build_order_page_html(1)}<table>{line_html * 3}</table>",
        ),
        make_crawled_page(
            2,
            build_order_url(1),
            f"{build_order_page_html(1)}<table><tr><th>Wine</th></tr>{line_html * 2}</table>",
        ),
        make_crawled_page(3, build_order_url(1), "Please sign in"),
        make_crawled_page(4, build_order_url(2), build_order_page_html(2)),
    ]
    lines = order_line_scrape(spark, data.add(crawled_pages=pages), output=output)
    expected_values = (2, date(2019, 3, 7), "Alder & Co", "AA1", Decimal("1009.95"))
    assert_rows_equal(
        lines,
        [
            (1, build_order_url(1), line_number, *expected_values)
            for line_number in (1, 2)
        ],
    )
    assert_rows_equal(
        Store(spark, output).read("orders_without_lines").select("url"),
        [(build_order_url(2),)],
    )


def test_archive_run_uses_custom_prefix_folders_and_timeout(spark, data, output):
    data.add(
        crawled_pages=[
            make_crawled_page(
                1,
                build_order_url(1),
                build_order_page_html(1).replace("WEB-", "A+"),
                time=0,
            ),
            make_crawled_page(2, build_order_url(2), ""),
        ],
        downloads=[
            make_download("in/A+1.pdf", 30),
            make_download("WEB-1.pdf", 99),
            make_download("in/A+1_n.pdf", 31, "wine_notes"),
        ],
    )
    options = {
        "order_prefix": "A+",
        "pages_folder": "prints",
        "documents_folder": "kept",
        "wait_seconds": 30,
    }
    order = ("A+1", "prints/A+1.pdf", "1")
    expected = [
        ("receipt", *order, "on_time", "in/A+1.pdf", "kept/receipts/receipt_1.pdf"),
        (
            "wine_notes",
            *order,
            "late",
            "in/A+1_n.pdf",
            "kept/wine_notes/wine_notes_1.pdf",
        ),
    ]
    for _ in range(2):
        assert_rows_equal(
            order_archive_run(spark, data.path, output=output, **options).drop(
                "member_id", "url"
            ),
            expected,
        )
    store = Store(spark, output)
    assert_rows_equal(
        store.read("set_aside").select("fetch_id", "reason"), [(2, "no_order_label")]
    )
    assert store.within("orders").next_number() == 1
