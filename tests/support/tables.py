"""Build input tables from Python rows. Row factories provide defaults for fields a test does not set."""

import itertools
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cellarbook.sources.tables import INPUT_TABLES

SITE = "https://shop.test"
HISTORY_URL = f"{SITE}/my-account/order-history/?page=1"
HEADER = "Product name,Product code,Purchase date,Purchase price,Drink date"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_SCHEMAS = {
    table.name: pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, table.schema.split(","))
    )
    for table in INPUT_TABLES
}


class DataFolder:
    """A data directory that stores each table as Parquet part files, so streaming reads pick up each append."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._parts = itertools.count()
        self.add(**dict.fromkeys(_SCHEMAS, ()))

    def add(self, **tables: Iterable[dict]) -> str:
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(list(rows), _SCHEMAS[name])
            pq.write_table(table, table_dir / f"part-{next(self._parts):04d}.parquet")
        return self.path


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def timestamp_at(offset_seconds: float) -> datetime:
    return datetime(2025, 12, 1) + timedelta(seconds=offset_seconds)


def build_order_url(digits: object) -> str:
    return f"{SITE}/my-account/order-details/?orderNumber=WEB-{digits}"


def make_purchase(
    name="Alder Red 2016",
    code="AA1",
    date="3/7/2019",
    price="9.95",
    drink=None,
    member=1,
    loaded=0,
) -> dict:
    return dict(
        zip(
            _SCHEMAS["purchases"].names,
            (member, name, code, date, price, drink, timestamp_at(loaded)),
        )
    )


def build_export_csv(*records: str, downloaded: str = "01/15/2026") -> str:
    return "".join(
        f"{line}\n"
        for line in (f"\ufeff#Download date: {downloaded}", HEADER, *records)
    )


def make_export_file(export_id: int, content: str, member=1, landed_offset=0) -> dict:
    return dict(
        zip(
            _SCHEMAS["export_files"].names,
            (
                export_id,
                member,
                f"{export_id}.csv",
                timestamp_at(landed_offset),
                content,
            ),
        )
    )


def make_saved_view(
    view_id: int, product_type="All", price_band="All", years=(2000, 2030)
) -> dict:
    return dict(
        zip(_SCHEMAS["saved_views"].names, (view_id, product_type, price_band, *years))
    )


def make_member_request(
    request_id: int,
    member=1,
    product_type="All",
    price_band="All",
    years=(2000, 2030),
    page=0,
) -> dict:
    values = (
        request_id,
        member,
        timestamp_at(request_id),
        product_type,
        price_band,
        *years,
        page,
    )
    return dict(zip(_SCHEMAS["member_requests"].names, values))


def make_crawled_page(
    fetch_id: int,
    url: str,
    html: str | None,
    run=1,
    member=1,
    time=None,
    method="GET",
    status=200,
) -> dict:
    values = (
        fetch_id,
        run,
        member,
        timestamp_at(fetch_id if time is None else time),
        method,
        url,
        status,
        html,
    )
    return dict(zip(_SCHEMAS["crawled_pages"].names, values))


def build_order_page_html(digits: object, total: str = "£9.95") -> str:
    return f"""
        <h2>Order No: WEB-{digits}</h2>
        <div class="order-toolbar__row">
          <div class="order-toolbar__text-column">
            <h3 class="order-toolbar__text-column-title">Date placed</h3><p>7 March 2019</p>
          </div>
          <div class="order-toolbar__text-column">
            <h3 class="order-toolbar__text-column-title">Order total</h3><p>{total}</p>
          </div>
          <div class="order-toolbar__group--pull-right order-toolbar__actions">
            <button class="btn" onclick="location.href='/receipt?orderNumber=WEB-{digits}'">Download receipt</button>
            <button onclick="location.href = '/DownloadWineNotesPdf?orderNumber=WEB-{digits}'">Notes</button>
          </div>
        </div>
        <a href="/product/aa1">Alder Red 2016</a>
    """


def build_history_page_html(*order_digits: object) -> str:
    return "".join(
        f'<a class="btn" href="{build_order_url(digits).removeprefix(SITE)}">View</a>'
        for digits in order_digits
    )


def make_order_record(record_id: int, url: str, member=1, time=0, **overrides) -> dict:
    base_fields = {
        "record_id": record_id,
        "member_id": member,
        "scraped_at": timestamp_at(time),
        "url": url,
    }
    return {
        **base_fields,
        "receipts": [],
        "wine_notes": [],
        "wine_links": [],
        "download_dir": "Data",
        **overrides,
    }


def make_receipt_request(
    request_id: int, order_number: str | None, time=0, member=1
) -> dict:
    return dict(
        zip(
            _SCHEMAS["receipt_requests"].names,
            (request_id, member, timestamp_at(time), order_number),
        )
    )


def make_download(file_path: str, time=0, kind="receipt", size=100) -> dict:
    return dict(
        zip(_SCHEMAS["downloads"].names, (file_path, kind, timestamp_at(time), size))
    )
