"""Pure-Python reference implementations of the page jobs, using the standard library's HTML parser."""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace

from tests.support.tables import read_rows

HISTORY = "/my-account/order-history/"
ORDER = "/my-account/order-details/"
ORDER_LABEL_PATTERN = "Order No|Order number|Order #|Order no|OrderNo|OrderNumber"
RECORD_FIELDS = "order_number order_date order_total pdf_path receipts wine_notes wine_links download_dir".split()


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: list["Element | str | None"] = field(default_factory=list)

    def find(self, tag: str | None = None, *classes: str) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                if tag in (None, child.tag) and all(
                    name in child.get("class") for name in classes
                ):
                    yield child
                yield from child.find(tag, *classes)

    def get(self, name: str) -> str:
        return self.attributes.get(name, "")

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text
            for child in self.children
            if child
        )

    @property
    def shown(self) -> str:
        return " ".join(self.text.split())

    @property
    def own_text(self) -> str:
        return next((child for child in self.children if isinstance(child, str)), "")


class TreeBuilder(HTMLParser):
    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.root = self.current = Element("", {}, None)
        self.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html or ""))
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = element

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data: str) -> None:
        children = self.current.children
        if self.current.tag not in ("script", "style"):
            children.append(
                children.pop() + data
                if children and isinstance(children[-1], str)
                else data
            )

    def handle_comment(self, data: str) -> None:
        self.current.children.append(None)


class Page(SimpleNamespace):
    """A ``crawled_pages`` row with its parsed HTML in ``tree``."""

    def absolute(self, link: str) -> str:
        origin = re.match(r"([a-z]+:)//[^/?#]+", self.url)
        return (
            origin[link.startswith("//")] + link
            if origin and link.startswith("/")
            else link
        )

    def hrefs(self, part: str = "") -> list[str]:
        return [
            a.get("href")
            for a in self.tree.find("a")
            if "href" in a.attributes and part in a.get("href")
        ]

    def links(self, part: str = "") -> list[str]:
        return [self.absolute(href) for href in self.hrefs(part)]

    def view_links(self) -> list[str]:
        anchors = (a for a in self.tree.find("a") if a.text == "View")
        return [self.absolute(a.get("href")) for a in anchors if "href" in a.attributes]

    def view_buttons(self) -> list[None]:
        return [None for button in self.tree.find("button") if button.text == "View"]

    def styled_links(self) -> list[str]:
        anchors = (
            a for a in self.tree.find("a", "btn") if a.own_text.strip() == "View"
        )
        return [self.absolute(a.get("href")) for a in anchors if a.get("href")]

    def receipts(self) -> list[str]:
        toolbar_rows = self.tree.find("div", "order-toolbar__row")
        toolbar_buttons = {
            button for row in toolbar_rows for button in row.find("button", "btn")
        }
        receipt_buttons = (
            b
            for b in self.tree.find("button")
            if b in toolbar_buttons and "download receipt" in b.own_text.lower()
        )
        onclick_parts = (
            button.get("onclick").split("location.href=") for button in receipt_buttons
        )
        return [
            self.absolute(parts[1].strip().strip(";\"'"))
            for parts in onclick_parts
            if len(parts) > 1
        ]

    def wine_notes(self) -> list[str]:
        container = next(
            self.tree.find(
                "div", "order-toolbar__group--pull-right", "order-toolbar__actions"
            ),
            None,
        )
        scripts = (
            [button.get("onclick") for button in container.find("button")]
            if container
            else []
        )
        href_pattern = re.compile(r"""location\.href\s*=\s*(["'])(?!\1)(.+?)\1""")
        matches = (
            href_pattern.search(script)
            for script in scripts
            if "DownloadWineNotesPdf" in script
        )
        return [self.absolute(match[2]) for match in matches if match]

    def header(self) -> tuple | None:
        def find_titles(root: Element, caption: str) -> list[Element]:
            return [
                h3
                for h3 in root.find("h3", "order-toolbar__text-column-title")
                if caption in h3.shown
            ]

        def get_paragraph_text(containers: list[Element]) -> str | None:
            return next(
                (
                    p.shown
                    for container in containers[:1]
                    if container.tag == "div"
                    for p in container.find("p")
                ),
                None,
            )

        label = next(
            (
                element
                for element in self.tree.find()
                if re.search(ORDER_LABEL_PATTERN, element.own_text)
            ),
            None,
        )
        if label is None:
            return None
        order_number = re.sub(f"^({ORDER_LABEL_PATTERN}):", "", label.shown).strip()
        order_date = get_paragraph_text(
            [title.parent for title in find_titles(self.tree, "Date placed")]
        )
        columns = self.tree.find("div", "order-toolbar__text-column")
        order_total = get_paragraph_text(
            [column for column in columns if find_titles(column, "Order total")]
        )
        return (
            order_number,
            order_date,
            order_total,
            f"order_details/{order_number or 'unknown_order'}.pdf",
        )

    def record(self) -> tuple:
        return (
            *self.header(),
            self.receipts(),
            self.wine_notes(),
            self.links("/product/"),
            "Data",
        )

    def recency(self) -> tuple:
        return self.fetched_at, self.fetch_id


@cache
def pages(data_dir: str, url_part: str = "") -> list[Page]:
    rows_by_fetch_id = {
        row["fetch_id"]: row
        for row in read_rows(data_dir, "crawled_pages")
        if url_part in row["url"]
    }
    return sorted(
        (
            Page(**row, tree=TreeBuilder(row["html"]).root)
            for row in rows_by_fetch_id.values()
        ),
        key=Page.recency,
    )


def orders(data_dir: str) -> list[Page]:
    return [page for page in pages(data_dir, ORDER) if page.header()]


def page_links(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir):
        for position, href in enumerate(page.hrefs(), 1):
            yield page.fetch_id, position, href, page.absolute(href)


def order_product_links(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir, ORDER):
        for position, link in enumerate(page.links("/product/"), 1):
            yield page.fetch_id, position, link


def order_link_harvest(data_dir: str) -> Iterator[tuple]:
    login_attempts = (
        page
        for page in pages(data_dir)
        if page.http_method == "POST" and page.url.endswith("/login")
    )
    authenticated_runs = {
        page.run_id for page in login_attempts if "logout" in (page.html or "").lower()
    }
    for page in pages(data_dir, HISTORY):
        for position, link in enumerate(
            page.links(ORDER) if page.run_id in authenticated_runs else [], 1
        ):
            yield page.fetch_id, position, page.run_id, link


def view_link_listing(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir, HISTORY):
        for position, target in enumerate(page.view_links() + page.view_buttons(), 1):
            yield page.fetch_id, position, target is None, target


def history_link_counts(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir, HISTORY):
        yield page.fetch_id, *map(
            len,
            (
                page.links(ORDER),
                page.view_links(),
                page.view_buttons(),
                page.styled_links(),
            ),
        )


def login_form_fields(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir):
        if page.http_method == "GET" and page.url.endswith("/login"):
            hidden_inputs = (
                element
                for element in page.tree.find("input")
                if element.get("type") == "hidden"
            )
            for name, value in dict(
                filter(
                    all,
                    (
                        (element.get("name"), element.get("value"))
                        for element in hidden_inputs
                    ),
                )
            ).items():
                yield page.fetch_id, name, value


def order_header_fields(data_dir: str) -> Iterator[tuple]:
    return ((page.fetch_id, *page.header()) for page in orders(data_dir))


def order_document_links(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir, ORDER):
        for kind, links in (
            ("receipt", page.receipts()),
            ("wine_notes", page.wine_notes()),
        ):
            for position, link in enumerate(links, 1):
                match = re.search("orderNumber=WEB-([0-9]+)", link)
                yield page.fetch_id, kind, position, link, match and match[1]


def extraction_health(data_dir: str) -> Iterator[tuple]:
    flags_by_day: dict = {}
    for page in pages(data_dir, ORDER):
        header = page.header()
        missing_flags = (
            [not value for value in (*header[:3], page.receipts(), page.wine_notes())]
            if header
            else [False] * 5
        )
        flags_by_day.setdefault(page.fetched_at.date(), []).append(
            [True, not header, *missing_flags]
        )
    return ((day, *map(sum, zip(*flags))) for day, flags in flags_by_day.items())


def order_scrape(data_dir: str) -> Iterator[tuple]:
    latest_pages = {(page.run_id, page.url): page for page in pages(data_dir)}
    for history_page in pages(data_dir, HISTORY):
        for position, link in enumerate(history_page.styled_links(), 1):
            page = latest_pages.get((history_page.run_id, link))
            if page and page.header():
                yield history_page.fetch_id, position, history_page.member_id, link, *page.record()


def order_store_upsert(data_dir: str) -> Iterator[tuple]:
    stored = [
        (
            row["member_id"],
            row["url"],
            "stored",
            row["scraped_at"],
            *map(row.get, RECORD_FIELDS),
        )
        for row in sorted(
            read_rows(data_dir, "order_records"), key=lambda row: row["record_id"]
        )
    ]
    crawled = [
        (page.member_id, page.url, "crawled", page.fetched_at, *page.record())
        for page in orders(data_dir)
    ]
    yield from {
        record[:2]: record
        for record in sorted(stored + crawled, key=lambda record: record[3])
    }.values()


def stream_order_store(data_dir: str) -> Iterator[tuple]:
    for order_key, page in {
        (page.member_id, page.url): page for page in orders(data_dir)
    }.items():
        yield *order_key, page.fetch_id, page.fetched_at, *page.header()


def crawl_backlog(data_dir: str) -> Iterator[tuple]:
    seen_keys = {
        (row["member_id"], row["url"]) for row in read_rows(data_dir, "order_records")
    }
    seen_keys |= {(page.member_id, page.url) for page in orders(data_dir)}
    attempt_counts = Counter((page.member_id, page.url) for page in pages(data_dir))
    last_status = {
        (page.member_id, page.url): page.http_status for page in pages(data_dir)
    }
    for history_page in pages(data_dir, HISTORY):
        for order_key in {
            (history_page.member_id, link) for link in history_page.links(ORDER)
        } - seen_keys:
            seen_keys.add(order_key)
            yield *order_key, history_page.fetched_at, attempt_counts[
                order_key
            ], last_status.get(order_key)


def product_page_coverage(data_dir: str) -> Iterator[tuple]:
    last_fetched_at = {
        page.url: page.fetched_at for page in pages(data_dir) if page.http_status == 200
    }
    link_counts = Counter(
        link for page in pages(data_dir, ORDER) for link in set(page.links("/product/"))
    )
    return (
        (url, count, last_fetched_at.get(url)) for url, count in link_counts.items()
    )


def crawl_link_depth(data_dir: str) -> Iterator[tuple]:
    for run_id in {page.run_id for page in pages(data_dir)}:
        run_pages = [page for page in pages(data_dir) if page.run_id == run_id]
        queue = deque([(page.url, 0) for page in run_pages if HISTORY in page.url][:1])
        depths: dict[str, int] = {}
        while queue:
            url, depth = queue.popleft()
            if url not in depths:
                depths[url] = depth
                queue.extend(
                    (link, depth + 1)
                    for page in run_pages
                    if page.url == url
                    for link in page.links()
                )
        for url in {page.url for page in run_pages}:
            yield run_id, url, depths.get(url)


def product_code(link: str) -> str | None:
    return link.rpartition("/product/")[2].encode().upper().decode() or None


def parse_display_date(text: str | None) -> date | None:
    for pattern, date_format in (
        (r"\d\d? [A-Z][a-z]+ \d{4}", "%d %B %Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, text or "", re.ASCII):
            with suppress(ValueError):
                return datetime.strptime(text, date_format).date()
    return None


def order_line_scrape(data_dir: str) -> Iterator[tuple]:
    for order_key, page in {
        (page.member_id, page.url): page for page in orders(data_dir)
    }.items():
        leaf_rows = (row for row in page.tree.find("tr") if not any(row.find("tr")))
        row_links = (
            (row, [a for a in row.find("a") if "/product/" in a.get("href")])
            for row in leaf_rows
        )
        for position, (row, [link, *_]) in enumerate(
            ((row, links) for row, links in row_links if links), 1
        ):
            price_text = "".join(cell.shown for cell in [*row.find("td")][-1:]).replace(
                ",", ""
            )
            price = (
                Decimal(price_text.replace("£", ""))
                if re.fullmatch(r"-?£[0-9]{1,12}(\.[0-9]{2})?", price_text)
                else None
            )
            order_date = parse_display_date(page.header()[1])
            yield *order_key, position, page.fetch_id, order_date, link.shown, product_code(
                link.get("href")
            ), price


def product_page_scrape(data_dir: str) -> Iterator[tuple]:
    successful_pages = (
        page for page in pages(data_dir, "/product/") if (page.http_status or 400) < 400
    )
    for url, page in {
        page.url: page for page in successful_pages if any(page.tree.find("h1"))
    }.items():
        elements = page.tree.find()
        heading = next(element for element in elements if element.tag == "h1")
        description = next(
            (element.shown for element in elements if element.tag == "p"), None
        )
        yield url, page.fetch_id, product_code(
            url
        ), heading.shown, description, page.links("/product/")


def order_pdfs(data_dir: str) -> dict[tuple, list[dict]]:
    files_by_key = defaultdict(list)
    for row in read_rows(data_dir, "downloads"):
        if match := re.fullmatch(
            r"(?s)WEB-([0-9]+).*\.pdf", row["file_path"].rpartition("/")[2]
        ):
            files_by_key[row["kind"], match[1]].append(row)
    return files_by_key


def link_digits(link: str | None) -> list[str]:
    return re.findall("orderNumber=WEB-([0-9]+)", link or "")[:1]


def wine_notes_download_plan(data_dir: str) -> Iterator[tuple]:
    stored_links = [
        (row["scraped_at"], row["wine_notes"])
        for row in read_rows(data_dir, "order_records")
    ]
    occurrences_by_order = defaultdict(list)
    files_by_key = order_pdfs(data_dir)
    for seen_at, links in stored_links + [
        (page.fetched_at, page.wine_notes()) for page in pages(data_dir, ORDER)
    ]:
        for link in filter(link_digits, links):
            occurrences_by_order[link_digits(link)[0]].append((seen_at, link))
    for digits, occurrences in occurrences_by_order.items():
        url = min(
            link for seen_at, link in occurrences if seen_at == max(occurrences)[0]
        )
        yield digits, url, min(occurrences)[0], any(
            file["size_bytes"] for file in files_by_key["wine_notes", digits]
        )


def order_archive_run(data_dir: str) -> Iterator[tuple]:
    files_by_key = order_pdfs(data_dir)
    for (
        member_id,
        url,
        _,
        scraped_at,
        order_number,
        _,
        _,
        pdf_path,
        receipts,
        notes,
        *_,
    ) in order_store_upsert(data_dir):
        for kind, folder, links in (
            ("receipt", "receipts", receipts),
            ("wine_notes", "wine_notes", notes),
        ):
            digits = next(
                (digits for link in links for digits in link_digits(link)), None
            )
            if matched_files := sorted(
                (file["modified_at"], file["file_path"])
                for file in files_by_key[kind, digits]
            ):
                status = (
                    "late"
                    if matched_files[0][0] > scraped_at + timedelta(seconds=5)
                    else "on_time"
                )
                outcome = (
                    status,
                    matched_files[-1][1],
                    f"Data/{folder}/{kind}_{digits}.pdf",
                )
            else:
                outcome = (
                    (
                        "missing"
                        if digits
                        else "no_number" if set(links) - {None} else "no_link"
                    ),
                    None,
                    None,
                )
            yield member_id, url, kind, order_number, pdf_path, digits, *outcome
