"""Random tables sampled from small pools of edge-case values, so that ties, duplicates and hot keys are common.

All data is synthetic, including the malformed text and the form tokens.
"""

import random

from tests.support import tables
from tests.support.tables import HEADER, SITE

NAMES = [
    "Alder Red 2016",
    "Alder Red 2018",
    "ALDER  red 2019 ",
    "Birch, Old Vines 2015",
    'The "Cedar" 20156',
    "Delta NV",
    "Lot 0042 Elm 2020",
    "Cafe\u0301 2017",
    "Café 2017",
    "Fir ２０１８",
    "Gorse\n2021",
    "#7 Holly 2030",
    "2019",
    "\U0001f377 Ivy 2014",
    "～ Ivy 2014",
    " ",
    "",
    None,
]
CODES = ["AA1"] * 6 + [
    "AA2",
    "AA3",
    "BB1",
    "BB2",
    "CC1",
    "CC2",
    "aa1",
    " AA1",
    "A",
    "QQ1",
    "É1",
    "ßa1",
    "\U0001f377X1",
    "～X1",
    "D1",
    "E1",
    "F1",
    "G1",
    "",
    None,
]
DATES = [
    "3/7/2019",
    "03/07/2019",
    "1/1/2018",
    "2/29/2020",
    "3/31/2020",
    "12/31/2021",
    "3/1/2023",
    "6/16/2025",
] * 4 + [
    "2/29/2019",
    "13/01/2019",
    "2019-03-07",
    "3/7/19",
    "3/7/2019 00:00",
    " 3/7/2019",
    "3/7/2019\n",
    "00/00/0000",
    "1/1/0000",
    "003/7/2019",
    "3/7/02019",
    "+3/7/2019",
    "3/7T/2019",
    "３/7/2019",
    "3/7",
    "",
    None,
]
PRICES = [
    "9.95",
    "10",
    "10.01",
    "20.00",
    "0.1",
    "0.3",
    "50",
    "100",
    "100.01",
    "249.5",
] * 3 + [
    "0",
    "-0",
    "-5.00",
    "+7",
    ".5",
    "7.",
    "1e1",
    "25E-1",
    " 12.5 ",
    "0.125",
    "£9.95",
    "9,95",
    "1,200.00",
    "9.95d",
    "1f",
    "NaN",
    "Infinity",
    "inf",
    "1e999",
    "0x1p3",
    "1e",
    ".",
    "-",
    "9.95\n",
    "\t9",
    "1 2",
    "９",
    "POA",
    "",
    None,
]
WINDOWS = [
    "2018 - 2021",
    "2020 - 2026",
    "2026 - 2030",
    "2027 - 2035",
    "2030 - 2020",
    "2019–2028",
    "2017 - 2021 - 2030",
    "20192027",
    "2019\n2027",
    "0 - 0",
    "2018",
    "Now - 2027",
    "",
    None,
]
LABELS = {"AA": "Aldshire", "BB": "Bérgen", "CC": "Aldshire"}
TYPE_FILTERS = ["All"] * 6 + [
    "Aldshire",
    "Aldshire",
    "Bérgen",
    "QQ",
    "Other",
    "aldshire",
    None,
]
BAND_FILTERS = ["All"] * 6 + ["Under £10", "£10-20", "Over £100", "£5-10", None]
YEAR_FILTERS = [(2017, 2025)] * 5 + [
    (2019, 2019),
    (2020, 2030),
    (2024, 2019),
    (None, 2025),
    (-(2**31), 2**31 - 1),
]

EDGE_CASE_RECORDS = [
    "",
    "",
    " ",
    ",,,,",
    '""',
    "only a name",
    "a,b",
    "a,b,c,d,e,f",
    "a,b,c,d,e,",
    "N/A,NULL,nan,#N/A N/A,None",
    '"NA","","n/a",<NA>,-1.#IND',
    "#Download date: 01/01/2026",
    HEADER,
    'say "hi",AA1',
    '"open"shut,AA1',
    '"two\r\nlines",AA1',
    '"a""b,c""",AA1,,1,',
    "bare\rreturn,AA1",
    ' "not, quoted",AA1',
]
DIGITS = ["1"] * 4 + ["12", "123", "0123", "4", "5", "6", "98765432109876543210"]
ORIGINS = [SITE] * 4 + ["http://stage.shop.test:8080", ""]
QUERIES = [
    "?page=1&months=19&epmonths=6&isEnPrimeur=False",
    "?epmonths=6&page=002&page=3&isEnPrimeur=TRUE#months=4",
    "",
    "?Page=1&months=&months=5&epmonths=1234567890&isEnPrimeur=1",
    "?x=?page=4&months=%31&page=5=6",
    "#?page=1",
]
DECOYS = [
    "",
    "",
    "",
    '<!-- <a class="btn" href="/product/hidden">View</a> Order No: 0 -->',
    "<br/><img src=x>",
    "1 < 2 ",
    "<script>let s = '<a href=\"/product/code\">Order No: 0</a></div>';</script>",
    "<STYLE>p>a{}</STYLE>",
    "</span>",
    "<span title='<a href=\"/product/quoted\">'>x</span>",
    "<abbr href='/product/abbr'>x</abbr>",
]
CAPTIONS = ["View"] * 5 + [
    " View\n",
    "view",
    "View all",
    "<b>View</b>",
    "Vi<i>ew</i>",
    "View<i> more</i>",
    " <i></i>View",
    "&#86;iew",
    "Vi<!-- -->ew",
    "",
]
ORDER_LABELS = [
    "<h2>Order No: WEB-{}</h2>",
    "<h2>Order No: WEB-{}</h2>",
    "<span> Order number:\n<b>WEB-{}</b> </span>",
    "<p>Order #:WEB-{}</p>",
    "<H1>Order no:&nbsp;WEB-{}</H1>",
    "<div>OrderNo: {}</div>",
    "<i>OrderNumber: {}</i>",
    "<h2>Your Order No: {}</h2>",
    "<h2>Order No {}</h2>",
    "<h2>Order No:</h2>",
    "<h2>order no: {}</h2>",
    "<h2> <i></i>Order No: {}</h2>",
    "<h2>Order &#35;: {}</h2>",
    "<h2>Order No: Order No: {}</h2>",
    "<div><b>Order No: inner</b>Order No: {}</div>",
    "<h2>Order No: ../../{}</h2>",
    "<h1>Order</i> No: WEB-{}</h1>",
    "",
]
ORDER_DATES = [
    "7 March 2019",
    "07 March 2019",
    "2020-02-29",
    "1 January 2018",
    "2021-12-31",
] * 2 + [
    "29 February 2019",
    "7 march 2019",
    "7 Mar 2019",
    "2019-3-7",
    " 7 March 2019",
    "7  March 2019",
    "today",
    "",
    None,
]
ORDER_TOTALS = [
    "£9.95",
    "£10",
    "£1,234.50",
    "-£5.00",
    "£,1,0",
    "£-5",
    "£9.5",
    "£9.50 inc. VAT",
    "9.95",
    "",
    None,
]
FILE_NAMES = ["WEB-{}.pdf"] * 4 + [
    "WEB-{} (1).pdf",
    "WEB-{}_notes.pdf",
    "WEB-{}.PDF",
    "WEB-{}.pdf.crdownload",
    "xWEB-{}.pdf",
    "WEB-.pdf",
    "menu.pdf",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    chance = random.Random(seed)
    choice = chance.choice

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows += chance.choices(rows, k=len(rows) // 8)
        return chance.sample(rows, len(rows))

    def random_filters() -> tuple:
        return choice(TYPE_FILTERS), choice(BAND_FILTERS), choice(YEAR_FILTERS)

    page_numbers = [0, 0, 0, 1, 2, 9, -1, None, 2**31 - 1]
    order_numbers = [f"WEB-{digits}" for digits in DIGITS] + [
        "1",
        "web-1",
        " WEB-1",
        "WEB-1 again",
        "",
        None,
    ]
    return {
        "purchases": with_duplicates([_random_purchase(chance) for _ in range(1200)])
        + [tables.make_purchase()] * 40,
        "type_labels": [
            {"region_code": code, "label": label} for code, label in LABELS.items()
        ],
        "saved_views": [tables.make_saved_view(0)]
        + [
            tables.make_saved_view(view_id, *random_filters())
            for view_id in range(1, 20)
        ],
        "member_requests": with_duplicates(
            [
                tables.make_member_request(
                    request_id,
                    _random_member_id(chance),
                    *random_filters(),
                    choice(page_numbers),
                )
                for request_id in range(200)
            ]
        ),
        "export_files": [
            tables.make_export_file(
                export_id,
                _random_export_text(chance),
                choice([1, 1, 2, 3, 77, 78]),
                chance.randrange(3),
            )
            for export_id in range(60)
        ],
        "crawled_pages": with_duplicates(
            [_random_fetch(chance, fetch_id) for fetch_id in range(400)]
        ),
        "order_records": [
            _random_order_record(chance, record_id) for record_id in range(120)
        ],
        "receipt_requests": with_duplicates(
            [
                tables.make_receipt_request(
                    request_id,
                    choice(order_numbers),
                    _random_time_offset(chance),
                    _random_member_id(chance),
                )
                for request_id in range(120)
            ]
        ),
        "downloads": with_duplicates([_random_download(chance) for _ in range(120)]),
    }


def _random_member_id(chance: random.Random) -> int:
    return 1 if chance.random() < 1 / 3 else chance.randrange(2, 14)


def _random_time_offset(chance: random.Random) -> float:
    return chance.choice([0, 60, 3600, 7200, 86_400]) + chance.choice(
        [0, 0, 5, 5.000001, 59.999999]
    )


def _random_export_fields(chance: random.Random) -> list[str | None]:
    return [chance.choice(values) for values in (NAMES, CODES, DATES, PRICES, WINDOWS)]


def _random_purchase(chance: random.Random) -> dict:
    return tables.make_purchase(
        *_random_export_fields(chance),
        member=_random_member_id(chance),
        loaded=chance.choice([-1, 0, 3_000_000]),
    )


def _random_export_text(chance: random.Random) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value and (set(value) & set(',"\n') or chance.random() < 0.1)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    def random_record() -> str:
        fields = _random_export_fields(random.Random(chance.randrange(25)))
        return (
            chance.choice(EDGE_CASE_RECORDS)
            if chance.random() < 0.3
            else ",".join(map(format_field, fields))
        )

    download_date = chance.choice(
        [
            "01/15/2026",
            "01/15/2026",
            "02/01/2026",
            "1/5/2026",
            "02/30/2026",
            "01/15/2026 ",
            "",
        ]
    )
    lines = [
        chance.choice(["\ufeff", ""]) + f"#Download date: {download_date}",
        chance.choice([HEADER] * 12 + [HEADER + ",Size", HEADER.lower()]),
        *(random_record() for _ in range(chance.choice([0, 3, 15, 30]))),
    ]
    text = "".join(line + chance.choice(["\n", "\n", "\r\n"]) for line in lines)
    malformed_texts = [
        text.rstrip("\r\n"),
        text[: chance.randrange(len(text))],
        text + '"cut, off\nhere',
        "",
        HEADER + "\n",
    ]
    return chance.choice([text] * 8 + malformed_texts)


def _random_fetch(chance: random.Random, fetch_id: int) -> dict:
    digits = chance.choice(DIGITS)
    history_route = (
        f"/my-account/order-history/{chance.choice(QUERIES)}",
        _random_history_body,
    )
    order_route = (
        f"/my-account/order-details/?orderNumber=WEB-{digits}",
        _random_order_body,
    )
    product_route = (
        f"/product/{chance.choice(['aa1', 'bb1', 'ßa1', ''])}",
        _random_product_body,
    )
    path, build_body = chance.choice(
        [
            ("/login", _random_login_body),
            product_route,
            history_route,
            history_route,
            order_route,
            order_route,
            order_route,
            order_route,
        ]
    )
    if chance.random() < 0.1:
        path = chance.choice(
            ["/product/aa1", "/login?next=1", history_route[0], order_route[0]]
        )
    nav_html = chance.choice(['<a href="/LogOut">Leave</a>', "logout", "log out"])
    html = f"<!DOCTYPE html><html><body>{chance.choice(DECOYS)}<nav>{nav_html}</nav>{build_body(chance, digits)}</body></html>"
    return tables.make_crawled_page(
        fetch_id,
        chance.choice(ORIGINS) + path,
        chance.choice(
            [html] * 12
            + [
                html[: html.rindex(">", 0, chance.randrange(20, len(html))) + 1],
                "",
                None,
            ]
        ),
        run=_random_member_id(chance),
        member=_random_member_id(chance),
        time=_random_time_offset(chance),
        method=chance.choice(["GET", "POST"]) if "login" in path else "GET",
        status=chance.choice([200] * 6 + [302, 400, 500, None]),
    )


def _random_attribute(chance: random.Random, name: str, value: str) -> str:
    variants = [f'{name}="{value}"'] * 5 + [
        f"{name.upper()} = '{value}'",
        f'{name}="{value}" {name}="second"',
    ]
    if value and " " not in value:
        variants.append(f"{name}={value}")
    return chance.choice([*variants, f'data-{name}="{value}"', f'{name}=""', name])


def _random_anchor(chance: random.Random, path: str) -> str:
    href = (
        chance.choice(["", "", "", "", SITE, "//shop.test", " "])
        + path
        + chance.choice([""] * 8 + ["&amp;x=1"])
    )
    class_attr = _random_attribute(
        chance, "class", chance.choice(["btn", "btn", "big-btn small", "BTN"])
    )
    tag = chance.choice(["a", "a", "a", "A", "button"])
    return f"<{tag} {class_attr}\n{_random_attribute(chance, 'href', href)}>{chance.choice(CAPTIONS)}</{tag}>"


def _random_login_body(chance: random.Random, _: str) -> str:
    def random_input() -> str:
        values = {
            "type": chance.choice(
                ["hidden", "hidden", "hidd&#101;n", "HIDDEN", "text"]
            ),
            "name": chance.choice(["token", "token", "Token", " next"]),
            "value": chance.choice(["made-up", "a&amp;b", " x>y "]),
        }
        attributes = (
            _random_attribute(chance, *pair)
            for pair in chance.sample(sorted(values.items()), 3)
        )
        return f"<input {' '.join(attributes)} />"

    return f"<form>{''.join(random_input() + chance.choice(DECOYS) for _ in range(8))}</form>"


def _random_history_body(chance: random.Random, _: str) -> str:
    paths = [
        f"/my-account/order-details/?orderNumber=WEB-{digits}" for digits in DIGITS
    ]
    paths += [
        f"/my-account/order-history/{query}".replace("&", "&amp;") for query in QUERIES
    ] + ["/product/aa1"]
    cells = (
        _random_anchor(chance, path) + chance.choice(DECOYS)
        for path in chance.choices(paths, k=chance.randrange(9))
    )
    return (
        "<table>" + "".join(f"<tr><td>{cell}</td></tr>" for cell in cells) + "</table>"
    )


def _random_product_row(chance: random.Random) -> str:
    templates = ["<tr><td>{0}</td><td>{1}</td></tr>"] * 4 + [
        "{0}",
        "<tr><th>{0}{0}</th></tr>",
        "<TR><td>{1}</td><td>{0}</td><td> <b>{1}</b>&nbsp;</td></TR>",
        "<tr><td>{0}<td>{1}",
        "<tr><td>{0}<table><tr><td>{0}</td><td>{1}</td></tr></table></td></tr>",
    ]
    link = _random_anchor(
        chance, f"/product/{chance.choice(['aa1', 'aa1', 'bb1', 'x/product/ß1', ''])}"
    )
    return chance.choice(templates).format(link, chance.choice(ORDER_TOTALS))


def _random_product_body(chance: random.Random, _: str) -> str:
    fragments = [
        "<h1> Alder\n<i>Red</i></h1>",
        "<H1></H1>",
        "<h1>",
        f"<p>{'dry &amp; é ' * 20}</p>",
        "<p>open",
        "<p></p>",
    ]
    return "".join(chance.choices([*fragments, _random_product_row(chance)], k=4))


def _random_order_body(chance: random.Random, digits: str) -> str:
    choice = chance.choice

    def random_column(caption: str, value: str | None) -> str:
        title_class = choice(["order-toolbar__text-column-title"] * 5 + ["title"])
        caption_html = choice(
            [
                caption,
                caption.replace(" ", "\n "),
                f"<b>{caption}</b>:",
                caption.lower(),
            ]
        )
        title_template = choice(["{}"] * 5 + ["<span>{}</span>", "<div>{}</div>"])
        title_html = title_template.format(
            f'<h3 class="{title_class}">{caption_html}</h3>'
        )
        value_html = (
            ""
            if value is None
            else choice(
                ["<p>{}</p>", "<p> <b>{}</b>&nbsp;</p><p>2nd</p>", "<p>{}"]
            ).format(value)
        )
        return f'<div class="order-toolbar__text-column">{title_html}{value_html.replace("£", choice(["£", "&pound;"]))}</div>'

    def random_button() -> str:
        endpoint = choice(["DownloadInvoice", "DownloadWineNotesPdf"])
        link = f"{choice(['', '', SITE, '//cdn.shop.test'])}/{endpoint}?orderNumber={choice(['WEB-', 'WEB-', ''])}{digits}"
        onclick_templates = ["location.href='{}'"] * 3 + [
            "location.href = '{}';",
            "window.location.href=&quot;{}&quot;; return false;",
            "location.href= '{}' ",
            "location.href='';location.href='{}'",
            "open('{}')",
        ]
        caption = choice(
            ["Download receipt"] * 3
            + ["DOWNLOAD RECEIPT (pdf)", " <i></i>Download receipt", "Notes"]
        )
        css_class = choice(["btn", "btn", "flat"])
        onclick = choice(onclick_templates).format(link)
        return f'<button class="{css_class}" onclick="{onclick}">{caption}</button>'

    def random_actions() -> str:
        classes = choice(
            ["order-toolbar__group--pull-right order-toolbar__actions"] * 3
            + ["order-toolbar__actions"]
        )
        return f'<div class="{classes}">{"".join(random_button() for _ in range(chance.randrange(4)))}{choice(["</div>", ""])}'

    columns_html = random_column("Date placed", choice(ORDER_DATES)) + random_column(
        "Order total", choice(ORDER_TOTALS)
    )
    wrapper_class = choice(["row", "row", "row", "order-toolbar__text-columns"])
    products_html = f"<table>{''.join(_random_product_row(chance) for _ in range(chance.randrange(5)))}</table>"
    return (
        f'<main>{choice(ORDER_LABELS).format(digits)}{choice(DECOYS)}<div class="{wrapper_class}">{columns_html}</div>'
        f'<div class="order-toolbar__row">{random_actions()}{random_actions()}</div></main>{random_button()}{products_html}'
    )


def _random_order_record(chance: random.Random, record_id: int) -> dict:
    def random_links(*templates: str | None) -> list[str | None]:
        sampled = chance.choices(templates, k=chance.randrange(4))
        return [
            template and template.format(chance.choice(DIGITS[:-3]))
            for template in sampled
        ]

    document_templates = [
        "/d?orderNumber=WEB-{}",
        "/d?orderNumber={}",
        "/d?orderNumber=WEB-&orderNumber=WEB-{}'; x",
        None,
    ]
    product_paths = [
        "/product/aa1",
        "/product/AA1",
        "/product/x/product/bb2",
        "/product/ßa1",
        "/product/",
        "/x",
        None,
    ]
    return tables.make_order_record(
        record_id,
        tables.build_order_url(chance.choice(DIGITS[:-2])),
        member=_random_member_id(chance),
        time=_random_time_offset(chance),
        order_number=chance.choice(
            ["WEB-1", "Order No: WEB-1", 'a "b"\n\\ \u2028', "", None]
        ),
        order_date=chance.choice(ORDER_DATES),
        order_total=chance.choice(ORDER_TOTALS),
        pdf_path=chance.choice(["order_details/WEB-1.pdf", None]),
        receipts=random_links(*document_templates),
        wine_notes=random_links(*document_templates),
        wine_links=random_links(*product_paths),
    )


def _random_download(chance: random.Random) -> dict:
    folder = chance.choice(["Data/a/", "Data/a/b/", "Data/WEB-4/", "/", ""])
    file_name = chance.choice(FILE_NAMES).format(chance.choice(DIGITS))
    kind = chance.choice(["receipt"] * 4 + ["wine_notes", "wine_notes", "other"])
    return tables.make_download(
        folder + file_name,
        _random_time_offset(chance),
        kind,
        chance.choice([0, 100, 100, 200]),
    )
