"""Render a web page's text as a PDF without a browser.

The output is plain text in a standard PDF font that covers Western European characters. The full HTML
source is embedded as an attachment, which preserves the original layout and any unsupported characters.
"""

import sys
import textwrap
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import BinaryType

from cellarbook.functions.markup import decode_text, visible_lines

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text capacity of an A4 page in 10-point Courier, excluding margins.
LINE_WIDTH = 82
LINES_PER_SHEET = 56


def render_pdf(page: Column) -> Column:
    """Render the page's full text as a paginated PDF and return its bytes. The output is deterministic."""
    source = make_valid_utf8(page)
    return arrow_udf(_render_pages, BinaryType())(visible_lines(source), source)


def _render_pages(lines: pa.Array, sources: pa.Array) -> pa.Array:
    return pa.array(
        map(_render_page, lines.to_pylist(), sources.to_pylist()), pa.binary()
    )


def _render_page(lines: list[str] | None, source: str | None) -> bytes:
    wrapped = [
        part for line in lines or () for part in _wrap_line(decode_text(line))
    ] or [""]
    pdf_pages = [
        wrapped[start : start + LINES_PER_SHEET]
        for start in range(0, len(wrapped), LINES_PER_SHEET)
    ]
    page_refs = b" ".join(
        b"%d 0 R" % (4 + 2 * index) for index in range(len(pdf_pages))
    )
    objects = [
        b"<</Type/Catalog/Pages 2 0 R"
        b"/Names<</EmbeddedFiles<</Names[(page.html)<</Type/Filespec/F(page.html)/EF<</F 3 0 R>>>>]>>>>>>",
        b"<</Type/Pages/Kids[%b]/Count %d/MediaBox[0 0 595 842]/Resources<</Font<</F1<</Type/Font"
        b"/Subtype/Type1/BaseFont/Courier/Encoding/WinAnsiEncoding>>>>>>>>"
        % (page_refs, len(pdf_pages)),
        _build_stream((source or "").encode()),
    ]
    for page_lines in pdf_pages:
        text_operators = "".join(
            f"<{line.encode('cp1252', 'replace').hex()}>'\n" for line in page_lines
        )
        objects.append(
            b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (len(objects) + 2)
        )
        objects.append(
            _build_stream(f"BT /F1 10 Tf 13 TL 50 790 Td\n{text_operators}ET".encode())
        )
    return _assemble_pdf(objects)


def _wrap_line(line: str) -> list[str]:
    return [line] if len(line) <= LINE_WIDTH else textwrap.wrap(line, LINE_WIDTH)


def _build_stream(content: bytes) -> bytes:
    compressed = zlib.compress(content)
    return b"<</Filter/FlateDecode/Length %d>>\nstream\n%b\nendstream" % (
        len(compressed),
        compressed,
    )


def _assemble_pdf(objects: list[bytes]) -> bytes:
    """Build a PDF from the objects, numbered from 1, followed by the cross-reference table and trailer."""
    body = bytearray(b"%PDF-1.4\n")
    xref_entries = bytearray(b"0000000000 65535 f \n")
    for object_number, content in enumerate(objects, start=1):
        xref_entries += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%b\nendobj\n" % (object_number, content)
    size = len(objects) + 1
    trailer = b"trailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (
        size,
        len(body),
    )
    return bytes(body + b"xref\n0 %d\n" % size + xref_entries + trailer)
