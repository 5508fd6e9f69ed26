"""Column expressions for extracting data from HTML.

Extracting start tags and attributes needs no parse tree, so it runs in the JVM. Only the extracted values
are sent to Python, for entity decoding. Use ``parse_page`` for rules that depend on nesting.
"""

import html
import html.entities
import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    exists,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from cellarbook.functions.text import first_capture

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These patterns behave the same in Java and Python. Possessive quantifiers keep matching linear in page size.
ATTRIBUTE_NAME = r"[^\s/>][^\s/>=]*+"
ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)["']?+)?+"""
_ASSIGNMENT = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
ATTRIBUTES = rf"[^>=]*+(?:{_ASSIGNMENT}[^>=]*+)*+"
TAG_NAME = r"[a-z][^\s/>]*+"
TEXT = r"(?:[^<]++|<(?![a-z/!?]))++"
_COMMENT = r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?+)"
_DECLARATION = r"(?:[!?]|/(?![a-z]))[^>]*+>?+"
_SCRIPT_OR_STYLE = "|".join(
    rf"{tag}(?=[\s/>]){ATTRIBUTES}(?:[^<]++|<(?!/{tag}[\s/>]))*+"
    for tag in ("script", "style")
)
HIDDEN = f"<(?:{_COMMENT}|{_DECLARATION}|{_SCRIPT_OR_STYLE})"
_TAG = f"</?{TAG_NAME}{ATTRIBUTES}>?+"

# Block-level tags, which start a new line when rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main "
    "nav ol p pre section table tr ul".split()
)

_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{8})0*+([0-9]*+)")
_ENTITY = re.compile(r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|([A-Za-z0-9]++(?:;|(?!=))))")


def extract_start_tags(page: Column, tag: str) -> Column:
    """Extract the attribute text of each matching start tag in document order, skipping comments, scripts and styles."""
    tag_prefix = rf"<{tag}(?=[\s/>])"
    skip_pattern = (
        f"[^<]*+(?:(?:</[a-z]++>|(?!{tag_prefix})(?:{HIDDEN}|{_TAG}|<))[^<]*+)*+"
    )
    return regexp_extract_all(
        page, lit(rf"(?i)\G{skip_pattern}{tag_prefix}({ATTRIBUTES})>"), 1
    )


def extract_raw_attribute(attributes: Column, name: str) -> Column:
    """Extract the undecoded value of the first matching attribute; null if absent, empty if it has no value."""
    name_pattern = rf"{name}(?![^\s/>=])"
    skip_pattern = rf"(?!{name_pattern}){ATTRIBUTE_NAME}(?:\s*+{_ASSIGNMENT})?+"
    return first_capture(
        attributes,
        rf"(?i)\A(?:[\s/]++|{skip_pattern})*+{name_pattern}{ATTRIBUTE_VALUE}",
    )


def decode_attributes(values: Column) -> Column:
    """Decode HTML entities in an array column of attribute values. Only arrays containing ``&`` are sent to Python."""
    with_entities = when(
        exists(values, lambda value: value.contains("&")),
        transform(values, make_valid_utf8),
    )
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on the result.
    return coalesce(
        arrow_udf(_decode_lists, ArrayType(StringType())).asNondeterministic()(
            with_entities
        ),
        values,
    )


def extract_raw_hrefs(page: Column) -> Column:
    """Extract all undecoded anchor hrefs in document order. A null page gives an empty array."""
    hrefs = transform(
        extract_start_tags(coalesce(page, lit("")), "a"),
        lambda tag: extract_raw_attribute(tag, "href"),
    )
    return array_compact(hrefs)


def visible_lines(page: Column) -> Column:
    """Return the page's visible text as an array of lines, one per block, without decoding entities."""
    visible_html = regexp_replace(
        regexp_replace(page, f"(?i){HIDDEN}|({_TAG})", "$1"), r"\s++", " "
    )
    break_tags = "|".join(sorted(BLOCK_TAGS | {"br", "title"}))
    with_newlines = regexp_replace(
        visible_html, rf"(?i)</?(?:{break_tags})(?=[\s/>]){ATTRIBUTES}>", "\n"
    )
    with_spacing = regexp_replace(with_newlines, r"(?i)</(?:td|th|button)\s*+>", "  ")
    return regexp_extract_all(
        regexp_replace(with_spacing, f"(?i){_TAG}", ""), lit(r"\S(?:[^\n]*\S)?"), 0
    )


def decode_text(text: str) -> str:
    """Decode HTML entities in page text. Numeric entities outside Unicode become U+FFFD, regardless of length."""
    return (
        html.unescape(
            _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#{match[1][:8] or 0}", text)
        )
        if "&" in text
        else text
    )


def decode_value(value: str) -> str:
    """Decode an attribute value using browser rules: the ``&copy`` in ``?a=1&copy=2`` is not an entity."""
    return _ENTITY.sub(_decode_entity, value) if "&" in value else value


def _decode_entity(entity: re.Match) -> str:
    text, name = entity.group(0, 1)
    return decode_text(text) if name is None or name in html.entities.html5 else text


def _decode_lists(lists: pa.Array) -> pa.Array:
    """Decode entities in an Arrow list array, converting only values that contain ``&`` to Python strings."""
    values = lists.values
    has_ampersand = pc.fill_null(pc.match_substring(values, "&"), False)
    decoded = pa.array(
        map(decode_value, values.filter(has_ampersand).to_pylist()), values.type
    )
    return pa.ListArray.from_arrays(
        lists.offsets,
        pc.replace_with_mask(values, has_ampersand, decoded),
        mask=lists.is_null(),
    )
