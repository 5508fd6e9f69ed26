"""Parse HTML into an array column of elements, for extraction rules that depend on nesting or element text.

A single Arrow UDF returns the requested elements with their tree positions. It has no site-specific logic:
callers query the result with Spark's array functions. The page text is returned once and elements store
offsets into it, so output size is linear in page size regardless of nesting depth.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from cellarbook.functions.markup import (
    ATTRIBUTE_NAME,
    ATTRIBUTE_VALUE,
    ATTRIBUTES,
    HIDDEN,
    TAG_NAME,
    TEXT,
    decode_text,
    decode_value,
)
from cellarbook.functions.text import collapse_whitespace

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text up to this length is also stored inline on the element, avoiding a substring lookup in the page text.
_MAX_SHORT_TEXT_LENGTH = 80
# Elements use far more memory as Python objects than as HTML, so convert to Arrow after this many input characters.
_CHARS_PER_BATCH = 1 << 17

_ELEMENT_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "last_descendant": pa.int32(),
        "parent": pa.int32(),
        "tag": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "own_text": pa.string(),
        "short_text": pa.string(),
        "text_start": pa.int32(),
        "text_length": pa.int32(),
    }
)
_PAGE_TYPE = pa.struct({"text": pa.string(), "elements": pa.list_(_ELEMENT_TYPE)})

# Optional text and the markup that follows it. The last alternative consumes a tag truncated by the end of the page.
_TOKEN = re.compile(
    f"(?ais)({TEXT})?+(?:{HIDDEN}|<(/?)({TAG_NAME})({ATTRIBUTES})>|.*+)"
)
_ATTRIBUTE = re.compile(f"({ATTRIBUTE_NAME}){ATTRIBUTE_VALUE}", re.ASCII)

# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def parse_page(html: Column, tags: Collection[str], marked_by: str = "(?!)") -> Column:
    """Return the page's ``text`` and the ``elements`` whose tag is in ``tags`` or whose own text matches ``marked_by``.

    Each element has its 1-based ``position`` in the array, the positions of its ``last_descendant`` and ``parent``
    (if selected), its ``tag``, ``attributes`` and ``own_text`` (the first child text node). Unclosed elements
    end with their parent or at the end of the page, and unmatched end tags are ignored.

    ``html`` should come from a DataFrame returned by ``prepare_for_parsing``, which bounds Python memory usage.
    """
    text_pattern = re.compile(marked_by)

    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed = [
            pa.array(
                [_select_elements(page, tags, text_pattern) for page in batch],
                _PAGE_TYPE,
            )
            for batch in _batch_pages(pages)
        ]
        return pa.concat_arrays(parsed)

    # Mark the UDF nondeterministic so Spark doesn't reparse the page for each filter on the result.
    return arrow_udf(parse_pages, from_arrow_type(_PAGE_TYPE)).asNondeterministic()(
        make_valid_utf8(html)
    )


def text_of(page: Column, element: Column) -> Column:
    """Return the full text of the element, including its descendants."""
    return coalesce(
        element["short_text"],
        F.substring(page["text"], element["text_start"], element["text_length"]),
    )


def visible_text(page: Column, element: Column) -> Column:
    """Return the text with whitespace collapsed. ``element`` is evaluated once, so it can be an expensive lookup."""
    return collapse_whitespace(transform(array(element), lambda x: text_of(page, x))[0])


def has_text(element: Column, caption: str) -> Column:
    """Check whether the element's full text equals the given short caption."""
    if len(caption) > _MAX_SHORT_TEXT_LENGTH:
        raise ValueError(f"A caption has at most {_MAX_SHORT_TEXT_LENGTH} characters")
    return element["short_text"] == caption


def find_first(elements: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies the predicate, or null."""
    return get(F.filter(elements, predicate), 0)


def descendants(page: Column, element: Column) -> Column:
    return F.slice(
        page["elements"],
        element["position"] + 1,
        element["last_descendant"] - element["position"],
    )


def get_attribute(element: Column, name: str) -> Column:
    return try_element_at(element["attributes"], lit(name))


def matches_element(element: Column, tag: str, *class_substrings: str) -> Column:
    """Check whether the element has the given tag and a class attribute containing every given substring."""
    matches = element["tag"] == tag
    for substring in class_substrings:
        matches &= get_attribute(element, "class").contains(substring)
    return matches


def is_descendant(element: Column, ancestor: Column) -> Column:
    return (element["position"] > ancestor["position"]) & (
        element["position"] <= ancestor["last_descendant"]
    )


@dataclass(slots=True)
class _Node:
    number: int
    parent: int
    tag: str
    attributes: str
    text_start: int
    text_end: int = 0
    last_descendant: int = 0
    own_start: int | None = None
    own_end: int = 0


def _batch_pages(pages: pa.Array) -> Iterator[list[str]]:
    """Yield batches of whole pages in input order. Null pages become empty strings."""
    batch, char_count = [], 0
    for page in pages:
        if char_count >= _CHARS_PER_BATCH:
            yield batch
            batch, char_count = [], 0
        batch.append(page.as_py() or "")
        char_count += len(batch[-1])
    yield batch


def _select_elements(
    page: str, tags: Collection[str], text_pattern: re.Pattern
) -> tuple[str, list[tuple]]:
    nodes, text = _parse_tree(page)
    selected_nodes, cumulative_counts = {}, [0]
    for node in nodes:
        if node.tag in tags or (
            node.own_start is not None
            and text_pattern.search(text, node.own_start, node.own_end)
        ):
            selected_nodes[node.number] = node
        cumulative_counts.append(len(selected_nodes))

    elements = []
    for position, node in enumerate(selected_nodes.values(), start=1):
        parent = (
            cumulative_counts[node.parent] if node.parent in selected_nodes else None
        )
        attribute_pairs = reversed(_ATTRIBUTE.findall(node.attributes))
        attributes = {
            name.lower(): decode_value(value) for name, value in attribute_pairs
        }
        own_text = (
            None if node.own_start is None else text[node.own_start : node.own_end]
        )
        length = node.text_end - node.text_start
        short_text = (
            text[node.text_start : node.text_end]
            if length <= _MAX_SHORT_TEXT_LENGTH
            else None
        )
        tree_positions = position, cumulative_counts[node.last_descendant], parent
        elements.append(
            (
                *tree_positions,
                node.tag,
                attributes,
                own_text,
                short_text,
                node.text_start + 1,
                length,
            )
        )
    return text, elements


def _parse_tree(page: str) -> tuple[list[_Node], str]:
    """Return all element nodes, numbered from 1 in document order, and the concatenated page text."""
    nodes: list[_Node] = []
    text_parts, text_offset = [], 0
    open_nodes = [_Node(0, 0, "", "", 0)]
    open_counts: defaultdict[str, int] = defaultdict(int)
    in_own_text = False

    def close_current_node() -> str:
        node = open_nodes.pop()
        node.text_end, node.last_descendant = text_offset, len(nodes)
        open_counts[node.tag] -= 1
        return node.tag

    for text, is_end_tag, tag, attributes in _TOKEN.findall(page):
        current_node, tag = open_nodes[-1], tag.lower()
        if text:
            if current_node.own_start is None:
                current_node.own_start, in_own_text = text_offset, True
            text_parts.append(decode_text(text))
            text_offset += len(text_parts[-1])
            if in_own_text:
                current_node.own_end = text_offset
        if is_end_tag and not open_counts[tag]:
            continue
        in_own_text = False
        if is_end_tag:
            while close_current_node() != tag:
                pass
        elif tag:
            nodes.append(
                _Node(len(nodes) + 1, current_node.number, tag, attributes, text_offset)
            )
            open_nodes.append(nodes[-1])
            open_counts[tag] += 1
            if tag in _VOID_TAGS:
                close_current_node()
    while len(open_nodes) > 1:
        close_current_node()
    return nodes, "".join(text_parts)
