"""Tests for HTML parsing, with a focus on malformed markup. The pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    repeat,
    to_json,
    transform,
)

from cellarbook.functions.elements import get_attribute, parse_page, text_of
from cellarbook.functions.markup import (
    decode_attributes,
    extract_raw_attribute,
    extract_start_tags,
    visible_lines,
)
from tests.support.compare import assert_column_values
from tests.support.page_rules import TreeBuilder


def hrefs_from_start_tags(page):
    tags = extract_start_tags(coalesce(page, lit("")), "a")
    return decode_attributes(
        transform(tags, lambda tag: extract_raw_attribute(tag, "href"))
    )


def hrefs_from_elements(page):
    return transform(
        parse_page(page, {"a"})["elements"],
        lambda anchor: get_attribute(anchor, "href"),
    )


def own_texts(page):
    return parse_page(page, {"p"})["elements"]["own_text"]


parametrize_href_extractors = pytest.mark.parametrize(
    "hrefs", [hrefs_from_start_tags, hrefs_from_elements]
)


@parametrize_href_extractors
def test_parses_attribute_syntax_variants(spark, hrefs):
    pages = {
        """<A HREF=/a/><a\nhref = '/b'><a href="/c"href="/d">""": ["/a/", "/b", "/c"],
        '<a href><a data-href="/e">': ["", None],
        """<a title="x > href='/no'" href="/it's">""": ["/it's"],
        '<a href="?a=1&amp;b=2&copy=3&#47;&#x2F;&pound;&unknown;">': [
            "?a=1&b=2&copy=3//£&unknown;"
        ],
        '<a href="&amp;amp;">': ["&amp;"],
        '<a href="/whole"></a><a href="/cut': ["/whole"],
        "<abbr href=/no>1 <2 <a href=/yes>": ["/yes"],
        None: [],
    }
    assert_column_values(spark, hrefs, pages)


@parametrize_href_extractors
def test_ignores_tags_in_comments_scripts_and_styles(spark, hrefs):
    ignored_markup = [
        "<!-- <a href=/no> -- > -->",
        "<!-->",
        "<script>'</scripts><a href=/no><!--'</SCRIPT >",
        "<style media='>'><a href=/no></style>",
        "<p title='<!--'>",
    ]
    unclosed = {"<!-- <a href=/no>": [], "<script><a href=/no>": []}
    assert_column_values(
        spark,
        hrefs,
        {f"{markup}<a href=/yes>": ["/yes"] for markup in ignored_markup} | unclosed,
    )


@parametrize_href_extractors
@pytest.mark.parametrize(
    "filler", ["<div>", "<div></span>", "a < b ", "<!-- - -->", "<i a='b' c=d>"]
)
def test_finds_link_at_end_of_large_malformed_page(spark, hrefs, filler):
    page = spark.range(1).select(
        concat(repeat(lit(filler), 100_000), lit("<a href=/last>")).alias("html")
    )
    assert page.select(hrefs(col("html"))).first()[0] == ["/last"]


def paragraphs(page):
    return transform(
        array(parse_page(page, {"p"})),
        lambda parsed: transform(parsed["elements"], lambda p: text_of(parsed, p)),
    )[0]


def test_unclosed_elements_end_with_parent_or_page(spark):
    pages = {
        "<div><p>one <b>two</div>three": ["one two"],
        "<p>one<p>two": ["onetwo", "two"],
        "<p><b>one<p>two": ["onetwo", "two"],
        "<p>one<br>two</i></p>": ["onetwo"],
        "<p>&pound;1<script>2</script><!--3-->": ["£1"],
        f"é🙂<p>{'é🙂' * 50}</p>": ["é🙂" * 50],
    }
    assert_column_values(spark, paragraphs, pages)


def test_malformed_html_parsing_matches_stdlib_parser(spark):
    rng = random.Random(0)
    fragments = "<p> <p> </p> <b> </b> </i> <li> <div> </div> <br> <!--x--> one two &amp;".split() + [
        "long text " * 5
    ]
    trees = {
        page: TreeBuilder(page).root
        for page in ("".join(rng.choices(fragments, k=25)) for _ in range(300))
    }
    assert_column_values(
        spark,
        paragraphs,
        {page: [p.text for p in tree.find("p")] for page, tree in trees.items()},
    )
    expected = {
        page: [p.own_text or None for p in tree.find("p")]
        for page, tree in trees.items()
    }
    assert_column_values(spark, own_texts, expected)


def test_parsed_size_grows_linearly_with_deep_nesting(spark):
    line_counts = spark.createDataFrame([(2000,), (8000,)], "n INT").orderBy("n")
    parsed = parse_page(repeat(lit("<p><b>a line of text\n"), col("n")), {"p"})
    small_size, large_size = (
        size for (size,) in line_counts.select(length(to_json(parsed))).collect()
    )
    assert large_size < 4.5 * small_size


def test_decodes_numeric_character_references_of_any_length(spark):
    char_refs = {
        "9" * 5000: "\ufffd",
        "0" * 5000 + "65": "A",
        "0" * 5000: "\ufffd",
        "x" + "f" * 5000: "\ufffd",
    }
    assert_column_values(
        spark,
        paragraphs,
        {f"<p>&#{number};": [text] for number, text in char_refs.items()},
    )
    for hrefs in (hrefs_from_start_tags, hrefs_from_elements):
        assert_column_values(
            spark,
            hrefs,
            {f"<a href='&#{number};'>": [text] for number, text in char_refs.items()},
        )


def test_own_text_is_the_first_child_text_node(spark):
    pages = {
        "<p><b>one</b>two<i></i>three": ["two"],
        "<p> <b></b>one": [" "],
        "<p>a<!-- -->b": ["a"],
    }
    pages["<p><b>only a child has text"] = [None]
    assert_column_values(
        spark, own_texts, pages | {"<p>one</i> two<br>three": ["one two"]}
    )


def test_visible_text_has_one_line_per_block(spark):
    page = "<h1>Your\n order</h1><script>no</script><tr><td>Red</td><td>£9</td></tr>a<br>b<b>c</b>"
    assert_column_values(
        spark, visible_lines, {page: ["Your order", "Red  £9", "a", "bc"]}
    )
