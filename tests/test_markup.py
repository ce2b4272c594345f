"""Test element selection against a reference tree built with Python's HTMLParser.

The test markup is synthetic, and much of it is intentionally malformed.
"""

import re
import tracemalloc
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder

from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.sources import pages
from feedgauge.sources.markup import read_pages
from tests.support import read_rows

HTML_FRAGMENTS = [
    *(
        "<div>",
        "<div class=x>",
        "<DIV Class='y\nx' title=\"a > b\">",
        '<div class="x-y">',
    ),
    *(
        "<span>",
        '<span class="x"dir=ltr>',
        '<span class = "&#120;" class="y">',
        "<span/>",
    ),
    *(
        "<span class=x/>",
        '<span class="x" />',
        "<a class=x href>",
        "<a href=a='b class=x>",
    ),
    *(
        '<a class="x" href="?a&amp;b=\'c\'">',
        '<p title="<div class=x>">',
        "<br>",
        "<img src=x/>",
    ),
    *("</div>", "</SPAN >", "</ a>", "</p x>", "</br>", "</>", "</b>"),
    *(
        "<!-- <div class=x> -->",
        "<!---->",
        "<!--",
        "-->",
        "<!DOCTYPE html>",
        "<?x?>",
        "<!x>",
    ),
    *(
        "<script>",
        "<SCRIPT a='>'>",
        "<script/>",
        "</script >",
        "<style>",
        "</style>",
        "<scripts>",
    ),
    *(
        "text",
        " ",
        "\n",
        "é🙂",
        "&amp;",
        "&nbsp;",
        "&am",
        "p;",
        "&#x41;",
        "a < b",
        ">",
        "'",
        '"',
    ),
]
SELECTORS = ["div.x", "span.x", "span.y", "a.x", "span[dir=ltr]"]


class ReferenceTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.builder, self.unclosed = TreeBuilder(), []
        self.handle_starttag("#page", [])
        self.feed(html)
        if not re.match("<[a-zA-Z!/?]", self.rawdata):
            self.close()
        self.handle_endtag("#page")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "meta", "input"):
            self.builder.start(tag, {name: value or "" for name, value in attrs})
            self.unclosed.append(tag)

    def handle_endtag(self, tag):
        while tag in self.unclosed and self.builder.end(self.unclosed.pop()).tag != tag:
            pass

    def handle_data(self, data):
        if self.unclosed[-1] not in ("script", "style"):
            self.builder.data(data)


def select_elements(root, selector):
    tag, *attribute, value = re.split(r"[.\[=]", selector.removesuffix("]"))
    return [
        element
        for element in root.iterfind(f".//{tag}")
        if value
        in (
            [element.get(*attribute)] if attribute else element.get("class", "").split()
        )
    ]


def get_element_text(element):
    return "".join(element.itertext()).strip()


def assert_matches_reference_parser(documents, selectors):
    for html, page in zip(documents, read_pages(documents, selectors), strict=True):
        root = ReferenceTreeParser(html).root
        for selector in selectors:
            actual = [
                (
                    page.text(element),
                    page.tags[element].href,
                    [page.text(child) for child in page.children(element, "span")],
                    [
                        len(page.select(inner_selector, element))
                        for inner_selector in selectors
                    ],
                )
                for element in page.select(selector)
            ]
            assert actual == [
                (
                    get_element_text(element),
                    element.get("href"),
                    [get_element_text(child) for child in element.findall("span")],
                    [
                        len(select_elements(element, inner_selector))
                        for inner_selector in selectors
                    ],
                )
                for element in select_elements(root, selector)
            ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=15), st.integers(1, 30))
def test_malformed_and_truncated_html_matches_reference_parser(
    fragments, truncated_chars
):
    html = "".join(fragments)
    assert_matches_reference_parser([html, html[:-truncated_chars]], SELECTORS)


def test_sample_pages_match_reference_parser(sample_dir):
    rows = read_rows(sample_dir, "feed_pages") + read_rows(sample_dir, "profile_pages")
    selectors = [
        pages.POST_SELECTOR,
        pages.BODY_SELECTOR,
        pages.COUNT_BUTTON_SELECTOR,
        pages.AUTHOR_SELECTOR,
        pages.CAPTION_SELECTOR,
    ]
    assert_matches_reference_parser([row["html"] or "" for row in rows], selectors)


def test_unmatched_end_tags_in_deeply_nested_html_parse_in_linear_time():
    (page,) = read_pages(
        ["<p class=x>" + "<b>" * 200_000 + "</i>" * 200_000 + "end"], ["p.x"]
    )
    assert [page.text(element) for element in page.select("p.x")] == ["end"]


def test_oversized_numeric_character_reference_is_not_decoded():
    char_ref = f"&#{'9' * 5000};"
    (page,) = read_pages([f"<p class=x>{char_ref}<b>&amp;"], ["p.x"])
    assert [page.text(element) for element in page.select("p.x")] == [f"{char_ref}&"]


def test_memory_stays_bounded_with_many_unique_tags():
    documents = (f"<a class=x href={i:0500d}>" for i in range(10_000))
    tracemalloc.start()
    try:
        for i, page in enumerate(read_pages(documents, ["a.x"])):
            assert int(page.tags[0].href) == i
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3_000_000
