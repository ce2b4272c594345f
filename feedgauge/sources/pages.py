"""Extract columns from the HTML of stored search and profile pages.

This is the only place that uses row-at-a-time Python UDFs. They extract raw strings from the HTML;
defaults and date and number parsing are left to column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, udf, when

from feedgauge.runtime import repartition_small_scan
from feedgauge.sources.markup import Page, PageReader

# CSS selectors for the extracted fields.
POST_SELECTOR = "div.feed-shared-update-v2"
BODY_SELECTOR = "span.break-words"
AGE_SELECTOR = "span.update-components-actor__sub-description"
LIKES_SELECTOR = "span.social-details-social-counts__reactions-count"
COUNT_BUTTON_SELECTOR = "button.social-details-social-counts__btn"
AUTHOR_SELECTOR = "a.update-components-actor__meta-link"
NAME = "span[dir=ltr]"
VISIBLE_NAME_SELECTOR = "span[aria-hidden=true]"
CAPTION_SELECTOR = "span.pvs-entity__caption-wrapper"

_SELECTORS = (
    POST_SELECTOR,
    BODY_SELECTOR,
    AGE_SELECTOR,
    LIKES_SELECTOR,
    COUNT_BUTTON_SELECTOR,
    AUTHOR_SELECTOR,
    NAME,
    VISIBLE_NAME_SELECTOR,
    CAPTION_SELECTOR,
)
_CONTAINERS_TYPE = (
    "array<struct<body: string, age: string, likes: string, labels: array<string>, "
    "has_author: boolean, author: string, author_link: string>>"
)


def with_post_containers(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``containers``: the raw fields of every post, in document order."""
    return _extract_from_html(
        pages, POST_SELECTOR, _read_containers, "containers", _CONTAINERS_TYPE
    )


def with_container_count(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``n_containers``, without extracting the post fields."""
    return _extract_from_html(
        pages,
        POST_SELECTOR,
        lambda page: len(page.select(POST_SELECTOR)),
        "n_containers",
        "bigint",
    )


def with_first_caption(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``caption``: the text of the profile's first caption, or null."""
    return _extract_from_html(
        pages,
        CAPTION_SELECTOR,
        lambda page: _find_first_text(page, CAPTION_SELECTOR),
        "caption",
        "string",
    )


def _extract_from_html(
    pages: DataFrame,
    selector: str,
    extract: Callable[[Page], object],
    output_col: str,
    return_type: str,
) -> DataFrame:
    reader = PageReader(_SELECTORS)
    # Arrow would send a worker thousands of pages per batch; a pickled UDF sends a hundred.
    extract_udf = udf(
        lambda html: extract(reader.read(html)), return_type, useArrow=False
    )
    # Otherwise the optimizer re-evaluates the UDF, parsing the page again, in each downstream filter.
    extract_udf = extract_udf.asNondeterministic()

    # Avoid sending HTML to Python when it does not contain the CSS class.
    _, css_class = selector.split(".")
    filtered_html = when(
        col("html").contains(css_class), make_valid_utf8("html")
    ).otherwise("")
    return (
        repartition_small_scan(pages)
        .withColumn(output_col, extract_udf(filtered_html))
        .drop("html")
    )


def _read_containers(page: Page) -> list[dict]:
    containers = []
    for post in page.select(POST_SELECTOR):
        buttons = page.select(COUNT_BUTTON_SELECTOR, post)
        labels = sorted(
            label for button in buttons for label in page.children(button, "span")
        )
        anchors = page.select(AUTHOR_SELECTOR, post)
        containers.append(
            {
                "body": _find_first_text(page, BODY_SELECTOR, post),
                "age": _find_first_text(page, AGE_SELECTOR, post),
                "likes": _find_first_text(page, LIKES_SELECTOR, post),
                "labels": [page.text(label) for label in labels],
                "has_author": bool(anchors),
                "author": (
                    page.text(_find_name_element(page, anchors[0])) if anchors else None
                ),
                "author_link": page.tags[anchors[0]].href if anchors else None,
            }
        )
    return containers


def _find_name_element(page: Page, anchor: int) -> int:
    """Return the innermost author name element, falling back to the anchor itself."""
    outer = page.select(NAME, anchor)
    inner = outer and page.select(VISIBLE_NAME_SELECTOR, outer[0])
    return (inner or outer or [anchor])[0]


def _find_first_text(
    page: Page, selector: str, ancestor: int | None = None
) -> str | None:
    matches = page.select(selector, ancestor)
    return page.text(matches[0]) if matches else None
