"""Test the page queries on full tables against a regex-based reference implementation."""

import re
from collections import Counter, namedtuple
from datetime import timedelta
from html import unescape

import pytest

from feedgauge.queries import collection
from tests.support import assert_same_rows, read_rows, collect_rows
from tests.test_followers import read_captures, build_follower_timelines

TAG = re.compile(r"""<(/?)(\w+)((?:"[^"]*"|'[^']*'|[^>])*)>""")
Element = namedtuple("Element", "tag attributes parent start end")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


class Page:
    """An HTML page whose elements are stored as character offset ranges."""

    def __init__(self, html):
        self.html = re.sub(
            r"<!--.*?-->|<script>.*?</script>", "", html or "", flags=re.S
        )
        self.elements, open_tags = [], []
        for match in TAG.finditer(self.html):
            is_closing = match[1]
            tag = match[2].lower()
            attributes = match[3]
            if not is_closing and tag not in ("br", "img", "meta", "input"):
                parent = open_tags[-1][1] if open_tags else ""
                open_tags.append((tag, attributes, parent, match.end()))
            while is_closing and open_tags:
                self.elements.append(Element(*open_tags.pop(), match.start()))
                is_closing = self.elements[-1].tag != tag
        self.elements += [Element(*open_tag, len(self.html)) for open_tag in open_tags]
        self.elements.sort(key=lambda element: element.start)

    def inside(self, ancestor, tag, attribute_token=""):
        return [
            element
            for element in self.elements
            if element.tag == tag
            and (ancestor is None or ancestor.start < element.start <= ancestor.end)
            and attribute_token in re.split(r"""[\s"']""", element.attributes)
        ]

    def text(self, elements, default):
        if not elements:
            return default
        return unescape(
            TAG.sub("", self.html[elements[0].start : elements[0].end])
        ).strip()

    def fields(self, post):
        anchor = self.inside(post, "a", "update-components-actor__meta-link")
        outer = anchor and self.inside(anchor[0], "span", "ltr")
        inner = outer and self.inside(outer[0], "span", "true")
        link = anchor and re.search(r'href="(.*?)"', anchor[0].attributes)
        age = self.inside(post, "span", "update-components-actor__sub-description")
        likes = self.inside(
            post, "span", "social-details-social-counts__reactions-count"
        )
        counts = {"comments": "0", "shares": "0"}
        for span in self.inside(post, "span"):
            label = (
                self.text([span], "").lower() if "counts__btn" in span.parent else ""
            )
            if re.search("comment|republication|share", label):
                counts["comments" if "comment" in label else "shares"] = label.split()[
                    0
                ]
        return counts | {
            "is_post": bool(link or not anchor),
            "author": self.text(inner or outer or anchor, "N/A"),
            "author_link": unescape(link[1]) if link else None,
            "text": self.text(self.inside(post, "span", "break-words"), "N/A"),
            "age_label": self.text(age, "N/A").partition("•")[0],
            "likes": self.text(likes, "0"),
        }


def expected_date_fields(label, captured_at):
    minutes_per_unit = {"min": 1, "h": 60, "d": 1440, "w": 7 * 1440, "mois": 30 * 1440}
    units = [
        minutes for unit, minutes in minutes_per_unit.items() if unit in label.lower()
    ]
    number = re.match(r"\d+\s", label)
    if not (units and number):
        return {"date": None, "date_text": "N/A" if "N/A" in label else label}
    date = captured_at.replace(microsecond=0) - timedelta(
        minutes=int(number[0]) * units[0]
    )
    if units[0] > 60:
        date = date.replace(hour=12, minute=0, second=0)
    return {"date": date, "date_text": str(date)}


def read_distinct_pages(data_dir):
    pages = {page["page_id"]: page for page in read_rows(data_dir, "feed_pages")}
    return [pages[page_id] for page_id in sorted(pages)]


def extract_expected_containers(data_dir):
    for row in read_distinct_pages(data_dir):
        page = Page(row["html"])
        for position, post in enumerate(
            page.inside(None, "div", "feed-shared-update-v2")
        ):
            fields = row | page.fields(post) | {"post_pos": position}
            yield fields | expected_date_fields(fields["age_label"], row["captured_at"])


def assert_matches_expected(result_df, expected):
    assert expected
    assert_same_rows(
        collect_rows(result_df),
        [[row[name] for name in result_df.columns] for row in expected],
    )


@pytest.mark.parametrize(
    "query", [collection.extract_posts, collection.resolve_relative_dates]
)
def test_extracts_all_posts(spark, data_dir, query):
    assert_matches_expected(
        query(spark, data_dir),
        [row for row in extract_expected_containers(data_dir) if row["is_post"]],
    )


def test_extracts_social_counts_for_all_containers(spark, data_dir):
    assert_matches_expected(
        collection.extract_social_counts(spark, data_dir),
        list(extract_expected_containers(data_dir)),
    )


def test_collects_first_posts_per_search_up_to_quota(spark, data_dir):
    quota = 100 // len(read_rows(data_dir, "search_themes"))
    timelines = build_follower_timelines(
        (link, ts, n or 0) for link, ts, n in read_captures(data_dir) if link != "N/A"
    )
    container_counts, expected = Counter(), []
    for row in extract_expected_containers(data_dir):
        container_counts[row["batch"], row["theme"]] += 1
        if row["is_post"] and container_counts[row["batch"], row["theme"]] <= quota:
            _, followers = max(timelines[row["author_link"]].items(), default=(None, 0))
            expected.append(row | {"date": row["date_text"], "followers": followers})
    assert_matches_expected(collection.collect_posts(spark, data_dir), expected)


def test_coverage_counts_every_search(spark, data_dir):
    configured_themes = [row["theme"] for row in read_rows(data_dir, "search_themes")]
    pages = read_distinct_pages(data_dir)
    posts_per_page = Counter(
        row["page_id"] for row in extract_expected_containers(data_dir)
    )
    searches = {
        (page["batch"], theme): [] for page in pages for theme in configured_themes
    }
    for page in pages:
        searches.setdefault((page["batch"], page["theme"]), []).append(
            posts_per_page[page["page_id"]]
        )
    expected = []
    for (batch, theme), page_sizes in searches.items():
        counts = (len(page_sizes), page_sizes.count(0), sum(page_sizes))
        shortfall = max(100 // len(configured_themes) - sum(page_sizes), 0)
        expected.append((batch, theme, theme in configured_themes, *counts, shortfall))
    assert_same_rows(
        collect_rows(collection.collection_coverage(spark, data_dir)), expected
    )
