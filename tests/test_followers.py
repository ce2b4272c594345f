"""Test the follower queries on full tables against a pure-Python reference implementation."""

import html
import re
from collections import defaultdict
from itertools import groupby

import pytest

from feedgauge.queries import collection
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, as_on_a_cluster):
    return request.getfixturevalue(request.param)


def parse_follower_count(page_html):
    """Parse the follower count with regexes, which suffice as sample captions have no nested spans."""
    caption = re.search(
        r'<span class="pvs-entity__caption-wrapper".*?>(.*?)</span>',
        page_html or "",
        re.S,
    )
    text = html.unescape(re.sub("<.*?>", "", caption[1])) if caption else ""
    text = re.sub("[\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}]", "", text)
    number = re.search(r"\d[\d ,]*(?<=\d)(?=\s*(abonné|follower))", text)
    return int(re.sub(r"\D", "", number[0])) if number else None


def read_captures(data_dir):
    pages = read_rows(data_dir, "profile_pages")
    return [
        (page["author_link"], page["captured_at"], parse_follower_count(page["html"]))
        for page in pages
    ]


def build_follower_timelines(captures):
    """Return the maximum follower count per timestamp for each author link, in time order."""
    timelines = defaultdict(dict)
    for link, ts, count in sorted(row for row in captures if row[2] is not None):
        timelines[link][ts] = count
    return timelines


def test_extracts_followers_from_all_captures(spark, data_dir):
    expected = [
        (link, ts, count or 0, count is not None)
        for link, ts, count in read_captures(data_dir)
    ]
    assert_same_rows(
        collect_rows(collection.extract_followers(spark, data_dir)), expected
    )


def test_enriches_posts_with_latest_follower_count(spark, data_dir):
    timelines = build_follower_timelines(
        (link, ts, n or 0) for link, ts, n in read_captures(data_dir) if link != "N/A"
    )
    expected = []
    for post in read_rows(data_dir, "posts"):
        ts, count = max(timelines[post["author_link"]].items(), default=(None, 0))
        expected.append((post["id"], post["author_link"], post["followers"], count, ts))
    assert_same_rows(
        collect_rows(collection.enrich_followers(spark, data_dir)), expected
    )


def test_follower_history_periods_are_contiguous(spark, data_dir):
    expected = []
    for link, timeline in build_follower_timelines(read_captures(data_dir)).items():
        starts, counts = zip(
            *(next(run) for _, run in groupby(timeline.items(), lambda row: row[1]))
        )
        deltas = [
            None,
            *(current - previous for previous, current in zip(counts, counts[1:])),
        ]
        expected += [
            (link, *period)
            for period in zip(starts, [*starts[1:], None], counts, deltas)
        ]
    assert_same_rows(
        collect_rows(collection.follower_history(spark, data_dir)), expected
    )


def test_joins_follower_count_as_of_publication_time(spark, data_dir):
    timelines = build_follower_timelines(
        row for row in read_captures(data_dir) if row[0] != "N/A"
    )
    expected = []
    for post in read_rows(data_dir, "posts"):
        timeline = timelines[post["author_link"]].items() if post["date"] else []
        ts, count = max(
            (row for row in timeline if row[0] <= post["date"]), default=(None, None)
        )
        engagement = sum(post[name] or 0 for name in ("likes", "comments", "shares"))
        expected.append((post["id"], ts, count, engagement / count if count else None))
    assert_same_rows(
        collect_rows(collection.followers_at_publication(spark, data_dir)), expected
    )
