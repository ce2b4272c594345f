"""Tests for parsing stored HTML pages. All markup is synthetic, and some is deliberately malformed."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from feedgauge.plans import extraction, followers
from feedgauge.queries.catalog import all_queries
from feedgauge.sources.pages import _read_containers
from tests.support import (
    NOW,
    make_feed_page,
    make_df,
    post,
    post_markup,
    make_profile_page,
    collect_rows,
    write_tables,
)

POST = '<div class="feed-shared-update-v2">'
BODY = '<span class="break-words">'
ANCHOR = '<a class="update-components-actor__meta-link"'
BUTTON = '<button class="social-details-social-counts__btn">'


def extract_post_columns(spark, pages, *columns):
    """Extract posts and return the given columns, as one list per page in page order."""
    pages_df = make_df(
        spark,
        [make_feed_page(i, html) for i, html in enumerate(pages)] * 2,
        "feed_pages",
    )
    rows = collect_rows(
        extraction.extract_posts(pages_df), "page_id", "post_pos", *columns
    )
    values_by_page = [[] for _ in pages]
    for page_id, _, *values in rows:
        values_by_page[page_id].append(tuple(values) if len(values) > 1 else values[0])
    return values_by_page


def assert_extraction_cases(spark, cases, *columns):
    assert dict(zip(cases, extract_post_columns(spark, list(cases), *columns))) == cases


def day(number):
    return datetime(2026, 1, 1) + timedelta(days=number)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab <>&\"'é\n#;=/-!🙂").map(str.strip)] * 4), min_size=5
    )
)
def test_rendered_posts_round_trip(spark, posts):
    page = "".join(
        post_markup(text, "3 h", likes, (), author, link)
        for text, likes, author, link in posts
    )
    assert extract_post_columns(
        spark, [page], "text", "likes", "author", "author_link"
    ) == [posts]


def test_missing_fields_get_defaults(spark):
    columns = [
        "author",
        "author_link",
        "text",
        "age_label",
        "date_text",
        "likes",
        "comments",
        "shares",
    ]
    assert_extraction_cases(
        spark, {POST: [("N/A", None, "N/A", "N/A", "N/A", "0", "0", "0")]}, *columns
    )


def test_extracts_only_post_containers(spark):
    cases = {
        None: [],
        "": [],
        f"<!-- {POST}</div> --><script>var x = '{POST}';</script>": [],
        '<div class="feed-shared-update-v2__description">': [],
        '<p class="feed-shared-update-v2">': [],
        f"<DIV title='a > b' CLASS='x\nfeed-shared-update-v2'>{BODY}upper</SPAN></DIV>": [
            "upper"
        ],
        f"{POST}{BODY}outer</span>{POST}{BODY}inner</span></div></div>": [
            "outer",
            "inner",
        ],
        f"{POST}{POST}{BODY}inner</span></div></div>": ["inner", "inner"],
    }
    assert_extraction_cases(spark, cases, "text")


def test_strips_markup_from_text(spark):
    cases = {
        f"{POST}{BODY}&nbsp; a<br>b<!-- c --><img src=x/><b>&eacute;&lt;</b>&#8239;\n</span>!": [
            "abé<"
        ],
        f"{POST}{BODY}a<script>b</script></i></br>c</span>": ["ac"],
        f"{POST}{BODY}</span>{BODY}second</span>": [""],
    }
    assert_extraction_cases(spark, cases, "text")


def test_recovers_text_from_malformed_html(spark):
    cases = {
        f"{POST}<p>{BODY}unclosed</p>after</div>": ["unclosed"],
        f"{POST}{BODY}cut at R&D": ["cut at R&D"],
        f'{POST}{BODY}cut in a tag<a href="x': ["cut in a tag"],
        f"{POST}{BODY}cut in a comment<!-- <b> {POST}": ["cut in a comment"],
        f"{POST}{BODY}before</span></div><![nonsense[ x ]]>{POST}{BODY}after": [
            "before",
            "after",
        ],
        f"{POST}{BODY}before</span></div>&#{'9' * 5000};<p>": ["before"],
        POST + BODY + "<b>" * 20_000 + "deep": ["deep"],
    }
    assert_extraction_cases(spark, cases, "text")


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = make_df(spark, [make_feed_page(1, f"{POST}{BODY}a")], "feed_pages")
    corrupt_df = pages_df.withColumn("html", expr("concat(html, string(x'FF'))"))
    assert collect_rows(extraction.extract_posts(corrupt_df), "text") == [
        ("a\N{REPLACEMENT CHARACTER}",)
    ]


def test_extracts_author_from_innermost_name_element(spark):
    cases = {
        f'{POST}{ANCHOR} href="a?b&amp;c">x<span dir="ltr">y<span aria-hidden="true">z': [
            ("z", "a?b&c"),
        ],
        f'{POST}{ANCHOR} href="a">x<span dir="ltr">y</span><span aria-hidden="true">z': [
            ("y", "a"),
        ],
        f'{POST}{ANCHOR} href>x<span aria-hidden="true">z': [("xz", "")],
    }
    assert_extraction_cases(spark, cases, "author", "author_link")


def test_skips_post_without_author_href_and_preserves_positions(spark):
    pages_df = make_df(
        spark,
        [make_feed_page(1, f"{POST}{ANCHOR}>x</a></div>{post_markup()}")],
        "feed_pages",
    )
    assert collect_rows(extraction.extract_posts(pages_df), "post_pos") == [(1,)]
    assert collect_rows(extraction.extract_containers(pages_df), "post_pos") == [
        (0,),
        (1,),
    ]


def test_parses_comments_and_shares_from_button_labels(spark):
    cases = {
        post_markup(labels=["14 commentaires", "3\N{NO-BREAK SPACE}republications"]): [
            ("14", "3")
        ],
        post_markup(labels=["1 234 Comments", "1 share", "2K Shares", "3 reposts"]): [
            ("1", "2k")
        ],
        post_markup(labels=["5 shared comments"]): [("5", "0")],
        f"{POST}{BUTTON}<b><span>9 comments</span></b></button><span>9 shares</span>": [
            ("0", "0")
        ],
    }
    assert_extraction_cases(spark, cases, "comments", "shares")


def test_unparseable_age_labels_pass_through(spark):
    cases = {
        post_markup(age="3 h"): [
            ("3 h ", "2025-04-25 10:04:00", NOW - timedelta(hours=3))
        ],
        post_markup(age="3h"): [("3h ", "3h ", None)],
        post_markup(age="3 h N/A"): [("3 h N/A ", "N/A", None)],
    }
    assert_extraction_cases(spark, cases, "age_label", "date_text", "date")


def test_parses_followers_from_first_caption_only(spark):
    second_caption = '</span><span class="pvs-entity__caption-wrapper">7 followers'
    captions = [
        "<!---->1&#8239;200&nbsp;abonn&eacute;s",
        f"<b>5</b> followers{second_caption}",
        f"2 ans{second_caption}",
        None,
    ]
    pages_df = make_df(
        spark,
        [make_profile_page(str(i), NOW, text) for i, text in enumerate(captions)],
        "profile_pages",
    )
    actual = collect_rows(
        followers.extract_followers(pages_df), "author_link", "followers", "found"
    )
    assert actual == [
        ("0", 1200, True),
        ("1", 5, True),
        ("2", 0, False),
        ("3", 0, False),
    ]


def test_attach_followers_uses_latest_capture_even_if_it_failed(spark):
    captures = [
        ("a", 1, 90),
        ("a", 2, 5),
        ("a", 2, 7),
        ("b", 1, 9),
        ("b", 2, None),
        ("N/A", 1, 3),
    ]
    pages = [
        make_profile_page(link, day(offset), count and f"{count} followers")
        for link, offset, count in captures
    ]
    posts_df = make_df(
        spark,
        list(enumerate(["a", "b", "A", "N/A", None])),
        "id int, author_link string",
    )
    enriched_df = followers.attach_followers(
        posts_df, make_df(spark, pages * 2, "profile_pages"), ["id"]
    )
    assert collect_rows(enriched_df, "id", "followers", "profile_at") == [
        (0, 7, day(2)),
        (1, 0, day(2)),
        *((i, 0, None) for i in (2, 3, 4)),
    ]


def test_reverted_follower_count_starts_new_validity_period(spark, as_on_a_cluster):
    captures = [(0, 5), (1, 5), (2, None), (3, 5), (3, 8), (4, 8), (5, 5)]
    pages = [
        make_profile_page("a", day(offset), count and f"{count} followers")
        for offset, count in captures
    ]
    assert collect_rows(
        followers.build_follower_history(make_df(spark, pages, "profile_pages"))
    ) == [
        ("a", day(0), day(3), 5, None),
        ("a", day(3), day(5), 8, 3),
        ("a", day(5), None, 5, -3),
    ]


def test_as_of_join_ignores_captures_after_publication(spark):
    pages = [
        make_profile_page("ada", day(offset), f"{count} followers")
        for offset, count in [(1, 4), (3, 0)]
    ]
    posts = [
        post(i, date=date, likes=2, shares=None)
        for i, date in enumerate([*map(day, range(4)), None])
    ]
    joined_df = followers.join_followers_at_publication(
        make_df(spark, posts, "posts"), make_df(spark, pages, "profile_pages")
    )
    assert collect_rows(joined_df) == [
        (0, None, None, None),
        (1, day(1), 4, 0.5),
        (2, day(1), 4, 0.5),
        (3, day(3), 0, None),
        (4, None, None, None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_extract_posts",
        "resolve_relative_dates",
        "archive_theme_files",
        "collect_posts",
        "daily_refresh",
        "extract_posts",
    ],
)
def test_parsed_pages_in_worker_memory_are_bounded(spark, tmp_path, monkeypatch, name):
    class TrackedPage(list):
        held = 0

        def __init__(self, page):
            super().__init__(_read_containers(page))
            TrackedPage.held += 1
            if TrackedPage.held > 200:
                raise RuntimeError("parsed pages pile up")

        def __del__(self):
            TrackedPage.held -= 1

    monkeypatch.setattr("feedgauge.sources.pages._read_containers", TrackedPage)
    num_pages = 300 * spark.sparkContext.defaultParallelism
    pages = [make_feed_page(i, post_markup(f"post {i}")) for i in range(num_pages)]
    data_dir = write_tables(tmp_path, feed_pages=pages, search_themes=[("IA", 1)])
    assert collect_rows(all_queries()[name](spark, data_dir))
