"""Compare URL verdicts with a brute-force rule matcher. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from feedgauge.llm.queries import URL_RULES
from feedgauge.llm.url_filter import drop_blocked, evaluate_url_rules
from tests.llm.support import collect_all_rows, table, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    *URL_RULES,
    *URL_RULES,
    ("Shop.Test", "/cart", "block"),
    ("tie.test", "/", "allow"),
    ("tie.test", None, "block"),
    ("b.test", "/aa", "block"),
    ("a.b.test", "/", "allow"),
    ("bare.test", "", "block"),
    (None, "/", "block"),
    ("org", "/", None),
]
URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "HTTPS://WWW.Example.COM/en/1",
    "https://www.example.com/EN/1",
    "https://blog.example.com/en/1?next=http://www.example.com/en/",
    "https://notexample.com/en/1",
    "https://example.com",
    "https://example.com?/en/",
    "https://example.com/en",
    "https://example.com:8080/en/1",
    "https://É.net/fr/é#/es/",
    "https://net/es/",
    "https://a.net/\nes/",
    "https://shop.test/cartoons",
    "https://tie.test/",
    "https://a.b.test/aa",
    "https://bare.test",
    "https://example.org/",
    "http://" + "a." * 20_000 + "net/fr" + "/b" * 20_000,
]
PAGES = [
    *((key, url, "<p>") for key, url in enumerate(URLS)),
    *[(None, URLS[6], None)] * 2,
]


def brute_force_verdict(page, rules, default="allow"):
    url_match = re.search("://([^/?#]*)([^?#]*)", page[1] or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    valid_rules = [
        (h.lower(), "/" if p is None else p, verdict)
        for h, p, verdict in rules
        if h and verdict
    ]
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in valid_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return page[0], host, path, rule, verdict


def test_edge_case_urls_and_rules(spark):
    pages_df = with_clashing_columns(table(spark, "pages", PAGES))
    rules_df = make_df(spark, RULES, RULE_SCHEMA)
    expected = [brute_force_verdict(page, RULES) for page in PAGES]
    assert [row[3:] for row in expected[4:9]] == [
        ("www.example.com/en/", "allow"),
        ("com/", "allow"),
        ("example.com/en/", "block"),
        ("com/", "allow"),
        (None, "allow"),
    ]
    assert_same_rows(collect_rows(evaluate_url_rules(pages_df, rules_df)), expected)


def test_overlapping_prefixes_and_skewed_urls_without_broadcast(spark, as_on_a_cluster):
    rng = random.Random(4)

    def random_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(1000)] + [
        "http://a.b/x"
    ] * 1500
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)]
    verdicts_df = evaluate_url_rules(
        table(spark, "pages", pages), make_df(spark, rules, RULE_SCHEMA), "block", 1
    )
    assert_same_rows(
        collect_rows(verdicts_df),
        [brute_force_verdict(page, rules, "block") for page in pages],
    )


@pytest.mark.parametrize("default", ["allow", "block"])
def test_drop_blocked_keeps_allowed_pages_with_all_columns(spark, default):
    allowed_pages = [
        page
        for page in PAGES
        if brute_force_verdict(page, RULES, default)[-1] == "allow"
    ]
    pages_df, expected_df = (
        with_clashing_columns(table(spark, "pages", rows))
        for rows in (PAGES, allowed_pages)
    )
    filtered_df = drop_blocked(pages_df, make_df(spark, RULES, RULE_SCHEMA), default)
    assert collect_all_rows(filtered_df) == collect_all_rows(expected_df)


def test_handles_empty_pages_or_rules(spark):
    assert (
        evaluate_url_rules(
            table(spark, "pages", []), make_df(spark, RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
    verdicts_df = evaluate_url_rules(
        table(spark, "pages", [(1, "http://a/b", "")]), make_df(spark, [], RULE_SCHEMA)
    )
    assert collect_rows(verdicts_df) == [(1, "a", "/b", None, "allow")]


def test_unknown_verdict_raises(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        rules_df = make_df(spark, [("com", "/", "deny")], RULE_SCHEMA)
        evaluate_url_rules(table(spark, "pages", PAGES), rules_df).collect()
