"""Tests for reports on a small synthetic dataset, with expected values calculated by hand."""

from datetime import date, datetime

import pytest

from feedgauge.plans import (
    advice,
    dashboard,
    drift,
    exploration,
    hashtags,
    insights,
    recaptures,
    slots,
    transform,
)
from feedgauge.queries import insights_sql, kpis
from feedgauge.queries.inputs import read_enriched_posts
from feedgauge.settings import UNCAPPED_RULES, AnalysisRules
from feedgauge.sources.tables import read_input
from tests.support import (
    assert_same_rows,
    make_df,
    post,
    make_raw_post,
    collect_rows,
    run_sql,
    write_tables,
)

EARLY = "Tôt le matin"
AFTERNOON = "Après-midi"
EVENING = "Soir"

# Engagement totals are 10, 20, 30, 60, 5 and 1. With thresholds at the upper median, posts 1, 2
# and 4 are viral (4 shares or more) and posts 2, 3 and 4 have high engagement (20 or more).
FIELDS = ("text", "date", "theme", "likes", "shares", "followers", "author_link")
POSTS = [
    ("#AI #x", datetime(2025, 1, 6, 7), "IA", 6, 4, 5, "ada"),
    ("a #ai #ai #y", datetime(2025, 1, 13, 8), "IA", 14, 6, 50, "ada"),
    ("#y", datetime(2025, 2, 3, 6), "sport", 29, 1, 70, "bo"),
    ("#Sport #x b", datetime(2025, 2, 4, 12), "sport", 50, 10, 30, "N/A"),
    ("w " * 59 + "w", datetime(2025, 2, 4, 21), "IA", 5, 0, 0, "bo"),
    ("#x", None, "IA", 1, 0, 0, "ada"),
]


def make_posts_df(spark, rows, fields=FIELDS):
    return make_df(
        spark,
        [post(i, **dict(zip(fields, row))) for i, row in enumerate(rows, 1)],
        "posts",
    )


@pytest.fixture(scope="module")
def enriched(spark):
    return transform.enrich_posts(
        make_posts_df(spark, POSTS), AnalysisRules(quantile=0.5)
    )


EXPECTED_REPORTS = {
    slots.best_slots: [
        (2, AFTERNOON, 1, 60.0, 10.0, "sport"),
        (1, EARLY, 2, 15.0, 5.0, "IA"),
    ],
    slots.weekday_share: [(1, 15.0, 0.2), (2, 60.0, 0.8)],
    slots.known_hour_slot_timing: [
        ("viral", 1, EARLY, 2, 15.0, 5.0),
        ("engagement", 1, EARLY, 2, 25.0, 3.5),
    ],
    hashtags.hashtag_lift: [
        ("#ai", 2, 2, 15.0, 2.0),
        ("#sport", 1, 1, 60.0, 2.0),
        ("#x", 3, 2, 71 / 3, 4 / 3),
        ("#y", 2, 1, 25.0, 1.0),
    ],
    insights.cohort_comparison: [
        ("viral", 3, 2, 3.0, 85 / 3, "IA, sport", "#ai, #x, #sport"),
        ("engagement", 3, 2, 8 / 3, 50.0, "sport, IA", "#ai, #y, #sport"),
    ],
    insights.theme_playbook: [
        ("IA", 1, 4.0, 1, EARLY, 20.0, "#ai, #y"),
        ("sport", 2, 2.0, 2, AFTERNOON, 60.0, "#sport, #x, #y"),
    ],
    insights.slot_playbook: [
        ("viral", 1, EARLY, 2, 15.0, 5.0, "IA", "#ai, #x, #y"),
        ("viral", 2, AFTERNOON, 1, 60.0, 10.0, "sport", "#sport, #x"),
        ("engagement", 1, EARLY, 2, 25.0, 3.5, "IA, sport", "#ai, #y"),
        ("engagement", 2, AFTERNOON, 1, 60.0, 10.0, "sport", "#sport, #x"),
    ],
    insights.audience_length_grid: [
        (0, 0, 1, 0.0, 1.0, 1.0),
        (0, 50, 1, 0.0, 5.0, 5.0),
        (1, 0, 1, 1.0, 10.0, 10.0),
        (10, 0, 3, 2 / 3, 110 / 3, 30.0),
    ],
    insights.theme_tag_alignment: [
        ("IA", "aligned", 2, 1.0, 15.0),
        ("IA", "other", 1, 0.0, 1.0),
        ("IA", "none", 1, 0.0, 5.0),
        ("sport", "aligned", 1, 1.0, 60.0),
        ("sport", "other", 1, 0.0, 30.0),
    ],
    exploration.length_box_stats: [
        ("engagement_category", "Faible", 3, 1.5, 2.0, 31.0, 1, 60, 0),
        ("engagement_category", "Fort", 3, 2.0, 3.0, 3.5, 1, 4, 0),
        ("is_viral", "false", 3, 1.0, 1.0, 30.5, 1, 60, 0),
        ("is_viral", "true", 3, 2.5, 3.0, 3.5, 2, 4, 0),
    ],
    # The mean engagement is 15 in January and 95 / 3 in February.
    advice.backtest: [
        (date(2025, 2, 1), "theme", "IA", 2, 1.0, 1, 1, 3 / 19),
        (date(2025, 2, 1), "slot", f"1|{EARLY}", 2, 1.0, 1, 1, 18 / 19),
        (date(2025, 2, 1), "length", "0", 2, 1.0, 1, 2, 27 / 19),
        (date(2025, 2, 1), "nbr_hashtags", "2", 1, 2 / 3, 1, 1, 36 / 19),
        (date(2025, 2, 1), "hashtag", "#y", 1, 4 / 3, 1, 1, 18 / 19),
        (date(2025, 2, 1), "hashtag", "#x", 1, 2 / 3, 2, 1, 36 / 19),
    ],
}


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_report(enriched, report):
    assert_same_rows(collect_rows(report(enriched)), EXPECTED_REPORTS[report])


def test_monthly_thresholds(enriched):
    assert collect_rows(drift.compute_monthly_thresholds(enriched, 0.5)) == [
        (date(2025, 1, 1), 2, 6, 20, 1, 1),
        (date(2025, 2, 1), 5, 4, 20, 3, 3),
    ]


def test_dashboard_totals(enriched):
    totals = collect_rows(dashboard.build_dashboard_cube(enriched))
    assert len(totals) == 1 + 2 + 3 + 4 + 5 + 5 + 4 + 5
    assert [row for row in totals if row[0] in ("", "theme", "day_of_week")] == [
        ("", None, None, None, 6, 2, 21.0, 3.5),
        ("day_of_week", None, None, None, 1, 1, 1.0, 0.0),
        ("day_of_week", None, 1, None, 3, 2, 20.0, 11 / 3),
        ("day_of_week", None, 2, None, 2, 1, 32.5, 5.0),
        ("theme", "IA", None, None, 4, 2, 9.0, 2.5),
        ("theme", "sport", None, None, 2, 1, 45.0, 5.5),
    ]


def test_ranks_distinctive_hashtags_per_theme(enriched):
    assert_same_rows(
        collect_rows(hashtags.rank_distinctive_hashtags(enriched, "theme")),
        [
            ("IA", "#ai", 1, 2, 1.5),
            ("sport", "#sport", 1, 1, 3.0),
            ("sport", "#y", 2, 1, 1.5),
        ],
    )


def test_finds_length_outliers(spark):
    # The quartiles are 2.25 and 4.75, so the upper fence (Q3 + 1.5 * IQR) is 8.5.
    enriched_df = transform.enrich_posts(
        make_posts_df(spark, [(" " * (n - 1),) for n in (1, 2, 3, 4, 5, 9)])
    )
    assert collect_rows(exploration.find_length_outliers(enriched_df)) == [
        ("engagement_category", "Fort", 6, 9),
        ("is_viral", "true", 6, 9),
    ]


def test_paginates_slot_hashtags(spark):
    posts = [
        post(i, text=f"#t{i}" * (i != 4), theme="ba"[i // 9]) for i in (9, 2, 10, 4, 1)
    ]
    enriched_df = transform.enrich_posts(make_df(spark, posts, "posts"))
    pages_df = slots.paginate_slot_hashtags(enriched_df, posts_per_page=2).filter(
        "cohort = 'viral'"
    )
    assert collect_rows(pages_df, "page", "n_posts", "hashtags") == [
        (0, 2, "#t1, #t2"),
        (1, 2, ", #t9"),
        (2, 1, "#t10"),
    ]
    concatenated_df = slots.slot_themes_hashtags(enriched_df, posts_per_page=2)
    assert (
        collect_rows(concatenated_df, "themes", "hashtags")
        == [("a, b", "#t1, #t2, , #t9, #t10")] * 2
    )


def test_writes_label_changes(spark, enriched, tmp_path):
    # Two posts with many likes and no shares move the thresholds to 30 and 1.
    new_posts_df = transform.prepare_posts(
        make_posts_df(spark, [(99,), (99,)], ["likes"]), UNCAPPED_RULES
    )
    drift.run_label_changes(enriched, new_posts_df, 0.5, str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [
        (2, "engagement", "in", "out"),
        (3, "viral", "out", "in"),
    ]


def test_engagement_growth_and_repost_gain(spark):
    captures = [
        ("Big news #a", datetime(2025, 1, 1), "IA", 5, 2),
        ("Big news #a", datetime(2025, 1, 1), "sport", 9, 1),
        ("big NEWS! #b", datetime(2025, 1, 15), "IA", 30, 0),
        ("Big news", datetime(2025, 1, 23), "IA", 4, 0),
    ]
    posts_df = make_posts_df(spark, captures)
    assert collect_rows(recaptures.compute_engagement_growth(posts_df)) == [
        (1, 2, "ada", 2, 2, 4, 0, -1)
    ]
    assert collect_rows(recaptures.compute_repost_gain(posts_df)) == [(3, 2, 14, 20)]


def test_deduplicated_kpis_do_not_cap_largest_theme(spark, tmp_path):
    posts = [post(i, text=f"post {i % 300}", theme="IA") for i in range(400)]
    kpi_rows = collect_rows(
        kpis.kpis_without_repeats(spark, write_tables(tmp_path, posts=posts))
    )
    assert ("nbre_posts", "", "nbre_postes", 300) in kpi_rows


def test_suggested_hashtags(spark, enriched):
    # For the first new post, posts 1, 2 and 4 have weights 2, 1 and 1. For the second, posts 3
    # and 4 each have weight 1.
    new_posts = [("#X", "DataScience"), (None, "sport"), ("#unknown", None)]
    rows = [
        make_raw_post("b", i, text=text, theme=theme)
        for i, (text, theme) in enumerate(new_posts)
    ]
    assert collect_rows(
        advice.suggest_hashtags(enriched, make_df(spark, rows * 2, "raw_posts"), k=2)
    ) == [
        ("b", 0, 1, "#ai", 3),
        ("b", 0, 2, "#sport", 1),
        ("b", 1, 1, "#sport", 1),
        ("b", 1, 2, "#x", 1),
    ]


def test_suggestions_are_independent_of_search_depth(spark, small_dir):
    inputs = read_enriched_posts(spark, small_dir), read_input(
        spark, small_dir, "raw_posts"
    )
    actual = collect_rows(advice.suggest_hashtags(*inputs, depths=(3, 8)))
    assert_same_rows(actual, run_sql(small_dir, insights_sql.SUGGEST_HASHTAGS)[1])
