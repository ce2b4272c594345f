"""Test batch job outputs, failure recovery and reruns."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from feedgauge.plans import (
    collection,
    recaptures,
    transform,
)
from feedgauge.queries import features, storage, storage_sql
from feedgauge.queries.collection import collect_posts
from feedgauge.queries.inputs_sql import ALL_POSTS_CTE, TYPED_RAW_POSTS
from feedgauge.schemas import POSTS, RAW_POSTS
from feedgauge.settings import AnalysisRules
from feedgauge.sources.batch_exports import BatchExports
from feedgauge.sources.commits import CommitLog, MergedTable
from feedgauge.sources.tables import read_parquet
from tests.support import (
    CLUSTER_SETTINGS,
    NOW,
    assert_same_rows,
    make_feed_page,
    make_df,
    post,
    post_markup,
    make_profile_page,
    make_raw_post,
    read_rows,
    collect_rows,
    run_sql,
    settings,
)

# Synthetic posts as (text, date, likes, comments, shares, theme), with hand-computed KPIs.
EXAMPLE_POSTS = [
    ("Bonjour #IA #ia", datetime(2025, 4, 21, 6), 10, 1, 0, "DataScience"),
    ("a  b ", datetime(2025, 4, 22, 9, 30), 20, 2, 1, "Innovation"),
    ("N/A", None, 0, 0, 0, "finance"),
    ("#Bénin#Finance", datetime(2025, 4, 23, 20), 300, 20, 2, "finance"),
    ("un deux trois #AI", datetime(2025, 4, 27, 12), 30, 3, 40, "IA"),
    ("#ai #AI #Bénin", None, 500, 50, 60, "Leadership"),
    ("", datetime(2025, 4, 25, 17), 5, 0, 3, "Devoloppement"),
    ("x", NOW, 999, 0, 99, "hackathonsport"),
    ("x", NOW, 999, 0, 99, None),
]
EXPECTED_KPIS = {
    "nbre_posts": [(7, 2, 2)],
    "engagement_category_proportion": [("Faible", 2.6), ("Fort", 2.0)],
    "viral_categoy_proportion": [(False, 2.0), (True, 3.5)],
    "top_hashtag_impact": [
        (0, 31 / 3, 8, 4 / 3, 1),
        (1, 73, 73, 40, 40),
        (2, 166.5, 166.5, 1, 1),
        (3, 610, 610, 60, 60),
    ],
    "top_viral_hashtags": [("#ai", 3), ("#bénin", 1)],
    "top_engagement_hashtags": [("#ai", 2), ("#bénin", 2), ("#finance", 1)],
    "viral_post_theme_repartition": [("IA", 1), ("Leadership", 1)],
    "engagement_post_theme": [("Leadership", 1), ("finance", 1)],
    "viral_timing": [(7, "Après-midi", 73.0)],
    "viral_shares_timing": [(7, "Après-midi", 40.0)],
    "engagement_timing": [(3, "Soir", 322.0)],
    "engagement_shares_timing": [(3, "Soir", 2.0)],
}
UNLINKED_POST = '<div class="feed-shared-update-v2"><a class="update-components-actor__meta-link"></div>'


@pytest.fixture
def worked_posts(spark):
    columns = ("text", "date", "likes", "comments", "shares", "theme")
    posts = [
        post(i, **dict(zip(columns, row))) for i, row in enumerate(EXAMPLE_POSTS, 1)
    ]
    return make_df(spark, posts, "posts")


def make_collection_inputs(spark, pages):
    """Build DataFrames of the feed pages, one profile and 30 themes (a quota of three each)."""
    return (
        make_df(spark, pages, "feed_pages"),
        make_df(
            spark, [make_profile_page("ada", NOW, "12 followers")], "profile_pages"
        ),
        make_df(
            spark,
            [("IA", 1), *((f"theme {i}", i) for i in range(2, 31))],
            "search_themes",
        ),
    )


def render_posts(*texts):
    return "".join(map(post_markup, texts))


def test_collection_applies_theme_quota_in_page_order(spark):
    pages = [
        make_feed_page(2, render_posts("third", "beyond the quota")),
        *[make_feed_page(1, UNLINKED_POST + render_posts("second"))] * 2,
        make_feed_page(3, post_markup("not configured", link="bo"), theme="other"),
        make_feed_page(4, render_posts("second"), batch="b2"),
        make_feed_page(5, None, batch="b3"),
    ]
    posts_df = collection.collect_posts(*make_collection_inputs(spark, pages))
    assert collect_rows(posts_df, "batch", "row_pos", "text", "followers") == [
        ("b1", 0, "second", "12"),
        ("b1", 1, "third", "12"),
        ("b1", 2, "not configured", "0"),
        ("b2", 0, "second", "12"),
    ]


def test_collection_overwrites_only_input_batch_partitions(spark, tmp_path):
    def run_batches(**html_by_batch):
        pages = [
            make_feed_page(i, html_by_batch[batch], batch=batch)
            for i, batch in enumerate(html_by_batch)
        ]
        collection.run_collection(*make_collection_inputs(spark, pages), str(tmp_path))

    run_batches(a=render_posts("kept"), b=render_posts("old"), empty=None)
    run_batches(b=render_posts("new"))
    saved_df = read_parquet(spark, f"{tmp_path}/parquet", RAW_POSTS)
    assert collect_rows(saved_df, "batch", "text") == [("a", "kept"), ("b", "new")]
    for layout in ("runs", "themes"):
        assert sorted(path.name for path in tmp_path.glob(f"{layout}/run=*")) == [
            "run=a",
            "run=b",
        ]

    run_batches(b=None)
    exports = BatchExports(spark, str(tmp_path))
    saved_df = read_parquet(spark, f"{tmp_path}/parquet", RAW_POSTS)
    for output_df in (saved_df, exports.read_runs(), exports.read_themes()):
        assert collect_rows(output_df, "batch", "text") == [("a", "kept")]


def test_coverage_reports_missing_empty_and_unconfigured_themes(spark):
    pages = [
        *[make_feed_page(1, UNLINKED_POST)] * 2,
        make_feed_page(2, None),
        make_feed_page(3, render_posts(*"abcd"), theme="ia"),
    ]
    feed_pages_df, _, themes_df = make_collection_inputs(spark, pages)
    rows = collect_rows(collection.coverage(feed_pages_df, themes_df))
    assert len(rows) == 31
    assert rows[:3] == [
        ("b1", "IA", True, 2, 1, 1, 2),
        ("b1", "ia", False, 1, 0, 4, 0),
        ("b1", "theme 10", True, 0, 0, 0, 3),
    ]


def test_coverage_supports_many_configured_themes(spark):
    themes_df = spark.range(12_000).selectExpr("string(id) AS theme")
    report_df = collection.coverage(
        make_df(spark, [make_feed_page(1, None)], "feed_pages"), themes_df, 24_000
    )
    assert collect_rows(report_df.groupBy("configured", "shortfall").count()) == [
        (False, 2, 1),
        (True, 2, 12_000),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_load_posts_casts_types_and_assigns_new_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded_rows = collect_rows(storage.load_posts(spark, data_dir))
    _, expected = run_sql(
        data_dir, f"SELECT * EXCLUDE (captured_at) FROM {TYPED_RAW_POSTS}"
    )
    assert_same_rows([row[1:] for row in loaded_rows], expected)
    next_id = max(stored_post["id"] for stored_post in read_rows(data_dir, "posts")) + 1
    assert [row[0] for row in loaded_rows] == list(
        range(next_id, next_id + len(expected))
    )


def test_commit_log_compacts_repeated_appends(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "id bigint")
    for i in range(200):
        log.append(spark.range(i, i + 1, numPartitions=1))
    assert len(log.commits()) == 1 + 3 + 0 + 7
    assert collect_rows(log.read()) == [(i,) for i in range(200)]


def test_daily_database_run_labels_existing_and_new_posts(spark, awkward_dir):
    history_df = storage.daily_database_run(spark, awkward_dir)
    _, expected = run_sql(awkward_dir, storage_sql.LABELLED_HISTORY)
    assert_same_rows(collect_rows(history_df.drop("id")), expected)
    ids, origins = zip(*collect_rows(history_df, "id", "origin"))
    is_new = ["|" in origin for origin in origins]
    assert is_new == sorted(is_new) and len(set(ids)) == len(ids)


def highest_per_key(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_merged_table_recovers_from_failed_merge_and_compacts(spark, tmp_path):
    schema = "key int, value int"
    log = CommitLog(spark, str(tmp_path), schema)
    table = MergedTable(log, ["key"], highest_per_key, compact_after=2)
    for key, value in [(1, 5), (2, 1), (1, 3), (2, 4)]:
        table.merge(make_df(spark, [(key, value)], schema))
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "int(raise_error('stopped')) AS value"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(failing_df)
    assert collect_rows(table.read()) == [(1, 5), (2, 4)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


@pytest.mark.parametrize(
    ("changes", "rows_combined"), [({}, 5), (CLUSTER_SETTINGS, 1004)]
)
def test_small_merge_avoids_shuffling_unchanged_rows(
    spark, tmp_path, changes, rows_combined
):
    schema, row_counts = "key int, value int", []

    def combine(rows):
        row_counts.append(rows.count())
        return highest_per_key(rows)

    table = MergedTable(CommitLog(spark, str(tmp_path), schema), ["key"], combine)
    table.merge(make_df(spark, [(key, 1) for key in (None, *range(1000))], schema))
    table.merge(make_df(spark, [(None, 2), (0, 0), (-1, 3)], schema))
    with settings(spark, changes):
        assert collect_rows(table.read()) == [
            (None, 2),
            (-1, 3),
            *((key, 1) for key in range(1000)),
        ]
    assert row_counts[-1] == rows_combined


def test_upsert_is_idempotent_and_ignores_stale_captures(spark, tmp_path):
    stored_df = make_df(
        spark, [post(1, text="x", likes=9), post(2, text="y", likes=None)], "posts"
    )
    newer = make_raw_post("a", 0, text="x", likes="2", theme=None)
    older = make_raw_post(
        "b", 0, text="x", likes="70", captured_at=datetime(2020, 1, 1)
    )
    for capture in (newer, newer, older):
        current_df = recaptures.run_upsert(
            stored_df, make_df(spark, [capture], "raw_posts"), str(tmp_path)
        )
        assert collect_rows(current_df, "stored_id", "likes", "theme", "action") == [
            (1, 2, None, "updated"),
            (2, 0, "finance", "kept"),
        ]


def test_transform_does_not_overwrite_directory_with_unrelated_files(
    worked_posts, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        transform.run_transform(worked_posts, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_analysis_rules_control_filtering_and_viral_flag(spark):
    posts = [post(i, theme="a" if i < 20 else "b", shares=i) for i in range(25)]
    posts.append(post(30, theme="c"))
    rules = AnalysisRules(
        {"a": "big"}, ("c",), capped_theme="big", cap=4, seed=1, quantile=0.5
    )
    enriched_df = transform.enrich_posts(make_df(spark, posts, "posts"), rules)
    assert collect_rows(enriched_df.groupBy("theme", "is_viral").count()) == [
        ("b", True, 5),
        ("big", False, 4),
    ]


def test_all_posts_are_viral_when_none_have_shares(spark):
    enriched_df = transform.enrich_posts(
        make_df(spark, [post(1), post(2, shares=None)], "posts")
    )
    assert collect_rows(enriched_df, "is_viral") == [(True,), (True,)]


def test_balance_themes_samples_each_theme_up_to_cap(spark, sample_dir):
    sampled_df = features.balance_themes(spark, sample_dir)
    query = f"{ALL_POSTS_CTE} SELECT theme, count(*), least(count(*), 220) FROM kept GROUP BY theme"
    counts_df = sampled_df.groupBy("theme", "theme_posts").agg(count_distinct("id"))
    assert_same_rows(collect_rows(counts_df), run_sql(sample_dir, query)[1])


def test_sampling_depends_on_seed_not_partitioning(spark):
    posts_df = spark.range(5000).withColumn("theme", lit("IA"))
    sampled_rows = collect_rows(transform.balance_themes(posts_df))
    assert sampled_rows == collect_rows(
        transform.balance_themes(
            posts_df.repartition(3).sortWithinPartitions(-col("id"))
        )
    )
    assert sampled_rows != collect_rows(
        transform.balance_themes(posts_df, AnalysisRules(cap=220, seed=7))
    )
    assert 2200 < sum(row[0] for row in sampled_rows) / len(sampled_rows) < 2800
