"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from feedgauge.queries.catalog import all_queries
from feedgauge.queries.features import transform_posts

QUERIES = all_queries()
REPORT_MODULES = ("features", "kpis", "exploration", "hashtags")
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__.endswith(REPORT_MODULES)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("post_counts", {"likes", "comments", "shares", "theme"}),
        ("slot_timing", {"likes", "comments", "shares", "theme", "date"}),
        ("explode_hashtags", {"id", "text"}),
        ("distinct_authors", {"author_link", "batch", "row_pos", "captured_at"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan_of, name, needed):
    assert get_scanned_columns(plan_of(QUERIES[name](spark, small_dir))) == needed


@pytest.mark.parametrize("name", ["describe_numeric", "cohort_themes"])
def test_reused_counts_scan_input_once(spark, small_dir, plan_of, name):
    result_df = QUERIES[name](spark, small_dir)
    result_df.collect()
    final_plan, _, _ = plan_of(result_df).partition("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1


def test_theme_filter_is_pushed_down(spark, small_dir, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", plan_of(QUERIES["viral_posts"](spark, small_dir))
    )[1]
    assert "EqualTo(theme,hackathonsport)" in pushed_filters


def test_preview_id_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "PushedFilters: [In(id" in plan_of(
        QUERIES["ordered_preview"](spark, small_dir)
    )


def test_top_hashtags_applies_partial_limit_before_final_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 15, Partial",
        plan_of(QUERIES["top_hashtags"](spark, small_dir)),
    )
