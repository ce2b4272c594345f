"""Test sketch error bounds and evaluate models on held-out posts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedgauge.plans import hashtags, models, transform
from feedgauge.queries import exploration, insights
from feedgauge.queries.hashtags import approx_hashtag_authors, approx_top_hashtags
from feedgauge.queries.hashtags_sql import EXPLODE_HASHTAGS
from feedgauge.queries.inputs import read_enriched_posts, stored_posts
from feedgauge.queries.inputs_sql import ALL_POSTS_CTE
from tests.support import assert_same_rows, make_df, post, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores, is_positive):
    differences = scores[is_positive, None] - scores[~is_positive]
    return (np.sign(differences).mean() + 1) / 2


def test_approx_thresholds_are_within_rank_error(spark, data_dir):
    sql = f"{ALL_POSTS_CTE} SELECT theme, list(shares), list(engagement_total) FROM prepared GROUP BY 1"
    exact_values = {
        (theme, measure): np.array(values)
        for theme, *value_lists in run_sql(data_dir, sql)[1]
        for measure, values in zip(("shares", "engagement"), value_lists)
    }
    estimates = collect_rows(exploration.approx_thresholds(spark, data_dir))
    assert len(estimates) == 3 * len(exact_values)
    for theme, measure, percentile, count, estimate in estimates:
        values, rank_tolerance = exact_values[theme, measure], 0.001 * count + 1
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() - rank_tolerance <= percentile / 100 * count
        assert (values <= estimate).sum() + rank_tolerance >= percentile / 100 * count


def test_author_counts_are_exact_at_low_cardinality(spark, data_dir):
    sql = f"""
        SELECT hashtag, period, count(DISTINCT id), count(DISTINCT author_link)
        FROM (SELECT *, unnest([coalesce(strftime(date, '%Y-%m'), 'undated'), 'all']) AS period
              FROM ({EXPLODE_HASHTAGS}) JOIN posts USING (id) WHERE author_link <> 'N/A')
        GROUP BY ALL"""
    assert_same_rows(
        collect_rows(approx_hashtag_authors(spark, data_dir)), run_sql(data_dir, sql)[1]
    )


def test_high_cardinality_author_estimates_are_accurate_and_ignore_duplicates(spark):
    posts_df = spark.range(60_000).selectExpr(
        "string(id) AS author_link",
        "'#Hot #hot' AS text",
        "make_timestamp_ntz(2026, id % 2 + 1, 1, 0, 0, 0) AS date",
    )
    baseline = collect_rows(
        hashtags.estimate_hashtag_authors(posts_df.coalesce(1)), "period", "authors"
    )
    assert dict(baseline) == pytest.approx(
        {"2026-01": 30_000, "2026-02": 30_000, "all": 60_000}, rel=0.05
    )
    estimates_df = hashtags.estimate_hashtag_authors(
        posts_df.union(posts_df).repartition(5)
    )
    assert collect_rows(estimates_df, "period", "authors") == baseline


def check_heavy_hashtags(rows, exact_counts):
    total = exact_counts.total()
    estimates = {tag: estimate for tag, estimate, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for tag, estimate in estimates.items():
        assert exact_counts[tag] >= 0.001 * total >= abs(estimate - exact_counts[tag])


def test_finds_heavy_hitter_hashtags(spark, data_dir):
    exact_counts = Counter(row[2] for row in run_sql(data_dir, EXPLODE_HASHTAGS)[1])
    check_heavy_hashtags(
        collect_rows(approx_top_hashtags(spark, data_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    texts = [f"#rare{i} #t{int(i**0.4) if i % 2 else i % 900}" for i in range(100_000)]
    posts_df = make_df(spark, list(enumerate(texts)), "id bigint, text string")
    exact_counts = Counter(tag for text in texts for tag in text.split())
    check_heavy_hashtags(
        collect_rows(hashtags.estimate_frequent_hashtags(posts_df)), exact_counts
    )


def test_engagement_regression_matches_numpy(spark, data_dir):
    sql = f"""{ALL_POSTS_CTE}
        SELECT 1, ln(1 + greatest(followers, 0)), ln(text_length), nbr_hashtags,
               (day_of_week > 5)::INT, ln(1 + greatest(engagement_total, 0))
        FROM prepared WHERE date IS NOT NULL"""
    observations = np.array(run_sql(data_dir, sql)[1])
    features = observations[:, :-1]
    target = observations[:, -1]
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(features, target)
    r_squared = 1 - residual_ss / target.var() / len(target)
    feature_names = [
        "intercept",
        "log_followers",
        "log_length",
        "nbr_hashtags",
        "weekend",
    ]
    expected = [
        (*term, len(target), r_squared) for term in zip(feature_names, coefficients)
    ]
    assert_same_rows(
        collect_rows(insights.engagement_drivers(spark, data_dir)), expected
    )


def test_virality_model_ranks_held_out_posts(spark, sample_dir, tmp_path):
    scored_df = models.run_virality_model(
        read_enriched_posts(spark, sample_dir), str(tmp_path)
    )
    _, expected = run_sql(
        sample_dir, f"{ALL_POSTS_CTE} SELECT id, is_viral, id % 5 = 0 FROM enriched"
    )
    assert_same_rows(collect_rows(scored_df.drop("score")), expected)

    is_viral, scores = map(
        np.array, zip(*collect_rows(scored_df.filter("held_out"), "is_viral", "score"))
    )
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.auc == pytest.approx(area_under_curve(scores, is_viral), abs=0.005)
    assert metrics.auc > max(0.6, metrics.auc_followers_only)
    assert scores.mean() == pytest.approx(is_viral.mean(), abs=0.05)


def test_virality_scores_ignore_post_publication_engagement(spark, tmp_path):
    posts = [post(i, shares=i, likes=i * i) for i in range(40)]
    scored_df = models.run_virality_model(
        transform.enrich_posts(make_df(spark, posts, "posts")), str(tmp_path)
    )
    assert scored_df.select("score").distinct().count() == 1


def test_theme_model_classifies_held_out_posts(spark, sample_dir, tmp_path):
    posts_df = stored_posts(spark, sample_dir)
    predictions_df = models.run_theme_classifier(posts_df, str(tmp_path))
    assert (
        predictions_df.filter("predicted_theme IS NOT NULL").count() == posts_df.count()
    )

    labels, predictions = map(
        np.array,
        zip(
            *collect_rows(predictions_df.filter("held_out"), "theme", "predicted_theme")
        ),
    )
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.accuracy == pytest.approx((labels == predictions).mean())
    assert metrics.accuracy_of_commonest == pytest.approx(
        max(Counter(labels).values()) / len(labels)
    )
    assert 1 - metrics.accuracy <= (1 - metrics.accuracy_of_commonest) / 2


def test_theme_model_excludes_held_out_texts_from_training(spark, tmp_path):
    posts = [
        post(1, text="goal straße", theme="sport"),
        post(2, text="bank loan", theme="finance"),
        post(3, text="loan again", theme="leaked"),
        post(5, text="loan again", theme="leaked"),
        post(10, text="STRASSE", theme=None),
        post(15, text="", theme="hackathonsport"),
    ]
    predictions_df = models.run_theme_classifier(
        make_df(spark, posts, "posts"), str(tmp_path)
    )
    *rows_with_text, empty_text_row = collect_rows(predictions_df.filter(col("id") > 2))
    assert rows_with_text == [
        (3, "leaked", False, "finance"),
        (5, "leaked", True, "finance"),
        (10, None, False, "sport"),
    ]
    assert empty_text_row[:3] == (15, None, False) and empty_text_row[3] in (
        "sport",
        "finance",
    )


def test_theme_model_scales_to_ten_thousand_themes(spark, as_on_a_cluster, tmp_path):
    posts_df = spark.range(20_000).selectExpr(
        "id",
        "string(id DIV 2) AS theme",
        "concat('the post ', id, ' on #t', id DIV 2) AS text",
    )
    predictions_df = models.run_theme_classifier(posts_df, str(tmp_path))
    assert predictions_df.filter("predicted_theme = theme").count() == 20_000


def test_theme_model_distinguishes_themes_with_no_unique_words(spark, tmp_path):
    # Each word occurs equally often in 40 themes, so only the word pair identifies a theme.
    posts_df = spark.range(8000).selectExpr(
        "id",
        "string(id DIV 5) AS theme",
        "concat('row', id DIV 200, ' column', id DIV 5 % 40, repeat('!', int(id % 5))) AS text",
    )
    predictions_df = models.run_theme_classifier(posts_df, str(tmp_path))
    assert predictions_df.filter("predicted_theme = theme").count() == 8000
    assert (
        spark.read.parquet(f"{tmp_path}/model").filter("weight > 0").count() == 2 * 1600
    )


def test_theme_model_predicts_theme_when_text_equals_theme_name(spark, tmp_path):
    posts = [
        post(1, text="IA", theme="IA"),
        post(2, text="bank", theme="finance"),
        post(3, text="loan", theme="finance"),
        post(4, text="unseen", theme=None),
    ]
    predictions_df = models.run_theme_classifier(
        make_df(spark, posts, "posts"), str(tmp_path)
    )
    expected = [(1, "IA"), (2, "finance"), (3, "finance"), (4, "finance")]
    assert collect_rows(predictions_df, "id", "predicted_theme") == expected
