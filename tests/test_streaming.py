"""Tests that streaming results match batch results regardless of arrival order and restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedgauge.plans import followers
from feedgauge.queries import features, streams, streams_sql
from feedgauge.schemas import INPUT_TABLES, RAW_POSTS
from feedgauge.sources.commits import CommitLog
from feedgauge.sources.tables import read_input
from feedgauge.streaming import activity, watches
from feedgauge.streaming.runner import read_landing_stream
from tests.support import (
    NOW,
    to_arrow_table,
    assert_same_rows,
    make_raw_post,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

SECONDS_PER_MONTH = 30 * 24 * 3600


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Provide a function that streams a table to a job out of order and returns the final result.

    The rows are split into files and processed over several runs. One run fails after writing
    its output but before committing its checkpoint.
    """
    landing_dir = tmp_path / "landing"
    original_add = CommitLog.add
    landing_dir.mkdir()

    def add_and_fail(*args):
        original_add(*args)
        raise InterruptedError

    def run_incrementally(table_name, job):
        rows = read_rows(awkward_dir, table_name)
        schema = INPUT_TABLES[table_name]
        random.Random(8).shuffle(rows)

        def write_landing_file(part):
            path = landing_dir / f"{part}.parquet"
            pq.write_table(to_arrow_table(rows[part::3], schema), path)
            os.utime(path, (time.time(), time.time() - part * SECONDS_PER_MONTH))

        def run_job():
            stream_df = read_landing_stream(
                spark, str(landing_dir), schema, files_per_batch=1
            )
            return job(stream_df, f"{tmp_path}/output", f"{tmp_path}/checkpoint")

        write_landing_file(0)
        run_job()
        write_landing_file(1)
        write_landing_file(2)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "add", add_and_fail)
            run_job()
        recovered_rows = collect_rows(run_job())
        assert_same_rows(collect_rows(run_job()), recovered_rows)
        return recovered_rows

    return run_incrementally


def test_late_posts_update_daily_aggregates(awkward_dir, deliver):
    _, expected = run_sql(awkward_dir, streams_sql.STREAM_THEME_ACTIVITY)
    assert_same_rows(deliver("raw_posts", activity.run_theme_activity), expected)


def test_late_posts_update_weekly_windows(awkward_dir, deliver):
    def run_trending_hashtags(*args):
        return activity.trending_hashtags(activity.run_hashtag_windows(*args))

    _, expected = run_sql(awkward_dir, streams_sql.STREAM_TRENDING_HASHTAGS)
    assert_same_rows(deliver("raw_posts", run_trending_hashtags), expected)


def test_handles_nul_bytes_in_keys_and_counter_overflow(spark, tmp_path):
    posts = [
        make_raw_post(batch, 0, likes="9e18", comments="9e18")
        for batch in ("a\0x", "a\0y")
    ]
    data_dir = write_tables(tmp_path, raw_posts=posts * 2)
    totals = collect_rows(streams.stream_theme_activity(spark, data_dir))
    assert totals == [(NOW.date(), "finance", 2, 2**63 - 1, 6)]
    assert ("nbre_posts", "", "nbre_fort", 2) in collect_rows(
        streams.incremental_refresh(spark, data_dir)
    )
    changes_df = features.label_changes_after_load(spark, data_dir)
    assert collect_rows(changes_df, "new_threshold") == [(3,), (2**63 - 1,)]


def test_batch_replay_after_checkpoint_loss_is_idempotent(spark, tmp_path):
    landing_glob = write_tables(tmp_path, raw_posts=[make_raw_post("a", 0)]) + "/raw_*"
    for checkpoint in ("first", "lost"):
        stream_df = read_landing_stream(spark, landing_glob, RAW_POSTS)
        totals_df = activity.run_theme_activity(
            stream_df, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}"
        )
        assert collect_rows(totals_df, "n_posts", "total_engagement") == [(1, 6)]
    assert not list(tmp_path.glob("*/state"))


def test_viral_alerts_are_emitted_once_per_post(spark, awkward_dir, deliver):
    threshold = watches.compute_viral_threshold(read_input(spark, awkward_dir, "posts"))

    def run_alerts(stream_df, *dirs):
        return watches.run_viral_alerts(stream_df, threshold, *dirs)

    _, expected = run_sql(awkward_dir, streams_sql.STREAM_VIRAL_ALERTS)
    assert_same_rows(deliver("raw_posts", run_alerts), expected)


def get_latest_follower_counts(spark, data_dir):
    captures_df = followers.extract_valid_captures(
        read_input(spark, data_dir, "profile_pages")
    )
    return list({row[0]: row for row in collect_rows(captures_df)}.values())


def test_follower_upsert_ignores_stale_captures(spark, awkward_dir, deliver):
    actual = deliver("profile_pages", watches.run_follower_upsert)
    assert actual == get_latest_follower_counts(spark, awkward_dir)


def test_follower_upsert_matches_batch_on_sample_data(spark, sample_dir):
    actual = collect_rows(streams.stream_follower_upsert(spark, sample_dir))
    assert actual == get_latest_follower_counts(spark, sample_dir)
