"""Tests that results are unchanged when a running job loses shuffle files, as on executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest

from tests.support import (
    CLUSTER_SETTINGS,
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    settings,
)
from tests.test_against_sql import SQL_BY_QUERY

# These queries assign row numbers, range-partition on sampled bounds or keep state, so a
# non-deterministic implementation would produce different results on a stage retry.
RETRY_SENSITIVE_QUERIES = (
    "validate_posts",
    "write_batch_files",
    "author_performance",
    "slot_themes_hashtags",
    "hashtag_communities",
    "segment_posts",
    "stream_ingest_posts",
    "stream_theme_activity",
)
FOLLOW_UP_FILE_LOSSES = 8


def has_retried_stage(tracker, job_ids):
    jobs = filter(None, map(tracker.getJobInfo, job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return any(stage.currentAttemptId > 0 for stage in stages)


def run_with_file_loss(spark, workload):
    """Run a workload, dropping shuffle outputs rapidly until a stage is retried, then less often."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    def drop_shuffle_outputs_after(seconds):
        wait([future], seconds)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with settings(spark, CLUSTER_SETTINGS), ThreadPoolExecutor(1) as pool:
        future, retried = pool.submit(workload), False
        while not (retried or future.done()):
            drop_shuffle_outputs_after(0.2)
            retried = has_retried_stage(
                tracker, set(tracker.getJobIdsForGroup()) - previous_job_ids
            )
        for _ in range(FOLLOW_UP_FILE_LOSSES):
            drop_shuffle_outputs_after(2)
        return SimpleNamespace(outcomes=future.result(), retried=retried)


@pytest.fixture(scope="module")
def despite_losses(spark, sample_dir):
    return run_with_file_loss(
        spark,
        lambda: run_queries_concurrently(spark, sample_dir, RETRY_SENSITIVE_QUERIES),
    )


@pytest.mark.parametrize("name", RETRY_SENSITIVE_QUERIES)
def test_shuffle_file_loss_does_not_change_results(despite_losses, sample_dir, name):
    _, rows = despite_losses.outcomes[name].result()
    assert_same_rows(rows, run_sql(sample_dir, SQL_BY_QUERY[name])[1])


def test_shuffle_file_loss_triggers_stage_retry(despite_losses):
    assert despite_losses.retried
