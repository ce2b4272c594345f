"""Shared test data builders and assertions. All names, links and texts are synthetic."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from html import escape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.operators.joins import BROADCAST_BYTES_KEY
from feedgauge.queries.catalog import all_queries
from feedgauge.schemas import INPUT_TABLES

NOW = datetime(2025, 4, 25, 13, 4)

CLUSTER_SETTINGS = {
    BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_with_stage_metrics(spark, action):
    """Call ``action`` and return its result with the metrics of the Spark stages it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return result, [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def post(id, **overrides):
    """Build a row of the ``posts`` table."""
    defaults = {
        "author": "Ada",
        "author_link": "ada",
        "text": f"post {id}",
        "date": NOW,
    }
    counters = {"likes": 0, "comments": 0, "shares": 0, "followers": 0}
    return {"id": id, "theme": "finance"} | defaults | counters | overrides


def make_raw_post(batch, row_pos, **overrides):
    """Build a row of the ``raw_posts`` table."""
    metadata = {
        "batch": batch,
        "row_pos": row_pos,
        "captured_at": NOW,
        "theme": "finance",
    }
    defaults = {
        "author": "Ada",
        "author_link": "ada",
        "text": f"{batch} {row_pos}",
        "date": str(NOW),
    }
    counters = {"likes": "1", "comments": "2", "shares": "3", "followers": "4"}
    return metadata | defaults | counters | overrides


def make_feed_page(page_id, html, **overrides):
    """Build a row for a captured search results page."""
    defaults = {"batch": "b1", "theme": "IA", "captured_at": NOW}
    return {"page_id": page_id, "html": html} | defaults | overrides


def post_markup(
    text="hello", age="3 h", likes="1", labels=(), author="Ada", link="ada"
):
    """Render the HTML of one post on a search results page."""
    buttons = "".join(
        f'<button class="social-details-social-counts__btn"><span>{escape(label)}</span></button>'
        for label in labels
    )
    return (
        '<div class="card feed-shared-update-v2">'
        f'<a class="update-components-actor__meta-link" href="{escape(link)}"><span dir="ltr">'
        f'<span aria-hidden="true">{escape(author)}</span><span>again</span></span></a>'
        f'<span class="update-components-actor__sub-description">{escape(age)} • edited</span>'
        f'<span class="break-words">{escape(text)}</span>'
        f'<span class="social-details-social-counts__reactions-count">{escape(likes)}</span>'
        f"{buttons}</div>"
    )


def make_profile_page(link, captured_at, caption):
    """Build a row for a captured profile page. A missing caption simulates a failed capture."""
    html = caption and f'<p><span class="pvs-entity__caption-wrapper">{caption}</span>'
    return {"author_link": link, "captured_at": captured_at, "html": html}


def to_arrow_table(rows, schema):
    """Convert rows, given as dicts or tuples, to an Arrow table."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame. ``schema`` is a StructType, a DDL string or an input table name."""
    if isinstance(schema, str):
        schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write every input table as Parquet, empty unless rows are given, and return the directory."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_queries_concurrently(spark, data_dir, names):
    """Run queries concurrently and map each name to a completed future of ``(columns, rows)``."""

    def run_query(name):
        df = all_queries()[name](spark, data_dir)
        return df.columns, collect_rows(df)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def sort_rows(rows):
    """Sort rows with nulls first, using float values only as tie-breakers."""

    def sort_key(row):
        exact_key = [
            (value is not None, None if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql, tables=INPUT_TABLES):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in tables:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return result.columns, result.fetchall()
