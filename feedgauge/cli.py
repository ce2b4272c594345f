"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge import schemas
from feedgauge.plans import (
    batch_files,
    collection,
    daily,
    followers,
    kpi_tables,
    loading,
    models,
    recaptures,
    segment_model,
    segmentation,
    transform,
    validation,
)
from feedgauge.queries.catalog import all_queries
from feedgauge.session import start_session
from feedgauge.settings import (
    DEFAULT_DENSITY,
    UNCAPPED_RULES,
    AnalysisRules,
    DensityParams,
)
from feedgauge.sources.csv_files import read_whole_files
from feedgauge.sources.database import SqlTable
from feedgauge.sources.history import History, SqlHistory
from feedgauge.sources.tables import read_parquet, save_table
from feedgauge.streaming import activity, ingestion, watches
from feedgauge.streaming.runner import read_landing_stream

# Read database credentials from environment variables to keep them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "FEEDGAUGE_DB_USER", "password": "FEEDGAUGE_DB_PASSWORD"}

_TABLE_SCHEMAS = schemas.INPUT_TABLES | {
    "stored_posts": schemas.POSTS,
    "enriched": schemas.ENRICHED_POSTS,
}


def store_in_database(posts: DataFrame, database: SqlTable) -> None:
    """Initialize a SQL history table from posts that already have ids."""
    SqlHistory(posts.sparkSession, database).start_from(posts)


def snapshot_database(spark: SparkSession, database: SqlTable, output: str) -> None:
    """Snapshot a SQL table of posts to Parquet."""
    loading.run_snapshot(database.read(spark), output)


def snapshot_history(history: History, output: str) -> None:
    """Snapshot the post history to Parquet."""
    loading.run_snapshot(history.posts(), output)


def assign_segments(raw_posts: DataFrame, model: str, output: str) -> None:
    """Assign each raw post to a segment using a saved model and write the result."""
    save_table(segment_model.assign_segments(raw_posts, model), output)


def score_virality(posts: DataFrame, model: str, output: str) -> None:
    """Predict the virality probability of each post or draft using a saved model and write it."""
    themed_df = posts.withColumn("theme", transform.canonical_theme(UNCAPPED_RULES))
    scored_df = models.score_virality(transform.add_features(themed_df), model)
    save_table(scored_df.select("id", "score"), output)


def predict_themes(posts: DataFrame, model: str, output: str) -> None:
    """Predict each post's theme from its text using a saved model and write the result."""
    save_table(
        models.predict_themes(posts, model).select("id", "predicted_theme"), output
    )


def alert_on_viral_posts(
    raw_posts: DataFrame, posts: DataFrame, output: str, checkpoint: str
) -> None:
    """Write one alert per incoming post that meets the viral threshold of the stored posts."""
    watches.run_viral_alerts(
        raw_posts, watches.compute_viral_threshold(posts), output, checkpoint
    )


# Job parameters become CLI options. A streaming job's first parameter is its landing directory.
BATCH_JOBS: dict[str, Callable] = {
    "collect": collection.run_collection,
    "archive": batch_files.run_theme_archive,
    "validate": validation.run_validation,
    "load": loading.run_batch_load,
    "load-files": loading.run_file_load,
    "load-database": loading.run_database_load,
    "store-in-database": store_in_database,
    "snapshot": snapshot_history,
    "snapshot-database": snapshot_database,
    "transform": transform.run_transform,
    "kpis": kpi_tables.run_kpis,
    "export-csv": kpi_tables.run_csv_export,
    "export-json": kpi_tables.run_json_export,
    "daily": daily.run_daily_refresh,
    "daily-database": daily.run_daily_database,
    "upsert": recaptures.run_upsert,
    "follower-history": followers.run_follower_history,
    "segment": segmentation.run_segmentation,
    "fit-segments": segment_model.run_segment_fit,
    "assign-segments": assign_segments,
    "learn-virality": models.run_virality_model,
    "score-virality": score_virality,
    "learn-themes": models.run_theme_classifier,
    "predict-themes": predict_themes,
}
STREAMING_JOBS: dict[str, Callable] = {
    "stream-posts": ingestion.run_post_ingestion,
    "stream-pages": ingestion.run_page_extraction,
    "stream-kpis": ingestion.run_incremental_refresh,
    "stream-themes": activity.run_theme_activity,
    "stream-hashtags": activity.run_hashtag_windows,
    "stream-followers": watches.run_follower_upsert,
    "stream-alerts": alert_on_viral_posts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand. Job failures propagate as exceptions."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedgauge").setLevel(logging.INFO)
    spark = start_session()
    if args.command == "query":
        result_df = all_queries()[args.name](spark, args.tables)
        if args.output:
            save_table(result_df, args.output)
        else:
            result_df.show()
        return

    job = (BATCH_JOBS | STREAMING_JOBS)[args.command]
    param_names = list(inspect.signature(job).parameters)
    stream_param = param_names[0] if args.command in STREAMING_JOBS else None
    job(
        *(
            _resolve_argument(spark, args, name, name == stream_param)
            for name in param_names
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(job_parser, parameter)
        if name in STREAMING_JOBS:
            job_parser.add_argument(
                "--files-per-batch", type=int, help="portion size for a backlog"
            )

    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--tables", required=True, metavar="PATH")
    query_parser.add_argument(
        "--output", metavar="PATH", help="save the result instead of showing it"
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    match parameter.name:
        case "spark":
            pass
        case "rules":
            parser.add_argument("--cap", type=int, default=default.cap)
            parser.add_argument(
                "--no-cap", dest="cap", action="store_const", const=None
            )
            parser.add_argument("--capped-theme", default=default.capped_theme)
            parser.add_argument("--seed", type=int, default=default.seed)
            parser.add_argument("--quantile", type=float, default=default.quantile)
            parser.add_argument(
                "--alias", nargs=2, action="append", metavar=("KEYWORD", "THEME")
            )
            parser.add_argument("--exclude", nargs="*", default=default.excluded_themes)
        case "density":
            parser.add_argument("--eps", type=float, default=DEFAULT_DENSITY.eps)
            parser.add_argument(
                "--min-samples", type=int, default=DEFAULT_DENSITY.min_samples
            )
        case "database":
            parser.add_argument("--jdbc-url", required=True)
            parser.add_argument("--jdbc-table", default=SqlTable.table)
        case _ if default is inspect.Parameter.empty:
            parser.add_argument(flag, required=True, metavar="PATH")
        case _:
            parser.add_argument(flag, type=type(default), default=default)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str, is_streaming: bool
) -> object:
    match name:
        case "spark":
            return spark
        case "rules":
            return AnalysisRules(
                theme_aliases=dict(args.alias or UNCAPPED_RULES.theme_aliases),
                excluded_themes=tuple(args.exclude),
                capped_theme=args.capped_theme,
                cap=args.cap,
                seed=args.seed,
                quantile=args.quantile,
            )
        case "density":
            return DensityParams(args.eps, args.min_samples)
        case "database":
            credentials = {
                option: os.environ[env_var]
                for option, env_var in CREDENTIAL_ENV_VARS.items()
                if env_var in os.environ
            }
            return SqlTable(args.jdbc_url, args.jdbc_table, credentials)
        case "history":
            return History(spark, args.history)
        case "files":
            return read_whole_files(spark, args.files)
        case _ if is_streaming:
            landing_dir = getattr(args, name)
            return read_landing_stream(
                spark, landing_dir, _TABLE_SCHEMAS[name], args.files_per_batch
            )
        case _ if name in _TABLE_SCHEMAS:
            return read_parquet(spark, getattr(args, name), _TABLE_SCHEMAS[name])
        case _:
            return getattr(args, name)
