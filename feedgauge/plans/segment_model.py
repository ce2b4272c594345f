"""Fit and persist a segmentation model, and assign new posts to clusters without refitting."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedgauge.operators.encoding import FeatureEncoder, ColumnScale
from feedgauge.operators.spatial.dbscan import assign_to_clusters
from feedgauge.plans import transform
from feedgauge.plans.loading import DELIVERY_KEY, type_posts
from feedgauge.plans.segmentation import FEATURE_COLUMNS, FeatureSpace, cluster_points
from feedgauge.schemas import CORE_POSTS, CATEGORY_LEVELS
from feedgauge.settings import (
    DEFAULT_DENSITY,
    UNCAPPED_RULES,
    AnalysisRules,
    DensityParams,
)
from feedgauge.sources import folders
from feedgauge.sources.tables import read_parquet, save_table


def run_segment_fit(
    posts: DataFrame,
    model: str,
    rules: AnalysisRules = UNCAPPED_RULES,
    density: DensityParams = DEFAULT_DENSITY,
) -> None:
    """Cluster stored posts and save the core points, category levels and fitted parameters."""
    prepared = transform.prepare_posts(posts, rules)
    thresholds = transform.fit_thresholds(prepared, rules.quantile)
    space = FeatureSpace.of(transform.flag_cohorts(prepared, thresholds))
    core_points = cluster_points(space, density).filter("is_core")
    parameters = {
        "rules": asdict(rules),
        "density": asdict(density),
        "thresholds": thresholds._asdict(),
        "n_rows": space.encoder.n_rows,
        "scales": [scale._asdict() for scale in space.encoder.scales],
        "first_levels": space.encoder.first_levels,
    }

    # Clear the parameters first so an interrupted save never pairs them with another fit's tables.
    _save_parameters(posts.sparkSession, model, {})
    save_table(core_points.select(*CORE_POSTS.names), f"{model}/core_posts")
    save_table(space.encoder.levels, f"{model}/levels")
    _save_parameters(posts.sparkSession, model, parameters)


def assign_segments(raw_posts: DataFrame, model: str) -> DataFrame:
    """Assign a ``cluster`` from the saved model to each raw post with an analysed theme.

    New posts are flagged and scaled with the saved parameters, so they affect neither the
    clusters nor each other's assignments.
    """
    spark = raw_posts.sparkSession
    parameters = json.loads(spark.read.text(f"{model}/parameters").first().value)
    if not parameters:
        raise ValueError(
            f"the segmentation in {model} was not saved to the end; fit it again"
        )
    rules = AnalysisRules(**parameters["rules"])
    thresholds = transform.Thresholds(**parameters["thresholds"])
    scales = tuple(ColumnScale(**scale) for scale in parameters["scales"])
    levels = read_parquet(spark, f"{model}/levels", CATEGORY_LEVELS)
    encoder = FeatureEncoder(
        parameters["n_rows"], scales, parameters["first_levels"], levels
    )

    prepared = transform.add_features(
        transform.clean_themes(type_posts(raw_posts), rules)
    )
    flagged = transform.flag_cohorts(prepared, thresholds)
    inputs = flagged.select(*DELIVERY_KEY, *FEATURE_COLUMNS).distinct()
    core_points = read_parquet(spark, f"{model}/core_posts", CORE_POSTS)
    eps = DensityParams(**parameters["density"]).eps
    return assign_to_clusters(
        encoder.points(inputs, *DELIVERY_KEY), core_points, eps, metric=encoder.metric
    )


def _save_parameters(spark: SparkSession, model: str, parameters: dict) -> None:
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(parameters)))
    folders.replace(spark, json_df.write.format("text"), f"{model}/parameters")
