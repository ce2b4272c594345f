"""Top-k items by summed weight across several weighted lists, avoiding full list scans.

This is the threshold algorithm (Fagin, Lotem and Naor, PODS 2001), batched over many queries. A
query (``question``) is a set of lookup keys (``cue``), each with its own list. The list prefixes
give a lower bound on each item's score. If the first weights after the prefixes sum to less than
the k-th lower bound, no unseen item can enter the top k, and only a few candidates need an exact
score. Unresolved queries are retried with longer prefixes and finally with the full lists, so the
result is exact.

Prefixes for the most frequent keys are broadcast, and all prefixes are exploded only in the task
that aggregates them. A query is therefore shuffled as one row per key, regardless of list length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    nth_value,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from feedgauge.operators.joins import join_dimension
from feedgauge.operators.ordering import top_k
from feedgauge.runtime import materialize_table, get_shuffle_partitions

LIST_DEPTHS = (32, 512)

_BROADCAST_WEIGHTS = 1 << 20
_LOOKUP_KEYS_PER_TASK = 1 << 20


def top_sums(
    queries: DataFrame, weights: DataFrame, k: int, depths: Sequence[int] = LIST_DEPTHS
) -> DataFrame:
    """Return the top ``k`` ``item`` values per ``question``, with their ``score`` and ``rank``.

    ``queries`` has distinct rows of ``question`` and ``cue``. ``weights`` has a positive integer
    ``weight`` for some pairs of ``cue`` and ``item``. An item's score is the sum of its weights
    over the query's keys, with ties broken by ascending item. A query's own keys are excluded from
    its results.
    """
    weights = materialize_table(weights)
    queries = materialize_table(queries)
    is_settled = col("is_settled")
    is_exact = col("is_exact")
    score_dfs = []
    for depth in depths:
        candidates = materialize_table(
            _find_top_k_candidates(queries, weights, k, depth)
        )
        score_dfs.append(
            candidates.filter(is_settled & is_exact).select("question", "item", "least")
        )
        needs_rescore = is_settled & ~is_exact
        n_to_rescore, n_unresolved = candidates.agg(
            count_if(needs_rescore), count_if(~is_settled)
        ).first()
        if n_to_rescore:
            to_rescore = (
                candidates.filter(needs_rescore)
                .select("question", "item")
                .join(queries, "question")
            )
            score_dfs.append(
                _sum_item_weights(
                    join_dimension(
                        to_rescore, weights, ["cue", "item"], ["question"], "inner"
                    )
                )
            )
        if not n_unresolved:
            break
        queries = materialize_table(
            queries.join(candidates.filter(~is_settled), "question", "left_semi")
        )
    else:
        queried_weights = join_dimension(
            weights, queries.select("cue").distinct(), ["cue"], ["item"], "left_semi"
        )
        full_lists = join_dimension(
            queries, queried_weights, ["cue"], spread_by=["question"], how="inner"
        )
        score_dfs.append(_sum_item_weights(_exclude_query_items(full_lists, queries)))

    scores = reduce(DataFrame.union, score_dfs).toDF("question", "item", "score")
    return top_k(scores, ["question"], [desc("score"), "item"], k)


def _find_top_k_candidates(
    queries: DataFrame, weights: DataFrame, k: int, depth: int
) -> DataFrame:
    """Return top-k candidates with a lower-bound score (``least``) and whether it ``is_exact``.

    A query that is unresolved at this ``depth`` gets a single row with ``is_settled`` set to false.
    """
    entries = _join_truncated_lists(
        queries, materialize_table(_truncate_weight_lists(weights, depth))
    ).select("question", "beyond", posexplode("head").alias("place", "entry"))
    bounds = entries.groupBy("question", "entry.item").agg(
        when(F.min("entry.weight") > 0, F.sum("entry.weight")).alias("least"),
        F.sum("beyond").alias("spent"),
        F.sum(when(col("place") == 0, col("beyond")).otherwise(0)).alias(
            "once_per_cue"
        ),
    )
    rank_window = Window.partitionBy("question").orderBy(desc("least"))
    query_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "slack": F.sum("once_per_cue").over(query_window),
        "bar": coalesce(nth_value("least", k).over(query_window), lit(1)),
        "is_first": row_number().over(rank_window) == 1,
    }
    is_settled = col("slack") < col("bar")
    max_unseen_weight = col("slack") - col("spent")
    is_candidate = col("least") + max_unseen_weight >= col("bar")
    return (
        bounds.withColumns(window_cols)
        .filter(when(is_settled, is_candidate).otherwise(col("is_first")))
        .withColumns({"is_settled": is_settled, "is_exact": max_unseen_weight == 0})
        .select("question", "item", "least", "is_settled", "is_exact")
    )


def _truncate_weight_lists(weights: DataFrame, depth: int) -> DataFrame:
    """Return each key's list prefix (``head``) and the first weight after it (``beyond``).

    A sentinel entry with weight 0 excludes the key itself from the results.
    """
    ranked = top_k(weights, ["cue"], [desc("weight"), "item"], depth + 1)
    sentinels = weights.select(
        col("item").alias("cue"), "item", lit(0).alias("weight")
    ).distinct()
    next_weight = F.max(when(col("rank") > depth, col("weight")).otherwise(0))
    return (
        ranked.unionByName(sentinels, allowMissingColumns=True)
        .groupBy("cue")
        .agg(
            collect_list(struct("item", "weight")).alias("head"),
            next_weight.alias("beyond"),
        )
    )


def _join_truncated_lists(queries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join list prefixes to queries, partitioned by query. Only cold keys' prefixes are shuffled."""
    max_length = prefixes.agg(F.max(size("head"))).first()[0] or 1
    key_counts = queries.groupBy("cue").count().orderBy(desc("count"), "cue")
    hot_keys = materialize_table(
        key_counts.limit(_BROADCAST_WEIGHTS // max(max_length, 8))
    )
    hot_keys = broadcast(hot_keys.select("cue"))
    hot_prefixes = prefixes.join(hot_keys, "cue", "left_semi").toDF(
        "cue", "common_head", "common_beyond"
    )

    cold_rows = (
        queries.join(hot_keys, "cue", "left_anti")
        .join(prefixes.hint("merge"), "cue")
        .drop("cue")
    )
    n_partitions = max(
        get_shuffle_partitions(queries),
        math.ceil(queries.count() / _LOOKUP_KEYS_PER_TASK),
    )
    return (
        cold_rows.unionByName(
            queries.join(hot_keys, "cue", "left_semi"), allowMissingColumns=True
        )
        .repartition(n_partitions, "question")
        .join(broadcast(hot_prefixes), "cue", "left")
        .withColumns(
            {name: coalesce(name, f"common_{name}") for name in ("head", "beyond")}
        )
    )


def _sum_item_weights(weighted_items: DataFrame) -> DataFrame:
    return weighted_items.groupBy("question", "item").agg(F.sum("weight"))


def _exclude_query_items(items: DataFrame, queries: DataFrame) -> DataFrame:
    query_items = queries.select("question", col("cue").alias("item"))
    return items.join(query_items, query_items.columns, "left_anti")
