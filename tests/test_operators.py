"""Test the relational operators against brute-force results on skewed inputs."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from feedgauge.operators import histograms, ordering, profiling
from feedgauge.operators.components import connected_components
from feedgauge.operators.cooccurrence import find_frequent_pairs
from feedgauge.operators.encoding import FEW_LEVELS, FeatureEncoder
from feedgauge.operators.joins import as_of_join, join_dimension
from feedgauge.operators.quantiles import nearest_rank_quantiles
from feedgauge.operators.regression import fit_least_squares
from feedgauge.operators.top_sums import top_sums
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_rows,
    run_with_stage_metrics,
)

BIGINTS = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def hot_rows():
    """Return (key, position, value) rows, most of which share one hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "z", None]
    return [
        (rng.choice(keys), i, i if rng.random() < 0.02 else None) for i in range(600)
    ]


def largest_partition_share(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("count", "expected"), [(0, None), (1, 1), (6, 6), (7, 6), (10, 9)]
)
def test_90th_percentile_uses_nearest_rank(spark, count, expected):
    actual = nearest_rank_quantiles(spark.range(1, count + 1), ["id"], [0.9])
    assert actual == {("id", 0.9): expected}


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        BIGINTS | st.integers(2**62, 2**62 + 5000) | st.integers(-3000, 3000),
        min_size=1,
    )
)
def test_quantiles_match_sorted_list(spark, values):
    probabilities = [0.0, 0.25, 0.9, 1.0]
    df = make_df(spark, [(value,) for value in [*values, None]], "value bigint")
    expected = {
        ("value", q): sorted(values)[math.floor(q * (len(values) - 1) + 0.5)]
        for q in probabilities
    }
    assert nearest_rank_quantiles(df, ["value"], probabilities) == expected


def test_quantiles_of_dense_large_ids(spark):
    ids_df = spark.range(2**60, 2**60 + 3_000_001)
    assert nearest_rank_quantiles(ids_df, ["id"], [0.75]) == {
        ("id", 0.75): 2**60 + 2_250_000
    }


def test_row_numbers_continue_across_partitions(spark, as_on_a_cluster, hot_rows):
    df = make_df(spark, hot_rows, "key string, position int, value int")
    numbered_df = ordering.number_rows(df, ["key"], [desc("position")], "number")
    expected = [
        (*row, row_number)
        for _, rows in groupby(sort_rows(hot_rows), lambda row: row[0])
        for row_number, row in enumerate(reversed(list(rows)))
    ]
    assert_same_rows(collect_rows(numbered_df), expected)


def test_zip_with_index_is_contiguous_across_uneven_partitions(spark):
    df = spark.range(0, 3000, numPartitions=30).filter("id < 1000 OR id % 700 = 0")
    ids, indices = zip(*collect_rows(ordering.zip_with_index(df, "number")))
    assert ids == (*range(1000), 1400, 2100, 2800)
    assert sorted(indices) == list(range(len(ids)))


def test_hot_key_is_split_across_partitions(spark, as_on_a_cluster, hot_rows):
    df = make_df(spark, hot_rows, "key string, position int, value int")
    assert (
        largest_partition_share(ordering.sort_into_slices(df, ["key"], ["position"]))
        < 0.25
    )


def test_previous_and_next_values_propagate_across_partitions(
    spark, as_on_a_cluster, hot_rows
):
    df = make_df(spark, hot_rows, "key string, position int, value int")
    sliced_df = ordering.sort_into_slices(df, ["key"], ["position"])
    filled_df = ordering.with_previous(sliced_df, ["key"], "before", col("value"))
    filled_df = ordering.with_next(filled_df, ["key"], "after", col("value"))

    def get_adjacent_values(key, position):
        values = [
            value
            for row_key, _, value in hot_rows
            if row_key == key and value is not None
        ]
        previous = max((value for value in values if value < position), default=None)
        return (
            position,
            previous,
            min((value for value in values if value > position), default=None),
        )

    expected = [get_adjacent_values(key, position) for key, position, _ in hot_rows]
    assert collect_rows(filled_df, "position", "before", "after") == expected


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_for_small_and_large_k(spark, k):
    df = spark.range(4000).withColumn("key", col("id") % 2)
    top_df = ordering.top_k(df, ["key"], ["id"], k)
    assert collect_rows(top_df, "id", "rank") == [(i, i // 2 + 1) for i in range(2 * k)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    fact_df = spark.range(9000).withColumn("key", join_key)
    dim_df = spark.range(0, 9000, 2).select(
        col("id").alias("key"), (-col("id")).alias("x")
    )
    joined_df = join_dimension(fact_df, dim_df, ["key"], ["id"], how)
    assert collect_rows(joined_df) == collect_rows(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_on_a_cluster, hot_key):
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    fact_df = spark.range(200_000).withColumn("key", join_key)
    dim_df = spark.range(99).toDF("key")
    assert (
        largest_partition_share(join_dimension(fact_df, dim_df, ["key"], ["id"])) < 0.25
    )


def test_as_of_join_returns_latest_state_at_event_time(
    spark, as_on_a_cluster, hot_rows
):
    events = [(i, key, i // 50 if i % 7 else None) for key, i, _ in hot_rows]
    states = [("hot", 2, "x"), ("hot", 9, "y"), ("z", 11, "z"), ("unused", 0, "u")]
    joined_df = as_of_join(
        make_df(spark, events, "id int, key string, at int"),
        make_df(spark, states, "key string, since int, state string"),
        keys=["key"],
        event_time="at",
        state_time="since",
        event_id="id",
    )

    def get_latest_state(key, ts):
        candidates = [
            state[1:]
            for state in states
            if state[0] == key and ts is not None and state[1] <= ts
        ]
        return max(candidates, default=(None, None))

    assert collect_rows(joined_df) == [
        (i, key, ts, *get_latest_state(key, ts)) for i, key, ts in events
    ]


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, edges_per_task):
    nodes = [f"n{i}" for i in random.Random(2).sample(range(1000), 500)]
    chain = nodes[:300]
    star = nodes[300:497]
    pair = nodes[497:499]
    self_loop = nodes[499:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair,
        self_loop * 2,
    ]
    components_df = connected_components(
        make_df(spark, edges, "a string, b string"), edges_per_task
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair, self_loop)
        for node in component
    ]
    assert collect_rows(components_df) == sorted(expected)


def test_many_contraction_steps_do_not_stall_query_planning(spark):
    chain_df = spark.range(5000).selectExpr("id", "id + 1")
    components_df = connected_components(chain_df, edges_per_task=2)
    assert collect_rows(components_df.groupBy("component").count()) == [(0, 5001)]


def test_empty_graph_has_no_components(spark):
    assert (
        collect_rows(connected_components(make_df(spark, [], "a bigint, b bigint")))
        == []
    )


@pytest.mark.parametrize("min_overlap", [Fraction(0), Fraction(1, 5)])
def test_frequent_pairs_match_brute_force_counts(spark, min_overlap):
    rng = random.Random(3)
    itemsets = [
        rng.sample(range(40), rng.choice([0, 1, 2, 3, 5, 5, 30])) for _ in range(50)
    ]
    itemsets += [[1, 2]] * 30 + [list(range(400))]
    df = make_df(
        spark,
        [(items, len(items)) for items in itemsets],
        "items array<int>, value bigint",
    )
    pairs_df = find_frequent_pairs(df, 3, min_overlap, items_per_tile=4)

    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts, totals = Counter(), Counter()
    for items in itemsets:
        for pair in combinations(sorted(items), 2):
            pair_counts[pair] += 1
            totals[pair] += len(items)
    pair_stats = [
        (a, b, n, item_counts[a] + item_counts[b] - n, totals[a, b])
        for (a, b), n in pair_counts.items()
    ]
    expected = [
        row for row in pair_stats if row[2] >= 3 and row[2] >= min_overlap * row[3]
    ]
    assert expected
    assert collect_rows(
        pairs_df, "first", "second", "both", "either", "total"
    ) == sorted(expected)


def test_numeric_summaries_match_numpy(spark):
    values = np.random.default_rng(4).geometric(0.1, 500) + 10**12
    rows = [("many", int(value)) for value in values] + [
        ("one", 3),
        ("one", None),
        ("none", None),
    ]
    summary_df = profiling.describe_numbers(
        make_df(spark, rows, "key string, x bigint"), ["x"], ["key"]
    )
    stddev = (values - 10**12).std(ddof=1)
    numpy_stats = (
        500,
        values.mean(),
        stddev,
        values.min(),
        *np.percentile(values, [25, 50, 75]),
        values.max(),
    )
    expected = [
        ("many", "x", *numpy_stats),
        ("one", "x", 1, 3.0, None, 3, 3.0, 3.0, 3.0, 3),
        ("none", "x", 0, *[None] * 7),
    ]
    assert_same_rows(collect_rows(summary_df), expected)


def test_high_cardinality_histogram_is_distributed_across_partitions(
    spark, as_on_a_cluster
):
    df = spark.range(-20_000, 20_000).withColumn("key", lit(None).cast("int"))
    histogram_df = histograms.high_cardinality_histogram(df, ["key"], "id")
    assert collect_rows(histogram_df, "value", "rows_so_far") == [
        (i - 20_000, i + 1) for i in range(40_000)
    ]
    assert largest_partition_share(histogram_df.filter("rows_so_far > 0")) < 0.25


def test_category_summaries_break_ties_by_code_point(spark):
    rows = [("a", None), ("B", None), ("a", None), ("B", None), *[(None, None)] * 3]
    summary_df = profiling.describe_categories(
        make_df(spark, rows, "x string, y string"), ["x", "y"]
    )
    assert collect_rows(summary_df) == [("x", 4, 2, "B", 2), ("y", 0, 0, None, None)]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 99, numPartitions=7).withColumn("constant", lit(0.1))
    assert collect_rows(profiling.correlation_matrix(df, ["id", "constant"])) == [
        ("constant", "constant", None),
        ("constant", "id", None),
        ("id", "constant", None),
        ("id", "id", 1.0),
    ]


def test_least_squares_recovers_exact_coefficients(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "id * id AS b", "3 + 2 * id - id * id AS y"
    )
    expected = [("a", 2.0, 50, 1.0), ("b", -1.0, 50, 1.0), ("intercept", 3.0, 50, 1.0)]
    assert_same_rows(collect_rows(fit_least_squares(df, "y", ["a", "b"])), expected)


@pytest.mark.parametrize("dependent", ["7", "0.1D * id + 1"])
def test_least_squares_returns_null_for_collinear_features(spark, dependent):
    df = spark.range(50).selectExpr("id AS a", f"{dependent} AS b", "id % 3 AS y")
    fit_df = fit_least_squares(df, "y", ["a", "b"])
    assert (
        collect_rows(fit_df, "coefficient", "n_rows", "r_squared")
        == [(None, 50, None)] * 3
    )


def test_least_squares_with_constant_target(spark):
    fit_df = fit_least_squares(spark.range(9).withColumn("y", lit(4)), "y", ["id"])
    assert_same_rows(
        collect_rows(fit_df), [("id", 0.0, 9, None), ("intercept", 4.0, 9, None)]
    )


@pytest.mark.parametrize(
    "few_levels", [FEW_LEVELS, 0], ids=["as constants", "as a table"]
)
def test_encoder_drops_first_level_and_zeroes_constant_features(
    spark, monkeypatch, few_levels
):
    monkeypatch.setattr("feedgauge.operators.encoding.FEW_LEVELS", few_levels)
    schema = "id int, flat int, theme string"
    train_df = make_df(
        spark,
        [(1, 5, "finance"), (2, 5, "IA"), (3, 5, "finance"), (4, 5, None)],
        schema,
    )
    encoder = FeatureEncoder.fit(train_df, ["flat"], ["theme"])
    assert collect_rows(encoder.cells(train_df.filter("id > 2"), "id")) == [
        (3, "flat", 5, 0),
        (3, "theme_finance", 1, 1),
        (4, "flat", 5, 0),
        (4, "theme_finance", 0, -1),
    ]
    unseen_df = make_df(
        spark, [(1, 9, "finance"), (2, 9, "sport"), (3, 9, None)], schema
    )
    vectors = [vector for _, vector in collect_rows(encoder.points(unseen_df, "id"))]
    assert vectors == [[6, 2, 0], [0, 0, 0], [0, 0, 0]]


@pytest.mark.parametrize("depths", [(), (2, 6), (32,)])
def test_top_sums_are_exact_for_frequent_and_rare_terms(spark, monkeypatch, depths):
    monkeypatch.setattr("feedgauge.operators.top_sums._BROADCAST_WEIGHTS", 100)
    rng = random.Random(3)
    weights = [
        (term, item, rng.choice([1, 1, 2, 3, 20]))
        for term in range(30)
        for item in rng.sample(range(20), rng.randint(0, 15))
    ]
    queries = [rng.sample(range(35), rng.randint(1, 6)) for _ in range(300)]
    expected = []
    for query_id, terms in enumerate(queries):
        sums = Counter()
        for term, item, weight in weights:
            if term in terms and item not in terms:
                sums[item] += weight
        top_items = sorted(sums.items(), key=lambda pair: (-pair[1], pair[0]))[:2]
        expected += [(query_id, *pair, rank) for rank, pair in enumerate(top_items, 1)]

    query_terms = [
        (query_id, term) for query_id, terms in enumerate(queries) for term in terms
    ]
    query_terms = make_df(spark, query_terms, "question int, cue int")
    result_df = top_sums(
        query_terms,
        make_df(spark, weights, "cue int, item int, weight bigint"),
        2,
        depths,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_top_sums_shuffles_query_terms_not_joined_items(spark, as_on_a_cluster):
    query_terms_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS question", "-1 - id % 2 AS cue"
    )
    weights_df = spark.range(60).selectExpr(
        "-1 - id % 2 AS cue", "id AS item", "id + 1 AS weight"
    )
    actual, stages = run_with_stage_metrics(
        spark, lambda: collect_rows(top_sums(query_terms_df, weights_df, 1))
    )
    assert actual == [(query_id, 59, 60, 1) for query_id in range(10_000)]
    assert 20_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 40_000
