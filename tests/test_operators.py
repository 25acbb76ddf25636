import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    md5,
    nullifzero,
    spark_partition_id,
    when,
)

from fundspark.operators import ordering, similarity
from fundspark.operators.components import connected_components
from fundspark.operators.joins import (
    asof_join,
    salted_join,
    join_group_aggregates,
    lookup_join,
    with_group_aggregates,
)
from fundspark.operators.quantiles import compute_box_plot_stats
from fundspark.operators.rows import evaluate_once, first_per_key, last_per_key
from fundspark.operators.series import forward_fill
from fundspark.sources.folders import materialize
from tests.support import (
    assert_rows,
    assert_same_rows,
    day,
    executed_plan,
    recorded_scans,
    collect_rows,
    settings,
)


def create_df_with_size_stats(spark, rows, schema):
    """Create a materialized DataFrame with size statistics, like operator inputs in a real job."""
    return materialize(spark.createDataFrame(rows, schema))


def test_first_and_last_per_key_keep_whole_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 7, "late"), (None, 3, "x")],
        "key int, src_seq long, text string",
    )
    assert_rows(first_per_key(df, ["key"]), [(1, 5, None), (None, 3, "x")])
    assert_rows(last_per_key(df, ["key"]), [(1, 7, "late"), (None, 3, "x")])


def test_filtered_expression_is_evaluated_once(spark):
    df = evaluate_once(spark.range(5), digest=md5(col("id").cast("string")))
    assert executed_plan(df.filter("digest > 'a'")).count("md5") == 1


def test_forward_fill_extends_to_given_end(spark):
    series = spark.createDataFrame(
        [("a", 1, 10), ("a", 3, 30)], "key string, step int, value int"
    )
    filled = forward_fill(series, "key", "step", origin="origin", end=lit(4))
    assert_rows(filled.select("step", "value"), [(1, 10), (2, 10), (3, 30), (4, 30)])


def test_number_by_key_handles_full_int64_range(spark, either_scale):
    rng = random.Random(1)
    keys = {-(2**63), 2**63 - 1, *range(65530, 65540)}
    keys |= {rng.randrange(-(2**bits), 2**bits) for bits in range(63) for _ in range(5)}
    numbered = ordering.number_by_key(
        create_df_with_size_stats(spark, [(key,) for key in keys], "k long"), "n", "k"
    )
    assert_rows(
        numbered, [(key, number) for number, key in enumerate(sorted(keys), start=1)]
    )


def test_number_rows_within_groups_with_custom_sort_order(spark, either_scale):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), rng.randrange(9), code) for code in range(300)]
    df = create_df_with_size_stats(spark, rows, "team string, score int, code int")
    ordered = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    expected = [
        (*row, number)
        for _, team in itertools.groupby(ordered, key=lambda row: row[0])
        for number, row in enumerate(team, start=1)
    ]
    assert_rows(
        ordering.number_rows(df, "n", [desc("score"), "code"], ["team"]), expected
    )


def test_average_rank_averages_ties_and_leaves_nulls_unranked(spark, either_scale):
    df = create_df_with_size_stats(
        spark, [(-3.0,), (-3.0,), (0.0,), (-0.0,), (1.0,), (None,)], "x double"
    )
    ranks = ordering.with_average_rank(df, "rank", "x").select("rank")
    assert_rows(ranks, [(1.5,), (1.5,), (3.5,), (3.5,), (5.0,), (None,)])


def test_running_aggregates_accumulate_across_blocks(spark):
    values = [4, None, 9, 2, None, None, 1, 12, 3]
    rows = [(step, step // 4, step // 2, value) for step, value in enumerate(values)]
    df = spark.createDataFrame(rows, "step int, coarse int, fine int, x long")
    aggregates = {"total": ordering.sum_before("x"), "peak": ordering.max_before("x")}
    result = ordering.with_running_aggregates(
        df, aggregates, ["step"], blocks=["coarse", "fine"]
    )
    prefixes = [
        [value for value in values[:step] if value] for step in range(len(values))
    ]
    expected = [
        (step, sum(vals), max(vals, default=None)) for step, vals in enumerate(prefixes)
    ]
    assert_rows(result.select("step", "total", "peak"), expected)


def test_box_plot_stats_match_numpy(spark, either_scale):
    rng = random.Random(3)
    groups = {
        "example": [1.0, 2.0, 3.0, 4.0, 100.0],
        "single": [7.0],
        "ties": [float(rng.choice([1, 5, 5, 5, 6, 40])) for _ in range(102)],
        "spread": [rng.lognormvariate(0, 1) for _ in range(500)],
    }
    expected = []
    for name, values in groups.items():
        q1, median, q3 = map(float, np.percentile(values, [25, 50, 75]))
        inliers = [
            x for x in values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        n_outliers = len(values) - len(inliers)
        expected.append(
            (name, len(values), q1, median, q3, min(inliers), max(inliers), n_outliers)
        )
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    assert_rows(
        compute_box_plot_stats(
            spark.createDataFrame(rows, "g string, x double"), "g", "x"
        ),
        expected,
    )


def test_asof_join_matches_latest_row_on_or_before_event_date(spark, either_scale):
    series = [(1, day(2), 10.0), (1, day(5), None), (2, day(1), 7.0)]
    events = [
        (1, day(1)),
        (1, day(2)),
        (1, day(4)),
        (1, day(4)),
        (1, day(90)),
        (3, day(4)),
    ]
    joined = asof_join(
        spark.createDataFrame(events, "key int, at date"),
        spark.createDataFrame(series, "key int, since date, value double"),
        "key",
        event_day="at",
        series_day="since",
        spread_by="at",
    )
    matches = [(None, None), *[(day(2), 10.0)] * 3, (day(5), None), (None, None)]
    assert_rows(joined, [(*event, *match) for event, match in zip(events, matches)])


def create_skewed_df(spark, num_rows):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def assert_partitions_balanced(df, expected_count):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == expected_count
    assert max(sizes) < 2 * statistics.mean(sizes)


def test_large_lookup_join_balances_skewed_key(spark, large_scale):
    lookup_df = spark.range(499).toDF("key")
    assert_partitions_balanced(
        lookup_join(
            create_skewed_df(spark, 30_000), lookup_df, ["key"], spread_by="id"
        ),
        29_960,
    )


def test_salted_join_balances_skewed_key(spark, large_scale):
    df = create_skewed_df(spark, 30_000)
    lookup_df = spark.range(499).toDF("key")
    assert_partitions_balanced(
        salted_join(df, lookup_df, ["key"], spread_by="id"), 29_960
    )
    assert (
        salted_join(df, lookup_df, ["key"], "left_anti", spread_by="id").count() == 40
    )


def test_group_aggregates_are_added_to_every_row_of_skewed_group(spark, large_scale):
    aggregates = {"size": count("*")}
    is_large = col("size") > 40
    df = create_skewed_df(spark, 30_000).withColumn("key", nullifzero("key"))
    with_counts = with_group_aggregates(df, ["key"], aggregates, spread_by="id")
    assert_partitions_balanced(with_counts, 30_000)
    hot_key_df = with_group_aggregates(
        df, ["key"], aggregates, spread_by="id", having=is_large
    )
    assert_rows(hot_key_df.groupBy("key", "size").count(), [(None, 10_040, 10_040)])


def test_asof_join_balances_skewed_key_and_date(spark, large_scale):
    events = create_skewed_df(spark, 30_000).withColumn("at", lit(day(2)))
    series = spark.range(500).select(col("id").alias("key"), lit(day(1)).alias("since"))
    joined = asof_join(events, series, "key", "at", "since", spread_by="id")
    assert_partitions_balanced(joined.dropna(), 30_000)


def test_asof_join_counts_events_in_single_scan(spark, either_scale):
    rows = [(1, day(2)), (1, day(3)), (None, day(2))]
    events = create_df_with_size_stats(spark, rows, "key int, at date")
    series = create_df_with_size_stats(spark, [(1, day(1))], "key int, since date")
    with recorded_scans(spark) as scans:
        joined = collect_rows(
            asof_join(events, series, "key", "at", "since", spread_by="at")
        )
    assert sorted(map(scans.count, set(scans))) == [1, 2]
    assert_same_rows(
        joined, [(*row, since) for row, since in zip(rows, (day(1), day(1), None))]
    )
    assert_rows(
        asof_join(events.limit(0), series, "key", "at", "since", spread_by="at"), []
    )


def test_join_group_aggregates_allows_aqe_skew_join(spark, large_scale):
    df = create_skewed_df(spark, 60_000)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, small_partition_conf):
        assert "skew=true" in executed_plan(
            join_group_aggregates(df, df.groupBy("key").count(), ["key"])
        )


def test_connected_components_handles_long_chains(spark):
    chain = list(range(100, 140))
    random.Random(4).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (9, 9),
        (8, -4),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        roots, [*((node, 100) for node in range(101, 140)), (2, 1), (3, 1), (8, -4)]
    )


@pytest.fixture(scope="module")
def vectors():
    """Return sparse vectors, some with zero or near-zero variance on indices shared with others."""
    rng = random.Random(5)
    trend = [rng.gauss(0, 1) for _ in range(30)]
    sparse_vectors = {
        member: {
            index: trend[index] + rng.gauss(0, member / 20)
            for index in rng.sample(range(30), rng.randrange(1, 30))
        }
        for member in range(20)
    }
    sparse_vectors[20] = dict.fromkeys(range(30), 0.1)
    sparse_vectors[21] = dict.fromkeys(range(30), 0.3) | dict.fromkeys(
        range(40, 90), 500.0
    )
    sparse_vectors[22] = {index: 1 + trend[index] * 1e-5 for index in range(30)}
    sparse_vectors[22] |= dict.fromkeys(range(40, 90), 0.0)
    return sparse_vectors


def build_tile_groups(spark, vectors, block_size):
    rows = [
        (member, *entry)
        for member, vector in vectors.items()
        for entry in vector.items()
    ]
    df = spark.createDataFrame(rows, "code long, slot int, x double")
    packed = similarity.pack_vectors(df, "code", col("slot"), "x")
    members = packed.select("member", lit("all").alias("group"))
    return similarity.assign_tiles(packed, members, block_size)


def reference_pairwise_scores(vectors, score_fn):
    for a, b in itertools.combinations(sorted(vectors), 2):
        shared_indices = sorted(vectors[a].keys() & vectors[b].keys())
        if shared_indices:
            values = (
                [vectors[member][index] for index in shared_indices]
                for member in (a, b)
            )
            yield a, b, len(shared_indices), score_fn(*values), "all"


def pearson(x, y):
    return statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_tiled_similarity_scores_each_pair_once(spark, vectors, block_size):
    tiles = build_tile_groups(spark, vectors, block_size)
    assert_rows(
        similarity.compute_correlations(tiles),
        reference_pairwise_scores(vectors, pearson),
    )
    assert_rows(
        similarity.compute_overlaps(tiles),
        reference_pairwise_scores(vectors, lambda x, y: sum(map(min, x, y))),
    )


@pytest.mark.parametrize("block_size", [3, 100])
def test_correlation_edges_preserve_connected_components(spark, vectors, block_size):
    components = defaultdict(set)
    for a, b, shared_count, score, _ in reference_pairwise_scores(vectors, pearson):
        if shared_count >= 8 and score is not None and score >= 0.9:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    edges = similarity.build_correlation_edges(
        build_tile_groups(spark, vectors, block_size), 8, 0.9
    )
    assert len(expected) > 5
    assert_rows(connected_components(edges), expected)


def test_asof_join_does_not_match_null_keys_or_dates(spark):
    events = [(None, day(3)), (1, None), (1, day(3))]
    series = [(None, day(1), 1.0), (1, None, 2.0), (1, day(2), 3.0)]
    joined = asof_join(
        spark.createDataFrame(events, "key int, at date"),
        spark.createDataFrame(series, "key int, since date, value double"),
        "key",
        event_day="at",
        series_day="since",
        spread_by="at",
    )
    matches = [(None, None), (None, None), (day(2), 3.0)]
    assert_rows(joined, [(*event, *match) for event, match in zip(events, matches)])
