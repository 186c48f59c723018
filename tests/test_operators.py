"""Test operators against brute-force results on inputs with skewed keys, nulls and other edge cases."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from blockweir.errors import ConfigurationError, SchemaDriftError
from blockweir.operators import joins, ranking, running
from blockweir.operators.combine import row_diff
from blockweir.operators.graphs import connected_components, earliest_arrivals
from blockweir.operators.joins import (
    lookup_join,
    range_join,
    repeated_join,
    salted_join,
    anti_join,
)
from blockweir.operators.ranking import top_per_key
from blockweir.operators.running import (
    next_value,
    previous_value,
    running_total,
    with_running_measures,
)
from blockweir.operators.similarity import find_similar_sets
from blockweir.sources.inputs import literal_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.sessions import NO_BROADCAST, physical_plan, session_with

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_running_measures_are_independent_of_slice_size(
    spark, monkeypatch, keys, slice_rows
):
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", slice_rows)
    monkeypatch.setattr(running, "SLICES_PER_PARTITION", 1000)
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(30)}"]),
            ts,
            rng.choice([None] * 8 + [ts, -3]),
        )
        for ts in rng.sample(range(1000), 300)
    ]
    expected = []
    for key, ts, value in rows:
        timeline = sorted(
            (t, v) for k, t, v in rows if (k == key or not keys) and v is not None
        )
        earlier = [v for t, v in timeline if t < ts]
        later = [v for t, v in timeline if t > ts]
        expected.append(
            (
                key,
                ts,
                value,
                sum(earlier) + (value or 0),
                (earlier or [None])[-1],
                (later or [None])[0],
            )
        )

    value = col("value")
    df = literal_table(spark, rows, "key string, at int, value bigint")
    measures = {
        "total": running_total(value),
        "before": previous_value(value),
        "after": next_value(value),
    }
    assert_same_rows(
        with_running_measures(df, keys, ["at"], **measures).collect(), expected
    )


def test_running_total_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", 100)
    df = (
        session_with(spark, NO_PARTITION_COALESCING)
        .range(40_000)
        .selectExpr("if(id < 30000, 0, id) AS key", "id")
    )
    assert (
        largest_partition_share(
            with_running_measures(df, ["key"], ["id"], n=running_total(lit(1)))
        )
        < 0.33
    )


def test_running_total_can_be_planned_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(running, "SLICES_PER_PARTITION", 2500)
    numbered_df = with_running_measures(
        spark.range(40_000), [], ["id"], n=running_total(lit(1))
    )
    assert numbered_df.filter("n = id + 1").count() == 40_000


RANGE_BOUNDS = st.none() | st.integers(-40, 40)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(RANGE_BOUNDS, RANGE_BOUNDS), max_size=8))
@example([(1, 2), (3, 4), (5, 5), (9, 3), (0, 10**17)])
@example([(None, None), (None, 3), (3, None)])
def test_range_join_matches_brute_force(spark, intervals):
    points = [None, *range(-45, 46), 10**17, 10**17 + 1]
    expected = []
    for point in points:
        matches = [
            (low, high)
            for low, high in intervals
            if point is not None
            and (low is None or low <= point)
            and (high is None or point <= high)
        ]
        expected += [(point, *interval) for interval in matches or [(None, None)]]
    dfs = literal_table(spark, zip(points), "at bigint"), literal_table(
        spark, intervals, "low bigint, high bigint"
    )
    assert_same_rows(range_join(*dfs, "at", "low", "high", "left").collect(), expected)


def test_range_join_shuffles_intervals_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BINS", 10)
    session = session_with(spark, NO_BROADCAST)
    intervals_df = session.range(50).selectExpr("id * 10 AS low", "id * 10 + 4 AS high")
    joined_df = range_join(session.range(500), intervals_df, "id", "low", "high")
    assert len(joined_df.collect()) == 250
    assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, how):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    session = session_with(spark, NO_BROADCAST | skew_conf)
    df = session.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    lookup_df = (
        session.range(1000)
        .groupBy(col("id").alias("other"))
        .count()
        .selectExpr("other DIV 2 AS key", "count")
    )
    lookup_df = lookup_df.groupBy("key").count()
    actual_df = lookup_join(df, lookup_df, "key", how)
    baseline_df = df.join(lookup_df, "key", how)
    assert_same_rows(actual_df.collect(), baseline_df.collect())
    assert "skew=true" in physical_plan(actual_df)
    assert "skew=true" not in physical_plan(baseline_df)


def test_anti_join_ignores_null_keys_on_right_side(spark):
    left_df, right_df = (
        literal_table(spark, zip(keys), "key string")
        for keys in (["a", "b", "b"], ["a", "a", None])
    )
    assert collect_sorted_rows(anti_join(left_df, right_df, "key")) == [("b",), ("b",)]


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left_df, right_df = (
        spark.range(200).selectExpr("if(id < 190, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = salted_join(left_df.coalesce(1), right_df.coalesce(1), "key")
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert largest_partition_share(joined_df) < 0.33


@pytest.mark.parametrize("spark_trims_up_to", ["1000", "1"])
def test_top_per_key_with_and_without_salting(spark, spark_trims_up_to):
    session = session_with(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": spark_trims_up_to}
    )
    top_df = top_per_key(
        session.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [desc("id")],
        2,
        "rank",
    )
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_row_diff_counts_duplicates_and_matches_columns_by_name(spark):
    actual = literal_table(
        spark, [(1, None), (2, "b"), (2, "b"), (2, "b")], "n int, s string"
    )
    expected = literal_table(spark, [(None, 1), ("b", 2), ("c", 3)], "s string, n int")
    assert collect_sorted_rows(row_diff(actual, expected)) == [
        ("missing", 3, "c"),
        ("unexpected", 2, "b"),
        ("unexpected", 2, "b"),
    ]
    with pytest.raises(SchemaDriftError):
        row_diff(actual.drop("s"), expected)


def test_connected_components_match_brute_force(spark):
    rng = Random(2)
    edges = list(pairwise(range(400)))
    edges += [(1500, leaf) for leaf in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]
    edges += [(3000, 3000), (3001, 3002), (3002, 3001), (3001, 3002), (7, 7)]
    components = defaultdict(set)
    for source, target in edges:
        merged = components[source] | components[target] | {source, target}
        components.update(dict.fromkeys(merged, merged))

    df = literal_table(spark, [*edges, (4000, None), (None, None)], "a int, b int")
    assert dict(connected_components(df, "a", "b").collect()) == {
        node: min(nodes) for node, nodes in components.items()
    }


def test_repeated_join_shuffles_only_new_side_and_distributes_hot_key(spark):
    session = session_with(spark, NO_BROADCAST | NO_PARTITION_COALESCING)
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 1, col("id"))
    df = session.range(20_000).select(join_key.alias("key"), "id")
    initial_rdd_count = session.sparkContext._jsc.getPersistentRDDs().size()
    with repeated_join(df, "key") as join_with:
        for keys in ([0, 3, 4, None], [0, 0, 5]):
            other_df = literal_table(session, enumerate(keys), "place int, key bigint")
            joined_df = join_with(other_df)
            assert_same_rows(joined_df.collect(), df.join(other_df, "key").collect())
            plan_above_cache = physical_plan(joined_df).split("InMemoryTableScan")[0]
            assert "Join" in plan_above_cache and not any(
                s in plan_above_cache for s in ("Exchange", "- Sort ")
            )
            assert largest_partition_share(joined_df) < 0.5
    assert session.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count


def test_repeated_join_recovers_from_executor_loss(spark):
    with repeated_join(spark.range(100), "id") as join_with:
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        assert collect_sorted_rows(join_with(spark.range(98, 200))) == [(98,), (99,)]


def test_earliest_arrivals_match_brute_force(spark):
    rng = Random(3)
    edges = [
        (rng.randrange(25), rng.randrange(25), 100 + index // 3, index % 3)
        for index in range(70)
    ]
    # Node 51 is one hop away via a late edge, but only the earlier path through 50 arrives in time to continue to 52.
    edges += [
        (0, 51, 90, 0),
        (0, 50, 0, 0),
        (50, 51, 0, 1),
        (51, 52, 5, 0),
        (52, 53, 4, 0),
        (52, 0, 6, 0),
    ]
    edges += [
        (source, target, 200, index)
        for index, (source, target) in enumerate(pairwise([1, *range(60, 80)]))
    ]
    paths_by_node = defaultdict(list)

    def visit(node, hops, arrival):
        paths_by_node[node].append((hops, arrival[0]))
        for source, target, *position in edges:
            if source == node and position > arrival:
                visit(target, hops + 1, position)

    for origin in (0, 1):
        visit(origin, 0, [-1, -1])
    expected = {
        node: tuple(map(min, zip(*paths))) for node, paths in paths_by_node.items()
    } | {0: (0, None), 1: (0, None)}

    df = literal_table(
        spark, edges, "a int, b int, block_number bigint, log_index bigint"
    )
    arrivals_df = earliest_arrivals(
        df, "a", "b", literal_table(spark, [(0,), (1,), (1,)], "node int")
    )
    assert {
        node: (hops, block) for node, hops, block in arrivals_df.collect()
    } == expected
    assert (expected[51], expected[52], 53 in expected) == ((1, 0), (3, 5), False)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = Random(4)
    sets = {
        set_id: {0, *rng.sample(range(14), rng.randrange(9))} for set_id in range(80)
    }
    sets |= {set_id: {1, 2, 3, 4} for set_id in range(100, 106)} | {200: {1, 2, 3, 99}}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if min(len(sets[a]), len(sets[b])) >= 3
    ]
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    df = literal_table(
        spark, [*rows, *rows[:50], (5, None), (None, 5)], "who int, what int"
    )
    pairs_df = find_similar_sets(df, "who", "what", threshold, min_size=3)
    assert_same_rows(
        pairs_df.collect(), [pair for pair in expected if pair[3] >= threshold]
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ConfigurationError):
        find_similar_sets(spark.range(1), "id", "id", 0)


def test_top_rows_ranks_across_range_partitions_for_large_limit(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_ONE_TASK_ROWS", 10)
    df = session_with(spark, NO_PARTITION_COALESCING).range(1000)
    assert ranking.top_rows(df, [desc("id")], 300, "rank").collect() == [
        (1000 - n, n) for n in range(1, 301)
    ]
