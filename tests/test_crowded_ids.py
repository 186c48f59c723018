"""Tests that views that join events stay correct and balanced across partitions when the join key is skewed."""

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from blockweir.operators import joins
from blockweir.operators.joins import salted_left_join, has_skewed_key
from blockweir.plans.allocations import allocation_states
from blockweir.plans.disputes import dispute_outcomes
from blockweir.reports.sql import get_sql
from blockweir.sources.inputs import literal_table
from blockweir.streaming.live import VIEWS
from blockweir.streaming.runtime import StreamingJob
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import stopped_at
from tests.support.inbox import StreamSourceSimulator
from tests.support.sessions import NO_BROADCAST, session_with

BATCH_VIEWS = {
    "allocation_states": lambda dataset, lazy: allocation_states(
        dataset.allocations, dataset.rewards, dataset.fees, dataset.curation, lazy
    ),
    "dispute_outcomes": lambda dataset, lazy: dispute_outcomes(dataset.disputes, lazy),
}


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)


@pytest.fixture
def crowded(chain):
    """Build a skewed chain: id 1 is repeatedly opened and closed, 2 only opened, 3 only closed, and 4 is unskewed."""
    for block in range(1, 41):
        for opened_id, closed_id in [(1, 1), (2, 3), *[(4, 4)] * (block == 1)]:
            chain.sealed(
                "AllocationCreated",
                block,
                allocation_id=opened_id,
                deployment_id=block % 3,
                tokens=block,
            )
            chain.sealed("AllocationClosed", block, allocation_id=closed_id)
            chain.sealed(
                "QueryDisputeCreated", block, dispute_id=opened_id, tokens=block
            )
            chain.sealed("DisputeDrawn", block, dispute_id=closed_id)
        chain.sealed(
            "QueryFeesCollected", block, allocation_id=block % 5, tokens_collected=block
        )
        chain.sealed("Signalled", block, deployment_id=block % 2, tokens=block)
    return chain


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(60, 60), (1, 400), (400, 1), (400, 0)]
)
def test_salted_join_distributes_key_skewed_on_either_side(
    spark, settings, left_rows, right_rows
):
    session = session_with(spark, settings)
    left_df, right_df = (
        session.range(0, size, numPartitions=1).selectExpr(
            "id DIV 1000 AS key", f"id AS {name}"
        )
        for name, size in (("a", left_rows), ("b", right_rows))
    )
    joined_df = salted_left_join(left_df, right_df, "key")
    assert_same_rows(
        joined_df.collect(), left_df.join(right_df, "key", "left").collect()
    )
    assert largest_task_share(joined_df) < 0.33


def test_salted_join_handles_null_keys_name_collisions_and_empty_salt_buckets(spark):
    left_df = literal_table(
        spark,
        [("a", 1), (None, 2), ("b", None)] * 9 + [("c", 3), ("d", 4)],
        "key string, _cell int",
    )
    right_df = literal_table(
        spark,
        [("a", None), (None, 5), ("e", 6)] * 30 + [("d", 7)],
        "key string, _matched int",
    )
    for join_inputs in (
        (left_df, right_df),
        (left_df, right_df.limit(0)),
        (left_df.limit(0), right_df),
    ):
        joined_df = salted_left_join(*join_inputs, "key")
        assert joined_df.columns == ["key", "_cell", "_matched"]
        assert_same_rows(
            joined_df.collect(),
            join_inputs[0].join(join_inputs[1], "key", "left").collect(),
        )


def test_key_is_skewed_when_row_count_exceeds_threshold(spark):
    skew_flags = [
        has_skewed_key(spark.range(size).selectExpr("id % 10 AS key"), "key")
        for size in (0, 40, 41)
    ]
    assert skew_flags == [False, False, True]


@pytest.mark.parametrize("lazy", [False, True])
@pytest.mark.parametrize("name", BATCH_VIEWS)
def test_batch_view_distributes_skewed_key_across_partitions(crowded, name, lazy):
    dataset = crowded.dataset()
    result_df = BATCH_VIEWS[name](dataset, lazy)
    assert_matches_sql(result_df, dataset.folder, get_sql(name))
    assert largest_task_share(result_df) < 0.33


def check_view_across_restart(
    spark, chain, folder, view_name: str, stop_after: str
) -> str:
    """Assert that a live view matches its reference SQL after a restart, and return its checkpoint path."""
    start_view, tables = VIEWS[view_name]
    session = session_with(spark, {"spark.sql.shuffle.partitions": "4"})
    source = StreamSourceSimulator(
        session, chain, folder / "inbox", [table.name for table in tables]
    )
    source.deliver(0.5)
    with stopped_at(f"job/{stop_after}", after_publishing=True):
        start_view(*source.streams(), StreamingJob(str(folder / "job"))).caught_up()
    source.deliver(1)
    result_df = start_view(
        *source.streams(), StreamingJob(str(folder / "job"))
    ).caught_up()
    assert_matches_sql(result_df, chain.dataset().folder, get_sql(view_name))
    return str(folder / "job/checkpoints/changes")


def test_streaming_state_stays_bounded_for_skewed_allocation(spark, crowded, tmp_path):
    checkpoint = check_view_across_restart(
        spark, crowded, tmp_path, "allocation_states", "creations_and_closes"
    )
    state_df = spark.read.format("statestore").load(checkpoint)
    assert "array" not in state_df.schema.simpleString()
    assert tuple(
        state_df.agg(count("key.allocation_id"), count("key.deployment_id")).first()
    ) == (5, 2)


def test_join_state_for_skewed_dispute_spans_all_partitions(spark, crowded, tmp_path):
    checkpoint = check_view_across_restart(
        spark, crowded, tmp_path, "dispute_outcomes", "result"
    )
    left_state_df = (
        spark.read.format("statestore").option("joinSide", "left").load(checkpoint)
    )
    partition_sizes = Counter(
        row.partition_id for row in left_state_df.filter("value.id LIKE '%1'").collect()
    )
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes.values()) < partition_sizes.total() / 2
    )
