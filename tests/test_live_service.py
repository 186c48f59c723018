"""Tests for streaming open allocations, epoch boundaries and check figures: incremental updates and state stores."""

import pytest

from blockweir.errors import ConfigurationError
from blockweir.reports.sql import get_sql
from blockweir.streaming.epochs import follow_epoch_boundaries
from blockweir.streaming.queue import follow_check_figures
from blockweir.streaming.runtime import StreamingJob
from blockweir.streaming.service import follow_open_allocations
from blockweir.streaming.state import get_state_store_sizes
from tests.support.chain import UNIT, word
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.inbox import StreamSourceSimulator
from tests.support.sessions import session_with


@pytest.fixture(scope="module")
def spark(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "1"})


def assert_view_after_each_step(
    spark, chain, folder, start_view, tables: list[str], steps: list[tuple]
) -> None:
    """Send each step's events to a running job and assert that the stored view matches the expected rows."""
    source = StreamSourceSimulator(spark, chain, folder / "inbox", tables)
    with StreamingJob(str(folder / "job"), "100 milliseconds") as job:
        view = start_view(*source.streams(), job)
        for table, events, expected in steps:
            source.send(table, events)
            job.catch_up()
            assert collect_sorted_rows(view.read()) == expected


def test_indexer_is_counted_until_its_last_allocation_closes(spark, chain, tmp_path):
    def create_allocation(allocation_id: int, indexer: int) -> dict:
        return chain.sealed(
            "AllocationCreated",
            allocation_id=allocation_id,
            indexer=indexer,
            deployment_id=5,
        )

    def close_allocation(allocation_id: int) -> dict:
        return chain.sealed(
            "AllocationClosed",
            allocation_id=allocation_id,
            indexer=99,
            deployment_id=99,
        )

    steps = [
        (
            [
                create_allocation(1, 7),
                create_allocation(2, 7),
                create_allocation(3, 8),
                close_allocation(4),
            ],
            [(word(5), 3, 2)],
        ),
        (
            [close_allocation(1), close_allocation(1), create_allocation(4, 9)],
            [(word(5), 2, 2)],
        ),
        ([close_allocation(2), close_allocation(1)], [(word(5), 1, 1)]),
        ([close_allocation(3), create_allocation(1, 7)], []),
    ]
    table = "allocation_events"
    assert_view_after_each_step(
        spark,
        chain,
        tmp_path,
        follow_open_allocations,
        [table],
        [(table, *step) for step in steps],
    )


def test_late_event_updates_previous_epoch_end(spark, chain, tmp_path):
    event_by_table = {
        "allocation_events": "AllocationCreated",
        "reward_events": "IndexingRewardsCollected",
    }

    def make_step(
        table: str, epoch_by_block: dict[int, int], *expected_epochs: tuple
    ) -> tuple:
        events = [
            chain.sealed(event_by_table[table], block, current_epoch=epoch)
            for block, epoch in epoch_by_block.items()
        ]
        return table, events, [(*epoch, "observed") for epoch in expected_epochs]

    steps = [
        make_step(
            "allocation_events", {10: 1, 50: 3}, (1, 10, 49, 10), (3, 50, 50, 50)
        ),
        make_step("reward_events", {40: 3, 60: 3}, (1, 10, 39, 10), (3, 40, 60, 60)),
        make_step(
            "reward_events", {25: 2}, (1, 10, 24, 10), (2, 25, 39, 25), (3, 40, 60, 60)
        ),
    ]
    assert_view_after_each_step(
        spark, chain, tmp_path, follow_epoch_boundaries, list(event_by_table), steps
    )


def test_check_figures_update_when_deployment_leaves_and_reenters_queue(
    spark, chain, tmp_path
):
    tables = curation_table, allocations_table = [
        "curation_events",
        "allocation_events",
    ]
    curation_events = [
        chain.sealed("Signalled", signal=1001 * UNIT),
        chain.sealed("Burned", deployment_id=2, signal=UNIT),
    ]
    steps = [
        (curation_table, curation_events, [(1, 1, 0, 1, 1, 1001)]),
        (
            allocations_table,
            [chain.sealed("AllocationCreated")],
            [(1, 1, 1, 0, 0, None)],
        ),
        (
            allocations_table,
            [chain.sealed("AllocationClosed")],
            [(1, 1, 0, 1, 1, 1001)],
        ),
        (
            curation_table,
            [chain.sealed("Burned", signal=UNIT)],
            [(1, 1, 0, 1, 0, 1000)],
        ),
    ]
    assert_view_after_each_step(
        spark, chain, tmp_path, follow_check_figures, tables, steps
    )


def test_skewed_keys_spread_across_state_partitions_and_job_recovers_from_partial_write(
    spark, chain, tmp_path
):
    for block in range(400):
        for allocation_id in (1, 1, 1, 2):
            chain.sealed(
                "AllocationCreated",
                block,
                allocation_id=allocation_id,
                indexer=block % 3,
                deployment_id=block % 2,
            )
    chain.sealed("AllocationClosed", allocation_id=1)
    session = session_with(spark, {"spark.sql.shuffle.partitions": "4"})
    folder = str(tmp_path / "job")
    source = StreamSourceSimulator(
        session, chain, tmp_path / "inbox", ["allocation_events"]
    )
    source.deliver(0.5)
    with stopped_at("serving_indexers", after_publishing=True):
        follow_open_allocations(*source.streams(), StreamingJob(folder)).caught_up()
    source.deliver(1)
    result_df = follow_open_allocations(
        *source.streams(), StreamingJob(folder)
    ).caught_up()
    assert_matches_sql(result_df, chain.dataset().folder, get_sql("open_allocations"))

    state_sizes = get_state_store_sizes(session, folder).collect()
    (buffered_events_state,) = [store for store in state_sizes if store.entries == 1600]
    assert (
        buffered_events_state.partitions == 4
        and buffered_events_state.largest_partition < 1600 / 3
    )
    assert [store.entries for store in state_sizes if store.query == "changes"] == [6]


def test_get_state_store_sizes_raises_without_streaming_job(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="no streaming job"):
        get_state_store_sizes(spark, str(tmp_path))
