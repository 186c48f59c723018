"""Tests for the core views, using small datasets with hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException

from blockweir.errors import RefusedRequestError
from blockweir.plans import (
    allocations,
    balances,
    browse,
    curation,
    disputes,
    epochs,
    escrow,
    queue,
    queue_history,
)
from blockweir.quality import checks
from blockweir.sources.dataset import Dataset
from tests.support.chain import GENESIS_TIME, UNIT, address, word
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import NO_BROADCAST, physical_plan, session_with


@pytest.fixture
def market(chain):
    """Build a dataset where deployments 1-5 are queued, 6 is fully burned, 7 has only a burn, and 8 is allocated."""
    minted = {
        1: 2000 * UNIT,
        2: 10_006 * UNIT // 10,
        3: 10_004 * UNIT // 10,
        4: 25 * UNIT // 10,
        5: 1,
    }
    for event, amounts in (
        ("Signalled", minted | {6: 5 * UNIT, 8: 9000 * UNIT}),
        ("Burned", {1: 500 * UNIT, 6: 5 * UNIT, 7: 5 * UNIT}),
    ):
        for deployment, shares in amounts.items():
            chain.sealed(event, deployment_id=deployment, tokens=shares, signal=shares)
    chain.sealed("AllocationClosed", 2, allocation_id=1, deployment_id=99)
    chain.sealed("AllocationCreated", 3, allocation_id=1, deployment_id=1)
    for allocation in (2, 3):
        chain.sealed(
            "AllocationCreated", 3, allocation_id=allocation, deployment_id=8, tokens=5
        )
        chain.sealed(
            "AllocationResized", 4, allocation_id=allocation, deployment_id=8, tokens=0
        )
    return chain.dataset()


def test_signal_includes_fully_burned_and_excludes_burn_only_deployments(market):
    net_signal = dict(
        collect_sorted_rows(
            curation.deployment_signal(market.curation), "deployment_id", "net_signal"
        )
    )
    assert (net_signal[word(1)], net_signal[word(6)], word(7) in net_signal) == (
        1500 * UNIT,
        0,
        False,
    )


def test_open_allocations_matches_closes_by_id_and_ignores_resizes(market):
    assert collect_sorted_rows(allocations.open_allocations(market.allocations)) == [
        (word(8), 2, 1)
    ]


def test_queue_is_ranked_in_whole_units_and_includes_dust(market):
    assert queue.port_queue(market.curation, market.allocations).collect() == [
        (word(1), 1500, 2000, 1),
        (word(2), 1001, 1001, 1),
        (word(3), 1000, 1000, 1),
        (word(4), 2, 2, 1),
        (word(5), 0, 0, 1),
    ]


def test_queue_breaks_whole_unit_ties_by_base_units(chain):
    for deployment, shares in ((1, 1), (2, 3), (3, 2)):
        chain.sealed("Signalled", deployment_id=deployment, signal=shares)
    dataset = chain.dataset()
    ranked_rows = queue.port_queue(dataset.curation, dataset.allocations).collect()
    assert [row.deployment_id for row in ranked_rows] == [word(2), word(3), word(1)]


@pytest.mark.parametrize(("threshold", "length"), [(1000, 2), (999, 3), (1500, 0)])
def test_shortlist_threshold_is_exclusive_and_applies_to_whole_units(
    market, threshold, length
):
    shortlist_df = queue.queue_shortlist(market.curation, market.allocations, threshold)
    assert collect_sorted_rows(shortlist_df, "queue_rank", "deployment_id") == [
        (n, word(n)) for n in range(1, length + 1)
    ]


def test_quality_checks_return_expected_metrics(market):
    assert checks.check_populations(market.curation, market.allocations).collect() == [
        (7, 6, 1)
    ]
    assert checks.check_port_queue(market.curation, market.allocations).collect() == [
        (5, 2, 1500)
    ]


def test_queue_raises_when_amount_exceeds_decimal_precision(chain):
    chain.sealed("Signalled", signal=10**38)
    dataset = chain.dataset()
    with pytest.raises(PySparkException, match="at most 38 digits"):
        queue.port_queue(dataset.curation, dataset.allocations).collect()


def test_allocation_states_use_latest_reward_and_sum_all_fees(chain):
    for allocation in range(1, 6):
        chain.sealed(
            "AllocationCreated",
            10,
            allocation_id=allocation,
            deployment_id=allocation,
            tokens=100,
        )
    chain.sealed("Signalled", deployment_id=1, tokens=10)
    chain.sealed("Burned", deployment_id=1, tokens=12)
    chain.sealed("AllocationResized", 20, allocation_id=2, tokens=300)
    chain.sealed("AllocationResized", 20, allocation_id=2, tokens=200)
    chain.sealed(
        "IndexingRewardsCollected",
        31,
        allocation_id=3,
        tokens_rewards=5,
        current_epoch=2,
        poi=22,
    )
    chain.sealed(
        "IndexingRewardsCollected",
        30,
        allocation_id=3,
        tokens_rewards=7,
        current_epoch=1,
        poi=11,
    )
    chain.sealed("QueryFeesCollected", 32, allocation_id=3, tokens_collected=3)
    chain.sealed("QueryFeesCollected", 50, allocation_id=3, tokens_collected=4)
    chain.sealed("AllocationClosed", 40, allocation_id=3)
    chain.sealed("AllocationClosed", 40, allocation_id=4, force_closed=True)
    chain.sealed(
        "IndexingRewardsCollected",
        30,
        allocation_id=5,
        tokens_rewards=9,
        current_epoch=1,
        poi=55,
    )
    dataset = chain.dataset()

    states_df = allocations.allocation_states(
        dataset.allocations, dataset.rewards, dataset.fees, dataset.curation
    )
    amount_columns = (
        "signalled_tokens",
        "allocated_tokens",
        "indexing_rewards",
        "query_fees_collected",
    )
    assert collect_sorted_rows(
        states_df,
        "id",
        "status",
        *amount_columns,
        "poi",
        "closed_at_epoch",
        "force_closed",
    ) == [
        (address(1), "Active", -2, 100, 0, 0, None, None, None),
        (address(2), "Active", 0, 200, 0, 0, None, None, None),
        (address(3), "Closed", 0, 100, 5, 7, word(22), 2, "false"),
        (address(4), "Closed", 0, 100, 0, 0, None, None, "true"),
        (address(5), "Active", 0, 100, 9, 0, word(55), None, None),
    ]


def test_epoch_totals_assign_gaps_to_previous_epoch_and_drop_out_of_range_fees(chain):
    for epoch, block in ((1, 100), (1, 150), (2, 200), (10, 400), (10, 420)):
        chain.sealed("AllocationCreated", block, current_epoch=epoch)
    for power, block in enumerate((99, 100, 199, 200, 350, 420, 421)):
        chain.sealed("QueryFeesCollected", block, tokens_collected=2**power)
    dataset = chain.dataset()
    totals_df = epochs.epoch_totals(
        dataset.allocations, dataset.rewards, dataset.fees, dataset.curation
    )
    assert totals_df.select(
        "id", "start_block", "end_block", "query_fees_collected"
    ).collect() == [
        (1, 100, 199, 6),
        (2, 200, 399, 24),
        (10, 400, 420, 32),
    ]


def test_dispute_outcomes_differ_from_full_lifecycle(chain):
    chain.sealed("IndexingDisputeCreated", 5, dispute_id=1, allocation_id=7, poi=8)
    chain.sealed("DisputeCancelled", 6, dispute_id=1)
    chain.sealed("QueryDisputeCreated", 5, dispute_id=2, deployment_id=9)
    chain.sealed("DisputeDrawn", 4, dispute_id=2)
    chain.sealed("DisputeAccepted", 8, dispute_id=2)
    chain.sealed("LegacyDisputeCreated", 5, dispute_id=3)
    chain.sealed("DisputeRejected", 5, dispute_id=4)
    events_df = chain.dataset().disputes
    assert collect_sorted_rows(
        disputes.dispute_outcomes(events_df), "id", "status", "allocation_id", "poi"
    ) == [
        (word(1), "Undecided", address(7), word(8)),
        (word(2), "Accepted", None, word(9)),
        (word(2), "Drawn", None, word(9)),
    ]
    assert collect_sorted_rows(
        disputes.dispute_full_lifecycle(events_df),
        "dispute_id",
        "status",
        "seconds_open",
        "resolutions",
    ) == [
        (word(1), "Cancelled", 1, 1),
        (word(2), "Drawn", -1, 2),
        (word(3), "Undecided", None, 0),
    ]


def test_escrow_ledger_running_balances_and_thaw_outcomes(chain):
    movements = [
        ("Deposit", 50),
        ("Thaw", 20),
        ("EscrowCollected", 60),
        ("Thaw", 5),
        ("Withdraw", 5),
        ("Thaw", 1),
    ]
    for event, tokens in movements:
        chain.sealed(event, tx=171, payer=1, collector=2, receiver=3, tokens=tokens)
    events_df = chain.dataset().escrow
    assert collect_sorted_rows(escrow.escrow_ledger(events_df)) == [
        (
            f"{word(171)}-{index}",
            event,
            address(1),
            address(3),
            address(2),
            tokens,
            None,
            GENESIS_TIME + 1,
            1,
        )
        for index, (event, tokens) in enumerate(movements)
    ]
    balance_rows = collect_sorted_rows(
        escrow.escrow_running_balances(events_df), "log_index", "balance", "thawing"
    )
    assert balance_rows == [
        (0, 50, 0),
        (1, 50, 20),
        (2, -10, 20),
        (3, -10, 5),
        (4, -15, 0),
        (5, -15, 1),
    ]
    thaw_rows = collect_sorted_rows(
        escrow.escrow_thaw_outcomes(events_df),
        "log_index",
        "outcome",
        "withdrawn_tokens",
    )
    assert thaw_rows == [
        (1, "Replaced", None),
        (3, "Withdrawn", 5),
        (5, "Pending", None),
    ]


def test_close_and_reopen_in_same_block_starts_no_unserved_interval(chain):
    chain.sealed("Signalled", 10, signal=5)
    chain.sealed("AllocationCreated", 20, allocation_id=1)
    chain.sealed("AllocationClosed", 30, allocation_id=1)
    chain.sealed("AllocationCreated", 30, allocation_id=2)
    chain.sealed("AllocationClosed", 40, allocation_id=2)
    chain.sealed("Burned", 50, signal=5)
    chain.sealed("Signalled", 60, signal=2)
    dataset = chain.dataset()
    assert collect_sorted_rows(
        queue_history.unserved_spells(dataset.curation, dataset.allocations).drop(
            "deployment_id"
        )
    ) == [
        (10, 5, 20, "allocation"),
        (40, 5, 50, "burn"),
        (60, 2, None, None),
    ]


def test_address_balance_lookup_is_case_insensitive(chain):
    for sender, recipient, tokens in ((0, 0xAB, 10), (0xAB, 0xAB, 4), (0xAB, 2, 3)):
        chain.sealed(
            "Transfer", from_address=sender, to_address=recipient, tokens=tokens
        )
    transfers_df = chain.dataset().transfers
    assert balances.address_balances(transfers_df, address(0xAB).upper()).collect() == [
        (address(0xAB), 7, 3)
    ]
    assert balances.address_balances(transfers_df, address(9)).collect() == [
        (address(9), 0, 0)
    ]
    assert balances.top_balances(transfers_df, limit=1).collect() == [
        (address(0xAB), 1, 7)
    ]
    with pytest.raises(RefusedRequestError):
        balances.address_balances(transfers_df, "0xab")


def test_entity_lookup_searches_all_history_tables(spark, chain):
    chain.sealed("Deposit", 12)
    chain.sealed("Transfer", 12, from_address=1, to_address=2, tokens=3)
    history = chain.dataset().all_history()
    [row] = browse.entity_lookup(history, "000000000012-000001").collect()
    assert row.history_table == "token_transfers"
    assert (
        row.payload
        == f'{{"from_address":"{address(1)}","to_address":"{address(2)}","tokens":"3"}}'
    )

    ids_df = spark.createDataFrame(
        [("000000000012-000000",)] * 2 + [("000000000013-000000",)], "entity_id string"
    )
    assert collect_sorted_rows(
        browse.entity_lookup(history, ids_df), "history_table", "event_name"
    ) == [
        ("escrow_events", "Deposit"),
        ("none", None),
    ]
    for malformed_id in (
        "12-1",
        "000000000012-000001\n",
        "x00000000012-000001",
        f"{10**19}-000001",
    ):
        with pytest.raises(RefusedRequestError):
            browse.entity_lookup(history, malformed_id)


@pytest.mark.parametrize(("requests", "is_broadcast"), [(20, True), (600_000, False)])
def test_entity_lookup_uses_single_sort_merge_join_for_all_tables(
    spark, chain, requests, is_broadcast
):
    chain.sealed("Deposit", 12)
    chain.sealed("Transfer", 12, from_address=1, to_address=2, tokens=3)
    session = session_with(spark, NO_BROADCAST)
    ids_df = session.range(requests).selectExpr(
        "format_string('%012d-000001', id) AS entity_id"
    )
    result_df = browse.entity_lookup(
        Dataset(session, chain.dataset().folder).all_history(), ids_df
    )
    plan = physical_plan(result_df)
    assert plan.count("SortMergeJoin") == 1
    assert ("BroadcastExchange" in plan) == is_broadcast
    assert collect_sorted_rows(
        result_df.groupBy("history_table", "payload").count()
    ) == [
        ("none", None, requests - 1),
        (
            "token_transfers",
            f'{{"from_address":"{address(1)}","to_address":"{address(2)}","tokens":"3"}}',
            1,
        ),
    ]
