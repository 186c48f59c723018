"""Test reports against hand-computed results to catch logic errors they share with their reference SQL."""

from datetime import date

import pytest

from blockweir.reports import all_reports
from tests.support.chain import GENESIS_TIME, UNIT, address, word
from tests.support.compare import collect_sorted_rows

SECONDS_PER_DAY = 86_400
WINDOW_BLOCKS = 81_920


@pytest.fixture
def report(spark, chain):
    """Provide a function that runs a named report on the current chain state and returns its sorted rows."""
    return lambda name, *columns: collect_sorted_rows(
        all_reports()[name](spark, chain.dataset()), *columns
    )


def make_payment_id(tx: int) -> str:
    return f"{word(tx)}-0"


@pytest.fixture
def two_indexes(chain):
    """Populate both indexes; the peer is at block ``WINDOW_BLOCKS + 5`` and has mixed-case IDs and old row versions."""
    for tx, (block, tokens) in enumerate(
        [(1, 10), (2, 20), (3, 30), (WINDOW_BLOCKS - 1, 40), (WINDOW_BLOCKS + 6, 50)], 1
    ):
        chain.sealed("Deposit", block, tx=tx, tokens=tokens)
    for entity_id, block, tokens in [
        (make_payment_id(1).upper(), 1, "9"),
        (make_payment_id(1), 1, "10"),
        (make_payment_id(2), 2, None),
    ]:
        chain.peer(entity_id, "Deposit", block, tokens=tokens)
    chain.peer(make_payment_id(3), "Deposit", 3, tokens="31")
    chain.peer(make_payment_id(9), "Withdraw", WINDOW_BLOCKS + 5, tokens="7")
    chain.sealed("EscrowCollected", WINDOW_BLOCKS, tx=8, tokens=8)

    for allocation, epoch in ((1, 9), (2, 10), (3, 10), (4, 10)):
        chain.sealed(
            "AllocationCreated", 10, allocation_id=allocation, current_epoch=epoch
        )
    chain.sealed(
        "AllocationCreated", WINDOW_BLOCKS + 7, allocation_id=5, current_epoch=99
    )
    for allocation, block in ((1, WINDOW_BLOCKS + 8), (2, 20), (3, 20)):
        chain.sealed("AllocationClosed", block, allocation_id=allocation)
    for allocation, closed_block in (
        (1, WINDOW_BLOCKS + 8),
        (2, None),
        (3, None),
        (3, 21),
        (6, None),
    ):
        chain.peer(
            address(allocation),
            "Allocation",
            10,
            closed_block=closed_block,
            created_epoch=8,
        )


@pytest.mark.usefixtures("two_indexes")
def test_reconciliation_reports_detect_peer_index_differences(report):
    assert report("parity_report") == [
        ("active_allocations", WINDOW_BLOCKS + 5, 2, 3, -1, -1 / 3),
        ("collections", WINDOW_BLOCKS + 5, 1, 0, 1, None),
        ("deposits", WINDOW_BLOCKS + 5, 4, 3, 1, 1 / 3),
        ("max_epoch", WINDOW_BLOCKS + 5, 10, 8, 2, 0.25),
    ]
    assert report("reconcile_counts") == [
        ("Deposit", 0, 4, 3, 1, 1 / 3),
        ("EscrowCollected", WINDOW_BLOCKS, 1, 0, 1, None),
        ("Withdraw", WINDOW_BLOCKS, 0, 1, -1, -1.0),
    ]
    assert report("peer_payment_diff") == [
        ("Deposit", make_payment_id(2), "amount", "20", None),
        ("Deposit", make_payment_id(3), "amount", "30", "31"),
        ("Deposit", make_payment_id(4), "only_ours", "40", None),
        ("EscrowCollected", make_payment_id(8), "only_ours", "8", None),
        ("Withdraw", make_payment_id(9), "only_theirs", None, "7"),
    ]
    assert report("peer_allocation_diff") == [
        (address(2), "status", 20, None),
        (address(3), "closed_block", 20, 21),
        (address(4), "only_ours", None, None),
        (address(6), "only_theirs", None, None),
    ]


def test_uint256_values_are_aggregated_without_precision_loss(chain, report):
    for value in (9, 10**38 - 1, 10**38, 2**256 - 1, 2**256 - 1):
        chain.sealed("IndexingDisputeCreated", disputed_block=value)
        log = chain.logged("Approval", 2, tokens=value)
    chain.tables["raw_logs"].append(log)
    chain.logged("Approval", 3, tokens=1, header=False)
    audit = {row[:2]: row[2:] for row in report("overflow_audit")}
    assert audit["dispute_events", "disputed_block"] == (5, 3, str(2**256 - 1))
    assert (
        audit["token_transfers", "tokens"]
        == audit["dispute_events", "tokens_slash"]
        == (0, 0, None)
    )
    expected_total = 2**257 + 2 * 10**38 + 6
    assert report("exact_uint256_totals") == [
        ("token__approval", "value", 5, 3, "9", str(2**256 - 1), str(expected_total))
    ]


def test_invariant_audit_reports_each_violation(chain, report):
    chain.sealed("AllocationCreated", 1, allocation_id=1, tokens=10)
    chain.sealed("AllocationResized", 2, allocation_id=1, old_tokens=10, tokens=20)
    chain.sealed("AllocationResized", 3, allocation_id=1, old_tokens=10, tokens=30)
    chain.sealed("AllocationResized", 4, allocation_id=1, old_tokens=None, tokens=40)
    chain.sealed("AllocationCreated", 5, allocation_id=1)
    for block in (6, 7):
        chain.sealed("AllocationClosed", block, allocation_id=2)
    reward_split = {"tokens_indexer_rewards": 10**28, "tokens_delegation_rewards": 1}
    chain.sealed(
        "IndexingRewardsCollected",
        8,
        allocation_id=1,
        tokens_rewards=10**28 + 1,
        **reward_split,
    )
    chain.sealed(
        "IndexingRewardsCollected",
        9,
        allocation_id=1,
        tokens_rewards=10**28,
        **reward_split,
    )
    for block, event, signal in (
        (10, "Signalled", 5),
        (11, "Burned", 5),
        (12, "Burned", 1),
        (13, "Signalled", 9),
    ):
        chain.sealed(event, block, deployment_id=3, signal=signal)
    assert report("event_invariant_audit", "block_number", "rule", "subject") == [
        (3, "resize_break", address(1)),
        (5, "repeated_creation", address(1)),
        (6, "no_creation", address(2)),
        (7, "no_creation", address(2)),
        (7, "repeated_close", address(2)),
        (9, "reward_split", address(1)),
        (12, "overdrawn_burn", word(3)),
    ]


def test_epoch_reports_return_expected_rows(chain, report):
    # Epoch 9 runs from block 10 to 19, epoch 10 from 20 to 39, and epoch 12 from 40 to 41.
    for deployment, signal in ((1, 5), (2, 7)):
        chain.sealed("Signalled", 1, deployment_id=deployment, signal=signal)
    chain.sealed(
        "AllocationCreated",
        10,
        allocation_id=1,
        indexer=1,
        deployment_id=1,
        tokens=100,
        current_epoch=9,
    )
    chain.sealed("AllocationResized", 19, allocation_id=1, tokens=150)
    chain.sealed(
        "AllocationCreated",
        20,
        allocation_id=2,
        indexer=2,
        deployment_id=3,
        tokens=0,
        current_epoch=10,
    )
    chain.sealed("Burned", 20, deployment_id=2, signal=7)
    for deployment, indexer, tokens in ((2, 1, 1), (2, 2, 2), (1, 1, 3), (3, 1, 6)):
        reward = {
            "deployment_id": deployment,
            "indexer": indexer,
            "tokens_rewards": tokens,
        }
        chain.sealed(
            "IndexingRewardsCollected", 25, allocation_id=1, current_epoch=10, **reward
        )
    for block in (40, 41):
        chain.sealed(
            "IndexingRewardsCollected",
            block,
            allocation_id=7,
            deployment_id=1,
            current_epoch=12,
        )
    chain.sealed("AllocationClosed", 40, allocation_id=1)
    chain.sealed("AllocationClosed", 5, allocation_id=8)

    assert report("port_queue_by_epoch") == [
        (9, 19, 2, 2, 1, 1, "7"),
        (10, 39, 2, 1, 2, 0, "0"),
        (12, 41, 2, 1, 1, 1, "5"),
    ]
    assert report("indexer_epoch_stake") == [
        (9, address(1), 1, "150"),
        (10, address(1), 1, "150"),
        (10, address(2), 1, "0"),
        (12, address(2), 1, "0"),
    ]
    assert report("allocation_close_epochs") == [
        (5, 0, address(8), None, None, None),
        (40, 1, address(1), 10, 12, 2),
    ]
    assert report("deployment_epoch_leaders") == [
        (10, 1, word(3), "6", 1, 0.5),
        (10, 2, word(1), "3", 1, 0.25),
        (10, 3, word(2), "3", 2, 0.25),
        (12, 1, word(1), "0", 1, None),
    ]
    assert report("epoch_coverage") == [
        (9, 10, 9, 0, False),
        (10, 20, 14, 1, False),
        (12, 2, 0, 0, False),
    ]


def test_signal_and_size_history_use_log_index_order_within_block(chain, report):
    chain.sealed("AllocationCreated", 1, allocation_id=1, tokens=10)
    chain.sealed("Burned", 2, signal=3)
    chain.sealed("AllocationCreated", 2, allocation_id=2, tokens=5)
    chain.sealed("Signalled", 2, signal=100)
    for event, tokens in (
        ("AllocationResized", 20),
        ("AllocationClosed", 20),
        ("AllocationResized", 30),
    ):
        chain.sealed(event, 3, allocation_id=1, tokens=tokens)
    assert report("signal_at_allocation") == [
        (1, 0, address(1), word(0), "0", None),
        (2, 1, address(2), word(0), "-3", 2),
    ]
    assert report("allocation_size_history") == [
        (address(1), 1, "10", 1, 3, "AllocationResized"),
        (address(1), 2, "20", 3, 3, "AllocationClosed"),
        (address(1), 3, "30", 3, None, None),
        (address(2), 1, "5", 2, None, None),
    ]


def test_allocation_is_stale_only_after_more_than_28_days(chain, report):
    for allocation, deployment, time in (
        (1, 1, 2 * SECONDS_PER_DAY),
        (2, 1, 2 * SECONDS_PER_DAY - 1),
        (3, 2, 0),
        (4, 2, 0),
        (5, 3, 0),
    ):
        chain.sealed(
            "AllocationCreated",
            time=time,
            allocation_id=allocation,
            deployment_id=deployment,
        )
    chain.sealed("AllocationResized", time=30 * SECONDS_PER_DAY, allocation_id=3)
    chain.sealed("AllocationClosed", allocation_id=4)
    chain.sealed("IndexingRewardsCollected", time=3 * SECONDS_PER_DAY, allocation_id=5)
    assert report(
        "stale_allocations",
        "allocation_id",
        "last_active",
        "idle_days",
        "deployment_all_stale",
    ) == [
        (address(2), GENESIS_TIME + 2 * SECONDS_PER_DAY - 1, 28, False),
        (address(3), GENESIS_TIME, 30, True),
    ]


def test_indexer_scorecard_and_sole_indexer_exposure(chain, report):
    for allocation, (indexer, deployment) in enumerate(
        [(1, 1), (1, 1), (1, 2), (2, 2), (1, 3), (2, 3), (1, 4)]
    ):
        chain.sealed(
            "AllocationCreated",
            allocation_id=allocation,
            indexer=indexer,
            deployment_id=deployment,
        )
    chain.sealed("AllocationClosed", allocation_id=3, indexer=1)
    for deployment in (1, 2, 3):
        chain.sealed("Signalled", deployment_id=deployment, signal=6)
    for _ in range(2):
        chain.sealed(
            "IndexingRewardsCollected",
            indexer=1,
            tokens_rewards=10,
            tokens_delegation_rewards=4,
        )
        chain.sealed("DisputeAccepted", dispute_id=1, indexer=2)
    chain.sealed("QueryFeesCollected", service_provider=3, tokens_collected=9)
    assert report("indexer_scorecard") == [
        (address(1), 5, 5, 4, "20", "8", "0", 0),
        (address(2), 2, 1, 1, "0", "0", "0", 1),
        (address(3), 0, 0, 0, "0", "0", "9", 0),
    ]
    assert report("sole_indexer_exposure") == [(address(1), 2, "12", word(1))]


def test_curator_positions_queue_concentration_and_signal_shapes(chain, report):
    for deployment in (1, 2, 3):
        chain.sealed(
            "Signalled",
            deployment,
            curator=1,
            deployment_id=deployment,
            tokens=9,
            signal=4,
            curation_tax=1,
        )
    chain.sealed(
        "Signalled",
        4,
        curator=2,
        deployment_id=1,
        tokens=9,
        signal=4,
        curation_tax=None,
    )
    chain.sealed("Burned", 5, curator=3, deployment_id=1, tokens=2, signal=1)
    chain.sealed("Burned", 6, curator=1, deployment_id=3, tokens=11, signal=4)
    assert report("curator_positions") == [
        (address(1), word(1), "4", "9", "0", "1", "holding", 1, 1),
        (address(1), word(2), "4", "9", "0", "1", "holding", 2, 2),
        (address(1), word(3), "0", "9", "11", "1", "exited", 3, 6),
        (address(2), word(1), "4", "9", "0", "0", "holding", 4, 4),
        (address(3), word(1), "-1", "0", "2", "0", "overdrawn", 5, 5),
    ]
    assert report("queue_curator_concentration") == [
        (word(1), 2, address(1), "4", 0.5, 2),
        (word(2), 1, address(1), "4", 1.0, 2),
    ]
    assert report("programmatic_signal_shapes") == [("9", "4", 4, 3, 2, 2, 1, 4)]


def test_queue_threshold_curve_uses_exclusive_thresholds(chain, report):
    for curator, deployment, units in ((1, 1, 10), (1, 2, 20), (2, 2, 10)):
        chain.sealed(
            "Signalled", curator=curator, deployment_id=deployment, signal=units * UNIT
        )
    assert report("queue_threshold_curve")[:4] == [
        (0, 2, 1, 1.0),
        (1, 2, 1, 1.0),
        (10, 1, 0, 0.75),
        (100, 0, 0, 0.0),
    ]


def test_equal_payments_match_one_to_one(chain, report):
    for tokens in (5, 5):
        chain.sealed(
            "QueryFeesCollected", tx=1, service_provider=2, tokens_collected=tokens
        )
    for tokens in (6, 5):
        chain.sealed("EscrowCollected", tx=1, receiver=2, tokens=tokens)
    assert report(
        "fee_escrow_match", "amount", "fee_log_index", "escrow_log_index", "status"
    ) == [
        ("5", 0, 3, "matched"),
        ("5", 1, None, "fee_only"),
        ("6", None, 2, "escrow_only"),
    ]


def test_daily_balances_roll_over_at_utc_midnight(chain, report):
    midnight = -GENESIS_TIME % SECONDS_PER_DAY
    for seconds, sender, receiver, tokens in (
        (-1, 0, 1, 10),
        (0, 1, 1, 4),
        (2 * SECONDS_PER_DAY, 1, 2, 15),
    ):
        chain.sealed(
            "Transfer",
            time=midnight + seconds,
            from_address=sender,
            to_address=receiver,
            tokens=tokens,
        )
    assert report("daily_token_balances") == [
        (address(1), date(2023, 11, 14), "10", "0", "10"),
        (address(1), date(2023, 11, 15), "4", "4", "10"),
        (address(1), date(2023, 11, 17), "0", "15", "-5"),
        (address(2), date(2023, 11, 17), "15", "0", "15"),
    ]


def test_disputed_proofs_and_unclosed_entities(chain, report):
    for dispute, poi in ((1, 7), (2, None), (2, 8)):
        chain.sealed(
            "IndexingDisputeCreated", 5, dispute_id=dispute, allocation_id=1, poi=poi
        )
    for block, allocation in ((3, 1), (9, 1), (2, 2)):
        chain.sealed(
            "IndexingRewardsCollected",
            block,
            allocation_id=allocation,
            poi=7,
            tokens_rewards=10,
        )
    chain.sealed("DisputeCancelled", 1, dispute_id=1)
    chain.sealed("AllocationCreated", 6, allocation_id=1)
    chain.sealed("AllocationClosed", 7, allocation_id=2)
    columns = (
        "log_index",
        "claims",
        "rewards_at_stake",
        "first_claim_block",
        "proof_allocations",
    )
    assert report("disputed_proofs", *columns) == [
        (0, 2, "20", 3, 2),
        (1, 0, "0", None, 0),
        (2, 0, "0", None, 0),
    ]
    assert report("unclosed_entities", "entity", "id") == [
        ("allocation", address(1)),
        *[("dispute", word(2))] * 2,
    ]


def test_refetch_plan_covers_each_corruption_type(chain, report):
    # Inject a different kind of malformed topics value into each of the first four block windows.
    for window, topics in enumerate([None, [], [None], ["0xnot-a-topic"]]):
        chain.logged("Signalled", window * WINDOW_BLOCKS)["topics"] = topics
    malformed_log = chain.logged("Signalled", 4 * WINDOW_BLOCKS + 1, header=False)
    malformed_log["data"] = "0x12"
    chain.tables["raw_logs"].append(malformed_log)
    chain.logged("Signalled", 4 * WINDOW_BLOCKS + 9, header=False)

    chain.logged("Signalled", 5 * WINDOW_BLOCKS)["block_hash"] = word(666)
    chain.logged("Collected", 5 * WINDOW_BLOCKS)
    chain.logged("Signalled", 5 * WINDOW_BLOCKS + 1, header=False).update(
        address=address(0xDEAD), topics=None
    )
    assert report("refetch_plan") == [
        *(
            (
                window * WINDOW_BLOCKS,
                window * WINDOW_BLOCKS,
                window * WINDOW_BLOCKS,
                1,
                0,
            )
            for window in range(4)
        ),
        (4 * WINDOW_BLOCKS, 4 * WINDOW_BLOCKS + 1, 4 * WINDOW_BLOCKS + 9, 1, 2),
    ]
