"""Test applying a contract ABI upgrade to an existing event store."""

from dataclasses import replace

import pytest

from blockweir.errors import ConfigurationError
from blockweir.ingest.event_store import EventStore
from blockweir.sources.blocks import BlockRange
from blockweir.sources.catalog import Parameter
from tests.support.chain import word
from tests.support.compare import collect_sorted_rows


def test_logs_are_decoded_with_abi_active_at_their_block(spark, chain, tmp_path):
    for block in (9, 10):
        for event in ("Deposit", "Thaw", "Withdraw", "CancelThaw"):
            chain.logged(event, block, tokens=block)
    dataset = chain.dataset()

    def open_store() -> EventStore:
        old_tables = ["escrow__deposit", "escrow__thaw", "escrow__withdraw"]
        return EventStore(
            spark, str(tmp_path / "store"), dataset.catalog.only(old_tables)
        )

    events = {
        event.name: event for event in dataset.catalog.versions("escrow")[0].declared
    }
    new_params = (
        *events["Withdraw"].parameters[:3],
        Parameter("receipt", "bytes32", False),
    )
    new_events = [
        events["Deposit"],
        events["CancelThaw"],
        replace(events["Withdraw"], parameters=new_params),
    ]
    upgrade_args = "escrow", new_events, [event.name for event in new_events]
    expected_changes = {
        "escrow__deposit": "kept",
        "escrow__thaw": "removed",
        "escrow__cancel_thaw": "added",
        "escrow__withdraw": "removed",
        "escrow__withdraw_from_10": "changed",
    }

    open_store().backfill(dataset.logs, dataset.headers, BlockRange(last=9))
    event_files = set((tmp_path / "store/events").rglob("*"))
    assert open_store().upgrade(*upgrade_args, block=10) == expected_changes
    assert set((tmp_path / "store/events").rglob("*")) == event_files
    assert [open_store().table(name).count() for name in expected_changes] == [
        1,
        1,
        0,
        1,
        0,
    ]
    files_before = set(tmp_path.rglob("*"))
    assert open_store().upgrade(*upgrade_args, block=10) == expected_changes
    assert set(tmp_path.rglob("*")) == files_before

    for block_range in (BlockRange(first=10), BlockRange()):
        store = open_store()
        store.backfill(dataset.logs, dataset.headers, block_range)
        assert collect_sorted_rows(
            store.events().selectExpr("table_name", "values[3]")
        ) == [
            ("escrow__cancel_thaw", "10"),
            ("escrow__deposit", "10"),
            ("escrow__deposit", "9"),
            ("escrow__thaw", "9"),
            ("escrow__withdraw", "9"),
            ("escrow__withdraw_from_10", word(10)),
        ]
    for block in (5, 10):
        with pytest.raises(ConfigurationError):
            open_store().upgrade("escrow", new_events[:1], ["Deposit"], block)
