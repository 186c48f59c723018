"""Tests for batch ingestion jobs: stored output, idempotency and failure recovery."""

from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence

from blockweir.errors import ConfigurationError
from blockweir.ingest.allocation_store import AllocationStore
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.history_store import HistoryStore
from blockweir.ingest.live import LiveDataset
from blockweir.ingest.load_report import LoadReport
from blockweir.ingest.reorg import UnfinalisedTip, with_remined_block
from blockweir.ingest.windowed_backfill import WindowedBackfill
from blockweir.reports.index import index_status, recent_rows
from blockweir.reports.queue import port_queue_from_logs
from blockweir.sources.blocks import BlockRange
from blockweir.sources.dataset import Dataset
from blockweir.sources.schemas import CURATION, ESCROW, FEES, TRANSFERS
from blockweir.sources.stored import open_table
from tests.support.chain import GENESIS_TIME, UNIT, address, word
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.sessions import physical_plan, session_with


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


def make_small_store(dataset, folder) -> EventStore:
    return EventStore(
        dataset.spark,
        folder,
        dataset.catalog.only(["token__transfer", "escrow__deposit"]),
    )


def stored_blocks(store) -> list[int]:
    return [block for (block,) in collect_sorted_rows(store.events(), "block_number")]


def test_backfill_writes_typed_event_tables_and_quarantines_invalid_logs(
    spark, chain, folder
):
    chain.logged("EscrowCollected", 7, payment_type=2, payer=1, tokens=2**256 - 1)
    chain.logged("EscrowCollected", 8, payment_type=2**200)
    malformed_log = chain.logged("Deposit", 9)
    malformed_log["data"] = "0xNotHex"
    chain.logged("Collected", 9)
    dataset = chain.dataset()
    store = EventStore(spark, folder, dataset.catalog)
    overflows = {
        "escrow__escrow_collected.tokens": 1,
        "escrow__escrow_collected.paymentType": 1,
    }
    assert store.backfill(dataset.logs, dataset.headers) == LoadReport(
        2, {"bad_data": 1}, overflows
    )

    escrow_collected_df = store.table("escrow__escrow_collected")
    assert collect_sorted_rows(
        escrow_collected_df,
        "block_timestamp",
        "payment_type",
        "payment_type_overflow",
        "payer",
        "tokens",
    ) == [
        (GENESIS_TIME + 7, 2, None, address(1), str(2**256 - 1)),
        (GENESIS_TIME + 8, None, str(2**200), address(0), "0"),
    ]
    assert collect_sorted_rows(store.quarantine(), "reason", "topics", "data") == [
        ("bad_data", malformed_log["topics"], "0xNotHex")
    ]
    assert (
        store.table("epochs__epoch_run")
        .select("block_number", "epoch", "caller")
        .collect()
        == []
    )


def test_backfill_runs_single_action_and_table_read_prunes_partitions(
    spark, chain, folder, monkeypatch
):
    for event in ("Transfer", "Deposit", "Signalled"):
        chain.logged(event, 1, tokens=5)
    chain.logged("Deposit", 2, header=False)
    dataset = Dataset(
        session_with(spark, {"spark.sql.adaptive.enabled": "false"}),
        chain.dataset().folder,
    )
    store = EventStore(dataset.spark, folder, dataset.catalog)
    feed = dataset.feed
    actions = []

    def spy_on(cls, name):
        action = getattr(cls, name)
        monkeypatch.setattr(
            cls,
            name,
            lambda *args, **kwargs: actions.append(name) or action(*args, **kwargs),
        )

    for name in ("parquet", "save"):
        spy_on(DataFrameWriter, name)
    for name in ("collect", "count", "isEmpty"):
        spy_on(type(feed.logs), name)
    assert store.backfill(feed.logs, feed.headers) == LoadReport(
        3, {"no_header": 1}, {}
    )
    assert actions == ["parquet"]

    deposits_df = store.table("escrow__deposit").select("tokens")
    assert deposits_df.collect() == [
        ("5",)
    ] and "ReadSchema: struct<tokens:string>" in physical_plan(deposits_df)
    scan = deposits_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_ml_model_runs_in_same_session_after_backfill(spark, chain, folder):
    dataset = chain.dataset()
    assert make_small_store(dataset, folder).backfill(
        dataset.logs, dataset.headers
    ) == LoadReport(0, {}, {})
    training_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert collect_sorted_rows(
        LogisticRegression(maxIter=3).fit(training_df).transform(training_df),
        "prediction",
    ) == [(0,), (1,)]


def test_backfill_rerun_overwrites_only_its_block_range(chain, folder):
    for block in (1, 5, 9):
        chain.logged("Transfer", block)
    chain.logged("Deposit", 4)
    late_header_log = chain.logged("Transfer", 6, header=False)
    dataset = chain.dataset()
    store = make_small_store(dataset, folder)
    store.backfill(dataset.logs, dataset.headers)
    store.backfill(dataset.logs, dataset.headers)
    assert (stored_blocks(store), store.quarantine().count()) == ([1, 4, 5, 9], 1)

    chain.tables["raw_logs"] = [late_header_log]
    chain.header(6)
    chain.logged("Transfer", 20)
    refetched = chain.dataset()
    store.backfill(refetched.logs, refetched.headers, BlockRange(2, 8))
    assert (stored_blocks(store), store.quarantine().count()) == ([1, 6, 9], 0)


@pytest.mark.parametrize("stop", ["store/events", "backfill_progress"])
def test_windowed_backfill_skips_completed_windows_and_retries_partial_writes(
    chain, folder, stop
):
    for block in (5, 15, 35):
        chain.logged("Transfer", block)
        chain.logged("Deposit", block)
    chain.logged("Deposit", 16, header=False)
    chain.logged("Collected", 45)
    dataset = chain.dataset()
    store = make_small_store(dataset, folder)
    backfill = WindowedBackfill(store, dataset.logs, dataset.headers, window_blocks=10)
    backfill.run(max_windows=1)
    first_window_files = store.events(blocks=BlockRange(0, 9)).inputFiles()
    with stopped_at(stop):
        backfill.run(windows_per_step=1)
    assert collect_sorted_rows(backfill.pending()) == [(10,), (30,), (40,)]

    backfill.run(windows_per_step=2)
    assert collect_sorted_rows(backfill.summary()) == [
        (0, 2, 2, 0, 0),
        (10, 3, 2, 1, 0),
        (30, 2, 2, 0, 0),
        (40, 1, 0, 0, 1),
    ]
    assert sorted(store.events(blocks=BlockRange(0, 9)).inputFiles()) == sorted(
        first_window_files
    )
    assert collect_sorted_rows(backfill.pending()) == []

    chain.logged("Transfer", 31)
    assert collect_sorted_rows(
        WindowedBackfill(
            store, chain.dataset().logs, dataset.headers, window_blocks=10
        ).pending()
    ) == [(30,)]


def test_windowed_backfill_plans_over_a_million_windows_without_collecting_them(
    spark, chain, folder, monkeypatch
):
    chain.logged("Transfer", 0)
    dataset = chain.dataset()
    block_number_col = explode(
        sequence(lit(0), lit(1_100_000 * 320 - 1), lit(320).cast("long"))
    )
    logs_df = dataset.logs.withColumn("block_number", block_number_col)
    backfill = WindowedBackfill(
        make_small_store(dataset, folder), logs_df, dataset.headers, window_blocks=320
    )
    original_collect = type(dataset.logs).collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) <= 1
        return rows

    monkeypatch.setattr(type(dataset.logs), "collect", collect_with_size_check)
    backfill.run(max_windows=40_000)
    assert backfill.pending().agg(count("*"), F.min("window_start")).first() == (
        1_060_000,
        40_000 * 320,
    )


def test_extend_allowlist_persists_and_leaves_other_tables_unchanged(chain, folder):
    chain.logged("Transfer", 1)
    chain.logged("Transfer", 2, header=False)
    chain.logged("Collected", 3, deployment_id=4, tokens=5)
    dataset = chain.dataset()
    store = make_small_store(dataset, folder)
    store.backfill(dataset.logs, dataset.headers)
    transfer_files = set(Path(folder).rglob("*token__transfer/**/*.parquet"))
    for _ in range(2):
        added_events_df = store.extend_allowlist(
            dataset.logs, dataset.headers, "curation", "Collected"
        )
        assert collect_sorted_rows(added_events_df, "deployment_id", "tokens") == [
            (word(4), "5")
        ]
    assert set(Path(folder).rglob("*token__transfer/**/*.parquet")) == transfer_files
    assert (len(transfer_files), store.quarantine().count()) == (1, 1)
    assert stored_blocks(make_small_store(dataset, folder)) == [1, 3]
    for unknown_event in (("curation", "Minted"), ("staking", "Collected")):
        with pytest.raises(ConfigurationError):
            store.extend_allowlist(dataset.logs, dataset.headers, *unknown_event)


def test_retry_quarantine_ingests_valid_logs_once_headers_arrive(chain, folder):
    logs = [chain.logged("Transfer", block, header=False) for block in (1, 2, 3, 4)]
    logs[1]["block_hash"] = word(666)
    logs[2]["data"] = None
    dataset = chain.dataset()
    store = make_small_store(dataset, folder)
    store.backfill(dataset.logs, dataset.headers)
    for block in (1, 2, 3):
        chain.header(block)
    for _ in range(2):
        store.retry_quarantine(chain.dataset().headers)
        assert stored_blocks(store) == [1]
        reasons = collect_sorted_rows(store.quarantine(), "block_number", "reason")
        assert reasons == [(2, "orphaned"), (3, "bad_data"), (4, "no_header")]


@pytest.fixture
def overlapping(chain):
    """Dataset with transfers sealed through block 10 (block 8 missing) and no sealed curation events."""
    sealed_transfer = chain.sealed("Transfer", 10, tokens=1)
    chain.logged("Transfer", 10, tokens=999)["log_index"] = sealed_transfer["log_index"]
    chain.logged("Transfer", 8, tokens=2)
    for tokens in (3, 4):
        chain.logged("Transfer", 11, tokens=tokens)
    chain.logged("Transfer", 30, tokens=5)
    chain.logged("Signalled", 3, tokens=6)
    chain.logged("EscrowCollected", 4, payment_type=1)
    return chain.dataset()


def test_seal_is_resumable_and_idempotent(spark, overlapping, folder):
    store = HistoryStore(spark, folder)
    store.import_history({TRANSFERS: overlapping.transfers})
    with stopped_at("curation_events"):
        store.seal(overlapping.feed, through_block=20)
    assert [store.sealed_blocks()[table] for table in (TRANSFERS, CURATION)] == [11, -1]
    for _ in range(2):
        store.import_history({TRANSFERS: overlapping.transfers})
        store.seal(overlapping.feed)

    transfers_df = store.tables[TRANSFERS].read()
    assert transfers_df.schema == overlapping.transfers.schema
    assert collect_sorted_rows(transfers_df, "block_number", "tokens") == [
        (10, "1"),
        (11, "3"),
        (11, "4"),
        (30, "5"),
    ]
    assert transfers_df.select("seq").distinct().count() == 4
    assert collect_sorted_rows(store.tables[ESCROW].read(), "payment_type") == [(1,)]
    assert [store.sealed_blocks()[table] for table in (TRANSFERS, CURATION, FEES)] == [
        30,
        3,
        -1,
    ]


def test_import_history_after_seal_raises(spark, overlapping, folder):
    store = HistoryStore(spark, folder)
    store.seal(overlapping.feed)
    with pytest.raises(ConfigurationError, match="import comes first"):
        store.import_history({TRANSFERS: overlapping.transfers})


@pytest.mark.parametrize("option", ["history_store", "event_store"])
def test_reading_missing_store_raises(spark, overlapping, folder, option):
    with pytest.raises(ConfigurationError, match="no table"):
        LiveDataset(spark, overlapping.folder, **{option: folder}).history(TRANSFERS)


def test_repair_inserts_only_missing_rows_within_sealed_blocks(
    spark, overlapping, folder
):
    store = HistoryStore(spark, folder)
    store.import_history({TRANSFERS: overlapping.transfers})
    assert collect_sorted_rows(
        store.repair(overlapping.feed), "history_table", "block_number"
    ) == [("token_transfers", 8)]
    assert store.repair(overlapping.feed).collect() == []
    assert collect_sorted_rows(store.tables[TRANSFERS].read(), "seq", "tokens") == [
        (0, "1"),
        (1, "2"),
    ]
    assert store.sealed_blocks()[TRANSFERS] == 10


def test_live_table_has_same_events_from_raw_logs_and_stores(
    spark, overlapping, folder
):
    history_store = HistoryStore(spark, folder)
    history_store.import_history({TRANSFERS: overlapping.transfers})
    history_store.seal(overlapping.feed, through_block=20)
    make_small_store(overlapping, folder).backfill(
        overlapping.logs, overlapping.headers
    )

    from_logs_df = LiveDataset(spark, overlapping.folder).transfers
    from_stores_df = LiveDataset(
        spark, overlapping.folder, history_store=folder, event_store=folder
    ).transfers
    assert collect_sorted_rows(from_logs_df, "tokens", "tier") == [
        ("1", "sealed"),
        ("3", "hot"),
        ("4", "hot"),
        ("5", "hot"),
    ]
    assert collect_sorted_rows(from_stores_df, "tokens", "tier") == [
        ("1", "sealed"),
        ("3", "sealed"),
        ("4", "sealed"),
        ("5", "hot"),
    ]


def test_live_index_status_includes_event_types_that_are_never_sealed(spark, chain):
    chain.sealed("Transfer", 1)
    chain.logged("Transfer", 2)
    chain.logged("Approval", 1)
    status_df = index_status(spark, LiveDataset(spark, chain.dataset().folder)).filter(
        "n_rows > 0"
    )
    assert collect_sorted_rows(status_df) == [
        ("token__approval", 1, 1, 1),
        ("token__transfer", 2, 1, 2),
    ]


def test_rollback_deletes_only_orphaned_events_and_is_idempotent(spark, chain, folder):
    orphaned_log = chain.logged("Transfer", 5, tx=77)
    orphaned_log["block_hash"] = word(666)
    canonical_log = chain.logged("Transfer", 5)
    canonical_log["log_index"] = orphaned_log["log_index"]
    chain.logged("Collected", 6, tx=77)
    headerless_log = chain.logged("Transfer", 7, header=False)
    dataset = chain.dataset()
    tip = UnfinalisedTip(spark, folder)
    for _ in range(2):
        tip.add_new(dataset.logs, dataset.catalog)

    deleted_df = with_remined_block(
        tip.roll_back(dataset.headers), dataset.logs, dataset.headers
    )
    assert collect_sorted_rows(
        deleted_df, "block_hash", "canonical_hash", "remined_block"
    ) == [(word(666), canonical_log["block_hash"], 6)]
    remaining_rows = collect_sorted_rows(tip.table.read(), "block_number", "block_hash")
    assert remaining_rows == [
        (5, canonical_log["block_hash"]),
        (7, headerless_log["block_hash"]),
    ]
    assert tip.roll_back(dataset.headers).collect() == []


def test_merge_deduplicates_fees_across_overlapping_and_late_batches(
    spark, chain, folder
):
    chain.sealed("AllocationCreated", 1, allocation_id=1, tokens=100)
    chain.sealed("AllocationCreated", 50, allocation_id=3, tokens=300)
    chain.sealed("QueryFeesCollected", 2, allocation_id=1, tokens_collected=1)
    chain.sealed("QueryFeesCollected", 3, allocation_id=2, tokens_collected=2)
    chain.logged("QueryFeesCollected", 3, allocation_id=1, tokens_collected=1000)
    chain.logged("QueryFeesCollected", 20, allocation_id=1, tokens_collected=4)
    chain.logged("QueryFeesCollected", 60, allocation_id=1, tokens_collected=8)
    chain.logged("AllocationClosed", 61, allocation_id=1)
    chain.logged("AllocationCreated", 62, allocation_id=2, tokens=200)
    dataset = chain.dataset()
    store = AllocationStore(spark, folder)
    store.build(dataset.allocations, dataset.rewards, dataset.fees)
    store.merge(dataset.feed.within(BlockRange(60, 61)))
    with stopped_at("allocation_states"):
        store.merge(dataset.feed)
    for _ in range(2):
        store.merge(dataset.feed)
        assert collect_sorted_rows(
            store.read(),
            "allocated_tokens",
            "status",
            "query_fees_collected",
            "updated_block",
        ) == [
            (100, "Closed", 13, 61),
            (200, "Active", 2, 62),
            (300, "Active", 0, 50),
        ]


def test_merge_decodes_only_block_ranges_with_new_data(spark, chain, folder):
    chain.sealed("AllocationCreated", 1)
    merged_log = chain.logged("QueryFeesCollected", 5, tokens_collected=1)
    chain.logged("QueryFeesCollected", 400_000_000, tokens_collected=2, header=False)
    dataset = chain.dataset()
    store = AllocationStore(spark, folder)
    store.build(dataset.allocations, dataset.rewards, dataset.fees)
    assert [len(store.merge(dataset.feed)) for _ in range(2)] == [2, 0]
    chain.header(400_000_000)
    (decoded_range,) = store.merge(chain.dataset().feed)
    assert decoded_range.first > merged_log["block_number"]
    assert collect_sorted_rows(store.read(), "query_fees_collected") == [(3,)]


def test_recent_rows_skips_any_number_of_rejected_logs(spark, chain):
    chain.sealed("Deposit", 1)
    chain.logged("Deposit", 2)
    for block in range(3, 60):
        chain.logged("Deposit", block, header=False)
    assert collect_sorted_rows(
        recent_rows(spark, chain.dataset(), "escrow__deposit", limit=2),
        "recency",
        "block_number",
    ) == [
        (1, 2),
        (2, 1),
    ]


def test_live_queue_applies_threshold_and_quarantines_only_relevant_logs(
    spark, chain, folder
):
    for deployment in (1, 2, 3):
        chain.sealed(
            "Signalled", 1, deployment_id=deployment, signal=deployment * 10 * UNIT
        )
        chain.sealed(
            "AllocationCreated", 1, allocation_id=deployment, deployment_id=deployment
        )
        chain.logged(
            "AllocationClosed",
            1 + deployment,
            allocation_id=deployment,
            header=deployment != 3,
        )
    chain.logged("Transfer", 9, header=False)
    queue_df = port_queue_from_logs(
        spark, chain.dataset(), threshold=10, quarantine_path=folder
    )
    assert collect_sorted_rows(queue_df, "deployment_id", "net_signal") == [
        (word(2), 20)
    ]
    assert collect_sorted_rows(
        open_table(spark, folder).read(), "block_number", "reason"
    ) == [(4, "no_header")]
