"""Test streaming raw logs into event tables and live views with replays, late headers and restarts."""

import pytest

from blockweir.adhoc.views import BUILT_IN_VIEWS
from blockweir.errors import RefusedRequestError
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.live import LiveDataset
from blockweir.ingest.load_report import LoadReport
from blockweir.plans.browse import view_listing
from blockweir.reports.sql import get_sql
from blockweir.sources.event_tables import event_listing
from blockweir.streaming.ingest import LOAD_METRICS_NAME, stream_logs
from blockweir.streaming.live import (
    MAIN_VIEWS,
    stream_logs_to_queue,
    stream_logs_to_views,
    read_view,
)
from blockweir.streaming.runtime import StreamingJob
from tests.support.chain import UNIT, word
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.failures import stopped_at, roll_back_last_log_entry
from tests.support.inbox import StreamSourceSimulator
from tests.support.sessions import session_with
from tests.support.unruly import populate_fuzzed_chain


@pytest.fixture(scope="module")
def spark(spark):
    return session_with(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


def test_ingest_is_exactly_once_across_backfill_restarts_and_full_replay(
    spark, chain, tmp_path, folder
):
    source = StreamSourceSimulator(
        spark, populate_fuzzed_chain(chain, seed=2), tmp_path / "inbox", ["raw_logs"]
    )
    source.deliver(0.4)
    store = EventStore(spark, str(tmp_path / "store"), source.data.catalog)
    store.backfill(
        source.data.logs.filter("block_number < 300000"), source.data.headers
    )

    def run_job():
        return stream_logs(
            *source.streams(), source.data, store, StreamingJob(str(folder))
        ).caught_up()

    commits_dir = folder / "checkpoints/append/commits"
    for log_dirs in (
        [commits_dir, tmp_path / "store/streamed_events/_spark_metadata"],
        [commits_dir],
    ):
        run_job()
        roll_back_last_log_entry(*log_dirs)
    source.deliver(1)
    source.send("raw_logs", chain.tables["raw_logs"])
    data_dir = chain.dataset().folder
    assert_matches_sql(
        event_listing(run_job()), data_dir, get_sql("backfill_event_tables")
    )
    assert_matches_sql(
        store.quarantine().drop("address", "topics", "data"),
        data_dir,
        get_sql("log_rejects"),
    )


def test_micro_batch_deduplicates_using_state_and_reports_load_metrics(
    spark, chain, tmp_path, folder, capsys
):
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", ["raw_logs"])
    valid, overflow, malformed = (
        chain.logged("Approval", 1, tokens=tokens, header=False)
        for tokens in (5, 2**256 - 1, 6)
    )
    source.send_header(1)
    store = EventStore(
        spark, str(tmp_path / "store"), source.data.catalog.only(["token__approval"])
    )
    for logs in ([valid], [valid, overflow, malformed | {"data": "0xNotHex"}]):
        files_before = set(tmp_path.rglob("store/**/*.parquet"))
        source.send("raw_logs", logs)
        view = stream_logs(
            *source.streams(), source.data, store, StreamingJob(str(folder))
        )
        view.caught_up()

    (query,) = view.job.queries
    report = LoadReport.of(
        query.lastProgress.observedMetrics[LOAD_METRICS_NAME].asDict()
    )
    assert report == LoadReport(1, {"bad_data": 1}, {"token__approval.value": 1})
    assert [
        (op.operatorName, op.numRowsTotal) for op in query.lastProgress.stateOperators
    ] == [("dedupe", 3)]
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "block_headers" in plan and store.folder not in plan and "Watermark" not in plan
    )
    assert files_before < set(tmp_path.rglob("store/**/*.parquet"))
    assert collect_sorted_rows(store.table("token__approval"), "tokens") == [
        (str(2**256 - 1),),
        ("5",),
    ]


def test_log_with_late_header_is_stored_in_later_batch(spark, chain, tmp_path, folder):
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", ["raw_logs"])
    store = EventStore(
        spark,
        str(tmp_path / "store"),
        chain.dataset().catalog.only(["token__transfer"]),
    )

    def ingest_logs(*logs):
        source.send("raw_logs", list(logs))
        view = stream_logs(
            *source.streams(), chain.dataset(), store, StreamingJob(str(folder))
        )
        return collect_sorted_rows(
            view.caught_up(), "block_number"
        ), collect_sorted_rows(store.quarantine(), "reason")

    early_logs = [
        chain.logged("Transfer", block, header=False) for block in (1, 3, 4, 5)
    ]
    early_logs[2]["block_hash"] = word(666)
    assert ingest_logs(*early_logs) == ([], [("no_header",)] * 4)
    chain.header(5)
    store.retry_quarantine(chain.dataset().headers)
    assert (
        collect_sorted_rows(store.events(), "block_number") == [(5,)]
        and store.quarantine().count() == 3
    )
    for block in (1, 3, 4):
        chain.header(block)
    assert ingest_logs(chain.logged("Transfer", 2), *early_logs[1:]) == (
        [(1,), (2,), (3,), (5,)],
        [("orphaned",)],
    )


def test_running_job_releases_quarantined_log_on_new_header_without_new_logs(
    spark, chain, tmp_path, folder
):
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", ["raw_logs"])
    store = EventStore(
        spark, str(tmp_path / "store"), source.data.catalog.only(["token__transfer"])
    )
    with StreamingJob(str(folder), "100 milliseconds") as job:
        view = stream_logs(*source.streams(), source.data, store, job)
        source.send("raw_logs", [chain.logged("Transfer", 1, header=False)])
        job.catch_up()
        assert (view.read().count(), store.quarantine().count()) == (0, 1)
        for block in (1, 2):
            source.send_header(block)
            job.catch_up()
        assert (view.read().count(), store.quarantine().count()) == (1, 0)
        source.send("raw_logs", [chain.logged("Transfer", 2, header=False)])
        job.catch_up()
    sink_rows = collect_sorted_rows(
        spark.read.parquet(store.sink_path), "block_number", "rejected.reason"
    )
    assert sink_rows == [(1, "no_header"), (1, "released"), (1, None), (2, None)]


def test_running_job_joins_only_recent_headers_and_stores_late_log_once(
    spark, chain, tmp_path, folder
):
    backfilled_log, late_log, _, new_log = (
        chain.logged("Transfer", block) for block in (1, 2, 400_000_000, 400_000_001)
    )
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", [])
    store = EventStore(
        spark, str(tmp_path / "store"), source.data.catalog.only(["token__transfer"])
    )
    store.backfill(
        source.data.logs.filter("block_number IN (1, 400000000)"), source.data.headers
    )
    source.send("raw_logs", [backfilled_log, late_log, new_log])
    with StreamingJob(str(folder), "100 milliseconds") as job:
        stream_logs(source.data.follow("raw_logs"), source.data, store, job)
        for _ in ("first tries", "second tries"):
            job.catch_up()
    assert collect_sorted_rows(store.events(), "block_number") == [
        (1,),
        (2,),
        (400_000_000,),
        (400_000_001,),
    ]
    no_header_df = spark.read.parquet(store.sink_path).filter(
        "rejected.reason = 'no_header'"
    )
    assert (
        collect_sorted_rows(no_header_df, "block_number") == [(1,), (2,)]
        and store.quarantine().count() == 0
    )


def test_stored_queue_matches_sql_after_out_of_order_logs_restarts_and_replay(
    spark, chain, tmp_path, folder
):
    populate_fuzzed_chain(chain, seed=2)
    for deployment in (60, 61, 62):
        chain.logged("Signalled", 300_000, deployment_id=deployment, signal=UNIT)
        chain.logged(
            "AllocationCreated",
            301_000,
            allocation_id=deployment,
            deployment_id=deployment,
        )
    for allocation in (60, 61):
        chain.logged("AllocationClosed", 302_000, allocation_id=allocation)
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", ["raw_logs"])
    sealed_dataset = chain.dataset()

    def run_job():
        return stream_logs_to_queue(
            *source.streams(), sealed_dataset, StreamingJob(str(folder))
        ).caught_up()

    source.deliver(0.5)
    assert_matches_sql(
        run_job(), chain.dataset().folder, get_sql("port_queue_from_logs")
    )
    roll_back_last_log_entry(*folder.rglob("commits"))
    source.deliver(1)
    for after_publishing in (False, True):
        with stopped_at("port_queue/result", after_publishing):
            run_job()
    source.send("raw_logs", chain.tables["raw_logs"])
    run_job()
    stored_df = read_view(spark, str(folder), "port_queue")
    assert_matches_sql(
        stored_df, chain.dataset().folder, get_sql("port_queue_from_logs")
    )


def test_queue_counts_released_log_once_after_restart_and_sealed_duplicate(
    spark, chain, tmp_path, folder
):
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", ["raw_logs"])

    def run_job():
        return stream_logs_to_queue(
            *source.streams(), source.data, StreamingJob(str(folder))
        ).caught_up()

    source.send(
        "raw_logs",
        [chain.logged("Signalled", 1, deployment_id=1, signal=UNIT, header=False)],
    )
    assert run_job().collect() == []
    source.send_header(1)
    with stopped_at("port_queue/result"):
        run_job()
    source.send(
        "curation_events", [chain.sealed("Signalled", 1, deployment_id=1, signal=UNIT)]
    )
    assert collect_sorted_rows(run_job(), "deployment_id", "net_signal") == [
        (word(1), 1)
    ]


def test_stored_views_match_batch_views_over_history_and_chain_tip(
    spark, chain, tmp_path, folder
):
    source = StreamSourceSimulator(
        spark, populate_fuzzed_chain(chain, seed=2), tmp_path / "inbox", ["raw_logs"]
    )

    def run_job(*extra_views):
        with StreamingJob(str(folder)) as job:
            views = stream_logs_to_views(
                *source.streams(), source.data, job, [*MAIN_VIEWS, *extra_views]
            )
            job.catch_up()
        return {name: read_view(spark, str(folder), name) for name in views}

    source.deliver(0.5)
    assert_matches_sql(
        view_listing(run_job()), chain.dataset().folder, get_sql("live_view_listing")
    )
    source.deliver(1)
    with stopped_at("allocation_states/result"):
        run_job()
    source.send("raw_logs", chain.tables["raw_logs"])
    dataset = LiveDataset(spark, chain.dataset().folder).decoded_once()
    for name, stored_df in run_job("holder_balances").items():
        expected_df = BUILT_IN_VIEWS[name](dataset)
        assert_same_rows(
            stored_df.select(expected_df.columns).collect(), expected_df.collect()
        )
    store = EventStore(spark, str(folder), dataset.catalog)
    assert_matches_sql(
        event_listing(store.events()), dataset.folder, get_sql("backfill_event_tables")
    )
    assert_matches_sql(
        store.quarantine().drop("address", "topics", "data"),
        dataset.folder,
        get_sql("log_rejects"),
    )
    with pytest.raises(RefusedRequestError, match="weather"):
        run_job("weather")
