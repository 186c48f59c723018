"""Test that streaming views match batch results after each delivery, regardless of arrival order or restarts."""

import pytest

from blockweir.reports.sql import get_sql
from blockweir.streaming.fetch_lag import stream_fetch_lag
from blockweir.streaming.live import VIEWS
from blockweir.streaming.queue import follow_port_queue
from blockweir.streaming.runtime import StreamingJob
from tests.support.chain import UNIT, word
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.failures import stopped_at, roll_back_last_log_entry
from tests.support.inbox import StreamSourceSimulator
from tests.support.sessions import session_with
from tests.support.unruly import populate_fuzzed_chain


@pytest.fixture(scope="module")
def spark(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", VIEWS)
def test_live_view_matches_batch_view_of_delivered_data(spark, chain, tmp_path, name):
    build_view, tables = VIEWS[name]
    source = StreamSourceSimulator(
        spark,
        populate_fuzzed_chain(chain, seed=2),
        tmp_path / "inbox",
        [table.name for table in tables],
    )
    job_dir = tmp_path / "job"

    def run_job():
        return build_view(*source.streams(), StreamingJob(str(job_dir))).caught_up()

    assert run_job().collect() == []
    source.deliver(0.3)
    assert_matches_sql(run_job(), chain.dataset().folder, get_sql(name))
    source.deliver(0.6)
    if name == "escrow_ledger":
        commits_dir = job_dir / "checkpoints/append/commits"
        for log_dirs in (
            [commits_dir, job_dir / "result/_spark_metadata"],
            [commits_dir],
        ):
            run_job()
            roll_back_last_log_entry(*log_dirs)
    else:
        for after_publishing in (False, True):
            with stopped_at("job/result", after_publishing):
                run_job()
    source.deliver(0.95)
    source.deliver(1)
    assert_matches_sql(run_job(), chain.dataset().folder, get_sql(name))


def test_running_job_removes_and_reinserts_queue_entry(spark, chain, tmp_path):
    source = StreamSourceSimulator(
        spark, chain, tmp_path / "inbox", ["curation_events", "allocation_events"]
    )
    source.send(
        "curation_events",
        [chain.sealed("Burned", deployment_id=i, signal=1) for i in range(1, 500)],
    )
    steps = [
        (
            "curation_events",
            chain.sealed("Signalled", 1, signal=5 * UNIT),
            [(word(0), 5)],
        ),
        ("allocation_events", chain.sealed("AllocationCreated", 2), []),
        ("allocation_events", chain.sealed("AllocationClosed", 3), [(word(0), 5)]),
        ("curation_events", chain.sealed("Burned", 4, signal=5 * UNIT), []),
    ]
    with StreamingJob(str(tmp_path / "job"), "100 milliseconds") as job:
        view = follow_port_queue(*source.streams(), job)
        for table, event, expected in steps:
            source.send(table, [event])
            job.catch_up()
            assert (
                collect_sorted_rows(view.read(), "deployment_id", "net_signal")
                == expected
            )
    last_batch = [
        progress for progress in job.queries[-1].recentProgress if progress.numInputRows
    ][-1]
    assert [
        (op.numRowsTotal, op.numRowsUpdated) for op in last_batch.stateOperators
    ] == [(500, 1)]
    assert not any(query.isActive for query in job.queries)


def test_query_failure_stops_all_queries_in_job(spark, chain, tmp_path):
    source = StreamSourceSimulator(
        spark, chain, tmp_path / "inbox", ["curation_events", "allocation_events"]
    )
    source.send("curation_events", [chain.sealed("Signalled", signal=2**255)])
    job = follow_port_queue(
        *source.streams(), StreamingJob(str(tmp_path / "job"), "100 milliseconds")
    ).job
    with pytest.raises(Exception, match="at most 38 digits"):
        job.run()
    assert not any(query.isActive for query in job.queries)


def test_fetch_lag_deduplicates_logs_regardless_of_batch_boundaries(
    spark, chain, tmp_path
):
    source = StreamSourceSimulator(
        spark,
        populate_fuzzed_chain(chain, seed=2),
        tmp_path / "inbox",
        ["raw_logs", "block_headers"],
    )

    def run_job():
        return stream_fetch_lag(
            *source.streams(), StreamingJob(str(tmp_path / "job"))
        ).caught_up()

    assert run_job().collect() == []
    source.deliver(0.5)
    with stopped_at("job/result", after_publishing=True):
        run_job()
    source.deliver(1)
    assert_matches_sql(run_job(), chain.dataset().folder, get_sql("fetch_lag"))
