"""Tests that a live view's micro-batch shuffle and write volume scales with changed rows, not stored rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from blockweir.operators import joins
from blockweir.reports.sql import get_sql
from blockweir.sources import stored
from blockweir.streaming.live import VIEWS
from blockweir.streaming.runtime import StreamingJob
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.inbox import StreamSourceSimulator
from tests.support.sessions import NO_BROADCAST, session_with

STORED_ROW_COUNT = 2000


@pytest.fixture(scope="module")
def spark(spark):
    """Disable broadcast joins to simulate batches that are too large to broadcast."""
    return session_with(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "2"})


def count_shuffled_rows(spark, query):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("name", ["allocation_states", "current_allocations"])
def test_batch_does_not_shuffle_unchanged_allocations(spark, chain, tmp_path, name):
    start_view, tables = VIEWS[name]
    table_names = [table.name for table in tables]
    source = StreamSourceSimulator(spark, chain, tmp_path / "inbox", table_names)

    def run_batch(allocation_events, curation_events):
        source.send("allocation_events", allocation_events)
        if "curation_events" in table_names:
            source.send("curation_events", curation_events)
        view = start_view(*source.streams(), StreamingJob(str(tmp_path / "job")))
        assert_matches_sql(view.caught_up(), chain.dataset().folder, get_sql(name))
        return view.job.queries[0]

    run_batch(
        [
            chain.sealed(
                "AllocationCreated", 1 + n, allocation_id=n, deployment_id=n % 100
            )
            for n in range(STORED_ROW_COUNT)
        ],
        [
            chain.sealed("Signalled", 3000 + n, deployment_id=n, tokens=50)
            for n in range(10)
        ],
    )
    query = run_batch(
        [
            chain.sealed("AllocationClosed", 4000, allocation_id=7, deployment_id=7),
            chain.sealed("AllocationCreated", 4001, allocation_id=8, deployment_id=9),
        ],
        [
            chain.sealed("Burned", 4002, deployment_id=3, tokens=50),
            chain.sealed("Signalled", 4003, deployment_id=20, tokens=5),
        ],
    )
    assert 0 < count_shuffled_rows(spark, query) < STORED_ROW_COUNT / 4


@pytest.mark.parametrize(("words", "most"), [(1, 5001), (64, 1000), (1 << 19, 510)])
def test_key_filter_preserves_rows_without_false_negatives_at_any_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(-1, 5000).select("id", nullif("id", lit(-1)).alias("key"))
    candidates_df, unmatched_df = joins.split_by_key_filter(
        df, df.filter("key % 10 = 0"), "key"
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df), "id"
    ) == collect_sorted_rows(df, "id")
    assert unmatched_df.filter("key % 10 = 0").isEmpty()
    assert candidates_df.count() <= most


def test_appendable_table_writes_only_new_rows_until_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    table = stored.AppendableTable(
        spark, str(tmp_path / "table"), spark.range(0).schema
    )
    for n, expected_unused in enumerate([0, 0, 0, 3, 3]):
        assert collect_sorted_rows(
            table.append(spark.range(n, n + 1, numPartitions=1)), "id"
        ) == [(n,)]
        assert len(table.unused_folders()) == expected_unused
    assert collect_sorted_rows(table.read(), "id") == [(n,) for n in range(5)]
    files = (tmp_path / "table").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
