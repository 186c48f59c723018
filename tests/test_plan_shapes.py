"""Test the physical plan properties that views need to scale on a large cluster."""

import re

import pytest

from blockweir.ingest.decoding import decode_events
from blockweir.ingest.live import LiveDataset
from blockweir.reports import all_reports
from tests.support.chain import address
from tests.support.compare import assert_same_rows
from tests.support.sessions import (
    NO_BROADCAST,
    physical_plan,
    sample_folder,
    session_with,
)


@pytest.fixture(scope="module")
def sample(spark):
    session = session_with(
        spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"}
    )
    return LiveDataset(session, str(sample_folder("sf0.001")))


@pytest.fixture(scope="module")
def plan_of(sample):
    return lambda name, **kwargs: physical_plan(
        all_reports()[name](sample.spark, sample.folder, **kwargs)
    )


@pytest.mark.parametrize(
    "name",
    [
        "port_queue",
        "port_queue_by_epoch",
        "allocation_states",
        "allocation_close_epochs",
        "epoch_totals",
        "indexer_epoch_stake",
        "dispute_outcomes",
        "signal_at_allocation",
        "decode_events",
        "parity_report",
    ],
)
def test_plan_has_no_cartesian_join_nested_loop_or_python_udf(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["port_queue", "allocation_states", "attach_block_timestamps", "disputed_proofs"],
)
def test_unbounded_tables_have_no_broadcast_hint(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("escrow_ledger", 0),
        ("event_table_scan", 0),
        ("decode_events", 1),
        ("latest_per_key", 1),
        ("deployment_signal", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("- Exchange ") == shuffles


@pytest.mark.parametrize(
    "name", ["latest_per_key", "recent_rows", "deployment_epoch_leaders"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "arguments", "pushed"),
    [
        ("open_allocations", {}, "EqualTo(event_name,AllocationClosed)"),
        (
            "event_table_scan",
            {"from_block": 400},
            "GreaterThanOrEqual(block_number,400)",
        ),
        (
            "address_balance",
            {"address": address(1)},
            f"EqualTo(from_address,{address(1)})",
        ),
        ("hot_sealed_union", {}, "GreaterThanOrEqual(block_number,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, arguments, pushed):
    assert pushed in plan_of(name, **arguments)


@pytest.mark.parametrize("name", ["decode_events", "refetch_plan"])
def test_log_validation_codegen_stays_below_jit_method_size_limit(spark, capsys, name):
    session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    all_reports()[name](session, str(sample_folder("sf0.001"))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_raw_logs_are_shuffled_and_sorted_once_and_decoded_without_reflection(sample):
    plan = physical_plan(decode_events(sample.feed))
    assert (
        re.findall(r"- Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan)
        == ["block_number"] * 2
    )
    assert plan.count("- Exchange ") == plan.count("- Sort ") == 2
    assert not re.search("java_method|reflect", plan)


def test_live_table_filter_is_pushed_down_to_raw_logs(sample):
    plan = physical_plan(
        sample.event_table("escrow__deposit").where("block_number = 999999999")
    )
    assert "EqualTo(block_number,999999999)" in next(
        line for line in plan.splitlines() if "raw_logs" in line
    )


def test_allocations_are_not_reshuffled_between_joins_on_allocation_id(plan_of):
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((\w+)#", plan_of("allocation_states")
    )
    assert shuffle_keys.count("allocation_id") == len(
        ["creations", "closes", "activity"]
    )


def test_recent_rows_pushes_block_filter_down_to_payload_scan(spark, chain):
    for block in range(100, 130):
        chain.logged("Deposit", block)
    session = session_with(spark, {"spark.sql.maxMetadataStringLength": "2000"})
    plan = physical_plan(
        all_reports()["recent_rows"](session, chain.dataset().folder, limit=2)
    )
    assert "GreaterThanOrEqual(block_number,126)" in next(
        line for line in plan.splitlines() if "raw_logs" in line
    )


def test_schema_drift_check_preserves_column_pruning(sample):
    plan = physical_plan(
        all_reports()["event_table_scan"](sample.spark, sample.folder).select("tokens")
    )
    assert (
        "ReadSchema: struct<block_number:bigint,event_name:string,tokens:string>"
        in plan
    )


def test_port_queue_prunes_unused_columns(plan_of):
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan_of("port_queue")))
    )
    assert set(scanned_columns) == {
        "event_name",
        "deployment_id",
        "allocation_id",
        "curator",
        "tokens",
        "signal",
    }


@pytest.mark.parametrize(
    "name", ["unserved_spells", "linked_dispute_groups", "curator_segments"]
)
def test_result_can_be_recomputed_after_executor_loss(spark, name):
    result_df = all_reports()[name](spark, str(sample_folder("sf0.001")))
    expected = result_df.collect()
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(result_df.collect(), expected)
