"""End-to-end CLI tests covering arguments, output and exit status."""

import json

import pytest

from blockweir.cli import main
from blockweir.sources.dataset import Dataset
from tests.support.chain import UNIT, address, word, write_table
from tests.support.compare import collect_sorted_rows
from tests.support.projects import write_project


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        return "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def data(chain):
    for contract in chain.tables["contract_manifest"]:
        contract["event_names"] = [
            name
            for name in contract["event_names"]
            if name in ("Signalled", "Transfer")
        ]
    chain.sealed("Signalled", 5, deployment_id=1, signal=2000 * UNIT)
    chain.sealed("AllocationCreated", 5, allocation_id=7, deployment_id=7)
    for block, deployment in ((4, 2), (8, 3), (30, 4)):
        chain.logged("Signalled", block, deployment_id=deployment, signal=UNIT)
    chain.logged("Signalled", 31, deployment_id=5)["block_hash"] = word(666)
    chain.logged("Collected", 9, tokens=4242)
    return chain.dataset().folder


def parse_queued_deployments(output: str) -> list[int]:
    return [deployment for deployment in range(1, 6) if word(deployment) in output]


def test_reports_support_report_specific_options_and_live_mode(
    spark, run, data, tmp_path
):
    assert parse_queued_deployments(run("report", "port_queue", "--data", data)) == [1]
    assert parse_queued_deployments(
        run(
            "report", "port_queue_threshold", "--data", data, "--live", "--threshold", 0
        )
    ) == [1, 3, 4]
    recent_rows_output = run(
        "report",
        "recent_rows",
        "--data",
        data,
        "--table",
        "curation__signalled",
        "--limit",
        1,
    )
    assert parse_queued_deployments(recent_rows_output) == [4]
    run("report", "open_allocations", "--data", data, "--output", tmp_path / "out")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (word(7), 1, 1)
    ]
    assert "already exists" in run(
        "report",
        "open_allocations",
        "--data",
        data,
        "--output",
        tmp_path / "out",
        status=2,
    )


def test_lookups_succeed_and_invalid_requests_are_rejected(run, data, tmp_path):
    assert "AllocationCreated" in run(
        "entity", "--data", data, "--id", "000000000005-000001"
    )
    assert "escrow__thaw\n" in run("tables", "--data", data)
    assert "net_signal bigint" in run("tables", "--data", data, "port_queue")
    assert "no table or view" in run("tables", "--data", data, "escrow__melt", status=2)
    assert "not an entity id" in run("entity", "--data", data, "--id", "5-1", status=2)
    reversed_range_args = "--from-block", 9, "--to-block", 1
    assert "no blocks" in run(
        "backfill", "--data", data, "--store", tmp_path, *reversed_range_args, status=2
    )
    assert "read-only" in run("sql", "--data", data, "DROP VIEW port_queue", status=2)
    assert "curation_events" in run(
        "report", "port_queue", "--data", tmp_path / "nowhere", status=2
    )


def test_non_history_tables_show_column_annotations_and_support_entity_lookup(
    run, chain
):
    chain.logged("EpochRun", 7, epoch=1234)
    data_dir = chain.dataset().folder
    assert "epoch string big_int\ncaller string\n" in run(
        "tables", "--data", data_dir, "epochs__epoch_run"
    )
    assert "force_closed string text_bool" in run(
        "tables", "--data", data_dir, "--columns"
    )
    assert '{"epoch":"1234"' in run(
        "entity", "--data", data_dir, "--live", "--id", "000000000007-000000"
    )


def test_upgrade_backfills_only_the_added_table(run, chain, tmp_path):
    for block in (4, 5):
        chain.logged("Transfer", block, tokens=7000 + block)
        chain.logged("Approval", block)
    chain.tables["contract_manifest"] = [
        chain.contract("token") | {"event_names": ["Approval"]}
    ]
    chain.tables["abi_events"] = [
        row for row in chain.tables["abi_events"] if row["event_name"] == "Approval"
    ]
    path_args = "--data", chain.dataset().folder, "--store", tmp_path / "store"
    run("backfill", *path_args)
    upgrade_output = run(
        "upgrade",
        *path_args,
        "token",
        write_project(tmp_path, 'events = ["Transfer"]'),
        "--at-block",
        5,
    )
    assert "removed token__approval\nadded token__transfer" in upgrade_output
    events_output = run("events", *path_args, "token__transfer")
    assert "|7005" in events_output and "|7004" not in events_output
    assert len(list((tmp_path / "store/events").rglob("*token__approval"))) == 1


def test_store_lifecycle(run, data, tmp_path):
    store_dir = tmp_path / "store"
    path_args = "--data", data, "--store", store_dir

    def get_queued_deployments():
        return parse_queued_deployments(
            run(
                "sql",
                "--data",
                data,
                "--history-from",
                store_dir,
                "--tip-from",
                store_dir,
                "TABLE port_queue",
            )
        )

    run("import-history", *path_args)
    assert "stored events: 1\nrejected orphaned: 1" in run(
        "backfill", *path_args, "--from-block", 20
    )
    assert get_queued_deployments() == [1, 4]
    run("seal", *path_args, "--through-block", 10)
    assert parse_queued_deployments(run("repair", *path_args)) == [2]
    assert get_queued_deployments() == [1, 2, 3, 4]

    run("backfill-windows", *path_args, "--window", 10)
    run("retry-quarantine", *path_args)
    run("allow", *path_args, "curation", "Collected")
    assert "4242" in run(
        "sql",
        "--data",
        data,
        "--tip-from",
        store_dir,
        "SELECT tokens FROM curation__collected",
    )
    assert "part=" in run("compact", store_dir / "events")
    assert parse_queued_deployments(
        run("events", *path_args, "curation__signalled")
    ) == [2, 3, 4]
    assert "orphaned" in run("events", *path_args, "quarantine")
    run("bucket-history", *path_args, "--buckets", 2)
    assert address(7) in run(
        "report", "allocation_states", "--data", data, "--buckets-from", store_dir
    )
    assert word(666) in run("roll-back", *path_args)
    assert address(7) in run("merge-allocations", *path_args)


def test_follow_streams_from_file_sources(run, chain, data, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    for name, rows in chain.tables.items():
        write_table(input_dir / f"{name}.parquet" / "first.parquet", name, rows)
    for job in ("logs", "deployment_signal"):
        run("follow", job, "--data", input_dir, "--store", store_dir)
    assert parse_queued_deployments(
        run("events", "--data", input_dir, "--store", store_dir, "curation__signalled")
    ) == [2, 3, 4]
    assert parse_queued_deployments(
        run("show", store_dir / "live/deployment_signal/result")
    ) == [1]
    run(
        "follow",
        "logs_to_views",
        "--data",
        input_dir,
        "--store",
        store_dir,
        "--views",
        "deployment_signal",
        "escrow_ledger",
    )
    assert parse_queued_deployments(
        run("view", "deployment_signal", "--store", store_dir)
    ) == [1, 3, 4]
    assert "collector" in run("view", "escrow_ledger", "--store", store_dir)
    state_output = run("state", "logs_to_views", "--store", store_dir)
    assert (
        "ingest/append" in state_output
        and "deployment_signal/changes" in state_output
        and "escrow_ledger" not in state_output
    )


def test_starter_views_and_descriptions(run, data, tmp_path):
    views_dir = tmp_path / "views"
    descriptions_path = tmp_path / "descriptions.toml"
    run("starter-views", "--data", data, views_dir)
    assert f"subgraphDeploymentID={word(1)}" in run(
        "sql", "--data", data, "--views", views_dir, "TABLE all_events"
    )
    assert "descriptions added" in run(
        "seed-descriptions", "--data", data, descriptions_path
    )
    descriptions_path.write_text(
        descriptions_path.read_text().replace(
            "One row for each Transfer", "Our payments"
        )
    )
    assert "token__transfer: Our payments" in run(
        "describe", "--data", data, "--descriptions", descriptions_path
    )
    assert "value string big_int: The uint256" in run(
        "describe", "--data", data, "token__transfer"
    )


def test_project_bootstraps_from_raw_logs(spark, run, chain, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    for block, tokens in ((1, 5), (20, 7)):
        chain.logged("Transfer", block, to_address=3, tokens=tokens)["address"] = (
            address(10)
        )
    for name in ("raw_logs", "block_headers"):
        write_table(
            input_dir / f"{name}.parquet" / "first.parquet", name, chain.tables[name]
        )

    run(
        "catalog", write_project(tmp_path, 'events = ["Transfer"]'), "--data", input_dir
    )
    run("seal", "--data", input_dir, "--store", store_dir, "--through-block", 10)
    run("follow", "logs", "--data", input_dir, "--store", store_dir)
    source_args = (
        "--data",
        input_dir,
        "--history-from",
        store_dir,
        "--tip-from",
        store_dir,
    )
    run("report", "top_balances", *source_args, "--output", tmp_path / "out")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (address(3), 1, "12")
    ]


def test_checks_fail_on_changed_metric_or_broken_view(run, data, tmp_path):
    checks_dir = tmp_path / "checks"
    views_dir = tmp_path / "views"
    for path, sql in (
        (checks_dir / "mints.sql", "SELECT count(*) AS mints FROM mints"),
        (views_dir / "mints.sql", "CREATE VIEW mints AS TABLE curation__signalled"),
    ):
        path.parent.mkdir()
        path.write_text(sql)
    options = "--data", data, "--checks", checks_dir, "--views", views_dir

    assert "13884" in run("check", "--data", data, status=1)
    run("pin-checks", *options)
    assert json.loads((checks_dir / "mints.json").read_text()) == [{"mints": 1}]
    run("check", *options)
    run("check", *options, "--live", status=1)
    (views_dir / "unused.sql").write_text(
        "CREATE VIEW unused AS SELECT gone FROM mints"
    )
    assert "unused.sql" in run("check", *options, status=1)


def test_diff_fails_when_query_differs_from_pinned_result(run, data, tmp_path):
    options = "--data", data, "--pinned", tmp_path / "pinned", "TABLE deployment_signal"
    run("pin", *options)
    run("diff", *options)
    assert parse_queued_deployments(run("diff", *options, "--live", status=1)) == [3, 4]


def test_saved_model_scores_current_queue(run, data, tmp_path):
    run("train-pickup", "--data", data, "--model", tmp_path / "model")
    assert parse_queued_deployments(
        run("score-pickup", "--data", data, "--live", "--model", tmp_path / "model")
    ) == [1, 3, 4]


def test_catalog_command_compiles_and_compares(spark, run, tmp_path):
    data_dir = tmp_path / "data"
    run("catalog", write_project(tmp_path, 'events = ["Transfer"]'), "--data", data_dir)
    assert [
        event.table_name for event in Dataset(spark, str(data_dir)).catalog.listed
    ] == ["token__transfer"]
    run(
        "catalog",
        write_project(tmp_path, 'events = ["Transfer"]'),
        "--data",
        data_dir,
        "--compare",
    )
    diff_output = run(
        "catalog",
        write_project(tmp_path, "events = []"),
        "--data",
        data_dir,
        "--compare",
        status=1,
    )
    assert "- token keeps Transfer(" in diff_output
