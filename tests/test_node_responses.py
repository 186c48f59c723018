"""Tests that importing synthetic JSON-RPC node responses reproduces the source rows."""

import json

import pytest

from blockweir.cli import main
from blockweir.ingest.response_import import ResponseImporter
from blockweir.sources.dataset import Dataset
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_at


def write_responses(path, results) -> str:
    path.write_text(
        "\n".join(
            json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})
            for result in results
        )
    )
    return str(path)


def as_node_log(row: dict) -> dict:
    return {
        "blockNumber": hex(row["block_number"]),
        "blockHash": row["block_hash"].upper(),
        "transactionHash": row["tx_hash"],
        "logIndex": hex(row["log_index"]),
        "removed": False,
    } | {name: row[name] for name in ("address", "topics", "data")}


def test_responses_import_as_logs_and_headers(spark, chain, tmp_path):
    logs = [
        as_node_log(chain.logged("Transfer", block, tokens=block))
        for block in (0, 480_000_000, 480_000_000)
    ]
    blocks = [
        {
            "number": hex(row["block_number"]),
            "hash": row["block_hash"],
            "timestamp": hex(row["block_timestamp"]),
        }
        for row in chain.tables["block_headers"]
    ]
    folder = str(tmp_path / "imported")
    batches = [
        ("raw_logs", [logs[:1], []]),
        ("raw_logs", [logs[1:]]),
        ("block_headers", blocks),
    ]
    for batch_index, (table, results) in enumerate(batches):
        path = write_responses(tmp_path / f"{batch_index}.jsonl", results)
        for _ in range(2):
            assert main(["import-responses", table, path, "--data", folder], spark) == 0

    imported = Dataset(spark, folder)
    original = chain.dataset()
    assert collect_sorted_rows(imported.logs.drop("fetched_at")) == collect_sorted_rows(
        original.logs.drop("fetched_at")
    )
    assert collect_sorted_rows(imported.headers) == collect_sorted_rows(
        original.headers
    )


@pytest.mark.parametrize(
    ("table", "incomplete"),
    [("raw_logs", "[{}]"), ("block_headers", '{"number": "12"}')],
)
def test_error_and_truncated_responses_are_quarantined_with_nonzero_exit_code(
    spark, tmp_path, table, incomplete
):
    response_by_reason = {
        "error_response": '{"error": {"code": -32005}}',
        "incomplete": f'{{"result": {incomplete}}}',
        "no_result": '{"result": null}',
        "unreadable": '{"result": ',
    }
    (tmp_path / "inbox").mkdir()
    for reason, response in response_by_reason.items():
        (tmp_path / "inbox" / reason).write_text(response)
    assert (
        main(
            [
                "import-responses",
                table,
                f"{tmp_path}/inbox",
                "--data",
                f"{tmp_path}/data",
            ],
            spark,
        )
        == 1
    )
    failures = collect_sorted_rows(
        ResponseImporter(spark, f"{tmp_path}/data", table).quarantine(),
        "file",
        "reason",
    )
    assert [(file.rpartition("/")[2], reason) for file, reason in failures] == list(
        zip(response_by_reason, response_by_reason)
    )


def test_interrupted_import_ingests_each_file_exactly_once(spark, chain, tmp_path):
    input_dir = tmp_path / "inbox"
    folder = str(tmp_path / "data")
    input_dir.mkdir()
    for block in (1, 2, 3):
        write_responses(
            input_dir / f"range [{block}].jsonl",
            [[as_node_log(chain.logged("Transfer", block))] * 2, []],
        )
    (input_dir / "unfinished.jsonl").write_text('{"result": [')
    importer = ResponseImporter(spark, folder)
    for after_publishing in (False, True):
        with stopped_at("imports/raw_logs/files", after_publishing):
            importer.run(str(input_dir), files_per_batch=2)
    importer.run(str(input_dir), files_per_batch=1)
    assert collect_sorted_rows(importer.quarantine(), "reason") == [("unreadable",)]

    write_responses(
        input_dir / "unfinished.jsonl", [[as_node_log(chain.logged("Transfer", 4))]]
    )
    importer.run(str(input_dir))
    assert [
        block
        for (block,) in collect_sorted_rows(Dataset(spark, folder).logs, "block_number")
    ] == [1, 1, 2, 2, 3, 3, 4]
    assert (
        collect_sorted_rows(importer.files(), "rows"),
        importer.quarantine().count(),
    ) == ([(1,), (2,), (2,), (2,)], 0)
