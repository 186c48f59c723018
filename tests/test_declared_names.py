"""Tests for SQL that uses ABI-declared parameter names, and for table and view descriptions."""

import pytest

from blockweir.adhoc.declared import sql_columns
from blockweir.adhoc.descriptions import describe, seed_descriptions
from blockweir.adhoc.query import run_sql
from blockweir.errors import BrokenViewError, ConfigurationError
from blockweir.ingest.live import LiveDataset
from blockweir.reports.index import declared_name_sql, live_table_catalog
from blockweir.sources.catalog import Event, Parameter
from tests.support.chain import address, word
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def views(tmp_path):
    (tmp_path / "views").mkdir()
    return tmp_path / "views"


def test_view_using_declared_names_reads_history_and_tip(spark, chain, views):
    chain.sealed("Signalled", 1, deployment_id=7, signal=10)
    chain.logged("Signalled", 2, deployment_id=7, signal=5)
    (views / "10-signal.sql").write_text(
        'CREATE VIEW "Minted" AS SELECT "subgraphDeploymentID", sum(CAST("signal" AS DECIMAL(38, 0))) AS "shares" '
        "FROM curation__signalled WHERE deployment_id IS NOT NULL GROUP BY 1"
    )
    live_dataset = LiveDataset(spark, chain.dataset().folder)
    assert run_sql(
        live_dataset, 'SELECT "subgraphDeploymentID", shares FROM "Minted"', views
    ).collect() == [(word(7), 15)]
    assert spark.sql('SELECT "still a text"').collect() == [("still a text",)]


def test_renamed_history_columns_are_queryable_by_declared_name(chain):
    chain.sealed("IndexingDisputeCreated", 5, disputed_block=2**255)
    chain.sealed("AllocationResized", 5, tokens=8, old_tokens=3)
    chain.sealed("Transfer", 5, from_address=1, tokens=4)
    query = """SELECT block_number, "blockNumber", "newTokens", "oldTokens", "from", "value"
               FROM disputes__indexing_dispute_created
               JOIN subgraph_service__allocation_resized USING (block_number)
               JOIN token__transfer USING (block_number)"""
    assert run_sql(chain.dataset(), query).collect() == [
        (5, str(2**255), "8", "3", address(1), "4")
    ]


def test_view_using_another_events_parameter_raises_with_file_name(chain, views):
    (views / "30-wrong.sql").write_text(
        'CREATE VIEW v AS SELECT "newTokens" FROM subgraph_service__allocation_created'
    )
    with pytest.raises(BrokenViewError, match="30-wrong.sql.*newTokens"):
        run_sql(chain.dataset(), "SELECT 1", views)


def test_declared_names_override_stored_names_but_not_envelope_columns():
    param_names = ["value", "tokens", "Address", "", "id", "ID"]
    event = Event(
        "token",
        "Odd",
        "0x00",
        tuple(Parameter(name, "uint256", False) for name in param_names),
    )
    expected_positions = {
        "value": 0,
        "tokens": 1,
        "param_2": 2,
        "param_3": 3,
        "id": 4,
        "param_5": 5,
        "param_1": 1,
    }
    assert sql_columns(event) == expected_positions


def test_table_catalog_and_starter_views_on_small_chain(spark, chain):
    chain.sealed("Transfer", 9, from_address=1, to_address=2, tokens=None)
    chain.logged("Transfer", 9, tokens=999)
    chain.logged("Transfer", 12, header=False)
    chain.tables["raw_logs"].append(
        chain.logged("Transfer", 11, from_address=2, to_address=3, tokens=6)
    )
    chain.tables["contract_manifest"] = [
        chain.contract("token") | {"event_names": ["Transfer"]},
        chain.contract("subgraph_service") | {"event_names": ["AllocationClosed"]},
    ]
    dataset = chain.dataset()
    assert collect_sorted_rows(
        declared_name_sql(spark, dataset), "block_number", "params"
    ) == [
        (9, f"from={address(1)},to={address(2)},value="),
        (11, f"from={address(2)},to={address(3)},value=6"),
    ]
    closed_table = "subgraph_service__allocation_closed"
    latest_entity_id = "000000000011-000000"
    assert collect_sorted_rows(live_table_catalog(spark, dataset)) == [
        (closed_table, 0, "indexer", "address", False, False, 0, None),
        (closed_table, 1, "allocationId", "address", False, False, 0, None),
        (closed_table, 2, "subgraphDeploymentId", "bytes32", False, False, 0, None),
        (closed_table, 3, "tokens", "uint256", True, False, 0, None),
        (closed_table, 4, "forceClosed", "bool", False, True, 0, None),
        ("token__transfer", 0, "from", "address", False, False, 2, latest_entity_id),
        ("token__transfer", 1, "to", "address", False, False, 2, latest_entity_id),
        ("token__transfer", 2, "value", "uint256", True, False, 2, latest_entity_id),
    ]


def test_every_table_and_view_has_a_default_description(chain):
    dataset = chain.dataset()
    assert all(description for _, description in describe(dataset).collect())
    columns = {
        row.name: row
        for row in describe(dataset, "subgraph_service__allocation_resized").collect()
    }
    assert all(row.description for row in columns.values())
    assert (
        columns["newTokens"].mark == "big_int"
        and "uint256 parameter newTokens" in columns["tokens"].description
    )


def test_seeding_adds_missing_descriptions_and_preserves_user_edits(
    chain, views, tmp_path
):
    path = tmp_path / "descriptions.toml"
    user_edits = '# Ours.\n[token__transfer.columns.from]\ndescription = "Who pays."\n\n[gifts]\ndescription = "Free."\n'
    path.write_text(user_edits)
    (views / "10-gifts.sql").write_text(
        'CREATE VIEW gifts AS SELECT tx_hash, "to" FROM token__transfer'
    )
    assert (
        seed_descriptions(chain.dataset(), path) > 100
        and seed_descriptions(chain.dataset(), path) == 0
    )
    chain.contract("curation")["event_names"].append("Collected")
    dataset = chain.dataset()
    assert seed_descriptions(dataset, path) == 4 and path.read_text().startswith(
        user_edits
    )

    def get_descriptions(name: str | None) -> dict[str, str]:
        return dict(
            collect_sorted_rows(
                describe(dataset, name, path, views), "name", "description"
            )
        )

    assert (
        get_descriptions("token__transfer")["from"] == "Who pays."
        and "parameter to" in get_descriptions("token__transfer")["to"]
    )
    assert get_descriptions("gifts") == {
        "gifts": "Free.",
        "tx_hash": "The transaction that emitted the event.",
        "to": None,
    }
    assert (
        get_descriptions(None)["gifts"] == "Free."
        and "Collected(bytes32" in get_descriptions(None)["curation__collected"]
    )


@pytest.mark.parametrize(
    "text",
    ["[unclosed", 'token__transfer = "no table"', "token__transfer = {columns = {}}"],
)
def test_failed_seeding_leaves_file_unchanged(chain, tmp_path, text):
    path = tmp_path / "descriptions.toml"
    path.write_text(text)
    with pytest.raises(ConfigurationError, match="descriptions.toml"):
        seed_descriptions(chain.dataset(), path)
    assert path.read_text() == text
