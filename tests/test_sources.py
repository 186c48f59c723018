"""Test input schemas, the catalog, project files and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from blockweir.errors import ConfigurationError, RefusedRequestError, SchemaDriftError
from blockweir.reports.index import event_table_scan
from blockweir.sources.blocks import BlockRange, find_block_clusters
from blockweir.sources.catalog import Catalog, Event, Parameter
from blockweir.sources.dataset import Dataset
from blockweir.sources.inputs import literal_table
from blockweir.sources.project import diff_catalogs, load_project
from blockweir.sources.schemas import HISTORY_TABLES, snake_case
from blockweir.sources.scratch import (
    scratch_folder,
    scratch_path,
    scratch_scope,
    shared_folder,
)
from blockweir.sources.signatures import compute_event_topic
from tests.support.chain import address
from tests.support.compare import collect_sorted_rows
from tests.support.projects import write_project
from tests.support.sessions import sample_folder, session_with

SCHEMA_DRIFTS = {
    "missing": lambda table: table.drop_columns("tokens"),
    "surplus": lambda table: table.append_column("memo", pa.array(["x"])),
    "retyped": lambda table: table.drop_columns("tokens").append_column(
        "tokens", pa.array([1.0])
    ),
}


@pytest.fixture(scope="module")
def sample_catalog(spark):
    return Catalog.read(spark, str(sample_folder("sf0.001")))


def test_event_table_selects_event_rows_and_columns_in_block_range(chain):
    for event, block in (("Thaw", 5), ("CancelThaw", 5), ("CancelThaw", 9)):
        chain.sealed(event, block, tokens=block)
    df = chain.dataset().event_table("escrow__cancel_thaw", BlockRange(5, 8))
    assert df.columns[-5:] == [
        "payer",
        "collector",
        "receiver",
        "tokens",
        "thaw_end_timestamp",
    ]
    assert collect_sorted_rows(df, "entity_id", "tokens") == [
        ("000000000005-000001", "5")
    ]


def test_rejects_unknown_event_table(chain):
    with pytest.raises(RefusedRequestError, match="escrow__melt"):
        chain.dataset().event_table("escrow__melt")


@pytest.mark.parametrize("drift", SCHEMA_DRIFTS)
@pytest.mark.parametrize("sound_files", [0, 2])
def test_rejects_file_with_schema_drift(spark, chain, tmp_path, drift, sound_files):
    chain.sealed("Transfer")
    table = pq.read_table(f"{chain.dataset().folder}/token_transfers.parquet")
    table_dir = tmp_path / "drifted" / "token_transfers.parquet"
    table_dir.mkdir(parents=True)
    for index, content in enumerate(
        [table] * sound_files + [SCHEMA_DRIFTS[drift](table)]
    ):
        pq.write_table(content, table_dir / f"{index}.parquet")
    with pytest.raises((SchemaDriftError, PySparkException), match="has drifted"):
        event_table_scan(spark, str(table_dir.parent), "token__transfer").collect()


def test_input_allows_extra_columns_partitions_and_empty_directory(
    spark, chain, tmp_path
):
    chain.sealed("Transfer")
    transfers_df = chain.dataset().transfers
    annotated_df = transfers_df.selectExpr(
        "*", "'monday' AS day", "'fetcher 2' AS source"
    )
    annotated_df.write.parquet(f"{tmp_path}/token_transfers.parquet", partitionBy="day")
    (tmp_path / "fee_events.parquet").mkdir()
    dataset = Dataset(spark, str(tmp_path))
    assert dataset.transfers.collect() == transfers_df.collect()
    assert dataset.fees.collect() == []


def test_history_table_schemas_match_declared_events(sample_catalog):
    for table in HISTORY_TABLES:
        for name, event_name in table.event_tables.items():
            event = sample_catalog.event(name)
            assert event.columns == list(table.events[event_name])
            assert [p.abi_type for p in event.parameters] == [
                table.parameters[column] for column in event.columns
            ]


def test_rejects_manifest_with_undeclared_event(spark, chain):
    chain.contract("escrow")["event_names"].append("Signalled")
    with pytest.raises(ConfigurationError, match="escrow does not declare"):
        Catalog.read(spark, chain.dataset().folder)


def test_catalog_write_read_round_trip(spark, sample_catalog, tmp_path):
    sample_catalog.write(spark, str(tmp_path))
    assert diff_catalogs(sample_catalog, Catalog.read(spark, str(tmp_path))) == []


def test_parameter_column_names_do_not_collide():
    names = ["value", "tokens", "txHash", "", "_ownerID"]
    event = Event(
        "token",
        "Odd",
        "0x00",
        tuple(Parameter(name, "uint256", False) for name in names),
    )
    assert event.columns == ["tokens", "param_1", "param_2", "param_3", "owner_id"]
    assert snake_case("POIPresented") == "poi_presented"


def test_event_topics_match_signature_hashes(sample_catalog):
    for contract in sample_catalog.contracts:
        for event in contract.declared:
            assert (
                compute_event_topic(
                    f"{event.name}({','.join(p.abi_type for p in event.parameters)})"
                )
                == event.topic0
            )
    assert (
        compute_event_topic("")
        == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    )


def test_project_loads_from_toml_and_abi_files(sample_catalog, tmp_path):
    [contract] = load_project(
        write_project(tmp_path, 'events = ["Transfer"]')
    ).contracts
    assert contract.address == address(10)
    assert contract.listed == [sample_catalog.event("token__transfer")]
    assert contract.declared[0].topic0 == compute_event_topic("Batch((address,bool)[])")
    assert load_project(write_project(tmp_path, 'events = ["Batch"]')).table_names == [
        "token__batch"
    ]


@pytest.mark.parametrize(
    "events", ['events = ["Priced"]', 'events = ["Mint"]', "events = ["]
)
def test_rejects_invalid_project_config(tmp_path, events):
    with pytest.raises(ConfigurationError):
        load_project(write_project(tmp_path, events))


def test_block_clusters_exclude_large_gaps(spark):
    df = literal_table(spark, zip([3, 9, 12, 500, 505]), "block_number bigint")
    assert find_block_clusters(df, gap=10) == [BlockRange(3, 12), BlockRange(500, 505)]


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = session_with(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unrelated_dir = Path(scratch_path(session, "kept"))
    unrelated_dir.mkdir(parents=True)
    with scratch_folder(session, "brief") as scratch_dir:
        assert tmp_path in Path(scratch_dir).parents
        session.range(1).write.parquet(f"{scratch_dir}/rows")
    assert unrelated_dir.exists()
    assert not Path(scratch_dir).exists()


def test_scratch_scope_cleans_up_on_exit(spark):
    with scratch_scope(spark):
        path = Path(scratch_path(spark, "inside").removeprefix("file:"))
        path.mkdir()
    assert (
        not path.exists()
        and path.parent
        not in Path(scratch_path(spark, "after").removeprefix("file:")).parents
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
