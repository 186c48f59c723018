"""Tests for storage layout optimisations: Bloom filters on addresses and bucketing by allocation ID."""

import re

import pytest
from pyspark.sql.functions import expr

from blockweir.errors import ConfigurationError
from blockweir.ingest.history_store import HistoryStore
from blockweir.plans.allocations import allocation_states, open_allocations
from blockweir.plans.balances import holder_statement, filter_transfers_by_address
from blockweir.reports.sql import get_sql
from blockweir.sources.blocks import ALL_BLOCKS
from blockweir.sources.bucketed import BucketedDataset, write_buckets
from blockweir.sources.dataset import Dataset
from blockweir.sources.schemas import TRANSFERS
from blockweir.sources.stored import open_table
from tests.support.chain import address
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.failures import stopped_at
from tests.support.sessions import (
    NO_BROADCAST,
    physical_plan,
    sample_folder,
    session_with,
)


def test_bloom_filter_skips_most_row_groups_before_and_after_rewrite(
    spark, chain, tmp_path
):
    chain.sealed("Transfer")
    session = session_with(
        spark,
        {"parquet.block.size": str(256 << 10), "spark.sql.adaptive.enabled": "false"},
    )
    transfers_df = Dataset(session, chain.dataset().folder).transfers.withColumn(
        "seq", expr("explode(sequence(0L, 99999))")
    )
    # Hashed addresses are unsorted, so min/max statistics cannot prune any row groups.
    address_exprs = {
        "from_address": "'0x' || sha1(string(seq))",
        "to_address": "'0x' || sha1(string(seq + 50000))",
    }
    store = HistoryStore(session, str(tmp_path / "store"))
    store.import_history(
        {
            TRANSFERS: transfers_df.withColumns(
                {name: expr(sql) for name, sql in address_exprs.items()}
            )
        }
    )
    target_address = session.sql("SELECT '0x' || sha1('70000')").first()[0]

    def count_scanned_rows() -> int:
        matched_df = filter_transfers_by_address(
            store.tables[TRANSFERS].read(), target_address
        )
        assert sorted(row.seq for row in matched_df.collect()) == [20_000, 70_000]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows() < 15_000
    table = open_table(session, store.tables[TRANSFERS].path)
    table.replace(table.read(), ALL_BLOCKS)
    assert count_scanned_rows() < 15_000
    session.conf.set("parquet.filter.bloom.enabled", "false")
    assert count_scanned_rows() > 90_000


def test_holder_statement_lists_each_transfer_once_with_running_balance(chain):
    for block, sender, recipient, tokens in (
        (3, 10, 2, 4),
        (1, 0, 10, 9),
        (2, 10, 10, 5),
        (4, 2, 3, 1),
    ):
        chain.sealed(
            "Transfer", block, from_address=sender, to_address=recipient, tokens=tokens
        )
    statement_df = holder_statement(chain.dataset().transfers, address(10).upper())
    assert collect_sorted_rows(
        statement_df, "block_number", "counterparty", "change", "balance"
    ) == [
        (1, address(0), 9, 9),
        (2, address(10), 0, 9),
        (3, address(2), -4, 5),
    ]


def test_bucketed_history_avoids_shuffle_on_allocation_id(spark, tmp_path):
    folder = str(sample_folder("sf0.001"))
    store_path = str(tmp_path / "it's a store")
    with stopped_at("buckets"):
        write_buckets(Dataset(spark, folder), store_path, 2)
    with pytest.raises(ConfigurationError, match="no bucketed history"):
        BucketedDataset(spark, folder, store_path)
    write_buckets(Dataset(spark, folder), store_path, 3)

    dataset = BucketedDataset(session_with(spark, NO_BROADCAST), folder, store_path)
    views = {
        "allocation_states": allocation_states(
            dataset.allocations, dataset.rewards, dataset.fees, dataset.curation
        ),
        "open_allocations": open_allocations(dataset.allocations),
    }
    for name, df in views.items():
        assert not re.search(
            r"Exchange \w+\(allocation_id|Broadcast", physical_plan(df)
        )
        assert_matches_sql(df, folder, get_sql(name))
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []
