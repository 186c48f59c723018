"""Stored history tables: initial import, sealing the tip into history, and gap repair.

The tables are append-only. Each append is committed together with the table's sealed block watermark,
so a run that is interrupted between two tables can safely be rerun.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    lit,
    spark_partition_id,
    xxhash64,
)

from blockweir.errors import ConfigurationError
from blockweir.functions.amounts import to_amount, total
from blockweir.functions.events import POSITION, window_start
from blockweir.ingest.staging import DESTINATION, StagingArea
from blockweir.ingest.tip import to_history_rows, decode_for_tables
from blockweir.operators.combine import union_all
from blockweir.operators.running import running_total, with_running_measures
from blockweir.session import run_concurrently
from blockweir.sources.blocks import (
    BUCKET_BLOCKS,
    MAX_BLOCK_NUMBER,
    BlockRange,
    find_block_clusters,
)
from blockweir.sources.catalog import Catalog
from blockweir.sources.feed import Feed
from blockweir.sources.schemas import HISTORY_TABLES, HistoryTable
from blockweir.sources.scratch import scratch_folder, scratch_path
from blockweir.sources.stored import BlockTable

_INITIAL_SEAL_STATE = {"sealed_block": -1, "last_seq": -1, "is_imported": False}


class HistoryStore:
    """Manages the seven history tables under ``<folder>/history``."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket_blocks: int = BUCKET_BLOCKS
    ):
        self.spark = spark
        self._bucket_blocks = bucket_blocks
        self.tables = {
            table: BlockTable(
                spark,
                f"{folder}/history/{table.name}",
                table.schema,
                bucket_blocks,
                searched_by=table.searched_by,
            )
            for table in HISTORY_TABLES
        }

    def sealed_blocks(self) -> dict[HistoryTable, int]:
        """Return the highest sealed block of each table, or -1 for an empty table."""
        return {table: self._notes(table)["sealed_block"] for table in self.tables}

    def import_history(self, history_dfs: Mapping[HistoryTable, DataFrame]) -> None:
        """Import existing history, skipping tables that are already imported. Must run before sealing."""
        pending_tables = [
            table for table in history_dfs if not self._notes(table)["is_imported"]
        ]
        for table in pending_tables:
            if self._notes(table) != _INITIAL_SEAL_STATE:
                raise ConfigurationError(
                    f"{self.tables[table].path} already has sealed events; import comes first"
                )
        run_concurrently(
            self.spark,
            lambda table: self._copy(history_dfs[table], self.tables[table]),
            pending_tables,
        )

    def seal(self, feed: Feed, through_block: int = MAX_BLOCK_NUMBER) -> None:
        """Append each table's tip. Set ``through_block`` to exclude later blocks that may still be reorganised."""
        tip_ranges = {
            table: BlockRange(block + 1, through_block)
            for table, block in self.sealed_blocks().items()
        }
        with scratch_folder(self.spark, "seal") as scratch_dir:
            self._append(
                decode_for_tables(feed, tip_ranges), feed.catalog, f"{scratch_dir}/tips"
            )
        run_concurrently(self.spark, BlockTable.create, self.tables.values())

    def repair(self, feed: Feed) -> DataFrame:
        """Insert and return the accepted logs that are missing from the sealed block ranges."""
        sealed_ranges = {
            table: BlockRange(last=block)
            for table, block in self.sealed_blocks().items()
        }
        refetched_ranges = find_block_clusters(
            feed.within(*sealed_ranges.values()).logs, self._bucket_blocks
        )
        existing_df = union_all(
            block_table.read(*refetched_ranges).select(
                *POSITION, lit(table.name).alias("history_table")
            )
            for table, block_table in self.tables.items()
        )
        missing_df = decode_for_tables(feed, sealed_ranges).join(
            existing_df, ["history_table", *POSITION], "left_anti"
        )
        return self._append(
            missing_df, feed.catalog, scratch_path(self.spark, "repairs")
        )

    def growth_since(self, sealed_blocks: Mapping[HistoryTable, int]) -> DataFrame:
        """Return row counts as of ``sealed_blocks`` and current row and token totals, per table and event."""
        events = union_all(
            block_table.read().select(
                lit(table.name).alias("history_table"),
                "event_name",
                "block_number",
                (col("block_number") <= sealed_blocks[table]).alias("was_sealed"),
                to_amount(table.main_amount).alias("tokens"),
            )
            for table, block_table in self.tables.items()
        )
        return events.groupBy("history_table", "event_name").agg(
            count_if("was_sealed").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.max("block_number").alias("last_block"),
            total("tokens").alias("tokens_total"),
        )

    def _notes(self, table: HistoryTable) -> dict[str, int]:
        return {**_INITIAL_SEAL_STATE, **self.tables[table].notes()}

    def _copy(self, df: DataFrame, target_table: BlockTable) -> None:
        task = col("task")
        bucket = window_start(self._bucket_blocks)
        stats_df = df.withColumn("task", spark_partition_id()).agg(
            F.max("block_number"),
            F.max("seq"),
            approx_count_distinct(xxhash64(task, bucket)),
            approx_count_distinct(task) + approx_count_distinct(bucket),
        )
        sealed_block, last_seq, num_files, num_files_if_sorted = stats_df.fillna(
            -1
        ).first()
        # History is usually roughly sorted by block, which keeps the file count low without a shuffle.
        output_df = (
            df if num_files <= 2 * num_files_if_sorted else target_table.clustered(df)
        )
        seal_state = {
            "sealed_block": sealed_block,
            "last_seq": last_seq,
            "is_imported": True,
        }
        target_table.append(output_df, BlockRange(last=sealed_block), seal_state)

    def _append(self, df: DataFrame, catalog: Catalog, staging_path: str) -> DataFrame:
        staging = StagingArea(
            df.withColumn(DESTINATION, col("history_table")),
            staging_path,
            self._bucket_blocks,
        )
        staged_df = staging.all_rows().drop(DESTINATION)
        stats_df = staged_df.groupBy("history_table").agg(
            F.min("block_number"), F.max("block_number"), F.count("*")
        )
        tables_by_name = {table.name: table for table in self.tables}

        def append_to_table(stats: Row) -> None:
            name, first_block, last_block, count = stats
            table = tables_by_name[name]
            state = self._notes(tables_by_name[name])
            history_df = to_history_rows(staging.rows_for(name), table, catalog)
            numbered_df = with_running_measures(
                history_df, [], POSITION, nth=running_total(lit(1))
            )
            numbered_df = numbered_df.select(
                (col("nth") + state["last_seq"]).alias("seq"), *history_df.columns
            )
            new_state = {
                "sealed_block": max(state["sealed_block"], last_block),
                "last_seq": state["last_seq"] + count,
            }
            self.tables[table].append(
                numbered_df, BlockRange(first_block, last_block), new_state
            )

        run_concurrently(self.spark, append_to_table, stats_df.collect())
        return staged_df
