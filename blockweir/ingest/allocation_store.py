"""A persisted allocations table maintained by incremental merges rather than full rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from blockweir.functions.amounts import AMOUNT, to_amount, coalesce_zero, total
from blockweir.functions.events import LOG_KEY, POSITION, window_start
from blockweir.ingest.tip import to_history_rows, decode_for_tables
from blockweir.operators.combine import upsert
from blockweir.operators.joins import semi_join
from blockweir.plans.allocations import (
    allocation_facts,
    allocation_summaries,
    aggregate_allocation_facts,
)
from blockweir.session import run_concurrently
from blockweir.sources.blocks import (
    BUCKET_BLOCKS,
    FETCH_WINDOW_BLOCKS,
    BlockRange,
    find_block_clusters,
    block_span,
)
from blockweir.sources.feed import Feed
from blockweir.sources.schemas import ALLOCATIONS, FEES, LONG, REWARDS, TEXT, struct
from blockweir.sources.scratch import materialized, scratch_folder
from blockweir.sources.stored import SnapshotTable, open_table, table_exists

_SOURCES = (ALLOCATIONS, REWARDS, FEES)
_WINDOWS_SCHEMA = struct(block_number=LONG, checksum=AMOUNT)
_TIP_FEES_SCHEMA = struct(
    block_number=LONG, log_index=LONG, allocation_id=TEXT, tip_fees=AMOUNT
)


class AllocationStore:
    """Stores the state of every allocation under ``<folder>/allocation_states``.

    Merges are idempotent: tip batches may overlap, repeat or arrive out of order, and an interrupted merge can be
    rerun. Duplicates do not affect first- or latest-event aggregates, but they would inflate sums, so tip fees are
    stored deduplicated and re-aggregated. A checksum of each window's log and header keys detects new data since
    the last merge, and only the blocks around changed windows are decoded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/allocation_states"
        self._tip_fees = SnapshotTable(
            spark, f"{folder}/allocation_tip_fees", _TIP_FEES_SCHEMA
        )
        self._windows = SnapshotTable(
            spark, f"{folder}/allocation_windows", _WINDOWS_SCHEMA
        )

    def is_built(self) -> bool:
        """Return whether a state table exists to merge into."""
        return table_exists(self._spark, self._path)

    def build(
        self, allocations: DataFrame, rewards: DataFrame, fees: DataFrame
    ) -> None:
        """Build the state table from history and record the last block of each source as its high-water mark."""
        history = (allocations, rewards, fees)
        spans = run_concurrently(self._spark, block_span, history)
        for tracking_table in (self._windows, self._tip_fees):
            if tracking_table.version():
                tracking_table.replace(tracking_table.read().limit(0))
        state = aggregate_allocation_facts(allocation_facts(*history)).withColumn(
            "tip_fees", lit(None).cast(AMOUNT)
        )
        high_water_marks = {
            table.name: span.last for table, span in zip(_SOURCES, spans)
        }
        SnapshotTable(self._spark, self._path, state.schema).replace(
            state, high_water_marks
        )

    def merge(self, feed: Feed) -> list[BlockRange]:
        """Merge events above the high-water marks and return the block ranges that were decoded."""
        state_table = open_table(self._spark, self._path)
        high_water_marks = state_table.notes()
        tip_ranges = {
            table: BlockRange(first=high_water_marks[table.name] + 1)
            for table in _SOURCES
        }
        with scratch_folder(self._spark, "allocations") as temp_dir:
            changed_windows = _compute_window_checksums(
                feed.within(*tip_ranges.values())
            ).subtract(self._windows.read())
            changed_windows = materialized(changed_windows, f"{temp_dir}/windows")
            if changed_windows.isEmpty():
                return []
            ranges = [
                cluster.widened_to(FETCH_WINDOW_BLOCKS)
                for cluster in find_block_clusters(changed_windows, BUCKET_BLOCKS)
            ]
            events = materialized(
                decode_for_tables(feed.within(*ranges), tip_ranges),
                f"{temp_dir}/events",
            )
            allocations, rewards, fees = (
                to_history_rows(events, table, feed.catalog) for table in _SOURCES
            )
            new_fees = fees.select(
                *POSITION,
                "allocation_id",
                to_amount("tokens_collected").alias("tip_fees"),
            )
            self._tip_fees.replace(upsert(self._tip_fees.read(), new_fees, *POSITION))
            updates = self._refolded(
                state_table.read(),
                allocation_facts(allocations, rewards, fees).drop("fees"),
            )
            state_table.replace(
                upsert(
                    state_table.read(),
                    materialized(updates, f"{temp_dir}/changed"),
                    "allocation_id",
                )
            )
            self._windows.replace(
                upsert(self._windows.read(), changed_windows, "block_number")
            )
        return ranges

    def read(self) -> DataFrame:
        """Return one summary row per created allocation."""
        state = open_table(self._spark, self._path).read()
        return allocation_summaries(
            state.withColumn("fees", col("fees") + coalesce_zero("tip_fees"))
        )

    def _refolded(self, state: DataFrame, new_facts: DataFrame) -> DataFrame:
        facts = semi_join(state, new_facts, "allocation_id").unionByName(
            new_facts, allowMissingColumns=True
        )
        grouped_fees = semi_join(
            self._tip_fees.read(), new_facts, "allocation_id"
        ).groupBy("allocation_id")
        return aggregate_allocation_facts(facts).join(
            grouped_fees.agg(total("tip_fees").alias("tip_fees")),
            "allocation_id",
            "left",
        )


def _compute_window_checksums(feed: Feed) -> DataFrame:
    """Compute a checksum per fetch window, keyed by its first block, to detect newly arrived logs or headers."""
    window = window_start(FETCH_WINDOW_BLOCKS).alias("block_number")
    log_hashes = feed.logs.select(window, xxhash64(*LOG_KEY).alias("hash"))
    header_hashes = feed.headers.select(
        window, xxhash64("block_number", "block_hash").alias("hash")
    )
    return (
        log_hashes.union(header_hashes)
        .groupBy("block_number")
        .agg(F.sum(col("hash").cast(AMOUNT)).alias("checksum"))
    )
