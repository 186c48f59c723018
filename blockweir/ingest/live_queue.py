"""Build the current queue of unserved deployments from sealed history and new raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockweir.ingest.quarantine import decode_or_quarantine
from blockweir.ingest.tip import (
    to_history_rows,
    target_history_table,
    unsealed_blocks,
    union_with_tip,
)
from blockweir.plans.queue import port_queue
from blockweir.session import run_concurrently
from blockweir.sources.blocks import ALL_BLOCKS
from blockweir.sources.feed import Feed
from blockweir.sources.schemas import ALLOCATIONS, CURATION, HistoryTable
from blockweir.sources.scratch import materialized
from blockweir.sources.stored import BlockTable

# The event tables that the queue depends on.
QUEUE_TABLES = [*CURATION.event_tables, *ALLOCATIONS.event_tables]


def live_port_queue(
    curation: DataFrame,
    allocations: DataFrame,
    feed: Feed,
    quarantine: BlockTable,
    threshold: int | None = None,
) -> DataFrame:
    """Build the queue from history and the tip, optionally filtered to net signal above ``threshold`` whole units.

    Overwrites ``quarantine`` with the rejected curation and allocation logs, so that an unexpected
    entry can be traced to an allocation close that was malformed or has no block header yet.
    """
    histories = {CURATION: curation, ALLOCATIONS: allocations}
    tip_ranges = dict(
        zip(
            histories,
            run_concurrently(
                curation.sparkSession, unsealed_blocks, histories.values()
            ),
        )
    )
    is_accepted = col("reason").isNull()
    logs = decode_or_quarantine(feed.only(QUEUE_TABLES))
    logs = materialized(
        logs.filter(~is_accepted | target_history_table(tip_ranges).isNotNull())
    )
    quarantine.replace(
        quarantine.clustered(logs.filter(~is_accepted).select(quarantine.schema.names)),
        ALL_BLOCKS,
    )

    def with_tip(history: DataFrame, table: HistoryTable) -> DataFrame:
        return union_with_tip(
            history, to_history_rows(logs.filter(is_accepted), table, feed.catalog)
        )

    queue = port_queue(with_tip(curation, CURATION), with_tip(allocations, ALLOCATIONS))
    return queue if threshold is None else queue.filter(col("net_signal") > threshold)
