"""Reports on raw logs and end-to-end runs of the ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.functions.events import LOG_KEY, POSITION
from blockweir.ingest import decoding, quarantine, routing
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.history_store import HistoryStore
from blockweir.ingest.reorg import UnfinalisedTip, with_remined_block
from blockweir.ingest.windowed_backfill import WindowedBackfill
from blockweir.plans.allocations import allocation_states
from blockweir.plans.balances import holder_statement
from blockweir.sources.blocks import FETCH_WINDOW_BLOCKS
from blockweir.sources.bucketed import BucketedDataset, write_buckets
from blockweir.sources.dataset import Dataset, Source
from blockweir.sources.event_tables import event_listing, concat_values
from blockweir.sources.inputs import literal_table
from blockweir.sources.schemas import TRANSFERS
from blockweir.sources.scratch import scratch_path


def select_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated allowlisted logs with their event table and delivery count."""
    data = Dataset.of(spark, source)
    return routing.deduplicate_listed_logs(data.logs, data.catalog)


def unlisted_event_census(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize non-allowlisted events emitted by watched contracts."""
    data = Dataset.of(spark, source)
    return routing.summarize_unlisted_events(data.logs, data.catalog)


def attach_block_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw log with its block timestamp."""
    data = Dataset.of(spark, source)
    return routing.attach_block_timestamps(
        data.logs.select(*LOG_KEY, "tx_hash").distinct(), data.headers
    )


def decode_events(spark: SparkSession, source: Source) -> DataFrame:
    """Decode the fixed-size parameters of well-formed allowlisted logs to lossless strings."""
    data = Dataset.of(spark, source)
    return decoding.decode_static_parameters(data.logs, data.catalog)


def decode_dynamic_bytes(spark: SparkSession, source: Source) -> DataFrame:
    """Decode the variable-length parameters of well-formed allowlisted logs."""
    data = Dataset.of(spark, source)
    return decoding.decode_dynamic_parameters(data.logs, data.catalog)


def log_rejects(
    spark: SparkSession, source: Source, quarantine_path: str | None = None
) -> DataFrame:
    """Quarantine allowlisted logs that cannot be stored and return the quarantined rows with rejection reasons."""
    table = quarantine.quarantine_table(
        spark, quarantine_path or scratch_path(spark, "quarantine")
    )
    quarantine.quarantine_rejects(Dataset.of(spark, source).feed, table)
    return table.read().select(*LOG_KEY, "table_name", "tx_hash", "reason")


def refetch_plan(
    spark: SparkSession, source: Source, window_blocks: int = FETCH_WINDOW_BLOCKS
) -> DataFrame:
    """Return the block ranges that need to be refetched."""
    return quarantine.refetch_plan(Dataset.of(spark, source).feed, window_blocks)


def backfill_event_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Run a full backfill and return the contents of all event tables."""
    data = Dataset.of(spark, source)
    store = _create_scratch_event_store(data)
    store.backfill(data.logs, data.headers)
    return event_listing(store.events())


def backfill_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Run a full backfill and return its write metrics: stored events, rejected logs and numeric overflows."""
    data = Dataset.of(spark, source)
    report = _create_scratch_event_store(data).backfill(data.logs, data.headers)
    return literal_table(
        spark, report.rows(), "measure string, subject string, n bigint"
    )


def backfill_resume(
    spark: SparkSession, source: Source, window_blocks: int = FETCH_WINDOW_BLOCKS
) -> DataFrame:
    """Stop a backfill halfway, resume it and summarize log outcomes per window."""
    data = Dataset.of(spark, source)
    store = _create_scratch_event_store(data)
    first_run = WindowedBackfill(store, data.logs, data.headers, window_blocks)
    first_run.run(max_windows=first_run.pending().count() // 2)
    second_run = WindowedBackfill(store, data.logs, data.headers, window_blocks)
    second_run.run()
    return second_run.summary()


def allowlist_extension_backfill(
    spark: SparkSession,
    source: Source,
    contract_alias: str = "curation",
    event_name: str = "Collected",
) -> DataFrame:
    """Add an event to a contract's allowlist and return its backfilled table."""
    data = Dataset.of(spark, source)
    events = _create_scratch_event_store(data).extend_allowlist(
        data.logs, data.headers, contract_alias, event_name
    )
    leading_columns = [*POSITION, "block_timestamp", "tx_hash"]
    return events.select(
        *leading_columns,
        *events.drop(*leading_columns, "block_hash", "address").columns
    )


def seal_tip(spark: SparkSession, source: Source) -> DataFrame:
    """Seal the tip into a copy of history and return before and after row counts per table and event."""
    data = Dataset.of(spark, source)
    store = _copy_history(data)
    initial_sealed_blocks = store.sealed_blocks()
    store.seal(data.feed)
    return cast_amounts_to_string(store.growth_since(initial_sealed_blocks))


def history_gap_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Merge missing events into a copy of sealed history and return the inserted rows."""
    data = Dataset.of(spark, source)
    inserted = _copy_history(data).repair(data.feed)
    return inserted.select(
        "history_table",
        *POSITION,
        "event_name",
        "tx_hash",
        "block_timestamp",
        concat_values()
    )


def reorg_rollback(spark: SparkSession, source: Source) -> DataFrame:
    """Delete stored logs orphaned by a reorg and return them with the blocks that re-mined their transactions."""
    data = Dataset.of(spark, source)
    tip = UnfinalisedTip(spark, scratch_path(spark, "tip"))
    tip.add_new(data.logs, data.catalog)
    return with_remined_block(tip.roll_back(data.headers), data.logs, data.headers)


def stored_holder_statement(
    spark: SparkSession, source: Source, address: str | None = None
) -> DataFrame:
    """Return an address's account statement, using Bloom filter lookups on a stored copy of the transfers."""
    store = HistoryStore(spark, scratch_path(spark, "history"))
    store.import_history(
        {TRANSFERS: Dataset.of(spark, source).transfers.select(TRANSFERS.schema.names)}
    )
    return cast_amounts_to_string(
        holder_statement(store.tables[TRANSFERS].read(), address)
    )


def bucketed_allocation_states(
    spark: SparkSession, source: Source, buckets: int | None = None
) -> DataFrame:
    """Compute allocation states from a copy of sealed history bucketed by allocation."""
    data = Dataset(spark, Dataset.of(spark, source).folder)
    bucket_path = scratch_path(spark, "buckets")
    write_buckets(data, bucket_path, buckets)
    bucketed = BucketedDataset(spark, data.folder, bucket_path)
    return cast_amounts_to_string(
        allocation_states(
            bucketed.allocations, bucketed.rewards, bucketed.fees, bucketed.curation
        )
    )


def _create_scratch_event_store(data: Dataset) -> EventStore:
    return EventStore(data.spark, scratch_path(data.spark, "events"), data.catalog)


def _copy_history(data: Dataset) -> HistoryStore:
    store = HistoryStore(data.spark, scratch_path(data.spark, "history"))
    store.import_history(data.all_history())
    return store
