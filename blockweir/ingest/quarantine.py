"""Quarantine for rejected allowlisted logs, with the rejection reason and the original topics and data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from blockweir.functions.events import LOG_KEY, window_start
from blockweir.ingest.decoding import decode_error_reason, decode_values, classify_logs
from blockweir.ingest.routing import route_logs, filter_watched_logs
from blockweir.operators.ranking import top_per_key
from blockweir.sources.blocks import ALL_BLOCKS, FETCH_WINDOW_BLOCKS, BlockRange
from blockweir.sources.catalog import Catalog
from blockweir.sources.event_tables import REJECTED_SCHEMA, unpack_values
from blockweir.sources.feed import Feed
from blockweir.sources.schemas import ENVELOPE, LONG, TEXT, struct
from blockweir.sources.stored import BlockTable

NO_HEADER = "no_header"
REASONS = ("bad_topics", "bad_data", NO_HEADER, "orphaned")
RELEASED = "released"

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = struct(
    block_number=LONG,
    block_hash=TEXT,
    log_index=LONG,
    table_name=TEXT,
    tx_hash=TEXT,
    reason=TEXT,
    address=TEXT,
    topics=ArrayType(TEXT),
    data=TEXT,
)


def quarantine_table(spark: SparkSession, path: str) -> BlockTable:
    """Return the quarantine table at ``path``."""
    return BlockTable(spark, path, QUARANTINE_SCHEMA)


def get_rejected_logs(feed: Feed) -> DataFrame:
    """Return the allowlisted logs that fail validation, in the quarantine schema."""
    return (
        classify_logs(feed)
        .filter(col("reason").isNotNull())
        .select(QUARANTINE_SCHEMA.names)
    )


def quarantine_rejects(
    feed: Feed, table: BlockTable, blocks: BlockRange = ALL_BLOCKS
) -> None:
    """Validate ``blocks`` and overwrite that range of ``table`` with the rejected logs. No events are stored."""
    table.replace(table.clustered(get_rejected_logs(feed.within(blocks))), blocks)


def refetch_plan(feed: Feed, window_blocks: int = FETCH_WINDOW_BLOCKS) -> DataFrame:
    """Return the blocks to refetch in each fetch window because of malformed logs or missing headers.

    All logs from watched contracts are checked, since a log with a corrupt first topic could be any event.
    A block can have both problems. Well-formed orphans need no refetch because their block is not canonical.
    """
    has_signature = coalesce(
        get("topics", 0).rlike(r"(?i)\A0x[0-9a-f]{64}\z"), lit(False)
    )
    is_malformed = when(col("table_name").isNull(), ~has_signature).otherwise(
        decode_error_reason(feed.catalog).isNotNull()
    )
    malformed_log_key = when(is_malformed, F.struct(*LOG_KEY))
    block_stats = (
        route_logs(filter_watched_logs(feed.logs, feed.catalog), feed.catalog)
        .groupBy("block_number")
        .agg(size(collect_set(malformed_log_key)).alias("garbled_logs"))
    )
    header_counts = feed.headers.groupBy("block_number").agg(
        count("*").alias("headers")
    )
    is_missing_header = col("headers").isNull()
    return (
        block_stats.join(header_counts, "block_number", "left")
        .filter(is_missing_header | (col("garbled_logs") > 0))
        .groupBy(window_start(window_blocks).alias("window_start"))
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.sum("garbled_logs").alias("garbled_logs"),
            count_if(is_missing_header).alias("missing_headers"),
        )
    )


def decode_or_quarantine(feed: Feed) -> DataFrame:
    """Return allowlisted logs with decoded ``values`` if accepted, or a ``reason`` and raw topics and data if not."""
    is_accepted = col("reason").isNull()
    return classify_logs(feed).select(
        *ENVELOPE,
        "table_name",
        "event_name",
        "reason",
        when(is_accepted, decode_values(feed.catalog)).alias("values"),
        when(~is_accepted, col("topics")).alias("topics"),
        when(~is_accepted, col("data")).alias("data"),
    )


def to_storage_rows(classified_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode accepted logs into rows for their event's partition, and route logs with a ``reason`` to quarantine."""
    is_accepted = col("reason").isNull()
    decoded_df = classified_df.select(
        *ENVELOPE,
        when(is_accepted, decode_values(catalog)).alias("values"),
        when(~is_accepted, F.struct(*REJECTED_SCHEMA.names)).alias("rejected"),
        when(is_accepted, col("table_name")).otherwise(QUARANTINE).alias("table_name"),
    )
    return unpack_values(decoded_df, catalog)


def add_release_records(classified_df: DataFrame, has_waited: Column) -> DataFrame:
    """Add a ``RELEASED`` copy of each accepted log matching ``has_waited``, to release it from quarantine."""
    reasons = when(has_waited & col("reason").isNull(), array("reason", lit(RELEASED)))
    return classified_df.withColumn(
        "reason", explode_outer(reasons.otherwise(array("reason")))
    )


def get_unreleased_logs(stored_df: DataFrame) -> DataFrame:
    """Return the logs that are still quarantined. Only a ``NO_HEADER`` record can be superseded by a second one."""
    status_df = stored_df.select(*LOG_KEY, "tx_hash", "address", "rejected.*")
    latest_df = top_per_key(
        status_df, LOG_KEY, [col("reason") == NO_HEADER, col("reason")], 1, "_rank"
    )
    return latest_df.filter(col("reason") != RELEASED).select(QUARANTINE_SCHEMA.names)
