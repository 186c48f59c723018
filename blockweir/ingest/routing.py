"""Route raw logs to event tables and attach block timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    lower,
)

from blockweir.functions.events import LOG_KEY
from blockweir.sources.catalog import Catalog
from blockweir.sources.inputs import literal_table


def route_logs(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Lowercase ``address`` and add ``table_name`` and ``event_name``, which are null unless the log is allowlisted.

    Event signatures are not unique across contracts, so the join uses both the address and the first topic.
    """
    routes = literal_table(
        logs.sparkSession,
        (
            (
                contract.address,
                event.topic0,
                contract.start_block,
                contract.end_block,
                event.table_name,
                event.name,
            )
            for contract in catalog.contracts
            for event in contract.listed
        ),
        "emitter string, topic0 string, start_block bigint, end_block bigint, table_name string, event_name string",
    )
    return (
        logs.join(
            broadcast(routes), _is_watched() & (_first_topic() == col("topic0")), "left"
        )
        .withColumn("address", lower("address"))
        .drop("emitter", "topic0", "start_block", "end_block")
    )


def filter_watched_logs(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter to logs from watched contracts, adding ``contract_alias`` and ``version`` (the catalog index)."""
    watched_contracts = literal_table(
        logs.sparkSession,
        (
            (version, c.alias, c.address, c.start_block, c.end_block)
            for version, c in enumerate(catalog.contracts)
        ),
        "version int, contract_alias string, emitter string, start_block bigint, end_block bigint",
    )
    return logs.join(broadcast(watched_contracts), _is_watched()).drop(
        "emitter", "start_block", "end_block"
    )


def filter_listed_logs(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter to allowlisted logs, keeping duplicates."""
    return route_logs(logs, catalog).filter(col("table_name").isNotNull())


def deduplicate_listed_logs(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per allowlisted log, valid or not, with its delivery count in ``copies``."""
    listed_logs = filter_listed_logs(logs, catalog)
    return listed_logs.groupBy(*LOG_KEY, "table_name", "address", "tx_hash").agg(
        count("*").alias("copies")
    )


def attach_block_timestamps(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``block_timestamp``, which is null if no header matches the log's block number and hash."""
    timestamps = headers.select(
        "block_number", "block_hash", "block_timestamp"
    ).distinct()
    return logs.join(timestamps, ["block_number", "block_hash"], "left")


def summarize_unlisted_events(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize non-allowlisted events from watched contracts. An unknown topic suggests a contract upgrade."""
    declared_events = literal_table(
        logs.sparkSession,
        (
            (version, event.topic0, event.name, event.name in contract.allowlist)
            for version, contract in enumerate(catalog.contracts)
            for event in contract.declared
        ),
        "version int, topic0 string, event_name string, is_listed boolean",
    )
    return (
        filter_watched_logs(logs, catalog)
        .withColumn("topic0", coalesce(_first_topic(), lit("none")))
        .join(broadcast(declared_events), ["version", "topic0"], "left")
        .filter(~col("is_listed").eqNullSafe(True))
        .groupBy("contract_alias", "topic0", "event_name")
        .agg(
            count_distinct(*LOG_KEY).alias("logs"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def _is_watched() -> Column:
    in_block_range = col("block_number").between(col("start_block"), col("end_block"))
    return (lower("address") == col("emitter")) & in_block_range


def _first_topic() -> Column:
    return lower(get("topics", 0))
