"""Queries for inspecting the index: coverage, latest rows and event lookup by id."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    to_json,
)

from blockweir.errors import RefusedRequestError
from blockweir.functions.events import POSITION, entity_id, is_event, position
from blockweir.operators.combine import union_all
from blockweir.operators.ranking import newest_first, top_per_key, top_rows
from blockweir.plans.allocations import unclosed_creations
from blockweir.plans.disputes import unresolved_disputes
from blockweir.sources.blocks import BUCKET_BLOCKS, find_block_clusters, in_blocks
from blockweir.sources.catalog import Catalog, Event, collect_config_rows
from blockweir.sources.inputs import literal_table
from blockweir.sources.schemas import HistoryTable, event_table_name
from blockweir.sources.scratch import materialized

RECENT_ROWS = 100

# Maximum number of requested ids that a lookup broadcasts to filter its table scans.
MAX_BROADCAST_IDS = 500_000

# ABI types stored as strings that need a cast in SQL: uint256 to sum and compare correctly, bool to act as a boolean.
TYPE_FLAGS = {"uint256": "big_int", "bool": "text_bool"}

# The key column and main amount column of each view.
_VIEW_SUMMARY_COLUMNS = {
    "deployment_signal": ("deployment_id", "net_signal"),
    "allocation_states": ("id", "allocated_tokens"),
    "epoch_totals": ("id", "query_fees_collected"),
    "dispute_outcomes": ("id", "deposit"),
    "escrow_ledger": ("id", "amount"),
}
_ENTITY_ID = r"\A([0-9]{12,})-([0-9]{6,})\z"


def index_status(manifest: DataFrame, events: Iterable[DataFrame]) -> DataFrame:
    """Return the row count and block range of each allowlisted event, including events that were never emitted."""
    allowlist = literal_table(
        manifest.sparkSession,
        (
            (contract.address, event, event_table_name(contract.contract_alias, event))
            for contract in collect_config_rows(manifest)
            for event in contract.event_names
        ),
        "address string, event_name string, table_name string",
    )
    coverage = (
        union_all(df.select("address", "event_name", "block_number") for df in events)
        .groupBy("address", "event_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )
    return (
        allowlist.join(coverage, ["address", "event_name"], "left")
        .fillna({"n_rows": 0})
        .drop("address", "event_name")
    )


def table_catalog(catalog: Catalog, events: Iterable[DataFrame]) -> DataFrame:
    """List each allowlisted event's parameters with their ``TYPE_FLAGS``, plus its row count and latest entity id."""
    events = union_all(df.select("table_name", *POSITION) for df in events)
    parameters = literal_table(
        events.sparkSession,
        (
            (event.table_name, index, parameter.name, parameter.abi_type)
            for event in catalog.listed
            for index, parameter in enumerate(event.parameters)
        ),
        "table_name string, param_index int, param_name string, abi_type string",
    )
    coverage = (
        events.groupBy("table_name")
        .agg(F.count("*").alias("n_rows"), F.max(position()).alias("newest"))
        .select("table_name", "n_rows", "newest.*")
        .select("table_name", "n_rows", entity_id().alias("newest_id"))
    )
    flagged = parameters.withColumns(
        {flag: col("abi_type") == abi_type for abi_type, flag in TYPE_FLAGS.items()}
    )
    return flagged.join(coverage, "table_name", "left").fillna({"n_rows": 0})


def view_listing(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given views into one listing of ``view_name``, ``id``, ``status`` (null if absent) and ``amount``."""

    def select_summary_columns(name: str, df: DataFrame) -> DataFrame:
        key_col, amount_col = _VIEW_SUMMARY_COLUMNS[name]
        status = col("status") if "status" in df.columns else lit(None).cast("string")
        return df.select(lit(name), col(key_col).cast("string"), status, amount_col)

    return union_all(
        select_summary_columns(*view).toDF("view_name", "id", "status", "amount")
        for view in views.items()
    )


def filter_recent_blocks(
    events: DataFrame, candidate_positions: DataFrame, limit: int
) -> DataFrame:
    """Filter ``events`` to recent blocks that contain the latest ``limit`` rows of each ``event_name``.

    ``candidate_positions`` must include the name and position of every event, and may be a superset. It gives a
    cutoff block per name, and the lookback grows until enough ``events`` match, so none of the latest are missed.
    """
    lookback_rows = 2 * max(limit, 1)
    while True:
        latest_positions = top_per_key(
            candidate_positions, ["event_name"], newest_first(), lookback_rows, "_rank"
        )
        cutoffs = (
            latest_positions.groupBy("event_name")
            .agg(F.min("block_number"), F.count("*"))
            .collect()
        )
        predicates = (
            is_event(name) & (col("block_number") >= block)
            for name, block, _ in cutoffs
        )
        recent_events = events.filter(reduce(or_, predicates, lit(False)))
        truncated_names = [name for name, _, count in cutoffs if count == lookback_rows]
        event_counts = (
            dict(recent_events.groupBy("event_name").count().collect())
            if truncated_names
            else {}
        )
        if all(event_counts.get(name, 0) >= limit for name in truncated_names):
            return recent_events
        lookback_rows *= 8


def recent_rows(events: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``limit`` events, ranked from 1 in the ``recency`` column."""
    return top_rows(events, newest_first(), limit, "recency")


def recent_rows_per_event(events: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Compute ``recent_rows`` for each ``event_name`` of a history table in a single pass."""
    return top_per_key(events, ["event_name"], newest_first(), limit, "recency")


def unclosed_entities(allocations: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the creation event of every allocation and dispute that is still open."""
    open_entities = {
        "allocation": unclosed_creations(allocations),
        "dispute": unresolved_disputes(disputes),
    }
    return union_all(
        df.select(
            lit(entity).alias("entity"),
            *POSITION,
            col(f"{entity}_id").alias("id"),
            "indexer",
        )
        for entity, df in open_entities.items()
    )


def entity_lookup(
    history: Mapping[HistoryTable, DataFrame],
    ids: DataFrame | str,
    extra_tables: Mapping[Event, DataFrame] | None = None,
) -> DataFrame:
    """Look up events for one entity id or a DataFrame's ``entity_id`` column, with their parameters as JSON.

    ``history_table`` is ``none`` for unmatched ids. For events in ``extra_tables`` (event tables outside
    history), it is the event's own table name. Raises ``RefusedRequestError`` for a malformed id.
    """
    if isinstance(ids, str):
        spark = next(iter(history.values())).sparkSession
        ids = literal_table(spark, [(ids,)], "entity_id string")
    parsed_ids = _parse_entity_ids(ids)
    block_filter = in_blocks(*find_block_clusters(parsed_ids, BUCKET_BLOCKS))
    tables = [(table.name, table.parameters, df) for table, df in history.items()]
    for event, df in (extra_tables or {}).items():
        tables.append(
            (
                event.table_name,
                event.columns,
                df.withColumn("event_name", lit(event.name)),
            )
        )
    payload_cols = [f"_parameters_{index}" for index in range(len(tables))]
    events = union_all(
        df.filter(block_filter).select(
            *POSITION,
            lit(name).alias("history_table"),
            "event_name",
            "tx_hash",
            "block_timestamp",
            struct(*parameters).alias(payload_col),
        )
        for payload_col, (name, parameters, df) in zip(
            payload_cols, tables, strict=True
        )
    )
    # Spark pushes a semi join down to each table of a union. With a broadcast, this drops unmatched events before
    # the shuffle. Without one it saves nothing, and makes each task hold two sorts per table.
    if parsed_ids.count() <= MAX_BROADCAST_IDS:
        events = events.join(broadcast(parsed_ids), list(POSITION), "left_semi")
    result = parsed_ids.join(events, list(POSITION), "left").withColumn(
        "payload", coalesce(*map(to_json, payload_cols))
    )
    return result.fillna({"history_table": "none"}).drop(*POSITION, *payload_cols)


def _parse_entity_ids(ids: DataFrame) -> DataFrame:
    def extract_number(group: int) -> Column:
        return regexp_extract("entity_id", _ENTITY_ID, group).try_cast("long")

    parsed_ids = (
        ids.select("entity_id")
        .distinct()
        .withColumns(
            {"block_number": extract_number(1), "log_index": extract_number(2)}
        )
    )
    parsed_ids = materialized(parsed_ids)
    malformed = parsed_ids.filter(
        col("block_number").isNull() | col("log_index").isNull()
    ).first()
    if malformed:
        raise RefusedRequestError(
            f"{malformed.entity_id!r} is not an entity id such as 000380000000-000012"
        )
    return parsed_ids
