"""Reports on the status and contents of the event index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blockweir.adhoc.declared import ALL_EVENTS_VIEW, write_starter_views
from blockweir.adhoc.query import EXAMPLE_VIEWS, run_sql
from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.functions.events import POSITION
from blockweir.ingest.live import LiveDataset
from blockweir.plans import browse, sketches
from blockweir.plans.escrow import ACCOUNT_KEYS
from blockweir.sources.blocks import MAX_BLOCK_NUMBER, BlockRange
from blockweir.sources.dataset import Dataset, Source
from blockweir.sources.files import Folder
from blockweir.sources.schemas import ESCROW
from blockweir.sources.scratch import scratch_folder


def index_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coverage of every event table, including empty tables."""
    data = Dataset.of(spark, source)
    return browse.index_status(data.manifest, data.all_events())


def live_table_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each event table's parameters, flagging required SQL casts, with row counts across history and tip."""
    data = LiveDataset.of(spark, source)
    return browse.table_catalog(data.catalog, data.all_events())


def event_table_scan(
    spark: SparkSession,
    source: Source,
    table: str = "subgraph_service__allocation_created",
    from_block: int = 0,
    to_block: int = MAX_BLOCK_NUMBER,
) -> DataFrame:
    """Read an event table over a block range, including each row's entity ID."""
    return Dataset.of(spark, source).event_table(
        table, BlockRange(from_block, to_block), check_every_file=True
    )


def hot_sealed_union(spark: SparkSession, source: Source) -> DataFrame:
    """Union the curation events from sealed history and the tip."""
    columns = (
        "tier",
        "event_name",
        "block_timestamp",
        "tx_hash",
        "curator",
        "deployment_id",
        "tokens",
        "signal",
    )
    return LiveDataset.of(spark, source).curation.select(*POSITION, *columns)


def recent_rows(
    spark: SparkSession,
    source: Source,
    table: str | None = None,
    limit: int = browse.RECENT_ROWS,
) -> DataFrame:
    """Return the latest rows across history and tip for ``table``, or for each escrow event type by default."""
    data = LiveDataset.of(spark, source)
    if table is not None:
        events = data.event_table(table).withColumn("event_name", lit(table))
        positions = data.possible_positions([table]).withColumn(
            "event_name", lit(table)
        )
        return browse.recent_rows(
            browse.filter_recent_blocks(events, positions, limit).drop("event_name"),
            limit,
        )
    recent_events = browse.filter_recent_blocks(
        data.escrow, data.possible_positions(ESCROW.event_tables), limit
    )
    latest_rows = browse.recent_rows_per_event(recent_events, limit)
    return latest_rows.select(
        "event_name",
        "recency",
        *POSITION,
        "block_timestamp",
        "tx_hash",
        *ACCOUNT_KEYS,
        "tokens",
    )


def unclosed_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Return allocations and disputes that were opened and never closed."""
    data = Dataset.of(spark, source)
    return browse.unclosed_entities(data.allocations, data.disputes)


def adhoc_sql(
    spark: SparkSession, source: Source, query: str = "SELECT * FROM queue_with_fees"
) -> DataFrame:
    """Run SQL with the example views loaded; the default query returns the queue with each entry's past fees."""
    return cast_amounts_to_string(
        run_sql(Dataset.of(spark, source), query, EXAMPLE_VIEWS)
    )


def declared_name_sql(
    spark: SparkSession, source: Source, query: str = f"TABLE {ALL_EVENTS_VIEW}"
) -> DataFrame:
    """Run SQL with the starter views loaded; the default query returns all live events with parameters as declared."""
    data = LiveDataset.of(spark, source).decoded_once()
    with scratch_folder(spark, "views") as path:
        views_dir = Folder(spark, path)
        write_starter_views(data.catalog, views_dir)
        return run_sql(data, query, views_dir)


def approx_active_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct address counts per role, both monthly and all-time."""
    data = Dataset.of(spark, source)
    return sketches.approx_active_accounts(
        data.curation, data.allocations, data.escrow, data.transfers
    )


def approx_busiest_deployments(
    spark: SparkSession, source: Source, limit: int = sketches.TOP_DEPLOYMENTS_LIMIT
) -> DataFrame:
    """Return the approximate top deployments by event count."""
    data = Dataset.of(spark, source)
    return sketches.approx_busiest_deployments(
        [data.curation, data.allocations, data.rewards, data.fees], limit
    )
