"""The tip: events that are in the raw logs but newer than anything sealed into history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from blockweir.ingest.decoding import decode_events
from blockweir.sources.blocks import BlockRange, block_span, in_blocks
from blockweir.sources.catalog import Catalog
from blockweir.sources.feed import Feed
from blockweir.sources.schemas import ENVELOPE, HistoryTable


def unsealed_blocks(history: DataFrame) -> BlockRange:
    """Return the range after the highest block in ``history``, or all blocks if it is empty."""
    return BlockRange(first=block_span(history).last + 1)


def belongs_to_table(table: HistoryTable) -> Column:
    """Return a predicate matching decoded events that belong to the given history table."""
    return col("table_name").isin(*table.event_tables)


def target_history_table(blocks_by_table: Mapping[HistoryTable, BlockRange]) -> Column:
    """Return the name of an allowlisted log's history table, or null if it is outside that table's block range."""
    return coalesce(
        *(
            when(belongs_to_table(table) & in_blocks(blocks), table.name)
            for table, blocks in blocks_by_table.items()
        )
    )


def decode_for_tables(
    feed: Feed, blocks_by_table: Mapping[HistoryTable, BlockRange]
) -> DataFrame:
    """Decode the events in each table's block range in a single pass, adding ``history_table``."""
    table_names = [name for table in blocks_by_table for name in table.event_tables]
    decoded_df = decode_events(feed.only(table_names).within(*blocks_by_table.values()))
    return decoded_df.withColumn(
        "history_table", target_history_table(blocks_by_table)
    ).dropna(subset="history_table")


def to_history_rows(df: DataFrame, table: HistoryTable, catalog: Catalog) -> DataFrame:
    """Select the decoded events that belong to ``table`` and project them to its schema, excluding ``seq``."""
    events = catalog.only(table.event_tables).listed
    schema = table.schema

    def build_expr(name: str) -> str:
        cases = [
            f"WHEN '{event.name}' THEN {event.columns.index(name)}"
            for event in events
            if name in event.columns
        ]
        value_expr = (
            f"values[CASE event_name {' '.join(cases)} END]" if cases else "NULL"
        )
        return f"try_cast({value_expr} AS {schema[name].dataType.simpleString()}) AS {name}"

    return df.filter(belongs_to_table(table)).selectExpr(
        *ENVELOPE, "event_name", *map(build_expr, table.parameters)
    )


def union_with_tip(history: DataFrame, tip: DataFrame) -> DataFrame:
    """Union history with the tip, adding a ``tier`` column set to ``sealed`` or ``hot``."""
    hot_df = tip.withColumn("tier", lit("hot"))
    return history.withColumn("tier", lit("sealed")).unionByName(
        hot_df, allowMissingColumns=True
    )
