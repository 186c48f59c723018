"""Access to a folder of input tables."""

from collections.abc import Collection
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from blockweir.errors import RefusedRequestError
from blockweir.functions.events import entity_id, is_event, map_event_label
from blockweir.sources.blocks import ALL_BLOCKS, BlockRange, in_blocks
from blockweir.sources.catalog import Catalog, Event
from blockweir.sources.event_tables import DECODED_SCHEMA, to_event_table
from blockweir.sources.feed import Feed
from blockweir.sources.files import Folder
from blockweir.sources.inputs import read_parquet_stream, literal_table, read_input
from blockweir.sources.schemas import (
    ALLOCATIONS,
    CURATION,
    DISPUTES,
    ENVELOPE,
    ESCROW,
    FEES,
    HISTORY_OF_EVENT_TABLE,
    HISTORY_TABLES,
    REWARDS,
    SCHEMAS,
    TRANSFERS,
    HistoryTable,
)


class Dataset:
    """The input tables at ``<folder>/<name>.parquet``. Tables are loaded lazily, so unused ones may be missing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> Self:
        """Return ``source`` if it is already an instance of this class, otherwise create one from its folder."""
        if isinstance(source, cls):
            return source
        return cls(spark, source.folder if isinstance(source, Dataset) else str(source))

    def history(self, table: HistoryTable, check_every_file: bool = False) -> DataFrame:
        """Read the sealed events in one history table."""
        return read_input(self.spark, self.folder, table.name, check_every_file)

    def follow(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream of its existing and newly arriving files."""
        return read_parquet_stream(
            self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name], files_per_batch
        )

    def all_history(self) -> dict[HistoryTable, DataFrame]:
        """Read all history tables."""
        return {table: self.history(table) for table in HISTORY_TABLES}

    def all_events(self) -> list[DataFrame]:
        """Return DataFrames that together contain every indexed event exactly once.

        Each includes the envelope columns, ``event_name`` and ``table_name``.
        """
        return [
            df.withColumn(
                "table_name",
                map_event_label(
                    {event: name for name, event in table.event_tables.items()}
                ),
            )
            for table, df in self.all_history().items()
        ]

    def event_table_names(self) -> list[str]:
        """Return the names ``event_table`` accepts: those in history plus those allowlisted in the catalog."""
        return sorted(
            {
                *HISTORY_OF_EVENT_TABLE,
                *(event.table_name for event in self.listed_events()),
            }
        )

    def listed_events(self) -> list[Event]:
        """Return the allowlisted events, or an empty list if the folder has no catalog."""
        return (
            self.catalog.listed
            if Folder(self.spark, self.folder).has("contract_manifest.parquet")
            else []
        )

    def unsealable_events(self) -> dict[Event, DataFrame]:
        """Map each allowlisted event that has no history table to its event table."""
        names = [
            name
            for name in self.event_table_names()
            if name not in HISTORY_OF_EVENT_TABLE
        ]
        return {self.catalog.event(name): self.event_table(name) for name in names}

    def event_table(
        self, name: str, blocks: BlockRange = ALL_BLOCKS, check_every_file: bool = False
    ) -> DataFrame:
        """Return the rows for one event type, with ``entity_id``, the envelope and only that event's parameters.

        An allowlisted event with no history table still has its columns, but no sealed rows.
        """
        if name not in HISTORY_OF_EVENT_TABLE:
            if name not in self.event_table_names():
                raise RefusedRequestError(f"there is no event table {name!r}")
            events_df = to_event_table(
                self._decoded([name], blocks), self.catalog.event(name)
            )
            return events_df.select(entity_id().alias("entity_id"), "*")
        table = HISTORY_OF_EVENT_TABLE[name]
        event = table.event_tables[name]
        events_df = self.history(table, check_every_file).filter(
            is_event(event) & in_blocks(blocks)
        )
        return events_df.select(
            entity_id().alias("entity_id"), *ENVELOPE, *table.events[event]
        )

    @cached_property
    def allocations(self) -> DataFrame:
        return self.history(ALLOCATIONS)

    @cached_property
    def rewards(self) -> DataFrame:
        return self.history(REWARDS)

    @cached_property
    def fees(self) -> DataFrame:
        return self.history(FEES)

    @cached_property
    def curation(self) -> DataFrame:
        return self.history(CURATION)

    @cached_property
    def disputes(self) -> DataFrame:
        return self.history(DISPUTES)

    @cached_property
    def escrow(self) -> DataFrame:
        return self.history(ESCROW)

    @cached_property
    def transfers(self) -> DataFrame:
        return self.history(TRANSFERS)

    @cached_property
    def peer(self) -> DataFrame:
        return read_input(self.spark, self.folder, "peer_entities")

    @cached_property
    def reviews(self) -> DataFrame:
        return read_input(self.spark, self.folder, "signal_reviews")

    @cached_property
    def logs(self) -> DataFrame:
        return read_input(self.spark, self.folder, "raw_logs")

    @cached_property
    def headers(self) -> DataFrame:
        return read_input(self.spark, self.folder, "block_headers")

    @cached_property
    def manifest(self) -> DataFrame:
        return read_input(self.spark, self.folder, "contract_manifest")

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.read(self.spark, self.folder)

    @property
    def feed(self) -> Feed:
        return Feed(self.logs, self.headers, self.catalog)

    def _decoded(self, table_names: Collection[str], blocks: BlockRange) -> DataFrame:
        """Return the unsealed events for the given tables. Always empty for a sealed dataset."""
        return literal_table(self.spark, [], DECODED_SCHEMA)


# The input to a report: a folder path or an existing dataset.
Source = str | Dataset
