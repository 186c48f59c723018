"""A unified view of sealed history and the tip."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blockweir.errors import ConfigurationError
from blockweir.functions.events import POSITION, is_event
from blockweir.ingest.decoding import decode_events
from blockweir.ingest.event_store import EventStore
from blockweir.ingest.history_store import HistoryStore
from blockweir.ingest.routing import filter_listed_logs
from blockweir.ingest.tip import to_history_rows, unsealed_blocks, union_with_tip
from blockweir.operators.combine import union_all
from blockweir.sources.blocks import ALL_BLOCKS, BlockRange
from blockweir.sources.catalog import Catalog
from blockweir.sources.dataset import Dataset
from blockweir.sources.schemas import (
    HISTORY_OF_EVENT_TABLE,
    HISTORY_TABLES,
    HistoryTable,
)
from blockweir.sources.scratch import scratch_path
from blockweir.sources.stored import BlockTable


class LiveDataset(Dataset):
    """A dataset whose history tables include the tip, keeping every view and report up to date.

    History takes precedence up to its highest block, even if it is missing an event. If ``history_store``
    is set, history is read from the store maintained by sealing instead of from ``folder``. If
    ``event_store`` is set, the tip is read from the event tables maintained by backfill and streaming
    ingest instead of being decoded from the raw logs on each use.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_store: str | None = None,
        event_store: str | None = None,
    ):
        super().__init__(spark, folder)
        self._history_store = history_store
        self._event_store = event_store
        self._opened: dict[tuple[HistoryTable, bool], DataFrame] = {}

    @cached_property
    def catalog(self) -> Catalog:
        return (
            self._events.catalog
            if self._events
            else Catalog.read(self.spark, self.folder)
        )

    def history(self, table: HistoryTable, check_every_file: bool = False) -> DataFrame:
        """Return the sealed and hot events of a history table, labelled by ``tier``."""
        if (table, check_every_file) not in self._opened:
            sealed_df = self._sealed(table, check_every_file)
            tip = self._decoded(table.event_tables, unsealed_blocks(sealed_df))
            self._opened[table, check_every_file] = union_with_tip(
                sealed_df, to_history_rows(tip, table, self.catalog)
            )
        return self._opened[table, check_every_file]

    def decoded_once(self) -> "LiveDataset":
        """Return this dataset with the tip materialized in an event store, for queries that read many tables."""
        if self._event_store:
            return self
        store = EventStore(self.spark, scratch_path(self.spark, "tip"), self.catalog)
        store.backfill(self.logs, self.headers)
        return LiveDataset(self.spark, self.folder, self._history_store, store.folder)

    def all_events(self) -> list[DataFrame]:
        """Return the live history tables plus the allowlisted events that map to no history table."""
        unmapped_tables = [
            name
            for name in self.event_table_names()
            if name not in HISTORY_OF_EVENT_TABLE
        ]
        return [*super().all_events(), self._decoded(unmapped_tables, ALL_BLOCKS)]

    def possible_positions(self, names: Collection[str]) -> DataFrame:
        """Return the ``event_name`` and position of every candidate live event in the named tables.

        Payloads are not read, so the result may also include duplicate, malformed and orphaned logs.
        """
        columns = "event_name", *POSITION
        hot_df = (
            self._events.events(names)
            if self._events
            else filter_listed_logs(self.logs, self.catalog.only(names))
        )
        dfs = [hot_df.select(*columns)]
        for table in HISTORY_TABLES:
            if event_names := [
                event for name, event in table.event_tables.items() if name in names
            ]:
                dfs.append(
                    self._sealed(table).filter(is_event(*event_names)).select(*columns)
                )
        return union_all(dfs)

    def _sealed(self, table: HistoryTable, check_every_file: bool = False) -> DataFrame:
        if self._history_store:
            return _require_table_exists(
                HistoryStore(self.spark, self._history_store).tables[table]
            ).read()
        return super().history(table, check_every_file)

    @cached_property
    def _events(self) -> EventStore | None:
        if not self._event_store:
            return None
        store = EventStore(
            self.spark, self._event_store, Catalog.read(self.spark, self.folder)
        )
        if not store.exists():
            raise ConfigurationError(
                f"there is no table of events under {store.folder}"
            )
        return store

    def _decoded(self, names: Collection[str], blocks: BlockRange) -> DataFrame:
        if self._events:
            return self._events.events(names, blocks)
        return decode_events(self.feed.only(names).within(blocks))


def _require_table_exists(table: BlockTable) -> BlockTable:
    """Raise if the table is missing. A mistyped path would otherwise read as empty and silently give wrong results."""
    if not table.version():
        raise ConfigurationError(f"there is no table at {table.path}")
    return table
