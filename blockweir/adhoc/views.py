"""Tables and views available to SQL queries."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blockweir.adhoc.declared import sql_columns, with_declared_names
from blockweir.errors import RefusedRequestError
from blockweir.plans import (
    allocations,
    balances,
    curation,
    disputes,
    epochs,
    escrow,
    queue,
)
from blockweir.plans.browse import TYPE_FLAGS
from blockweir.session import rebind_to_session, clone_session
from blockweir.sources.dataset import Dataset
from blockweir.sources.schemas import HISTORY_OF_EVENT_TABLE, HISTORY_TABLES

BUILT_IN_VIEWS: dict[str, Callable[[Dataset], DataFrame]] = {
    "deployment_signal": lambda data: curation.deployment_signal(data.curation),
    "curator_positions": lambda data: curation.curator_positions(data.curation),
    "open_allocations": lambda data: allocations.open_allocations(data.allocations),
    "port_queue": lambda data: queue.port_queue(data.curation, data.allocations),
    "allocation_states": lambda data: allocations.allocation_states(
        data.allocations, data.rewards, data.fees, data.curation, lazy=True
    ),
    "epoch_boundaries": lambda data: epochs.epoch_boundaries(
        data.allocations, data.rewards
    ),
    "epoch_totals": lambda data: epochs.lazy_epoch_totals(
        data.allocations, data.rewards, data.fees, data.curation
    ),
    "dispute_outcomes": lambda data: disputes.dispute_outcomes(
        data.disputes, lazy=True
    ),
    "escrow_ledger": lambda data: escrow.escrow_ledger(data.escrow),
    "holder_balances": lambda data: balances.holder_balances(data.transfers),
}


def get_relation_loaders(data: Dataset) -> dict[str, Callable[[], DataFrame]]:
    """Return a lazy loader for each event table, history table and built-in view, keyed by name."""
    events_by_table = {event.table_name: event for event in data.listed_events()}

    def load_event_table(name: str) -> DataFrame:
        df = data.event_table(name)
        return (
            with_declared_names(df, events_by_table[name])
            if name in events_by_table
            else df
        )

    return {
        **{name: partial(load_event_table, name) for name in data.event_table_names()},
        **{table.name: partial(data.history, table) for table in HISTORY_TABLES},
        **{name: partial(view, data) for name, view in BUILT_IN_VIEWS.items()},
    }


def get_column_metadata(data: Dataset, name: str) -> list[tuple[str, str, str | None]]:
    """Return each column's name, data type and type flag. Views have no flags because they apply their own casts."""
    loaders = get_relation_loaders(data)
    if name not in loaders:
        raise RefusedRequestError(f"there is no table or view {name!r}")
    history_tables = {
        table.name: table for table in HISTORY_TABLES
    } | HISTORY_OF_EVENT_TABLE
    abi_types = dict(history_tables[name].parameters) if name in history_tables else {}
    for event in data.listed_events():
        if event.table_name == name:
            abi_types = {
                column: event.parameters[index].abi_type
                for column, index in sql_columns(event).items()
            }
    return [
        (column, data_type, TYPE_FLAGS.get(abi_types.get(column)))
        for column, data_type in loaders[name]().dtypes
    ]


def create_view_session(data: Dataset, mentioned_in: str) -> SparkSession:
    """Create a session with the caller's config, registering only the relations named in the SQL ``mentioned_in``.

    Quoting follows ANSI SQL: double quotes delimit identifiers and single quotes delimit string literals.
    """
    session = clone_session(data.spark)
    for key in ("spark.sql.ansi.enabled", "spark.sql.ansi.doubleQuotedIdentifiers"):
        session.conf.set(key, "true")
    tokens = set(re.findall(r"\w+", mentioned_in.lower()))
    for name, loader in get_relation_loaders(data).items():
        if name.lower() in tokens:
            rebind_to_session(loader(), session).createTempView(name)
    return session
