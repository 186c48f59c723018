"""Alias event table columns to their ABI parameter names and generate view files that use them."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blockweir.sources.catalog import Catalog, Event
from blockweir.sources.files import Folder
from blockweir.sources.schemas import ENVELOPE

ALL_EVENTS_VIEW = "all_events"

_LEADING_COLUMNS = ["entity_id", *ENVELOPE]
_LISTING_COLUMNS = "block_number, log_index, block_timestamp, tx_hash"
_EMPTY_EVENTS_SQL = f"SELECT * FROM VALUES ('', 0L, 0L, 0L, '', '') AS nothing (table_name, {_LISTING_COLUMNS}, params) WHERE false"


def declared_names(event: Event) -> list[str]:
    """Return the SQL column name for each ABI parameter.

    Blank names and case-insensitive name collisions fall back to ``param_<index>``.
    """
    used_names, names = set(_LEADING_COLUMNS), []
    for index, parameter in enumerate(event.parameters):
        names.append(
            parameter.name
            if parameter.name and parameter.name.lower() not in used_names
            else f"param_{index}"
        )
        used_names.add(names[-1].lower())
    return names


def sql_columns(event: Event) -> dict[str, int]:
    """Map column names to parameter indexes: ABI names first, then any non-conflicting stored names."""
    index_by_name = {name: index for index, name in enumerate(declared_names(event))}
    used_names = {name.lower() for name in index_by_name}
    return index_by_name | {
        name: index
        for index, name in enumerate(event.columns)
        if name not in used_names
    }


def with_declared_names(df: DataFrame, event: Event) -> DataFrame:
    """Alias an event table's columns using ``sql_columns``. Parameters missing from the history table are null."""
    stored_columns = [
        col(name) if name in df.columns else lit(None).cast("string")
        for name in event.columns
    ]
    return df.select(
        *_LEADING_COLUMNS,
        *(
            stored_columns[index].alias(name)
            for name, index in sql_columns(event).items()
        ),
    )


def write_starter_views(catalog: Catalog, folder: Folder) -> None:
    """Write starter view files: a ``<table>_listing`` view per event table, and their union as ``all_events``.

    Each listing has the event's position, timestamp and transaction hash, plus ``name=value`` pairs in ``params``.
    """
    views_by_contract = defaultdict(list)
    for event in catalog.listed:
        views_by_contract[event.contract_alias].append(_listing_view_sql(event))
    for alias, views in views_by_contract.items():
        folder.publish_text(f"10-{alias}.sql", "\n".join(views))
    union_sql = "\nUNION ALL ".join(
        f"SELECT * FROM {name}_listing" for name in catalog.table_names
    )
    folder.publish_text(
        "20-all-events.sql",
        f"CREATE VIEW {ALL_EVENTS_VIEW} AS\n{union_sql or _EMPTY_EVENTS_SQL};\n",
    )


def _listing_view_sql(event: Event) -> str:
    def format_pair_sql(label: str, column: str) -> str:
        label = label.replace("\\", "\\\\").replace("'", "\\'")
        column = column.replace('"', '""')
        return (
            f""",\n           '{label}=' || coalesce(CAST("{column}" AS STRING), '')"""
        )

    pairs_sql = "".join(
        format_pair_sql(param.name, column)
        for param, column in zip(event.parameters, declared_names(event))
    )
    return (
        f"CREATE VIEW {event.table_name}_listing AS\n"
        f"SELECT '{event.table_name}' AS table_name, {_LISTING_COLUMNS},\n"
        f"       concat_ws(','{pairs_sql}) AS params\n"
        f"FROM {event.table_name};\n"
    )
