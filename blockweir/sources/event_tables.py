"""Typed per-event tables, and the shared schema used to store all event types in a single write.

A typed table has the envelope columns followed by one named column per parameter. Addresses and bytes are
lowercase hex, booleans are the strings ``true`` or ``false``, and large integers are decimal strings. A ``uint8``
is an integer; if the ABI word in a log overflows the integer type, the value is stored as a string in the adjacent
``<column>_overflow`` column instead.

Stored rows have a string column for every parameter name in the catalog. Columns belonging to other events are null,
which is nearly free in Parquet, so each event's partition serves as its table and supports column pruning.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType, StructType

from blockweir.functions.events import POSITION
from blockweir.sources.catalog import Catalog, Event
from blockweir.sources.schemas import ENVELOPE, TEXT, struct

# Common schema for all decoded events, before ``values`` is unpacked into named columns.
DECODED_SCHEMA = struct(
    **ENVELOPE, table_name=TEXT, event_name=TEXT, values=ArrayType(TEXT)
)

# Fields stored for a rejected log in place of its parameters.
REJECTED_SCHEMA = struct(
    table_name=TEXT, reason=TEXT, topics=ArrayType(TEXT), data=TEXT
)


def stored_schema(catalog: Catalog) -> StructType:
    """Return the schema of stored rows. The last field is the partition column."""
    parameter_fields = {
        name: TEXT for event in catalog.listed for name in event.columns
    }
    return struct(
        **ENVELOPE, **parameter_fields, rejected=REJECTED_SCHEMA, table_name=TEXT
    )


def unpack_values(decoded_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert rows with ``values``, ``rejected`` and ``table_name`` to :func:`stored_schema`."""
    cases_by_column = defaultdict(lambda: defaultdict(list))
    for event in catalog.listed:
        for index, name in enumerate(event.columns):
            cases_by_column[name][f"values[{index}]"].append(event.table_name)
    parameter_exprs = (
        f"{_case_by_table_name(cases)} AS `{name}`"
        for name, cases in cases_by_column.items()
    )
    return decoded_df.selectExpr(*ENVELOPE, *parameter_exprs, "rejected", "table_name")


def pack_values(stored_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert the stored rows of allowlisted events back to ``DECODED_SCHEMA``."""
    event_name_cases = defaultdict(list)
    values_cases = defaultdict(list)
    for event in catalog.listed:
        event_name_cases[f"'{event.name}'"].append(event.table_name)
        values_cases[
            f"array({', '.join(f'`{name}`' for name in event.columns)})"
        ].append(event.table_name)
    return stored_df.filter(
        col("table_name").isin([event.table_name for event in catalog.listed])
    ).selectExpr(
        *ENVELOPE,
        "table_name",
        f"string({_case_by_table_name(event_name_cases)}) AS event_name",
        f"CAST({_case_by_table_name(values_cases)} AS ARRAY<STRING>) AS values",
    )


def to_event_table(decoded_df: DataFrame, event: Event) -> DataFrame:
    """Build an event's typed table from its rows in ``DECODED_SCHEMA``."""
    return _select_typed_columns(
        decoded_df,
        event,
        (f"values[{index}]" for index in range(len(event.parameters))),
    )


def stored_event_table(stored_df: DataFrame, event: Event) -> DataFrame:
    """Build an event's typed table from its stored rows."""
    return _select_typed_columns(
        stored_df, event, (f"`{name}`" for name in event.columns)
    )


def concat_values() -> Column:
    """Concatenate the decoded ``values`` into a comma-separated ``args`` column."""
    return array_join("values", ",").alias("args")


def event_listing(events_df: DataFrame) -> DataFrame:
    """Format decoded events from any mix of tables as a flat, human-readable listing."""
    other_envelope_columns = [name for name in ENVELOPE if name not in POSITION]
    return events_df.select(
        "table_name", *POSITION, *other_envelope_columns, concat_values()
    )


def _select_typed_columns(
    df: DataFrame, event: Event, value_exprs: Iterable[str]
) -> DataFrame:
    columns = []
    for name, parameter, value_expr in zip(
        event.columns, event.parameters, value_exprs
    ):
        if parameter.abi_type == "uint8":
            int_expr = f"try_cast({value_expr} AS INT)"
            columns += [
                f"{int_expr} AS `{name}`",
                f"if({int_expr} IS NULL, {value_expr}, NULL) AS {name}_overflow",
            ]
        else:
            columns.append(f"{value_expr} AS `{name}`")
    return df.selectExpr(*ENVELOPE, *columns)


def _case_by_table_name(tables_by_expr: dict[str, list[str]]) -> str:
    """Build a SQL ``CASE`` that selects an expression by ``table_name`` and is null for unmatched tables."""
    cases = (
        f"WHEN table_name IN ({', '.join(map(repr, tables))}) THEN {expr}"
        for expr, tables in tables_by_expr.items()
    )
    return f"CASE {' '.join(cases)} END" if tables_by_expr else "NULL"
