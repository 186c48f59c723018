"""Validate listed logs and decode their parameters, for all events in a single pass."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    octet_length,
    posexplode_outer,
    when,
)

from blockweir.functions import abi
from blockweir.functions.events import LOG_KEY
from blockweir.ingest.routing import filter_listed_logs
from blockweir.sources.catalog import Catalog, Parameter
from blockweir.sources.feed import Feed
from blockweir.sources.inputs import literal_table
from blockweir.sources.schemas import ENVELOPE


def decode_error_reason(catalog: Catalog) -> Column:
    """Return a listed log's decoding error: ``bad_topics``, ``bad_data``, or null if it can be decoded."""
    layouts = _build_layouts(catalog)
    bad_topics = ~abi.topics_are_well_formed(layouts)
    bad_data = ~abi.data_is_well_formed(layouts)
    return when(bad_topics, "bad_topics").when(bad_data, "bad_data")


def validate_logs(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate listed logs and add a ``reason`` column from ``decode_error_reason``.

    Logs are repartitioned by block number only, so deduplication and the header join share one shuffle
    and one sort. The chain's block size limit bounds the number of rows per key.
    """
    partitioned_logs = filter_listed_logs(logs, catalog).repartition("block_number")
    return partitioned_logs.dropDuplicates(list(LOG_KEY)).withColumn(
        "reason", decode_error_reason(catalog)
    )


def filter_well_formed_logs(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the listed logs that can be decoded, whether or not their block is canonical."""
    return validate_logs(logs, catalog).filter(col("reason").isNull())


def classify_logs(feed: Feed) -> DataFrame:
    """Run ``validate_logs``, then add ``block_timestamp`` and the rejection reasons ``no_header`` and ``orphaned``."""
    validated = validate_logs(feed.logs, feed.catalog)
    return validate_against_headers(
        validated.join(get_canonical_headers(feed.headers), "block_number", "left")
    )


def get_canonical_headers(headers: DataFrame) -> DataFrame:
    """Return the deduplicated ``canonical_hash`` and ``block_timestamp`` of each block."""
    canonical_headers = headers.select(
        "block_number", col("block_hash").alias("canonical_hash"), "block_timestamp"
    )
    return canonical_headers.repartition("block_number").distinct()


def validate_against_headers(logs: DataFrame) -> DataFrame:
    """Set ``reason`` where ``canonical_hash`` is missing or differs from ``block_hash``, unless it is already set."""
    canonical_hash = col("canonical_hash")
    header_error = when(canonical_hash.isNull(), "no_header").when(
        canonical_hash != col("block_hash"), "orphaned"
    )
    return logs.withColumn("reason", coalesce("reason", header_error)).drop(
        "canonical_hash"
    )


def get_accepted_logs(feed: Feed) -> DataFrame:
    """Return the accepted logs without decoding them."""
    return classify_logs(feed).filter(col("reason").isNull())


def decode_events(feed: Feed) -> DataFrame:
    """Decode accepted logs into envelope columns, ``table_name``, ``event_name`` and parameter ``values``."""
    values = decode_values(feed.catalog).alias("values")
    return get_accepted_logs(feed).select(*ENVELOPE, "table_name", "event_name", values)


def decode_values(catalog: Catalog) -> Column:
    """Decode the parameters of a well-formed listed log into an array of strings, in declaration order."""
    return abi.decode_parameters(_build_layouts(catalog))


def explode_decoded_parameters(
    well_formed_logs: DataFrame,
    catalog: Catalog,
    predicate: Callable[[Parameter], bool],
) -> DataFrame:
    """Return one row per log and parameter matching ``predicate``, with its index, name, ABI type and value."""
    selected_params = {
        event.table_name: [
            (index, param)
            for index, param in enumerate(event.parameters)
            if predicate(param)
        ]
        for event in catalog.listed
    }
    param_metadata = literal_table(
        well_formed_logs.sparkSession,
        (
            (table_name, array_index, param_index, param.name, param.abi_type)
            for table_name, params in selected_params.items()
            for array_index, (param_index, param) in enumerate(params)
        ),
        "table_name string, place int, param_index int, param_name string, abi_type string",
    )
    fields = {
        name: [layout[index] for index, _ in selected_params[name]]
        for name, layout in _build_layouts(catalog).items()
    }
    return (
        well_formed_logs.select(
            *LOG_KEY, "table_name", abi.decode_parameters(fields).alias("values")
        )
        # A non-outer explode would add a filter for empty arrays, which decodes every log a second time.
        .select(
            *LOG_KEY,
            "table_name",
            posexplode_outer("values").alias("place", "param_value")
        )
        .join(broadcast(param_metadata), ["table_name", "place"])
        .select(
            *LOG_KEY,
            "param_index",
            "table_name",
            "param_name",
            "abi_type",
            "param_value"
        )
    )


def decode_static_parameters(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode every fixed-size parameter of each well-formed log without loss of precision."""
    return explode_decoded_parameters(
        filter_well_formed_logs(logs, catalog),
        catalog,
        lambda parameter: not _is_bytes(parameter),
    )


def decode_dynamic_parameters(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode every ``bytes`` parameter of each well-formed log, without truncation or padding."""
    catalog = catalog.only(
        [
            event.table_name
            for event in catalog.listed
            if any(map(_is_bytes, event.parameters))
        ]
    )
    content = col("param_value")
    byte_length = ((octet_length(content) - 2) / 2).cast("long")
    return explode_decoded_parameters(
        filter_well_formed_logs(logs, catalog), catalog, _is_bytes
    ).select(
        *LOG_KEY,
        "param_name",
        "table_name",
        byte_length.alias("byte_length"),
        content.alias("content")
    )


def _is_bytes(parameter: Parameter) -> bool:
    return parameter.abi_type == "bytes"


def _build_layouts(catalog: Catalog) -> dict[str, abi.Layout]:
    return {
        event.table_name: abi.layout_of(
            (p.abi_type, p.is_indexed) for p in event.parameters
        )
        for event in catalog.listed
    }
