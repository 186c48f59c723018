"""Parse raw logs and block headers from a node's saved JSON-RPC responses, one response or batch per line."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    exists,
    greatest,
    lit,
    lower,
    struct,
    substr,
    substring,
    transform,
    when,
)

_LOG_SCHEMA = """struct<
    blockNumber: string, blockHash: string, transactionHash: string, logIndex: string,
    address: string, topics: array<string>, data: string
>"""
_BLOCK_SCHEMA = "struct<number: string, hash: string, timestamp: string>"

# JSON-RPC result type per table: ``eth_getLogs`` for logs, ``eth_getBlockByNumber`` on a finalized block for headers.
RESULT_TYPES = {"raw_logs": f"array<{_LOG_SCHEMA}>", "block_headers": _BLOCK_SCHEMA}

_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")
_MAX_DETAIL_CHARS = 200


def read_responses(
    spark: SparkSession, table_name: str, paths: Sequence[str]
) -> DataFrame:
    """Return one row per response in ``paths``, with its ``file`` and either parsed ``rows`` or a failure ``reason``.

    The reason is ``unreadable`` for a line that is not the expected JSON, ``error_response``, ``no_result``,
    or ``incomplete`` if a row is missing a required field. ``detail`` holds the node's error or the start of the line.
    For logs, ``fetched_at`` is the modification time of the source file.
    """
    schema = f"result {RESULT_TYPES[table_name]}, error string, unparsed string"
    escaped_paths = [_GLOB_METACHARACTER.sub(r"\\\g<0>", path) for path in paths]
    responses_df = spark.read.json(
        escaped_paths, schema, columnNameOfCorruptRecord="unparsed"
    )
    if table_name == "raw_logs":
        rows, required = transform("result", _parse_log), [
            "block_number",
            "block_hash",
            "log_index",
        ]
    else:
        rows, required = array(_parse_header(col("result"))), [
            "block_number",
            "block_hash",
            "block_timestamp",
        ]
    reason = (
        when(col("unparsed").isNotNull(), "unreadable")
        .when(col("error").isNotNull(), "error_response")
        .when(col("result").isNull(), "no_result")
        .when(
            exists(
                rows, lambda row: greatest(*(row[name].isNull() for name in required))
            ),
            "incomplete",
        )
    )
    return responses_df.select(
        col("_metadata.file_path").alias("file"),
        when(reason.isNull(), rows).alias("rows"),
        reason.alias("reason"),
        substring(coalesce("unparsed", "error"), 1, _MAX_DETAIL_CHARS).alias("detail"),
    )


def _parse_log(log: Column) -> Column:
    return struct(
        _parse_hex_quantity(log["blockNumber"]).alias("block_number"),
        lower(log["blockHash"]).alias("block_hash"),
        lower(log["transactionHash"]).alias("tx_hash"),
        _parse_hex_quantity(log["logIndex"]).alias("log_index"),
        *(log[name].alias(name) for name in ("address", "topics", "data")),
        col("_metadata.file_modification_time").alias("fetched_at"),
    )


def _parse_header(block: Column) -> Column:
    return struct(
        _parse_hex_quantity(block["number"]).alias("block_number"),
        lower(block["hash"]).alias("block_hash"),
        _parse_hex_quantity(block["timestamp"]).alias("block_timestamp"),
    )


def _parse_hex_quantity(text: Column) -> Column:
    """Parse a ``0x``-prefixed hex string as a long, or return null if it is invalid."""
    return when(
        text.rlike(r"(?i)\A0x0*[0-9a-f]{1,15}\z"),
        conv(substr(text, lit(3)), 16, 10).cast("long"),
    )
