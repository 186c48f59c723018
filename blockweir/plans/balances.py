"""Token balances, derived from transfers. The zero address, used for mints and burns, is not a holder."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    nullif,
    when,
)

from blockweir.errors import RefusedRequestError
from blockweir.functions.amounts import to_amount, coalesce_zero, total
from blockweir.functions.basics import to_utc_date
from blockweir.functions.events import POSITION, ZERO_ADDRESS
from blockweir.operators.ranking import top_rows
from blockweir.operators.running import running_total, with_running_measures
from blockweir.sources.inputs import literal_table
from blockweir.sources.scratch import materialized

TOP_HOLDERS = 100

_ADDRESS = re.compile(r"0x[0-9a-f]{40}")


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per distinct ``address``, with its ``received`` and ``sent`` amounts."""
    address = col("address")
    tokens = col("tokens")
    parties = explode(array_distinct(array("from_address", "to_address")))
    return (
        transfers.withColumn("tokens", to_amount("tokens"))
        .withColumn("address", parties)
        .select(
            "address",
            "block_number",
            "block_timestamp",
            when(address == col("to_address"), tokens).alias("received"),
            when(address == col("from_address"), tokens).alias("sent"),
        )
    )


def token_balances(transfers: DataFrame) -> DataFrame:
    """Compute each address's ``balance`` (possibly negative), ``transfers`` count and ``last_block``."""
    return (
        transfer_legs(transfers)
        .groupBy("address")
        .agg(
            total(coalesce_zero("received") - coalesce_zero("sent")).alias("balance"),
            count("*").alias("transfers"),
            F.max("block_number").alias("last_block"),
        )
    )


def holder_balances(transfers: DataFrame) -> DataFrame:
    """Return ``token_balances`` excluding the zero address."""
    return token_balances(transfers).filter(col("address") != ZERO_ADDRESS)


def top_balances(transfers: DataFrame, limit: int = TOP_HOLDERS) -> DataFrame:
    """Return the top ``limit`` holders, ranked by balance."""
    ranked = top_rows(
        holder_balances(transfers),
        [desc("balance"), asc("address")],
        limit,
        "holder_rank",
    )
    return ranked.select("address", "holder_rank", "balance")


def filter_transfers_by_address(transfers: DataFrame, address: str) -> DataFrame:
    """Return transfers to or from ``address`` (case-insensitive). Stored history uses Bloom filters to skip data."""
    if not _ADDRESS.fullmatch(address.lower()):
        raise RefusedRequestError(f"{address!r} is not an address")
    return transfers.filter(
        (col("from_address") == address.lower())
        | (col("to_address") == address.lower())
    )


def holder_statement(transfers: DataFrame, address: str | None = None) -> DataFrame:
    """Return an address's transfers with counterparty and running balance. Defaults to the largest holder."""
    if address is None:
        top_holder = top_balances(transfers, 1).first()
        address, transfers = (
            (top_holder.address, transfers)
            if top_holder
            else (ZERO_ADDRESS, transfers.limit(0))
        )
    holder = lit(address.lower())
    received, sent = (
        coalesce_zero(when(col(f"{side}_address") == holder, to_amount("tokens")))
        for side in ("to", "from")
    )
    entries = filter_transfers_by_address(transfers, address).select(
        holder.alias("address"),
        *POSITION,
        "block_timestamp",
        "tx_hash",
        coalesce(nullif("from_address", holder), "to_address").alias("counterparty"),
        (received - sent).alias("change"),
    )
    return with_running_measures(
        materialized(entries), [], POSITION, balance=running_total(col("change"))
    )


def address_balances(transfers: DataFrame, addresses: DataFrame | str) -> DataFrame:
    """Look up balances for one address or a DataFrame's ``address`` column, ignoring case. Unknown addresses get 0."""
    if isinstance(addresses, str):
        transfers = filter_transfers_by_address(transfers, addresses)
        addresses = literal_table(
            transfers.sparkSession, [(addresses,)], "address string"
        )
    return (
        addresses.select(lower("address").alias("address"))
        .distinct()
        .join(token_balances(transfers), "address", "left")
        .select(
            "address",
            coalesce_zero("balance").alias("balance"),
            coalesce_zero("transfers").alias("transfers"),
        )
    )


def participant_balances(
    transfers: DataFrame, curation: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return the balance of every curator and indexer."""
    participants = (
        curation.select("curator").union(allocations.select("indexer")).toDF("address")
    )
    return address_balances(transfers, participants)


def daily_token_balances(transfers: DataFrame) -> DataFrame:
    """Compute each holder's inflow, outflow and closing balance for every UTC day on which it has a transfer."""
    # Aggregate first so the window processes one row per day, however many transfers an address has.
    cumulative_window = Window.partitionBy("address").orderBy("day")
    return (
        transfer_legs(transfers)
        .filter(col("address") != ZERO_ADDRESS)
        .groupBy("address", to_utc_date(col("block_timestamp")).alias("day"))
        .agg(total("received").alias("received"), total("sent").alias("sent"))
        .withColumn(
            "closing_balance",
            F.sum(col("received") - col("sent")).over(cumulative_window),
        )
    )
