"""Escrow queries. A payer deposits funds in escrow for a receiver, to be paid out through a collector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from blockweir.functions.amounts import to_amount, coalesce_zero, signed_amount, zero
from blockweir.functions.events import POSITION, is_event, map_event_label, payment_id
from blockweir.operators.running import (
    next_value,
    previous_value,
    running_total,
    with_running_measures,
)
from blockweir.sources.schemas import ESCROW

ACCOUNT_KEYS = ("payer", "collector", "receiver")

# Events that change the balance, and the outcome label for each event that ends a thaw.
PAYMENT_EVENTS = ("Deposit", "Withdraw", "EscrowCollected")
THAW_OUTCOMES = {"Withdraw": "Withdrawn", "CancelThaw": "Cancelled", "Thaw": "Replaced"}


def escrow_ledger(escrow: DataFrame) -> DataFrame:
    """Return a ledger of all five escrow event types with unsigned amounts. None has an allocation ID."""
    return escrow.filter(is_event(*ESCROW.events)).select(
        payment_id().alias("id"),
        col("event_name").alias("type"),
        "payer",
        "receiver",
        "collector",
        to_amount("tokens").alias("amount"),
        lit(None).cast("string").alias("allocation_id"),
        col("block_timestamp").alias("timestamp"),
        "block_number",
    )


def escrow_running_balances(escrow: DataFrame) -> DataFrame:
    """Compute each account's running ``balance`` and ``thawing`` amount after every event."""
    tokens = to_amount("tokens")
    thawing_update = when(is_event("Thaw"), tokens).when(
        is_event(*THAW_OUTCOMES), zero()
    )
    balances = with_running_measures(
        escrow,
        ACCOUNT_KEYS,
        POSITION,
        balance=running_total(
            when(is_event(*PAYMENT_EVENTS), signed_amount(tokens, is_event("Deposit")))
        ),
        was_thawing=previous_value(thawing_update),
    )
    thawing = coalesce_zero(coalesce(thawing_update, "was_thawing"))
    return balances.select(
        *POSITION, *ACCOUNT_KEYS, "event_name", "balance", thawing.alias("thawing")
    )


def escrow_thaw_outcomes(escrow: DataFrame) -> DataFrame:
    """Return the outcome of each thaw request: ``Withdrawn``, ``Cancelled``, ``Replaced`` or ``Pending``."""
    end_event = struct(
        map_event_label(THAW_OUTCOMES).alias("outcome"),
        col("block_number").alias("ended_block"),
        col("block_timestamp").alias("ended_at"),
        when(is_event("Withdraw"), to_amount("tokens")).alias("withdrawn_tokens"),
    )
    thaw_events = with_running_measures(
        escrow.filter(is_event(*THAW_OUTCOMES)),
        ACCOUNT_KEYS,
        POSITION,
        ending=next_value(end_event),
    )
    return thaw_events.filter(is_event("Thaw")).select(
        *POSITION,
        *ACCOUNT_KEYS,
        to_amount("tokens").alias("tokens"),
        coalesce("ending.outcome", lit("Pending")).alias("outcome"),
        "ending.ended_block",
        (col("ending.ended_at") - col("block_timestamp")).alias("seconds_waited"),
        "ending.withdrawn_tokens",
    )


def fee_escrow_match(fees: DataFrame, escrow: DataFrame) -> DataFrame:
    """Reconcile query fees with escrow collections, including unmatched rows from both sides.

    Identical payments within a transaction are matched one-to-one in log order.
    """
    payment_keys = ["block_number", "tx_hash", "payer", "indexer", "amount"]

    def normalize_payments(
        df: DataFrame, indexer_column: str, amount_column: str, is_fee: bool
    ) -> DataFrame:
        normalized = df.withColumns(
            {
                "indexer": col(indexer_column),
                "amount": to_amount(amount_column),
                "is_fee": lit(is_fee),
            }
        )
        return normalized.select(*payment_keys, "is_fee", "log_index")

    def max_log_index_if(condition: Column) -> Column:
        return F.max(when(condition, col("log_index")))

    collections = normalize_payments(
        escrow.filter(is_event("EscrowCollected")), "receiver", "tokens", is_fee=False
    )
    payments = normalize_payments(
        fees, "service_provider", "tokens_collected", is_fee=True
    ).unionByName(collections)
    status = (
        when(col("escrow_log_index").isNull(), "fee_only")
        .when(col("fee_log_index").isNull(), "escrow_only")
        .otherwise("matched")
    )
    return (
        with_running_measures(
            payments,
            [*payment_keys, "is_fee"],
            ["log_index"],
            nth=running_total(lit(1)),
        )
        .groupBy(*payment_keys, "nth")
        .agg(
            max_log_index_if(col("is_fee")).alias("fee_log_index"),
            max_log_index_if(~col("is_fee")).alias("escrow_log_index"),
        )
        .withColumn("status", status)
        .drop("nth")
    )
