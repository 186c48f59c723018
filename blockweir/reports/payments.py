"""Reports on escrow and token balances."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.plans import balances, escrow
from blockweir.sources.dataset import Dataset, Source


def escrow_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Combine the five escrow event types into a single ledger."""
    return cast_amounts_to_string(
        escrow.escrow_ledger(Dataset.of(spark, source).escrow)
    )


def escrow_running_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return running balances for each escrow account."""
    return cast_amounts_to_string(
        escrow.escrow_running_balances(Dataset.of(spark, source).escrow)
    )


def escrow_thaw_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each escrow thaw request with its outcome."""
    return cast_amounts_to_string(
        escrow.escrow_thaw_outcomes(Dataset.of(spark, source).escrow)
    )


def fee_escrow_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each query fee to the escrow collection that paid it, keeping unmatched rows."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(escrow.fee_escrow_match(data.fees, data.escrow))


def top_balances(
    spark: SparkSession, source: Source, limit: int = balances.TOP_HOLDERS
) -> DataFrame:
    """Return the top token holders by balance."""
    return cast_amounts_to_string(
        balances.top_balances(Dataset.of(spark, source).transfers, limit)
    )


def address_balance(
    spark: SparkSession, source: Source, address: str | None = None
) -> DataFrame:
    """Return the token balance of ``address``, or of every curator and indexer by default."""
    data = Dataset.of(spark, source)
    if address is not None:
        return cast_amounts_to_string(
            balances.address_balances(data.transfers, address)
        )
    return cast_amounts_to_string(
        balances.participant_balances(data.transfers, data.curation, data.allocations)
    )


def daily_token_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each holder's token flows and closing balance for every day on which it had transfers."""
    return cast_amounts_to_string(
        balances.daily_token_balances(Dataset.of(spark, source).transfers)
    )


def holder_statement(
    spark: SparkSession, source: Source, address: str | None = None
) -> DataFrame:
    """Return all transfers and the running balance for ``address``, which defaults to the largest holder."""
    return cast_amounts_to_string(
        balances.holder_statement(Dataset.of(spark, source).transfers, address)
    )
