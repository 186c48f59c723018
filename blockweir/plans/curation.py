"""Curation views. Curators pay tokens for shares (*signal*) in a deployment, and burn shares to get tokens back.

Burn proceeds differ from the amount paid, so positions are measured in shares. Share and token totals
both require the full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, when

from blockweir.functions.amounts import to_amount, signed_amount, total
from blockweir.functions.events import is_event
from blockweir.operators.flows import signed_net_flow


def is_mint() -> Column:
    """Return whether a curation event mints shares. All other curation events are burns."""
    return is_event("Signalled")


def signal_change() -> Column:
    """Return a curation event's signed share amount: positive for a mint, negative for a burn."""
    return signed_amount(to_amount("signal"), is_mint())


def token_change() -> Column:
    """Return a curation event's signed token amount: positive for a mint, negative for a burn."""
    return signed_amount(to_amount("tokens"), is_mint())


def tokens_paid() -> Column:
    """Return the tokens paid for a mint, or null for a burn."""
    return when(is_mint(), to_amount("tokens"))


def deployment_signal(curation: DataFrame) -> DataFrame:
    """Aggregate net shares, gross tokens paid and all-time distinct curators per deployment with at least one mint."""
    return (
        curation.groupBy("deployment_id")
        .agg(
            total(signal_change()).alias("net_signal"),
            total(tokens_paid()).alias("grt_signalled"),
            count_distinct(when(is_mint(), col("curator"))).alias("curators"),
            bool_or(is_mint()).alias("was_signalled"),
        )
        .filter("was_signalled")
        .drop("was_signalled")
    )


def signal_amounts(curation: DataFrame) -> DataFrame:
    """Return each event's contribution to its deployment's ``net_signal`` and ``grt_signalled``."""
    return curation.select(
        "deployment_id",
        signal_change().alias("net_signal"),
        tokens_paid().alias("grt_signalled"),
    )


def sum_by_deployment(increments: DataFrame) -> DataFrame:
    """Group by ``deployment_id`` and sum all remaining columns."""
    agg_exprs = [
        total(name).alias(name)
        for name in increments.columns
        if name != "deployment_id"
    ]
    return increments.groupBy("deployment_id").agg(*agg_exprs)


def signalled_deployments(curation: DataFrame) -> DataFrame:
    """Filter ``deployment_signal`` to deployments with positive net signal."""
    return deployment_signal(curation).filter(col("net_signal") > 0)


def deployment_token_flow(curation: DataFrame) -> DataFrame:
    """Compute token inflow, outflow and net flow per deployment, including deployments with only burns."""
    flow = signed_net_flow(
        curation, "deployment_id", to_amount("tokens"), is_mint(), is_event("Burned")
    )
    return flow.withColumnRenamed("net", "net_tokens")


def curator_positions(curation: DataFrame) -> DataFrame:
    """Compute net shares, tokens deposited and tokens withdrawn per curator and deployment."""
    net_signal = col("net_signal")
    return (
        curation.groupBy("curator", "deployment_id")
        .agg(
            total(signal_change()).alias("net_signal"),
            total(tokens_paid()).alias("tokens_in"),
            total(when(~is_mint(), to_amount("tokens"))).alias("tokens_out"),
            total(when(is_mint(), to_amount("curation_tax"))).alias("tax_paid"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .select(
            "curator",
            "deployment_id",
            "net_signal",
            "tokens_in",
            "tokens_out",
            "tax_paid",
            when(net_signal > 0, "holding")
            .when(net_signal == 0, "exited")
            .otherwise("overdrawn")
            .alias("state"),
            "first_block",
            "last_block",
        )
    )
