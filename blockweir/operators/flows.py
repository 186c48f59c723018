"""Compute net flows from credits and debits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from blockweir.functions.amounts import total


def signed_net_flow(
    df: DataFrame, key: str, value: Column, is_credit: Column, is_debit: Column
) -> DataFrame:
    """Return total ``credits``, ``debits`` and their difference ``net`` per key, including keys with only debits."""
    return (
        df.filter(is_credit | is_debit)
        .groupBy(key)
        .agg(
            total(when(is_credit, value)).alias("credits"),
            total(when(is_debit, value)).alias("debits"),
        )
        .withColumn("net", col("credits") - col("debits"))
    )
