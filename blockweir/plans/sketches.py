"""Approximate metrics that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
)

from blockweir.functions.amounts import units
from blockweir.functions.basics import to_utc_date
from blockweir.functions.events import ZERO_ADDRESS
from blockweir.operators.combine import union_all
from blockweir.plans.allocations import open_allocations
from blockweir.plans.balances import transfer_legs
from blockweir.plans.curation import signalled_deployments

PERCENTILES = (10, 25, 50, 75, 90, 99)
TOP_DEPLOYMENTS_LIMIT = 20

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def approx_active_accounts(
    curation: DataFrame, allocations: DataFrame, escrow: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Estimate distinct active addresses for each ``role``, per UTC month (``YYYY-MM``) and overall (``all``)."""
    holders = (
        transfer_legs(transfers)
        .filter(col("address") != ZERO_ADDRESS)
        .withColumnRenamed("address", "holder")
    )
    month = trunc(to_utc_date(col("block_timestamp")), "month")
    activity = union_all(
        df.select(
            lit(role).alias("role"), month.alias("month"), col(role).alias("account")
        )
        for role, df in {
            "curator": curation,
            "indexer": allocations,
            "payer": escrow,
            "holder": holders,
        }.items()
    )
    monthly_sketches = activity.groupBy("role", "month").agg(
        hll_sketch_agg("account", _HLL_BITS).alias("sketch")
    )
    # Merge the monthly sketches for the all-time estimate to avoid rescanning the events.
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("role", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"))
    )


def approx_signal_quantiles(
    curation: DataFrame,
    allocations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate net signal percentiles, in whole units, for ``served`` and ``unserved`` deployments."""
    population = when(col("open_allocations").isNull(), "unserved").otherwise("served")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        units(col("net_signal")), fractions, _QUANTILE_ACCURACY
    )
    return (
        signalled_deployments(curation)
        .join(open_allocations(allocations), "deployment_id", "left")
        .groupBy(population.alias("population"))
        .agg(
            count("*").alias("deployments"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("by"),
        )
        .select(
            "population", "deployments", explode("by").alias("percentile", "net_signal")
        )
        .select("population", "percentile", "deployments", "net_signal")
    )


def approx_busiest_deployments(
    tables: Sequence[DataFrame], limit: int = TOP_DEPLOYMENTS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` deployments by event count across ``tables``, with the total event count.

    The counts are exact, although estimates would suffice. Map-side aggregation already reduces each task to
    one count per deployment, and a frequent-items sketch returns too few deployments if there are no heavy hitters.
    """
    events = union_all(table.select("deployment_id") for table in tables)
    total_events = events.agg(count("*")).scalar()
    counts = events.groupBy("deployment_id").agg(count("*").alias("events"))
    return (
        counts.orderBy(desc("events"), "deployment_id")
        .limit(limit)
        .withColumn("total_events", total_events)
    )
