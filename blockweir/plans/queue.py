"""Port queue queries. The queue lists deployments that have curation signal but no indexer serving them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from blockweir.functions.amounts import (
    negate,
    coalesce_zero,
    safe_divide,
    total,
    to_whole_units,
)
from blockweir.operators.joins import lookup_join, semi_join
from blockweir.operators.running import running_total, with_running_measures
from blockweir.plans.allocations import open_allocations
from blockweir.plans.curation import curator_positions, signalled_deployments
from blockweir.sources.scratch import materialized

# In whole units of net signal. Most entries have negligible signal and are excluded from the shortlist.
SHORTLIST_SIGNAL_THRESHOLD = 1000
CURVE_THRESHOLDS = (0, 1, 10, 100, 1000, 10_000, 100_000)


def get_queued_deployments(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the ``deployment_signal`` rows with positive net signal and no open allocation, unordered."""
    return signalled_deployments(curation).join(
        open_allocations(allocations), "deployment_id", "left_anti"
    )


def queue_display_columns() -> list[Column]:
    """Return the queue's display columns: both amounts in whole units, and the curator count."""
    amount_columns = [
        to_whole_units(col(name)).alias(name)
        for name in ("net_signal", "grt_signalled")
    ]
    return [*amount_columns, col("curators")]


def queue_entries(deployments: DataFrame) -> DataFrame:
    """Select the queue entries from per-deployment totals that include an ``open_allocations`` count."""
    is_queued = (col("net_signal") > 0) & (col("open_allocations") == 0)
    return deployments.filter(is_queued).select(
        "deployment_id", *queue_display_columns()
    )


def port_queue(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the full queue in whole units, by descending net signal. Dust amounts are displayed as 0."""
    queued = get_queued_deployments(curation, allocations)
    return queued.orderBy(desc("net_signal"), "deployment_id").select(
        "deployment_id", *queue_display_columns()
    )


def queue_shortlist(
    curation: DataFrame,
    allocations: DataFrame,
    threshold: int = SHORTLIST_SIGNAL_THRESHOLD,
) -> DataFrame:
    """Return the entries whose net signal in whole units exceeds ``threshold``, with their ``queue_rank``."""
    shortlist = materialized(
        get_queued_deployments(curation, allocations)
        .filter(to_whole_units(col("net_signal")) > threshold)
        .withColumn("largest_first", negate(col("net_signal")))
    )
    ranked = with_running_measures(
        shortlist,
        [],
        ["largest_first", "deployment_id"],
        queue_rank=running_total(lit(1)),
    )
    return ranked.select(
        "deployment_id", "queue_rank", *queue_display_columns()
    ).orderBy("queue_rank")


def queue_threshold_curve(
    curation: DataFrame,
    allocations: DataFrame,
    thresholds: Sequence[int] = CURVE_THRESHOLDS,
) -> DataFrame:
    """Compute the count, single-curator count and signal share of the entries above each threshold."""
    signal = col("net_signal")

    def build_threshold_metrics(threshold: int) -> Column:
        exceeds_threshold = to_whole_units(signal) > threshold
        return struct(
            lit(threshold).cast("long").alias("threshold"),
            count_if(exceeds_threshold).alias("entries"),
            count_if(exceeds_threshold & (col("curators") == 1)).alias(
                "single_curator_entries"
            ),
            safe_divide(
                F.sum(coalesce_zero(when(exceeds_threshold, signal))), F.sum(signal)
            ).alias("signal_share"),
        )

    return get_queued_deployments(curation, allocations).select(
        inline(array(*map(build_threshold_metrics, thresholds)))
    )


def get_queued_holdings(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the positive holdings in queued deployments as ``deployment_id``, ``curator`` and ``holding``."""
    holdings = curator_positions(curation).select(
        "deployment_id", "curator", col("net_signal").alias("holding")
    )
    return semi_join(
        holdings.filter(col("holding") > 0),
        get_queued_deployments(curation, allocations),
        "deployment_id",
    )


def queue_curator_concentration(
    curation: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return each queue entry's top curator, their share, and the number of entries where they rank first."""
    top_holder = F.min(struct(negate(col("holding")), "curator", "holding"))
    entries = materialized(
        get_queued_holdings(curation, allocations)
        .groupBy("deployment_id")
        .agg(
            count("*").alias("holders"),
            top_holder.alias("top"),
            total("holding").alias("held"),
        )
        .select(
            "deployment_id",
            "holders",
            col("top.curator").alias("top_curator"),
            col("top.holding").alias("top_holding"),
            safe_divide(col("top.holding"), col("held")).alias("top_share"),
        )
    )
    top_curator_counts = entries.groupBy("top_curator").agg(
        count("*").alias("top_curator_entries")
    )
    return lookup_join(entries, top_curator_counts, "top_curator").select(
        *entries.columns, "top_curator_entries"
    )
