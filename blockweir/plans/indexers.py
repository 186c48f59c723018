"""Per-indexer metrics for stake, earnings and deployment coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from blockweir.functions.amounts import to_amount, negate, coalesce_zero, total
from blockweir.functions.basics import parse_bool
from blockweir.functions.events import POSITION, position_ordered_struct, is_event
from blockweir.operators.combine import union_all
from blockweir.operators.ranking import latest_per_key
from blockweir.plans.allocations import (
    is_close,
    is_creation,
    is_resize,
    unclosed_creations,
)
from blockweir.plans.curation import signalled_deployments
from blockweir.plans.epochs import assign_periods, epoch_periods


def indexer_scorecard(
    allocations: DataFrame, rewards: DataFrame, fees: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Summarize allocations, earnings and lost disputes for each indexer that appears in any event."""
    lost_dispute_id = when(is_event("DisputeAccepted"), col("dispute_id"))
    partial_aggregates = union_all(
        [
            allocations.groupBy("indexer").agg(
                count_if(is_creation()).alias("allocations")
            ),
            unclosed_creations(allocations)
            .groupBy("indexer")
            .agg(
                count("*").alias("active_allocations"),
                count_distinct("deployment_id").alias("deployments_served"),
            ),
            rewards.groupBy("indexer").agg(
                total(to_amount("tokens_rewards")).alias("total_rewards"),
                total(to_amount("tokens_delegation_rewards")).alias(
                    "delegator_rewards"
                ),
            ),
            fees.groupBy(col("service_provider").alias("indexer")).agg(
                total(to_amount("tokens_collected")).alias("query_fees")
            ),
            disputes.groupBy("indexer").agg(
                count_distinct(lost_dispute_id).alias("disputes_lost")
            ),
        ]
    )
    metrics = [
        total(name).alias(name)
        for name in partial_aggregates.columns
        if name != "indexer"
    ]
    return (
        partial_aggregates.dropna(subset=["indexer"]).groupBy("indexer").agg(*metrics)
    )


def forced_closes(allocations: DataFrame) -> DataFrame:
    """Count total and forced closes per indexer. ``any_forced`` and ``all_forced`` ignore null flags."""
    is_forced = parse_bool(col("force_closed"))
    return (
        allocations.filter(is_close())
        .groupBy("indexer")
        .agg(
            count("*").alias("closes"),
            count_if(is_forced).alias("forced_closes"),
            bool_or(is_forced).alias("any_forced"),
            bool_and(is_forced).alias("all_forced"),
        )
    )


def latest_proofs(rewards: DataFrame) -> DataFrame:
    """Return the latest reward collection and its proof for each indexer and deployment."""
    keys = ["indexer", "deployment_id"]
    detail_columns = [
        "block_timestamp",
        "allocation_id",
        "poi",
        "poi_metadata",
        "tokens_rewards",
        "current_epoch",
    ]
    return latest_per_key(rewards.select(*keys, *POSITION, *detail_columns), keys)


def sole_indexer_exposure(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """For each indexer, summarize the signalled deployments that would be queued if it stopped serving them."""
    single_indexer_deployments = (
        unclosed_creations(allocations)
        .groupBy("deployment_id")
        .agg(F.min("indexer").alias("indexer"), F.max("indexer").alias("last_indexer"))
        .filter(col("indexer") == col("last_indexer"))
    )
    signal_desc_key = struct(negate(col("net_signal")), "deployment_id")
    return (
        single_indexer_deployments.join(
            signalled_deployments(curation), "deployment_id"
        )
        .groupBy("indexer")
        .agg(
            count("*").alias("deployments"),
            total("net_signal").alias("signal_at_risk"),
            F.min(signal_desc_key)["deployment_id"].alias("largest_deployment"),
        )
    )


def indexer_epoch_stake(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """Compute each indexer's open allocations and stake at every epoch end, including epochs with no activity."""
    periods = epoch_periods(allocations, rewards)
    deltas = _stake_changes(assign_periods(allocations, periods))

    indexer_window = Window.partitionBy("indexer").orderBy("period")
    last_period = periods.agg(F.max("period")).scalar()
    running_totals = deltas.select(
        "indexer",
        "period",
        coalesce(lead("period").over(indexer_window) - 1, last_period).alias(
            "held_until"
        ),
        F.sum("opened").over(indexer_window).alias("open_allocations"),
        F.sum("staked").over(indexer_window).alias("staked_tokens"),
    )
    return (
        running_totals.filter(col("open_allocations") > 0)
        .withColumn("period", explode(sequence("period", "held_until")))
        .join(periods, "period")
        .select("epoch", "indexer", "open_allocations", "staked_tokens")
    )


def _stake_changes(events: DataFrame) -> DataFrame:
    """Compute the change in open allocations and staked tokens per indexer and period."""
    # Pre-aggregate by allocation and period so each window partition has at most one row per epoch.
    period_aggregates = events.groupBy("allocation_id", "period").agg(
        F.min(when(is_creation(), position_ordered_struct("indexer", "tokens"))).alias(
            "creation"
        ),
        F.max(when(is_resize(), position_ordered_struct("tokens"))).alias("resize"),
        bool_or(is_close()).alias("is_closed"),
    )
    allocation_window = Window.partitionBy("allocation_id").orderBy("period")
    states = period_aggregates.withColumns(
        {
            "creation": F.min("creation").over(allocation_window),
            "resize": F.max("resize").over(allocation_window),
            "is_closed": F.max("is_closed").over(allocation_window),
        }
    )
    is_open = col("creation").isNotNull() & ~col("is_closed")
    stake = coalesce_zero(
        when(
            is_open, coalesce(to_amount("resize.tokens"), to_amount("creation.tokens"))
        )
    )
    state_columns = {"opened": is_open.cast("int"), "staked": stake}
    return (
        states.withColumns(state_columns)
        .withColumns(
            {
                name: col(name) - coalesce_zero(lag(name).over(allocation_window))
                for name in state_columns
            }
        )
        .filter((col("opened") != 0) | (col("staked") != 0))
        .groupBy("creation.indexer", "period")
        .agg(*(total(name).alias(name) for name in state_columns))
    )
