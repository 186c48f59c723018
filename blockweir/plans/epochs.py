"""Epoch boundaries and aggregates. An epoch is a protocol accounting period of about one day.

The protocol measures epoch length in parent-chain blocks, while logs use this chain's block numbers,
so boundaries cannot be computed from that length. They are instead inferred from events that report
the epoch they occurred in.

Tables with one row per epoch grow with elapsed time rather than event volume, so unpartitioned
windows over them are safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    lag,
    lead,
    lit,
    row_number,
)

from blockweir.functions.amounts import to_amount, coalesce_zero, safe_divide, total
from blockweir.functions.events import POSITION
from blockweir.operators.combine import union_all
from blockweir.operators.joins import lazy_range_join, lookup_join, range_join
from blockweir.operators.ranking import latest_per_key, top_per_key
from blockweir.plans.allocations import is_close, is_creation
from blockweir.plans.curation import token_change
from blockweir.sources.scratch import materialized

LEADERS_PER_EPOCH = 10

# Maps each reward total to its source column. Rewards are grouped by the epoch they report.
REWARD_TOTALS = {
    "total_rewards": "tokens_rewards",
    "total_indexer_rewards": "tokens_indexer_rewards",
    "total_delegator_rewards": "tokens_delegation_rewards",
}

# Totals for events that have no epoch field and are assigned to an epoch by block number.
FLOW_TOTALS = ("signalled_tokens", "query_fees_collected", "curator_query_fees")

# Output columns that follow the epoch ID.
TOTALS_COLUMNS = (
    "start_block",
    "end_block",
    "signalled_tokens",
    *REWARD_TOTALS,
    *FLOW_TOTALS[1:],
)


def reported_epoch() -> Column:
    """Return the epoch reported by an event, cast to long."""
    return col("current_epoch").cast("long")


def epoch_observations(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """Return one epoch observation per allocation creation and reward, as input to ``aggregate_observations``."""
    block = col("block_number")
    observation_columns = (
        reported_epoch().alias("epoch"),
        block.alias("start_block"),
        block.alias("last_seen"),
    )
    amount_columns = [
        to_amount(source).alias(name) for name, source in REWARD_TOTALS.items()
    ]
    observations = union_all(
        [
            allocations.filter(is_creation()).select(*observation_columns),
            rewards.select(*observation_columns, *amount_columns),
        ]
    )
    return observations.filter(col("epoch").isNotNull())


def aggregate_observations(observations: DataFrame) -> DataFrame:
    """Aggregate block ranges and rewards by epoch. The result can be re-aggregated with new observations."""
    return with_end_block(
        observations.groupBy("epoch").agg(
            F.min("start_block").alias("start_block"),
            F.max("last_seen").alias("last_seen"),
            *(total(name).alias(name) for name in REWARD_TOTALS),
        )
    )


def with_end_block(epochs: DataFrame) -> DataFrame:
    """Add ``end_block`` to a DataFrame with one row per observed epoch.

    An epoch ends one block before the next observed epoch starts, even if that precedes its own start.
    The highest epoch ends at its ``last_seen`` block.
    """
    next_start = lead("start_block").over(Window.orderBy("epoch"))
    return epochs.withColumn("end_block", coalesce(next_start - 1, "last_seen"))


def select_epoch_boundaries(epochs: DataFrame) -> DataFrame:
    """Select the boundary output columns. The input must already have ``end_block``."""
    return epochs.select(
        "epoch",
        "start_block",
        "end_block",
        "last_seen",
        lit("observed").alias("boundary_source"),
    )


def epoch_boundaries(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """Return each observed epoch's block range. Unobserved epochs are merged into the preceding range."""
    return select_epoch_boundaries(
        aggregate_observations(epoch_observations(allocations, rewards))
    )


def epoch_coverage(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """Compute data quality metrics for each observed epoch range.

    ``uncertain_blocks`` counts the blocks after the last observation, among which the true end lies.
    ``absorbed_epochs`` counts the unobserved epochs included in the range. ``is_out_of_order`` flags
    epochs that were still reported after the next one had started.
    """
    end_block = col("end_block")
    last_seen = col("last_seen")
    next_epoch = lead("epoch").over(Window.orderBy("epoch"))
    return epoch_boundaries(allocations, rewards).select(
        "epoch",
        greatest(end_block - col("start_block") + 1, lit(0)).alias("blocks"),
        greatest(end_block - last_seen, lit(0)).alias("uncertain_blocks"),
        coalesce_zero(next_epoch - col("epoch") - 1).alias("absorbed_epochs"),
        (last_seen > end_block).alias("is_out_of_order"),
    )


def assign_epochs(events: DataFrame, epochs: DataFrame) -> DataFrame:
    """Join each event to every epoch whose range contains its block, dropping unmatched events."""
    ranges = epochs.select("epoch", "start_block", "end_block")
    return range_join(events, ranges, "block_number", "start_block", "end_block")


def block_flows(fees: DataFrame, curation: DataFrame) -> DataFrame:
    """Return each fee and curation event's block number and contribution to the epoch totals."""
    return union_all(
        [
            curation.select("block_number", token_change().alias("signalled_tokens")),
            fees.select(
                "block_number",
                to_amount("tokens_collected").alias("query_fees_collected"),
                to_amount("tokens_curators").alias("curator_query_fees"),
            ),
        ]
    )


def sum_flows(flows: DataFrame, group_key: str) -> DataFrame:
    """Sum the output of ``block_flows`` by block or by epoch."""
    return flows.groupBy(group_key).agg(
        *(total(name).alias(name) for name in FLOW_TOTALS)
    )


def with_flow_totals(epochs: DataFrame, assigned_flows: DataFrame) -> DataFrame:
    """Add the totals of each epoch's assigned flows, defaulting to zero."""
    flow_totals = sum_flows(assigned_flows, "epoch")
    return epochs.join(flow_totals, "epoch", "left").withColumns(
        {name: coalesce_zero(name) for name in FLOW_TOTALS}
    )


def select_epoch_totals(epochs: DataFrame) -> DataFrame:
    """Select the output columns, ordered by epoch. The input must already have all totals."""
    return epochs.select(col("epoch").alias("id"), *TOTALS_COLUMNS).orderBy("id")


def epoch_totals(
    allocations: DataFrame, rewards: DataFrame, fees: DataFrame, curation: DataFrame
) -> DataFrame:
    """Compute rewards, query fees and net curation flow (not a running total) for each observed epoch."""
    epochs = materialized(
        aggregate_observations(epoch_observations(allocations, rewards))
    )
    return select_epoch_totals(
        with_flow_totals(epochs, assign_epochs(block_flows(fees, curation), epochs))
    )


def lazy_epoch_totals(
    allocations: DataFrame, rewards: DataFrame, fees: DataFrame, curation: DataFrame
) -> DataFrame:
    """Build ``epoch_totals`` as a single lazy plan with no materialization, for use in a SQL view."""
    epochs = aggregate_observations(epoch_observations(allocations, rewards))
    ranges = epochs.select("epoch", "start_block", "end_block")
    assigned_flows = lazy_range_join(
        block_flows(fees, curation), ranges, "block_number", "start_block", "end_block"
    )
    return select_epoch_totals(with_flow_totals(epochs, assigned_flows))


def epoch_periods(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """Assign each epoch a ``period`` number in ``end_block`` order, covering the blocks since the previous end.

    The state at the end of an epoch is then the cumulative sum of the deltas through its period.
    The first period has no lower bound, so its ``first_block`` is null.
    """
    end_block_window = Window.orderBy("end_block", "epoch")
    return materialized(
        epoch_boundaries(allocations, rewards).select(
            "epoch",
            row_number().over(end_block_window).alias("period"),
            (lag("end_block").over(end_block_window) + 1).alias("first_block"),
            "end_block",
        )
    )


def assign_periods(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Assign each event to the ``period`` containing its block, dropping events after the last period."""
    return range_join(
        events, periods.drop("epoch"), "block_number", "first_block", "end_block"
    )


def allocation_close_epochs(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """For each close, compute how far the allocation's latest reward epoch lags the highest epoch as of the close."""
    start_block_window = Window.orderBy("start_block", "epoch")
    running_max_epochs = materialized(
        epoch_boundaries(allocations, rewards).select(
            F.max("epoch").over(start_block_window).alias("observed_epoch"),
            "start_block",
            (lead("start_block").over(start_block_window) - 1).alias("until_block"),
        )
    )
    closes = allocations.filter(is_close()).select(*POSITION, "allocation_id")
    closes = range_join(
        closes, running_max_epochs, "block_number", "start_block", "until_block", "left"
    )
    latest_rewards = latest_per_key(rewards, ["allocation_id"]).select(
        "allocation_id", reported_epoch().alias("reward_epoch")
    )
    return (
        lookup_join(closes, latest_rewards, "allocation_id")
        .select(*POSITION, "allocation_id", "reward_epoch", "observed_epoch")
        .withColumn("epochs_behind", col("observed_epoch") - col("reward_epoch"))
    )


def deployment_epoch_leaders(
    rewards: DataFrame, limit: int = LEADERS_PER_EPOCH
) -> DataFrame:
    """Return the top ``limit`` deployments by rewards in each epoch, with their share of the epoch total."""
    reward_events = rewards.select(
        reported_epoch().alias("epoch"), "deployment_id", "indexer", "tokens_rewards"
    )
    total_rewards = total(to_amount("tokens_rewards"))
    deployments = reward_events.groupBy("epoch", "deployment_id").agg(
        total_rewards.alias("rewards"), count_distinct("indexer").alias("indexers")
    )
    top_deployments = top_per_key(
        deployments,
        ["epoch"],
        [desc("rewards"), asc("deployment_id")],
        limit,
        "reward_rank",
    )
    return top_deployments.join(
        reward_events.groupBy("epoch").agg(total_rewards.alias("epoch_rewards")),
        "epoch",
    ).select(
        "epoch",
        "reward_rank",
        "deployment_id",
        "rewards",
        "indexers",
        safe_divide(col("rewards"), col("epoch_rewards")).alias("epoch_share"),
    )
