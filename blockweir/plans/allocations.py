"""Allocations: an indexer's stake on a deployment, open from its creation until any close of its id.

A resize changes the stake, even to zero, but neither opens nor closes anything.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    struct,
    when,
)

from blockweir.functions.amounts import to_amount, coalesce_zero, total
from blockweir.functions.basics import SECONDS_PER_DAY, floor_div
from blockweir.functions.events import POSITION, position_ordered_struct, is_event
from blockweir.operators.combine import union_all
from blockweir.operators.joins import (
    salted_left_join,
    has_skewed_key,
    lookup_join,
    anti_join,
)
from blockweir.operators.running import (
    next_value,
    previous_value,
    running_total,
    with_running_measures,
)
from blockweir.plans.curation import deployment_token_flow, signal_change
from blockweir.sources.scratch import materialized

STALE_AFTER_DAYS = 28

_OPENING_COLUMNS = (
    "indexer",
    "deployment_id",
    "tokens",
    "current_epoch",
    "block_timestamp",
    "block_number",
)


def is_creation() -> Column:
    """Whether an event opens an allocation."""
    return is_event("AllocationCreated")


def is_resize() -> Column:
    """Whether an event changes an allocation's stake."""
    return is_event("AllocationResized")


def is_close() -> Column:
    """Whether an event closes an allocation."""
    return is_event("AllocationClosed")


def unclosed_creations(allocations: DataFrame) -> DataFrame:
    """The creation events of allocations that are open, whichever of creation and close came first."""
    return anti_join(
        allocations.filter(is_creation()),
        allocations.filter(is_close()),
        "allocation_id",
    )


def open_allocations(allocations: DataFrame) -> DataFrame:
    """How many allocations are open on each served deployment, and how many indexers are behind them."""
    return (
        unclosed_creations(allocations)
        .groupBy("deployment_id")
        .agg(
            count("*").alias("open_allocations"),
            count_distinct("indexer").alias("indexers"),
        )
    )


def allocation_facts(
    allocations: DataFrame, rewards: DataFrame, fees: DataFrame
) -> DataFrame:
    """What each event says about its allocation, in the form that ``fold_allocation_facts`` combines."""
    common = "allocation_id", col("block_number").alias("updated_block")
    return union_all(
        [
            allocations.select(
                *common,
                when(
                    is_creation(),
                    position_ordered_struct("indexer", "deployment_id", "tokens"),
                ).alias("creation"),
                when(is_resize(), position_ordered_struct("tokens")).alias("resize"),
                when(is_close(), col("block_number")).alias("closed_at_block"),
            ),
            rewards.select(
                *common,
                position_ordered_struct("poi", "tokens_rewards", "current_epoch").alias(
                    "reward"
                ),
            ),
            fees.select(*common, to_amount("tokens_collected").alias("fees")),
        ]
    )


def aggregate_allocation_facts(facts: DataFrame) -> DataFrame:
    """Per allocation: the first creation and close, the latest resize and reward, and the sum of fees.

    The result has the form of the input and does not depend on its order, so stored or streaming state
    can be folded together with new facts.
    """
    return facts.groupBy("allocation_id").agg(
        F.max("updated_block").alias("updated_block"),
        F.min("creation").alias("creation"),
        F.max("resize").alias("resize"),
        F.min("closed_at_block").alias("closed_at_block"),
        F.max("reward").alias("reward"),
        total("fees").alias("fees"),
    )


def allocation_summaries(folded: DataFrame) -> DataFrame:
    """The size, status, latest proof and fees of each folded allocation whose creation is known."""
    return folded.filter(col("creation").isNotNull()).select(
        "allocation_id",
        "creation.indexer",
        "creation.deployment_id",
        coalesce(to_amount("resize.tokens"), to_amount("creation.tokens")).alias(
            "allocated_tokens"
        ),
        _status().alias("status"),
        "closed_at_block",
        "reward.poi",
        coalesce_zero(to_amount("reward.tokens_rewards")).alias("indexing_rewards"),
        col("fees").alias("query_fees_collected"),
        "updated_block",
    )


def allocation_states(
    allocations: DataFrame,
    rewards: DataFrame,
    fees: DataFrame,
    curation: DataFrame,
    lazy: bool = False,
) -> DataFrame:
    """Each creation with each close of its id, its current size, its latest reward and all its fees.

    No event says in which epoch an allocation closed, so ``closed_at_epoch`` is that of its latest
    reward. ``signalled_tokens`` is the deployment's all-time net token flow and may be negative.
    ``lazy`` is as for ``paired_allocations``.
    """
    activity = aggregate_allocation_facts(
        allocation_facts(allocations.filter(is_resize()), rewards, fees)
    )
    rows = join_creations_to_closes(creations_and_closes(allocations), activity, lazy)
    return with_signalled_tokens(rows, deployment_token_flow(curation))


def creations_and_closes(allocations: DataFrame) -> DataFrame:
    """The events that ``allocation_states`` shows one by one, with the columns that it needs of them."""
    columns = (
        "allocation_id",
        "event_name",
        *_OPENING_COLUMNS,
        "log_index",
        "force_closed",
    )
    return allocations.filter(is_creation() | is_close()).select(*columns)


def join_creations_to_closes(
    events: DataFrame, activity: DataFrame, lazy: bool = False
) -> DataFrame:
    """Each creation among ``events`` with each close of its id, and with the id's folded ``activity``.

    An id with very many of either is spread over the cluster. That takes more shuffles, so a job first looks whether
    there is one. ``lazy`` starts no job, and always takes those shuffles. The rows are the same either way.
    """
    key = "allocation_id"
    closing = col("block_timestamp").alias("closed_at"), col("block_number").alias(
        "closed_at_block"
    )
    created = events.filter(is_creation()).select(key, *_OPENING_COLUMNS)
    closes = events.filter(is_close()).select(key, *closing, "force_closed")
    activity = activity.select(key, "resize", "reward", "fees")
    if lazy or has_skewed_key(events, key):
        return _select_allocation_columns(
            salted_left_join(lookup_join(created, activity, key), closes, key)
        )
    return _select_allocation_columns(
        created.join(closes, key, "left").join(activity, key, "left")
    )


def with_signalled_tokens(rows: DataFrame, flows: DataFrame) -> DataFrame:
    """Complete ``paired_allocations`` with the ``net_tokens`` that ``flows`` has for each ``deployment_id``."""
    leading = ["id", "indexer", "subgraph_deployment"]
    flows = flows.select(
        col("deployment_id").alias("subgraph_deployment"), "net_tokens"
    )
    signalled = coalesce_zero("net_tokens").alias("signalled_tokens")
    return lookup_join(rows, flows, "subgraph_deployment").select(
        *leading, signalled, *rows.drop(*leading).columns
    )


def _select_allocation_columns(pairs: DataFrame) -> DataFrame:
    """The published columns of a creation that is joined with a close, if any, and with its folded facts."""
    return pairs.select(
        col("allocation_id").alias("id"),
        "indexer",
        col("deployment_id").alias("subgraph_deployment"),
        coalesce(to_amount("resize.tokens"), to_amount("tokens")).alias(
            "allocated_tokens"
        ),
        col("current_epoch").cast("long").alias("created_at_epoch"),
        col("block_timestamp").alias("created_at"),
        "closed_at",
        when(_status() == "Closed", col("reward.current_epoch").cast("long")).alias(
            "closed_at_epoch"
        ),
        "reward.poi",
        coalesce_zero(to_amount("reward.tokens_rewards")).alias("indexing_rewards"),
        coalesce_zero("fees").alias("query_fees_collected"),
        _status().alias("status"),
        "force_closed",
        col("block_number").alias("created_at_block"),
        "closed_at_block",
    )


def allocation_size_history(allocations: DataFrame) -> DataFrame:
    """Each size that an allocation had, with the block where it began and the event that ended it."""
    sets_size = is_creation() | is_resize()
    versions = with_running_measures(
        allocations,
        ["allocation_id"],
        POSITION,
        version=running_total(sets_size.cast("int")),
        ending=next_value(struct("block_number", "event_name")),
    )
    return versions.filter(sets_size).select(
        "allocation_id",
        col("version").cast("int"),
        to_amount("tokens").alias("tokens"),
        col("block_number").alias("from_block"),
        col("ending.block_number").alias("to_block"),
        col("ending.event_name").alias("ended_by"),
    )


def signal_at_allocation(allocations: DataFrame, curation: DataFrame) -> DataFrame:
    """The net signal that a deployment carried at the moment each allocation was opened on it."""
    # An as-of join: both kinds of event share one timeline per deployment, and the openings read it.
    openings = allocations.filter(is_creation()).select(
        *POSITION, "allocation_id", "deployment_id"
    )
    changes = curation.select(
        *POSITION, "deployment_id", signal_change().alias("change")
    )
    is_change = col("allocation_id").isNull()
    timeline = with_running_measures(
        union_all([openings, changes]).withColumn("is_change", is_change),
        ["deployment_id"],
        [*POSITION, "is_change"],
        net_signal=running_total(col("change")),
        last_curation_block=previous_value(when(is_change, col("block_number"))),
    )
    return timeline.filter(~is_change).drop("change", "is_change")


def stale_allocations(
    allocations: DataFrame, rewards: DataFrame, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Open allocations with no creation or reward in the ``days`` before the newest event.

    Where ``deployment_all_stale`` is true, the deployment only looks served.
    """
    time = col("block_timestamp")
    activity = union_all(
        [
            allocations.select(
                "allocation_id",
                time,
                when(is_creation(), time).alias("active_at"),
                when(
                    is_creation(), position_ordered_struct("indexer", "deployment_id")
                ).alias("creation"),
                is_close().alias("is_closed"),
            ),
            rewards.select("allocation_id", time, time.alias("active_at")),
        ]
    )
    now = activity.agg(F.max(time)).scalar()
    still_open = materialized(
        activity.groupBy("allocation_id")
        .agg(
            F.min("creation").alias("creation"),
            bool_or("is_closed").alias("is_closed"),
            F.max("active_at").alias("last_active"),
        )
        .filter(col("creation").isNotNull() & ~col("is_closed"))
        .select(
            "allocation_id", "creation.indexer", "creation.deployment_id", "last_active"
        )
        .withColumn("idle_seconds", now - col("last_active"))
    )
    is_stale = col("idle_seconds") > days * SECONDS_PER_DAY
    deployments = still_open.groupBy("deployment_id").agg(
        bool_and(is_stale).alias("deployment_all_stale")
    )
    return lookup_join(
        still_open.filter(is_stale), deployments, "deployment_id"
    ).select(
        "allocation_id",
        "indexer",
        "deployment_id",
        "last_active",
        floor_div(col("idle_seconds"), SECONDS_PER_DAY).alias("idle_days"),
        "deployment_all_stale",
    )


def _status() -> Column:
    return when(col("closed_at_block").isNull(), "Active").otherwise("Closed")
