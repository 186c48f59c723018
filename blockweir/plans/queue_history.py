"""Historical state of the port queue.

Events are converted to state deltas and summed cumulatively per deployment, so the cost scales with
the number of events rather than the cross product of deployments and points in time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from blockweir.functions.amounts import coalesce_zero, total, zero
from blockweir.operators.combine import union_all
from blockweir.operators.joins import lookup_join
from blockweir.operators.running import next_value, running_total, with_running_measures
from blockweir.plans.allocations import is_close, is_creation
from blockweir.plans.curation import is_mint, signal_change
from blockweir.plans.epochs import assign_periods, epoch_periods
from blockweir.sources.scratch import materialized

_STATE_COLUMNS = ("mints", "signal", "open")


def port_queue_by_epoch(
    curation: DataFrame, allocations: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Compute the signalled, served and queued deployment counts and the queued signal at each epoch end."""
    periods = epoch_periods(allocations, rewards)
    deltas = _sum_state_deltas(
        assign_periods(_compute_state_deltas(curation, allocations), periods), "period"
    )

    # Each window partition now has at most one row per epoch, regardless of the deployment's event count.
    deployment_window = Window.partitionBy("deployment_id").orderBy("period")
    states = deltas.withColumns(
        {
            f"{name}_after": F.sum(name).over(deployment_window)
            for name in _STATE_COLUMNS
        }
    )
    metrics_after = _metric_contributions(
        *(col(f"{name}_after") for name in _STATE_COLUMNS)
    )
    metrics_before = _metric_contributions(
        *(col(f"{name}_after") - col(name) for name in _STATE_COLUMNS)
    )
    metric_deltas = states.groupBy("period").agg(
        *(
            total(metrics_after[name] - metrics_before[name]).alias(name)
            for name in metrics_after
        )
    )

    running_totals = [
        F.sum(coalesce_zero(name)).over(Window.orderBy("period")).alias(name)
        for name in metrics_after
    ]
    return periods.join(metric_deltas, "period", "left").select(
        "epoch", "end_block", *running_totals
    )


def unserved_spells(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each contiguous block interval in which a deployment was queued, and the reason it ended.

    State is evaluated at the end of each block, so closing and reopening within a block starts no interval.
    """
    window_keys = ["deployment_id"], ["block_number"]
    deltas = materialized(
        _sum_state_deltas(
            _compute_state_deltas(curation, allocations), "block_number"
        ).drop("mints")
    )
    states = with_running_measures(
        deltas,
        *window_keys,
        signal_after=running_total(col("signal")),
        open_after=running_total(col("open")),
    )
    signal = col("signal_after")
    open_count = col("open_after")
    is_queued = _is_queued(signal, open_count)
    was_queued = _is_queued(signal - col("signal"), open_count - col("open"))
    transitions = materialized(
        states.filter(is_queued != was_queued).drop("signal", "open")
    )

    end_reason = when(open_count > 0, "allocation").otherwise("burn")
    interval_end = struct(
        col("block_number").alias("end_block"), end_reason.alias("ended_by")
    )
    return (
        with_running_measures(
            transitions, *window_keys, ending=next_value(interval_end)
        )
        .filter(is_queued)
        .select(
            "deployment_id",
            col("block_number").alias("start_block"),
            signal.alias("start_signal"),
            "ending.*",
        )
    )


def _compute_state_deltas(curation: DataFrame, allocations: DataFrame) -> DataFrame:
    """Convert each event to deltas of its deployment's ``mints`` count, ``signal`` and ``open`` allocations."""
    first_closes = (
        allocations.filter(is_close())
        .groupBy("allocation_id")
        .agg(F.min("block_number").alias("closed"))
    )
    open_block = col("block_number")
    close_block = col("closed")
    open_close_deltas = array(
        struct(open_block.alias("block_number"), lit(1).alias("open")),
        struct(close_block.alias("block_number"), lit(-1).alias("open")),
    )
    allocation_deltas = (
        lookup_join(allocations.filter(is_creation()), first_closes, "allocation_id")
        .filter(close_block.isNull() | (close_block > open_block))
        .select("deployment_id", inline(open_close_deltas))
        .dropna(subset=["block_number"])
    )
    signal_deltas = curation.select(
        "deployment_id",
        "block_number",
        is_mint().cast("int").alias("mints"),
        signal_change().alias("signal"),
    )
    return union_all([allocation_deltas, signal_deltas])


def _sum_state_deltas(deltas: DataFrame, time_column: str) -> DataFrame:
    return deltas.groupBy("deployment_id", time_column).agg(
        *(total(name).alias(name) for name in _STATE_COLUMNS)
    )


def _is_queued(signal: Column, open_count: Column) -> Column:
    return (signal > 0) & (open_count == 0)


def _metric_contributions(
    mints: Column, signal: Column, open_count: Column
) -> dict[str, Column]:
    """Return a deployment's contribution to each metric, given its state."""
    is_queued = _is_queued(signal, open_count)
    return {
        "ever_signalled": (mints > 0).cast("int"),
        "still_signalled": (signal > 0).cast("int"),
        "with_open_alloc": (open_count > 0).cast("int"),
        "unserved": is_queued.cast("int"),
        "unserved_signal": when(is_queued, signal).otherwise(zero()),
    }
