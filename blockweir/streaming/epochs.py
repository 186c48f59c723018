"""Streaming views of epoch boundaries and totals. Late-arriving observations can shift the boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blockweir.functions.amounts import total
from blockweir.operators.combine import union_all, upsert
from blockweir.plans.epochs import (
    FLOW_TOTALS,
    REWARD_TOTALS,
    TOTALS_COLUMNS,
    select_epoch_boundaries,
    assign_epochs,
    block_flows,
    epoch_observations,
    aggregate_observations,
    with_end_block,
    with_flow_totals,
)
from blockweir.sources.blocks import (
    NO_BLOCKS,
    BlockRange,
    find_block_clusters,
    in_blocks,
)
from blockweir.sources.scratch import materialized, scratch_folder
from blockweir.sources.stored import BlockTable
from blockweir.streaming.runtime import StreamingJob, LiveView, create_result_table

_EPOCH_RANGE_COLUMNS = ["epoch", "start_block", "end_block"]


def follow_epoch_boundaries(
    allocations: DataFrame, rewards: DataFrame, job: StreamingJob
) -> LiveView:
    """Incrementally maintain ``epoch_boundaries``.

    Observing an epoch at an earlier block also moves the end of the previous epoch.
    """
    agg_exprs = F.min("start_block").alias("start_block"), F.max("last_seen").alias(
        "last_seen"
    )
    observed_epochs = (
        epoch_observations(allocations, rewards).groupBy("epoch").agg(*agg_exprs)
    )
    result = create_result_table(
        job, select_epoch_boundaries(with_end_block(observed_epochs))
    )

    def write_batch(updates: DataFrame) -> None:
        epochs = upsert(result.read().select(updates.columns), updates, "epoch")
        result.replace(select_epoch_boundaries(with_end_block(epochs)))

    job.on_changes(observed_epochs, write_batch)
    return LiveView(job, result.read)


def follow_epoch_totals(
    allocations: DataFrame,
    rewards: DataFrame,
    fees: DataFrame,
    curation: DataFrame,
    job: StreamingJob,
) -> LiveView:
    """Incrementally maintain ``epoch_totals``.

    Observations and rewards are aggregated by epoch. Fees and curation flows are aggregated by block, because a
    block's epoch assignment is never final. An epoch's flow totals are recomputed only if its block range has
    changed or one of its blocks may have been updated.
    """
    spark = allocations.sparkSession
    observations = epoch_observations(allocations, rewards)
    flows = block_flows(fees, curation)
    agg_funcs = {"start_block": F.min, "last_seen": F.max} | dict.fromkeys(
        [*REWARD_TOTALS, *FLOW_TOTALS], total
    )
    aggregates = union_all([observations, flows]).groupBy("epoch", "block_number")
    aggregates = aggregates.agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    flows_table = BlockTable(spark, f"{job.folder}/block_flows", flows.schema)
    schema_template = aggregates.withColumnsRenamed(
        {"epoch": "id", "block_number": "end_block"}
    )
    result = create_result_table(
        job, schema_template.select("id", *TOTALS_COLUMNS, "last_seen")
    )

    def write_batch(updates: DataFrame) -> None:
        is_flow = col("epoch").isNull()
        updated_ranges = _upsert_block_flows(
            flows_table, updates.filter(is_flow).select(flows.columns)
        )
        existing = result.read().withColumnRenamed("id", "epoch")
        observation_dfs = (
            df.select(observations.columns)
            for df in (existing, updates.filter(~is_flow))
        )
        epochs = aggregate_observations(upsert(*observation_dfs, "epoch")).join(
            _filter_unaffected_epochs(existing, updated_ranges),
            _EPOCH_RANGE_COLUMNS,
            "left",
        )
        with scratch_folder(spark, "epochs") as folder:
            totals = _fill_missing_totals(
                materialized(epochs, f"{folder}/all"), flows_table
            )
            result.replace(totals.withColumnRenamed("epoch", "id"))

    job.on_changes(aggregates, write_batch)
    return LiveView(job, lambda: result.read().drop("last_seen").orderBy("id"))


def _upsert_block_flows(
    flows_table: BlockTable, updates: DataFrame
) -> list[BlockRange]:
    """Upsert ``updates``, rewriting only the affected partitions, and return the updated block ranges."""
    updated_ranges = find_block_clusters(updates, flows_table.bucket_blocks)
    for blocks in (
        span.widened_to(flows_table.bucket_blocks)
        for span in updated_ranges
        if span != NO_BLOCKS
    ):
        merged = upsert(
            flows_table.read(blocks), updates.filter(in_blocks(blocks)), "block_number"
        )
        flows_table.replace(flows_table.clustered(merged), blocks)
    return updated_ranges


def _filter_unaffected_epochs(
    epochs: DataFrame, updated_ranges: Sequence[BlockRange]
) -> DataFrame:
    no_overlap = " AND ".join(
        f"(end_block < {blocks.first} OR start_block > {blocks.last})"
        for blocks in updated_ranges
    )
    return epochs.filter(no_overlap).select(*_EPOCH_RANGE_COLUMNS, *FLOW_TOTALS)


def _fill_missing_totals(epochs: DataFrame, flows_table: BlockTable) -> DataFrame:
    """Compute flow totals for the epochs where they are null."""
    is_missing_totals = col(FLOW_TOTALS[0]).isNull()
    stale = epochs.filter(is_missing_totals).drop(*FLOW_TOTALS)
    first_block, last_block = stale.agg(
        F.min("start_block"), F.max("end_block")
    ).first()
    flows = flows_table.read(
        NO_BLOCKS if first_block is None else BlockRange(first_block, last_block)
    )
    return epochs.filter(~is_missing_totals).unionByName(
        with_flow_totals(stale, assign_epochs(flows, stale))
    )
