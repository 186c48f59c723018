"""Streaming allocation views. Events are held in their allocation's state until its creation event arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from blockweir.functions.amounts import total
from blockweir.functions.events import POSITION
from blockweir.operators.combine import union_all, upsert
from blockweir.operators.joins import lookup_join, split_by_key_filter, anti_join
from blockweir.plans.allocations import (
    allocation_facts,
    allocation_summaries,
    creations_and_closes,
    aggregate_allocation_facts,
    join_creations_to_closes,
    with_signalled_tokens,
)
from blockweir.plans.curation import token_change
from blockweir.sources.inputs import literal_table
from blockweir.sources.scratch import materialized, scratch_folder
from blockweir.sources.stored import AppendableTable, SnapshotTable
from blockweir.streaming.runtime import (
    StreamingJob,
    LiveView,
    materialize_aggregate,
    create_result_table,
)


def follow_current_allocations(
    allocations: DataFrame, rewards: DataFrame, fees: DataFrame, job: StreamingJob
) -> LiveView:
    """Maintain one row per allocation ID with its current size, status, proof and fees."""
    summaries = allocation_summaries(
        aggregate_allocation_facts(allocation_facts(allocations, rewards, fees))
    )
    return materialize_aggregate(summaries.drop("updated_block"), "allocation_id", job)


def follow_allocation_states(
    allocations: DataFrame,
    rewards: DataFrame,
    fees: DataFrame,
    curation: DataFrame,
    job: StreamingJob,
) -> LiveView:
    """Incrementally maintain all columns of ``allocation_states``.

    A single aggregation holds both allocation and deployment keys, so both are updated in the same micro-batch.
    It reduces any number of resizes, rewards and fees to one row per key. Creations and closes cannot be aggregated
    because the view shows each one, so they bypass the aggregation and go to a table, keeping state rows bounded.
    Each micro-batch rejoins them only for the affected IDs, splitting skewed IDs into tiles. Stored rows are
    prefiltered before every join, so only those of the affected allocations and deployments are shuffled.
    """
    spark = allocations.sparkSession
    token_changes = curation.select("deployment_id", token_change().alias("net_tokens"))
    facts = union_all([allocation_facts(allocations, rewards, fees), token_changes])
    agg_funcs = {"resize": F.max, "reward": F.max, "fees": total, "net_tokens": total}
    state = facts.groupBy("allocation_id", "deployment_id").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    lifecycle_events = creations_and_closes(allocations)
    events_table = AppendableTable(
        spark, f"{job.folder}/creations_and_closes", lifecycle_events.schema
    )
    flows_table = SnapshotTable(
        spark, f"{job.folder}/token_flows", _select_net_flows(state).schema
    )
    schema_template = join_creations_to_closes(
        events_table.read(), literal_table(spark, [], state.schema), lazy=True
    )
    result = create_result_table(
        job, with_signalled_tokens(schema_template, flows_table.read())
    )

    def write_batch(updates: DataFrame) -> None:
        batch_events = updates.filter(col("event").isNotNull()).select("event.*")
        # Creations and closes are also facts, so the aggregation has emitted state rows for their IDs.
        allocation_updates = updates.filter(col("allocation_id").isNotNull())
        with scratch_folder(spark, "allocations") as folder:
            candidate_events, _ = split_by_key_filter(
                events_table.read(), allocation_updates, "allocation_id"
            )
            existing_events = materialized(
                candidate_events.join(allocation_updates, "allocation_id", "left_semi"),
                f"{folder}/earlier",
            )
            # Skip events that are already stored, so replaying a batch after a restart is idempotent.
            new_events = events_table.append(
                batch_events.join(existing_events, list(POSITION), "left_anti")
            )
            flow_updates = materialized(_select_net_flows(updates), f"{folder}/flows")
            flows_table.replace(
                upsert(flows_table.read(), flow_updates, "deployment_id")
            )
            recomputed = with_signalled_tokens(
                join_creations_to_closes(
                    existing_events.unionByName(new_events), allocation_updates
                ),
                flows_table.read(),
            )
            result.replace(
                _carry_forward_unchanged(
                    result.read(), allocation_updates, flow_updates
                ).unionByName(recomputed)
            )

    job.on_changes(
        union_all([state, lifecycle_events.select(struct("*").alias("event"))]),
        write_batch,
    )
    return LiveView(job, result.read)


def _carry_forward_unchanged(
    existing: DataFrame, allocation_updates: DataFrame, flow_updates: DataFrame
) -> DataFrame:
    """Return existing rows for allocations not in ``allocation_updates``, applying any deployment flow updates."""
    updated_ids = allocation_updates.select(col("allocation_id").alias("id"))
    flow_updates = flow_updates.withColumnRenamed(
        "deployment_id", "subgraph_deployment"
    )
    maybe_updated, not_updated = split_by_key_filter(existing, updated_ids, "id")
    maybe_stale, up_to_date = split_by_key_filter(
        not_updated, flow_updates, "subgraph_deployment"
    )
    rows_to_refresh = maybe_stale.unionByName(
        anti_join(maybe_updated, updated_ids, "id")
    )
    signalled = coalesce("net_tokens", "signalled_tokens")
    refreshed = lookup_join(
        rows_to_refresh, flow_updates, "subgraph_deployment"
    ).withColumn("signalled_tokens", signalled)
    return up_to_date.unionByName(refreshed.drop("net_tokens"))


def _select_net_flows(state: DataFrame) -> DataFrame:
    return state.filter(col("deployment_id").isNotNull()).select(
        "deployment_id", "net_tokens"
    )
