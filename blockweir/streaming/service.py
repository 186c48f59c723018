"""Live allocation and indexer counts per deployment. Creation and close events may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from blockweir.functions.events import POSITION
from blockweir.operators.combine import union_all, upsert
from blockweir.operators.joins import semi_join, anti_join
from blockweir.plans.allocations import is_close, is_creation
from blockweir.sources.stored import SnapshotTable
from blockweir.streaming.joins import streaming_semi_join
from blockweir.streaming.runtime import StreamingJob, LiveView, create_result_table

_DEPLOYMENT_INDEXER_KEY = ("deployment_id", "indexer")


def follow_open_allocations(allocations: DataFrame, job: StreamingJob) -> LiveView:
    """Maintain ``open_allocations``, removing a deployment when its last allocation closes.

    A close event alone cannot decrement the distinct indexer count, since the indexer may have other allocations on
    the deployment. Spark therefore sums open allocations per (deployment, indexer) pair. Pairs with a positive total
    are stored, and each batch re-aggregates them for the affected deployments.
    """
    total_open = F.sum("open_allocations").alias("open_allocations")
    deltas = job.append(
        open_allocation_deltas(allocations, *_DEPLOYMENT_INDEXER_KEY),
        f"{job.folder}/increments",
    )
    totals = deltas.groupBy(*_DEPLOYMENT_INDEXER_KEY).agg(total_open)
    active_pairs = SnapshotTable(
        allocations.sparkSession, f"{job.folder}/serving_indexers", totals.schema
    )

    def aggregate_by_deployment(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("deployment_id").agg(
            total_open, count("*").alias("indexers")
        )

    result = create_result_table(job, aggregate_by_deployment(active_pairs.read()))

    def write_batch(updates: DataFrame) -> None:
        active_pairs.replace(
            upsert(active_pairs.read(), updates, *_DEPLOYMENT_INDEXER_KEY).filter(
                col("open_allocations") > 0
            )
        )
        affected_ids = updates.select("deployment_id").distinct()
        updated_counts = aggregate_by_deployment(
            semi_join(active_pairs.read(), affected_ids, "deployment_id")
        )
        result.replace(
            anti_join(result.read(), affected_ids, "deployment_id").unionByName(
                updated_counts
            )
        )

    job.on_changes(totals, write_batch)
    return LiveView(job, result.read)


def open_allocation_deltas(allocations: DataFrame, *columns: str) -> DataFrame:
    """Emit an ``open_allocations`` delta of +1 per creation, and -1 once it has a matching close event.

    The close may arrive before or after the creation. Both rows take ``columns`` from the creation, regardless of
    the values on the close. Additional closes for the same allocation id are ignored.
    """
    creations = allocations.filter(is_creation()).select(
        "allocation_id", *POSITION, *columns
    )
    closes = allocations.filter(is_close()).select("allocation_id", *POSITION)
    return union_all(
        df.select(*columns, lit(delta).alias("open_allocations"))
        for df, delta in (
            (creations, 1),
            (streaming_semi_join(creations, closes, "allocation_id"), -1),
        )
    )
