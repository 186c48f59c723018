"""Live views of the queue of unserved deployments and its data quality metrics."""

from pyspark.sql import DataFrame

from blockweir.operators.combine import union_all, upsert
from blockweir.plans.curation import sum_by_deployment
from blockweir.plans.queue import queue_entries
from blockweir.quality.checks import compute_check_metrics
from blockweir.sources.stored import SnapshotTable
from blockweir.streaming.runtime import (
    StreamingJob,
    LiveView,
    materialize_aggregate,
    create_result_table,
)
from blockweir.streaming.service import open_allocation_deltas
from blockweir.streaming.views import signal_deltas


def follow_port_queue(
    curation: DataFrame, allocations: DataFrame, job: StreamingJob
) -> LiveView:
    """Maintain the queue, adding deployments that lose their indexers and removing those that gain one.

    Only deployments whose totals changed are re-evaluated.
    """
    return materialize_aggregate(
        _aggregate_deployment_totals(curation, allocations, job),
        "deployment_id",
        job,
        shown=queue_entries,
    )


def follow_check_figures(
    curation: DataFrame, allocations: DataFrame, job: StreamingJob
) -> LiveView:
    """Maintain the six built-in check metrics as a single row. The view is empty until the first event.

    The metrics are computed from one stored row per deployment, so monitoring them never rescans the events.
    """
    totals = _aggregate_deployment_totals(curation, allocations, job)
    deployments = SnapshotTable(
        curation.sparkSession, f"{job.folder}/deployments", totals.schema
    )
    result = create_result_table(job, compute_check_metrics(deployments.read()))

    def write_batch(updates: DataFrame) -> None:
        deployments.replace(upsert(deployments.read(), updates, "deployment_id"))
        result.replace(compute_check_metrics(deployments.read()))

    job.on_changes(totals, write_batch)
    return LiveView(job, result.read)


def _aggregate_deployment_totals(
    curation: DataFrame, allocations: DataFrame, job: StreamingJob
) -> DataFrame:
    """Return running totals of signal, curators and open allocations per deployment.

    Spark supports stream-stream joins only in append mode and emits running sums only in update mode. One query
    therefore converts events to per-deployment deltas and appends them to a file sink, and a second sums them.
    """
    deltas = union_all(
        [signal_deltas(curation), open_allocation_deltas(allocations, "deployment_id")]
    )
    return sum_by_deployment(job.append(deltas, f"{job.folder}/increments"))
