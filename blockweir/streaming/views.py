"""Live views that consist of a projection or a single aggregation and can therefore reuse the batch logic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blockweir.operators.combine import union_all
from blockweir.plans.balances import holder_balances
from blockweir.plans.curation import is_mint, signal_amounts, sum_by_deployment
from blockweir.plans.escrow import escrow_ledger
from blockweir.streaming.runtime import StreamingJob, LiveView, materialize_aggregate


def follow_escrow_ledger(escrow: DataFrame, job: StreamingJob) -> LiveView:
    """Append incoming escrow events to the ledger. The file sink's metadata log guarantees exactly-once writes."""
    ledger = escrow_ledger(escrow)
    job.append(ledger, job.result_path)
    return LiveView(
        job,
        lambda: escrow.sparkSession.read.schema(ledger.schema).parquet(job.result_path),
    )


def follow_token_balances(transfers: DataFrame, job: StreamingJob) -> LiveView:
    """Maintain the token balance of each holder."""
    return materialize_aggregate(holder_balances(transfers), "address", job)


def follow_deployment_signal(curation: DataFrame, job: StreamingJob) -> LiveView:
    """Maintain the net signal and exact distinct curator count of each deployment."""
    signal = sum_by_deployment(signal_deltas(curation)).filter(col("curators") > 0)
    return materialize_aggregate(signal, "deployment_id", job)


def signal_deltas(curation: DataFrame) -> DataFrame:
    """Return deltas that sum, per deployment, to the ``deployment_signal`` metrics.

    A curator contributes 1 the first time it is seen on a deployment. This keeps one small state entry per
    pair, distributed across the cluster, instead of one unbounded set for a popular deployment.
    """
    new_curators = (
        curation.filter(is_mint()).select("deployment_id", "curator").dropDuplicates()
    )
    return union_all(
        [
            signal_amounts(curation),
            new_curators.select("deployment_id", lit(1).alias("curators")),
        ]
    )
