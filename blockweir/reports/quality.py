"""Data quality and reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockweir.plans.allocations import open_allocations
from blockweir.quality import audits, checks, golden, reconcile
from blockweir.sources.blocks import block_span
from blockweir.sources.dataset import Dataset, Source
from blockweir.sources.scratch import scratch_path


def check_populations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three deployment counts used to check that signal and allocation history are complete."""
    data = Dataset.of(spark, source)
    return checks.check_populations(data.curation, data.allocations)


def check_port_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return three summary metrics that detect regressions in the queue's join."""
    data = Dataset.of(spark, source)
    return checks.check_port_queue(data.curation, data.allocations)


def run_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each built-in check metric with its production chain baseline."""
    return checks.run_checks(spark, checks.built_in_checks(Dataset.of(spark, source)))


def golden_diff(
    spark: SparkSession, source: Source, pinned_block: int | None = None
) -> DataFrame:
    """Diff open allocations against a golden snapshot at ``pinned_block``, which defaults to the middle block."""
    allocations = Dataset.of(spark, source).allocations
    block = block_span(allocations).middle if pinned_block is None else pinned_block
    path = scratch_path(spark, "pinned")
    golden.write_golden_rows(
        open_allocations(allocations.filter(col("block_number") <= block)), path
    )
    return golden.diff_with_golden(open_allocations(allocations), path)


def overflow_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per column, the 256-bit values in history that overflow 38-digit decimal precision."""
    return audits.overflow_audit(Dataset.of(spark, source).all_history())


def exact_uint256_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every 256-bit parameter of the accepted logs using exact arithmetic."""
    return audits.exact_uint256_totals(Dataset.of(spark, source).feed)


def event_invariant_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return events that violate the invariants the views rely on."""
    data = Dataset.of(spark, source)
    return audits.event_invariant_audit(
        data.allocations, data.rewards, data.fees, data.curation
    )


def parity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare summary metrics with a peer index, up to the highest common block."""
    data = Dataset.of(spark, source)
    return reconcile.parity_report(
        data.allocations, data.rewards, data.escrow, data.peer
    )


def reconcile_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare payment counts with a peer index, by payment type and block window."""
    data = Dataset.of(spark, source)
    return reconcile.reconcile_counts(data.escrow, data.peer)


def peer_allocation_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return allocations that differ between the local and peer indexes."""
    data = Dataset.of(spark, source)
    return reconcile.peer_allocation_diff(data.allocations, data.peer)


def peer_payment_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments that differ between the local and peer indexes."""
    data = Dataset.of(spark, source)
    return reconcile.peer_payment_diff(data.escrow, data.peer)
