"""Reports on the queue of deployments that have signal but no indexer."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.ingest.live_queue import live_port_queue
from blockweir.ingest.quarantine import quarantine_table
from blockweir.models import demand, pickup
from blockweir.plans import queue, queue_history, sketches
from blockweir.sources.dataset import Dataset, Source
from blockweir.sources.scratch import scratch_path


def port_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return signalled but unserved deployments, ordered by net signal descending."""
    data = Dataset.of(spark, source)
    return queue.port_queue(data.curation, data.allocations)


def port_queue_threshold(
    spark: SparkSession,
    source: Source,
    threshold: int = queue.SHORTLIST_SIGNAL_THRESHOLD,
) -> DataFrame:
    """Return the ranked shortlist of queue entries with net signal above ``threshold``."""
    data = Dataset.of(spark, source)
    return queue.queue_shortlist(data.curation, data.allocations, threshold)


def queue_threshold_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shortlist's size and share of queued signal at each power-of-ten threshold."""
    data = Dataset.of(spark, source)
    return queue.queue_threshold_curve(data.curation, data.allocations)


def port_queue_from_logs(
    spark: SparkSession,
    source: Source,
    threshold: int | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Build the current queue from sealed history and new raw logs, quarantining rejected logs."""
    data = Dataset.of(spark, source)
    quarantine = quarantine_table(
        spark, quarantine_path or scratch_path(spark, "quarantine")
    )
    return live_port_queue(
        data.curation, data.allocations, data.feed, quarantine, threshold
    )


def port_queue_by_epoch(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize signalled, served and queued deployments at the end of each epoch."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        queue_history.port_queue_by_epoch(data.curation, data.allocations, data.rewards)
    )


def unserved_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each interval that a deployment spent in the queue, with the reason it ended."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        queue_history.unserved_spells(data.curation, data.allocations)
    )


def queue_curator_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Report which queue entries depend on a single curator, and how many entries share that top curator."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        queue.queue_curator_concentration(data.curation, data.allocations)
    )


def approx_signal_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate net signal percentiles for served and unserved deployments to help choose a threshold."""
    data = Dataset.of(spark, source)
    return sketches.approx_signal_quantiles(data.curation, data.allocations)


def queue_pickup_model(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Backtest predicted against actual pickups for the queue as of the midpoint of history."""
    data = Dataset.of(spark, source)
    path = model_path or scratch_path(spark, "pickup-model")
    return pickup.backtest_pickup_model(data.curation, data.allocations, path)


def genuine_demand_score(spark: SparkSession, source: Source) -> DataFrame:
    """Score how likely each queue entry's signal is to reflect real demand rather than a single owner or script."""
    data = Dataset.of(spark, source)
    return demand.genuine_demand_score(data.curation, data.allocations, data.transfers)


def demand_score_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the demand score against analyst labels of independent versus owner-driven or scripted signal."""
    data = Dataset.of(spark, source)
    return demand.agreement_with_reviews(
        genuine_demand_score(spark, data), data.reviews
    )
