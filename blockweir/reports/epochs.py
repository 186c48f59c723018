"""Reports by epoch."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.functions.events import POSITION
from blockweir.plans import epochs, indexers
from blockweir.sources.dataset import Dataset, Source
from blockweir.sources.scratch import materialized


def epoch_boundaries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each epoch's block range, as observed from events."""
    data = Dataset.of(spark, source)
    return epochs.epoch_boundaries(data.allocations, data.rewards)


def epoch_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the reliability of each epoch's observed block range."""
    data = Dataset.of(spark, source)
    return epochs.epoch_coverage(data.allocations, data.rewards)


def epoch_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate rewards, query fees and net curation flow per observed epoch."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        epochs.epoch_totals(data.allocations, data.rewards, data.fees, data.curation)
    )


def range_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join each escrow event to the epoch whose block range contains it."""
    data = Dataset.of(spark, source)
    boundaries = materialized(epochs.epoch_boundaries(data.allocations, data.rewards))
    events_with_epoch = epochs.assign_epochs(data.escrow, boundaries)
    return events_with_epoch.select(
        *POSITION, "epoch", "event_name", "start_block", "end_block"
    )


def deployment_epoch_leaders(
    spark: SparkSession, source: Source, limit: int = epochs.LEADERS_PER_EPOCH
) -> DataFrame:
    """Return the top deployments by indexing rewards in each epoch."""
    return cast_amounts_to_string(
        epochs.deployment_epoch_leaders(Dataset.of(spark, source).rewards, limit)
    )


def indexer_epoch_stake(spark: SparkSession, source: Source) -> DataFrame:
    """Return each indexer's open allocations and allocated stake at the end of each epoch."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        indexers.indexer_epoch_stake(data.allocations, data.rewards)
    )


def allocation_close_epochs(spark: SparkSession, source: Source) -> DataFrame:
    """Report where the closing epoch derived from an allocation's last reward is missing or stale."""
    data = Dataset.of(spark, source)
    return epochs.allocation_close_epochs(data.allocations, data.rewards)
