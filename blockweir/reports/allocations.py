"""Reports on allocations and indexers."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.ingest.allocation_store import AllocationStore
from blockweir.models import reward_rate
from blockweir.plans import allocations, indexers
from blockweir.sources.dataset import Dataset, Source
from blockweir.sources.scratch import scratch_path


def open_allocations(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize open allocations and their indexers per deployment."""
    return allocations.open_allocations(Dataset.of(spark, source).allocations)


def allocation_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return each allocation's size, status, proof, rewards, fees and deployment signal."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        allocations.allocation_states(
            data.allocations, data.rewards, data.fees, data.curation
        )
    )


def allocation_states_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Build the allocation table from history, upsert changes from the tip and return the result."""
    data = Dataset.of(spark, source)
    store = AllocationStore(spark, scratch_path(spark, "allocations"))
    store.build(data.allocations, data.rewards, data.fees)
    store.merge(data.feed)
    return cast_amounts_to_string(store.read())


def allocation_size_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each allocation's stake as validity intervals for point-in-time queries by block."""
    return cast_amounts_to_string(
        allocations.allocation_size_history(Dataset.of(spark, source).allocations)
    )


def signal_at_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deployment's signal as of each allocation's creation."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        allocations.signal_at_allocation(data.allocations, data.curation)
    )


def stale_allocations(
    spark: SparkSession, source: Source, days: int = allocations.STALE_AFTER_DAYS
) -> DataFrame:
    """Return open allocations with no proof posted within the ``days`` staleness threshold."""
    data = Dataset.of(spark, source)
    return allocations.stale_allocations(data.allocations, data.rewards, days)


def latest_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest proof per indexer and deployment."""
    return indexers.latest_proofs(Dataset.of(spark, source).rewards)


def text_bool(spark: SparkSession, source: Source) -> DataFrame:
    """Count forced closes per indexer, parsing the stored string flag as a boolean."""
    return indexers.forced_closes(Dataset.of(spark, source).allocations)


def indexer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per indexer with its allocations, earnings and lost disputes."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        indexers.indexer_scorecard(
            data.allocations, data.rewards, data.fees, data.disputes
        )
    )


def sole_indexer_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize, per indexer, the signalled deployments that would enter the queue if it stopped serving."""
    data = Dataset.of(spark, source)
    return cast_amounts_to_string(
        indexers.sole_indexer_exposure(data.curation, data.allocations)
    )


def reward_rate_model(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each allocation's first reward with the reward predicted from its stake and age."""
    data = Dataset.of(spark, source)
    return reward_rate.reward_rate_model(data.allocations, data.rewards)
