"""Reports on curation signal and curators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockweir.functions import amounts
from blockweir.functions.amounts import cast_amounts_to_string
from blockweir.functions.events import POSITION
from blockweir.models import segments
from blockweir.plans import curation, curators
from blockweir.sources.dataset import Dataset, Source


def deployment_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Return net signal, gross token inflow and curator count for every deployment ever signalled."""
    return cast_amounts_to_string(
        curation.deployment_signal(Dataset.of(spark, source).curation)
    )


def signed_net_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return curation token inflows and outflows per deployment."""
    return cast_amounts_to_string(
        curation.deployment_token_flow(Dataset.of(spark, source).curation)
    )


def whole_units(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each curation event's amounts to whole units, using the same rounding as the queue."""
    rounded_columns = [
        amounts.to_whole_units(col(name)).alias(f"{name}_whole")
        for name in ("tokens", "signal")
    ]
    return Dataset.of(spark, source).curation.select(*POSITION, *rounded_columns)


def curator_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return holdings, deposits and withdrawals per curator and deployment."""
    return cast_amounts_to_string(
        curation.curator_positions(Dataset.of(spark, source).curation)
    )


def programmatic_signal_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect automated curation from identical token and share amounts repeated across deployments."""
    data = Dataset.of(spark, source)
    return curators.programmatic_signal_shapes(data.curation, data.allocations)


def curator_wallet_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster curators that fund one another and therefore probably share an owner."""
    data = Dataset.of(spark, source)
    return curators.curator_wallet_clusters(data.curation, data.transfers)


def indexer_funding_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Return curators that an indexer could have funded, with the minimum number of transfer hops."""
    data = Dataset.of(spark, source)
    return curators.indexer_funding_hops(
        data.transfers, data.allocations, data.curation
    )


def similar_curators(
    spark: SparkSession,
    source: Source,
    threshold: float = curators.SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return pairs of curators that signal nearly the same deployments."""
    return curators.similar_curators(Dataset.of(spark, source).curation, threshold)


def curator_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster curators into five behavioural segments."""
    return segments.curator_segments(Dataset.of(spark, source).curation)
