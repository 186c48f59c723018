"""Analyses that distinguish independent curators from bots, Sybil wallet clusters and indexer-funded wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from blockweir.functions.events import ZERO_ADDRESS
from blockweir.operators.graphs import connected_components, earliest_arrivals
from blockweir.operators.joins import lookup_join, semi_join
from blockweir.operators.similarity import find_similar_sets
from blockweir.plans.curation import is_mint
from blockweir.plans.queue import get_queued_deployments

# A shape is an exact (tokens paid, shares minted) pair. One repeated on this many deployments is likely scripted.
SHAPE_COLUMNS = ("tokens", "signal")
SCRIPTED_MIN_DEPLOYMENTS = 3

SIMILARITY_THRESHOLD = 0.6
SIMILARITY_MIN_DEPLOYMENTS = 3


def funding_transfers(transfers: DataFrame) -> DataFrame:
    """Return non-zero transfers between holders, excluding mints and burns."""
    is_between_holders = (col("from_address") != ZERO_ADDRESS) & (
        col("to_address") != ZERO_ADDRESS
    )
    return transfers.filter(is_between_holders & (col("tokens") != "0"))


def programmatic_signal_shapes(
    curation: DataFrame,
    allocations: DataFrame,
    min_deployments: int = SCRIPTED_MIN_DEPLOYMENTS,
) -> DataFrame:
    """Find shapes repeated on at least ``min_deployments`` deployments, and count the currently queued deployments."""
    queued = get_queued_deployments(curation, allocations).select(
        "deployment_id", lit(True).alias("is_queued")
    )
    mints = curation.filter(is_mint())
    deployment_shapes = mints.groupBy(*SHAPE_COLUMNS, "deployment_id").agg(
        count("*").alias("events"),
        F.min("block_number").alias("first"),
        F.max("block_number").alias("last"),
    )
    shapes = (
        lookup_join(deployment_shapes, queued, "deployment_id")
        .groupBy(*SHAPE_COLUMNS)
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("deployments"),
            count("is_queued").alias("queued_deployments"),
            F.min("first").alias("first_block"),
            F.max("last").alias("last_block"),
        )
        .filter(col("deployments") >= min_deployments)
    )
    curator_counts = mints.groupBy(*SHAPE_COLUMNS).agg(
        count_distinct("curator").alias("curators")
    )
    return shapes.join(curator_counts, list(SHAPE_COLUMNS)).select(
        *SHAPE_COLUMNS,
        "events",
        "deployments",
        "curators",
        "queued_deployments",
        "first_block",
        "last_block"
    )


def curator_owners(curation: DataFrame, transfers: DataFrame) -> DataFrame:
    """Assign each ``curator`` a ``cluster_id``: the minimum address in its component of the curator funding graph."""
    curators = curation.filter(is_mint()).select("curator").distinct()
    edges = funding_transfers(transfers).select("from_address", "to_address")
    for address_col in edges.columns:
        edges = semi_join(edges, curators.toDF(address_col), address_col)
    components = connected_components(edges, "from_address", "to_address").toDF(
        "curator", "cluster_id"
    )
    return curators.join(components, "curator", "left").withColumn(
        "cluster_id", coalesce("cluster_id", "curator")
    )


def curator_wallet_clusters(curation: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each curator's wallet cluster, with the cluster's size and number of signalled deployments."""
    clusters = curator_owners(curation, transfers)
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    deployment_counts = (
        lookup_join(curation.filter(is_mint()), clusters, "curator")
        .groupBy("cluster_id")
        .agg(count_distinct("deployment_id").alias("cluster_deployments"))
    )
    return lookup_join(
        clusters, cluster_sizes.join(deployment_counts, "cluster_id"), "cluster_id"
    ).select("curator", "cluster_id", "cluster_size", "cluster_deployments")


def indexer_funding_hops(
    transfers: DataFrame, allocations: DataFrame, curation: DataFrame
) -> DataFrame:
    """Compute the minimum hop count and earliest block at which any indexer's tokens could have reached each curator."""
    indexers = allocations.select(col("indexer").alias("node"))
    reachable = earliest_arrivals(
        funding_transfers(transfers), "from_address", "to_address", indexers
    )
    curators = curation.filter(is_mint()).select("curator").distinct()
    return curators.join(
        reachable.toDF("curator", "hops", "first_funded_block"), "curator", "left"
    )


def similar_curators(
    curation: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    min_deployments: int = SIMILARITY_MIN_DEPLOYMENTS,
) -> DataFrame:
    """Find all curator pairs whose signalled deployments have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        curation.filter(is_mint()),
        "curator",
        "deployment_id",
        threshold,
        min_deployments,
    )
    return pairs.withColumnsRenamed({"owner_a": "curator_a", "owner_b": "curator_b"})
