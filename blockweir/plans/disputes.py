"""Disputes: a fisherman's claim against an indexer, backed by a deposit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from blockweir.functions.amounts import to_amount, coalesce_zero, total
from blockweir.functions.events import (
    POSITION,
    position_ordered_struct,
    is_event,
    map_event_label,
    position,
)
from blockweir.operators.graphs import connected_components
from blockweir.operators.joins import (
    salted_left_join,
    has_skewed_key,
    lookup_join,
    semi_join,
    anti_join,
)
from blockweir.sources.scratch import materialized

# Labels by event name. The standard view knows neither legacy disputes nor cancellations.
STANDARD_KINDS = {"IndexingDisputeCreated": "Indexing", "QueryDisputeCreated": "Query"}
STANDARD_STATUSES = {
    "DisputeAccepted": "Accepted",
    "DisputeRejected": "Rejected",
    "DisputeDrawn": "Drawn",
}
ALL_KINDS = {**STANDARD_KINDS, "LegacyDisputeCreated": "Legacy"}
ALL_STATUSES = {**STANDARD_STATUSES, "DisputeCancelled": "Cancelled"}
UNDECIDED = "Undecided"


def dispute_creations(disputes: DataFrame) -> DataFrame:
    """Indexing and query disputes as they were raised. For a query dispute, ``poi`` holds the deployment."""
    is_indexing = is_event("IndexingDisputeCreated")
    return disputes.filter(is_event(*STANDARD_KINDS)).select(
        col("dispute_id").alias("id"),
        map_event_label(STANDARD_KINDS).alias("kind"),
        "indexer",
        "fisherman",
        to_amount("tokens").alias("deposit"),
        when(is_indexing, col("allocation_id")).alias("allocation_id"),
        when(is_indexing, col("poi")).otherwise(col("deployment_id")).alias("poi"),
        to_amount("stake_snapshot").alias("stake_snapshot"),
        col("block_number").alias("created_at_block"),
        col("block_timestamp").alias("created_at"),
        position().alias("creation"),
    )


def dispute_resolutions(disputes: DataFrame) -> DataFrame:
    """The acceptances, rejections and draws."""
    return disputes.filter(is_event(*STANDARD_STATUSES)).select(
        col("dispute_id").alias("id"),
        map_event_label(STANDARD_STATUSES).alias("status"),
        to_amount("tokens").alias("resolution_tokens"),
        col("block_number").alias("resolved_at_block"),
        col("block_timestamp").alias("resolved_at"),
        position().alias("resolution"),
    )


def dispute_outcomes(disputes: DataFrame, lazy: bool = False) -> DataFrame:
    """Each indexing and query dispute with each of its resolutions. A cancelled one reads ``Undecided``.

    An id with very many events is spread over the cluster. A job first looks whether there is one, unless ``lazy``
    asks for the plan that allows for it in any case.
    """
    creations = dispute_creations(disputes)
    resolutions = dispute_resolutions(disputes)
    if lazy or has_skewed_key(disputes, "dispute_id"):
        pairs = salted_left_join(creations, resolutions, "id")
    else:
        pairs = creations.join(resolutions, "id", "left")
    return pairs.fillna({"status": UNDECIDED}).drop("creation", "resolution")


def unresolved_disputes(disputes: DataFrame) -> DataFrame:
    """The creation events, of all three kinds, of disputes that nothing has resolved or cancelled."""
    return anti_join(
        disputes.filter(is_event(*ALL_KINDS)),
        disputes.filter(is_event(*ALL_STATUSES)),
        "dispute_id",
    )


def dispute_full_lifecycle(disputes: DataFrame) -> DataFrame:
    """One row per dispute of any kind, from its first creation to its first resolution or cancellation."""
    time = col("block_timestamp")
    creation = position_ordered_struct(
        map_event_label(ALL_KINDS).alias("kind"),
        "indexer",
        "fisherman",
        time.alias("created_at"),
    )
    resolution = position_ordered_struct(
        map_event_label(ALL_STATUSES).alias("status"), time.alias("resolved_at")
    )
    return (
        disputes.groupBy("dispute_id")
        .agg(
            F.min(when(is_event(*ALL_KINDS), creation)).alias("creation"),
            F.min(when(is_event(*ALL_STATUSES), resolution)).alias("resolution"),
            count_if(is_event(*ALL_STATUSES)).alias("resolutions"),
        )
        .filter(col("creation").isNotNull())
        .select(
            "dispute_id",
            *(
                f"creation.{name}"
                for name in ("kind", "indexer", "fisherman", "created_at")
            ),
            coalesce("resolution.status", lit(UNDECIDED)).alias("status"),
            "resolution.resolved_at",
            (col("resolution.resolved_at") - col("creation.created_at")).alias(
                "seconds_open"
            ),
            "resolutions",
        )
    )


def disputed_proofs(disputes: DataFrame, rewards: DataFrame) -> DataFrame:
    """For each indexing dispute, the rewards claimed with its proof and how many allocations posted it."""
    raised = disputes.filter(is_event("IndexingDisputeCreated"))
    # Few proofs are ever disputed, so the other rewards are dropped before anything is aggregated.
    claims = materialized(
        semi_join(rewards, raised, "poi")
        .groupBy("poi", "allocation_id")
        .agg(
            count("*").alias("claims"),
            total(to_amount("tokens_rewards")).alias("rewards_at_stake"),
            F.min("block_number").alias("first_claim_block"),
        )
    )
    reuse = claims.groupBy("poi").agg(count("*").alias("proof_allocations"))
    return lookup_join(
        lookup_join(raised, claims, ["poi", "allocation_id"]), reuse, "poi"
    ).select(
        *POSITION,
        "dispute_id",
        "allocation_id",
        coalesce_zero("claims").alias("claims"),
        coalesce_zero("rewards_at_stake").alias("rewards_at_stake"),
        "first_claim_block",
        coalesce_zero("proof_allocations").alias("proof_allocations"),
    )


def linked_dispute_groups(disputes: DataFrame) -> DataFrame:
    """The disputes that are linked, directly or through others, and how many of each group are unresolved."""
    members = connected_components(
        disputes.filter(is_event("DisputeLinked")), "dispute_id", "linked_dispute_id"
    )
    members = members.toDF("dispute_id", "group_id")
    resolved = (
        disputes.filter(is_event(*ALL_STATUSES))
        .groupBy("dispute_id")
        .agg(count("*").alias("resolutions"))
    )
    groups = (
        members.join(resolved, "dispute_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            count_if(col("resolutions").isNull()).alias("unresolved"),
        )
    )
    return lookup_join(members, groups, "group_id").select(
        "dispute_id", "group_id", "group_size", "unresolved"
    )
