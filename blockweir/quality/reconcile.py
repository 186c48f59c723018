"""Reconcile local events against an independent peer index.

One index always lags the other, so every comparison stops at the highest block that both have
reached. Peer IDs have inconsistent casing, and its paginated results contain multiple versions of an entity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    lower,
    when,
)

from blockweir.functions import uint256
from blockweir.functions.amounts import safe_divide
from blockweir.functions.events import is_event, payment_id, window_start
from blockweir.operators.combine import union_all
from blockweir.plans.allocations import is_close, is_creation, unclosed_creations
from blockweir.plans.epochs import epoch_observations
from blockweir.plans.escrow import PAYMENT_EVENTS
from blockweir.sources.blocks import FETCH_WINDOW_BLOCKS


def get_max_common_block(peer: DataFrame, *local_dfs: DataFrame) -> int | None:
    """Return the lower of the peer's highest block and the highest block across ``local_dfs``."""
    blocks = union_all(
        [
            peer.select(col("block_number").alias("theirs")),
            *(df.select("block_number") for df in local_dfs),
        ]
    )
    return blocks.agg(least(F.max("theirs"), F.max("block_number"))).first()[0]


def parity_report(
    allocations: DataFrame, rewards: DataFrame, escrow: DataFrame, peer: DataFrame
) -> DataFrame:
    """Compare the highest epoch and the active allocation, deposit and collection counts with the peer's."""
    max_block = lit(get_max_common_block(peer, allocations, rewards, escrow)).cast(
        "long"
    )
    allocations, rewards, escrow, peer = (
        df.filter(col("block_number") <= max_block)
        for df in (allocations, rewards, escrow, peer)
    )
    entity_type = col("entity_type")
    peer_metrics = (
        peer.groupBy(entity_type, lower("entity_id"))
        .agg(
            count_if(col("closed_block") <= max_block).alias("closes"),
            F.max("created_epoch").alias("epoch"),
        )
        .agg(
            count_if((entity_type == "Allocation") & (col("closes") == 0)).alias(
                "active_allocations"
            ),
            F.max(when(entity_type == "Allocation", col("epoch"))).alias("max_epoch"),
            count_if(entity_type == "Deposit").alias("deposits"),
            count_if(entity_type == "EscrowCollected").alias("collections"),
        )
    )
    local_metrics = [
        unclosed_creations(allocations).agg(count("*").alias("active_allocations")),
        epoch_observations(allocations, rewards).agg(F.max("epoch").alias("max_epoch")),
        escrow.agg(
            count_if(is_event("Deposit")).alias("deposits"),
            count_if(is_event("EscrowCollected")).alias("collections"),
        ),
    ]
    metrics = union_all(
        [
            peer_metrics.unpivot([], None, "measure", "theirs"),
            *(df.unpivot([], None, "measure", "ours") for df in local_metrics),
        ]
    )
    return _with_count_diff(
        metrics.groupBy("measure").agg(
            max_block.alias("bound_block"),
            F.max("ours").alias("ours"),
            F.max("theirs").alias("theirs"),
        )
    )


def reconcile_counts(
    escrow: DataFrame, peer: DataFrame, window_blocks: int = FETCH_WINDOW_BLOCKS
) -> DataFrame:
    """Compare local and peer payment counts per ``kind`` and block window to locate discrepancies."""
    return _with_count_diff(
        _union_payments(escrow, peer)
        .groupBy("kind", window_start(window_blocks).alias("window_start"))
        .agg(
            count_if("is_ours").alias("ours"),
            count_distinct(when(~col("is_ours"), col("id"))).alias("theirs"),
        )
    )


def peer_payment_diff(escrow: DataFrame, peer: DataFrame) -> DataFrame:
    """Return payments that are ``only_ours``, ``only_theirs``, or differ in ``amount``."""
    is_local = col("is_ours")
    tokens = col("tokens")
    local_tokens = uint256.numeric_max(when(is_local, tokens))
    peer_tokens = uint256.numeric_max(when(~is_local, tokens))
    issue = (
        when(bool_and(is_local), "only_ours")
        .when(~bool_or(is_local), "only_theirs")
        .when(~local_tokens.eqNullSafe(peer_tokens), "amount")
    )
    return (
        _union_payments(escrow, peer)
        .groupBy("kind", "id")
        .agg(
            issue.alias("issue"),
            local_tokens.alias("our_tokens"),
            peer_tokens.alias("their_tokens"),
        )
        .dropna(subset=["issue"])
    )


def peer_allocation_diff(allocations: DataFrame, peer: DataFrame) -> DataFrame:
    """Return allocations that are ``only_ours``, ``only_theirs``, or differ in ``status`` or ``closed_block``."""
    max_block = lit(get_max_common_block(peer, allocations))
    block = col("block_number")
    closed_block = col("closed_block")
    local_allocations = allocations.filter(block <= max_block).select(
        "allocation_id",
        is_creation().alias("is_ours"),
        when(is_close(), block).alias("our_close"),
    )
    peer_allocations = peer.filter(
        (block <= max_block) & (col("entity_type") == "Allocation")
    ).select(
        lower("entity_id").alias("allocation_id"),
        lit(True).alias("is_theirs"),
        when(closed_block <= max_block, closed_block).alias("their_close"),
    )
    in_local, in_peer = (count_if(name) > 0 for name in ("is_ours", "is_theirs"))
    local_close = F.min("our_close")
    peer_close = F.min("their_close")
    issue = (
        when(~in_peer, when(in_local, "only_ours"))
        .when(~in_local, "only_theirs")
        .when(local_close.isNull() != peer_close.isNull(), "status")
        .when(local_close != peer_close, "closed_block")
    )
    return (
        union_all([local_allocations, peer_allocations])
        .groupBy("allocation_id")
        .agg(
            issue.alias("issue"),
            local_close.alias("our_closed_block"),
            peer_close.alias("their_closed_block"),
        )
        .dropna(subset=["issue"])
    )


def _union_payments(escrow: DataFrame, peer: DataFrame) -> DataFrame:
    """Union local and peer payments under one schema, up to their highest common block."""
    local_payments = escrow.select(
        "event_name", payment_id(), "block_number", "tokens", lit(True)
    )
    peer_payments = peer.select(
        "entity_type", lower("entity_id"), "block_number", "tokens", lit(False)
    )
    payments = local_payments.union(peer_payments).toDF(
        "kind", "id", "block_number", "tokens", "is_ours"
    )
    return payments.filter(
        col("kind").isin(*PAYMENT_EVENTS)
        & (col("block_number") <= lit(get_max_common_block(peer, escrow)))
    )


def _with_count_diff(counts: DataFrame) -> DataFrame:
    count_diff = col("ours") - col("theirs")
    return counts.withColumns(
        {"gap": count_diff, "relative_gap": safe_divide(count_diff, col("theirs"))}
    )
