"""Score how likely a queue entry's signal is to reflect real demand rather than a single owner or a script.

The score is rule-based and uses no labels, so analyst reviews provide independent validation.
Wallets that fund one another count as one *owner*. Each owner of a deployment contributes evidence of
at most 0.5, which is discounted

- if its holding is small,
- by the share of its mints on that deployment that match a pattern seen on many deployments,
- as the number of deployments it has minted on grows, and
- if it is an indexer or was funded directly by one.

The score is the probability that at least one owner's evidence holds (a noisy-OR). A single owner therefore
never scores above 0.5, and only independent owners push an entry towards 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from blockweir.functions.amounts import safe_divide, total, units, to_whole_units
from blockweir.operators.joins import lookup_join, semi_join
from blockweir.plans.curation import is_mint
from blockweir.plans.curators import (
    SCRIPTED_MIN_DEPLOYMENTS,
    SHAPE_COLUMNS,
    curator_owners,
    funding_transfers,
)
from blockweir.plans.queue import get_queued_holdings
from blockweir.sources.scratch import materialized

INDEPENDENT = "independent"
MAX_EVIDENCE = 0.5

# The holding (in whole units) and the number of other deployments at which an owner's evidence is halved.
HOLDING_HALF_SATURATION = 100
DEPLOYMENTS_HALF_SATURATION = 20

SCRIPTED_WEIGHT = 0.1
INDEXER_FUNDED_WEIGHT = 0.5


def genuine_demand_score(
    curation: DataFrame, allocations: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return a ``score`` from 0 to 1 and supporting metrics for each queue entry, highest score first.

    Shares are fractions of the entry's positive holdings, whose sum in whole units is ``held_signal``.
    """
    wallets = materialized(_get_wallet_attributes(curation, allocations, transfers))
    mints = lookup_join(
        _with_script_flag(curation.filter(is_mint())), wallets, "curator"
    )
    mint_stats = mints.groupBy("owner", "deployment_id").agg(
        (count("is_scripted") / count("*")).alias("scripted"),
        bool_or("is_funded").alias("is_funded"),
    )
    mint_stats = materialized(mint_stats)
    owners = mint_stats.groupBy("owner").agg(
        count("*").alias("reach"), bool_or("is_funded").alias("is_funded")
    )
    owner_holdings = (
        lookup_join(get_queued_holdings(curation, allocations), wallets, "curator")
        .groupBy("owner", "deployment_id")
        .agg(count("*").alias("wallets"), total("holding").alias("holding"))
        .join(mint_stats.drop("is_funded"), ["owner", "deployment_id"])
    )

    holding = col("holding")
    evidence = (
        MAX_EVIDENCE
        * (units(holding) / (units(holding) + HOLDING_HALF_SATURATION))
        * (1 - (1 - SCRIPTED_WEIGHT) * col("scripted"))
        * (
            DEPLOYMENTS_HALF_SATURATION
            / (DEPLOYMENTS_HALF_SATURATION + col("reach") - 1)
        )
        * when(col("is_funded"), INDEXER_FUNDED_WEIGHT).otherwise(1.0)
    )
    return (
        lookup_join(owner_holdings, owners, "owner")
        .groupBy("deployment_id")
        .agg(
            F.round(1 - product(1 - evidence), 6).alias("score"),
            to_whole_units(total(holding)).alias("held_signal"),
            F.sum("wallets").alias("holders"),
            count("*").alias("owners"),
            safe_divide(F.max(holding), total(holding)).alias("top_owner_share"),
            F.round(
                safe_divide(F.sum(holding * col("scripted")), total(holding)), 6
            ).alias("scripted_share"),
            safe_divide(total(when(col("is_funded"), holding)), total(holding)).alias(
                "indexer_funded_share"
            ),
        )
        .orderBy(desc("score"), "deployment_id")
    )


def agreement_with_reviews(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the number of scored ``entries``, their ``mean_score`` and the ``separation`` for each verdict.

    Uses each deployment's latest review with a non-null verdict. ``separation`` is the ROC AUC: the probability
    that an independent entry scores above one with this verdict, with ties counting half. A value of 0.5 is no
    better than random, and 1 is perfect.
    """
    latest_verdict = F.max(struct("reviewed_at", "review_id", "verdict"))["verdict"]
    verdicts = (
        reviews.dropna(subset="verdict")
        .groupBy("deployment_id")
        .agg(latest_verdict.alias("verdict"))
    )
    counts = scores.join(verdicts, "deployment_id").groupBy("verdict", "score").count()
    # Scores are rounded to six decimals, which bounds the row count of these unpartitioned windows.
    num_independent = F.sum(
        when(col("verdict") == INDEPENDENT, col("count")).otherwise(0)
    )
    score_window = Window.orderBy(desc("score"))
    num_above = (
        num_independent.over(score_window)
        - num_independent.over(score_window.rangeBetween(0, 0)) / 2
    )
    ranked = counts.withColumn(
        "beaten", try_divide(num_above, num_independent.over(Window.partitionBy()))
    )

    def avg(name: str) -> Column:
        return F.round(F.sum(col(name) * col("count")) / F.sum("count"), 6)

    metrics = (
        F.sum("count").alias("entries"),
        avg("score").alias("mean_score"),
        avg("beaten").alias("separation"),
    )
    return ranked.groupBy("verdict").agg(*metrics)


def _get_wallet_attributes(
    curation: DataFrame, allocations: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each curator's ``owner`` and whether the curator is an indexer or was funded by one."""
    indexers = allocations.select(col("indexer").alias("from_address"))
    recipients = semi_join(
        funding_transfers(transfers), indexers, "from_address"
    ).select("to_address")
    funded = (
        recipients.union(indexers)
        .toDF("curator")
        .distinct()
        .withColumn("is_funded", lit(True))
    )
    owners = curator_owners(curation, transfers).withColumnRenamed(
        "cluster_id", "owner"
    )
    return owners.join(funded, "curator", "left").fillna({"is_funded": False})


def _with_script_flag(mints: DataFrame) -> DataFrame:
    """Add ``is_scripted``: true if the mint's ``SHAPE_COLUMNS`` values recur on many deployments, null otherwise."""
    deployment_counts = mints.groupBy(*SHAPE_COLUMNS).agg(
        count_distinct("deployment_id").alias("deployments")
    )
    scripted = deployment_counts.filter(col("deployments") >= SCRIPTED_MIN_DEPLOYMENTS)
    return lookup_join(
        mints,
        scripted.select(*SHAPE_COLUMNS, lit(True).alias("is_scripted")),
        SHAPE_COLUMNS,
    )
