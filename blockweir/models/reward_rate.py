"""Estimate each allocation's expected reward from its stake and age to identify outliers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, exp, least, lit, ln

from blockweir.functions.amounts import units
from blockweir.functions.events import position_ordered_struct
from blockweir.plans.allocations import is_creation
from blockweir.sources.scratch import materialized

# Variance below this in a log-transformed column is floating-point noise, so the column is treated as constant.
_VARIANCE_EPSILON = 1e-20


def reward_rate_model(allocations: DataFrame, rewards: DataFrame) -> DataFrame:
    """Fit ``ln(reward) = a + b ln(stake) + c ln(seconds)`` and compare each allocation's actual and fitted reward.

    Uses each allocation's first creation and first reward event. An allocation is included only if its stake,
    reward and the seconds between the two events are all positive. Amounts are in whole units.
    """

    def get_first_events(
        events: DataFrame, amount_col: str, output_col: str
    ) -> DataFrame:
        event = position_ordered_struct(
            units(col(amount_col)).alias("units"), col("block_timestamp").alias("time")
        )
        return events.groupBy("allocation_id").agg(F.min(event).alias(output_col))

    samples = materialized(
        get_first_events(allocations.filter(is_creation()), "tokens", "created")
        .join(get_first_events(rewards, "tokens_rewards", "rewarded"), "allocation_id")
        .select(
            "allocation_id",
            col("rewarded.units").alias("reward"),
            col("created.units").alias("stake"),
            (col("rewarded.time") - col("created.time")).alias("seconds"),
        )
        .filter(least("reward", "stake", "seconds") > 0)
    )
    expected = exp(fitted_values(samples, ln("reward"), [ln("stake"), ln("seconds")]))
    return samples.select(
        "allocation_id",
        "reward",
        expected.alias("expected_reward"),
        (col("reward") / expected).alias("reward_ratio"),
    )


def fitted_values(df: DataFrame, target: Column, features: list[Column]) -> Column:
    """Return the least-squares estimate of ``target`` from ``features`` and an intercept, as a column expression.

    Means and covariances are computed in a single pass over ``df``. The pseudo-inverse keeps the fit exact when
    features are constant or collinear.
    """
    variables = [*features, target]
    row_count, means, covariances = df.agg(
        count("*"),
        array(*map(avg, variables)),
        array(
            *(
                array(*(covar_pop(feature, other) for other in variables))
                for feature in features
            )
        ),
    ).first()
    if row_count == 0:
        return lit(None).cast("double")

    feature_cov = np.array(covariances)[:, :-1]
    target_cov = np.array(covariances)[:, -1]
    scale = np.array(
        [
            variance**-0.5 if variance > _VARIANCE_EPSILON else 0.0
            for variance in np.diag(feature_cov)
        ]
    )
    correlations = feature_cov * np.outer(scale, scale)
    slopes = scale * (np.linalg.pinv(correlations, rcond=1e-12) @ (scale * target_cov))
    terms = (
        (feature - mean) * slope
        for feature, mean, slope in zip(features, means, slopes.tolist())
    )
    return sum(terms, lit(means[-1]))
