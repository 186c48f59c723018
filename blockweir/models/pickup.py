"""Predict which queue entries an indexer will pick up unprompted.

The model is a logistic regression trained on a snapshot of the queue at the midpoint of the training
range. Each entry is labelled with whether an allocation followed in the second half.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, log1p

from blockweir.functions.amounts import coalesce_zero, units
from blockweir.models.training import in_stable_order
from blockweir.plans.allocations import is_creation
from blockweir.plans.curation import is_mint
from blockweir.plans.queue import get_queued_deployments
from blockweir.sources.blocks import BlockRange, block_span, in_blocks
from blockweir.sources.inputs import literal_table
from blockweir.sources.scratch import materialized

BLOCKS_PER_DAY = 345_600
REGULARISATION = 0.05
SCORE_DIGITS = 6

FEATURES = (
    "signal",
    "curators",
    "burns",
    "days_since_curation",
    "past_allocations",
    "recently_served",
)


def train_pickup_model(
    curation: DataFrame, allocations: DataFrame, train_range: BlockRange
) -> LogisticRegressionModel:
    """Fit the model on outcomes within ``train_range``. Events after its last block are ignored."""
    outcomes = allocations.filter(
        in_blocks(BlockRange(train_range.middle + 1, train_range.last))
    )
    examples = _with_outcome(
        _queue_features(curation, allocations, train_range.middle), outcomes
    )
    # One all-zero example per class acts as a weak prior and allows training on a short history.
    prior = literal_table(
        curation.sparkSession,
        ((str(outcome), [0.0] * len(FEATURES), outcome) for outcome in (False, True)),
        "deployment_id string, values array<double>, picked_up boolean",
    )
    labelled = (
        materialized(examples)
        .unionByName(prior)
        .withColumn("label", col("picked_up").cast("double"))
    )
    with in_stable_order(_with_feature_vector(labelled), "deployment_id") as train_df:
        return LogisticRegression(family="binomial", regParam=REGULARISATION).fit(
            train_df
        )


def score_queue(
    model: LogisticRegressionModel,
    curation: DataFrame,
    allocations: DataFrame,
    at_block: int | None = None,
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each deployment queued at ``at_block`` (default: the latest block)."""
    if at_block is None:
        at_block = max(block_span(curation).last, block_span(allocations).last)
    scored = model.transform(
        _with_feature_vector(_queue_features(curation, allocations, at_block))
    )
    return scored.select(
        "deployment_id",
        F.round(vector_to_array("probability")[1], SCORE_DIGITS).alias("score"),
    )


def backtest_pickup_model(
    curation: DataFrame, allocations: DataFrame, model_path: str
) -> DataFrame:
    """Train on the first half of the allocation history, save the model, and test it on the second half."""
    history = block_span(allocations)
    model = train_pickup_model(
        curation, allocations, BlockRange(history.first, history.middle)
    )
    model.save(model_path)
    test_allocations = allocations.filter(col("block_number") > history.middle)
    return _with_outcome(
        score_queue(model, curation, allocations, history.middle), test_allocations
    )


def _queue_features(
    curation: DataFrame, allocations: DataFrame, at_block: int
) -> DataFrame:
    curation, allocations = (
        df.filter(col("block_number") <= at_block) for df in (curation, allocations)
    )
    idle_days = (at_block - F.max("block_number")) / BLOCKS_PER_DAY
    curation_features = curation.groupBy("deployment_id").agg(
        count_if(~is_mint()).alias("burns"), idle_days.alias("days_since_curation")
    )
    allocation_features = allocations.groupBy("deployment_id").agg(
        count_if(is_creation()).alias("past_allocations"),
        exp(-idle_days / 30).alias("recently_served"),
    )
    return (
        get_queued_deployments(curation, allocations)
        .withColumn("signal", units(col("net_signal")))
        .join(curation_features, "deployment_id")
        .join(allocation_features, "deployment_id", "left")
        .select(
            "deployment_id",
            array(*(log1p(coalesce_zero(name)) for name in FEATURES)).alias("values"),
        )
    )


def _with_outcome(queue: DataFrame, later_allocations: DataFrame) -> DataFrame:
    pickups = later_allocations.filter(is_creation()).select(
        "deployment_id", lit(True).alias("picked_up")
    )
    return queue.join(pickups.distinct(), "deployment_id", "left").fillna(
        {"picked_up": False}
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("values")))
