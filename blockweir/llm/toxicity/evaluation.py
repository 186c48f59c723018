"""Evaluation metrics for choosing a toxicity score threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide

from blockweir.errors import ConfigurationError
from blockweir.operators.joins import lookup_join

MAX_STEPS = 1000


def threshold_curve(
    scored: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "toxic",
    steps: int = 20,
) -> DataFrame:
    """Compute classification metrics for ``score`` at each ``threshold`` in 0, 1/steps, ... 1. Use held-out labels.

    ``flagged`` counts all documents at or above the threshold, labelled or not, i.e. those a filter would remove.
    ``precision``, ``recall`` and ``false_alarm_rate`` use labelled documents only and are null when the denominator
    is zero, e.g. for empty input. Only ids and scores are shuffled, and the window runs over one row per step.

    Thresholds are inclusive, and rows with a null score are excluded. Duplicate rows are each counted, as are
    conflicting labels for the same id. A null id or label is treated as unlabelled. Other columns are ignored.
    """
    if not 1 <= steps <= MAX_STEPS:
        raise ConfigurationError(f"steps must be from 1 to {MAX_STEPS}")
    is_toxic = col(label_column).cast("int") == 1
    step = col("step")
    labels_by_id = labels.groupBy(col(id_column).alias("id")).agg(
        bool_or(is_toxic).alias("toxic"), bool_or(~is_toxic).alias("harmless")
    )
    # Floating-point error can push score * steps across a threshold, so compare the score to the nearest threshold.
    nearest_step = F.round(col("score") * steps).cast("long")
    score_bucket = nearest_step - (col("score") < nearest_step / steps).cast("long")
    docs = scored.select(col(id_column).alias("id"), score_bucket.alias("step"))
    counts = (
        count("*").alias("docs"),
        count_if("toxic").alias("toxic"),
        count_if("harmless").alias("harmless"),
    )
    step_counts = lookup_join(docs, labels_by_id, "id").groupBy(step).agg(*counts)
    step_counts = (
        scored.sparkSession.range(steps + 1)
        .toDF("step")
        .join(step_counts, "step", "left")
        .fillna(0)
    )

    cumulative_window = Window.orderBy(step.desc())
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("toxic").over(cumulative_window)
    false_positives = F.sum("harmless").over(cumulative_window)
    return step_counts.select(
        (step / steps).alias("threshold"),
        F.sum("docs").over(cumulative_window).alias("flagged"),
        try_divide(true_positives, true_positives + false_positives).alias("precision"),
        try_divide(true_positives, F.sum("toxic").over(total_window)).alias("recall"),
        try_divide(false_positives, F.sum("harmless").over(total_window)).alias(
            "false_alarm_rate"
        ),
    ).orderBy("threshold")
