"""Streaming view of dispute outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blockweir.operators.combine import union_all, upsert
from blockweir.operators.joins import replicate_to_grid
from blockweir.plans.disputes import UNDECIDED, dispute_creations, dispute_resolutions
from blockweir.streaming.runtime import StreamingJob, LiveView, create_result_table

# Outcomes are keyed by the positions of their creation and resolution events. Resolution is null while undecided.
_KEY_COLUMNS = ["creation", "resolution"]

# Replication factor for events in the join state. It is part of the checkpoint layout, so changing it
# requires a new job.
_GRID_SIDE = 8


def follow_dispute_outcomes(disputes: DataFrame, job: StreamingJob) -> LiveView:
    """Emit each dispute as ``Undecided`` immediately, and replace that row when a resolution arrives.

    A stream-stream outer join would delay undecided disputes until a watermark passes. Instead, creations are
    emitted separately, and decided rows come from an inner join that buffers each side until its match arrives.
    Skewed IDs cannot be identified in advance on a stream, so every ID is salted across a fixed-size grid.
    """
    creations = dispute_creations(disputes)
    salted_creations, salted_resolutions = replicate_to_grid(
        creations,
        dispute_resolutions(disputes),
        lit(_GRID_SIDE),
        lit(_GRID_SIDE),
        "cell",
    )
    decided = salted_creations.join(salted_resolutions, ["id", "cell"]).drop("cell")
    outcomes = union_all([decided, creations.withColumn("status", lit(UNDECIDED))])
    result = create_result_table(job, outcomes)

    def write_batch(updates: DataFrame) -> None:
        existing = result.read()
        is_decided = col("status") != UNDECIDED
        undecided = upsert(
            existing.filter(~is_decided), updates.filter(~is_decided), "creation"
        )
        undecided = undecided.join(updates.filter(is_decided), "creation", "left_anti")
        result.replace(
            upsert(
                existing.filter(is_decided), updates.filter(is_decided), *_KEY_COLUMNS
            ).unionByName(undecided)
        )

    job.on_changes(outcomes, write_batch, "append")
    return LiveView(job, lambda: result.read().drop(*_KEY_COLUMNS))
