"""Select the top N rows, globally or per key, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    pmod,
    spark_partition_id,
    xxhash64,
)

from blockweir.functions.events import POSITION
from blockweir.session import get_shuffle_partitions
from blockweir.sources.scratch import materialized

# Maximum number of top rows to rank in a single task. Larger limits use range partitioning.
MAX_ONE_TASK_ROWS = 100_000


def top_rows(
    rows: DataFrame, order_by: Sequence[Column], limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, numbered from 1 in the column ``rank``."""
    if limit <= MAX_ONE_TASK_ROWS:
        return (
            rows.orderBy(*order_by)
            .limit(limit)
            .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
        )
    partitioned = materialized(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", offset.alias(rank))
        .filter(col(rank) < limit)
    )
    global_rank = col(rank) + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    # Safe to broadcast: there is at most one offset per shuffle partition.
    ranked = (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(rank, global_rank)
        .drop("_range")
    )
    return (
        ranked.filter(col(rank) <= limit)
        .withColumn(rank, col(rank).cast("int"))
        .orderBy(rank)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key sorted by ``order_by``, numbered from 1 in the column ``rank``."""

    def filter_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(col(rank) <= limit)

    # Up to this threshold, Spark applies the per-key limit before the shuffle. Above it, pre-filter with a salted pass.
    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = filter_top_n(
            rows, *keys, pmod(xxhash64(*rows.columns), get_shuffle_partitions(spark))
        )
    return filter_top_n(rows, *keys)


def newest_first() -> list[Column]:
    """Return sort expressions that order events by descending position."""
    return [desc(name) for name in POSITION]


def latest_per_key(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest event for each key, with all of its columns."""
    return top_per_key(events, keys, newest_first(), 1, "_rank").drop("_rank")
