"""Streaming health metrics for the log fetcher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_seconds

from blockweir.functions.amounts import total
from blockweir.functions.events import LOG_KEY
from blockweir.operators.combine import union_all
from blockweir.streaming.runtime import StreamingJob, LiveView, materialize_aggregate

LATE_AFTER_SECONDS = 600

_SECONDS_PER_HOUR = 3600


def stream_fetch_lag(
    logs: DataFrame, headers: DataFrame, job: StreamingJob
) -> LiveView:
    """Maintain metrics per UTC fetch hour: deliveries, distinct logs, late logs, highest block and maximum lag.

    Both inputs are streams, so a log's lag is computed whenever its header arrives.
    """
    fetched_seconds = unix_seconds("fetched_at")
    hour_start = (fetched_seconds - pmod(fetched_seconds, _SECONDS_PER_HOUR)).alias(
        "hour_start"
    )
    fetches = logs.select(hour_start, *LOG_KEY, fetched_seconds.alias("fetched"))
    dedup_keys = ["hour_start", *LOG_KEY]
    fetches_with_headers = fetches.join(
        headers, ["block_number", "block_hash"]
    ).dropDuplicates(dedup_keys)
    lag = col("fetched") - col("block_timestamp")
    is_late = (lag > LATE_AFTER_SECONDS).cast("int")
    increments = [
        fetches.select(
            "hour_start",
            lit(1).alias("deliveries"),
            col("block_number").alias("head_block"),
        ),
        fetches.dropDuplicates(dedup_keys).select("hour_start", lit(1).alias("logs")),
        fetches_with_headers.select(
            "hour_start", is_late.alias("late_logs"), lag.alias("max_lag_seconds")
        ),
    ]
    agg_funcs = {
        "deliveries": total,
        "logs": total,
        "head_block": F.max,
        "late_logs": total,
        "max_lag_seconds": F.max,
    }
    by_hour = job.append(union_all(increments), f"{job.folder}/increments").groupBy(
        "hour_start"
    )
    return materialize_aggregate(
        by_hour.agg(*(func(name).alias(name) for name, func in agg_funcs.items())),
        "hour_start",
        job,
    )
