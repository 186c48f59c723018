"""Salted stream-stream joins that spread skewed keys across state store partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from blockweir.functions.basics import unique_column_name

# Maximum number of salt buckets per key. It is part of the checkpoint layout, so changing it requires a new job.
LANES = 4096


def streaming_semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Emit each ``left`` row once, as soon as it has a match on ``key`` in ``right``, regardless of arrival order.

    This is a stream-stream semi join that needs no watermark. On a stream, skewed keys cannot be identified in
    advance or split by adaptive query execution. Each row is therefore salted with a hash of its contents, and
    right-side keys are replicated only to the salt buckets that the key uses on the left. A typical key uses one
    bucket, so it is not replicated.

    Null keys never match. Identical rows get the same salt, so both sides should have columns that distinguish
    their rows.
    """
    salt_col = unique_column_name("_lane", left, right)
    salted_left, salted_right = (
        df.withColumn(salt_col, pmod(xxhash64(*df.columns), LANES))
        for df in (left, right)
    )
    left_buckets, right_buckets = (
        df.select(key, salt_col).dropDuplicates() for df in (salted_left, salted_right)
    )
    # Streaming deduplication only happens after the shuffle, so deduplicate within each salt bucket first.
    matched_buckets = left_buckets.join(right_buckets.select(key).dropDuplicates(), key)
    return salted_left.join(matched_buckets, [key, salt_col]).select(left.columns)
