"""Prepare training data for reproducible model fitting."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 50_000


@contextmanager
def in_stable_order(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` cached with a partitioning and sort order that depend only on the data.

    Seeded initialisation and floating-point sums are both sensitive to partitioning and row order, which would
    otherwise vary with the input files and cluster size.
    """
    num_partitions = max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    cached_df = (
        rows.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
