"""Union, upsert and diff operations on DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from blockweir.sources.inputs import validate_schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # A balanced union tree keeps the plan shallow, so analysis stays fast with dozens of DataFrames.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def upsert(target: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. ``updates`` is read twice, so materialize it if it is expensive."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def row_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return rows that occur more often on one side than the other, once per extra occurrence.

    ``side`` is ``missing`` for an expected row and ``unexpected`` for an actual one. Columns are matched
    by name and the comparison is null-safe. Both directions are computed in a single shuffle.
    """
    validate_schema("the result", actual.schema, expected.schema)
    weighted = actual.withColumn("_copies", lit(1)).unionByName(
        expected.withColumn("_copies", lit(-1))
    )
    delta = col("_copies")
    mismatches = (
        weighted.groupBy(actual.columns)
        .agg(F.sum(delta).alias("_copies"))
        .filter(delta != 0)
    )
    side = when(delta > 0, "unexpected").otherwise("missing")
    return mismatches.select(
        explode(array_repeat(side, F.abs(delta).cast("int"))).alias("side"),
        *actual.columns
    )
