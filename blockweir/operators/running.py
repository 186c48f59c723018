"""Running totals and lag/lead values per key, for skewed keys too large for one task.

A plain window sends all rows of a key to one task. Here a skewed key is range-partitioned into slices
of consecutive rows. Each slice is its own window partition, and its result is then merged with a
carry-over value from the key's other slices. Slice boundaries only affect load balancing: any choice
of boundaries gives the same, exact result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from blockweir.functions.amounts import coalesce_zero
from blockweir.session import get_shuffle_partitions

# Target several slices per shuffle partition, with a minimum size so that the overhead of slicing
# does not outweigh the benefit.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 20_000

_SAMPLES_PER_SLICE = 16
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class RunningMeasure:
    """A window calculation that can be split into slices. String arguments name the column holding ``value``."""

    value: Column
    within: Callable[[str, WindowSpec], Column]  # partial result within one slice
    summary: Callable[
        [str, Column], Column
    ]  # per-slice aggregate passed to the other slices
    carried: Callable[
        [str, WindowSpec], Column
    ]  # carry-over computed from the other slices' summaries
    merge: Callable[
        [Column, Column], Column
    ]  # combines `within` and `carried` into the final result


def running_total(value: Column) -> RunningMeasure:
    """Build a measure for the cumulative sum of ``value`` through the current row, treating nulls as 0."""
    return RunningMeasure(
        coalesce_zero(value),
        within=lambda name, window: F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda name, sort_key: F.sum(name),
        carried=lambda name, window: F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        merge=lambda partial_sum, carryover: partial_sum + coalesce_zero(carryover),
    )


def previous_value(value: Column) -> RunningMeasure:
    """Build a measure for the last non-null ``value`` before the current row."""
    return _nearest_value_measure(value, "lag", max_by)


def next_value(value: Column) -> RunningMeasure:
    """Build a measure for the first non-null ``value`` after the current row."""
    return _nearest_value_measure(value, "lead", min_by)


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a key, and ``keys`` may be empty. ``rows`` is read several times
    and shuffled once, so materialize it if it is expensive to compute.
    """
    slice_plan = _plan_slices(rows, keys, order_by)
    rows = rows.withColumns({name: measure.value for name, measure in measures.items()})

    def apply_window(df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.withColumns(
            {name: measure.within(name, window) for name, measure in measures.items()}
        )

    if slice_plan is None:
        return apply_window(rows, *keys)

    is_skewed, slice_index = slice_plan
    sliced = rows.withColumn(_SLICE_COLUMN, when(is_skewed, slice_index))
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carryovers = (
        sliced.filter(is_skewed)
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(
                measure.summary(name, struct(*order_by)).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: measure.carried(name, cross_slice_window)
                for name, measure in measures.items()
            }
        )
    )
    carryovers = carryovers.toDF(*(f"_carried_{name}" for name in carryovers.columns))
    join_condition = [
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in (*keys, _SLICE_COLUMN)
    ]
    # Safe to broadcast: at most two rows per boundary, and the boundary count scales with the cluster, not the data.
    return (
        apply_window(sliced, *keys, _SLICE_COLUMN)
        .join(broadcast(carryovers), join_condition, "left")
        .withColumns(
            {
                name: m.merge(col(name), col(f"_carried_{name}"))
                for name, m in measures.items()
            }
        )
        .select(rows.columns)
    )


def _nearest_value_measure(
    value: Column, offset_function: str, agg_function: Callable[[str, Column], Column]
) -> RunningMeasure:
    def get_nearest_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"{offset_function}(`{name}`) IGNORE NULLS").over(window)

    return RunningMeasure(
        value,
        within=get_nearest_non_null,
        summary=lambda name, sort_key: agg_function(
            name, when(col(name).isNotNull(), sort_key)
        ),
        carried=get_nearest_non_null,
        merge=coalesce,
    )


def _plan_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return expressions for whether a row's key is skewed and for its slice index, or None if no key is skewed."""
    row_count = rows.count()
    slice_size = max(
        MIN_SLICE_ROWS,
        row_count // (SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
    )
    if row_count <= 2 * slice_size:
        return None

    # Like a range partitioner, sample about N rows per slice and use every Nth sample of a key as a boundary.
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(key_hash.alias("key_hash"), *order_by)
    boundaries = (
        rows.select(sort_key.alias("point"))
        .sample(samples_per_slice / slice_size, seed=0)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("point.key_hash").orderBy("point")),
        )
        .filter(col("place") % samples_per_slice == 0)
        .agg(sort_array(collect_list("point")).alias("cuts"))
    )
    boundary_hashes, boundaries_json = boundaries.select(
        "cuts.key_hash", to_json("cuts")
    ).first()
    if not boundary_hashes:
        return None
    # Embed the boundaries as a literal so they stay the same across task retries.
    boundaries_literal = from_json(
        lit(boundaries_json), boundaries.schema["cuts"].dataType
    )
    return key_hash.isin(set(boundary_hashes)), _bisect_right(
        sort_key, boundaries_literal, len(boundary_hashes)
    )


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(length.bit_length()))]), lit(0), advance
    )
