"""Joins that keep work evenly distributed when join keys are skewed."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from blockweir.functions.basics import floor_div, unique_column_name
from blockweir.operators.combine import union_all
from blockweir.session import get_shuffle_partitions
from blockweir.sources.scratch import materialized, scratch_folder

# Maximum number of binned interval rows that a range join broadcasts. Larger inputs are shuffled.
MAX_BROADCAST_BINS = 200_000

# Target number of left rows per salt bucket (tile) of a key in a many-to-many join.
TILE_ROWS = 512

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` table aggregated by the join keys.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed partitions, but
    only if both sides come directly from a shuffle. An aggregate is already partitioned by its key and would
    be joined in place, which prevents the split. Adding a hash of the keys to the join condition forces the
    required shuffle of the lookup table without changing the result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = unique_column_name("_key_hash", rows, lookup)
    left, right = (df.withColumn(key_hash, F.hash(*keys)) for df in (rows, lookup))
    return left.join(right, [*keys, key_hash], how).drop(key_hash)


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``other``."""
    return lookup_join(rows, other.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` does not occur in ``other``. Null keys in ``other`` are ignored."""
    return rows.join(other.select(key), key, "left_anti")


def split_by_key_filter(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``key`` may occur in ``other`` and the rest.

    Only the first DataFrame needs an exact join. Uses a broadcast Bloom filter of bounded size: more keys raise
    the false positive rate, but there are no false negatives. ``key`` must have the same type on both sides.
    """
    word_col, mask_col = (unique_column_name(name, rows) for name in ("_word", "_mask"))
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), n) for n in offsets),
    )
    bloom_filter = other.groupBy(word_index.alias(word_col)).agg(
        bit_or(bits).alias(mask_col)
    )
    joined = rows.withColumn(word_col, word_index).join(
        broadcast(bloom_filter), word_col, "left"
    )
    might_match = col(mask_col).bitwiseAND(bits).eqNullSafe(bits)
    return joined.filter(might_match).drop(word_col, mask_col), joined.filter(
        ~might_match
    ).drop(word_col, mask_col)


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a salted inner join for many-to-many keys, where the output can be much larger than the input.

    Spark sizes tasks by their input and would process such a key in a single task. Instead, each key's left
    rows are hashed into salt buckets and its right rows are replicated to every bucket.
    """
    buckets = left.groupBy(key).agg(ceil(count("*") / TILE_ROWS).alias("_tiles"))
    salted = lookup_join(left, buckets, key, "inner").withColumn(
        "_tile", pmod(xxhash64(*left.columns), "_tiles")
    )
    all_salts = explode(sequence(lit(0), col("_tiles") - 1))
    replicated = lookup_join(right, buckets, key, "inner").withColumn(
        "_tile", all_salts
    )
    repartitioned = salted.drop("_tiles").repartition(
        get_shuffle_partitions(left.sparkSession), key, "_tile"
    )
    return repartitioned.join(replicated.drop("_tiles"), [key, "_tile"]).drop("_tile")


def has_skewed_key(rows: DataFrame, key: str) -> bool:
    """Return whether any key has more than ``TILE_ROWS`` rows. Triggers a job that shuffles only hashes and counts."""
    return (
        not rows.groupBy(xxhash64(key))
        .count()
        .filter(col("count") > TILE_ROWS)
        .isEmpty()
    )


def salted_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a salted left join that handles skew on either or both sides. Triggers no jobs during planning.

    Each side of a skewed key is hashed into salt buckets. Every pair of buckets forms a grid cell that is joined
    independently. Other keys have a single cell, so their rows are not replicated.
    """
    n_left, n_right, cell, matched = (
        unique_column_name(name, left, right)
        for name in ("_down", "_across", "_cell", "_matched")
    )
    tagged = union_all(
        df.select(key, lit(1).alias(name))
        for df, name in ((left, n_left), (right, n_right))
    )
    grids = tagged.groupBy(key).agg(
        *(ceil(count(name) / TILE_ROWS).alias(name) for name in (n_left, n_right))
    )
    grids = grids.filter(greatest(n_left, n_right) > 1)
    with_grid_size = (
        lookup_join(df, grids, key)
        for df in (left, right.withColumn(matched, lit(True)))
    )
    replicated = replicate_to_grid(
        *with_grid_size, greatest(n_left, lit(1)), greatest(n_right, lit(1)), cell
    )
    # An explicit partition count stops AQE from coalescing cells, which have small inputs but large outputs.
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), key, cell)
        for df in replicated
    )
    joined = left.join(right.drop(n_left, n_right), [key, cell], "left")
    # Drop the spurious unmatched rows produced when a right bucket happens to be empty.
    return joined.filter(col(matched) | (coalesce(n_right, lit(0)) == 0)).drop(
        n_left, n_right, cell, matched
    )


def replicate_to_grid(
    left: DataFrame, right: DataFrame, height: Column, width: Column, cell_col: str
) -> tuple[DataFrame, DataFrame]:
    """Replicate left rows along a grid row and right rows along a grid column, so each pair shares exactly one cell.

    Buckets are assigned by hashing row contents, so they are stable across task retries and streaming micro-batches.
    """

    def assign_bucket(df: DataFrame, num_buckets: Column) -> Column:
        return pmod(xxhash64(*df.columns), num_buckets)

    row_start = assign_bucket(left, height) * width
    column_start = assign_bucket(right, width)
    row_cells = sequence(row_start, row_start + width - 1)
    column_cells = sequence(column_start, height * width - 1, width)
    return left.withColumn(cell_col, explode(row_cells)), right.withColumn(
        cell_col, explode(column_cells)
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins ``rows`` to a DataFrame, shuffling and sorting ``rows`` only once.

    Keys with more than half an average partition's rows are salted. There are fewer such keys than twice the
    partition count, so they are broadcast. The sorted rows are persisted on executor disks until the context
    exits, and lost partitions are recomputed from a materialized copy. Results must be consumed inside the context.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    with scratch_folder(rows.sparkSession, "repeated-join") as folder:
        rows = materialized(rows, f"{folder}/rows")
        bucket_size = max(TILE_ROWS, math.ceil(rows.count() / (2 * num_partitions)))
        hot_keys = (
            rows.groupBy(key)
            .agg(ceil(count("*") / bucket_size).alias("_tiles"))
            .filter(col("_tiles") > 1)
        )
        hot_keys = broadcast(materialized(hot_keys, f"{folder}/hot"))
        num_salts = coalesce("_tiles", lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys, key, "left").withColumn("_tile", salt).drop("_tiles")
            )

        salted = with_salt(rows, pmod(xxhash64(*rows.columns), num_salts)).repartition(
            num_partitions, key, "_tile"
        )
        cached = salted.sortWithinPartitions(key, "_tile").persist(
            StorageLevel.DISK_ONLY
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        try:
            # Populate the cache, because Spark only knows the partitioning of cached data once it is computed.
            cached.count()
            yield lambda other: cached.join(
                with_salt(other, all_salts), [key, "_tile"]
            ).drop("_tile")
        finally:
            cached.unpersist()


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    point_col: str,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to every interval where ``start_col <= point_col <= end_col``. All three must be integers.

    A null endpoint is unbounded, and an interval that ends before it starts matches nothing. ``how`` is ``inner``
    or ``left``. Values are grouped into bins of about the median interval length, which turns the range
    condition into an equi-join. ``intervals`` is read twice, so materialize it if it is expensive.
    """
    point = col(point_col)
    start = col(start_col)
    end = col(end_col)
    intervals = intervals.filter(coalesce(start <= end, lit(True)))
    length = end.cast("double") - start + 1
    num_intervals, num_bounded, min_bound, max_bound, median_length, bounded_length = (
        intervals.agg(
            count("*"),
            count(length),
            coalesce(F.min(least(start, end)), lit(0)),
            coalesce(F.max(greatest(start, end)), lit(0)),
            coalesce(percentile_approx(length, 0.5), lit(1)),
            coalesce(F.sum(length), lit(0)),
        ).first()
    )

    # Widen the bins so that a few very long intervals do not explode into too many rows.
    total_length = bounded_length + (num_intervals - num_bounded) * (
        max_bound - min_bound + 1
    )
    bin_width = math.ceil(
        max(
            median_length, total_length / max(num_intervals, MAX_BROADCAST_BINS // 2, 1)
        )
    )
    bin_width = min(bin_width, 2**62)

    def to_bin(value: Column) -> Column:
        return floor_div(
            least(greatest(value, lit(min_bound)), lit(max_bound)), bin_width
        )

    bins = sequence(
        to_bin(coalesce(start, lit(min_bound))), to_bin(coalesce(end, lit(max_bound)))
    )
    binned = intervals.withColumn("_bin", explode(bins))
    if total_length / bin_width + 2 * num_intervals <= MAX_BROADCAST_BINS:
        binned = broadcast(binned)
    in_range = point.between(coalesce(start, point), coalesce(end, point))
    return points.join(binned, (to_bin(point) == col("_bin")) & in_range, how).drop(
        "_bin"
    )


def lazy_range_join(
    points: DataFrame,
    intervals: DataFrame,
    point_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Perform an inner ``range_join`` on bounded intervals without triggering a job during planning.

    The bin width is the mean interval length, computed by a scalar subquery at execution time. AQE decides
    whether to broadcast the binned intervals.
    """
    point = col(point_col)
    start = col(start_col)
    end = col(end_col)
    intervals = intervals.filter(start <= end)

    def to_bin(value: Column) -> Column:
        return call_function("div", value, "_width")

    def with_width(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_width", intervals.agg(ceil(avg(end.cast("double") - start + 1))).scalar()
        )

    binned = (
        with_width(intervals)
        .withColumn("_bin", explode(sequence(to_bin(start), to_bin(end))))
        .drop("_width")
    )
    candidates = (
        with_width(points).withColumn("_bin", to_bin(point)).join(binned, "_bin")
    )
    return candidates.filter(point.between(start, end)).drop("_bin", "_width")
