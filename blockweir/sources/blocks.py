"""Block ranges and helpers for filtering and partitioning by block number."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from blockweir.functions.events import window_start

MAX_BLOCK_NUMBER = 2**63 - 1

# Number of blocks per log fetch request; progress tracking and reconciliation use the same windows.
FETCH_WINDOW_BLOCKS = 81_920

# Stored tables are partitioned by block bucket, each covering roughly one month.
BUCKET_COLUMN = "block_bucket"
BUCKET_BLOCKS = 128 * FETCH_WINDOW_BLOCKS


@dataclass(frozen=True)
class BlockRange:
    """An inclusive range of blocks from ``first`` to ``last``. Defaults to the entire chain."""

    first: int = 0
    last: int = MAX_BLOCK_NUMBER

    @property
    def middle(self) -> int:
        return (self.first + self.last) // 2

    def as_sql(self, column: str = "block_number", unit: int = 1) -> str:
        """Return the range as a SQL predicate on a column holding the block number divided by ``unit``."""
        return f"{column} >= {self.first // unit} AND {column} <= {self.last // unit}"

    def overlaps(self, other: "BlockRange") -> bool:
        """Return whether the two ranges share at least one block."""
        return max(self.first, other.first) <= min(self.last, other.last)

    def widened_to(self, unit: int) -> "BlockRange":
        """Return the range expanded to align with windows of ``unit`` blocks."""
        return BlockRange(
            self.first // unit * unit,
            min((self.last // unit + 1) * unit - 1, MAX_BLOCK_NUMBER),
        )

    def without(self, other: "BlockRange") -> list["BlockRange"]:
        """Return the subranges that remain after subtracting ``other``."""
        if not self.overlaps(other):
            return [self]
        subranges = BlockRange(self.first, other.first - 1), BlockRange(
            other.last + 1, self.last
        )
        return [subrange for subrange in subranges if subrange.first <= subrange.last]


ALL_BLOCKS = BlockRange()
NO_BLOCKS = BlockRange(0, -1)


def in_blocks(*ranges: BlockRange) -> Column:
    """Build a predicate matching rows in any of ``ranges`` that can be pushed down to the Parquet scan."""
    if ALL_BLOCKS in ranges:
        return lit(True)
    return expr(" OR ".join(block_range.as_sql() for block_range in ranges))


def with_bucket(rows: DataFrame, blocks_per_bucket: int) -> DataFrame:
    """Add the block bucket partition column."""
    return rows.selectExpr(
        "*", f"block_number DIV {blocks_per_bucket} AS {BUCKET_COLUMN}"
    )


def in_buckets(blocks_per_bucket: int, *ranges: BlockRange) -> Column:
    """Like ``in_blocks``, for partitioned tables. Filtering on block number alone would not prune partitions."""
    if ALL_BLOCKS in ranges:
        return lit(True)
    return expr(
        " OR ".join(
            f"{r.as_sql(BUCKET_COLUMN, blocks_per_bucket)} AND {r.as_sql()}"
            for r in ranges
        )
    )


def get_bounding_range(ranges: Sequence[BlockRange]) -> BlockRange:
    """Return the smallest range that contains all of ``ranges``."""
    return BlockRange(min(r.first for r in ranges), max(r.last for r in ranges))


def block_span(rows: DataFrame) -> BlockRange:
    """Return the range from the minimum to the maximum block in ``rows``, or ``NO_BLOCKS`` if there are none."""
    first, last = rows.agg(F.min("block_number"), F.max("block_number")).first()
    return NO_BLOCKS if first is None else BlockRange(first, last)


def find_block_clusters(rows: DataFrame, gap: int) -> list[BlockRange]:
    """Return ascending ranges that cover all ``rows``, split at gaps of more than ``gap`` blocks.

    The number of ranges is bounded by the chain length divided by ``gap``, regardless of the row count.
    """
    window_bounds_df = rows.groupBy(window_start(gap)).agg(
        F.min("block_number"), F.max("block_number")
    )
    clusters: list[BlockRange] = []
    for _, first, last in sorted(window_bounds_df.collect()):
        if clusters and first - clusters[-1].last <= gap:
            first = clusters.pop().first
        clusters.append(BlockRange(first, last))
    return clusters or [NO_BLOCKS]
