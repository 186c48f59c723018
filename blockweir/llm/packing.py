"""Pack tokenized documents into training sequences using best-fit decreasing on a length histogram.

Best-fit decreasing treats chunks of equal length as interchangeable, so it only needs their counts. The plan is
a list of slots whose size depends on the sequence length rather than the corpus size. Each chunk is then joined
to its slot by its rank among chunks of the same length.
"""

import json
import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    from_json,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from blockweir.errors import ConfigurationError
from blockweir.functions.basics import unique_column_name
from blockweir.session import get_shuffle_partitions
from blockweir.sources.scratch import materialized

SEQUENCE_TOKENS = 2048

# Plans with up to this many rows are broadcast; larger plans use a shuffle join.
MAX_BROADCAST_SLOTS = 500_000

_BUCKETS_PER_PARTITION = 16


class Slots(NamedTuple):
    """Slots for ``pieces`` equal-length chunks in consecutive sequences: ``per_sequence`` in each, from ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Append ``end_id`` to each document and split it into chunks only if it exceeds ``capacity``.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids``. The first
    chunk holds the remainder, so all later chunks are full. A null or empty array produces one chunk containing
    ``end_id``. Each row is a separate document, even if its id is null or duplicated. Empty input returns no rows.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ConfigurationError("a sequence must hold at least one token")
    with_eos = docs.select(
        id_column,
        concat(coalesce(ids_column, array()), array(lit(end_id))).alias("_ids"),
    )
    size = F.size("_ids")

    def build_chunk(end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        return struct(
            index.alias("piece"),
            (end - length).cast("long").alias("start"),
            length.cast("long").alias("length"),
            when(length == size, col("_ids"))
            .otherwise(F.slice("_ids", end - length + 1, length))
            .alias("ids"),
        )

    end_offsets = sequence((size - 1) % capacity + 1, size, lit(capacity))
    return with_eos.select(id_column, inline(transform(end_offsets, build_chunk)))


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    identity: Sequence[str] = ("doc_id", "piece", "ids"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Uses as many sequences as best-fit decreasing requires, numbered from 0. Chunks of equal ``length`` are
    assigned slots in order of a hash of ``identity``, so the result is independent of input partitioning.
    Duplicate rows each get a slot. A length that is null, below 1 or above ``capacity`` raises
    ``ConfigurationError``. Empty input returns no rows. Other columns pass through unchanged, including nulls.
    Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = chunks.sparkSession
    rank_column = unique_column_name("_rank", chunks)
    slot_column = unique_column_name("_slot", chunks)
    chunks = materialized(chunks.withColumn(rank_column, xxhash64(*identity)))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ConfigurationError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    plan = plan_slots(histogram, capacity)
    slot_type = pa.struct({name: pa.int64() for name in Slots._fields})
    slots = spark.createDataFrame(pa.table({slot_column: pa.array(plan, slot_type)}))
    if len(plan) <= MAX_BROADCAST_SLOTS:
        slots = broadcast(slots)
    slot_fields = Slots(*(col(slot_column)[name] for name in Slots._fields))
    relative_rank = col(rank_column) - slot_fields.first_rank
    join_condition = (col("length") == slot_fields.length) & relative_rank.between(
        0, slot_fields.pieces - 1
    )
    position_columns = {
        "sequence_id": slot_fields.first_sequence
        + call_function("div", relative_rank, slot_fields.per_sequence),
        "offset": slot_fields.offset
        + relative_rank % slot_fields.per_sequence * slot_fields.length,
    }
    ranked = _rank_within_length(chunks, rank_column, histogram)
    return (
        ranked.join(slots, join_condition)
        .withColumns(position_columns)
        .drop(rank_column, slot_column)
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate :func:`pack` output into one row per sequence, with token ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", id_column, "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(chunks["ids"]).alias("ids"),
        chunks[id_column].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Sequences with the same allocation so far are tracked as one range. The plan size is bounded because each
    length adds at most two ranges and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    plan: list[Slots] = []
    # Ranges are (free tokens, first sequence, sequence count), fullest first. There are always enough empty sequences.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        assigned = 0
        while assigned < count:
            free_tokens, first_id, num_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_tokens // length, count - assigned)
            used = min(num_sequences, (count - assigned) // per_sequence)
            plan.append(
                Slots(
                    length,
                    assigned,
                    used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            assigned += used * per_sequence
            insort(ranges, (free_tokens - per_sequence * length, first_id, used))
            if used < num_sequences:
                insort(ranges, (free_tokens, first_id + used, num_sequences - used))
    return plan


def _rank_within_length(
    chunks: DataFrame, rank: str, histogram: Mapping[int, int]
) -> DataFrame:
    """Replace the hash in the column named by ``rank`` with a zero-based rank among chunks of the same length.

    Lengths are skewed: full chunks alone can make up a third of all rows. Each length is therefore salted into
    buckets in proportion to its share of chunks or tokens, whichever is larger. Buckets are ranked independently,
    then offset by the row count of the preceding buckets.
    """
    bucket = unique_column_name("_lot", chunks)
    offset = unique_column_name("_before", chunks)
    total_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(chunks.sparkSession)
    total_chunks = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    buckets_by_length = [1] * (max(histogram, default=0) + 1)
    for length, count in histogram.items():
        buckets_by_length[length] = math.ceil(
            total_buckets * count * max(1 / total_chunks, length / total_tokens)
        )
    num_buckets = from_json(lit(json.dumps(buckets_by_length)), "array<int>")[
        col("length")
    ]
    salted = chunks.withColumn(
        bucket, struct("length", pmod(rank, num_buckets).alias("number"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(col(bucket)["length"]).orderBy(col(bucket)["number"])
    )
    bucket_offsets = (
        salted.groupBy(bucket)
        .count()
        .select(bucket, (running_count - col("count")).alias(offset))
    )
    ranked = salted.withColumn(
        rank, row_number().over(Window.partitionBy(bucket).orderBy(rank))
    )
    return (
        ranked.join(bucket_offsets, bucket)
        .withColumn(rank, col(offset) + col(rank) - 1)
        .drop(bucket, offset)
    )
