"""Parallel record boundary detection for large WARC files.

A task that starts mid-file cannot distinguish a real record from one embedded in an archived page. Each
task therefore emits candidates, each pointing to the offset where the next record would start. A candidate
is valid if it is reachable from the start of the file through these pointers. Pointer jumping computes
reachability in a logarithmic number of steps, first within each split and then across splits.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
)

from blockweir.llm.warc.archive import ArchiveReader
from blockweir.llm.workers import map_batches
from blockweir.session import get_shuffle_partitions
from blockweir.sources.scratch import materialized

SPLIT_BYTES = 16 << 20

_TASKS_PER_PARTITION = 4


def record_index(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Index the records in the ``.warc`` and ``.warc.gz`` files under ``folder``.

    Returns ``path``, ``offset`` and ``length`` for each record. If a file's record chain breaks before the end
    of the file, a final row with a null ``length`` marks that offset. Empty files and folders produce no rows.
    The result does not depend on ``split_bytes``.
    """
    splits = resolve_splits(spark, folder, split_bytes)
    return map_batches(
        splits, verified_records, "path string, offset long, length long"
    )


def resolve_splits(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """Return each split on the valid record chain, with its candidates and the chain's entry ``offset``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = (
        reader.load(folder)
        .select("path", col("length").alias("size"))
        .filter("size > 0")
    )
    splits_per_file = ceil(col("size") / split_bytes)
    split_count, max_splits = (
        value or 1
        for value in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    num_tasks = min(split_count, _TASKS_PER_PARTITION * get_shuffle_partitions(spark))

    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn(
        "stop", least(col("start") + split_bytes, "size")
    ).repartition(num_tasks)
    schema = "path string, size long, start long, stop long, offsets array<long>, successors array<long>"
    candidates = materialized(
        map_batches(splits, _find_candidate_records, f"{schema}, exits array<long>")
    )

    entries = _find_split_entry_offsets(candidates, hops=max_splits - 1)
    entries = entries.select(
        "path", (col("offset") - col("offset") % split_bytes).alias("start"), "offset"
    )
    return (
        candidates.drop("exits")
        .repartition(num_tasks, "path", "start")
        .join(entries, ["path", "start"])
    )


def verified_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield index rows for the candidates reachable from each entry offset in ``resolve_splits`` output."""
    for batch in batches:
        for split in batch.to_pylist():
            offsets, successors = (
                np.array(split[name], np.int64) for name in ("offsets", "successors")
            )
            reachable = offsets == split["offset"]
            for pointers in _iter_jump_pointers(offsets, successors):
                reachable[pointers[reachable]] = True
            starts = offsets[reachable].tolist()
            lengths = (successors - offsets)[reachable].tolist()
            if (end := successors[reachable].max(initial=split["offset"])) < split[
                "stop"
            ]:
                starts, lengths = [*starts, end], [*lengths, None]
            columns = [
                pa.repeat(split["path"], len(starts)),
                pa.array(starts),
                pa.array(lengths, pa.int64()),
            ]
            yield pa.record_batch(columns, names=["path", "offset", "length"])


def _find_split_entry_offsets(candidates: DataFrame, hops: int) -> DataFrame:
    """Return the ``path`` and ``offset`` where the valid record chain enters each split, omitting splits it skips."""
    node_key = ["path", "offset"]
    starts = candidates.filter("start = 0").select("path", col("start").alias("offset"))
    exits = candidates.withColumn("offset", explode(array_distinct("exits"))).filter(
        "offset < size"
    )
    pointers = candidates.select("path", inline(arrays_zip("offsets", "exits"))).toDF(
        *node_key, "target"
    )
    nodes = (
        starts.union(exits.select(node_key)).distinct().join(pointers, node_key, "left")
    )
    nodes = nodes.withColumn("reached", col("offset") == 0)
    # Each iteration doubles both the pointer distance and the number of splits known to be reachable.
    for _ in range(hops.bit_length()):
        nodes = materialized(nodes)
        reached_targets = nodes.filter("reached").select(
            "path", col("target").alias("offset"), lit(True).alias("arrived")
        )
        next_hops = nodes.select(*node_key, "target").toDF("path", "target", "beyond")
        reachable = col("reached") | col("arrived").isNotNull()
        nodes = nodes.join(reached_targets, node_key, "left").join(
            next_hops, ["path", "target"], "left"
        )
        nodes = nodes.select(
            *node_key, col("beyond").alias("target"), reachable.alias("reached")
        )
    return nodes.filter("reached").select(node_key)


def _find_candidate_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add candidate offsets, successor offsets and the exit offset of each candidate's chain to every split."""
    for batch in batches:
        for row, split in enumerate(batch.to_pylist()):
            with closing(ArchiveReader(split["path"])) as archive:
                candidates = list(archive.candidates(split["start"], split["stop"]))
            offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
            *_, tails = _iter_jump_pointers(offsets, successors)
            result = batch.slice(row, 1)
            for name, values in {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[tails],
            }.items():
                result = result.append_column(
                    name, pa.array([values], pa.list_(pa.int64()))
                )
            yield result


def _iter_jump_pointers(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index arrays pointing 1, 2, 4, ... hops ahead of each candidate, clamped to the end of its chain."""
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    yield pointers
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        yield (pointers := next_pointers)
