"""Detect and collapse periodic runs of words, as produced by degenerate text generation or keyword stuffing.

Two occurrences of a word sequence form a *maximal pair* if both their preceding and their following words
differ. A pair of length ``l`` at distance ``q <= l`` is a span of ``l + q`` words with period ``q`` that cannot
be extended, and every such span corresponds to one pair. Runs are therefore maximal pairs at a short enough distance.

The pairs are enumerated bottom-up in the LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays", 2004). Each interval groups its occurrences by preceding word. Occurrences from
different children are right-maximal, and those from different groups are left-maximal.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, when

from blockweir.errors import ConfigurationError
from blockweir.functions.basics import unique_column_name
from blockweir.llm.batch_words import TokenizedBatch
from blockweir.llm.frames import text_or_empty
from blockweir.llm.suffixes import repeated_suffixes
from blockweir.llm.workers import make_arrow_udf

_WORD = re.compile(rb"\S+")
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "text": pa.string()})

# Sorted start offsets of an interval's occurrences, grouped by preceding word. Each list is chunked so that
# inserting into the middle of a long one shifts few elements.
_Chunks = list[list[int]]
_Classes = dict[int, _Chunks]
_CHUNK_STARTS = 1024
_first_start = itemgetter(0)


@dataclass(frozen=True)
class RunLimits:
    """Run detection thresholds: a run must span at least ``min_words`` words and ``min_periods`` full periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ConfigurationError("a run needs at least two periods")

    @property
    def shortest_pair(self) -> int:
        """The minimum pair length: a run's length minus one period, which is at most ``1 / min_periods`` of the run."""
        return max(
            self.min_words - self.min_words // self.min_periods, self.min_periods - 1
        )

    def longest_period(self, pair_length: int) -> int:
        """Return the maximum distance at which a pair of this length forms a run."""
        return pair_length // (self.min_periods - 1)


def collapse_periodic_runs(
    docs: DataFrame,
    text_column: str = "text",
    limits: RunLimits = RunLimits(),
    runs_column: str = "runs",
) -> DataFrame:
    """Collapse each run to its first period, and record the original text's runs in ``runs_column``.

    Words are split on ASCII whitespace and compared exactly. A run is a span that repeats with a minimal period
    of ``period`` words and cannot be extended in either direction. Runs are reported as
    (``start``, ``length``, ``period``) in words, zero-based, sorted by start and then period. They may overlap and
    nest; a word is removed if it falls after the first period of any run containing it. Its leading
    whitespace is removed with it, which preserves the layout of the remaining text.

    Null texts stay null, and null or empty texts have no runs. There is no limit on text or period length.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives empty
    output. Other columns pass through unchanged, including nulls, but an existing ``runs_column`` is overwritten.
    """
    result_column = unique_column_name("_found", docs)
    collapse_udf = make_arrow_udf(
        docs.sparkSession, partial(_collapse_batch, limits=limits), _RESULT_TYPE
    )
    return (
        docs.withColumn(result_column, collapse_udf(text_or_empty(text_column)))
        .withColumns(
            {
                text_column: coalesce(col(result_column)["text"], text_column),
                runs_column: col(result_column)["runs"],
            }
        )
        .drop(result_column)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_runs(
    texts: pa.Array, limits: RunLimits = RunLimits()
) -> list[list[tuple[int, int, int]]]:
    """Return each text's runs as (start, length, period), using a single suffix sort for the whole batch."""
    symbols, text_offsets = _encode_symbols(texts)
    periods: dict[tuple[int, int], int] = {}
    # The same span also appears as a pair at multiples of its period, so keep the smallest distance.
    for start, distance, pair_length in _find_nearby_maximal_pairs(symbols, limits):
        if (length := pair_length + distance) >= limits.min_words:
            periods[start, length] = min(
                distance, periods.get((start, length), distance)
            )
    sorted_runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    rows = (
        np.searchsorted(
            text_offsets, [start for start, _, _ in sorted_runs], side="right"
        )
        - 1
    )
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for (start, period, length), row, text_offset in zip(
        sorted_runs, rows.tolist(), text_offsets[rows].tolist()
    ):
        runs[row].append((start - text_offset, length, period))
    return runs


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word IDs with a sentinel after each text, and each text's start offset. No two texts share an ID."""
    words = TokenizedBatch(texts)
    word_ids = (
        pa.array(words.rows << 32 | words.codes).dictionary_encode().indices.to_numpy()
    )
    rows = np.arange(len(texts))
    return (
        np.insert(word_ids, words.openings + words.counts, len(word_ids) + rows),
        words.openings + rows,
    )


def _find_nearby_maximal_pairs(
    symbols: np.ndarray, limits: RunLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal pairs within ``limits`` as (start, distance, length), including every run at its minimal period."""
    starts, lcp = repeated_suffixes(symbols, limits.shortest_pair)
    before = np.roll(symbols, 1)
    open_intervals: list[tuple[int, int, _Classes]] = []
    for start, prev_word, next_lcp in zip(
        starts.tolist(), before[starts].tolist(), [*lcp[1:].tolist(), 0]
    ):
        size, groups = 1, {prev_word: [[start]]}
        # This suffix closes every interval whose LCP exceeds its LCP with the next suffix.
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            length, other_size, other_groups = open_intervals.pop()
            smaller, groups = (
                (groups, other_groups) if size <= other_size else (other_groups, groups)
            )
            if len(groups) > 1 or smaller.keys() != groups.keys():
                for start_a, start_b in _find_nearest_pairs(
                    smaller, groups, limits.longest_period(length), before
                ):
                    yield min(start_a, start_b), abs(start_a - start_b), length
            _merge_small_into_large(smaller, groups)
            size += other_size
        if next_lcp:
            open_intervals.append((next_lcp, size, groups))


def _find_nearest_pairs(
    smaller: _Classes, larger: _Classes, max_distance: int, before: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Pair each occurrence with its neighbours within ``max_distance`` in every group with a different preceding word.

    A more distant occurrence cannot give the minimal period, because the one in between would imply a smaller one.
    """
    for prev_word, chunks in smaller.items():
        for start in chain.from_iterable(chunks):
            # If there are more groups than words within max_distance, look up only the groups for those words.
            words = (
                larger
                if len(larger) <= 2 * max_distance
                else before[
                    max(start - max_distance, 0) : start + max_distance + 1
                ].tolist()
            )
            for word in words:
                if word != prev_word and (other_chunks := larger.get(word)):
                    for neighbour in _neighbours(other_chunks, start):
                        if abs(neighbour - start) <= max_distance:
                            yield start, neighbour


def _merge_small_into_large(smaller: _Classes, larger: _Classes) -> None:
    """Merge ``smaller`` into ``larger`` in place. Small-to-large merging moves each occurrence O(log n) times."""
    for word, chunks in smaller.items():
        if word in larger:
            for start in chain.from_iterable(chunks):
                _insert(larger[word], start)
        else:
            larger[word] = chunks


def _neighbours(chunks: _Chunks, start: int) -> list[int]:
    next_chunk_index = bisect_left(chunks, start, 1, key=_first_start)
    chunk = chunks[next_chunk_index - 1]
    index = bisect_left(chunk, start)
    if index == len(chunk) and next_chunk_index < len(chunks):
        return [chunk[-1], chunks[next_chunk_index][0]]
    return chunk[max(index - 1, 0) : index + 1]


def _insert(chunks: _Chunks, start: int) -> None:
    chunk_index = bisect_left(chunks, start, 1, key=_first_start) - 1
    chunk = chunks[chunk_index]
    insort(chunk, start)
    if len(chunk) > _CHUNK_STARTS:
        chunks[chunk_index : chunk_index + 1] = (
            chunk[: len(chunk) // 2],
            chunk[len(chunk) // 2 :],
        )


def _collapse_batch(texts: pa.Array, limits: RunLimits) -> pa.Array:
    """Return (runs, collapsed text) per row. Unchanged texts are null to avoid serializing them back to the JVM."""
    texts_with_runs = zip(texts, find_runs(texts, limits))
    return pa.array(
        [
            (runs, _collapse_runs(text.as_py(), runs) if runs else None)
            for text, runs in texts_with_runs
        ],
        _RESULT_TYPE,
    )


def _collapse_runs(text: str, runs: list[tuple[int, int, int]]) -> bytes:
    data = text.encode()
    ends = [word.end() for word in _WORD.finditer(data)]
    parts, cursor = [], 0
    for cut_start, cut_end in sorted(
        (ends[start + period - 1], ends[start + length - 1])
        for start, length, period in runs
    ):
        parts.append(data[cursor:cut_start])
        cursor = max(cursor, cut_end)
    return b"".join([*parts, data[cursor:]])
