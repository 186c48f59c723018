"""Deduplicate text across a corpus by hashing lines or paragraphs.

Each unit (line or paragraph) is normalised and hashed. Digests are grouped across the whole corpus, the first
occurrence of each is kept, and later occurrences are removed from their documents.

A passage pasted into the middle of a line changes that line's digest. To detect it, every sliding window of
passage length is also treated as a unit. Shuffling all windows would move many times the corpus size, so
adjacent windows that share a *minimizer*, their lowest-hash word n-gram, are shuffled as a single *stretch*
(Schleimer et al., "Winnowing", 2003). Identical windows have identical minimizers. A duplicate stretch is removed
in full. A second pass splits stretches into windows only when different stretches share a minimizer. The result is
identical to comparing all windows.
"""

from collections.abc import Iterable
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, rank, struct, when

from blockweir.errors import ConfigurationError
from blockweir.functions.basics import unique_column_name
from blockweir.llm.frames import document_key, text_or_empty
from blockweir.llm.repeat_ranges import (
    LATER,
    RANGE_SCHEMA,
    SEPARATORS,
    TO_SPLIT,
    UNIT,
    split_into_windows,
    units_and_stretches,
    find_word_boundaries,
)
from blockweir.llm.workers import make_arrow_udf, map_batches

PASSAGE_WORDS = 50

_CUT_RESULT_SCHEMA = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_OCCURRENCE_ORDER = ("id", "text_hash", "first")


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = PASSAGE_WORDS,
    cuts_column: str = "removed",
) -> DataFrame:
    """Remove duplicate text from ``docs`` and record the removed (``start``, ``end``) spans in ``cuts_column``.

    ``unit`` is ``line``, or ``paragraph`` for text between blank lines. Comparison ignores case, Unicode
    composition and the amount of whitespace. The occurrence with the smallest id, then the smallest offset, is
    kept. All others are removed regardless of length, and adjacent duplicates merge into one span. Spans shorter
    than ``min_words`` words are left in place, which can be used to preserve headings and stock phrases. Later
    occurrences of any ``passage_words`` consecutive words are also removed, wherever they start, so periodic text
    keeps its first period; pass None to compare whole units only. Offsets are in code points of the original text,
    and ``end`` is exclusive.

    Null text stays null. Null, empty and blank texts have no removed spans, and fully duplicated text becomes
    empty. Texts are never truncated. Rows with the same id and text are treated as one document and get identical
    results. Null ids sort last, and ties are broken by a hash of the text. Empty input returns no rows. Other
    columns pass through, except that an existing ``cuts_column`` is overwritten.
    """
    if unit not in SEPARATORS:
        raise ConfigurationError(f"the unit must be one of {', '.join(SEPARATORS)}")
    if passage_words is not None and passage_words < 2:
        raise ConfigurationError("a passage needs at least two words")
    key_column, repeats_column, result_column = (
        unique_column_name(name, docs) for name in ("_key", "_repeats", "_cut")
    )
    keyed_df = docs.withColumn(key_column, document_key(id_column, text_column))
    key_and_text = document_key(id_column, text_column).alias("key"), text_or_empty(
        text_column
    ).alias("text")
    texts_df = docs.select(*key_and_text)
    ranges_df = map_batches(
        texts_df,
        partial(units_and_stretches, unit=unit, window=passage_words),
        RANGE_SCHEMA,
    )
    # Reference every column so that both joins read the same columns and reuse one shuffle of the documents.
    all_columns = array(
        *(docs[index].isNull() for index in range(len(docs.columns)))
    ).alias("unused")
    candidates_df = keyed_df.join(
        _find_candidate_ranges(ranges_df).toDF(key_column, repeats_column), key_column
    )
    candidates_df = candidates_df.select(
        *key_and_text, col(repeats_column).alias("ranges"), all_columns
    )
    windows_df = map_batches(
        candidates_df, partial(split_into_windows, window=passage_words), RANGE_SCHEMA
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_remove_repeats_batch, min_words=min_words),
        _CUT_RESULT_SCHEMA,
    )
    # Only texts that contain duplicates are sent to the Python workers again.
    affected_text = when(col(repeats_column).isNotNull(), text_or_empty(text_column))
    return (
        keyed_df.join(
            _find_duplicate_ranges(windows_df).toDF(key_column, repeats_column),
            key_column,
            "left",
        )
        .withColumn(result_column, remove_spans_udf(affected_text, repeats_column))
        .withColumns(
            {
                text_column: coalesce(col(result_column)["text"], text_column),
                cuts_column: col(result_column)["removed"],
            }
        )
        .drop(key_column, repeats_column, result_column)
    )


def _find_candidate_ranges(ranges_df: DataFrame) -> DataFrame:
    """Collect, per document key, the duplicate ranges and the first occurrences of stretches that must be split.

    The high half of a stretch's digest is its minimizer's digest. At most two stretches per batch join each
    minimizer's window partition, so a very common line or passage does not cause data skew.
    """
    state = col("state")
    salted_df = ranges_df.withColumn(
        "salt", coalesce(_salt_if_resolved(), when(state == UNIT, col("low")))
    )
    minimizer_window = Window.partitionBy("high", "salt").orderBy(
        "low", *_OCCURRENCE_ORDER
    )
    minimizer_window = minimizer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    compared_df = salted_df.withColumn(
        "differ",
        F.min("low").over(minimizer_window) != F.max("low").over(minimizer_window),
    )
    new_state = (
        when(state >= LATER, state)
        .when(_is_later_occurrence(), LATER)
        .when(col("differ"), TO_SPLIT)
    )
    return _group_by_document(
        compared_df.withColumn("state", new_state).dropna(subset="state"),
        "first",
        "words",
        "state",
    )


def _find_duplicate_ranges(ranges_df: DataFrame) -> DataFrame:
    """Collect the duplicate ranges per document key. Only one occurrence per batch is compared across batches."""
    ranked_df = ranges_df.withColumn("salt", _salt_if_resolved()).withColumn(
        "is_outranked", _is_later_occurrence()
    )
    return _group_by_document(
        ranked_df.filter((col("state") == LATER) | col("is_outranked")),
        "first",
        "words",
    )


def _salt_if_resolved() -> Column:
    """Return a per-document salt for ranges already resolved within their batch, to spread them across partitions."""
    return when(col("state") >= LATER, col("id").bitwiseXOR(col("text_hash")))


def _is_later_occurrence() -> Column:
    return (
        rank().over(
            Window.partitionBy("high", "salt", "low").orderBy(*_OCCURRENCE_ORDER)
        )
        > 1
    )


def _group_by_document(ranges_df: DataFrame, *fields: str) -> DataFrame:
    return ranges_df.groupBy(struct("id", "text_hash")).agg(
        collect_set(struct(*fields))
    )


def _remove_repeats_batch(
    texts: pa.Array, repeats: pa.Array, min_words: int
) -> pa.Array:
    starts, lengths = (field.to_numpy() for field in repeats.flatten().flatten())
    ranges = zip(starts.tolist(), (starts + lengths).tolist())
    results = []
    for text, n_ranges in zip(
        texts.to_pylist(), pc.list_value_length(repeats).fill_null(0).to_numpy()
    ):
        word_ranges = [
            (start, stop)
            for start, stop in _merge_ranges(islice(ranges, n_ranges))
            if stop - start >= min_words
        ]
        spans = _to_character_ranges(text, word_ranges) if word_ranges else []
        boundaries = [0, *(offset for span in spans for offset in span), None]
        cleaned_text = (
            "".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            if spans
            else None
        )
        results.append((cleaned_text, spans))
    return pa.array(results, _CUT_RESULT_SCHEMA)


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _to_character_ranges(
    text: str, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert word ranges to the character spans to remove.

    Each span includes the whitespace on one side, so that the separator with more newlines is preserved.
    """
    starts, ends = find_word_boundaries(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    spans = []
    for start_index, stop_index in word_ranges:
        start = starts[start_index]
        end = ends[stop_index - 1]
        prev_end = ends[start_index - 1] if start_index else 0
        next_start = starts[stop_index] if stop_index < len(starts) else len(text)
        if stop_index - start_index == len(starts):
            spans.append((prev_end, next_start))
        elif (
            stop_index == len(starts)
            or start_index
            and text.count("\n", prev_end, start) < text.count("\n", end, next_start)
        ):
            spans.append((prev_end, end))
        else:
            spans.append((start, next_start))
    return spans
