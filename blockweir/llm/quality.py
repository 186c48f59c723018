"""Document quality filtering with two fixed rules and a learned decision list, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blockweir.llm.decision_list import DecisionList, learn_decision_list
from blockweir.llm.frames import bounded_sample, let, text_or_empty, with_struct_fields

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 20_000

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the :func:`text_statistics` fields, ``base_failed``, ``kept`` and ``rejected_by`` to ``docs``.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, or with more than ``MAX_REPEAT_PERCENT``
    percent of their words in repeated trigrams. All other texts are evaluated against ``rules``. ``rejected_by``
    describes the rule that rejected the document, and is null if the document is kept.

    Null and empty texts have no words and therefore fail. Texts are never truncated, and values exactly at a
    threshold pass. Rows are evaluated independently without a shuffle, so duplicates are preserved and empty input
    returns no rows. Other columns pass through, including nulls, unless an output column of the same name
    overwrites them.
    """
    stats_df = with_struct_fields(docs, text_statistics(text_or_empty(text_column)))
    reason = _rejection_reason(stats_df, rules)
    result_columns = {
        "base_failed": _base_rejection_reason(stats_df).isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return stats_df.withColumns(result_columns)


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return docs.filter(
        let(
            text_statistics(text_or_empty(text_column)),
            lambda stats: _rejection_reason(stats, rules).isNull(),
        )
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> DecisionList:
    """Train a decision list to reject documents labelled 0, using at most ``sample_rows`` examples.

    Documents that fail the fixed rules are excluded, since the decision list never applies to them. Null labels,
    null ids and ids missing from either table are also excluded. Conflicting labels for an id each count once.
    With no training examples, the decision list is empty and accepts every document.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") == 0).alias("is_bad")
    )
    sample_df = bounded_sample(
        labels_df.dropna().distinct(), sample_rows, "id", "is_bad"
    )
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    stats_df = with_struct_fields(
        texts_df.join(broadcast(sample_df), "id"),
        text_statistics(text_or_empty("text")),
    )
    features = _features(stats_df)
    examples = (
        stats_df.filter(_base_rejection_reason(stats_df).isNull())
        .select(
            F.hash("id").alias("draw"),
            "is_bad",
            *(value.alias(name) for name, value in features.items()),
        )
        .orderBy("draw", "is_bad", *features)
        .take(sample_rows)
    )
    feature_values = {
        name: [example[name] for example in examples] for name in features
    }
    return learn_decision_list(
        feature_values, [example["is_bad"] for example in examples]
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words in a trigram that occurs more than once, including its first occurrence
    - ``n_capitals`` and ``n_non_letters``: uppercase letters and non-letter characters within words
    """

    def compute_counts(tokens: Column) -> Column:
        words = tokens["words"]
        lines = tokens["lines"]
        remaining_chars = tokens["marks"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(remaining_chars, lit(_SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(remaining_chars, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(remaining_chars, lit(r"\P{L}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def tokenize(full_text: Column) -> Column:
        words = array_remove(split(full_text, f"[{_WHITE_SPACE}]"), "")
        lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
        )
        # Strip a-z and whitespace in one pass so that few characters remain to be classified.
        remaining_chars = regexp_replace(full_text, f"[a-z{_WHITE_SPACE}]+", "")
        return struct(
            words.alias("words"), lines.alias("lines"), remaining_chars.alias("marks")
        )

    return let(let(text, tokenize), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams to make duplicates adjacent.

    Sorting strings is slow, so each trigram is first sorted as an integer, with its hash in the high bits and its
    position in the low bits. Only trigrams that share a hash are then sorted and compared as strings.
    """

    def get_trigram(index: Column) -> list[Column]:
        return [words[index], words[index + 1], words[index + 2]]

    def pack_trigram(index: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(index)), 32).bitwiseOR(index)

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(index)).alias("run"), index.alias("at")
        )

    starts = when(size(words) >= 3, sequence(lit(0), size(words) - 3)).otherwise(
        array()
    )
    candidates = _filter_duplicate_keys(
        transform(starts, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(array_distinct(candidates), unpack_trigram),
        lambda entry: entry["run"],
    )
    return size(
        array_distinct(
            flatten(transform(duplicates["at"], lambda i: array(i, i + 1, i + 2)))
        )
    )


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose ``key`` occurs more than once.

    ``key`` must be a prefix of the elements' sort key. Some elements appear twice in the result.
    """

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        def match_previous(value: Column, index: Column) -> Column:
            previous = get(sorted_values, index - 1)
            return when(key(value) == key(previous), array(previous, value)).otherwise(
                array()
            )

        return flatten(transform(sorted_values, match_previous))

    return let(sort_array(values), find_adjacent_duplicates)


def _features(counts: Column | DataFrame) -> dict[str, Column]:
    """Build the feature columns. All are ratios, so that rules are independent of text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
    }


def _base_rejection_reason(counts: Column | DataFrame) -> Column:
    too_short = counts["n_words"] < MIN_WORDS
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return when(too_short, f"n_words < {MIN_WORDS}").when(
        too_repetitive, f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}"
    )


def _rejection_reason(counts: Column | DataFrame, rules: DecisionList) -> Column:
    return coalesce(_base_rejection_reason(counts), rules.rejection(_features(counts)))
