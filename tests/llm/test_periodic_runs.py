"""Tests for periodic run detection, checked against a brute-force search over all periods and positions."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blockweir.errors import ConfigurationError
from blockweir.llm import periodic_runs
from blockweir.llm.periodic_runs import (
    RunLimits,
    collapse_periodic_runs,
    find_runs,
    most_repeated_run,
)
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import physical_plan

# Generate repetitions recursively to cover nested, adjacent and overlapping runs.
PERIODIC_STRINGS = st.recursive(
    st.sampled_from("abc"),
    lambda children: st.lists(
        st.builds(str.__mul__, children, st.integers(1, 6)), max_size=3
    ).map("".join),
).map(lambda letters: list(letters[:250]))


def reference_runs(
    words: list, limits: RunLimits = RunLimits()
) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // limits.min_periods + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(limits.min_words, limits.min_periods * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in removed_indices]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PERIODIC_STRINGS, max_size=4),
    st.builds(RunLimits, st.integers(1, 12), st.integers(2, 5)),
)
def test_runs_match_brute_force_reference(texts, limits):
    actual = find_runs(
        pa.array([" ".join(words) for words in texts], pa.string()), limits
    )
    assert actual == [reference_runs(words, limits) for words in texts]


@settings(max_examples=300, deadline=None)
@given(PERIODIC_STRINGS, st.integers(1, 3))
def test_finds_runs_across_chunk_boundaries(words, chunk_starts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_CHUNK_STARTS", chunk_starts)
        assert find_runs(pa.array([" ".join(words)]), RunLimits(2, 2)) == [
            reference_runs(words, RunLimits(2, 2))
        ]


def test_finds_multiple_long_single_word_runs():
    run_text = "a " * 50_000
    assert find_runs(pa.array([f"{run_text}b {run_text}c {run_text}"])) == [
        [(50_001 * i, 50_000, 1) for i in range(3)]
    ]


def test_finds_all_tandem_repeats_in_fibonacci_word():
    previous, words = ["a"], ["a", "b"]
    while len(words) < 600:
        previous, words = words, words + previous
    (runs,) = find_runs(pa.array([" ".join(words)]), RunLimits(2, 2))
    assert runs == reference_runs(words, RunLimits(2, 2)) and len(runs) > 400


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    repetitive_text = "Title\n\nbuy now buy now buy\tnow buy now buy\nEnd  é é é é é é"
    result = collapse_periodic_runs(
        table(spark, [(1, repetitive_text), (2, "no no no no no")])
    )
    assert collect_sorted_rows(result) == [
        (1, "Title\n\nbuy now\nEnd  é", [(1, 9, 2), (11, 6, 1)]),
        (2, "no no no no no", []),
    ]
    assert "Exchange" not in physical_plan(result)


def test_most_repeated_run_uses_exact_ratio_and_breaks_ties_by_position(spark):
    rows = [([(0, 4003, 1000), (9, 4000, 999)],), ([(0, 12, 2), (12, 6, 1)],), ([],)]
    runs = table(
        spark, rows, "runs array<struct<start: long, length: long, period: long>>"
    )
    assert collect_sorted_rows(runs.select(most_repeated_run(col("runs")))) == [
        ((0, 12, 2),),
        ((9, 4000, 999),),
        (None,),
    ]


def test_collapse_matches_reference_on_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    result = collect_sorted_rows(collapse_periodic_runs(table(spark, rows)))
    assert any(runs for _, _, runs in result)
    for (_, original), (_, text, runs) in zip(sorted(rows), result, strict=True):
        words = original.encode().split()
        assert runs == reference_runs(
            words
        ) and text.encode().split() == remove_repeated_words(words, runs)


def test_many_short_single_word_runs_avoid_pairwise_comparison():
    (runs,) = find_runs(
        pa.array([" ".join(f"row{i} 0 0 0 0 0 0" for i in range(40_000))])
    )
    assert runs == [(1 + 7 * i, 6, 1) for i in range(40_000)]


def test_collapse_handles_edge_cases(spark):
    period = generate_text(1, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a " * 6),
        (4, "a " * 6),
        (5, "a\xa0" * 9),
        (None, "ha " * 200_000),
    ]
    docs = with_extra_columns(
        table(spark, [*rows, (6, " ".join([period] * 4))]), "_found", "runs"
    )
    result = collapse_periodic_runs(docs)
    assert result.columns == docs.columns and collect_sorted_rows(
        result.select("_found").distinct()
    ) == [("_found",)]
    assert collect_sorted_rows(result, "doc_id", "text", "runs") == [
        *((doc_id, text, []) for doc_id, text in rows[:3]),
        *[(4, "a ", [(0, 6, 1)])] * 2,
        (5, "a\xa0" * 9, []),
        (6, period, [(0, 120_000, 30_000)]),
        (None, "ha ", [(0, 200_000, 1)]),
    ]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert collapse_periodic_runs(table(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        RunLimits(min_periods=1)
