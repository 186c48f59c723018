"""Tests for line, paragraph and passage deduplication."""

from itertools import accumulate, pairwise
from random import Random

import pytest

import corpus_pipeline
from blockweir.errors import ConfigurationError
from blockweir.llm.queries import repeated_text
from blockweir.llm.repeats import remove_repeats
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import (
    NO_BROADCAST,
    physical_plan,
    sample_folder,
    session_with,
)


def word_ngrams(text: str, size: int = 50) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def reference_deduplicate(
    rows: list[tuple[int, str]], size: int = 50
) -> list[tuple[int, list[str]]]:
    """Return each document's remaining words after removing previously seen lines and ``size``-word windows."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_indices = text.casefold().split(), set()
        line_ends = accumulate(
            (len(line.split()) for line in text.split("\n")), initial=0
        )
        all_windows = [(i, i + size) for i in range(len(words) - size + 1)]
        for kind, ranges in (("line", pairwise(line_ends)), ("window", all_windows)):
            for start, end in ranges:
                if (dedup_key := (kind, *words[start:end])) in seen:
                    removed_indices.update(range(start, end))
                seen.add(dedup_key)
        results.append(
            (
                doc_id,
                [
                    word
                    for i, word in enumerate(text.split())
                    if i not in removed_indices
                ],
            )
        )
    return results


def test_query_matches_reference_deduplication(spark):
    result = collect_sorted_rows(
        repeated_text(spark, str(sample_folder("sf0.01"))), "doc_id", "text"
    )
    rows = [
        (row["doc_id"], row["text"]) for row in load_sample_rows("documents", "sf0.01")
    ]
    assert [(doc_id, text.split()) for doc_id, text in result] == reference_deduplicate(
        rows
    )


@pytest.mark.parametrize(
    ("size", "batch_rows"), [(2, "3"), (13, "7"), (13, "10000"), (50, "5")]
)
def test_matches_reference_for_varying_duplicate_lengths(spark, size, batch_rows):
    rng, corpus_words, rows = Random(size), [], []
    for doc_id in range(120):
        start = rng.randrange(len(corpus_words) + 1)
        copied_words = corpus_words[start : start + rng.randrange(2 * size)]
        doc_words = [*rng.choices("ab", k=30), *copied_words, *rng.choices("ab", k=9)]
        rows.append(
            (doc_id, "".join(word + rng.choice(" " * 20 + "\n") for word in doc_words))
        )
        corpus_words += doc_words
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    result = remove_repeats(
        table(session, rng.sample(rows, len(rows))), passage_words=size
    )
    assert [
        (doc_id, text.split())
        for doc_id, text in collect_sorted_rows(result, "doc_id", "text")
    ] == reference_deduplicate(rows, size)


def test_documents_and_ranges_are_each_shuffled_once(spark):
    docs = session_with(spark, NO_BROADCAST).read.parquet(
        str(sample_folder("sf0.001") / "documents.parquet")
    )
    result = remove_repeats(docs)
    result.collect()
    operators = "FileScan", "ReusedExchange", "- Exchange hashpartitioning(high"
    assert [physical_plan(result).count(operator) for operator in operators] == [
        2,
        1,
        2,
    ]


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    docs = table(
        spark,
        [
            (2, "😀 own\n  BUY   now\nlast"),
            (3, "buy now"),
            (1, "Buy now\nmine\nbuy NOW"),
        ],
    )
    assert collect_sorted_rows(remove_repeats(docs, min_words=1)) == [
        (1, "Buy now\nmine", [(12, 20)]),
        (2, "😀 own\n  last", [(8, 18)]),
        (3, "", [(0, 7)]),
    ]


def test_deduplicates_lines_in_doc_id_order(spark):
    rng = Random(0)
    line_pool = [generate_text(seed, rng.randint(1, 8)) for seed in range(150)]
    rows = [
        (doc_id, "\n".join([line_pool[0], *rng.choices(line_pool, k=5)]))
        for doc_id in range(80)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        unseen_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append((doc_id, "\n".join(unseen_lines)))
    docs = table(spark, rng.sample(rows, len(rows)))
    assert (
        collect_sorted_rows(
            remove_repeats(docs, min_words=1, passage_words=None), "doc_id", "text"
        )
        == expected
    )


def test_paragraph_unit_compares_whole_paragraphs(spark):
    docs = table(spark, [(1, "a b\nc d\n\ne f"), (2, "a b\nx\n \na b c d")])
    assert collect_sorted_rows(
        remove_repeats(docs, unit="paragraph", min_words=1), "text"
    )[1] == ("a b\nx",)


def test_keeps_short_duplicate_lines_only_when_min_words_is_set(spark):
    shared_text = generate_text(1, 24, words_per_line=6)
    unique_text = generate_text(2, 40)
    heading = shared_text.split("\n")[0]
    docs = table(
        spark,
        [
            (1, shared_text),
            (2, f"{unique_text}\n{shared_text}"),
            (3, f"{heading}\n{generate_text(3, 40)}"),
        ],
    )
    result = remove_repeats(docs, min_words=20)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, shared_text),
        (2, unique_text),
        (3, f"{heading}\n{generate_text(3, 40)}"),
    ]
    assert collect_sorted_rows(remove_repeats(docs), "doc_id", "text") == [
        (1, shared_text),
        (2, unique_text),
        (3, generate_text(3, 40)),
    ]


def test_query_and_pipeline_stage_remove_isolated_short_duplicate_lines(
    spark, tmp_path
):
    rows = [
        (doc_id, f"Menu\n{generate_text(doc_id, 40)}\nAll rights reserved")
        for doc_id in range(3)
    ]
    docs = table(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [rows[0], (1, generate_text(1, 40)), (2, generate_text(2, 40))]
    assert (
        collect_sorted_rows(repeated_text(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.cut_repeats(spark, docs, ""), "doc_id", "text"
        )
        == expected
    )


def test_removes_inline_duplicate_passages_and_preserves_surrounding_text(spark):
    def make_line(seed: int, num_words: int) -> str:
        return generate_text(seed, num_words, words_per_line=num_words)

    parts_by_doc = {
        doc_id: (
            make_line(100 + doc_id, 7 + doc_id),
            make_line(doc_id % 20, 50),
            make_line(200 + doc_id, 30),
        )
        for doc_id in range(60)
    }
    result = collect_sorted_rows(
        remove_repeats(
            table(
                spark,
                [(doc_id, " ".join(parts)) for doc_id, parts in parts_by_doc.items()],
            )
        )
    )
    for doc_id, text, removed_spans in result:
        prefix, passage, suffix = parts_by_doc[doc_id]
        assert text.startswith(prefix) and text.endswith(suffix)
        assert (passage in text) == (doc_id < 20) == (not removed_spans)


def test_removes_entire_duplicate_passage(spark):
    def make_words(name: str, count: int) -> list[str]:
        return [f"{name}.{i}" for i in range(count)]

    rows, expected = [], []
    for doc_id in range(90):
        prefix = make_words(f"a{doc_id}", doc_id % 23)
        suffix = make_words(f"b{doc_id}", doc_id % 19)
        rows.append(
            (
                doc_id,
                " ".join(
                    prefix
                    + make_words(f"p{doc_id % 10}", 50 + doc_id % 10 * 13)
                    + suffix
                ),
            )
        )
        expected.append(
            rows[-1] if doc_id < 10 else (doc_id, " ".join(prefix + suffix))
        )
    docs = table(spark, Random(0).sample(rows, len(rows)))
    assert collect_sorted_rows(remove_repeats(docs), "doc_id", "text") == expected


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_removes_longest_match_across_earlier_occurrences(spark, batch_rows):
    # Each text extends the previous one by a word at each end, so the earliest match is not the longest.
    rows = [
        (doc_id, " ".join(f"w{i}" for i in range(-doc_id, 50 + doc_id)))
        for doc_id in range(25)
    ]
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    expected = [
        rows[0],
        *((doc_id, f"w{-doc_id} w{49 + doc_id}") for doc_id in range(1, 25)),
    ]
    assert (
        collect_sorted_rows(
            remove_repeats(table(session, rows[::-1])), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_keeps_only_first_period_of_periodic_text(spark, batch_rows):
    period = generate_text(1, 60, words_per_line=60)
    rows = [
        (1, " ".join(["ha"] * 200)),
        (2, f"own {'ha ' * 90}end"),
        (3, " ".join([period] * 4)),
    ]
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    expected = [(1, "ha"), (2, "own end"), (3, period)]
    assert (
        collect_sorted_rows(remove_repeats(table(session, rows)), "doc_id", "text")
        == expected
    )


def test_no_long_duplicate_passages_remain_in_sample(spark):
    originals = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    seen: set[tuple[str, ...]] = set()
    for doc_id, text, removed_spans, removed_chars in collect_sorted_rows(
        repeated_text(spark, str(sample_folder("sf0.001")))
    ):
        boundaries = [0, *(offset for span in removed_spans for offset in span), None]
        retained_segments = [
            originals[doc_id][start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert "".join(retained_segments) == text and removed_chars == len(
            originals[doc_id]
        ) - len(text)
        assert all(
            seen.isdisjoint(word_ngrams(segment)) for segment in retained_segments
        )
        seen |= word_ngrams(originals[doc_id])


def test_deduplication_handles_edge_cases(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 120_000, words_per_line=120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, text),
        (4, text),
        (5, f"{long_text}\n{text}"),
        (4, text),
        (None, text),
    ]
    docs = with_extra_columns(table(spark, rows), "_key", "_cut", "_repeats", "removed")
    result = remove_repeats(docs)
    assert result.columns == docs.columns
    expected = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, text),
        (4, text),
        (4, text),
        (5, long_text),
        (None, ""),
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "_cut") == [
        (*row, "_cut") for row in expected
    ]


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert remove_repeats(table(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        remove_repeats(table(spark, []), unit="page")
