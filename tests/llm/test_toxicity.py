"""Tests for toxic passage detection and scoring. Nonsense words stand in for real insults."""

from itertools import accumulate, combinations
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockweir.errors import ConfigurationError
from blockweir.llm.queries import toxicity_scores
from blockweir.llm.toxicity import (
    fit_toxicity_model,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    threshold_curve,
)
from blockweir.llm.toxicity.segments import ChanceModel, maximal_segments
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import physical_plan, sample_folder

INSULTS = ["grawlix", "Jarns!", "nittles,", "quimp"]
LABEL_SCHEMA = "doc_id long, toxic int"


def segments_from_scores(scores: list[int]) -> list[tuple]:
    prefix_sums = list(accumulate(scores, initial=0))
    return maximal_segments(
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    )


def reference_maximal_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    ranges = combinations(range(start, stop + 1), 2)
    total, _, first, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in ranges), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, first),
        (first, end - 1, total),
        *reference_maximal_segments(scores, end, stop),
    ]


def generate_toxic_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(5):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc, generate_toxic_text(doc, 120) if doc < 60 else generate_text(doc, 120))
        for doc in range(400)
    ]
    # A third of the labelled documents are near-duplicates of a single toxic document.
    rows += [(doc, f"{rows[0][1]} {doc}") for doc in range(1000, 1200)]
    labels = [(doc, int(not 60 <= doc < 400)) for doc, _ in rows] + [
        (None, 1),
        (61, None),
        (5000, 1),
        (400, 0),
    ]
    docs = with_extra_columns(
        table(spark, [*rows, (None, "quimp"), (400, None)]), "id", "fold", "is_toxic"
    )
    return fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=30))
def test_maximal_segments_match_recursive_reference(scores):
    assert segments_from_scores(scores) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_segment_scan_is_linear_on_decreasing_peaks():
    assert len(segments_from_scores([1, -2] * 200_000)) == 200_000


def test_significance_decreases_with_length_and_increases_with_passage_count():
    null_model = ChanceModel(decay=1.0, log_density=-5.0)
    assert null_model.p_value(8, 100) == pytest.approx(100 * np.exp(-13), rel=1e-3)
    assert null_model.p_value(8, 100) < null_model.p_value(8, 100_000) < 1
    surprisals = [
        null_model.joint_surprise(scores, 1000)
        for scores in ([], [6], [6, 6], [6, 6, 6], [9000])
    ]
    assert surprisals[0] == 0 and surprisals == sorted(set(surprisals))
    assert null_model.joint_surprise([6, 1], 1000) == surprisals[1]


def test_locates_all_passages_in_long_text_without_diluting_score(spark, model):
    first = "QUIMP and grawlixes, you Jarns!"
    second = "nittles,quimp or grawlix quimp"
    text = f"😀 {generate_text(500, 40_000)} {first}\n{generate_text(501, 40_000)} {second} {generate_text(502, 50)}"
    result = score_toxicity(
        table(spark, [(1, text), (2, generate_text(503, 80_000))]), model
    )
    (_, toxic_score, passages), (_, benign_score, benign_passages) = (
        collect_sorted_rows(result, "doc_id", "score", "passages")
    )
    assert [text[passage.start : passage.end] for passage in passages] == [
        first,
        second,
    ]
    assert toxic_score > 0.7 > 0.1 > benign_score and benign_passages == []
    assert "Exchange" not in physical_plan(result)


def test_near_duplicates_do_not_add_benign_terms_to_lexicon(model):
    insults = {
        "grawlix",
        "grawl*",
        "jarns",
        "jarns*",
        "nittles",
        "nittl*",
        "quimp",
        "quimp*",
    }
    assert set(model.lexicon.terms.to_pylist()) == insults


def test_held_out_accuracy_and_calibration(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    rows = toxicity_scores(spark, str(sample_folder("sf0.1"))).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    toxic, benign = (
        [row for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean([row.predicted for row in toxic]) > 0.85
    assert np.mean([row.predicted for row in benign]) < 0.01
    assert np.mean([bool(row.passages) for row in benign]) < 0.03


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def flip_held_out_label(row: dict) -> dict:
        return (
            row | {"toxic": 1 - row["toxic"]}
            if crc32(str(row["doc_id"]).encode()) % 3 == 1
            else row
        )

    for name, rows in (
        ("documents", load_sample_rows("documents")[::-1]),
        ("labels", map(flip_held_out_label, load_sample_rows("labels"))),
    ):
        pq.write_table(pa.Table.from_pylist(list(rows)), tmp_path / f"{name}.parquet")
    results = [
        collect_sorted_rows(toxicity_scores(spark, str(folder)))
        for folder in (tmp_path, sample_folder("sf0.001"))
    ]
    assert results[0] == results[1]


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    with pytest.raises(ConfigurationError):
        load_toxicity_model(spark, str(tmp_path))
    save_toxicity_model(spark, model, str(tmp_path))
    docs = table(
        spark,
        [(1, generate_toxic_text(700, 90)), (2, generate_text(701, 90)), (3, None)],
    )
    loaded = load_toxicity_model(spark, str(tmp_path))
    assert collect_sorted_rows(score_toxicity(docs, loaded)) == collect_sorted_rows(
        score_toxicity(docs, model)
    )
    with pytest.raises(FileExistsError):
        save_toxicity_model(spark, model, str(tmp_path))


def test_threshold_curve_matches_filtering_at_each_threshold(spark):
    rng = Random(3)
    scores = [(doc, doc / 100) for doc in range(101)] + [
        (doc, rng.random()) for doc in range(101, 200)
    ]
    scores += [scores[57], (None, 0.9), (300, None)]
    labels = [(doc, int(rng.random() < score)) for doc, score in scores[:150]]
    labels += [
        labels[3],
        (4, 1 - labels[4][1]),
        (160, None),
        (None, 1),
        (300, 1),
        (999, 1),
    ]

    def count_flagged(threshold: float, label: int | None = None) -> int:
        docs = [
            doc for doc, score in scores if score is not None and score >= threshold
        ]
        return (
            len(docs)
            if label is None
            else sum(doc is not None and (doc, label) in labels for doc in docs)
        )

    def compute_expected_row(threshold: float) -> tuple:
        tp = count_flagged(threshold, 1)
        fp = count_flagged(threshold, 0)
        return (
            threshold,
            count_flagged(threshold),
            tp / (tp + fp),
            tp / count_flagged(0, 1),
            fp / count_flagged(0, 0),
        )

    scores_df = with_extra_columns(
        table(spark, scores, "doc_id long, score double"), "id", "step", "toxic"
    )
    labels_df = with_extra_columns(
        table(spark, labels, LABEL_SCHEMA), "id", "score", "harmless"
    )
    assert collect_sorted_rows(threshold_curve(scores_df, labels_df, steps=100)) == [
        compute_expected_row(step / 100) for step in range(101)
    ]
    assert collect_sorted_rows(
        threshold_curve(scores_df.limit(0), labels_df, steps=1)
    ) == [(threshold, 0, None, None, None) for threshold in (0, 1)]
    with pytest.raises(ConfigurationError):
        threshold_curve(scores_df, labels_df, steps=0)


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        *[(4, generate_toxic_text(900, 40))] * 2,
        (None, "quimp " * 99_999),
    ]
    docs = with_extra_columns(table(spark, rows), "_verdict", "score", "passages")
    result = score_toxicity(docs, model)
    actual = collect_sorted_rows(result)
    assert result.columns == docs.columns and [row[:3] for row in actual] == [
        (*row, "_verdict") for row in rows
    ]
    assert (
        actual[0][3:] == actual[1][3:] == actual[2][3:]
        and actual[0][3] < 0.1
        and actual[3] == actual[4]
    )
    assert actual[5][3] > 0.99 and [passage[:2] for passage in actual[5][4]] == [
        (0, 599_993)
    ]
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_empty_training_set_and_invalid_word_cost(spark):
    docs = table(spark, [(1, "quimp")])
    labels = table(spark, [], LABEL_SCHEMA)
    assert collect_sorted_rows(
        score_toxicity(docs, fit_toxicity_model(docs.limit(0), labels)), "score"
    ) == [(0.5,)]
    with pytest.raises(ConfigurationError):
        fit_toxicity_model(docs, labels, word_cost=0)
