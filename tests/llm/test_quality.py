"""Tests that check text statistics against reference counts and learned quality rules against held-out labels."""

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import avg, col

from blockweir.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from blockweir.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from blockweir.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import physical_plan, sample_folder

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def reference_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = list(filter(WORD.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = Random(0)
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "a\r\na\na\r",
        "😀 <é>\xa0|",
        "x y " * 40_000,
        generate_text(1, 60_000),
    ]
    texts += [
        generate_text(2, 49),
        generate_text(2, 50),
        f"{generate_text(3, 25)} {'r ' * 25}",
        f"{generate_text(3, 24)} {'r ' * 26}",
    ]
    texts += [
        "".join(rng.choices("ab#   \t\n\n\x0b\x1c", k=rng.randrange(80)))
        for _ in range(300)
    ]
    result = evaluate_quality(table(spark, enumerate(texts)), DecisionList())
    assert collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_sample_counts_match_reference_without_python_udfs_or_shuffle(spark):
    result = quality_verdicts(spark, str(sample_folder("sf0.001")))
    expected = sorted(
        (row["doc_id"], *reference_counts(row["text"]))
        for row in load_sample_rows("documents")
    )
    assert collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS) == expected
    assert not any(
        operator in physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_rules_agree_with_held_out_labels(spark):
    docs, labels = (
        read_table(spark, str(sample_folder("sf0.01")), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    keep_rate = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.15


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.95
    )
    rules = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03)).rules
    assert [
        {condition.feature for condition in rule.conditions} for rule in rules[:2]
    ] in (
        [{"a", "b"}, {"c"}],
        [{"c"}, {"a", "b"}],
    )
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_uninformative_training_data_produces_no_rules(spark):
    docs = table(
        spark, [(1, generate_text(1, 80)), (2, None), (None, generate_text(2, 80))]
    )
    labels = table(
        spark,
        [(1, 0), (1, 1), (1, None), (2, 0), (None, 0), (9, 0)],
        "doc_id long, quality int",
    )
    assert (
        learn_quality_rules(docs, labels)
        == learn_quality_rules(docs.limit(0), labels.limit(0))
        == DecisionList()
    )
    assert learn_decision_list({"a": [1.0] * 30}, [True, False] * 15) == DecisionList()


def test_applies_first_matching_rule_and_preserves_extra_columns(spark):
    rules = DecisionList(
        tuple(
            Rule((Condition(name, True, 0.5),))
            for name in ("symbols_per_word", "capital_share")
        )
    )
    clean_text = generate_text(1, 80)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text.upper()),
        (3, clean_text.upper().replace(" ", "# ")),
        (4, None),
    ]
    docs = with_extra_columns(table(spark, rows), "_fields", "kept", "n_words")
    assert collect_sorted_rows(
        evaluate_quality(docs, rules), "doc_id", "kept", "rejected_by", "_fields"
    ) == [
        (1, True, None, "_fields"),
        (1, True, None, "_fields"),
        (2, False, "capital_share > 0.5", "_fields"),
        (3, False, "symbols_per_word > 0.5", "_fields"),
        (4, False, "n_words < 50", "_fields"),
    ]
    assert (
        collect_sorted_rows(drop_low_quality(docs, rules))
        == [(1, clean_text, "_fields", "kept", "n_words")] * 2
    )
    assert evaluate_quality(docs.limit(0), rules).collect() == []
