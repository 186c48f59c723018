"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockweir.errors import ConfigurationError
from blockweir.llm.pii import (
    find_personal_data,
    fit_span_model,
    made_up_examples,
    redact_personal_data,
)
from blockweir.llm.pii.patterns import find_base_spans
from blockweir.llm.pii.redaction import select_spans
from blockweir.llm.queries import personal_data_spans
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import sample_folder

TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    ")",
    "/",
    "0",
    "1",
    "25",
    "256",
    "1.2",
    "4111",
    "1111",
    "b@c.d",
    "é",
]
TEXT_FRAGMENTS += ["4111111111111111", "1.2.3.4", "+4930123456"]

# (prefix, template) pairs for formats absent from the training data. ``#`` is a digit and ``?`` a letter.
HELD_OUT_PII = [
    ("Mobile: ", "07### ######"),
    ("Telefon ", "(0##) ### ## ##"),
    ("son portable est le ", "06.##.##.##.##"),
    ("call us on ", "00 44 2# ## ## ## ##"),
    ("her card is ", "5# ## ## ## ## ## ## ##"),
    ("write to ", "????_???[at]???[dot]ac[dot]uk"),
    ("born on ", "1#-0#-19##"),
    ("host ", "fe80::###:##ff:fe##:####"),
    ("password: ", "????-##-????"),
]
HELD_OUT_NON_PII = [
    ("invoice ", "20##/######"),
    ("version ", "1#.#.#####.###"),
    ("a total of ", "## ### ###.##"),
    ("pages ", "1###-1###"),
    ("updated ", "1#-0#-20##"),
    ("the scores were ", "# # # # # # # # #"),
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card(match: str) -> bool:
        luhn_terms = (
            2 * n - 9 * (n > 4) if i % 2 else n
            for i, n in enumerate(reversed(extract_digits(match)))
        )
        return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def covered_offsets(spans: list) -> set[int]:
    return {offset for span in spans for offset in range(span.start, span.end)}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(made_up_examples(spark))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert sorted(find_base_spans(text)) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    ("text", "personal"),
    [
        ("You can call me on (212) 555-0187 tomorrow.", ["(212) 555-0187"]),
        (
            "Write to ada.byron [at] example [dot] org instead.",
            ["ada.byron [at] example [dot] org"],
        ),
        ("phone: 00 33 6 12 34 56 78", ["00 33 6 12 34 56 78"]),
        ("phone: 0 6 1 2 3 4 5 6 7 8", ["0 6 1 2 3 4 5 6 7 8"]),
        (f"mail ada [at] a{' [dot] bc' * 9} please", [f"ada [at] a{' [dot] bc' * 9}"]),
        (
            "Her SSN is 219-09-9999, she was born 1984-03-12.",
            ["219-09-9999", "1984-03-12"],
        ),
        ("IBAN: DE89 3704 0044 0532 0130 00 bitte", ["DE89 3704 0044 0532 0130 00"]),
        (
            'api_key = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c" # made up',
            ["9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c"],
        ),
        (
            "cards 4111111111111111 5555555555554444 both",
            ["4111111111111111", "5555555555554444"],
        ),
        (
            "Fixed in commit 9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a, published 2021-03-12.",
            [],
        ),
        ("Reach us at ada.b@example.org today.", ["ada.b@example.org"]),
        ("Order 7301948265019382 left at 12:30:45.", []),
        (
            "From 1914-1918 it grew to 8 336 817, or by 3.14159265 percent. Note: nothing else.",
            [],
        ),
    ],
)
def test_model_distinguishes_pii_from_similar_non_pii(model, text, personal):
    assert [
        text[span.start : span.end] for span in select_spans([text], model)[0]
    ] == personal


def test_precision_and_recall_on_unseen_values_in_training_formats(spark, model):
    rows = find_personal_data(
        made_up_examples(spark, 1000, seed=7).toDF("text", "truth"), model
    ).collect()
    true_positives = sum(
        len(covered_offsets(row.truth) & covered_offsets(row.spans)) for row in rows
    )
    assert true_positives / sum(len(covered_offsets(row.truth)) for row in rows) > 0.97
    assert true_positives / sum(len(covered_offsets(row.spans)) for row in rows) > 0.88


def test_precision_and_recall_on_held_out_formats_injected_into_sample_documents(model):
    rng, texts, ground_truth = Random(0), [], []
    for text in [
        row["text"]
        for row in load_sample_rows("documents", "sf0.01")
        if not re.search("[0-9@]", row["text"])
    ]:
        prefix, template = example = rng.choice(HELD_OUT_PII + HELD_OUT_NON_PII)
        value = "".join(
            rng.choice({"#": "0123456789", "?": "aeiklmnorstu"}.get(char, char))
            for char in template
        )
        offset = text.rfind(" ", 0, rng.randrange(len(text))) + 1
        texts.append(f"{text[:offset]}{prefix}{value} {text[offset:]}")
        ground_truth.append(
            {
                offset + len(prefix) + i
                for i in range(len(value))
                if example in HELD_OUT_PII
            }
        )
    predictions = [covered_offsets(spans) for spans in select_spans(texts, model)]
    true_positives = sum(
        len(expected & predicted)
        for expected, predicted in zip(ground_truth, predictions)
    )
    assert true_positives / sum(map(len, ground_truth)) > 0.9
    assert true_positives / sum(map(len, predictions)) > 0.9


def test_sample_spans_match_reference(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    result = collect_sorted_rows(
        personal_data_spans(spark, str(sample_folder("sf0.001")))
    )
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert spans.count("secret") == texts[doc_id].count('token = "')
        assert not spans or re.search("[0-9]{2}|@", texts[doc_id])


def test_redaction_handles_edge_cases(spark, model):
    long_text = (
        f"{generate_text(1, 50_000)} {'a' * 200_000} {'7' * 200_000} {'@' * 50_000}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 a@b.io"),
        (3, "😀 a@b.io"),
        (4, "x@10.0.0.1!"),
        (None, f"{long_text} 10.0.0.1"),
    ]
    docs = with_extra_columns(table(spark, rows), "spans")
    expected = [None, "", "😀 [EMAIL]", "😀 [EMAIL]", "[EMAIL]!", f"{long_text} [IP]"]
    assert [
        row[1:] for row in collect_sorted_rows(redact_personal_data(docs, model))
    ] == [(text, "spans") for text in expected]
    spans = [
        row[1]
        for row in collect_sorted_rows(
            find_personal_data(docs, model), "doc_id", "spans"
        )
    ]
    assert spans[:5] == [
        [],
        [],
        [("email", 2, 8)],
        [("email", 2, 8)],
        [("email", 0, 10), ("ip", 2, 10)],
    ]
    assert find_personal_data(docs.limit(0), model).collect() == []


def test_fit_rejects_examples_without_candidates(spark):
    examples = table(
        spark,
        [("plain words", None)],
        "text string, spans array<struct<start long, end long>>",
    )
    with pytest.raises(ConfigurationError):
        fit_span_model(examples)
