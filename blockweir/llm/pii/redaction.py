"""Detect the PII spans in each document and replace them with placeholders."""

from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from blockweir.llm.frames import text_or_empty
from blockweir.llm.pii.features import extract_features
from blockweir.llm.pii.model import SpanModel
from blockweir.llm.pii.patterns import (
    BASE_KINDS,
    CANDIDATE_KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from blockweir.llm.workers import make_arrow_udf

_KIND_ORDER = {kind: index for index, kind in enumerate(BASE_KINDS + CANDIDATE_KINDS)}
_CANDIDATES_PER_BATCH = 20_000
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column listing the detected PII as (``kind``, ``start``, ``end``).

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by kind in the order of
    ``BASE_KINDS`` and ``CANDIDATE_KINDS``. Strict pattern matches are always kept, even when two kinds overlap.
    The model adds each candidate that meets its kind's threshold and is not already fully covered. Overlapping
    candidates are resolved by highest probability, then longest span, then earliest start.

    Null and empty texts have no spans. There is no limit on text length. Rows are processed independently
    without a shuffle, so duplicates are preserved and empty input gives empty output. Other columns pass
    through unchanged, including nulls, but an existing ``spans`` column is overwritten.
    """
    detect_udf = make_arrow_udf(
        docs.sparkSession, partial(_detect_spans_batch, model=model), _SPANS_TYPE
    )
    return docs.withColumn("spans", detect_udf(text_or_empty(text_column)))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null texts stay null, and all other
    columns are unchanged.
    """
    redact_udf = make_arrow_udf(
        docs.sparkSession, partial(_redact_batch, model=model), "string"
    )
    return docs.withColumn(
        text_column, coalesce(redact_udf(text_or_empty(text_column)), text_column)
    )


def select_spans(texts: list[str], model: SpanModel) -> list[list[Span]]:
    """Return the PII spans of each text. Candidates are scored in batches across all texts."""
    accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
    candidates = (
        (row, span)
        for row, text in enumerate(texts)
        for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, _CANDIDATES_PER_BATCH):
        probabilities = model.probabilities(
            [extract_features(texts[row], span) for row, span in batch]
        )
        for (row, span), probability in zip(batch, probabilities):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((probability, span))
    return [
        _resolve_overlaps(text, scored_spans)
        for text, scored_spans in zip(texts, accepted)
    ]


def _resolve_overlaps(text: str, scored_spans: list[tuple[float, Span]]) -> list[Span]:
    spans = find_base_spans(text)
    base_mask = bytearray(len(text))
    candidate_mask = bytearray(len(text))
    for _, start, end in spans:
        base_mask[start:end] = b"\1" * (end - start)
    for _, span in sorted(
        scored_spans,
        key=lambda item: (-item[0], item[1].start - item[1].end, item[1].start),
    ):
        _, start, end = span
        if 0 in base_mask[start:end] and 1 not in candidate_mask[start:end]:
            candidate_mask[start:end] = b"\1" * (end - start)
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, _KIND_ORDER[span.kind]))


def _detect_spans_batch(texts: pa.Array, model: SpanModel) -> pa.Array:
    return pa.array(select_spans(texts.to_pylist(), model), _SPANS_TYPE)


def _redact_batch(texts: pa.Array, model: SpanModel) -> pa.Array:
    """Return the redacted texts. Unchanged texts are null to avoid serializing them back to the JVM."""
    texts = texts.to_pylist()
    span_lists = select_spans(texts, model)
    return pa.array(
        [
            _redact_text(text, spans) if spans else None
            for text, spans in zip(texts, span_lists)
        ],
        pa.string(),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
