"""Detect and redact personally identifiable information (PII).

Strict patterns match the unambiguous cases. High-recall patterns generate the remaining candidate spans,
gradient-boosted trees score them on format and context features, and calibrated thresholds select among them.
"""

from blockweir.llm.pii.examples import made_up_examples
from blockweir.llm.pii.model import SpanModel, fit_span_model
from blockweir.llm.pii.redaction import find_personal_data, redact_personal_data

__all__ = [
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "made_up_examples",
    "redact_personal_data",
]
