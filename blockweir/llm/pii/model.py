"""Train and calibrate the PII span classifier, and select its redaction thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from blockweir.errors import ConfigurationError
from blockweir.llm.calibration import fit_platt_scaling, sigmoid
from blockweir.llm.frames import bounded_sample, text_or_empty
from blockweir.llm.pii.boosting import Tree, fit_trees, log_odds
from blockweir.llm.pii.features import extract_features
from blockweir.llm.pii.patterns import CANDIDATE_KINDS, Span, find_candidate_spans
from blockweir.llm.workers import make_arrow_udf
from blockweir.sources.scratch import materialized, scratch_folder

SAMPLE_ROWS = 40_000
FALSE_NEGATIVE_COST = 2.0

_THRESHOLD_GRID = np.linspace(0.05, 0.95, 19)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "features": pa.list_(pa.float32()), "label": pa.bool_()}
    )
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a decision threshold for each kind of PII."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: list[list[float]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        if not features:
            return np.empty(0)
        return sigmoid(
            self.slope * log_odds(self.trees, np.array(features, np.float32))
            + self.intercept
        )


def fit_span_model(
    examples: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Fit a model on ``text`` labelled with PII ``spans`` (``start``, ``end``). Null spans are treated as empty.

    At most ``sample_rows`` labelled candidates are used. Candidates from three quarters of the texts train the trees.
    The rest are held out to calibrate the scores and select the minimum-cost threshold for each kind, where a false
    negative costs ``false_negative_cost`` times as much as a false positive.
    """
    spark = examples.sparkSession
    label_udf = make_arrow_udf(spark, _label_candidates, _CANDIDATES_TYPE)
    labelled = examples.select(
        xxhash64("text").alias("source"),
        label_udf(text_or_empty("text"), "spans").alias("found"),
    )
    candidates = labelled.select("source", posexplode("found")).select(
        "source", "pos", "col.*"
    )
    with scratch_folder(spark, "span-model") as scratch_dir:
        sample = bounded_sample(
            materialized(candidates, f"{scratch_dir}/all"), sample_rows, "source", "pos"
        ).toArrow()

    kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()
    holdout_mask = sample["source"].to_numpy() % 4 == 0
    if any(len(set(labels[mask])) < 2 for mask in (holdout_mask, ~holdout_mask)):
        raise ConfigurationError(
            "the examples need more candidates, both personal and harmless ones"
        )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    trees = fit_trees(features[~holdout_mask], labels[~holdout_mask])

    scores, kinds, labels = (
        log_odds(trees, features[holdout_mask]),
        kinds[holdout_mask],
        labels[holdout_mask],
    )
    slope, intercept = fit_platt_scaling(scores, labels)
    probabilities = sigmoid(slope * scores + intercept)
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in CANDIDATE_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _label_candidates(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            [
                (
                    span.kind,
                    extract_features(text, span),
                    _matches_ground_truth(span, true_spans or []),
                )
                for span in find_candidate_spans(text)
            ]
            for text, true_spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ],
        _CANDIDATES_TYPE,
    )


def _matches_ground_truth(span: Span, true_spans: list[dict[str, int]]) -> bool:
    """Check that the span covers a true span, allowing one trailing character. A partial match would leak PII."""
    return any(
        span.start == true_span["start"] and 0 <= span.end - true_span["end"] <= 1
        for true_span in true_spans
    )


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum under perfect calibration."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        error_cost = (
            false_negative_cost * (probabilities[labels] < threshold).sum()
            + (probabilities[~labels] >= threshold).sum()
        )
        return error_cost, abs(threshold - 1 / (1 + false_negative_cost))

    return float(min(_THRESHOLD_GRID, key=compute_cost))
