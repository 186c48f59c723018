"""Document scoring with a fitted toxicity model."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockweir.functions.basics import unique_column_name
from blockweir.llm.batch_words import TokenizedBatch
from blockweir.llm.calibration import sigmoid
from blockweir.llm.frames import text_or_empty
from blockweir.llm.toxicity.lexicon import Lexicon
from blockweir.llm.toxicity.segments import ChanceModel, Segment
from blockweir.llm.workers import make_arrow_udf

MAX_P_VALUE = 0.01

_WORD = re.compile(r"\S+", re.ASCII)
_PASSAGE_SCHEMA = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_SCHEMA = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_SCHEMA)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model for non-toxic text, and Platt scaling parameters that map raw scores to log odds."""

    lexicon: Lexicon
    chance: ChanceModel
    slope: float
    intercept: float


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    max_p_value: float = MAX_P_VALUE,
) -> DataFrame:
    """Add each text's toxicity probability (``score``) and statistically significant ``passages`` to ``docs``.

    Each passage has ``start`` and exclusive ``end`` offsets in code points, ``log_odds``, and a ``p_value`` of at
    most ``max_p_value``. The p-value is the probability that a non-toxic text of the same length contains a passage
    scoring at least as high. Weaker passages also contribute to the score. Ties between segments go to the shorter
    one. Only the text column is used.

    Null and empty texts get no passages and the baseline score. Long texts are not truncated. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input returns no rows. Other columns
    pass through unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    prediction_column = unique_column_name("_verdict", docs)
    score_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_score_batch, model=model, max_p_value=max_p_value),
        _PREDICTION_SCHEMA,
    )
    scored = docs.withColumn(prediction_column, score_udf(text_or_empty(text_column)))
    return scored.withColumns(
        {name: col(prediction_column)[name] for name in _PREDICTION_SCHEMA.names}
    ).drop(prediction_column)


def compute_raw_scores(
    chance: ChanceModel, score_lists: list[list[float]], word_counts: list[int]
) -> np.ndarray:
    """Combine each text's segment scores into one raw score, the input to probability calibration."""
    return np.log1p(
        [
            chance.joint_surprise(scores, count)
            for scores, count in zip(score_lists, word_counts)
        ]
    )


def _score_batch(texts: pa.Array, model: ToxicityModel, max_p_value: float) -> pa.Array:
    words = TokenizedBatch(texts)
    segments_by_row = model.lexicon.segments(words)
    word_counts = words.counts.tolist()
    raw_scores = compute_raw_scores(
        model.chance,
        [[segment.score for segment in segments] for segments in segments_by_row],
        word_counts,
    )
    passages = []
    for text, segments, word_count in zip(texts, segments_by_row, word_counts):
        segment_p_values = (
            (segment, model.chance.p_value(segment.score, word_count))
            for segment in segments
        )
        significant = [
            (segment, p_value)
            for segment, p_value in segment_p_values
            if p_value <= max_p_value
        ]
        passages.append(
            _to_character_spans(text.as_py(), significant) if significant else []
        )
    return pa.array(
        zip(sigmoid(model.slope * raw_scores + model.intercept), passages),
        _PREDICTION_SCHEMA,
    )


def _to_character_spans(
    text: str, segment_p_values: list[tuple[Segment, float]]
) -> list[tuple[int, int, float, float]]:
    spans = [word.span() for word in _WORD.finditer(text)]
    return [
        (spans[first][0], spans[last][1], score, p_value)
        for (first, last, score), p_value in segment_p_values
    ]
