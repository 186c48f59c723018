"""Toxicity model training from document-level labels."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    desc,
    get,
    greatest,
    lit,
    log,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

from blockweir.errors import ConfigurationError
from blockweir.llm.batch_words import TokenizedBatch
from blockweir.llm.calibration import fit_platt_scaling
from blockweir.llm.frames import bounded_sample, let, text_or_empty
from blockweir.llm.toxicity.lexicon import Lexicon, extract_terms
from blockweir.llm.toxicity.scoring import ToxicityModel, compute_raw_scores
from blockweir.llm.toxicity.segments import ChanceModel
from blockweir.llm.workers import make_arrow_udf, map_batches
from blockweir.sources.scratch import materialized, scratch_folder

SAMPLE_ROWS = 50_000
MAX_TERMS = 100_000
PRIOR_COUNT = 30.0
MIN_LOG_ODDS = 1.0
WORD_COST = 0.1

_FOLDS = range(5)
_SHINGLE_WORDS = 5
# Term counts are tracked separately for each class and fold.
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in _FOLDS for label in ("harmless", "toxic")
]
_SCAN_RESULT_SCHEMA = pa.struct({"words": pa.int64(), "scores": pa.list_(pa.float64())})


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
    prior_count: float = PRIOR_COUNT,
    word_cost: float = WORD_COST,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_rows`` labelled documents, with label 1 as the positive class.

    Each term gets ``prior_count`` pseudocounts, split between the two classes in proportion to their sizes. This
    Dirichlet prior shrinks the log odds of rare terms toward 0. The lexicon keeps the top ``max_terms`` terms with
    log odds above ``MIN_LOG_ODDS``. Every other word incurs a ``word_cost`` penalty, so a higher cost produces
    shorter passages. The null model and probability calibration are fitted on out-of-fold scores.

    Exact duplicates and most near-duplicates count once, and texts are not truncated. Null labels, null ids and ids
    missing from either input are dropped. Conflicting labels for the same id are each counted. Without training
    data, the model scores every text 0.5.
    """
    if prior_count <= 0 or word_cost <= 0:
        raise ConfigurationError("prior_count and word_cost must be above 0")
    spark = docs.sparkSession
    binary_labels = labels.select(
        col(id_column).alias("id"),
        (col(label_column).cast("int") == 1).alias("is_toxic"),
    )
    sample = bounded_sample(
        binary_labels.dropna().distinct(), sample_rows, "id", "is_toxic"
    )
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).join(broadcast(sample), "id")
    with scratch_folder(spark, "toxicity") as folder:
        examples = materialized(_deduplicate_by_minhash(texts), f"{folder}/examples")
        term_counts = materialized(_aggregate_term_counts(examples), f"{folder}/counts")
        lexicon, *fold_lexicons = _build_lexicons(
            term_counts, max_terms, prior_count, word_cost
        )
        scan_udf = make_arrow_udf(
            spark, partial(_scan_held_out, lexicons=fold_lexicons), _SCAN_RESULT_SCHEMA
        )
        scanned = examples.select(
            "family", "is_toxic", scan_udf("text", "fold").alias("found")
        )
        scanned = materialized(
            scanned.select("family", "is_toxic", "found.*"), f"{folder}/scanned"
        )
        chance = _fit_chance_model(scanned.filter(~col("is_toxic")))
        raw_score_udf = make_arrow_udf(
            spark, partial(_compute_raw_scores_batch, chance=chance), "double"
        )
        scored = scanned.select(
            "family", "is_toxic", raw_score_udf("scores", "words").alias("evidence")
        )
        scored = scored.orderBy("family", "is_toxic").limit(sample_rows).toArrow()
    return ToxicityModel(
        lexicon,
        chance,
        *fit_platt_scaling(
            scored["evidence"].to_numpy(), scored["is_toxic"].to_numpy()
        ),
    )


def _deduplicate_by_minhash(texts: DataFrame) -> DataFrame:
    """Keep one text per MinHash value and label, and assign it to a fold.

    Near-duplicates usually share their minimum shingle hash. Keeping them would make all their words look toxic.
    """

    def min_shingle_hash(words: Column) -> Column:
        def hash_shingle(_: Column, index: Column) -> Column:
            return xxhash64(
                *(get(words, index + offset) for offset in range(_SHINGLE_WORDS))
            )

        starts = F.slice(words, 1, greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return array_min(transform(starts, hash_shingle))

    text = text_or_empty("text")
    duplicate_groups = texts.withColumn(
        "family", let(split(text, r"\s+"), min_shingle_hash)
    ).groupBy("family", "is_toxic")
    return duplicate_groups.agg(F.min(text).alias("text")).withColumn(
        "fold", pmod("family", len(_FOLDS))
    )


def _aggregate_term_counts(examples: DataFrame) -> DataFrame:
    schema = pa.struct(
        {"term": pa.string()} | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    )
    partial_counts = map_batches(
        examples.select("text", "fold", "is_toxic"), _count_terms, schema
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by fold and class. Each text adds ``1 + floor(log2(tf))`` to limit the effect of repeated words."""
    for batch in batches:
        words = TokenizedBatch(batch["text"])
        word_indices, terms = extract_terms(words.spellings)
        terms = terms.dictionary_encode()
        offsets = np.searchsorted(word_indices, np.arange(len(words.spellings) + 1))
        term_ids = pa.ListArray.from_arrays(offsets, terms.indices).take(words.codes)
        doc_term_keys = (
            words.rows[pc.list_parent_indices(term_ids).to_numpy()] << 32
            | term_ids.flatten().to_numpy()
        )
        doc_term_keys, term_freqs = np.unique(doc_term_keys, return_counts=True)
        columns = 2 * batch["fold"].to_numpy() + batch["is_toxic"].to_numpy(
            zero_copy_only=False
        )
        counts = np.zeros((len(_COUNT_COLUMNS), len(terms.dictionary)), np.int64)
        np.add.at(
            counts,
            (columns[doc_term_keys >> 32], doc_term_keys % 2**32),
            1 + np.log2(term_freqs).astype(np.int64),
        )
        yield pa.record_batch(
            [terms.dictionary, *counts], names=["term", *_COUNT_COLUMNS]
        )


def _build_lexicons(
    term_counts: DataFrame, max_terms: int, prior_count: float, word_cost: float
) -> list[Lexicon]:
    """Return the lexicon trained on all folds, followed by one lexicon per held-out fold."""
    totals = (
        term_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna(0)
        .first()
    )

    def log_odds(folds: Sequence[int]) -> Column:
        class_sizes = {
            label: 1 + sum(totals[f"{label}_{fold}"] for fold in folds)
            for label in ("toxic", "harmless")
        }

        def log_rate(label: str) -> Column:
            count = sum(col(f"{label}_{fold}") for fold in folds)
            return log(
                (count + prior_count * class_sizes[label] / sum(class_sizes.values()))
                / class_sizes[label]
            )

        return log_rate("toxic") - log_rate("harmless")

    train_folds = {"all": _FOLDS} | {
        f"without_{held_out}": [fold for fold in _FOLDS if fold != held_out]
        for held_out in _FOLDS
    }
    term_scores = term_counts.select(
        "term", *(log_odds(folds).alias(name) for name, folds in train_folds.items())
    )
    term_scores = (
        term_scores.filter(greatest(*train_folds) > MIN_LOG_ODDS)
        .orderBy(desc("all"), "term")
        .limit(max_terms)
    )
    table = term_scores.toArrow()
    selected = {
        name: table.filter(pc.field(name) > MIN_LOG_ODDS) for name in train_folds
    }
    return [
        Lexicon(terms["term"].combine_chunks(), terms[name].to_numpy(), word_cost)
        for name, terms in selected.items()
    ]


def _scan_held_out(
    texts: pa.Array, folds: pa.Array, lexicons: list[Lexicon]
) -> pa.Array:
    results = [None] * len(texts)
    for fold, lexicon in enumerate(lexicons):
        rows = np.flatnonzero(folds.to_numpy() == fold)
        words = TokenizedBatch(texts.take(rows))
        for row, word_count, segments in zip(
            rows, words.counts, lexicon.segments(words)
        ):
            results[row] = word_count, [segment.score for segment in segments]
    return pa.array(results, _SCAN_RESULT_SCHEMA)


def _fit_chance_model(non_toxic: DataFrame) -> ChanceModel:
    """Fit a peaks-over-threshold null model, treating each segment as a peak above ``MIN_LOG_ODDS``.

    Add-one smoothing handles the case where no segments were observed.
    """
    excess = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    ).cast("decimal(30, 3)")
    word_count, peaks, excess = non_toxic.agg(
        F.sum("words"), F.sum(size("scores")), F.sum(excess)
    ).first()
    word_count, peaks, excess = (
        1 + float(value or 0) for value in (word_count, peaks, excess)
    )
    return ChanceModel(
        decay=peaks / excess,
        log_density=math.log(peaks / word_count) + peaks / excess * MIN_LOG_ODDS,
    )


def _compute_raw_scores_batch(
    score_lists: pa.Array, word_counts: pa.Array, chance: ChanceModel
) -> pa.Array:
    return pa.array(
        compute_raw_scores(chance, score_lists.to_pylist(), word_counts.to_pylist())
    )
