"""Term extraction and lexicon-based text scoring."""

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockweir.llm.batch_words import TokenizedBatch
from blockweir.llm.toxicity.segments import Segment, maximal_segments

STEM_LETTERS = 5

# Sum log odds as fixed-point integers (thousandths) so that a text's score does not depend on its batch.
_LOG_ODDS_SCALE = 1000


def extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and extracted terms, sorted by word index.

    A term is a lowercase alphanumeric token or its stem, a prefix followed by ``*``. Stemming lets the inflected
    forms of a word share statistics.
    """
    parts = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    word_indices = pc.list_parent_indices(parts).to_numpy()
    tokens = parts.flatten()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, STEM_LETTERS), "*", ""
    )
    lengths = pc.utf8_length(tokens).to_numpy()
    word_indices = np.concatenate(
        [word_indices[lengths > 0], word_indices[lengths >= STEM_LETTERS]]
    )
    terms = pa.concat_arrays(
        [tokens.filter(lengths > 0), stems.filter(lengths >= STEM_LETTERS)]
    )
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], terms.take(order)


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and their log odds. A word scores the maximum over its terms, or ``-word_cost`` if none match."""

    terms: pa.Array
    log_odds: np.ndarray
    word_cost: float

    def segments(self, words: TokenizedBatch) -> list[list[Segment]]:
        """Return the maximal scoring segments of each text, with word offsets relative to that text."""
        scores = self._scores(words.spellings)[words.codes]
        totals = np.cumsum(scores)
        positive_idx = np.flatnonzero(scores > 0)
        rows = words.rows[positive_idx]
        columns = (
            rows,
            positive_idx - words.openings[rows],
            totals[positive_idx] - scores[positive_idx],
            totals[positive_idx],
        )
        segments_by_row: list[list[Segment]] = [[] for _ in words.counts]
        for row, row_items in groupby(
            zip(*(column.tolist() for column in columns)), itemgetter(0)
        ):
            segments = maximal_segments(item[1:] for item in row_items)
            segments_by_row[row] = [
                Segment(first, last, score / _LOG_ODDS_SCALE)
                for first, last, score in segments
            ]
        return segments_by_row

    def _scores(self, vocabulary: pa.Array) -> np.ndarray:
        word_indices, terms = extract_terms(vocabulary)
        term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        scores = np.full(len(vocabulary), -float(self.word_cost))
        np.maximum.at(
            scores,
            word_indices[term_indices >= 0],
            self.log_odds[term_indices[term_indices >= 0]],
        )
        return np.rint(scores * _LOG_ODDS_SCALE).astype(np.int64)
