"""Vectorized word tokenization for a batch of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace and dictionary-encoded.

    For each word, ``rows`` holds the index of its text and ``codes`` its index in the ``spellings`` dictionary.
    For each text, ``counts`` holds its word count and ``openings`` the offset of its first word in the batch.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word]
        self.rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.openings = np.cumsum(self.counts) - self.counts
