"""BPE encoding and decoding of columns. Each batch is split into words, and merges run once per distinct word."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from blockweir.llm.bpe.merging import Merger
from blockweir.llm.bpe.vocabulary import Vocabulary
from blockweir.llm.bpe.words import character_classes, word_starts
from blockweir.llm.frames import text_or_empty
from blockweir.llm.workers import make_arrow_udf


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Encode each text into an array of token ids in ``ids_column``.

    No extra tokens, truncation or padding are applied, regardless of text or word length. Special tokens in
    the text map to their ids. Null and empty texts produce an empty array. When merge ranks tie, the leftmost
    pair merges first. Rows are encoded independently without a shuffle, so duplicates are kept and empty input
    gives empty output. Other columns pass through, including nulls, but an existing ``ids_column`` is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: encoder.value(texts), "array<int>"
    )
    return docs.withColumn(ids_column, encode_udf(text_or_empty(text_column)))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each array of token ids into ``text_column``, including special tokens.

    A null or empty array produces an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes
    become replacement characters. Rows and other columns are handled as in :func:`encode`.
    """
    return docs.withColumn(
        text_column, decoded(docs.sparkSession, col(ids_column), vocabulary)
    )


def decoded(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Return :func:`decode` as a column expression. It shares a Python worker with other UDFs in the projection."""
    decoder = spark.sparkContext.broadcast(Decoder(vocabulary))
    return make_arrow_udf(spark, lambda id_lists: decoder.value(id_lists), "string")(
        coalesce(ids, array())
    )


class Encoder:
    """Encodes a batch of texts into one list of token ids per text."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = Merger(vocabulary)
        self._classes = character_classes()
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._special_words = pa.array(special_tokens, pa.binary())
        self._special_ids = pa.array(
            [[vocabulary.special_ids[word]] for word in special_tokens],
            pa.list_(pa.int32()),
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, first_word_indices = self._split(texts)
        encoded_words = words.dictionary_encode()
        # Special token ids follow the merged words in the lookup table, so remap their indices to those entries.
        lookup_table = pa.concat_arrays(
            [self._merger.token_ids(encoded_words.dictionary), self._special_ids]
        )
        special_idx = (
            pc.index_in(encoded_words.dictionary, self._special_words)
            .fill_null(-1)
            .to_numpy()
        )
        lookup_idx = np.where(
            special_idx < 0, np.arange(len(special_idx)), len(special_idx) + special_idx
        )
        ids_per_word = lookup_table.take(lookup_idx[encoded_words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def _split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all words in the batch, in order, and the index of each text's first word."""
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        bounds = np.cumulative_sum(
            pc.binary_length(texts).to_numpy(), include_initial=True
        )
        special_spans = [
            m.span()
            for span in pairwise(bounds.tolist())
            for m in self._special.finditer(data, *span)
        ]
        is_word_start = word_starts(
            data, np.append(bounds, np.array(special_spans, int)), self._classes
        )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.BinaryArray.from_buffers(
            pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
        )
        return words, np.searchsorted(offsets, bounds)


class Decoder:
    """Decodes a batch of token id lists into one text per list."""

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {
            idx: token
            for ids in (vocabulary.ids, vocabulary.special_ids)
            for token, idx in ids.items()
        }
        self._unknown = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(idx, b"") for idx in range(self._unknown + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
