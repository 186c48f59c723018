"""Vectorized BPE merging of word bytes into tokens, using contiguous rank arrays.

Each word is stored as a row of token ids and a parallel row with the merge rank of each token and its
successor. Each step scans for the lowest rank, merges that pair and recomputes the two adjacent ranks,
until no merge applies.

Words with the same token count are processed together as rows of one matrix. Each step shortens them by one
token, after which they are batched with the words whose initial length equals the new width.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from blockweir.llm.bpe.vocabulary import Vocabulary

# Scanning takes quadratic time, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 128

# Sentinel for a failed lookup: -1 cast to uint32, which is greater than any valid rank.
_NO_MERGE = 2**32 - 1


class Merger:
    """Applies a vocabulary's BPE merge rules. On equal ranks, the leftmost pair merges first."""

    def __init__(
        self, vocabulary: Vocabulary, short_word_bytes: int = SHORT_WORD_BYTES
    ):
        left, right, self._merged_ids = vocabulary.merges.T
        self._pairs = pd.Index(_pair_keys(left, right))
        self._byte_ids = np.array(
            [vocabulary.ids[bytes([byte])] for byte in range(256)], np.int32
        )
        self._short_word_bytes = short_word_bytes

    def token_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        lengths = pc.binary_length(words).to_numpy()
        results = self._merge_short_words(words, lengths)
        for row in np.flatnonzero(lengths > self._short_word_bytes):
            results.append(
                ([row], np.array([self._merge_long_word(words[row].as_py())], np.int32))
            )
        rows = np.concatenate([batch_rows for batch_rows, _ in results])
        counts = np.concatenate([np.full(*tokens.shape) for _, tokens in results])
        offsets = np.cumulative_sum(counts, dtype=np.int32, include_initial=True)
        order = np.empty_like(rows)
        order[rows] = np.arange(len(rows))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([tokens.ravel() for _, tokens in results])
        ).take(order)

    def _merge_short_words(
        self, words: pa.BinaryArray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge the short words and return their (row indices, token ids), grouped by final token count."""
        max_len = lengths[lengths <= self._short_word_bytes].max(initial=1)
        rows, tokens, ranks = (
            np.empty(0, int),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len), np.uint32),
        )
        results = []
        for width in range(max_len, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_batch = (new_rows, *self._single_bytes(words.take(new_rows), width))
            rows, tokens, ranks = map(
                np.concatenate, zip((rows, tokens, ranks), new_batch)
            )

            min_pos = ranks.argmin(axis=1)
            can_merge = (
                ranks.ravel()[np.arange(len(min_pos)) * width + min_pos] != _NO_MERGE
            )
            results.append((rows[~can_merge], tokens.compress(~can_merge, axis=0)))
            rows, tokens, ranks, min_pos = (
                arr.compress(can_merge, axis=0)
                for arr in (rows, tokens, ranks, min_pos)
            )
            tokens, ranks = self._merge_at(tokens, ranks, min_pos)
        return results

    def _single_bytes(
        self, words: pa.BinaryArray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial token ids and ranks for words of ``width`` bytes. The last token starts no pair."""
        data = words.cast(pa.binary(width)).buffers()[1]
        byte_values = (
            np.frombuffer(data, np.uint8, len(words) * width)
            .reshape(-1, width)
            .astype(int)
        )
        ranks = np.full(byte_values.shape, _NO_MERGE, np.uint32)
        ranks[:, :-1] = self._byte_pair_ranks[
            byte_values[:, :-1] * 256 + byte_values[:, 1:]
        ]
        return self._byte_ids[byte_values], ranks

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair starting at ``positions`` in each row and recompute the adjacent ranks."""
        num_rows, width = len(tokens), tokens.shape[1] - 1
        flat_pos = np.arange(num_rows) * width + positions
        keep_mask = np.ones(tokens.size, bool)
        keep_mask[flat_pos + np.arange(num_rows) + 1] = False
        tokens = tokens.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        tokens[flat_pos] = self._merged_ids[ranks[flat_pos]]
        ranks[flat_pos] = _NO_MERGE
        stale_pos = np.concatenate(
            [flat_pos[positions > 0] - 1, flat_pos[positions < width - 1]]
        )
        ranks[stale_pos] = self._ranks(tokens[stale_pos], tokens[stale_pos + 1])
        return tokens.reshape(num_rows, width), ranks.reshape(num_rows, width)

    def _merge_long_word(self, word: bytes) -> list[int]:
        """Merge one word using a linked list of tokens and a heap of ranks. The result matches the scan's."""
        tokens: list[int | None] = [
            *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(),
            None,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))

        def get_rank(pos: int) -> int | None:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return None
            return self._rank_by_key.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged_ids[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right)).astype(np.uint32)

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(self._byte_ids.repeat(256), np.tile(self._byte_ids, 256))

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._pairs.tolist())}


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
