"""Extract and hash the word ranges that ``repeats`` compares, vectorised over each batch of documents."""

import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest, xxh3_128_digest

SEPARATORS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}

# Word range states: UNIT and STRETCH have yet to be compared with other ranges of the same digest,
# LATER duplicates an earlier range, and TO_SPLIT must be split into windows.
UNIT, STRETCH, LATER, TO_SPLIT = range(4)

_KEY_AND_DIGEST_FIELDS = dict.fromkeys(["id", "text_hash", "high", "low"], pa.int64())
RANGE_SCHEMA = pa.struct(
    _KEY_AND_DIGEST_FIELDS | dict.fromkeys(["first", "words", "state"], pa.int32())
)

# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def units_and_stretches(
    batches: Iterable[pa.RecordBatch], unit: str, window: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield ``RANGE_SCHEMA`` rows for each document's ``key`` and ``text``.

    A stretch is a run of windows that share a minimizer. Its ``high`` field holds that minimizer's digest.
    """
    for batch in batches:
        tokens = _TokenizedBatch(batch)
        starts, stops = tokens.units(unit)
        yield tokens.settled(
            starts,
            stops,
            tokens.digests(starts, stops, xxh3_128_digest).reshape(-1, 2).T,
            UNIT,
        )
        if window:
            minimizer_words = math.ceil(window / 3)
            starts, stops, minimizer_starts = tokens.stretches(window, minimizer_words)
            digest_halves = [
                tokens.digests(*bounds, xxh3_64_digest)
                for bounds in (
                    (minimizer_starts, minimizer_starts + minimizer_words),
                    (starts, stops),
                )
            ]
            yield tokens.settled(starts, stops, np.array(digest_halves), STRETCH)


def split_into_windows(
    batches: Iterable[pa.RecordBatch], window: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the known duplicates in each document's ``ranges``, and split the remaining ranges into sliding windows."""
    for batch in batches:
        tokens = _TokenizedBatch(batch)
        ranges = batch["ranges"].take(tokens.rows)
        starts, lengths, states = (
            field.to_numpy() for field in ranges.flatten().flatten()
        )
        starts = starts + tokens.openings[pc.list_parent_indices(ranges).to_numpy()]
        is_duplicate = states == LATER
        yield tokens.later(starts[is_duplicate], (starts + lengths)[is_duplicate])
        if not is_duplicate.all():
            n_windows = lengths[~is_duplicate] - window + 1
            starts = np.repeat(
                starts[~is_duplicate] - np.cumsum(n_windows) + n_windows, n_windows
            ) + np.arange(n_windows.sum())
            digests = (
                tokens.digests(starts, starts + window, xxh3_128_digest)
                .reshape(-1, 2)
                .T
            )
            yield tokens.settled(starts, starts + window, digests, UNIT)


def find_word_boundaries(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in an array of bytes or code points, splitting on ASCII whitespace."""
    is_whitespace = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
    return boundaries[::2], boundaries[1::2]


class _TokenizedBatch:
    """The normalised words of a batch, indexed consecutively across its distinct documents in key order.

    ``rows`` holds each distinct document's row index in the batch, and ``openings`` the index of its first word.
    """

    def __init__(self, batch: pa.RecordBatch):
        keys = np.column_stack([field.to_numpy() for field in batch["key"].flatten()])
        self._keys, self.rows = np.unique(keys, axis=0, return_index=True)
        texts = batch["text"].take(self.rows).to_pylist()
        texts = [
            unicodedata.normalize("NFC", text.casefold()).encode() + b"\n\n"
            for text in texts
        ]
        self._text = b"".join(texts)
        codes = np.frombuffer(self._text, np.uint8).copy()
        self._starts, ends = find_word_boundaries(codes)
        self.openings = np.searchsorted(self._starts, np.cumsum([0, *map(len, texts)]))
        # Collapse the whitespace after each word into one delimiter byte that never occurs in UTF-8.
        codes[ends] = 0xFF
        self._spaced = codes.tobytes().translate(None, b" \t\n\v\f\r")
        self._offsets = np.cumulative_sum(ends - self._starts + 1, include_initial=True)

    def units(self, unit: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive stop word indices of each line or paragraph."""
        separator_offsets = [
            0,
            *(match.start() for match in SEPARATORS[unit].finditer(self._text)),
        ]
        boundaries = np.unique(np.searchsorted(self._starts, separator_offsets))
        return boundaries[:-1], boundaries[1:]

    def stretches(
        self, window: int, minimizer_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and minimizer start of each run of windows that share a minimizer.

        Ties between minimizer candidates go to the leftmost one.
        """
        prefix_sums = np.cumulative_sum(
            self._rough_hashes(), dtype=np.uint32, include_initial=True
        )
        hashes = prefix_sums[minimizer_words:] - prefix_sums[:-minimizer_words]
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        # Sliding-window minimum: each step at most doubles the number of candidates that an entry covers.
        n_covered = 1
        n_candidates = window - minimizer_words + 1
        while step := min(n_covered, n_candidates - n_covered):
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        document_ends = np.repeat(self.openings[1:], np.diff(self.openings))
        window_starts = np.flatnonzero(
            np.arange(len(document_ends)) + window <= document_ends
        )
        minimizer_starts = minima[window_starts] & (2**31 - 1)
        is_run_start = np.diff(minimizer_starts, prepend=-1) != 0
        is_run_end = np.diff(minimizer_starts, append=-1) != 0
        return (
            window_starts[is_run_start],
            window_starts[is_run_end] + window,
            minimizer_starts[is_run_start],
        )

    def digests(
        self, starts: np.ndarray, stops: np.ndarray, hash_fn: Callable[[bytes], bytes]
    ) -> np.ndarray:
        """Hash each word range and return the concatenated digests as 64-bit integers."""
        byte_ranges = zip(self._offsets[starts].tolist(), self._offsets[stops].tolist())
        return np.frombuffer(
            b"".join([hash_fn(self._spaced[start:end]) for start, end in byte_ranges]),
            np.int64,
        )

    def settled(
        self, starts: np.ndarray, stops: np.ndarray, digests: np.ndarray, state: int
    ) -> pa.RecordBatch:
        """Convert ranges to rows, resolving the states that can be determined within this batch."""
        order = np.lexsort((starts, digests[1], digests[0]))
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[1:] = (np.diff(digests[:, order]) == 0).all(axis=0)
        unique_indices = order[~is_duplicate]
        duplicate_indices = order[is_duplicate]
        states = np.full(len(unique_indices), state)
        minimizer_hashes = digests[0, unique_indices]
        if state == STRETCH:
            # Two stretches per minimizer are enough for the cross-batch comparison to detect that they differ.
            states[2:][minimizer_hashes[2:] == minimizer_hashes[:-2]] = TO_SPLIT
        unique_ranges = self._table(
            starts[unique_indices],
            stops[unique_indices],
            digests[:, unique_indices],
            states,
        )
        return pa.concat_batches(
            [
                unique_ranges,
                self.later(starts[duplicate_indices], stops[duplicate_indices]),
            ]
        )

    def later(self, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
        """Convert duplicate ranges to ``LATER`` rows, merging any that overlap."""
        starts, stops = np.sort(starts), np.sort(stops)
        gaps = np.flatnonzero(starts[1:] >= stops[:-1])
        starts = np.append(starts[:1], starts[gaps + 1])
        stops = np.append(stops[gaps], stops[-1:])
        return self._table(
            starts,
            stops,
            np.zeros((2, len(starts)), np.int64),
            np.full(len(starts), LATER),
        )

    def _table(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        digests: np.ndarray,
        states: np.ndarray,
    ) -> pa.RecordBatch:
        doc_indices = np.searchsorted(self.openings, starts, side="right") - 1
        range_columns = np.array(
            [starts - self.openings[doc_indices], stops - starts, states], np.int32
        )
        # Keep each document's rows contiguous so that the key columns compress well.
        return pa.record_batch(
            [*self._keys[doc_indices].T, *digests, *range_columns],
            names=RANGE_SCHEMA.names,
        ).take(np.argsort(starts))

    def _rough_hashes(self) -> np.ndarray:
        """Hash each word's length and first eight bytes. Only used to select minimizers, so collisions are harmless."""
        uint64_view = np.ndarray(
            len(self._spaced), "<u8", self._spaced + bytes(8), strides=(1,)
        )
        lengths = np.diff(self._offsets).astype(np.uint64)
        mixed = (
            uint64_view[self._offsets[:-1]] << 8 * (8 - np.minimum(lengths, 8))
        ).byteswap() * _HASH_MULTIPLIER + lengths
        return ((mixed ^ mixed >> 32) * _HASH_MULTIPLIER >> 32).astype(np.uint32)
