"""Suffix array and longest common prefix (LCP) array construction for suffixes with a repeated prefix."""

import numpy as np


def repeated_suffixes(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays, restricted to suffixes that share a ``min_length`` prefix with another.

    ``symbols`` must be integers in [0, 2^31) and end with a unique sentinel. The LCP array holds the length of each
    suffix's common prefix with its predecessor, or 0 if that is less than ``min_length``. Suffixes are sorted by
    prefix doubling, and each round processes only those that are still tied (Larsson and Sadakane, 2007).
    """
    ranks = np.zeros(len(symbols), np.int64)
    tied = _refine_ranks(ranks, np.arange(len(symbols)), symbols)
    prefix_length = 1
    while prefix_length < min_length:
        step = min(prefix_length, min_length - prefix_length)
        tied = _refine_ranks(ranks, tied, ranks[tied + step])
        prefix_length = prefix_length + step
    repeated = tied
    lcp_indices = 1 + np.flatnonzero(np.diff(ranks[tied]) == 0)
    while len(tied):
        tied = _refine_ranks(ranks, tied, ranks[tied + prefix_length])
        prefix_length = 2 * prefix_length
    suffix_array = repeated[np.argsort(ranks[repeated])]
    return suffix_array, _compute_lcp_array(
        symbols.tolist(), suffix_array, lcp_indices, min_length
    )


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Split each group of equal ``ranks`` by ``keys`` in place, and return the suffixes still tied, in rank order.

    A rank is the number of suffixes known to be smaller, so splitting one group does not affect the others.
    """
    sort_keys = ranks[tied] << 31 | keys
    order = np.argsort(sort_keys)
    tied, sort_keys = tied[order], sort_keys[order]
    is_group_start = np.diff(sort_keys, prepend=-1) != 0
    old_ranks = sort_keys >> 31
    ranks[tied] = (
        old_ranks
        + _last_marked_indices(is_group_start)
        - _last_marked_indices(np.diff(old_ranks, prepend=-1) != 0)
    )
    return tied[~is_group_start | (np.diff(sort_keys, append=-1) == 0)]


def _last_marked_indices(mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(mask * np.arange(len(mask)))


def _compute_lcp_array(
    symbols: list[int], suffix_array: np.ndarray, indices: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute the LCP array entries at ``indices``, leaving the rest as 0.

    In text order, the LCP decreases by at most one from each suffix to the next (Kasai et al., 2001).
    """
    indices = indices[np.argsort(suffix_array[indices])]
    lengths, end = [], 0
    for start, offset in zip(
        suffix_array[indices].tolist(),
        (suffix_array[indices - 1] - suffix_array[indices]).tolist(),
    ):
        end = max(end, start + min_length)
        while symbols[end] == symbols[end + offset]:
            end += 1
        lengths.append(end - start)
    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[indices] = lengths
    return lcp
