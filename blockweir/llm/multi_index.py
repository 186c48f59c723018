"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of the vector has its own codebook, and a pair of codewords defines a cell. A vector is assigned to its
nearest cell and probes additional cells in order of distance, up to a margin. The margin is calibrated so that,
for a target fraction of similar pairs, one vector probes the other's assigned cell.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

CELL_ROWS = 256

_ROWS_PER_CODEWORD = 8
_LLOYD_STEPS = 10
_CALIBRATION_PAIRS = 20_000
_EXACT_QUERIES = 1_000
_DISTANCES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe margin: the maximum extra squared distance of a probed cell over the nearest."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """Return the cells each vector probes, assigned cell first. Results are independent of the other vectors."""
        probed_cells = []
        for batch in _split_into_batches(vectors, len(self.codebooks[0])):
            for left, right in zip(*self._excess(batch)):
                sequence = multi_sequence(
                    self._nearest(left), self._nearest(right), self.margin
                )
                probed_cells.append(
                    [
                        left_code * len(right) + right_code
                        for left_code, right_code in sequence
                    ]
                )
        return probed_cells

    def margins_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum margin for each pair at which either vector probes the other's assigned cell."""
        margins = []
        for batch_pair in zip(
            *(
                _split_into_batches(side, len(self.codebooks[0]))
                for side in (left, right)
            )
        ):
            dist_a, dist_b = map(self._excess, batch_pair)
            margins.append(
                np.minimum(
                    _required_probe_margin(dist_a, dist_b),
                    _required_probe_margin(dist_b, dist_a),
                )
            )
        return np.concatenate(margins)

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to every codeword minus that to the nearest one."""
        halves = np.hsplit(vectors, [self.codebooks[0].shape[1]])
        distances = [
            _distances(_quantize(half), _quantize(codebook))
            for half, codebook in zip(halves, self.codebooks)
        ]
        return [dist - dist.min(axis=1, keepdims=True) for dist in distances]

    def _nearest(self, excess: np.ndarray) -> list[tuple[float, int]]:
        codewords = np.flatnonzero(excess <= self.margin)
        return sorted(zip(excess[codewords].tolist(), codewords.tolist()))


def multi_sequence(
    left: list[tuple[float, int]], right: list[tuple[float, int]], limit: float
) -> Iterator[tuple[int, int]]:
    """Yield codeword pairs from two sorted (distance, codeword) lists by ascending total distance, up to ``limit``."""
    heap = [(left[0][0] + right[0][0], 0, 0)]
    while heap and heap[0][0] <= limit:
        _, row, column = heapq.heappop(heap)
        yield left[row][1], right[column][1]
        if column + 1 < len(right):
            heapq.heappush(heap, (left[row][0] + right[column + 1][0], row, column + 1))
        if column == 0 and row + 1 < len(left):
            heapq.heappush(heap, (left[row + 1][0] + right[0][0], row + 1, 0))


def fit_multi_index(
    sample: np.ndarray, row_count: int, min_cosine: float, target_recall: float
) -> MultiIndex:
    """Fit an index for ``row_count`` unit vectors from a representative, non-empty ``sample``.

    The margin must reach ``target_recall`` on two sets of pairs: held-out vectors paired with a copy rotated to
    a similarity of ``min_cosine``, and ground-truth pairs found by an exact search of the sample.
    """
    rng = np.random.default_rng(0)
    num_codewords = max(
        1,
        min(
            math.ceil(math.sqrt(row_count / CELL_ROWS)),
            len(sample) // _ROWS_PER_CODEWORD,
        ),
    )
    match_radius = math.sqrt(2 - 2 * min_cosine)
    # Codebooks overfit their training vectors, so calibrate the margin on a held-out set.
    train = sample[len(sample) // 4 :]
    held_out = sample[: max(1, len(sample) // 4)]
    halves = np.hsplit(train, [sample.shape[1] // 2])
    index = MultiIndex(
        tuple(
            _fit_codebook(half, num_codewords, match_radius / 2, rng) for half in halves
        ),
        margin=0.0,
    )

    queries = held_out[rng.integers(len(held_out), size=_CALIBRATION_PAIRS)]
    pair_sets = [
        (queries, _rotate_randomly(queries, min_cosine, rng)),
        _farthest_true_pairs(sample, min_cosine),
    ]
    margins = [
        index.margins_needed(left, right) for left, right in pair_sets if len(left)
    ]
    return replace(
        index,
        margin=max(
            float(np.quantile(values, target_recall, method="higher"))
            for values in margins
        ),
    )


def _fit_codebook(
    points: np.ndarray, k: int, min_distance: float, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids and drop those within ``min_distance`` of an earlier one.

    Centroids that close together would only split a cluster of duplicates.
    """
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points, k)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    codebook = centroids[:1]
    for centroid in centroids[1:]:
        if np.linalg.norm(codebook - centroid, axis=1).min() > min_distance:
            codebook = np.vstack([codebook, centroid])
    return codebook


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _farthest_true_pairs(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample vectors with their farthest match that meets ``min_cosine``, excluding self-matches."""
    queries = np.arange(min(len(sample), _EXACT_QUERIES))
    cosines = (
        sample[batch] @ sample.T for batch in _split_into_batches(queries, len(sample))
    )
    farthest = np.concatenate(
        [
            np.where(sims >= min_cosine - 1e-9, sims, np.inf).argmin(axis=1)
            for sims in cosines
        ]
    )
    return sample[queries[farthest != queries]], sample[farthest[farthest != queries]]


def _required_probe_margin(
    query_excess: list[np.ndarray], target_excess: list[np.ndarray]
) -> np.ndarray:
    return sum(
        query[np.arange(len(query)), target.argmin(axis=1)]
        for query, target in zip(query_excess, target_excess)
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _quantize(points: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so dot products are exact, regardless of summation order or platform."""
    return np.rint(points * 2**20) / 2**20


def _split_into_batches(rows: np.ndarray, distances_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        rows, 1 + len(rows) * distances_per_row // _DISTANCES_PER_STEP
    )
