"""Maximal scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last`` and its total score."""

    first: int
    last: int
    score: float


@dataclass(frozen=True)
class ChanceModel:
    """Null model for segment scores in non-toxic text.

    In ``n`` words, the number of segments scoring at least ``s`` is Poisson with mean
    ``n * exp(log_density - decay * s)``, so the maximum score follows an extreme value distribution
    (Karlin and Altschul, 1990).
    """

    decay: float
    log_density: float

    def surprise(self, score: float, word_count: int) -> float:
        """Return the negative log of the expected number of segments reaching ``score`` under the null model."""
        return self.decay * score - self.log_density - math.log(word_count)

    def p_value(self, score: float, word_count: int) -> float:
        """Return the probability that a non-toxic text of this length has a segment scoring at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, word_count)))

    def joint_surprise(self, scores: Iterable[float], word_count: int) -> float:
        """Return the negative log joint p-value of the top k segments, maximized over k. Always non-negative.

        Uses the tail probability of the sum statistic of Karlin and Altschul (1993). The probability is doubled
        for each additional segment to correct for testing multiple values of k.
        """
        best = total = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.surprise(score, word_count)
            if count == 1:
                best = (
                    total if total > 30 else -math.log(self.p_value(score, word_count))
                )
            elif total > count - 1:
                correction = (
                    math.lgamma(count + 1)
                    + math.lgamma(count)
                    - (count - 1) * math.log(2 * total)
                )
                best = max(best, total + correction)
        return best


def maximal_segments(
    positive_items: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time, ordered by position (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those on either side of it. ``positive_items`` holds
    the index of each item with a positive score and the cumulative sums before and after it.
    """
    # Each candidate holds its bounds, the cumulative sums at those bounds, and the index of the nearest earlier
    # candidate with a lower starting sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in positive_items:
        first, prev_idx = last, len(candidates) - 1
        while prev_idx >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, back_pointer = candidates[
                prev_idx
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((first, last, start_sum, end_sum, prev_idx))
    return [
        Segment(first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in candidates
    ]
