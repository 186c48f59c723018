"""Ordered threshold rules, learned by sequential covering and applied as one conditional expression.

Each rule is grown on two thirds of the examples and pruned on the other third. The examples it covers
are then removed from the training set (Cohen, "Fast Effective Rule Induction", 1995).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)

# Z-score for the one-sided 95% confidence bound on a rule's precision.
_CONFIDENCE_Z_SCORE = 1.645


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row when all of them hold."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first matching rule, or accepted if none matches."""

    rules: tuple[Rule, ...] = ()

    def rejection(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` expression giving the first matching rule's text, or null if none matches."""
        if not self.rules:
            return lit(None).cast("string")
        first_rule, *other_rules = self.rules
        case_expr = when(first_rule.covers(features), str(first_rule))
        for rule in other_rules:
            case_expr = case_expr.when(rule.covers(features), str(rule))
        return case_expr


def learn_decision_list(
    features: Mapping[str, Sequence[float]], rejected: Sequence[bool]
) -> DecisionList:
    """Learn rules for the ``rejected`` (positive) examples while each new rule's precision lower bound exceeds 0.5.

    The examples must be in random order. The list is empty unless both classes are present.
    """
    arrays = {name: np.asarray(column, float) for name, column in features.items()}
    labels = np.asarray(rejected, bool)
    rules = []
    while labels.any():
        is_holdout = np.where(labels, labels.cumsum(), (~labels).cumsum()) % 3 == 0
        conditions = _grow_rule(_subset(arrays, ~is_holdout), labels[~is_holdout])
        rule = _prune_rule(conditions, _subset(arrays, is_holdout), labels[is_holdout])
        if (
            rule is None
            or _precision_lower_bound(labels[covered := rule.covers(arrays)]) <= 0.5
        ):
            break
        rules.append(rule)
        arrays = _subset(arrays, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: dict[str, np.ndarray], labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative example is covered or no gain is positive."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            _find_best_split(name, column, labels, above)
            for name, column in features.items()
            for above in (True, False)
        ]
        (gain, _), condition = max(
            filter(None, splits), key=lambda split: split[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _subset(features, covered), labels[covered]
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[tuple[float, float], Condition] | None:
    """Find the threshold with the highest FOIL gain. Its score breaks ties by the wider gap between values."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = labels[order].cumsum()
    candidates = np.flatnonzero(
        (sorted_values[:-1] != sorted_values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(candidates):
        return None
    gains = true_positives[candidates] * np.log2(
        true_positives[candidates] / (candidates + 1) / labels.mean()
    )
    best_split = candidates[gains.argmax()]
    low, high = sorted(sorted_values[best_split : best_split + 2])
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return (round(gains.max(), 9), (high - low) / np.ptp(values)), Condition(
        feature, above, float(threshold)
    )


def _prune_rule(
    conditions: list[Condition], features: dict[str, np.ndarray], labels: np.ndarray
) -> Rule | None:
    """Return the shortest prefix of ``conditions`` with the best holdout score, or None if no score is positive."""
    best_rule, best_score = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = labels[rule.covers(features)]
        if (score := 2 * covered_labels.sum() - len(covered_labels)) > best_score:
            best_rule, best_score = rule, score
    return best_rule


def _precision_lower_bound(labels: np.ndarray) -> float:
    """Return the lower bound of the Wilson score interval for the proportion of positive labels."""
    n = len(labels)
    p_hat = labels.mean()
    z2_over_n = _CONFIDENCE_Z_SCORE**2 / len(labels)
    return (
        p_hat
        + z2_over_n / 2
        - _CONFIDENCE_Z_SCORE * math.sqrt((p_hat * (1 - p_hat) + z2_over_n / 4) / n)
    ) / (1 + z2_over_n)


def _subset(features: dict[str, np.ndarray], mask: np.ndarray) -> dict[str, np.ndarray]:
    return {name: column[mask] for name, column in features.items()}
