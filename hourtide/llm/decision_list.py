"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples, one threshold at a time, until it matches no good example. The
remaining third is the pruning set, which determines how many trailing thresholds to drop and whether to keep the
rule. The examples it covers are then removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]

COMPARISONS = {">": operator.gt, "<=": operator.le}
MARGIN = 0.1


@dataclass(frozen=True)
class Threshold:
    """A condition that compares one feature with a numeric threshold."""

    feature: str
    comparison: str
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions that classifies matching rows as bad."""

    thresholds: tuple[Threshold, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))

    def matches(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays or Spark columns, returning a boolean mask or Column."""
        conditions = [
            COMPARISONS[threshold.comparison](
                features[threshold.feature], threshold.value
            )
            for threshold in self.thresholds
        ]
        return reduce(operator.and_, conditions)


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A row that matches no rule is classified as good."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.matches(features), str(rule))
        return case_expr


def _find_best_threshold(
    examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> Threshold | None:
    """Find the threshold with the highest information gain among the midpoints of adjacent feature values.

    A good example within the relative ``MARGIN`` of a threshold counts as matched. This guards against false
    positives, since a small sample underestimates the spread of the good examples.
    """
    best_threshold, best_gain = None, 0.0
    for feature, values in examples.items():
        distinct_values = np.unique(values[mask])
        split_points = (distinct_values[:-1] + distinct_values[1:]) / 2
        bad_values = np.sort(values[mask & is_bad])
        good_values = np.sort(values[mask & ~is_bad])
        n_bad_below = bad_values.searchsorted(split_points, "right")
        margins = MARGIN * np.abs(split_points)
        for comparison, n_bad, n_good in [
            (
                ">",
                len(bad_values) - n_bad_below,
                len(good_values)
                - good_values.searchsorted(split_points - margins, "right"),
            ),
            (
                "<=",
                n_bad_below,
                good_values.searchsorted(split_points + margins, "right"),
            ),
        ]:
            gains = n_bad * np.log2(
                np.maximum(n_bad, 1)
                / np.maximum(n_bad + n_good, 1)
                / is_bad[mask].mean()
            )
            if gains.max(initial=0) > best_gain:
                best_threshold = Threshold(
                    feature, comparison, float(split_points[gains.argmax()])
                )
                best_gain = gains.max()
    return best_threshold


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> tuple[Threshold, ...]:
    thresholds: tuple[Threshold, ...] = ()
    while 0 < is_bad[mask].sum() < mask.sum() and (
        threshold := _find_best_threshold(examples, is_bad, mask)
    ):
        thresholds += (threshold,)
        mask = mask & Rule((threshold,)).matches(examples)
    return thresholds


def _reduces_description_length(
    rule: Rule, examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> bool:
    """Check whether the rule saves more bits in encoding the labels than it costs to encode its thresholds."""
    counts = np.bincount(is_bad[mask & rule.matches(examples)], minlength=2)
    expected_counts = np.bincount(is_bad[mask], minlength=2) * counts.sum() / mask.sum()
    bits_saved = counts @ np.log2(np.maximum(counts, 1) / expected_counts)
    return bits_saved > len(rule.thresholds) * np.log2(
        len(COMPARISONS) * len(examples) * mask.sum()
    )


def learn_decision_list(examples: Examples, is_bad: np.ndarray) -> DecisionList:
    """Learn rules that identify bad examples. The examples should be in random order.

    Learning stops when a rule is not mostly correct on its pruning set or does not reduce the description length,
    which avoids fitting label noise. The list is empty if there are no examples or only one class.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(is_bad), bool)
    while True:
        rank_in_class = np.where(
            is_bad, np.cumsum(uncovered & is_bad), np.cumsum(uncovered & ~is_bad)
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        thresholds = _grow_rule(examples, is_bad, uncovered & ~prune_mask)
        candidates = [Rule(thresholds[: i + 1]) for i in range(len(thresholds))]
        scores = {
            rule: np.where(is_bad[prune_mask & rule.matches(examples)], 1, -1).sum()
            for rule in candidates
        }
        rule = max(candidates, key=scores.get, default=None)
        if (
            rule is None
            or scores[rule] <= 0
            or not _reduces_description_length(rule, examples, is_bad, uncovered)
        ):
            return DecisionList(tuple(rules))
        rules.append(rule)
        uncovered &= ~rule.matches(examples)
