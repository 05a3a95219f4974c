"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, "Fast Effective Rule Induction").

Rules are learned sequentially. Each is grown one condition at a time on two thirds of the examples not covered by
earlier rules, then pruned to the prefix that scores best on the held-out third.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

_COMPARISONS = {">": operator.gt, "<": operator.lt}

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic with a threshold using `>` or `<`."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on values of the statistic."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A rule matches a row if all its conditions are true."""

    rules: tuple[Rule, ...] = ()

    def first_fit(self) -> Column:
        """Build a single `CASE WHEN` over the statistic columns that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_,
                (condition.holds(col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(is_match, _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(
    examples: Examples, labels: np.ndarray, min_support: int = 2
) -> DecisionList:
    """Learn rules that predict the positive class of the boolean `labels`. The examples must be shuffled.

    Training stops at the first rule that covers fewer than `min_support` positive examples or has a holdout precision
    of 50% or less. No rules are returned unless both classes are present.
    """
    uncovered = np.ones(len(labels), bool)
    holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
    rules = []
    while rule := _grow_rule(examples, labels, uncovered & ~holdout):
        prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
        rule = max(
            prefixes,
            key=lambda prefix: _laplace_precision(
                labels[_matches_rule(prefix, examples) & uncovered & holdout]
            ),
        )
        covered = _matches_rule(rule, examples) & uncovered
        eval_labels = (
            labels[covered & holdout] if (covered & holdout).any() else labels[covered]
        )
        if (
            labels[covered].sum() < min_support
            or _laplace_precision(eval_labels) <= 0.5
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, labels: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no negative examples or no split has positive gain."""
    rule: list[Condition] = []
    while labels[covered].any() and not labels[covered].all():
        candidates = [
            split
            for name in examples
            for split in _find_best_splits(
                name, examples[name][covered], labels[covered]
            )
        ]
        if not candidates:
            break
        rule.append(max(candidates, key=lambda candidate: candidate[:2])[2])
        covered = covered & _matches_rule(rule, examples)
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (FOIL gain, normalized margin, condition) for the best split per comparison operator, if its gain is positive."""
    for comparison, order in ((">", np.argsort(-values)), ("<", np.argsort(values))):
        sorted_values = values[order]
        true_positives = np.cumsum(labels[order])
        splits = np.flatnonzero(
            (sorted_values[:-1] != sorted_values[1:]) & (true_positives[:-1] > 0)
        )
        gains = true_positives[splits] * np.log2(
            true_positives[splits] / (splits + 1) / labels.mean()
        )
        if gains.max(initial=0) > 0:
            last_included, first_excluded = sorted_values[splits[gains.argmax()] :][:2]
            midpoint = (last_included + first_excluded) / 2
            threshold = float(first_excluded if midpoint == last_included else midpoint)
            yield gains.max(), abs(
                last_included - first_excluded
            ) / values.std(), Condition(name, comparison, threshold)


def _matches_rule(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.statistic]) for condition in rule]
    )


def _laplace_precision(labels: np.ndarray) -> float:
    """Return the fraction of positive examples, with Laplace smoothing."""
    return (labels.sum() + 1) / (len(labels) + 2)


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
