"""Ordered threshold rules, learned by sequential covering and applied as one Spark `CASE`.

Each rule is grown on two thirds of the examples by greedily adding the condition with the highest
information gain, then pruned on the remaining third (Cohen, "Fast Effective Rule Induction", 1995).
The examples it covers are removed, and the next rule is learned from the rest.
"""

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A comparison of one statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics):
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics: Statistics):
        return functools.reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules in order of precedence."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Return the first rule that matches each row as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(statistics), str(rule))
        return case_expr


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that cover the positive examples. The examples must be in random order.

    Training stops at the first rule whose Laplace-smoothed precision is below `min_precision`.
    Returns an empty decision list if there are no positive examples.
    """
    rules = []
    remaining = np.ones(len(is_target), bool)
    is_holdout = np.arange(len(is_target)) % 3 == 2
    while conditions := _grow_rule(statistics, is_target, remaining & ~is_holdout):
        rule = _prune_rule(conditions, statistics, is_target, remaining & is_holdout)
        covered = remaining & rule.covers(statistics)
        if _smoothed_precision(is_target[covered]) < min_precision:
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _smoothed_precision(is_target: np.ndarray) -> float:
    return (is_target.sum() + 1) / (len(is_target) + 2)


def _grow_rule(
    statistics: Mapping[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Add conditions until only positive examples are covered or no split has positive gain."""
    conditions = []
    while is_target[covered].any() and not is_target[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], is_target[covered])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return tuple(conditions)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the gain and condition of the best midpoint split between adjacent sorted values."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(is_target[order])
    split_idx = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(split_idx):
        return 0.0, None
    gains = true_positives[split_idx] * np.log2(
        true_positives[split_idx] / (split_idx + 1) / is_target.mean()
    )
    best_idx = split_idx[gains.argmax()]
    low, high = sorted(values[best_idx : best_idx + 2])
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return gains.max(), Condition(name, above, float(threshold))


def _prune_rule(
    conditions: tuple[Condition, ...],
    statistics: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    is_holdout: np.ndarray,
) -> Rule:
    """Return the shortest prefix of `conditions` that maximizes smoothed holdout precision."""
    prefixes = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda rule: _smoothed_precision(
            is_target[is_holdout & rule.covers(statistics)]
        ),
    )
