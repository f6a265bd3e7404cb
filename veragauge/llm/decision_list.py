"""Decision lists learned by sequential covering (based on Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one threshold at a time, then pruned to the length
that performs best on the held-out third. Covered examples are removed, and the next rule is learned
from the rest. The final list compiles to a single Spark ``CASE`` expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule's information gain must exceed its description length by this, to reject spurious rules.
_MARGIN_BITS = 4


class Threshold(NamedTuple):
    """A predicate: ``statistic > value`` if ``above``, else ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the predicate on an array or column of the statistic's values."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def covers(self, examples: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in a record array of statistics that meet every threshold."""
        masks = (
            threshold.holds(examples[threshold.statistic])
            for threshold in self.thresholds
        )
        return reduce(and_, masks, np.ones(len(examples), bool))

    def condition(self) -> Column:
        """Return the rule as a Spark predicate over columns named after the statistics."""
        return reduce(and_, (t.holds(F.col(t.statistic)) for t in self.thresholds))

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the text of the first matching rule, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.condition(), str(rule))
    return case_expr


def learn_rules(
    examples: np.ndarray, target: np.ndarray, min_precision: float = 0.8
) -> list[Rule]:
    """Learn ordered rules that cover the ``target`` rows of a record array of statistics.

    Learning stops at the first rule that falls below ``min_precision`` or fails the minimum
    description length (MDL) test.
    """
    rules = []
    while target.any():
        held_out = np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0
        thresholds = _grow_rule(examples[~held_out], target[~held_out])
        if not thresholds:
            break
        rule = max(
            (Rule(thresholds[:length]) for length in range(1, len(thresholds) + 1)),
            key=lambda pruned: _smoothed_precision(
                target[held_out & pruned.covers(examples)]
            ),
        )
        covered = rule.covers(examples)
        if target[covered].mean() < min_precision or not _passes_mdl_test(
            rule, covered, examples, target
        ):
            break
        rules.append(rule)
        examples, target = examples[~covered], target[~covered]
    return rules


def _smoothed_precision(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _passes_mdl_test(
    rule: Rule, covered: np.ndarray, examples: np.ndarray, target: np.ndarray
) -> bool:
    gain_bits = target[covered].sum() * np.log2(target[covered].mean() / target.mean())
    bits_per_threshold = np.log2(2 * len(examples.dtype.names))
    length = len(rule.thresholds)
    description_bits = length * bits_per_threshold + (length - 1) * np.log2(len(target))
    return target[covered].sum() > 1 and gain_bits > description_bits + _MARGIN_BITS


def _grow_rule(examples: np.ndarray, target: np.ndarray) -> tuple[Threshold, ...]:
    """Greedily add the best threshold until only positives are covered or no gain remains."""
    thresholds = ()
    while not target.all():
        candidates = [
            _find_best_threshold(name, above, examples[name], target)
            for name in examples.dtype.names
            for above in (True, False)
            if np.ptp(examples[name]) > 0
        ]
        gain, _, threshold = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        thresholds += (threshold,)
        covered = threshold.holds(examples[threshold.statistic])
        examples, target = examples[covered], target[covered]
    return thresholds


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[float, float, Threshold]:
    """Return the (FOIL gain, relative margin, threshold) of a statistic's best split.

    The threshold is the midpoint of two observed values. The margin breaks ties in gain, since a
    wider margin is more robust.
    """
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_pos = np.cumsum(target[order])
    splits = np.flatnonzero(values[1:] != values[:-1])
    gains = true_pos[splits] * np.log2(
        np.maximum(true_pos[splits], 1) / (splits + 1) / target.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2])
    midpoint = min((low + high) / 2, np.nextafter(high, low))
    return (
        gains.max(),
        (high - low) / np.ptp(values),
        Threshold(name, above, float(midpoint)),
    )
