"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the other
third. It is kept only if it reduces the total description length (Cohen, "Fast Effective Rule
Induction", 1995). Later rules can fix an earlier rule's false negatives but not its false
positives, so the candidate with the highest confidence is selected first.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, product
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# Scores conditions from their covered target counts, covered row counts and the prior target rate.
GainFunction = Callable[[np.ndarray, np.ndarray, float], np.ndarray]

_FOLDS = 3
_WILSON_Z_SCORE = 3.0


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns keyed by feature name."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, its predicted label and its correct/incorrect training counts."""

    conditions: tuple[Condition, ...]
    verdict: bool
    right: int
    wrong: int

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts with the first matching rule, or `default` if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single `CASE WHEN` expression."""
        return self._case(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def deciding_rule(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        return self._case(
            features, list(map(str, self.rules)), F.lit(None).cast("string")
        )

    def _case(
        self, features: Mapping[str, Column], results: list, otherwise: Column
    ) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, result in zip(self.rules, results):
            case_expr = case_expr.when(rule.holds(features), result)
        return case_expr.otherwise(otherwise)

    def __str__(self) -> str:
        lines = [
            f"if {r} then {r.verdict} ({r.right} right, {r.wrong} wrong)"
            for r in self.rules
        ]
        return "\n".join([*lines, f"otherwise {self.default}"])


def learn_decision_list(features: Features, labels: np.ndarray) -> DecisionList:
    """Learn rules for the minority class. The default is the majority class, or True on a tie.

    Rows should be in random order and feature values should be finite.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, rules = labels != default, []
    while is_target.any():
        param_grid = product(range(_FOLDS), (_information_gain, _wilson_gain))
        attempts = (
            _learn_rule(features, is_target, not default, *params)
            for params in param_grid
        )
        if not (candidates := list(filter(None, attempts))):
            break
        rule = max(candidates, key=_rule_confidence)
        rules.append(rule)
        uncovered = ~rule.holds(features)
        features, is_target = _subset(features, uncovered), is_target[uncovered]
    return DecisionList(tuple(rules), default)


def _information_gain(
    targets: np.ndarray, rows: np.ndarray, before: float
) -> np.ndarray:
    return targets * np.log2(np.maximum(targets, 1) / rows / before)


def _wilson_gain(targets: np.ndarray, rows: np.ndarray, before: float) -> np.ndarray:
    return _wilson_lower_bound(targets, rows) - before


def _wilson_lower_bound(targets, rows):
    """Return the lower bound of the Wilson interval for the target rate among covered rows."""
    z_squared = _WILSON_Z_SCORE**2
    spread = np.sqrt(targets * (rows - targets) / np.maximum(rows, 1) + z_squared / 4)
    return (targets + z_squared / 2 - _WILSON_Z_SCORE * spread) / (rows + z_squared)


def _rule_confidence(rule: Rule) -> float:
    """Return a lower bound on the rule's precision, with a penalty of one error per condition."""
    return _wilson_lower_bound(
        rule.right, rule.right + rule.wrong + len(rule.conditions)
    )


def _learn_rule(
    features: Features,
    is_target: np.ndarray,
    target_label: bool,
    fold: int,
    gain_fn: GainFunction,
) -> Rule | None:
    # Stratify round-robin by label so a rare class is split proportionally between both sets.
    rank_in_class = np.where(is_target, is_target.cumsum(), (~is_target).cumsum())
    is_holdout = rank_in_class % _FOLDS == fold
    unpruned = _grow(_subset(features, ~is_holdout), is_target[~is_holdout], gain_fn)
    conditions = _prune(unpruned, _subset(features, is_holdout), is_target[is_holdout])
    if not conditions:
        return None
    covered = reduce(and_, (condition.holds(features) for condition in conditions))
    rule_cost_bits = len(conditions) * math.log2(2 * len(features) * len(is_target))
    if _bits_saved(is_target, covered) <= rule_cost_bits:
        return None
    is_correct = is_target[covered]
    return Rule(
        conditions, target_label, int(is_correct.sum()), int((~is_correct).sum())
    )


def _grow(
    features: Features, is_target: np.ndarray, gain_fn: GainFunction
) -> list[Condition]:
    """Greedily add the best condition until only targets are covered or there is no more gain."""
    conditions = []
    while is_target.any() and not is_target.all():
        splits = [
            s
            for item in features.items()
            for s in _find_best_splits(*item, is_target, gain_fn)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, is_target = _subset(features, covered), is_target[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray, gain_fn: GainFunction
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best split in each direction, with its gain and tie-breaking margin."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.bincount(value_indices).cumsum()[:-1]
    targets_below = np.bincount(value_indices, is_target).cumsum()[:-1]
    counts_by_side = {
        False: (targets_below, rows_below),
        True: (is_target.sum() - targets_below, len(values) - rows_below),
    }
    splits = []
    for above, (targets, rows) in counts_by_side.items():
        gains = gain_fn(targets, rows, is_target.mean())
        low, high = unique_values[gains.argmax() :][:2]
        # The midpoint of adjacent floats can round to either one, so clamp it below `high`.
        threshold = float(min((low + high) / 2, np.nextafter(high, low)))
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, above, threshold),
            )
        )
    return splits


def _prune(
    conditions: list[Condition], features: Features, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best precision lower bound on the holdout rows."""
    prefix_masks = accumulate(
        (condition.holds(features) for condition in conditions), and_
    )
    precisions = [
        _wilson_lower_bound(is_target[covered].sum(), covered.sum())
        for covered in prefix_masks
    ]
    best_prefix = conditions[: np.argmax(precisions) + 1] if conditions else []
    # Deduplicate by feature and direction, keeping the last bound because it is the tightest.
    return tuple({(c.feature, c.above): c for c in best_prefix}.values())


def _bits_saved(is_target: np.ndarray, covered: np.ndarray) -> float:
    """Return the reduction in the labels' description length, or -1 if precision is below 50%."""
    true_pos = int(is_target[covered].sum())
    false_pos = int((~is_target[covered]).sum())
    n_pos = int(is_target.sum())
    n_neg = int((~is_target).sum())
    if false_pos > true_pos:
        return -1.0
    return (
        _description_length(n_pos, n_neg)
        - _description_length(true_pos, false_pos)
        - _description_length(n_pos - true_pos, n_neg - false_pos)
    )


def _description_length(*counts: int) -> float:
    """Return the number of bits needed to encode labels with the given class counts."""
    return sum(count * math.log2(sum(counts) / count) for count in counts if count)


def _subset(features: Features, rows: np.ndarray) -> Features:
    return {name: values[rows] for name, values in features.items()}
