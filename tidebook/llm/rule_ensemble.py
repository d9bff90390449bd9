"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008) compiled to column expressions."""

import json
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tidebook.llm.boosting import BoostedTrees, Split, sigmoid

_MAX_STEPS = 60
_SWEEPS_PER_STEP = 30
_NEW_RULES_PER_STEP = 10
_TOLERANCE = 1e-7


class SplitCondition(NamedTuple):
    """A threshold test on one statistic, either ``>`` or ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        features: np.ndarray,
        labels: np.ndarray,
        prior: float = 0.5,
        sparsity: float = 0.05,
    ) -> "RuleEnsemble":
        """Extract a rule from the path to each boosted tree node, then fit weights with the lasso.

        The L1 penalty is ``sparsity / sqrt(n_rows)``. With fewer than two classes there are no
        rules, and the score is the label mean smoothed with ``prior`` as one extra observation.
        """
        mean = (labels.sum() + prior) / (len(labels) + 1)
        intercept = math.log(mean / (1 - mean))
        if len(np.unique(labels)) < 2:
            return cls(intercept, {})
        forest = BoostedTrees.fit(
            features, labels, 40, depth=3, learning_rate=0.1, subsample=0.6
        )
        statistics = dict(zip(feature_names, features.T))
        rules_by_mask: dict[bytes, Rule] = {}
        paths = (
            path
            for tree in forest.trees
            for path in _extract_rules(tree, feature_names)
        )
        for rule in sorted(paths, key=len):
            rules_by_mask.setdefault(_evaluate_rule(rule, statistics).tobytes(), rule)
        intercept_row = np.ones(len(labels), bool)
        design = np.array(
            [intercept_row, *(np.frombuffer(mask, bool) for mask in rules_by_mask)]
        )
        intercept, *weights = _fit_logistic_lasso(
            design, labels, sparsity / math.sqrt(len(labels)), intercept
        )
        return cls(
            intercept,
            {rule: w for rule, w in zip(rules_by_mask.values(), weights) if w},
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize an ensemble produced by :meth:`to_json`."""
        payload = json.loads(text)
        weights = {
            tuple(
                SplitCondition(**condition) for condition in rule["conditions"]
            ): rule["weight"]
            for rule in payload["rules"]
        }
        return cls(payload["intercept"], weights)

    def to_json(self) -> str:
        """Serialize the ensemble losslessly, for review or reuse on other corpora."""
        rules = [
            {
                "weight": weight,
                "conditions": [condition._asdict() for condition in rule],
            }
            for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules}, indent=2)

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a single expression over a struct of statistics."""
        terms = (
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _extract_rules(
    node: Split | float, feature_names: Sequence[str], prefix: Rule = ()
) -> Iterator[Rule]:
    if isinstance(node, Split):
        for is_above, child in ((False, node.at_most), (True, node.above)):
            rule = (
                *prefix,
                SplitCondition(feature_names[node.feature], is_above, node.threshold),
            )
            yield rule
            yield from _extract_rules(child, feature_names, rule)


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    """Evaluate a rule on NumPy arrays (training) or a struct column (scoring)."""
    predicates = (
        (operator.gt if is_above else operator.le)(statistics[name], threshold)
        for name, is_above, threshold in rule
    )
    return reduce(operator.and_, predicates)


def _fit_logistic_lasso(
    design: np.ndarray, labels: np.ndarray, penalty: float, intercept: float
) -> list[float]:
    """Fit one logistic weight per row of ``design``, with an L1 penalty on all but the first.

    Each Newton step updates an active set: the nonzero weights and the few whose absolute gradient
    most exceeds their penalty.
    """
    penalties = np.full(len(design), penalty)
    weights = np.zeros(len(design))
    penalties[0], weights[0] = 0.0, intercept

    def margins(coefs: np.ndarray) -> np.ndarray:
        return coefs[coefs != 0] @ design[coefs != 0]

    def objective(coefs: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * margins(coefs)
        ).mean() + penalties @ np.abs(coefs)

    for _ in range(_MAX_STEPS):
        predicted = sigmoid(margins(weights))
        gradient = np.einsum("rn,n->r", design, labels - predicted) / len(labels)
        candidates = np.argsort(penalties - np.abs(gradient), kind="stable")[
            :_NEW_RULES_PER_STEP
        ]
        active = np.union1d(np.flatnonzero(weights), candidates)
        scaled = design[active] * np.sqrt(
            (predicted * (1 - predicted) + _TOLERANCE) / len(labels)
        )
        hessian = scaled @ scaled.T
        step = np.zeros(len(design))
        step[active] = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )
        previous_loss = objective(weights)
        while (new_loss := objective(weights + step)) > previous_loss + _TOLERANCE:
            step /= 2
        weights += step
        if previous_loss - new_loss < _TOLERANCE:
            break
    return weights.tolist()


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step minimising an L1-penalised quadratic, by coordinate-wise soft-thresholding."""
    step = np.zeros(len(weights))
    for _ in range(_SWEEPS_PER_STEP):
        for j, row in enumerate(hessian):
            rho = gradient[j] - row @ step + row[j] * (weights[j] + step[j])
            step[j] = (
                math.copysign(max(abs(rho) - penalties[j], 0), rho) / row[j]
                - weights[j]
            )
    return step
