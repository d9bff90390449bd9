"""Data quality rules shared by reports, the quality gate, quarantine and monitoring."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tidebook.columns import (
    AMOUNT,
    CATEGORY,
    DATE,
    TOTAL,
    Keys,
    amount_columns,
    column,
    component_columns,
)
from tidebook.functions.amounts import exceeds_tolerance, row_sum
from tidebook.functions.names import is_total
from tidebook.operators.shape import coerce_long, coerce_wide
from tidebook.settings import DEFAULT_TOLERANCE, Tolerance

DATES = "dates"
NUMERIC = "numeric"
NEGATIVE_TOTAL = "negative_total"
NEGATIVE_COMPONENT = "negative_component"
RECONCILE = "reconcile"
PROFILE = "profile"

# Real reports contain negative components and small reconciliation differences, so these only warn.
FAILURE_RULES = (DATES, NUMERIC, NEGATIVE_TOTAL)
WARNING_RULES = (NEGATIVE_COMPONENT, RECONCILE)

WIDE_RULES = (*FAILURE_RULES, *WARNING_RULES, PROFILE)
LONG_RULES = (*FAILURE_RULES, NEGATIVE_COMPONENT, PROFILE)


def severity(rule: str) -> str:
    """Return the rule's severity: ``'fail'``, ``'warn'`` or ``'ok'``."""
    return (
        "fail" if rule in FAILURE_RULES else "warn" if rule in WARNING_RULES else "ok"
    )


@dataclass(frozen=True)
class Check:
    """A rule applied to one subject, with a row predicate and an optional worst-value aggregate."""

    rule: str
    flags: Column
    subject: str = ""
    worst: Column | None = None


@dataclass(frozen=True)
class CheckedRows:
    """A typed DataFrame and the data quality checks that apply to it."""

    rows: DataFrame
    checks: Sequence[Check]

    def breaks(self, *rules: str) -> Column:
        """Return whether a row violates any given rule, or null if unknown due to a null amount."""
        predicates = (check.flags for check in self.checks if check.rule in rules)
        return reduce(operator.or_, predicates, lit(False))

    def first_broken(self, outcomes: dict[str, object]) -> Column:
        """Return the outcome of the first listed rule a row violates, or null if there is none."""
        return coalesce(
            *(when(self.breaks(rule), value) for rule, value in outcomes.items())
        )


def prepare_wide_checks(
    wide: DataFrame, keys: Keys = (), tolerance: Tolerance = DEFAULT_TOLERANCE
) -> CheckedRows:
    """Coerce a raw or typed wide table and build its data quality checks."""
    numeric_checks = [
        Check(NUMERIC, column(name).isNull(), name)
        for name in amount_columns(wide, keys)
    ]
    # Skip reconciliation for rows with an unparseable amount, since the comparison is unreliable.
    all_numeric = reduce(operator.and_, (~check.flags for check in numeric_checks))
    difference = row_sum(component_columns(wide, keys)) - col(TOTAL)
    is_mismatch = exceeds_tolerance(col("_gap"), col(TOTAL), tolerance)
    rows = (
        coerce_wide(wide, keys)
        .withColumn("_gap", F.abs(difference))
        .withColumn("_gap", when(all_numeric & is_mismatch, col("_gap")))
    )
    checks = [
        Check(DATES, col(DATE).isNull()),
        *numeric_checks,
        _min_amount_check(col(TOTAL), NEGATIVE_TOTAL, col(TOTAL) < 0),
        *(
            _min_amount_check(column(name), NEGATIVE_COMPONENT, column(name) < 0, name)
            for name in component_columns(wide, keys)
        ),
        Check(RECONCILE, col("_gap").isNotNull(), worst=F.max("_gap")),
        Check(PROFILE, lit(True)),
    ]
    return CheckedRows(rows, checks)


def prepare_long_checks(long: DataFrame, keys: Keys = ()) -> CheckedRows:
    """Coerce a raw or typed long table and build its data quality checks."""
    category, amount = col(CATEGORY), col(AMOUNT)
    negative_predicates = {
        NEGATIVE_TOTAL: (amount < 0) & is_total(category),
        NEGATIVE_COMPONENT: (amount < 0) & category.isNotNull() & ~is_total(category),
    }
    checks = [
        Check(DATES, col(DATE).isNull()),
        Check(NUMERIC, amount.isNull()),
        *(
            _min_amount_check(amount, rule, predicate)
            for rule, predicate in negative_predicates.items()
        ),
        Check(PROFILE, lit(True)),
    ]
    return CheckedRows(coerce_long(long, keys), checks)


def _min_amount_check(
    amount: Column, rule: str, predicate: Column, subject: str = ""
) -> Check:
    return Check(rule, predicate, subject, F.min(when(predicate, amount)))
