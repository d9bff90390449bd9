"""Validation reports: rule violations per series and the quality gate for publishing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tidebook.columns import CATEGORY, Keys
from tidebook.operators.hot_groups import with_group_sum
from tidebook.operators.rules import (
    DATES,
    FAILURE_RULES,
    LONG_RULES,
    NEGATIVE_COMPONENT,
    NEGATIVE_TOTAL,
    NUMERIC,
    PROFILE,
    RECONCILE,
    WARNING_RULES,
    WIDE_RULES,
    prepare_long_checks,
    prepare_wide_checks,
    severity,
)
from tidebook.session import materialize
from tidebook.settings import DEFAULT_TOLERANCE, Tolerance

_STATUSES = (*FAILURE_RULES, "warn", "ok")
_PASSING_STATUSES = ("warn", "ok")


def wide_findings(
    wide: DataFrame,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    rules: Sequence[str] = WIDE_RULES,
) -> DataFrame:
    """Return one finding per series, rule and subject with flagged rows.

    All rules are evaluated in one aggregation, but each series' findings stop at its first failed
    rule. Exclude a known failure from ``rules`` to see the findings after it.
    """
    validation = prepare_wide_checks(wide, keys, tolerance)
    findings = [
        _finding_struct(
            WIDE_RULES, check.rule, count_if(check.flags), check.worst, check.subject
        )
        for check in validation.checks
        if check.rule in rules
    ]
    findings_df = validation.rows.groupBy(*keys).agg(
        array(*findings).alias("_findings")
    )
    return findings_df.select(*keys, inline(_up_to_first_failure(col("_findings"))))


def long_findings(long: DataFrame, keys: Keys = ()) -> DataFrame:
    """Validate a long table like :func:`wide_findings`; the profile row adds a category count."""
    validation = prepare_long_checks(long, keys)
    worst_by_rule = {
        check.rule: check.worst
        for check in validation.checks
        if check.worst is not None
    }
    category_stats_df = materialize(
        validation.rows.groupBy(*keys, CATEGORY).agg(
            *(count_if(check.flags).alias(check.rule) for check in validation.checks),
            *(value.alias(f"worst_{rule}") for rule, value in worst_by_rule.items()),
        )
    )

    series_findings = [
        _finding_struct(
            LONG_RULES,
            rule,
            F.sum(rule),
            F.min(f"worst_{rule}") if rule in worst_by_rule else None,
        )
        for rule in (*FAILURE_RULES, PROFILE)
    ]
    series_findings_df = (
        category_stats_df.groupBy(*keys)
        .agg(
            array(*series_findings).alias("_findings"),
            count(CATEGORY).alias("n_categories"),
        )
        .select(*keys, inline(_up_to_first_failure(col("_findings"))), "n_categories")
        .withColumn("n_categories", when(col("rule") == PROFILE, col("n_categories")))
    )

    # Categories per series are unbounded, so keep warnings as rows rather than in an array.
    n_failures = sum(map(col, FAILURE_RULES))
    n_negative = col(NEGATIVE_COMPONENT)
    min_amount = col(f"worst_{NEGATIVE_COMPONENT}")
    warning = _finding_struct(
        LONG_RULES, NEGATIVE_COMPONENT, n_negative, min_amount, col(CATEGORY)
    )
    flagged_df = category_stats_df.where(n_failures + n_negative > 0)
    category_warnings_df = (
        with_group_sum(
            flagged_df, "_series_failures", n_failures, keys, spread_by=CATEGORY
        )
        .where(col("_series_failures") == 0)
        .select(*keys, inline(array(warning)))
    )
    return series_findings_df.unionByName(
        category_warnings_df, allowMissingColumns=True
    )


def gate(
    wide: DataFrame,
    long: DataFrame,
    keys: Keys = (),
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the quality gate result for each series across its wide and long tables.

    If wide validation fails, the long status is ``'skipped'``.
    """
    status_ranks = {rule: _STATUSES.index(rule) for rule in FAILURE_RULES}
    status_ranks |= dict.fromkeys(WARNING_RULES, _STATUSES.index("warn"))
    validations = {
        "_wide": prepare_wide_checks(wide, keys, tolerance),
        "_long": prepare_long_checks(long, keys),
    }
    wide_ranks_df, long_ranks_df = (
        validation.rows.select(
            *keys,
            coalesce(
                validation.first_broken(status_ranks), lit(_STATUSES.index("ok"))
            ).alias(rank_col),
        )
        for rank_col, validation in validations.items()
    )
    wide_status, long_status = (
        coalesce(get(lit(list(_STATUSES)), F.min(rank_col)), lit("missing"))
        for rank_col in validations
    )
    long_status = when(wide_status.isin(*_PASSING_STATUSES), long_status).otherwise(
        "skipped"
    )
    return (
        wide_ranks_df.unionByName(long_ranks_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(wide_status.alias("wide_status"), long_status.alias("long_status"))
        .withColumn("passed", col("long_status").isin(*_PASSING_STATUSES))
    )


def compute_verdicts(findings: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the highest severity among each series' findings."""
    severity_rank = array_position(lit(["ok", "warn", "fail"]), col("severity"))
    return findings.groupBy(*keys).agg(
        max_by("severity", severity_rank).alias("verdict")
    )


def rule_counts(
    wide: DataFrame, keys: Keys = (), tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Count violating rows per series and rule, without short-circuiting. Supports streaming."""
    validation = prepare_wide_checks(wide, keys, tolerance)
    count_cols = {
        PROFILE: "n_rows",
        DATES: "n_bad_date",
        NUMERIC: "n_not_numeric",
        NEGATIVE_TOTAL: "n_negative_total",
        NEGATIVE_COMPONENT: "n_negative_component",
        RECONCILE: "n_off",
    }
    worst_difference = next(
        check.worst for check in validation.checks if check.rule == RECONCILE
    )
    return validation.rows.groupBy(*keys).agg(
        *(
            count_if(validation.breaks(rule)).alias(name)
            for rule, name in count_cols.items()
        ),
        worst_difference.alias("worst_difference"),
    )


def _finding_struct(
    rule_order: Sequence[str],
    rule: str,
    n_rows: Column,
    worst_value: Column | None,
    subject: Column | str = "",
) -> Column:
    return struct(
        lit(rule_order.index(rule) + 1).alias("rule_order"),
        lit(rule).alias("rule"),
        lit(severity(rule)).alias("severity"),
        lit(subject).alias("subject"),
        n_rows.alias("n_rows"),
        lit(worst_value).cast("decimal(38,2)").alias("worst"),
    )


def _up_to_first_failure(findings: Column) -> Column:
    """Keep findings with flagged rows, up to and including the first failed rule.

    ``findings`` must be sorted in rule order. Warnings do not count as failures.
    """
    failures = F.filter(
        findings, lambda finding: (finding.n_rows > 0) & (finding.severity == "fail")
    )
    first_failure_order = get(failures, 0).rule_order
    return F.filter(
        findings,
        lambda finding: (finding.n_rows > 0)
        & ~(finding.rule_order > first_failure_order).eqNullSafe(True),
    )
